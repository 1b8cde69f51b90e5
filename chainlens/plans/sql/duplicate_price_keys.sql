-- (chain, symbol, minute) keys with two or more price rows.
SELECT blockchain, symbol, minute AT TIME ZONE 'UTC' AS minute, CAST(count(*) AS BIGINT) AS price_rows,
  CAST(count(DISTINCT contract_address) AS BIGINT) AS contracts, min(price) AS min_price, max(price) AS max_price
FROM prices GROUP BY blockchain, symbol, minute HAVING count(*) >= 2
