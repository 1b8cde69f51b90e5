-- The 10 senders that paid the most gas, 'All Time'.
WITH per AS (
  SELECT "from" AS wallet, CAST(count(*) AS BIGINT) AS tx_rows, sum(CAST(gas_used AS HUGEINT) * gas_price) AS fee FROM transactions
  WHERE block_time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-06-15 00:00:00' GROUP BY 1
)
SELECT CAST(row_number() OVER (ORDER BY fee DESC, wallet) AS INTEGER) AS rank, wallet, tx_rows, CAST(CAST((fee + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS fee_eth
FROM per WHERE fee IS NOT NULL ORDER BY fee DESC, wallet LIMIT 10
