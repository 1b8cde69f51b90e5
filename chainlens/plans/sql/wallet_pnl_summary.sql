-- Lifetime NFT cash flow per trading wallet, as the 'All Time' ledger totals it.
WITH sides AS (
  SELECT seller AS wallet, 'SELL' AS direction, * FROM nft_trades
  WHERE blockchain = 'base' AND block_time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-06-15 00:00:00'
  UNION ALL SELECT buyer, 'BUY', * FROM nft_trades
  WHERE blockchain = 'base' AND buyer <> seller AND block_time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-06-15 00:00:00'
), rows AS (
  SELECT s.wallet, s.direction,
    CASE WHEN s.direction = 'SELL' THEN s.amount_usd / NULLIF(p.price, 0) ELSE 0.0 - s.amount_usd / NULLIF(p.price, 0) END AS amount_eth,
    COALESCE(CAST(CAST(x.gas_used AS HUGEINT) * x.gas_price AS DOUBLE) / 1e18, 0.0) AS gas
  FROM sides s
  LEFT JOIN (SELECT minute, price FROM prices WHERE blockchain = 'base' AND symbol = 'WETH') p
    ON p.minute = date_trunc('minute', s.block_time)
  LEFT JOIN (SELECT contract_address FROM erc20_tokens WHERE blockchain = 'base') k ON k.contract_address = s.currency_contract
  LEFT JOIN transactions x ON x.hash = s.tx_hash AND x."from" = s.wallet
    AND x.block_time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-06-15 00:00:00'
)
SELECT wallet, CAST(count(*) FILTER (WHERE direction = 'BUY') AS BIGINT) AS buy_rows,
  CAST(count(*) FILTER (WHERE direction = 'SELL') AS BIGINT) AS sell_rows,
  CAST(count(*) FILTER (WHERE amount_eth IS NULL) AS BIGINT) AS unpriced_rows,
  sum(gas) AS gas_eth, sum(amount_eth - gas) AS net_eth
FROM rows GROUP BY wallet
