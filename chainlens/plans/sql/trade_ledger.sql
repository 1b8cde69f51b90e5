-- Trade ledger of the busiest base trader, 'All Time'.
WITH wallet AS (
  SELECT x AS w FROM (
    SELECT seller AS x FROM nft_trades WHERE blockchain = 'base'
    UNION ALL SELECT buyer FROM nft_trades WHERE blockchain = 'base' AND buyer <> seller
  ) GROUP BY x ORDER BY count(*) DESC, x LIMIT 1
), sides AS (
  SELECT t.*, CASE WHEN t.seller = wallet.w THEN 'SELL' ELSE 'BUY' END AS direction
  FROM nft_trades t JOIN wallet ON (t.seller = wallet.w OR t.buyer = wallet.w)
  WHERE t.blockchain = 'base' AND t.block_time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-06-15 00:00:00'
), gas AS (
  SELECT x.hash, CAST(CAST(x.gas_used AS HUGEINT) * x.gas_price AS DOUBLE) / 1e18 AS gas_eth
  FROM transactions x JOIN wallet ON x."from" = wallet.w
  WHERE x.block_time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-06-15 00:00:00'
), rows AS (
  SELECT s.block_date AS day, s.block_time AT TIME ZONE 'UTC' AS time, s.project AS marketplace, s.direction,
    CASE WHEN s.direction = 'SELL' THEN s.amount_usd / NULLIF(p.price, 0)
         ELSE 0.0 - s.amount_usd / NULLIF(p.price, 0) END AS amount_eth,
    COALESCE(g.gas_eth, 0.0) AS gas_eth_spent,
    s.nft_contract_address, s.token_id, COALESCE(tok.symbol, 'ETH') AS original_currency, s.tx_hash
  FROM sides s
  LEFT JOIN (SELECT minute, price FROM prices WHERE blockchain = 'base' AND symbol = 'WETH') p
    ON p.minute AT TIME ZONE 'UTC' = date_trunc('minute', s.block_time AT TIME ZONE 'UTC')
  LEFT JOIN (SELECT contract_address, symbol FROM erc20_tokens WHERE blockchain = 'base') tok
    ON tok.contract_address = s.currency_contract
  LEFT JOIN gas g ON g.hash = s.tx_hash
)
SELECT day, time, marketplace, direction, amount_eth, gas_eth_spent,
  amount_eth - gas_eth_spent AS net_eth_flow,
  sum(amount_eth - gas_eth_spent) OVER (PARTITION BY day) AS daily_eth_pnl,
  sum(amount_eth - gas_eth_spent) OVER (ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_eth_pnl,
  nft_contract_address, token_id, original_currency, tx_hash
FROM rows ORDER BY time DESC, tx_hash, nft_contract_address, token_id
