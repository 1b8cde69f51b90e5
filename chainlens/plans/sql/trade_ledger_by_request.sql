-- The per-trade ledger for every valid request.
WITH parsed AS (
  SELECT request_id, regexp_replace(regexp_replace(wallet_text, '^[ \t]+|[ \t]+$', '', 'g'), '^0[xX]', '') AS body,
         period, COALESCE(as_of, CAST(current_timestamp AT TIME ZONE 'UTC' AS DATE)) AS as_of_used, top_n
  FROM report_requests
), checked AS (
  SELECT request_id, CASE WHEN regexp_full_match(body, '[0-9a-fA-F]{40}') THEN unhex(body) END AS wallet,
    as_of_used, top_n,
    CASE period WHEN 'All Time' THEN DATE '2023-06-15'
      WHEN 'Past Week' THEN CAST(as_of_used - INTERVAL 7 DAY AS DATE)
      WHEN 'Past Month' THEN CAST(as_of_used - INTERVAL 1 MONTH AS DATE)
      WHEN 'Past 3 Months' THEN CAST(as_of_used - INTERVAL 3 MONTH AS DATE)
      WHEN 'Past Year' THEN CAST(as_of_used - INTERVAL 1 YEAR AS DATE)
      ELSE CAST(as_of_used - INTERVAL 30 DAY AS DATE) END AS calendar_start,
    CASE period WHEN 'All Time' THEN DATE '2023-06-15'
      WHEN 'Past Week' THEN CAST(as_of_used - INTERVAL 7 DAY AS DATE)
      WHEN 'Past Month' THEN CAST(as_of_used - INTERVAL 30 DAY AS DATE)
      WHEN 'Past 3 Months' THEN CAST(as_of_used - INTERVAL 90 DAY AS DATE)
      WHEN 'Past Year' THEN CAST(as_of_used - INTERVAL 365 DAY AS DATE)
      ELSE CAST(as_of_used - INTERVAL 30 DAY AS DATE) END AS fixed_start
  FROM parsed
), req AS (SELECT * FROM checked WHERE wallet IS NOT NULL),
sides AS (
  SELECT r.request_id, r.wallet, CAST(r.calendar_start AS TIMESTAMP) AS start, t.*,
         CASE WHEN t.seller = r.wallet THEN 'SELL' ELSE 'BUY' END AS direction
  FROM req r JOIN nft_trades t ON (t.seller = r.wallet OR t.buyer = r.wallet)
  WHERE t.blockchain = 'base' AND t.block_time AT TIME ZONE 'UTC' >= CAST(r.calendar_start AS TIMESTAMP)
), rows AS (
  SELECT s.request_id, s.block_date AS day, s.block_time AT TIME ZONE 'UTC' AS time, s.project AS marketplace, s.direction,
    CASE WHEN s.direction = 'SELL' THEN s.amount_usd / NULLIF(p.price, 0)
         ELSE 0.0 - s.amount_usd / NULLIF(p.price, 0) END AS amount_eth,
    COALESCE(CAST(CAST(x.gas_used AS HUGEINT) * x.gas_price AS DOUBLE) / 1e18, 0.0) AS gas_eth_spent,
    s.nft_contract_address, s.token_id, COALESCE(tok.symbol, 'ETH') AS original_currency, s.tx_hash
  FROM sides s
  LEFT JOIN (SELECT minute, price FROM prices WHERE blockchain = 'base' AND symbol = 'WETH') p
    ON p.minute AT TIME ZONE 'UTC' = date_trunc('minute', s.block_time AT TIME ZONE 'UTC')
  LEFT JOIN (SELECT contract_address, symbol FROM erc20_tokens WHERE blockchain = 'base') tok
    ON tok.contract_address = s.currency_contract
  LEFT JOIN transactions x ON x.hash = s.tx_hash AND x."from" = s.wallet
    AND x.block_time AT TIME ZONE 'UTC' >= s.start
)
SELECT request_id, day, time, marketplace, direction, amount_eth, gas_eth_spent,
  amount_eth - gas_eth_spent AS net_eth_flow,
  sum(amount_eth - gas_eth_spent) OVER (PARTITION BY request_id, day) AS daily_eth_pnl,
  sum(amount_eth - gas_eth_spent) OVER (PARTITION BY request_id ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_eth_pnl,
  nft_contract_address, token_id, original_currency, tx_hash
FROM rows
