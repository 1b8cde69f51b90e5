-- Wallets' fungible tokens in USD at every month's end, each looked up as of that day.
WITH ev AS (SELECT DISTINCT * FROM erc20_transfers
), legs AS (
  SELECT "to" AS wallet, contract_address, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day, value AS v FROM ev
  UNION ALL
  SELECT "from", contract_address, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE), -value FROM ev
), counted AS (
  SELECT l.wallet, l.contract_address, l.day, l.v FROM legs l
  LEFT JOIN erc20_opening_balances o USING (wallet, contract_address) WHERE o.wallet IS NULL OR l.day > o.balance_date
  UNION ALL SELECT wallet, contract_address, balance_date, balance FROM erc20_opening_balances
), daily AS (
  SELECT wallet, contract_address, day, sum(v) AS v FROM counted WHERE wallet <> repeat('\x00', 20)::BLOB GROUP BY ALL
)
, balances AS (SELECT wallet, contract_address, day,
  CAST(sum(v) OVER (PARTITION BY wallet, contract_address ORDER BY day) AS DECIMAL(38,0)) AS balance
FROM daily
), ends AS (
  SELECT CAST(last_day(CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE)) AS DATE) AS month_end
  FROM (SELECT date_trunc('month', evt_block_time AT TIME ZONE 'UTC') AS m FROM erc20_transfers)
), held AS (
  SELECT wallet, contract_address, month_end, arg_max(balance, day) AS balance
  FROM balances JOIN ends ON day <= month_end GROUP BY ALL HAVING arg_max(balance, day) > 0
), quotes AS (
  SELECT contract_address, month_end, arg_max(price, minute) AS price, arg_max(decimals, minute) AS decimals
  FROM prices JOIN ends ON CAST(minute AT TIME ZONE 'UTC' AS DATE) <= month_end
  WHERE blockchain = 'base' AND price > 0 GROUP BY ALL
)
SELECT wallet, month_end, count(*) AS tokens_held, count(*) FILTER (price IS NULL) AS unpriced_tokens,
  sum(CAST(balance AS DOUBLE) / pow(10, decimals) * price) AS usd_value
FROM held LEFT JOIN quotes USING (contract_address, month_end) GROUP BY wallet, month_end
