-- End-of-day balances per wallet and token: opening balance plus all later transfers.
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
SELECT wallet, contract_address, day,
  CAST(sum(v) OVER (PARTITION BY wallet, contract_address ORDER BY day) AS DECIMAL(38,0)) AS balance
FROM daily
