-- Streamed form of the daily ERC-20 flows: the same table as the batch statement.
WITH ev AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, evt_block_time, "from", "to", value
  FROM erc20_transfers
), legs AS (
  SELECT "to" AS wallet, contract_address, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
         1 AS n_in, 0 AS n_out, value AS amt_in, CAST(0 AS DECIMAL(38,0)) AS amt_out
  FROM ev WHERE "to" IS NOT NULL
  UNION ALL
  SELECT "from", contract_address, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE),
         0, 1, CAST(0 AS DECIMAL(38,0)), value
  FROM ev WHERE "from" IS NOT NULL
)
SELECT wallet, contract_address, day,
  CAST(sum(n_in) AS BIGINT) AS transfers_in,
  CAST(sum(n_out) AS BIGINT) AS transfers_out,
  CAST(sum(amt_in) AS DECIMAL(38,0)) AS amount_in,
  CAST(sum(amt_out) AS DECIMAL(38,0)) AS amount_out,
  CAST(sum(amt_in) - sum(amt_out) AS DECIMAL(38,0)) AS net_amount
FROM legs GROUP BY wallet, contract_address, day
