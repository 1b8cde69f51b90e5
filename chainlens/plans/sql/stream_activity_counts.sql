-- Final per-address daily distinct events by kind.
WITH ev AS (
  SELECT DISTINCT 'transactions' AS src, 'tx' AS kind, hash AS k1, '' AS k2, "from" AS f, "to" AS t, block_time AS time FROM transactions
  UNION SELECT DISTINCT 'traces', 'internal', tx_hash, trace_address, "from", "to", block_time FROM traces WHERE success
  UNION SELECT DISTINCT 'erc20_transfers', 'erc20', evt_tx_hash, CAST(evt_index AS VARCHAR), "from", "to", evt_block_time FROM erc20_transfers
  UNION SELECT DISTINCT 'erc721_transfers', 'erc721', evt_tx_hash, CAST(evt_index AS VARCHAR), "from", "to", evt_block_time FROM erc721_transfers
  UNION SELECT DISTINCT 'erc1155_single', 'erc1155', evt_tx_hash, CAST(evt_index AS VARCHAR), "from", "to", evt_block_time FROM erc1155_single
  UNION SELECT DISTINCT 'erc1155_batch', 'erc1155', evt_tx_hash, CAST(evt_index AS VARCHAR), "from", "to", evt_block_time FROM erc1155_batch
), p AS (
  SELECT f AS wallet, kind, time FROM ev WHERE f IS NOT NULL
  UNION ALL SELECT t, kind, time FROM ev WHERE t IS NOT NULL AND (f IS NULL OR t <> f)
)
SELECT wallet, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, kind, CAST(count(*) AS BIGINT) AS events FROM p GROUP BY 1, 2, 3
