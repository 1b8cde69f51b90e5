-- Daily activity counts by kind for every address.
WITH ev AS (
  SELECT 'tx' AS kind, "from" AS f, "to" AS t, block_time AS time FROM transactions
  UNION ALL SELECT 'internal', "from", "to", block_time FROM traces WHERE success
  UNION ALL SELECT 'erc20', "from", "to", evt_block_time FROM erc20_transfers
  UNION ALL SELECT 'erc721', "from", "to", evt_block_time FROM erc721_transfers
  UNION ALL SELECT 'erc1155', "from", "to", evt_block_time FROM erc1155_single
  UNION ALL SELECT 'erc1155', "from", "to", evt_block_time FROM erc1155_batch
), parties AS (
  SELECT f AS wallet, kind, 'out' AS direction, time FROM ev WHERE f IS NOT NULL
  UNION ALL SELECT t, kind, 'in', time FROM ev WHERE t IS NOT NULL AND (f IS NULL OR t <> f)
)
SELECT wallet, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
  CAST(count(*) FILTER (WHERE kind = 'tx') AS BIGINT) AS tx_count,
  CAST(count(*) FILTER (WHERE kind = 'internal') AS BIGINT) AS internal_count,
  CAST(count(*) FILTER (WHERE kind = 'erc20') AS BIGINT) AS erc20_count,
  CAST(count(*) FILTER (WHERE kind = 'erc721') AS BIGINT) AS erc721_count,
  CAST(count(*) FILTER (WHERE kind = 'erc1155') AS BIGINT) AS erc1155_count,
  CAST(count(*) AS BIGINT) AS daily_total
FROM parties GROUP BY 1, 2
