-- First and last activity per address over the activity report's sources, and its active days.
WITH ev AS (
  SELECT "from" AS f, "to" AS t, block_time AS time FROM transactions
  UNION ALL SELECT "from", "to", block_time FROM traces WHERE success
  UNION ALL SELECT "from", "to", evt_block_time FROM erc20_transfers
  UNION ALL SELECT "from", "to", evt_block_time FROM erc721_transfers
  UNION ALL SELECT "from", "to", evt_block_time FROM erc1155_single
  UNION ALL SELECT "from", "to", evt_block_time FROM erc1155_batch
), parties AS (
  SELECT f AS wallet, time FROM ev WHERE f IS NOT NULL
  UNION ALL SELECT t, time FROM ev WHERE t IS NOT NULL AND (f IS NULL OR t <> f)
)
SELECT wallet, min(time) AS first_time, max(time) AS last_time,
  min(CAST(time AT TIME ZONE 'UTC' AS DATE)) AS first_day,
  max(CAST(time AT TIME ZONE 'UTC' AS DATE)) AS last_day,
  CAST(count(DISTINCT CAST(time AT TIME ZONE 'UTC' AS DATE)) AS BIGINT) AS active_days,
  CAST(count(*) AS BIGINT) AS activity_rows
FROM parties GROUP BY wallet
