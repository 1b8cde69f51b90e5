-- Days on which an address became active again after 30 or more days without activity over
-- the activity report's sources, with the previous active day and the day's activity rows.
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
), daily AS (
  SELECT wallet, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
         CAST(count(*) AS BIGINT) AS activity_rows
  FROM parties GROUP BY wallet, day
), gaps AS (
  SELECT wallet, day, lag(day) OVER (PARTITION BY wallet ORDER BY day) AS previous_day,
         activity_rows
  FROM daily
)
SELECT wallet, day, previous_day, CAST(datediff('day', previous_day, day) - 1 AS INTEGER) AS idle_days,
  activity_rows
FROM gaps WHERE datediff('day', previous_day, day) - 1 >= 30
