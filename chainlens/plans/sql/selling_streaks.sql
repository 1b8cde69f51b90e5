-- Longest run of consecutive days with outbound NFT transfers per address.
WITH days AS (
  SELECT DISTINCT "from" AS wallet, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day FROM erc721_transfers
  UNION SELECT DISTINCT "from", CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) FROM erc1155_single
), runs AS (
  SELECT wallet, day, day - CAST(row_number() OVER (PARTITION BY wallet ORDER BY day) AS INTEGER) AS grp FROM days
), streaks AS (
  SELECT wallet, count(*) AS len, min(day) AS streak_start, max(day) AS streak_end FROM runs GROUP BY wallet, grp
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY wallet ORDER BY len DESC, streak_start) AS pos,
    sum(len) OVER (PARTITION BY wallet) AS active FROM streaks
)
SELECT wallet, CAST(active AS BIGINT) AS active_days, CAST(len AS BIGINT) AS longest_streak_days, streak_start, streak_end
FROM ranked WHERE pos = 1
