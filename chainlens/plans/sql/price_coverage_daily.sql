-- Usable, zero-only, multi-row and missing WETH minutes per day.
WITH m AS (
  SELECT minute AT TIME ZONE 'UTC' AS m, max(CASE WHEN price > 0 THEN 1 ELSE 0 END) AS pos, count(*) AS n
  FROM prices WHERE blockchain = 'base' AND symbol = 'WETH' GROUP BY minute
), d AS (
  SELECT CAST(m AS DATE) AS day, sum(pos) AS priced, sum(1 - pos) AS zeros, count(*) FILTER (WHERE n >= 2) AS multi FROM m GROUP BY 1
), days AS (
  SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d
)
SELECT days.day, CAST(COALESCE(priced, 0) AS BIGINT) AS priced_minutes, CAST(COALESCE(zeros, 0) AS BIGINT) AS zero_minutes,
  CAST(COALESCE(multi, 0) AS BIGINT) AS multi_row_minutes,
  CAST(1440 - COALESCE(priced, 0) - COALESCE(zeros, 0) AS BIGINT) AS missing_minutes
FROM days LEFT JOIN d ON d.day = days.day
