-- The daily gas report for every valid request.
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
daily AS (
  SELECT "from" AS wallet, CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day,
         sum(CAST(gas_used AS HUGEINT) * gas_price) AS wei
  FROM transactions GROUP BY 1, 2
), per AS (
  SELECT r.request_id, d.day, d.wei,
    sum(d.wei) OVER (PARTITION BY r.request_id ORDER BY d.day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM req r JOIN daily d ON d.wallet = r.wallet AND d.day >= r.calendar_start
)
SELECT request_id, strftime(day, '%Y/%m/%d') AS date, CAST(CAST((wei + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS daily_gas_eth,
       CAST(CAST((cum + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS cumulative_gas_eth
FROM per
