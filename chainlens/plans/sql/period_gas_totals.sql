-- Per valid request, the wallet's gas in each standard period at its as_of.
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
  SELECT r.request_id,
    COALESCE(sum(d.wei) FILTER (WHERE d.day >= CAST(r.as_of_used - INTERVAL 7 DAY AS DATE)), 0) AS w1,
    COALESCE(sum(d.wei) FILTER (WHERE d.day >= CAST(r.as_of_used - INTERVAL 1 MONTH AS DATE)), 0) AS w2,
    COALESCE(sum(d.wei) FILTER (WHERE d.day >= CAST(r.as_of_used - INTERVAL 3 MONTH AS DATE)), 0) AS w3,
    COALESCE(sum(d.wei) FILTER (WHERE d.day >= CAST(r.as_of_used - INTERVAL 1 YEAR AS DATE)), 0) AS w4,
    COALESCE(sum(d.wei) FILTER (WHERE d.day >= DATE '2023-06-15'), 0) AS w5
  FROM req r LEFT JOIN daily d ON d.wallet = r.wallet
  GROUP BY r.request_id
)
SELECT request_id, CAST(CAST((w1 + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS week_gas_eth, CAST(CAST((w2 + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS month_gas_eth,
  CAST(CAST((w3 + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS three_months_gas_eth, CAST(CAST((w4 + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS year_gas_eth, CAST(CAST((w5 + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS all_time_gas_eth
FROM per
