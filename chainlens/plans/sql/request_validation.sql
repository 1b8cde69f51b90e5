-- Every request parsed: wallet bytes, validity, as_of and both period starts.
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
)
SELECT request_id, wallet, wallet IS NOT NULL AS valid, as_of_used, calendar_start, fixed_start,
       COALESCE(top_n >= 0, false) AS top_n_ok
FROM checked
