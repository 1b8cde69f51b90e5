-- Monthly cohorts of senders and how many of them were active in every later month.
WITH a AS (
  SELECT DISTINCT "from" AS wallet, CAST(date_trunc('month', block_time AT TIME ZONE 'UTC') AS DATE) AS m FROM transactions
), c AS (SELECT wallet, min(m) AS cohort FROM a GROUP BY wallet
), months AS (SELECT CAST(unnest(generate_series(min(m), max(m), INTERVAL 1 MONTH)) AS DATE) AS m FROM a
), sizes AS (SELECT cohort, count(*) AS n FROM c GROUP BY cohort
), hits AS (SELECT cohort, m, count(*) AS k FROM a JOIN c USING (wallet) GROUP BY ALL)
SELECT s.cohort AS cohort_month, CAST(date_diff('month', s.cohort, months.m) AS INT) AS months_since,
  n AS cohort_wallets, coalesce(k, 0) AS active_wallets, coalesce(k, 0) / n AS retention
FROM sizes s JOIN months ON months.m >= s.cohort LEFT JOIN hits h ON h.cohort = s.cohort AND h.m = months.m
