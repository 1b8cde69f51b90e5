-- The daily activity report for every valid request.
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
ev AS (
  SELECT 'tx' AS kind, "from" AS f, "to" AS t, block_time AS time FROM transactions
  UNION ALL SELECT 'internal', "from", "to", block_time FROM traces WHERE success
  UNION ALL SELECT 'erc20', "from", "to", evt_block_time FROM erc20_transfers
  UNION ALL SELECT 'erc721', "from", "to", evt_block_time FROM erc721_transfers
  UNION ALL SELECT 'erc1155', "from", "to", evt_block_time FROM erc1155_single
  UNION ALL SELECT 'erc1155', "from", "to", evt_block_time FROM erc1155_batch
), parties AS (
  SELECT f AS wallet, kind, time FROM ev WHERE f IS NOT NULL
  UNION ALL SELECT t, kind, time FROM ev WHERE t IS NOT NULL AND (f IS NULL OR t <> f)
), daily AS (
  SELECT wallet, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
    CAST(count(*) FILTER (WHERE kind = 'tx') AS BIGINT) AS tx_count,
    CAST(count(*) FILTER (WHERE kind = 'internal') AS BIGINT) AS internal_count,
    CAST(count(*) FILTER (WHERE kind = 'erc20') AS BIGINT) AS erc20_transfer_count,
    CAST(count(*) FILTER (WHERE kind = 'erc721') AS BIGINT) AS erc721_transfer_count,
    CAST(count(*) FILTER (WHERE kind = 'erc1155') AS BIGINT) AS erc1155_transfer_count
  FROM parties GROUP BY 1, 2
), per AS (
  SELECT r.request_id, d.* FROM req r JOIN daily d ON d.wallet = r.wallet AND d.day >= r.calendar_start
)
SELECT request_id, strftime(day, '%Y/%m/%d') AS date, tx_count, internal_count, erc20_transfer_count,
  erc721_transfer_count, erc1155_transfer_count,
  CAST(sum(tx_count) OVER w AS BIGINT) AS cum_tx,
  CAST(sum(internal_count) OVER w AS BIGINT) AS cum_internal,
  CAST(sum(erc20_transfer_count) OVER w AS BIGINT) AS cum_erc20,
  CAST(sum(erc721_transfer_count) OVER w AS BIGINT) AS cum_erc721,
  CAST(sum(erc1155_transfer_count) OVER w AS BIGINT) AS cum_erc1155,
  tx_count + internal_count + erc20_transfer_count + erc721_transfer_count + erc1155_transfer_count AS daily_total,
  CAST(sum(tx_count + internal_count + erc20_transfer_count + erc721_transfer_count + erc1155_transfer_count) OVER w AS BIGINT) AS cum_total
FROM per
WINDOW w AS (PARTITION BY request_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
