-- Network-wide daily rows, senders, exact fees and failures.
SELECT CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS tx_rows, CAST(count(DISTINCT "from") AS BIGINT) AS senders,
  CAST(sum(CAST(gas_used AS HUGEINT) * gas_price) AS DECIMAL(38,0)) AS fee_wei, CAST(CAST((sum(CAST(gas_used AS HUGEINT) * gas_price) + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS fee_eth,
  CAST(count(*) FILTER (WHERE NOT success) AS BIGINT) AS failed_rows
FROM transactions GROUP BY 1
