-- Stored per-wallet daily gas after merging every batch.
WITH t AS (SELECT DISTINCT * FROM transactions)
SELECT "from" AS wallet, CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS tx_count,
  CAST(sum(CAST(gas_used AS HUGEINT) * gas_price) AS DECIMAL(38,0)) AS fee_wei
FROM t GROUP BY 1, 2
