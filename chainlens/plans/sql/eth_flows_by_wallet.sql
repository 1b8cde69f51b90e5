-- Daily native ETH per wallet in wei: received and sent by successful transactions, fees
-- paid on every sent transaction, and received minus sent minus fees.
WITH tx AS (
  SELECT DISTINCT hash, block_time, "from", "to", value, gas_used, gas_price, success
  FROM transactions
), legs AS (
  SELECT "from" AS wallet, CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, 0 AS n_in,
         1 AS n_out, CAST(0 AS DECIMAL(38,0)) AS amt_in,
         CASE WHEN success THEN value ELSE 0 END AS amt_out,
         CAST(CAST(gas_used AS HUGEINT) * CAST(gas_price AS HUGEINT) AS DECIMAL(38,0)) AS fee
  FROM tx WHERE "from" IS NOT NULL
  UNION ALL
  SELECT "to", CAST(block_time AT TIME ZONE 'UTC' AS DATE), 1, 0, value, 0, 0
  FROM tx WHERE success AND "to" IS NOT NULL
)
SELECT wallet, day, CAST(sum(n_in) AS BIGINT) AS transactions_in,
  CAST(sum(n_out) AS BIGINT) AS transactions_out,
  CAST(sum(amt_in) AS DECIMAL(38,0)) AS received_wei,
  CAST(sum(amt_out) AS DECIMAL(38,0)) AS sent_wei,
  CAST(coalesce(sum(fee), 0) AS DECIMAL(38,0)) AS fee_wei,
  CAST(sum(amt_in) - sum(amt_out) - coalesce(sum(fee), 0) AS DECIMAL(38,0)) AS net_wei
FROM legs GROUP BY wallet, day
