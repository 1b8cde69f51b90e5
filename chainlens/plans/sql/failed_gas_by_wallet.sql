-- Per sender: distinct transactions, failed ones, exact fees and the failed part of them.
WITH tx AS (
  SELECT DISTINCT hash, "from", gas_used, gas_price, success FROM transactions
), per AS (
  SELECT "from" AS wallet, CAST(count(*) AS BIGINT) AS transactions,
         CAST(count(*) FILTER (WHERE success = false) AS BIGINT) AS failed_transactions,
         sum(CAST(gas_used AS HUGEINT) * gas_price) AS wei,
         coalesce(sum(CAST(gas_used AS HUGEINT) * gas_price) FILTER (WHERE success = false), 0) AS failed_wei
  FROM tx GROUP BY "from"
)
SELECT wallet, transactions, failed_transactions,
  CAST(wei AS DECIMAL(38,0)) AS fee_wei, CAST(failed_wei AS DECIMAL(38,0)) AS failed_fee_wei,
  CAST(CAST((failed_wei + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS failed_gas_eth,
  CAST(failed_wei AS DOUBLE) / nullif(CAST(wei AS DOUBLE), 0) AS failed_fee_share
FROM per
