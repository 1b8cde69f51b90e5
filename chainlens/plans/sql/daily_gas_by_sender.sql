-- Exact daily and running fees in wei per sender.
WITH daily AS (
  SELECT "from" AS wallet, CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS tx_rows,
         sum(CAST(gas_used AS HUGEINT) * gas_price) AS wei
  FROM transactions GROUP BY 1, 2
)
SELECT wallet, day, tx_rows, CAST(wei AS DECIMAL(38,0)) AS fee_wei,
  CAST(sum(wei) OVER (PARTITION BY wallet ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,0)) AS cumulative_fee_wei
FROM daily
