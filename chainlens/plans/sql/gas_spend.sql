-- Daily and running gas of the busiest sender, 'All Time'.
WITH wallet AS (
  SELECT "from" AS w FROM transactions GROUP BY "from" ORDER BY count(*) DESC, "from" LIMIT 1
), daily AS (
  SELECT CAST(t.block_time AT TIME ZONE 'UTC' AS DATE) AS day,
         sum(CAST(t.gas_used AS HUGEINT) * t.gas_price) AS wei
  FROM transactions t JOIN wallet ON t."from" = wallet.w
  WHERE t.block_time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-06-15 00:00:00'
  GROUP BY 1
), run AS (
  SELECT day, wei, sum(wei) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM daily
)
SELECT strftime(day, '%Y/%m/%d') AS date, CAST(CAST((wei + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS daily_gas_eth,
       CAST(CAST((cum + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS cumulative_gas_eth
FROM run ORDER BY day DESC
