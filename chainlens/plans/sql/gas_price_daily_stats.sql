-- Daily min, mean and max gas price and zero and unknown price counts.
SELECT CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, min(gas_price) AS min_gas_price, avg(gas_price) AS mean_gas_price,
  max(gas_price) AS max_gas_price, CAST(count(*) FILTER (WHERE gas_price = 0) AS BIGINT) AS zero_price_rows,
  CAST(count(*) FILTER (WHERE gas_price IS NULL) AS BIGINT) AS null_price_rows
FROM transactions GROUP BY 1
