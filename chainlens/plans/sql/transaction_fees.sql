-- Fee of every transaction in wei, in ETH and rounded to 6 decimals.
SELECT hash, "from", block_date, CAST(CAST(gas_used AS HUGEINT) * gas_price AS DECIMAL(38,0)) AS fee_wei,
  CAST(CAST(gas_used AS HUGEINT) * gas_price AS DOUBLE) / 1e18 AS fee_eth, CAST(CAST((CAST(gas_used AS HUGEINT) * gas_price + 500000000000) // 1000000000000 AS DECIMAL(38,0)) * CAST(0.000001 AS DECIMAL(18,6)) AS DECIMAL(18,6)) AS fee_eth_6dp
FROM transactions
