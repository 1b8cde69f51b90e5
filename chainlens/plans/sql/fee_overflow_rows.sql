-- Transactions whose exact fee exceeds the signed 64-bit range.
SELECT hash, "from", block_time AT TIME ZONE 'UTC' AS block_time, CAST(CAST(gas_used AS HUGEINT) * gas_price AS DECIMAL(38,0)) AS fee_wei
FROM transactions WHERE CAST(gas_used AS HUGEINT) * gas_price > 9223372036854775807
