-- Symbols shared by several contracts on one chain.
WITH seen AS (
  SELECT blockchain, symbol, contract_address FROM erc20_tokens
  UNION SELECT blockchain, symbol, contract_address FROM prices
), listed AS (SELECT DISTINCT blockchain, contract_address FROM erc20_tokens)
SELECT s.blockchain, s.symbol, CAST(count(*) AS BIGINT) AS contracts, CAST(count(l.contract_address) AS BIGINT) AS listed_contracts
FROM seen s LEFT JOIN listed l ON l.blockchain = s.blockchain AND l.contract_address = s.contract_address
GROUP BY s.blockchain, s.symbol HAVING count(*) >= 2
