-- Exact repeated rows per raw table.
WITH c AS (
  SELECT 'transactions' AS table_name, (SELECT count(*) FROM transactions) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM transactions)) AS distinct_rows
  UNION ALL SELECT 'traces' AS table_name, (SELECT count(*) FROM traces) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM traces)) AS distinct_rows
  UNION ALL SELECT 'erc20_transfers' AS table_name, (SELECT count(*) FROM erc20_transfers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erc20_transfers)) AS distinct_rows
  UNION ALL SELECT 'erc721_transfers' AS table_name, (SELECT count(*) FROM erc721_transfers) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erc721_transfers)) AS distinct_rows
  UNION ALL SELECT 'erc1155_single' AS table_name, (SELECT count(*) FROM erc1155_single) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erc1155_single)) AS distinct_rows
  UNION ALL SELECT 'erc1155_batch' AS table_name, (SELECT count(*) FROM erc1155_batch) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erc1155_batch)) AS distinct_rows
  UNION ALL SELECT 'nft_trades' AS table_name, (SELECT count(*) FROM nft_trades) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM nft_trades)) AS distinct_rows
  UNION ALL SELECT 'prices' AS table_name, (SELECT count(*) FROM prices) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM prices)) AS distinct_rows
  UNION ALL SELECT 'erc20_tokens' AS table_name, (SELECT count(*) FROM erc20_tokens) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM erc20_tokens)) AS distinct_rows
  UNION ALL SELECT 'nft_collections' AS table_name, (SELECT count(*) FROM nft_collections) AS rows, (SELECT count(*) FROM (SELECT DISTINCT * FROM nft_collections)) AS distinct_rows
)
SELECT table_name, CAST(rows AS BIGINT) AS rows, CAST(distinct_rows AS BIGINT) AS distinct_rows, CAST(rows - distinct_rows AS BIGINT) AS repeats FROM c
