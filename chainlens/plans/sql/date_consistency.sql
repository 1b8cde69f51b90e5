-- Rows whose date is not the UTC day of their time, per fact table.
SELECT 'transactions' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST(count(*) FILTER (WHERE CAST(block_time AT TIME ZONE 'UTC' AS DATE) <> block_date) AS BIGINT) AS mismatched FROM transactions
UNION ALL SELECT 'traces', count(*), count(*) FILTER (WHERE CAST(block_time AT TIME ZONE 'UTC' AS DATE) <> block_date) FROM traces
UNION ALL SELECT 'erc20_transfers', count(*), count(*) FILTER (WHERE CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) <> evt_block_date) FROM erc20_transfers
UNION ALL SELECT 'erc721_transfers', count(*), count(*) FILTER (WHERE CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) <> evt_block_date) FROM erc721_transfers
UNION ALL SELECT 'erc1155_single', count(*), count(*) FILTER (WHERE CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) <> evt_block_date) FROM erc1155_single
UNION ALL SELECT 'erc1155_batch', count(*), count(*) FILTER (WHERE CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) <> evt_block_date) FROM erc1155_batch
UNION ALL SELECT 'nft_trades', count(*), count(*) FILTER (WHERE CAST(block_time AT TIME ZONE 'UTC' AS DATE) <> block_date) FROM nft_trades
