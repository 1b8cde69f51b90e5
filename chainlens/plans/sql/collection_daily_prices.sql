-- Per base collection and UTC day: distinct sales, items, and the lowest, mean and highest
-- USD price per item (USD amount over number of items), with the USD volume.
WITH t AS (
  SELECT DISTINCT tx_hash, sub_tx_trade_id, block_time, nft_contract_address, number_of_items,
         amount_usd
  FROM nft_trades WHERE blockchain = 'base'
), priced AS (
  SELECT *, CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day,
         amount_usd / CAST(nullif(number_of_items, 0) AS DOUBLE) AS per_item
  FROM t
), daily AS (
  SELECT nft_contract_address, day, CAST(count(*) AS BIGINT) AS sales,
         CAST(sum(number_of_items) AS BIGINT) AS items,
         min(per_item) AS floor_usd, avg(per_item) AS mean_usd, max(per_item) AS top_usd,
         sum(amount_usd) AS usd_volume
  FROM priced GROUP BY nft_contract_address, day
), names AS (
  SELECT contract_address, name FROM nft_collections WHERE blockchain = 'base'
)
SELECT d.nft_contract_address, coalesce(n.name, 'Unknown Collection') AS collection_name, d.day,
  d.sales, d.items, d.floor_usd, d.mean_usd, d.top_usd, d.usd_volume
FROM daily d LEFT JOIN names n ON d.nft_contract_address = n.contract_address
