-- Daily trades, items, volume and traders per base collection.
SELECT nft_contract_address, block_date AS day, CAST(count(*) AS BIGINT) AS trade_rows,
  CAST(sum(number_of_items) AS BIGINT) AS items, sum(amount_usd) AS usd_volume,
  CAST(count(DISTINCT buyer) AS BIGINT) AS buyers, CAST(count(DISTINCT seller) AS BIGINT) AS sellers,
  CAST(count(*) FILTER (WHERE seller = buyer) AS BIGINT) AS self_trade_rows
FROM nft_trades WHERE blockchain = 'base' GROUP BY 1, 2
