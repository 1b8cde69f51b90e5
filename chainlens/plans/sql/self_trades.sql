-- Wallets trading NFTs with themselves on base.
SELECT seller AS wallet, CAST(count(*) AS BIGINT) AS self_trade_rows, sum(amount_usd) AS usd_volume,
  min(block_time) AT TIME ZONE 'UTC' AS first_time, max(block_time) AT TIME ZONE 'UTC' AS last_time
FROM nft_trades WHERE blockchain = 'base' AND seller = buyer GROUP BY seller
