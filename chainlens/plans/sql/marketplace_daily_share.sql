-- Each marketplace's share of distinct base NFT trades and of USD volume per UTC day.
WITH t AS (
  SELECT DISTINCT tx_hash, sub_tx_trade_id, block_time, project, amount_usd
  FROM nft_trades WHERE blockchain = 'base'
), daily AS (
  SELECT CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day, project,
         CAST(count(*) AS BIGINT) AS trades, sum(amount_usd) AS usd_volume
  FROM t GROUP BY day, project
)
SELECT day, project, trades, usd_volume,
  trades / sum(trades) OVER (PARTITION BY day) AS trade_share,
  usd_volume / nullif(sum(usd_volume) OVER (PARTITION BY day), 0.0) AS volume_share
FROM daily
