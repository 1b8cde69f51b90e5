-- Base trades the ledger cannot value, with the reason.
WITH q AS (
  SELECT minute, max(CASE WHEN price <> 0 THEN 1 ELSE 0 END) AS usable FROM prices
  WHERE blockchain = 'base' AND symbol = 'WETH' GROUP BY minute
), r AS (
  SELECT t.tx_hash, t.sub_tx_trade_id, t.block_time AT TIME ZONE 'UTC' AS block_time,
    CASE WHEN q.minute IS NULL THEN 'no_price' WHEN q.usable = 0 THEN 'zero_price'
         WHEN t.amount_usd IS NULL THEN 'no_usd' END AS reason
  FROM nft_trades t LEFT JOIN q ON q.minute = date_trunc('minute', t.block_time)
  WHERE t.blockchain = 'base'
)
SELECT * FROM r WHERE reason IS NOT NULL
