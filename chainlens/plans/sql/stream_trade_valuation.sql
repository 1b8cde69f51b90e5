-- Each distinct base trade valued once at its exact minute's WETH price.
WITH t AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY blockchain, tx_hash, sub_tx_trade_id) AS k FROM nft_trades
                 WHERE blockchain = 'base') WHERE k = 1
)
SELECT t.tx_hash, t.sub_tx_trade_id, t.block_time AT TIME ZONE 'UTC' AS block_time, t.amount_usd,
  p.price AS eth_usd_price, t.amount_usd / NULLIF(p.price, 0) AS amount_eth,
  COALESCE(k.symbol, 'ETH') AS original_currency
FROM t
LEFT JOIN (SELECT minute, price FROM prices WHERE blockchain = 'base' AND symbol = 'WETH') p
  ON p.minute = date_trunc('minute', t.block_time)
LEFT JOIN (SELECT contract_address, symbol FROM erc20_tokens WHERE blockchain = 'base') k
  ON k.contract_address = t.currency_contract
