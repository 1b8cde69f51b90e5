-- SELL and BUY rows of every base trade.
WITH base AS (SELECT * FROM nft_trades WHERE blockchain = 'base')
SELECT seller AS wallet, 'SELL' AS direction, block_time AT TIME ZONE 'UTC' AS block_time, block_date, tx_hash,
  sub_tx_trade_id, project, nft_contract_address, token_id, currency_contract, amount_original, amount_usd
FROM base
UNION ALL
SELECT buyer, 'BUY', block_time AT TIME ZONE 'UTC', block_date, tx_hash, sub_tx_trade_id, project,
  nft_contract_address, token_id, currency_contract, amount_original, amount_usd
FROM base WHERE buyer <> seller
