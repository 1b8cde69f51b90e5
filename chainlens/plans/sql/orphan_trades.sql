-- Base trades whose transaction is missing.
SELECT t.tx_hash, t.sub_tx_trade_id, t.block_time AT TIME ZONE 'UTC' AS block_time, t.seller, t.buyer
FROM nft_trades t WHERE t.blockchain = 'base' AND NOT EXISTS (SELECT 1 FROM transactions x WHERE x.hash = t.tx_hash)
