-- Every minted ERC-721 token (first transfer from the all-zero address in chain order) with
-- its earliest base trade in the mint's block or later, and whether the minter sold it.
WITH mints AS (
  SELECT contract_address AS nft_contract_address, token_id, evt_block_number AS mint_block,
         evt_block_time AS mint_time, "to" AS minter
  FROM erc721_transfers
  WHERE "from" = '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB
  QUALIFY row_number() OVER (PARTITION BY contract_address, token_id
                             ORDER BY evt_block_number, evt_index, evt_tx_hash) = 1
), t AS (
  SELECT DISTINCT tx_hash, sub_tx_trade_id, block_time, block_number, nft_contract_address,
         token_id, seller, buyer, amount_usd
  FROM nft_trades WHERE blockchain = 'base'
), first AS (
  SELECT t.* FROM t JOIN mints m USING (nft_contract_address, token_id)
  WHERE t.block_number >= m.mint_block
  QUALIFY row_number() OVER (PARTITION BY t.nft_contract_address, t.token_id
                             ORDER BY t.block_time, t.block_number, t.tx_hash,
                                      t.sub_tx_trade_id) = 1
)
SELECT m.nft_contract_address, m.token_id, m.minter, m.mint_time, f.block_time AS sale_time,
  f.tx_hash AS sale_tx_hash, f.seller, f.buyer, f.amount_usd,
  (epoch_us(f.block_time) - epoch_us(m.mint_time)) / 3600000000.0 AS hours_to_sale,
  CASE WHEN f.tx_hash IS NOT NULL THEN f.seller = m.minter END AS sold_by_minter
FROM mints m LEFT JOIN first f USING (nft_contract_address, token_id)
