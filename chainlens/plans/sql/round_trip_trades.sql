-- Base NFT trades whose next trade of the same token (by time, block, hash, trade id) is
-- the buyer selling it straight back to the seller; self-trades are left out.
WITH t AS (
  SELECT DISTINCT tx_hash, sub_tx_trade_id, block_time, block_number, project,
         nft_contract_address, token_id, seller, buyer, amount_usd
  FROM nft_trades WHERE blockchain = 'base'
), n AS (
  SELECT *,
    lead(seller) OVER w AS n_seller, lead(buyer) OVER w AS n_buyer,
    lead(project) OVER w AS n_project, lead(block_time) OVER w AS n_time,
    lead(tx_hash) OVER w AS n_tx_hash, lead(amount_usd) OVER w AS n_amount_usd
  FROM t
  WINDOW w AS (PARTITION BY nft_contract_address, token_id
               ORDER BY block_time, block_number, tx_hash, sub_tx_trade_id)
)
SELECT nft_contract_address, token_id, seller, buyer, project, block_time, tx_hash, amount_usd,
  n_project AS return_project, n_time AS return_time, n_tx_hash AS return_tx_hash,
  n_amount_usd AS return_amount_usd,
  (epoch_us(n_time) - epoch_us(block_time)) / 3600000000.0 AS hours_apart
FROM n
WHERE seller <> buyer AND n_seller = buyer AND n_buyer = seller
