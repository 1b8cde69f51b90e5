-- Base trades with four signs of wash trading, each looked up among all other trades.
WITH t AS (SELECT DISTINCT * FROM nft_trades WHERE blockchain = 'base'
), funder AS (
  SELECT "to" AS wallet, arg_min("from", (block_time, hash)) AS funder
  FROM transactions WHERE success AND value > 0 AND "to" <> "from" GROUP BY "to"
), flags AS (
  SELECT tx_hash, sub_tx_trade_id, seller = buyer AS self_trade,
    seller <> buyer AND EXISTS (SELECT 1 FROM t o WHERE o.nft_contract_address = t.nft_contract_address
      AND o.token_id = t.token_id AND o.seller = t.buyer AND o.buyer = t.seller) AS traded_back,
    token_standard = 'erc721'
      AND count(*) OVER (PARTITION BY nft_contract_address, token_id, buyer) >= 3 AS bought_repeatedly,
    seller <> buyer AND coalesce(s.funder = buyer OR b.funder = seller OR s.funder = b.funder, false) AS linked_funding
  FROM t LEFT JOIN funder s ON s.wallet = seller LEFT JOIN funder b ON b.wallet = buyer
)
SELECT *, self_trade OR traded_back OR bought_repeatedly OR linked_funding AS is_wash FROM flags
