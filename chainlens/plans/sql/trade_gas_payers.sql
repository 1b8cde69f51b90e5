-- Payer, role and gas of every transaction holding base trades.
WITH base AS (SELECT tx_hash, seller, buyer FROM nft_trades WHERE blockchain = 'base'),
counts AS (SELECT tx_hash, CAST(count(*) AS BIGINT) AS trade_rows,
  list(seller) AS sellers, list(buyer) AS buyers FROM base GROUP BY tx_hash)
SELECT x.hash AS tx_hash, x."from" AS payer, c.trade_rows,
  CASE WHEN list_contains(c.sellers, x."from") THEN 'seller'
       WHEN list_contains(c.buyers, x."from") THEN 'buyer' ELSE 'other' END AS payer_role,
  CAST(CAST(gas_used AS HUGEINT) * gas_price AS DOUBLE) / 1e18 AS gas_eth
FROM transactions x JOIN counts c ON c.tx_hash = x.hash
