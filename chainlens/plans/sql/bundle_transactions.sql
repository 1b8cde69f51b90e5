-- Transactions holding more than one base trade row.
SELECT tx_hash, CAST(count(*) AS BIGINT) AS trade_rows, CAST(count(DISTINCT sub_tx_trade_id) AS BIGINT) AS distinct_trades,
  CAST(count(DISTINCT buyer) AS BIGINT) AS buyers, CAST(count(DISTINCT seller) AS BIGINT) AS sellers,
  sum(amount_usd) AS usd_total
FROM nft_trades WHERE blockchain = 'base' GROUP BY tx_hash HAVING count(*) >= 2
