-- Daily and running activity counts of the busiest sender, 'All Time'.
WITH wallet AS (
  SELECT "from" AS w FROM transactions GROUP BY "from" ORDER BY count(*) DESC, "from" LIMIT 1
), ev AS (
  SELECT 'tx' AS kind, "from" AS f, "to" AS t, block_time AS time FROM transactions
  UNION ALL SELECT 'internal', "from", "to", block_time FROM traces WHERE success
  UNION ALL SELECT 'erc20', "from", "to", evt_block_time FROM erc20_transfers
  UNION ALL SELECT 'erc721', "from", "to", evt_block_time FROM erc721_transfers
  UNION ALL SELECT 'erc1155', "from", "to", evt_block_time FROM erc1155_single
  UNION ALL SELECT 'erc1155', "from", "to", evt_block_time FROM erc1155_batch
), daily AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day,
    CAST(count(*) FILTER (WHERE kind = 'tx') AS BIGINT) AS tx_count,
    CAST(count(*) FILTER (WHERE kind = 'internal') AS BIGINT) AS internal_count,
    CAST(count(*) FILTER (WHERE kind = 'erc20') AS BIGINT) AS erc20_transfer_count,
    CAST(count(*) FILTER (WHERE kind = 'erc721') AS BIGINT) AS erc721_transfer_count,
    CAST(count(*) FILTER (WHERE kind = 'erc1155') AS BIGINT) AS erc1155_transfer_count
  FROM ev JOIN wallet ON (ev.f = wallet.w OR ev.t = wallet.w)
  WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-06-15 00:00:00'
  GROUP BY 1
)
SELECT strftime(day, '%Y/%m/%d') AS date, tx_count, internal_count, erc20_transfer_count,
  erc721_transfer_count, erc1155_transfer_count,
  CAST(sum(tx_count) OVER w AS BIGINT) AS cum_tx,
  CAST(sum(internal_count) OVER w AS BIGINT) AS cum_internal,
  CAST(sum(erc20_transfer_count) OVER w AS BIGINT) AS cum_erc20,
  CAST(sum(erc721_transfer_count) OVER w AS BIGINT) AS cum_erc721,
  CAST(sum(erc1155_transfer_count) OVER w AS BIGINT) AS cum_erc1155,
  tx_count + internal_count + erc20_transfer_count + erc721_transfer_count + erc1155_transfer_count AS daily_total,
  CAST(sum(tx_count + internal_count + erc20_transfer_count + erc721_transfer_count + erc1155_transfer_count) OVER w AS BIGINT) AS cum_total
FROM daily
WINDOW w AS (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
ORDER BY day DESC
