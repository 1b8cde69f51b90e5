-- Daily and running outbound NFT transfer rows of the busiest NFT sender, 'All Time'.
WITH sent AS (
  SELECT "from" AS f, evt_block_time AS time FROM erc721_transfers
  UNION ALL SELECT "from", evt_block_time FROM erc1155_single
), wallet AS (
  SELECT f AS w FROM sent WHERE f IS NOT NULL GROUP BY f ORDER BY count(*) DESC, f LIMIT 1
), daily AS (
  SELECT CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n
  FROM sent JOIN wallet ON sent.f = wallet.w
  WHERE time AT TIME ZONE 'UTC' >= TIMESTAMP '2023-06-15 00:00:00'
  GROUP BY 1
)
SELECT strftime(day, '%Y/%m/%d') AS date, n AS nfts_sold_daily,
  CAST(sum(n) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS nfts_sold_total
FROM daily ORDER BY day DESC
