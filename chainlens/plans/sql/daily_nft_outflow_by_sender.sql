-- Daily and running outbound single NFT transfers per sender.
WITH sent AS (
  SELECT "from" AS wallet, evt_block_time AS time FROM erc721_transfers
  UNION ALL SELECT "from", evt_block_time FROM erc1155_single
), daily AS (
  SELECT wallet, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS n FROM sent GROUP BY 1, 2
)
SELECT wallet, day, n AS nfts_out,
  CAST(sum(n) OVER (PARTITION BY wallet ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS nfts_out_total
FROM daily
