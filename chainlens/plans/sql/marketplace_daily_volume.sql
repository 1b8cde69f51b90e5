-- Daily trades, volume and distinct traders per chain and marketplace.
WITH v AS (
  SELECT blockchain, project, block_date AS day, CAST(count(*) AS BIGINT) AS trade_rows, sum(amount_usd) AS usd_volume
  FROM nft_trades GROUP BY 1, 2, 3
), tr AS (
  SELECT blockchain, project, day, CAST(count(DISTINCT a) AS BIGINT) AS traders FROM (
    SELECT blockchain, project, block_date AS day, seller AS a FROM nft_trades
    UNION ALL SELECT blockchain, project, block_date, buyer FROM nft_trades) GROUP BY 1, 2, 3
)
SELECT v.blockchain, v.project, v.day, v.trade_rows, v.usd_volume, tr.traders
FROM v JOIN tr ON tr.blockchain = v.blockchain AND tr.project = v.project AND tr.day = v.day
