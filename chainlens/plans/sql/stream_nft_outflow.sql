-- Final per-address daily outbound NFT events, each distinct event once.
WITH e AS (
  SELECT DISTINCT 'erc721' AS src, evt_tx_hash, evt_index, "from" AS wallet, evt_block_time AS time FROM erc721_transfers
  UNION SELECT DISTINCT 'erc1155', evt_tx_hash, evt_index, "from", evt_block_time FROM erc1155_single
)
SELECT wallet, CAST(time AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS nfts_out FROM e GROUP BY 1, 2
