-- NFT transfers that left each wallet and day, by the first reason that fits.
WITH ev AS (
  SELECT DISTINCT 1 AS kind, evt_tx_hash, evt_index, contract_address, token_id, "from", "to", evt_block_time FROM erc721_transfers
  UNION ALL
  SELECT DISTINCT 2, evt_tx_hash, evt_index, contract_address, id, "from", "to", evt_block_time FROM erc1155_single
), named AS (
  SELECT "from" AS wallet, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day, CASE
    WHEN EXISTS (SELECT 1 FROM nft_trades t WHERE t.blockchain = 'base' AND t.tx_hash = evt_tx_hash AND t.seller = "from"
      AND t.nft_contract_address = contract_address AND t.token_id = ev.token_id) THEN 'sold'
    WHEN "from" = "to" THEN 'self_moved'
    WHEN hex("to") IN (repeat('00', 20), repeat('00', 18) || 'DEAD') THEN 'burnt' ELSE 'given' END AS reason
  FROM ev WHERE hex("from") <> repeat('00', 20)
)
SELECT wallet, day, count(*) FILTER (reason = 'sold') AS sold, count(*) FILTER (reason = 'self_moved') AS self_moved,
  count(*) FILTER (reason = 'burnt') AS burnt, count(*) FILTER (reason = 'given') AS given
FROM named GROUP BY wallet, day
