-- Single NFT transfers of both standards in one table.
SELECT 'ERC721' AS standard, contract_address, evt_tx_hash, evt_block_time AT TIME ZONE 'UTC' AS evt_block_time,
  evt_block_date, "from", "to", token_id, CAST(1 AS BIGINT) AS quantity FROM erc721_transfers
UNION ALL
SELECT 'ERC1155', contract_address, evt_tx_hash, evt_block_time AT TIME ZONE 'UTC', evt_block_date, "from", "to",
  id, CAST(value AS BIGINT) FROM erc1155_single
