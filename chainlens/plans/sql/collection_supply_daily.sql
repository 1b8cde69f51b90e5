-- Units of every NFT collection minted (from the all-zero address) and burnt (to the
-- all-zero or 0x...dead address) per UTC day, and the supply all mints minus burns leave.
WITH t721 AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, evt_block_time, "from", "to"
  FROM erc721_transfers
), single AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, evt_block_time, id, "from", "to", value
  FROM erc1155_single
), batch AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, evt_block_time, "from", "to", ids,
         "values"
  FROM erc1155_batch
), moves AS (
  SELECT contract_address, evt_block_time, "from", "to", CAST(1 AS BIGINT) AS units FROM t721
  UNION ALL
  SELECT contract_address, evt_block_time, "from", "to", value FROM single WHERE id IS NOT NULL
  UNION ALL
  SELECT contract_address, evt_block_time, "from", "to", TRY_CAST(trim(v) AS BIGINT)
  FROM (SELECT contract_address, evt_block_time, "from", "to",
               unnest(string_split(ids, ',')) AS i, unnest(string_split("values", ',')) AS v
        FROM batch)
  WHERE trim(i) IS NOT NULL
), flagged AS (
  SELECT contract_address, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day, units,
    "from" = '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB AS is_mint,
    "to" IN ('\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB,
             '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\xDE\xAD'::BLOB) AS is_burn
  FROM moves
), daily AS (
  SELECT contract_address, day,
    CAST(coalesce(sum(CASE WHEN is_mint THEN units END), 0) AS BIGINT) AS minted,
    CAST(coalesce(sum(CASE WHEN is_burn THEN units END), 0) AS BIGINT) AS burnt
  FROM flagged WHERE is_mint OR is_burn
  GROUP BY contract_address, day
), names AS (
  SELECT contract_address, name FROM nft_collections WHERE blockchain = 'base'
)
SELECT d.contract_address AS nft_contract_address,
  coalesce(n.name, 'Unknown Collection') AS collection_name, d.day, d.minted, d.burnt,
  CAST(sum(d.minted - d.burnt) OVER (PARTITION BY d.contract_address ORDER BY d.day
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
    AS supply
FROM daily d LEFT JOIN names n ON d.contract_address = n.contract_address
