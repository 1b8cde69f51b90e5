-- Current distinct holders per NFT collection: ERC-721 owners by last transfer in chain
-- order, ERC-1155 addresses with a positive balance; burn addresses hold nothing.
WITH t721 AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, evt_block_number, token_id, "to"
  FROM erc721_transfers
), owners AS (
  SELECT contract_address, "to" AS holder FROM t721
  QUALIFY row_number() OVER (PARTITION BY contract_address, token_id
                             ORDER BY evt_block_number DESC, evt_index DESC, evt_tx_hash DESC) = 1
), single AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, id, "from", "to", value
  FROM erc1155_single
), batch AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, "from", "to", ids, "values"
  FROM erc1155_batch
), moves AS (
  SELECT contract_address, id, "from", "to", value FROM single
  UNION ALL
  SELECT contract_address, trim(i) AS id, "from", "to", TRY_CAST(trim(v) AS BIGINT) AS value
  FROM (SELECT contract_address, "from", "to",
               unnest(string_split(ids, ',')) AS i, unnest(string_split("values", ',')) AS v
        FROM batch)
), legs AS (
  SELECT contract_address, id, "to" AS holder, value AS delta FROM moves
  WHERE id IS NOT NULL AND "to" IS NOT NULL
  UNION ALL
  SELECT contract_address, id, "from", -value FROM moves
  WHERE id IS NOT NULL AND "from" IS NOT NULL
), balances AS (
  SELECT contract_address, id, holder, sum(delta) AS balance FROM legs
  GROUP BY contract_address, id, holder
), held AS (
  SELECT contract_address, holder FROM owners
  UNION ALL
  SELECT contract_address, CASE WHEN balance > 0 THEN holder END FROM balances
), names AS (
  SELECT contract_address, name FROM nft_collections WHERE blockchain = 'base'
)
SELECT h.contract_address AS nft_contract_address,
  coalesce(n.name, 'Unknown Collection') AS collection_name,
  CAST(count(DISTINCT CASE WHEN h.holder NOT IN ('\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB,
                                                   '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\xDE\xAD'::BLOB)
                           THEN h.holder END) AS BIGINT) AS holders
FROM held h LEFT JOIN names n ON h.contract_address = n.contract_address
GROUP BY h.contract_address, n.name
