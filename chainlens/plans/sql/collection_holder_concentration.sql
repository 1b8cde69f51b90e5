-- Concentration of current holdings per NFT collection: holders, units held (ERC-721 tokens
-- plus positive ERC-1155 balances), the largest holding, its share and the sum of squared
-- shares. Burn addresses hold nothing.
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
  SELECT contract_address, holder, CAST(1 AS BIGINT) AS units FROM owners
  UNION ALL
  SELECT contract_address, CASE WHEN balance > 0 THEN holder END,
         CASE WHEN balance > 0 THEN balance ELSE 0 END FROM balances
), live AS (
  SELECT contract_address,
    CASE WHEN holder NOT IN ('\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB,
                             '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\xDE\xAD'::BLOB)
         THEN holder END AS holder,
    CASE WHEN holder NOT IN ('\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB,
                             '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\xDE\xAD'::BLOB)
         THEN units ELSE 0 END AS units
  FROM held
), per AS (
  SELECT contract_address, holder, sum(units) AS units FROM live GROUP BY contract_address, holder
), agg AS (
  SELECT contract_address, CAST(count(holder) AS BIGINT) AS holders,
    CAST(coalesce(sum(units) FILTER (WHERE holder IS NOT NULL), 0) AS BIGINT) AS units_held,
    CAST(max(units) FILTER (WHERE holder IS NOT NULL) AS BIGINT) AS largest_holding,
    sum(CAST(units AS DOUBLE) * CAST(units AS DOUBLE)) FILTER (WHERE holder IS NOT NULL) AS sq
  FROM per GROUP BY contract_address
), names AS (
  SELECT contract_address, name FROM nft_collections WHERE blockchain = 'base'
)
SELECT a.contract_address AS nft_contract_address,
  coalesce(n.name, 'Unknown Collection') AS collection_name,
  holders, units_held, largest_holding,
  largest_holding / nullif(CAST(units_held AS DOUBLE), 0) AS largest_share,
  sq / (nullif(CAST(units_held AS DOUBLE), 0) * nullif(CAST(units_held AS DOUBLE), 0)) AS hhi
FROM agg a LEFT JOIN names n ON a.contract_address = n.contract_address
