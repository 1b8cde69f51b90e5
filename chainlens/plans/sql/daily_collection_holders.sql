-- Holders of every NFT collection at the end of each UTC day, recounted from scratch for
-- every day from the collection's first transfer to the last transfer day of the tables:
-- an ERC-721 token belongs to the recipient of its latest transfer so far in chain order,
-- an ERC-1155 id to every address whose balance so far is above zero; burn addresses
-- hold nothing. holder_change is the count minus the day before's.
WITH t721 AS (
  SELECT DISTINCT contract_address, token_id, evt_tx_hash, evt_index, evt_block_number, "to",
         CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day
  FROM erc721_transfers
), single AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, evt_block_time, id, "from", "to", value
  FROM erc1155_single
), batch AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, evt_block_time, "from", "to", ids,
         "values"
  FROM erc1155_batch
), moves AS (
  SELECT contract_address, id, "from", "to", value,
         CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day
  FROM single
  UNION ALL
  SELECT contract_address, trim(i) AS id, "from", "to", TRY_CAST(trim(v) AS BIGINT) AS value, day
  FROM (SELECT contract_address, "from", "to", CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
               unnest(string_split(ids, ',')) AS i, unnest(string_split("values", ',')) AS v
        FROM batch)
), legs AS (
  SELECT contract_address, id, "to" AS holder, value AS delta, day FROM moves
  WHERE id IS NOT NULL AND "to" IS NOT NULL
  UNION ALL
  SELECT contract_address, id, "from", -value, day FROM moves
  WHERE id IS NOT NULL AND "from" IS NOT NULL
), seen AS (
  SELECT contract_address, day FROM t721
  UNION ALL
  SELECT contract_address, day FROM moves WHERE id IS NOT NULL
), calendar AS (
  SELECT contract_address,
         CAST(unnest(generate_series(min(day), (SELECT max(day) FROM seen), INTERVAL 1 DAY)) AS DATE)
           AS day
  FROM seen GROUP BY contract_address
), owners AS (
  SELECT c.contract_address, c.day, t."to" AS holder
  FROM calendar c JOIN t721 t ON t.contract_address = c.contract_address AND t.day <= c.day
  QUALIFY row_number() OVER (PARTITION BY c.contract_address, c.day, t.token_id
                             ORDER BY t.evt_block_number DESC, t.evt_index DESC,
                                      t.evt_tx_hash DESC) = 1
), balances AS (
  SELECT c.contract_address, c.day, l.id, l.holder, sum(l.delta) AS balance
  FROM calendar c JOIN legs l ON l.contract_address = c.contract_address AND l.day <= c.day
  GROUP BY c.contract_address, c.day, l.id, l.holder
), held AS (
  SELECT contract_address, day, holder FROM owners
  UNION ALL
  SELECT contract_address, day, holder FROM balances WHERE balance > 0
), counts AS (
  SELECT c.contract_address, c.day,
    count(DISTINCT CASE WHEN h.holder NOT IN ('\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB,
                                              '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\xDE\xAD'::BLOB)
                        THEN h.holder END) AS holders
  FROM calendar c LEFT JOIN held h ON h.contract_address = c.contract_address AND h.day = c.day
  GROUP BY c.contract_address, c.day
), names AS (
  SELECT contract_address, name FROM nft_collections WHERE blockchain = 'base'
)
SELECT k.contract_address AS nft_contract_address,
  coalesce(n.name, 'Unknown Collection') AS collection_name,
  k.day,
  CAST(k.holders AS BIGINT) AS holders,
  CAST(k.holders - coalesce(lag(k.holders) OVER (PARTITION BY k.contract_address ORDER BY k.day), 0)
       AS BIGINT) AS holder_change
FROM counts k LEFT JOIN names n ON k.contract_address = n.contract_address
