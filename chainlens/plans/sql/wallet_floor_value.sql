-- Current NFT holdings of every wallet (ERC-721 by last transfer, ERC-1155 positive balances,
-- burn addresses excluded) valued at each collection's floor USD price per item on its latest
-- base trading day with a priced trade.
WITH t721 AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, evt_block_number, token_id, "to"
  FROM erc721_transfers
), owners AS (
  SELECT contract_address, "to" AS holder, CAST(1 AS BIGINT) AS units FROM t721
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
  SELECT contract_address, holder, units FROM owners
  UNION ALL
  SELECT contract_address, holder, balance FROM balances WHERE balance > 0
), holdings AS (
  SELECT h.holder AS wallet, h.contract_address AS nft_contract_address,
    CAST(sum(h.units) AS BIGINT) AS units_held
  FROM held h
  WHERE h.holder IS NOT NULL
  AND h.holder NOT IN ('\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB,
                       '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\xDE\xAD'::BLOB)
  GROUP BY h.holder, h.contract_address
), trades AS (
  SELECT DISTINCT tx_hash, sub_tx_trade_id, block_time, nft_contract_address, number_of_items,
         amount_usd
  FROM nft_trades WHERE blockchain = 'base'
), floors AS (
  SELECT nft_contract_address, CAST(block_time AT TIME ZONE 'UTC' AS DATE) AS day,
         min(amount_usd / CAST(nullif(number_of_items, 0) AS DOUBLE)) AS floor_usd
  FROM trades GROUP BY nft_contract_address, day
), latest AS (
  SELECT nft_contract_address, floor_usd FROM floors WHERE floor_usd IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY nft_contract_address ORDER BY day DESC) = 1
)
SELECT h.wallet, CAST(count(*) AS BIGINT) AS collections_held,
  CAST(sum(h.units_held) AS BIGINT) AS units_held,
  CAST(coalesce(sum(CASE WHEN l.floor_usd IS NOT NULL THEN h.units_held END), 0) AS BIGINT)
    AS priced_units,
  coalesce(sum(h.units_held * l.floor_usd), 0.0) AS floor_value_usd
FROM holdings h LEFT JOIN latest l USING (nft_contract_address)
GROUP BY h.wallet
