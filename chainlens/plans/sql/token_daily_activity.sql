-- Per ERC-20 token and UTC day: distinct transfers, senders, receivers, base units moved,
-- minted (from the all-zero address) and burnt (to the all-zero or 0x...dead address), with
-- the base token list's symbol and the amount over 10^decimals.
WITH ev AS (
  SELECT DISTINCT contract_address, evt_tx_hash, evt_index, evt_block_time, "from", "to", value
  FROM erc20_transfers
), daily AS (
  SELECT contract_address, CAST(evt_block_time AT TIME ZONE 'UTC' AS DATE) AS day,
    CAST(count(*) AS BIGINT) AS transfers,
    CAST(count(DISTINCT "from") AS BIGINT) AS senders,
    CAST(count(DISTINCT "to") AS BIGINT) AS receivers,
    CAST(sum(value) AS DECIMAL(38,0)) AS amount_raw,
    CAST(coalesce(sum(CASE WHEN "from" = '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB
                      THEN value END), 0) AS DECIMAL(38,0)) AS minted_raw,
    CAST(coalesce(sum(CASE WHEN "to" IN ('\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00'::BLOB,
                                         '\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\x00\xDE\xAD'::BLOB)
                      THEN value END), 0) AS DECIMAL(38,0)) AS burnt_raw
  FROM ev GROUP BY contract_address, day
), listed AS (
  SELECT DISTINCT contract_address, symbol, decimals FROM erc20_tokens WHERE blockchain = 'base'
)
SELECT d.contract_address, l.symbol, d.day, d.transfers, d.senders, d.receivers, d.amount_raw,
  CAST(d.amount_raw AS DOUBLE) / pow(10.0, l.decimals) AS amount, d.minted_raw, d.burnt_raw
FROM daily d LEFT JOIN listed l ON d.contract_address = l.contract_address
