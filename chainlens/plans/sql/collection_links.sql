-- Text form and links of every base collection contract.
SELECT contract_address, '0x' || lower(hex(contract_address)) AS contract_text,
  '<a href="https://opensea.io/assets/base/0x' || lower(hex(contract_address)) || '" target="_blank">View on OpenSea</a>' AS opensea_link,
  '<a href="https://basescan.org/address/0x' || lower(hex(contract_address)) || '" target="_blank">0x' || lower(hex(contract_address)) || '</a>' AS basescan_link
FROM (SELECT DISTINCT contract_address FROM nft_collections WHERE blockchain = 'base')
