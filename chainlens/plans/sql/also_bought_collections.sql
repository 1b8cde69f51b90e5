-- The ten collections that share most buyers with each, from a join of all buyers with themselves.
WITH b AS (SELECT DISTINCT nft_contract_address AS c, buyer FROM nft_trades WHERE blockchain = 'base'
), n AS (SELECT c, count(*) AS buyers FROM b GROUP BY c
), pairs AS (
  SELECT x.c, y.c AS o, count(*) AS shared FROM b x JOIN b y ON x.buyer = y.buyer AND x.c <> y.c GROUP BY ALL
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY c ORDER BY shared DESC, o) AS rank FROM pairs
)
SELECT r.c AS nft_contract_address, rank, o AS other_contract, coalesce(name, 'Unknown Collection') AS other_name,
  x.buyers, y.buyers AS other_buyers, shared AS shared_buyers,
  shared / (x.buyers + y.buyers - shared) AS similarity
FROM ranked r JOIN n x ON x.c = r.c JOIN n y ON y.c = o
LEFT JOIN nft_collections k ON k.contract_address = o AND k.blockchain = 'base'
WHERE rank <= 10
