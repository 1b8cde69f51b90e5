-- Every funded wallet with the end of the trail of ever earlier funders, walked step by step.
WITH RECURSIVE firsts AS (
  SELECT "to" AS wallet, "from" AS funder, block_time AS funded_at
  FROM transactions WHERE success AND value > 0 AND "to" <> "from"
  QUALIFY row_number() OVER (PARTITION BY "to" ORDER BY block_time, hash) = 1
), walk AS (
  SELECT wallet, funder AS reached, funded_at AS left_at, 1 AS hops FROM firsts
  UNION ALL
  SELECT w.wallet, f.funder, f.funded_at, w.hops + 1
  FROM walk w JOIN firsts f ON f.wallet = w.reached AND f.funded_at < w.left_at
), ends AS (
  SELECT wallet, max(hops) AS hops, arg_max(reached, hops) AS root FROM walk GROUP BY wallet
)
SELECT wallet, funder, funded_at, root, hops, count(*) OVER (PARTITION BY root) AS funded_wallets
FROM firsts JOIN ends USING (wallet)
