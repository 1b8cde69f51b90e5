-- Rows sent and received and exact distinct counterparties per address.
WITH ends AS (
  SELECT "from" AS wallet, 1 AS s, 0 AS r FROM transactions
  UNION ALL SELECT "to", 0, 1 FROM transactions WHERE "to" IS NOT NULL
), partners AS (
  SELECT "from" AS wallet, "to" AS other FROM transactions WHERE "to" IS NOT NULL AND "to" <> "from"
  UNION SELECT "to", "from" FROM transactions WHERE "to" IS NOT NULL AND "to" <> "from"
), pc AS (SELECT wallet, count(*) AS n FROM partners GROUP BY wallet)
SELECT e.wallet, CAST(sum(s) AS BIGINT) AS sent_rows, CAST(sum(r) AS BIGINT) AS received_rows,
  CAST(COALESCE(max(pc.n), 0) AS BIGINT) AS counterparties
FROM ends e LEFT JOIN pc ON pc.wallet = e.wallet GROUP BY e.wallet
