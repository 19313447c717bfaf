-- Signed sum of the whole ledger in credits, and the number of entries.
WITH e AS (SELECT unnest(entries) AS e FROM ledger_txn)
SELECT CAST(CAST(sum(e.amount_microcredits * e.direction) AS DECIMAL(38, 0)) * 0.000001 AS DECIMAL(38, 6)) AS total_credits,
       count(*) AS entries
FROM e
