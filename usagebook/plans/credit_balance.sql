-- Running balance of each customer's credit pool accounts, transaction by transaction.
WITH e AS (SELECT id, occurred_at, unnest(entries, recursive := true) FROM ledger_txn),
d AS (
    SELECT a.customer_id, e.id AS transaction_id, e.occurred_at,
           CAST(coalesce(sum(e.amount_microcredits * e.direction), 0) AS BIGINT) AS delta
    FROM e JOIN ledger_account a ON a.id = e.account_id AND a.type = 201
    GROUP BY a.customer_id, e.id, e.occurred_at
)
SELECT customer_id, transaction_id, occurred_at, delta,
       CAST(sum(delta) OVER (PARTITION BY customer_id ORDER BY occurred_at NULLS FIRST, transaction_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS balance
FROM d
