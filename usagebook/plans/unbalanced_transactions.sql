-- Transactions whose signed entry amounts do not sum to zero.
SELECT id, customer_id, type,
       CAST(coalesce(list_sum(list_transform(entries, lambda e: e.amount_microcredits * e.direction)), 0) AS BIGINT) AS imbalance
FROM ledger_txn
WHERE coalesce(list_sum(list_transform(entries, lambda e: e.amount_microcredits * e.direction)), 0) <> 0
