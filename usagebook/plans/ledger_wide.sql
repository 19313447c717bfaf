-- Every ledger entry with its account and account type.
WITH e AS (SELECT id AS transaction_id, unnest(entries, recursive := true) FROM ledger_txn)
SELECT e.transaction_id, e.account_id, e.direction, e.amount_microcredits, a.type AS account_type,
       a.customer_id AS account_customer_id,
       CASE a.type WHEN 200 THEN 'liabilities' WHEN 201 THEN 'credit_pool' WHEN 400 THEN 'expenses'
                   WHEN 401 THEN 'credits_used' END AS type_name,
       CASE WHEN a.type IN (200, 201) THEN -1 WHEN a.type IN (400, 401) THEN 1 END AS normal
FROM e LEFT JOIN ledger_account a ON a.id = e.account_id
