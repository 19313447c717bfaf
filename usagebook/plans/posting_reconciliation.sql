WITH res AS (
    SELECT meter, natural_id, min(cf_org_id) AS org_id FROM usage_resource GROUP BY meter, natural_id
), used AS (
    SELECT o.customer_id, timezone('America/New_York', date_trunc('month', timezone('America/New_York', r.created_at)) + INTERVAL 1 MONTH) AS period_end,
           m.amount_microcredits AS used, 0 AS posted, 0 AS transactions
    FROM usage_measurement m JOIN usage_reading r ON r.id = m.reading_id
    LEFT JOIN res ON res.meter = m.meter AND res.natural_id = m.resource_natural_id
    LEFT JOIN cf_org o ON o.id = res.org_id
    WHERE m.amount_microcredits IS NOT NULL
), entry AS (
    SELECT customer_id, occurred_at AS period_end, unnest(entries) AS e FROM ledger_txn WHERE type = 'usage_post'
), everything AS (
    SELECT * FROM used
    UNION ALL
    SELECT customer_id, period_end, 0, coalesce(e.amount_microcredits * e.direction, 0), 0 FROM entry
    WHERE e.account_id IN (SELECT id FROM ledger_account WHERE type = 401)
    UNION ALL
    SELECT customer_id, occurred_at, 0, 0, 1 FROM ledger_txn WHERE type = 'usage_post'
)
SELECT customer_id, period_end, sum(used)::BIGINT AS used, sum(posted)::BIGINT AS posted,
       sum(transactions)::BIGINT AS transactions, (sum(used) - sum(posted))::BIGINT AS difference
FROM everything GROUP BY customer_id, period_end
