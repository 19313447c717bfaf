import pytest
from usagebook.operators import ledger
from usagebook.operators.reports import one_customer
from usagebook.plans import reports

JOBS = {
    "usage_rollup": reports.usage_rollup,
    "scoped_usage": reports.scoped_usage,
    "usage_summary": reports.usage_summary,
    "usage_by_space": reports.usage_by_space,
    "relative_period_readings": reports.relative_period_readings,
}


def test_one_customer_by_name(spark):
    known = spark.createDataFrame([("1", "Harbor Office"), ("2", "Parks Office"), ("3", None)], "id string, name string")
    assert one_customer(known, "^harbor").id == "1"
    for pattern in ("office", "nobody"):
        with pytest.raises(LookupError):
            one_customer(known, pattern)


def test_small_reports_by_hand(spark):
    """Two customers share a name; each account type has one account per customer, the one with the lowest id."""
    customers = spark.createDataFrame([("a", "Parks"), ("b", "Parks")], "id string, name string")
    accounts = spark.createDataFrame([(7, 201, "a"), (5, 201, "a"), (6, 200, "a"), (8, 400, "b")], "id long, type int, customer_id string")
    assert sorted(map(tuple, ledger.customer_accounts(customers, accounts).collect())) == [
        ("a", "Parks", 200, 6), ("a", "Parks", 201, 5), ("b", "Parks", 400, 8)]
    assert sorted(map(tuple, ledger.accounting_equation(accounts).collect())) == [(-1, "liabilities"), (1, "expenses")]
    txns = spark.sql("""select 1L id, timestamp'2025-01-01' occurred_at, 'usage_post' type, 'a' customer_id,
                        array(named_struct('account_id', 5L, 'direction', -1, 'amount_microcredits', 9L),
                              named_struct('account_id', 6L, 'direction', 1, 'amount_microcredits', 9L)) entries""")
    wanted = spark.createDataFrame([("Parks", 201), ("parks", 200)], "name string, type int")
    assert list(map(tuple, ledger.customer_entries(txns, accounts, customers, wanted).collect())) == [("Parks", 201, 1, 5, -1, 9)]
