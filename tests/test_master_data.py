"""Audit, moves, onboarding, re-keying and ledger lookups on small invented tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from usagebook.operators import audit, catalog, customers, hierarchy, ledger
from usagebook.sources import schemas

CUST = "01900000-0000-7000-8000-000000000001"
ORG = "5b7c2a10-94de-4f6b-8c3e-2d1a0f9e8b71"


class _Tables:
    def __init__(self, spark, **rows):
        for name, sch in schemas.TABLES.items():
            setattr(self, name, spark.createDataFrame(rows.get(name, []), sch))


def test_audit_finds_each_planted_violation(spark):
    ts = dt.datetime(2025, 1, 1, 0, 5)
    # Made-up rows, each breaking one rule.
    t = _Tables(
        spark,
        cf_org=[(ORG, "o", CUST), (ORG, "o2", CUST), ("not-a-uuid", "x", "missing-customer")],
        billing_customer=[(CUST, 1, "c", None, "bad..path", None)],
        usage_reading=[(1, ts, True), (2, ts.replace(minute=30), True)],
        usage_measurement=[(1, "cfapps", "r1", 5, None, None, None), (9, " ", "", 1, None, None, None),
                           (1, "cfapps", "r1", None, None, None, None), (None, "cfapps", "r1", 2, None, None, None)],
        usage_resource=[("cfapps", "r1", "", ORG)],
        resource_node=[(CUST, "r1", "s" * 300, "apps.usage"), ("other", "r1", "s", "apps.usage")],
        ledger_account=[(1, 201, CUST), (2, 999, CUST)],
        ledger_txn=[(1, ts, "d", "bogus", CUST, [(1, 1, 5), (3, -1, 4)])],
    )
    rows = audit.integrity_audit(t).collect()
    found = {(r.table, r.rule) for r in rows}
    facts = sorted((r.rule, r.key) for r in rows if r.table == "usage_measurement")
    assert facts == [
        ("blank_meter", '{"meter":" "}'),
        ("blank_resource", '{"meter":" ","resource_natural_id":""}'),
        ("null_reading_id", '{"meter":"cfapps","resource_natural_id":"r1"}'),
        ("null_value", '{"reading_id":1,"meter":"cfapps","resource_natural_id":"r1"}'),
        ("unknown_reading", '{"id":9}'),
        ("unknown_resource", '{"meter":" ","natural_id":""}'),
    ]
    expected = {
        ("cf_org", "duplicate_key"), ("cf_org", "bad_uuid"), ("cf_org", "unknown_customer"),
        ("billing_customer", "bad_path"), ("usage_reading", "two_readings_in_hour"),
        ("usage_measurement", "unknown_reading"), ("usage_measurement", "unknown_resource"),
        ("usage_measurement", "blank_meter"), ("usage_measurement", "blank_resource"),
        ("resource_node", "slug_too_long"), ("resource_node", "unknown_customer"),
        ("resource_node", "under_two_customers"), ("ledger_account", "bad_type"),
        ("ledger_txn", "bad_type"), ("ledger_txn", "unbalanced"), ("ledger_entry", "unknown_account"),
    }
    assert expected <= found, expected - found


def test_move_customers_and_refuse_cycle(spark):
    rows = [("a", 1, "a", None, "x.b", None), ("b", 2, "b", None, "x.b.c", None), ("c", 3, "c", None, "x.bc", None)]
    custs = spark.createDataFrame(rows, schemas.CUSTOMER_ACCOUNT_HOLDERS)
    moves = spark.createDataFrame([("a", "y")], "id string, new_parent string")
    out = {r.id: (r.path, r.moved) for r in hierarchy.move_customers(custs, moves).collect()}
    assert out == {"a": ("y.b", True), "b": ("y.b.c", True), "c": ("x.bc", False)}
    cycle = spark.createDataFrame([("a", "x.b.c")], "id string, new_parent string")
    assert hierarchy.move_customers(custs, cycle).filter("moved").count() == 0


def test_onboarding_gives_unique_time_ordered_ids_and_four_accounts(spark):
    # Made-up onboarding requests; two share a name.
    req = spark.createDataFrame(
        [("k1", "Same Name", dt.datetime(2025, 1, 1)), ("k2", "Same Name", dt.datetime(2025, 2, 1)),
         ("k3", "Other", dt.datetime(2025, 3, 1))], "key string, name string, created_at timestamp")
    cust, acc = customers.onboard_customers(req, 100, 500)
    rows = cust.orderBy("old_id").collect()
    assert [r.old_id for r in rows] == [100, 101, 102]
    ids = [r.id for r in rows]
    assert len(set(ids)) == 3 and ids == sorted(ids)
    assert all(len(i) == 36 and i[14] == "7" and i[19] in "89ab" for i in ids)
    assert acc.count() == 12 and acc.select("id").distinct().count() == 12
    assert acc.groupBy("customer_id").agg(F.collect_set("type").alias("t")).filter(F.size("t") == 4).count() == 3
    again, _ = customers.onboard_customers(req, 100, 500)
    assert sorted(r.id for r in again.collect()) == sorted(ids)


def test_rekey_is_reversible(spark):
    custs = spark.createDataFrame([(CUST, 7, "c", None, None, None)], schemas.CUSTOMER_ACCOUNT_HOLDERS)
    orgs = spark.createDataFrame([(ORG, "o", CUST), ("o2", "o", None)], schemas.CF_ORG)
    id_map = customers.rekey_map(custs, F.lit("2025-01-01").cast("timestamp"))
    moved = customers.apply_rekey(orgs, id_map, "customer_id")
    assert moved.filter(F.col("customer_id") == CUST).count() == 0
    back = customers.apply_rekey(moved, id_map, "customer_id", reverse=True)
    assert back.exceptAll(orgs).count() == 0 and orgs.exceptAll(back).count() == 0


def test_bulk_update_assigns_null_and_ignores_unknown(spark):
    orgs = spark.createDataFrame([("a", "A", "c1"), ("b", "B", "c2")], schemas.CF_ORG)
    ch = spark.createDataFrame([("a", None), ("zz", "Z")], "id string, name string")
    out = {r.id: r.name for r in catalog.bulk_update(orgs, ch, ["id"], ["name"]).collect()}
    assert out == {"a": None, "b": "B"}


def test_posting_fixture_and_rerun(spark):
    """One customer, three priced readings of 56 each in February: 168 posted once, then nothing."""
    acc = spark.createDataFrame([(1, 201, CUST), (2, 401, CUST), (3, 201, CUST)], schemas.LEDGER_ACCOUNT)
    totals = spark.createDataFrame([(CUST, 168)], "customer_id string, total_microcredits long")
    empty = spark.createDataFrame([], schemas.LEDGER_TXN)
    as_of = "2025-03-01 05:00:00"
    post = ledger.usage_postings(totals, empty, as_of)
    txns = ledger.usage_transactions(post, acc, 10)
    row = txns.collect()[0]
    assert row.id == 10 and row.type == "usage_post"
    assert row.description == "Monthly usage 2025-02-01--2025-03-01"
    assert row.occurred_at == dt.datetime(2025, 3, 1, 5, 0)
    assert [(e.account_id, e.direction, e.amount_microcredits) for e in row.entries] == [(1, -1, 168), (2, 1, 168)]
    assert ledger.unbalanced_transactions(txns).count() == 0
    # A second close of the same month posts nothing; a late row of 56 posts only 56.
    assert ledger.usage_postings(totals, txns, as_of).count() == 0
    later = spark.createDataFrame([(CUST, 224)], "customer_id string, total_microcredits long")
    assert [r.amount for r in ledger.usage_postings(later, txns, as_of).collect()] == [56]


def test_pricing_fixture(spark):
    """Value 7 in six readings, 8 microcredits per 2 units; March 2 (New York) prices February only."""
    times = ["2025-01-01 00:00", "2025-02-01 00:00", "2025-02-01 05:00", "2025-02-03 00:00", "2025-03-01 00:00",
             "2025-03-01 05:00"]
    readings = spark.createDataFrame([(i + 1, dt.datetime.fromisoformat(t), True) for i, t in enumerate(times)],
                                     schemas.USAGE_READING)
    facts = spark.createDataFrame([(i + 1, "meter-1", "resource-1", 7, None, None, None) for i in range(6)]
                                  + [(3, "meter-1", "resource-1", 7, None, None, None)], schemas.USAGE_MEASUREMENT)
    res = spark.createDataFrame([("meter-1", "resource-1", "kind-1", None)], schemas.USAGE_RESOURCE)
    prices = spark.createDataFrame([(1, "meter-1", "kind-1", "u", 8, 2, dt.datetime(2024, 3, 1, 5),
                                     dt.datetime(2026, 3, 1, 5))], schemas.PRICE_LIST)
    from usagebook.operators import pricing
    out = pricing.price_measurements(facts, readings, res, prices, "2025-03-02 05:00:00")
    got = sorted((r.reading_id, r.amount_microcredits) for r in out.collect())
    assert got == [(3, 28), (3, 28), (4, 28), (5, 28)]


def test_repeated_change_keys_are_refused(spark):
    import pytest

    from usagebook.operators.catalog import KeyClash, bulk_update
    rows = spark.createDataFrame([(1, "a")], "id long, name string")
    with pytest.raises(KeyClash):
        bulk_update(rows, spark.createDataFrame([(1, "b"), (1, "c")], "id long, name string"), ["id"], ["name"])


def test_pattern_prefix_matches_paths_that_end_there(spark):
    from pyspark.sql import functions as F

    from usagebook.functions.paths import AnyLevels, Level, PathPattern
    rows = spark.createDataFrame([("apps.usage",), ("apps.usage.x",), ("apps.usages",)], "path string")
    exact = (Level(exact=("apps",)), Level(exact=("usage",)))
    found = lambda *more: {r.path for r in rows.where(PathPattern(exact + more).matches(F.col("path"))).collect()}
    assert found() == {"apps.usage"} and found(AnyLevels()) == {"apps.usage", "apps.usage.x"}
    assert found(AnyLevels(at_least=1)) == {"apps.usage.x"}


def test_repeated_batches_are_refused(spark, root):
    """What an earlier run has added counts as stored."""
    from usagebook.operators.catalog import KeyClash
    from usagebook.plans import catalog, customers
    from usagebook.sources.tables import new_run_dir

    folder, orgs, people = f"{root}/sf0.001", new_run_dir(spark, "test-orgs"), new_run_dir(spark, "test-onboard")
    batch = spark.sql("select 'new-org' as id, 'n' as name, string(null) as customer_id")
    requests = spark.sql("select 'key' as key, 'n' as name, timestamp'2025-04-10' as created_at")
    assert catalog.catalog_append(spark, folder, batch, out=orgs).filter("id = 'new-org'").count() == 1
    assert customers.onboard(spark, folder, requests, out=people).count() == 4
    with pytest.raises(KeyClash):
        catalog.catalog_append(spark, folder, batch, runs=(orgs,))
    with pytest.raises(KeyClash):
        customers.onboard(spark, folder, requests, runs=(people,))


def test_appended_measurements_lie_in_their_hour(spark, root):
    from usagebook.plans import catalog
    from usagebook.sources.tables import Tables

    folder = f"{root}/sf0.001"
    batch = Tables(spark, folder).usage_measurement.limit(3).selectExpr("999999L as reading_id", "* except (reading_id)")
    readings = spark.sql("select 999999L as id, timestamp'2025-05-01 10:30' as created_at")
    got = catalog.measurement_append(spark, folder, batch, readings).filter("reading_id = 999999")
    assert got.count() == 3 and any("reading_hour=2025-05-01-10" in f for f in got.inputFiles())
    parts = [[r.resource_natural_id for r in part] for part in got.rdd.glom().collect()]
    assert all(ids == sorted(ids) for ids in parts)  # a resource's rows lie together
