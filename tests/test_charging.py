import pytest

from tests.compare import assert_same_rows
from usagebook.plans import charging
from usagebook.plans.reference_sql import reference_sql

JOBS = ["price_measurements", "effective_price_ranges", "unpriced_kinds", "unbalanced_transactions",
        "trial_balance", "ledger_wide", "credit_balance", "posting_reconciliation"]


@pytest.mark.parametrize("job", JOBS)
def test_matches_reference_sql(spark, folder, job):
    assert_same_rows(getattr(charging, job)(spark, folder), reference_sql(job), folder)


def test_close_refuses_customers_without_accounts(spark, root):
    """With every ledger account gone, the close stops before appending any transaction."""
    import os

    from usagebook.sources import schemas
    from usagebook.sources.store import StoredTables, finish_run, write_table
    from usagebook.sources.tables import new_run_dir

    folder = os.path.join(root, "sf0.001")
    run = new_run_dir(spark, "test-no-accounts")
    write_table(spark.createDataFrame([], schemas.TABLES["ledger_account"]), run, "ledger_account", replaces=True)
    finish_run(spark, run)
    store = StoredTables(spark, [folder]).with_run(run)
    assert store.ledger_account.count() == 0
    out = new_run_dir(spark, "test-close")
    with pytest.raises(charging.UnbalancedLedger):
        charging.close_month_run(store, charging.PRICING_AS_OF, out)
    assert not os.path.exists(os.path.join(out, "ledger_txn.parquet"))


def test_close_posts_the_others_when_one_customer_has_no_accounts(spark, root):
    """One customer's missing accounts hold up no other's usage; once they are opened, a further close posts it."""
    import os

    from pyspark.sql import functions as F

    from usagebook.sources.store import StoredTables, finish_run, write_table
    from usagebook.sources.tables import new_run_dir

    store = StoredTables(spark, [os.path.join(root, "sf0.001")])
    totals = {r.customer_id for r in charging.usage_transactions(spark, store.folders[0]).collect()}
    late = min(totals)
    before, opened, first = (new_run_dir(spark, label) for label in ("test-accounts", "test-opened", "test-close"))
    write_table(store.ledger_account.filter(F.col("customer_id") != late), before, "ledger_account", replaces=True)
    finish_run(spark, before)
    posted = charging.close_month_run(store.with_run(before), charging.PRICING_AS_OF, first)
    assert {r.customer_id for r in posted.collect()} == totals - {late}
    write_table(store.ledger_account.filter(F.col("customer_id") == late), opened, "ledger_account")
    finish_run(spark, opened)
    again = charging.close_month_run(store.with_run(before).with_run(first).with_run(opened), charging.PRICING_AS_OF, new_run_dir(spark, "test-close"))
    assert [r.customer_id for r in again.collect()] == [late]


def test_close_posts_each_total_once(spark, root):
    """The close posts one balanced usage_post per customer total; closing again posts nothing."""
    import os

    from pyspark.sql import functions as F

    from usagebook.operators import ledger
    from usagebook.sources.store import StoredTables
    from usagebook.sources.tables import new_run_dir

    folder = os.path.join(root, "sf0.001")
    store = StoredTables(spark, [folder])
    out = new_run_dir(spark, "test-close")
    posted = charging.close_month_run(store, charging.PRICING_AS_OF, out)
    assert posted.count() > 0
    assert ledger.unbalanced_transactions(posted).count() == 0
    assert posted.filter(F.col("type") != "usage_post").count() == 0
    want = ledger.usage_postings(charging.customer_period_totals(spark, folder), store.ledger_txn,
                                 charging.PRICING_AS_OF)
    got = posted.select("customer_id", F.aggregate(
        F.filter("entries", lambda e: e["direction"] == 1), F.lit(0).cast("long"),
        lambda acc, e: acc + e["amount_microcredits"]).alias("amount"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.select("customer_id", "amount").collect()))
    again = charging.close_month_run(store.with_run(out), charging.PRICING_AS_OF, new_run_dir(spark, "test-close"))
    assert again.count() == 0


def test_priced_facts_replace_the_stored_ones(spark, root):
    """After a close the month's facts carry amounts, nothing is lost, and new prices change nothing."""
    import os

    from pyspark.sql import functions as F

    from usagebook.sources.store import StoredTables, finish_run, write_table
    from usagebook.sources.tables import new_run_dir

    store = StoredTables(spark, [os.path.join(root, "sf0.001")])
    out = new_run_dir(spark, "test-close")
    charging.close_month_run(store, charging.PRICING_AS_OF, out)
    closed = store.with_run(out)
    unpriced = F.count(F.when(F.col("amount_microcredits").isNull(), 1))
    before, after = (s.usage_measurement.agg(F.count("*"), unpriced).first() for s in (store, closed))
    assert before[0] == after[0] and after[1] < before[1]
    dearer = new_run_dir(spark, "test-prices")
    write_table(store.price_list.withColumn("microcredits_per_unit", F.col("microcredits_per_unit") * 2), dearer, "price_list", replaces=True)
    finish_run(spark, dearer)
    _, newly = charging.price_period(spark, closed.with_run(dearer), charging.PRICING_AS_OF, new_run_dir(spark, "test-pricing"))
    assert newly == 0


def test_new_prices_end_old_ones_once(spark):
    from datetime import datetime

    from usagebook.operators.pricing import change_prices
    from usagebook.sources import schemas

    def day(m, d=1):
        return datetime(2025, m, d)

    columns = "id long, meter string, kind_natural_id string, unit_of_measure string, microcredits_per_unit long, unit long, valid_from timestamp, valid_to timestamp"
    stored = spark.createDataFrame([(4, "m", "a", "u", 10, 1, None, None), (5, "m", "a", "u", 12, 1, day(9), None),
                                    (6, "m", "b", "u", 7, 1, day(1), day(2))], columns).select(*schemas.TABLES["price_list"].fieldNames())
    new = spark.createDataFrame([("m", "a", "u", 11, 1)], "meter string, kind_natural_id string, unit_of_measure string, microcredits_per_unit long, unit long")
    once = change_prices(stored, new, "2025-05-01")
    got = {r.id: (r.microcredits_per_unit, r.valid_from, r.valid_to) for r in once.collect()}
    assert got == {4: (10, None, day(5)), 5: (12, day(9), None), 6: (7, day(1), day(2)), 7: (11, day(5), day(9))}
    assert sorted(map(str, change_prices(once, new, "2025-05-01").collect())) == sorted(map(str, once.collect()))


def test_null_legacy_amounts_stay_null(spark):
    from usagebook.operators import ledger
    legacy = spark.sql(f"select 1L id, timestamp_ntz'2025-01-01' occurred_at, '' description, 'usage_post' type, '' customer_id, "
                       f"cast(array(struct(1L, 1, null)) as array<{ledger.LEGACY_ENTRY}>) entries")
    assert ledger.backfill_legacy(legacy).first().entries[0].amount_microcredits is None


def test_rollover_expires_and_grants_once(spark, root):
    """Customer a has 70 left in two pools and renews; b has nothing left; c has no liabilities account."""
    import os

    from usagebook.sources import schemas
    from usagebook.sources.store import StoredTables, finish_run, write_table
    from usagebook.sources.tables import new_run_dir

    base, end = os.path.join(root, "sf0.001"), "2025-10-01 04:00:00"
    accounts = spark.createDataFrame([(1, 200, "a"), (2, 201, "a"), (3, 201, "a"), (4, 200, "b"), (5, 201, "b"), (6, 201, "c")],
                                     "id long, type int, customer_id string")
    txns = spark.sql(f"""
        select 10L id, timestamp'2024-10-01 04:00:00' occurred_at, 'grant' description, 'iaa_pop_start' type, 'a' customer_id,
               array(named_struct('account_id', 2L, 'direction', 1, 'amount_microcredits', 100L),
                     named_struct('account_id', 6L, 'direction', 1, 'amount_microcredits', 9L)) entries
        union all select 11, null, null, 'usage_post', 'a', array(named_struct('account_id', 3L, 'direction', -1, 'amount_microcredits', 30L))
        union all select 12, timestamp'2025-10-01 04:00:01', null, 'usage_post', 'a',
                         array(named_struct('account_id', 3L, 'direction', -1, 'amount_microcredits', 5L))""")
    stored = new_run_dir(spark, "test-ledger")
    for name, rows in (("ledger_account", accounts), ("ledger_txn", txns)):
        write_table(rows.select(*schemas.TABLES[name].fieldNames()), stored, name, replaces=True)
    finish_run(spark, stored)
    grants = spark.createDataFrame([("a", 50), ("b", 0), ("c", 8)], "customer_id string, amount_microcredits long")
    out = new_run_dir(spark, "test-rollover")
    new = charging.agreement_rollover(spark, base, grants, end, (stored,), out)
    assert {(r.customer_id, r.type, tuple(map(tuple, r.entries))) for r in new.collect()} == {
        ("a", "iaa_pop_end", ((2, -1, 70), (1, 1, 70))), ("a", "iaa_pop_start", ((2, 1, 50), (1, -1, 50)))}
    ids = [r.id for r in StoredTables(spark, [base, stored, out]).ledger_txn.orderBy("id").collect()]
    assert ids == [10, 11, 12, 13, 14]
    assert charging.agreement_rollover(spark, base, grants, end, (stored, out)).count() == 0


def test_charges_follow_the_owner_of_the_time(spark):
    """Made up: org o passes from a to b at noon; a reading exactly then is the new owner's."""
    from usagebook.operators.ownership import charges_then_and_now

    priced = spark.sql("""select 'm' meter, r resource_natural_id, timestamp(t) reading_created_at, x amount_microcredits from values
        ('r1', '2025-03-01 11:59:59', 1L), ('r1', '2025-03-01 11:59:59', 1L), ('r1', '2025-03-01 12:00', 10L), ('r1', '2025-03-01 13:00', null),
        ('r2', '2025-03-01 11:00', 100L), ('r3', '2025-03-01 11:00', 1000L), ('gone', '2025-03-01 11:00', 7L) as v(r, t, x)""")
    resources = spark.sql("select 'm' meter, r natural_id, '' kind_natural_id, o cf_org_id from values ('r1', 'o'), ('r2', 'p'), ('r3', null) as v(r, o)")
    owners = spark.sql("""select o org_id, c customer_id, timestamp(f) owned_from, timestamp(t) owned_to from values
        ('o', 'a', null, '2025-03-01 12:00'), ('o', 'b', '2025-03-01 12:00', null), ('p', 'c', null, '2025-03-01 10:00') as v(o, c, f, t)""")
    orgs = spark.sql("select o id, '' name, c customer_id from values ('o', 'b'), ('p', 'c'), ('q', null) as v(o, c)")
    got = sorted(map(tuple, charges_then_and_now(priced, resources, owners, orgs).collect()))
    assert got == [("a", 2, 0, 2), ("b", 10, 12, -2), ("c", 0, 100, -100)]


def test_a_post_without_a_customer_does_not_stop_the_close(spark, root):
    from pyspark.sql import functions as F
    from usagebook.functions import periods
    from usagebook.operators import ledger
    from usagebook.sources.tables import Tables

    t, as_of = Tables(spark, f"{root}/sf0.001"), "2025-04-02 00:00:00"
    end = periods.previous_local_month(as_of)[1]
    stray = t.ledger_txn.filter("type = 'usage_post' and size(entries) > 0").limit(1).withColumns(
        {"customer_id": F.lit(None).cast("string"), "occurred_at": end})
    none = spark.createDataFrame([], "customer_id string, total_microcredits long")
    assert stray.count() == 1 and ledger.usage_postings(none, stray, as_of).isEmpty()


def test_priced_rows_of_a_resource_lie_together(spark, root):
    """In each file a resource's hours follow each other, so its long id takes little room."""
    for path in charging.price_measurements(spark, f"{root}/sf0.001").inputFiles():
        ids = [r.resource_natural_id for r in spark.read.parquet(path).collect()]
        assert ids == sorted(ids)
