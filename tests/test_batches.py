import datetime as dt

from usagebook.plans import catalog
from usagebook.sources import schemas
from usagebook.sources.store import StoredTables
from usagebook.sources.tables import Tables, new_run_dir


def test_sound_batches_are_appended_once_and_others_refused_whole(spark, root):
    """Made-up rows: a sound reading, and transactions of which each breaks another rule."""
    folder, out = f"{root}/sf0.001", new_run_dir(spark, "test-batches")
    t = Tables(spark, folder)
    account = t.ledger_account.first().id
    readings = spark.createDataFrame([(10**9, dt.datetime(2030, 1, 1), True)], schemas.USAGE_READING)
    entries = [[(account, 1, None)], [(-1, 1, 0)], [(account, 1, 5), (account, -1, 5)], [(account, 1, 5)], None]
    types = ["usage_post"] * 4 + ["refund"]
    txns = spark.createDataFrame([(10**9 + i, None, None, k, None, e) for i, (k, e) in enumerate(zip(types, entries))], schemas.LEDGER_TXN)
    none = spark.createDataFrame([], schemas.PRICE_LIST)
    found = catalog.append_batches(spark, folder, none, readings, txns, out=out).orderBy("batch", "id").collect()
    assert [r.problem for r in found] == [None, None, "unknown account", "account twice", "unbalanced", "unknown type"]
    assert [r.appended for r in found] == [True] + [False] * 5
    after = StoredTables(spark, [folder, out])
    assert after.usage_reading.count() == t.usage_reading.count() + 1 and after.ledger_txn.count() == t.ledger_txn.count()
    again = catalog.append_batches(spark, folder, none, readings, txns.limit(0), runs=(out,)).collect()
    assert [(r.problem, r.appended) for r in again] == [("id taken", False)]
