import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from usagebook.operators.changes import inventory_changes
from usagebook.plans import charging, metering, totals
from usagebook.plans.reference_sql import reference_sql
from usagebook.sources import schemas
from usagebook.sources.tables import new_run_dir

JOBS = [metering.inventory_changes, charging.charge_change_explained, totals.refresh_daily_totals]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_matches_reference_sql(spark, folder, job):
    assert_same_rows(job(spark, folder), reference_sql(job.__name__), folder)


def test_effects_add_up_to_the_change(spark, root):
    rows = charging.charge_change_explained(spark, f"{root}/sf0.01")
    assert rows.where("previous + price_effect + started + ended + use_effect != current").count() == 0


def test_repeated_refresh_changes_nothing(spark, root):
    folder, out = f"{root}/sf0.001", new_run_dir(spark, "test-totals")
    first = totals.refresh_daily_totals(spark, folder, out=out)
    assert first.where("refreshed").count() > 0
    before = next(p for p in first.inputFiles() if out not in p).split("/daily_total.parquet")[0]
    again = totals.refresh_daily_totals(spark, folder, runs=(before, out))
    assert again.where("refreshed").count() == 0
    assert again.drop("refreshed").exceptAll(first.drop("refreshed")).count() == 0 and again.count() == first.count()


def test_items_come_change_and_go(spark):
    """Made-up listings: an app grows, another vanishes and returns renamed."""
    t = [dt.datetime(2025, 4, 3, h) for h in range(3)]

    def app(at, guid, name):
        return (at, at, guid, name, "STARTED", None, None, None, None)

    apps = spark.createDataFrame([app(t[0], "a", "x"), app(t[0], "b", "y"), app(t[1], "a", "x"), app(t[2], "a", "x"), app(t[2], "b", "z")], schemas.APP_SNAP)
    processes = spark.createDataFrame([(t[i], t[i], f"p{i}", "web", n, 64, 0, ((("a",),),)) for i, n in enumerate([1, 1, 3])], schemas.PROCESS_SNAP)
    found = inventory_changes(apps, processes, spark.createDataFrame([], schemas.SERVICE_INSTANCE_SNAP))
    assert sorted(map(tuple, found.select("guid", F.hour("snapshot_ts"), "attribute", "old_value", "new_value").collect())) == [
        ("a", 2, "memory", "64", "192"), ("b", 1, "listed", "true", "false"), ("b", 2, "listed", "false", "true")]
