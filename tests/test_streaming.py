"""Streaming jobs must end where the batch jobs end, across restarts and replays."""

import os

import pytest
from pyspark.sql import functions as F

from usagebook.plans import metering, recording
from usagebook.sources.tables import Tables, new_run_dir
from usagebook.streaming import jobs

LISTINGS = ["app_snap", "process_snap", "service_instance_snap"]


def _land_in_waves(spark, folder, waves=4):
    """Copy the listings into a landing folder as ``waves`` exports, in order of arrival."""
    t = Tables(spark, folder)
    arrivals = t.app_snap.groupBy("snapshot_ts").agg(F.min("received_at").alias("r")).orderBy("r", "snapshot_ts")
    order = [r.snapshot_ts for r in arrivals.collect()]
    step = -(-len(order) // waves)
    landing = new_run_dir(spark, "landing")
    groups = [order[i:i + step] for i in range(0, len(order), step)]

    def land(i):
        for name in LISTINGS:
            df = getattr(t, name).filter(F.col("snapshot_ts").isin(groups[i]))
            df.coalesce(1).write.parquet(os.path.join(landing, f"{name}-{i}.parquet"))
    return landing, len(groups), land


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


@pytest.mark.parametrize("sf", ["sf0.001"])
def test_app_meter_stream_equals_batch_after_restarts(spark, root, sf):
    folder = f"{root}/{sf}"
    landing, n, land = _land_in_waves(spark, folder)
    state = new_run_dir(spark, "stream-state")
    for i in range(n):
        land(i)
        jobs.run_app_meter_stream(spark, landing, state)
    # A restart with nothing new is a no-op, and so is an export that lands again.
    again = spark.read.parquet(os.path.join(landing, "app_snap-0.parquet"))
    again.coalesce(1).write.parquet(os.path.join(landing, "app_snap-repeated.parquet"))
    out = jobs.run_app_meter_stream(spark, landing, state)
    assert _same(out, metering.app_memory_usage(spark, folder))


def test_recording_stream_equals_batch_after_restarts(spark, root):
    folder = f"{root}/sf0.001"
    landing, n, land = _land_in_waves(spark, folder)
    state = new_run_dir(spark, "stream-state")
    for i in range(n):
        land(i)
        # Compact after every second batch so resumed runs read a compacted state.
        jobs.run_recording_stream(spark, landing, [folder], state, compact_every=2)
    out = jobs.run_recording_stream(spark, landing, [folder], state, compact_every=2)
    assert os.listdir(os.path.join(state, "compactions", "commits"))
    assert _same(out, recording.hourly_usage_recording(spark, folder))
    hours = out.select(F.date_trunc("hour", "reading_created_at").alias("h"), "reading_created_at").distinct()
    assert hours.groupBy("h").count().filter("count > 1").count() == 0


def test_lateness_stream_counts_rows(spark, root):
    folder = f"{root}/sf0.001"
    t = Tables(spark, folder)
    out = jobs.snapshot_lateness(spark, folder)
    assert out.count() == t.app_snap.select("snapshot_ts").union(t.process_snap.select("snapshot_ts")).union(
        t.service_instance_snap.select("snapshot_ts")).distinct().count()
    assert out.agg(F.sum("apps")).first()[0] == t.app_snap.count()
    assert out.agg(F.sum("processes")).first()[0] == t.process_snap.count()


def test_lateness_stream_matches_reference_sql(spark, folder):
    from tests.compare import assert_same_rows
    from usagebook.plans.reference_sql import reference_sql
    assert_same_rows(jobs.snapshot_lateness(spark, folder), reference_sql("snapshot_lateness"), folder)


def test_recording_waits_for_listings_that_land_later(spark, root):
    """Apps land one wave before processes, and these one before instances; the apps come in two files."""
    folder = f"{root}/sf0.001"
    t = Tables(spark, folder)
    times = [r.snapshot_ts for r in t.app_snap.groupBy("snapshot_ts").agg(F.min("received_at").alias("r")).orderBy("r", "snapshot_ts").collect()]
    half, landing, state = len(times) // 2, new_run_dir(spark, "landing"), new_run_dir(spark, "stream-state")
    waves = [times[:half], times[half:]]

    def land(name, rows, wave):
        rows.coalesce(1).write.parquet(os.path.join(landing, f"{name}-{wave}.parquet"))

    early = F.crc32("guid") % 2 == 0
    for i in range(4):
        for lag, name in enumerate(LISTINGS):
            if 0 <= i - lag < 2:
                rows = getattr(t, name).filter(F.col("snapshot_ts").isin(waves[i - lag]))
                if name == "app_snap":
                    land("app_snap-late", rows.filter(~early), i)
                    rows = rows.filter(early)
                land(name, rows, i)
        out = jobs.run_recording_stream(spark, landing, [folder], state, patience=10 ** 9)
        assert out.isEmpty() == (i < 2)
    complete = t.app_snap.select("snapshot_ts").intersect(t.process_snap.select("snapshot_ts")).intersect(
        t.service_instance_snap.select("snapshot_ts"))
    assert complete.count() == len(times)
    assert _same(out, recording.hourly_usage_recording(spark, folder))


def test_a_missing_listing_is_not_waited_for_forever(spark):
    from tests.test_recording import made_up_listings
    from usagebook.streaming.jobs import undecided_hours

    def rows(*times):
        parts = [df.select(F.lit(name).alias("listing"), "snapshot_ts", "received_at")
                 for name, df in zip(("app", "process", "service_instance"), made_up_listings(spark, times))]
        return parts[0].union(parts[1]).union(parts[2])

    none = spark.createDataFrame([], "id long, created_at timestamp, periodic boolean")
    first = [("app", "2025-05-01 10:05", "2025-05-01 10:06")]
    whole = [(name, "2025-05-01 11:05", "2025-05-01 11:06") for name in ("app", "process", "service_instance")]
    assert [r.hour.hour for r in undecided_hours(rows(*first, *whole), none, 7200).collect()] == [10]
    assert undecided_hours(rows(*first, *whole), none, 3600).isEmpty()


def test_one_attempt_of_a_batch_commits(spark):
    from py4j.protocol import Py4JJavaError
    from usagebook.streaming.listings import BatchCommitLog

    log = BatchCommitLog(spark, new_run_dir(spark, "test-log"))
    first, second = log.new_attempt(3), log.new_attempt(3)
    log.commit(3, first)
    with pytest.raises(Py4JJavaError):
        log.commit(3, second)
    assert log.attempt_dirs() == BatchCommitLog(spark, log.state_dir).attempt_dirs() == [(3, first)]


def test_newest_results_are_found_without_shuffling_them(spark):
    results = spark.range(10**7).filter("id < 3").selectExpr("timestamp_seconds(0) AS snapshot_ts", "id AS batch_id", "id AS value")
    out = jobs.latest_versions(results, "", spark)
    assert [r.value for r in out.collect()] == [2]
    assert "BroadcastHashJoin" in out._jdf.queryExecution().executedPlan().toString()


def test_staged_rows_of_an_app_lie_together(spark, root):
    from usagebook.streaming.listings import LISTINGS as SCHEMAS

    apps = Tables(spark, f"{root}/sf0.001").app_snap.orderBy("snapshot_ts").coalesce(1)
    others = [F.lit(None).cast(SCHEMAS[name][1]).alias(name) for name in ("process", "service_instance")]
    rows = apps.select(F.lit("app").alias("listing"), "snapshot_ts", "received_at", F.struct(*apps.columns).alias("app"), *others)
    staged = [r.guid for r in jobs._stage(rows, new_run_dir(spark, "staged")).select("app.guid").collect()]
    assert len(staged) == apps.count() and staged == sorted(staged)


def test_recorded_hours_of_an_app_share_a_file_of_their_batch(spark, root):
    """Exports of many hours that are recorded at once are stored by resource, not by hour."""
    folder, state = f"{root}/sf0.001", new_run_dir(spark, "stream-state")
    landing, n, land = _land_in_waves(spark, folder, waves=8)
    for i in range(n):
        land(i)
    recorded = jobs.run_recording_stream(spark, landing, [folder], state, patience=0)
    assert _same(recorded, recording.hourly_usage_recording(spark, folder))
    stored = spark.read.parquet(f"{state}/batches/batch=*/attempt=*/{jobs.RESULT}.parquet").where("meter = 'cfapps'")
    files = stored.selectExpr("resource_natural_id AS id", "_metadata.file_path AS file").distinct()
    assert files.count() == files.select("id").distinct().count() > 1
