import pytest

from tests.compare import spark_rows
from usagebook.plans import recording
from usagebook.sources.store import StoredTables
from usagebook.sources.tables import Tables, new_run_dir


def test_rerun_records_nothing(spark, root):
    folder = f"{root}/sf0.001"
    t = Tables(spark, folder)
    store = StoredTables(spark, [folder])
    run1 = new_run_dir(spark, "test-rec")
    first = recording.record_snapshots(store, t.app_snap, t.process_snap, t.service_instance_snap, run1)
    n1 = first.count()
    assert n1 > 0
    store2 = store.with_run(run1)
    assert store2.usage_reading.count() > store.usage_reading.count()
    assert store2.usage_measurement.count() == store.usage_measurement.count() + n1
    run2 = new_run_dir(spark, "test-rec")
    second = recording.record_snapshots(store2, t.app_snap, t.process_snap, t.service_instance_snap, run2)
    assert second.count() == 0
    store3 = store2.with_run(run2)
    assert store3.usage_reading.count() == store2.usage_reading.count()
    assert store3.resource_node.count() == store2.resource_node.count()
    hours = store3.usage_reading.selectExpr("date_trunc('hour', created_at) h").groupBy("h").count()
    assert hours.filter("count > 1").count() == 0


def test_quarantine_holds_rejected_rows(spark, root):
    folder = f"{root}/odd"
    t = Tables(spark, folder)
    run = new_run_dir(spark, "test-quarantine")
    recording.record_snapshots(StoredTables(spark, [folder]), t.app_snap, t.process_snap,
                               t.service_instance_snap, run)
    q = spark.read.parquet(f"{run}/quarantine.parquet")
    assert q.filter("accepted").count() == 0
    assert set(r.reason for r in q.select("reason").distinct().collect()) <= {"empty", "bad_org"}


def test_unfinished_run_stays_hidden(spark, root):
    folder = f"{root}/sf0.001"
    store = StoredTables(spark, [folder])
    run = new_run_dir(spark, "test-partial")
    from usagebook.sources.store import write_table
    # A run that wrote facts but died before writing its readings.
    write_table(store.usage_measurement.limit(5), run, "usage_measurement")
    assert store.with_run(run).usage_measurement.count() == store.usage_measurement.count()


def test_later_losing_snapshot_keeps_winner_nodes(spark, root):
    """A second snapshot in an already claimed hour changes no node.

    Nodes are built from the winning snapshots' rows only, so listing the same
    apps and instances again a second later (and arriving later) adds nothing.
    """
    from pyspark.sql import functions as F

    folder = f"{root}/sf0.001"
    t = Tables(spark, folder)
    store = StoredTables(spark, [folder])
    run_a = new_run_dir(spark, "test-nodes")
    recording.record_snapshots(store, t.app_snap, t.process_snap, t.service_instance_snap, run_a)
    last = spark.read.parquet(f"{run_a}/usage_reading.parquet").agg(F.max("created_at")).first()[0]
    assert last is not None and last.minute * 60 + last.second < 3599

    def with_copy(df):
        later = df.filter(F.col("snapshot_ts") == F.lit(last)).withColumns({
            "snapshot_ts": F.col("snapshot_ts") + F.expr("INTERVAL 1 SECOND"),
            "received_at": F.col("received_at") + F.expr("INTERVAL 1 SECOND")})
        return df.unionByName(later)

    run_b = new_run_dir(spark, "test-nodes")
    recording.record_snapshots(store, with_copy(t.app_snap), with_copy(t.process_snap),
                               with_copy(t.service_instance_snap), run_b)
    nodes_a = spark_rows(spark.read.parquet(f"{run_a}/resource_node.parquet"))
    nodes_b = spark_rows(spark.read.parquet(f"{run_b}/resource_node.parquet"))
    assert sorted(nodes_a, key=repr) == sorted(nodes_b, key=repr)
    readings_b = spark.read.parquet(f"{run_b}/usage_reading.parquet")
    assert readings_b.filter(F.col("created_at") > F.lit(last)).count() == 0


def made_up_listings(spark, rows):
    """The three listings with one item each at the given ``(listing, snapshot, received)`` times, made up for the tests."""
    from usagebook.sources import schemas

    out = []
    for name, schema in (("app", schemas.APP_SNAP), ("process", schemas.PROCESS_SNAP), ("service_instance", schemas.SERVICE_INSTANCE_SNAP)):
        times = spark.createDataFrame([(s, r) for listing, s, r in rows if listing == name], "s string, r string")
        values = {"snapshot_ts": "timestamp(s)", "received_at": "timestamp(r)", "guid": f"'{name}-1'", "name": "'x'", "state": "'STARTED'",
                  "type": "'managed'" if name == "service_instance" else "'web'", "instances": "2L", "memory_in_mb": "64L", "disk_in_mb": "1L",
                  "relationships": "named_struct('app', named_struct('data', named_struct('guid', 'app-1')))" if name == "process" else "null"}
        out.append(times.selectExpr(*(f"cast({values.get(f.name, 'null')} as {f.dataType.simpleString()}) as {f.name}" for f in schema.fields)))
    return out


def test_a_snapshot_is_all_rows_of_the_three_listings(spark):
    """The first snapshot has no apps, and of the third one the processes arrive first."""
    from usagebook.operators.recording import hourly_reading_dedup
    from usagebook.sources.inventory import snapshot_arrivals

    listings = made_up_listings(spark, [
        ("service_instance", "2025-05-01 10:05", "2025-05-01 10:06"), ("app", "2025-05-01 10:10", "2025-05-01 10:11"),
        ("app", "2025-05-01 11:20", "2025-05-01 11:40"), ("process", "2025-05-01 11:20", "2025-05-01 11:21"),
        ("app", "2025-05-01 11:10", "2025-05-01 11:30"), ("app", "2025-05-01 12:10", "2025-05-01 12:30")])
    readings = spark.sql("select 1L as id, timestamp'2025-05-01 12:59:59' as created_at, false as periodic")
    got = {str(r.snapshot_ts)[11:16]: r.accepted for r in hourly_reading_dedup(snapshot_arrivals(*listings), readings).collect()}
    assert got == {"10:05": True, "10:10": False, "11:20": True, "11:10": False, "12:10": False}


def test_overlapping_runs_record_an_hour_once(spark, root):
    folder, claims = f"{root}/sf0.001", new_run_dir(spark, "test-claims")
    # Neither run knows of the other's output, as if both had started at the same time.
    first, second = new_run_dir(spark, "test-first"), new_run_dir(spark, "test-second")
    assert recording.hourly_usage_recording(spark, folder, out=first, claims=claims).count() > 0
    assert recording.hourly_usage_recording(spark, folder, out=second, claims=claims).isEmpty()


def test_hours_of_a_dead_run_can_be_taken_over(spark):
    from usagebook.sources.claims import HourClaims, HourTaken
    from usagebook.sources.store import finish_run

    folder, runs = new_run_dir(spark, "test-claims"), [new_run_dir(spark, "test-run") for _ in range(3)]
    claims = HourClaims(spark, folder)
    assert claims.take([1, 2], runs[0]) == [1, 2] and claims.take([2, 3], runs[1]) == [3]
    finish_run(spark, runs[1])
    assert HourClaims(spark, folder, lease=0).take([1, 3], runs[2]) == [1]
    claims.check(runs[1])
    claims.check(runs[2])
    with pytest.raises(HourTaken):
        claims.check(runs[0])


def test_a_run_writes_only_changed_nodes(spark, root):
    from pyspark.sql import functions as F
    from usagebook.sources.store import finish_run, write_table

    folder = f"{root}/sf0.001"
    t, run = Tables(spark, folder), new_run_dir(spark, "test-nodes")
    recording.hourly_usage_recording(spark, folder, out=run)
    store = StoredTables(spark, [folder, run])
    # An hour later everything is listed again, with one app renamed.
    recorded = store.usage_reading.select(F.col("created_at").alias("snapshot_ts"))
    last = t.app_snap.join(recorded, "snapshot_ts").agg(F.max("snapshot_ts")).first()[0]
    later = F.col("snapshot_ts") + F.expr("INTERVAL 100 HOURS")
    listed = [df.filter(F.col("snapshot_ts") == F.lit(last)).withColumn("snapshot_ts", later) for df in (t.app_snap, t.process_snap, t.service_instance_snap)]
    one = listed[0].filter("space is not null and state = 'STARTED'").agg(F.min("guid")).first()[0]
    first, second = new_run_dir(spark, "test-nodes"), new_run_dir(spark, "test-nodes")
    recording.record_snapshots(store, *listed, first)
    renamed = listed[0].withColumn("name", F.when(F.col("guid") == one, "renamed").otherwise(F.col("name")))
    again = [df.withColumn("snapshot_ts", later) for df in (renamed, *listed[1:])]
    store = store.with_run(first)
    recording.record_snapshots(store, *again, second)
    written = spark.read.parquet(f"{second}/resource_node.parquet").collect()
    assert [(r.resource_natural_id, r.slug) for r in written] == [(one, "app_renamed")]
    now, before = store.with_run(second).resource_node, store.resource_node
    assert now.count() == before.count() == before.select("customer_id", "resource_natural_id").distinct().count()
    assert now.exceptAll(before).count() == 1


def test_listings_stay_in_place_when_narrowed_to_the_winners(spark, root):
    """The winners are few whatever their estimated size, so no listing is shuffled by its snapshot time."""
    apps = Tables(spark, f"{root}/sf0.001").app_snap
    first = apps.selectExpr("unix_micros(min(snapshot_ts))").first()[0]
    winners = spark.range(10**7).filter("id = 0").selectExpr(f"timestamp_micros(id + {first}) AS snapshot_ts")
    rows, = recording._winning_rows([apps], winners)
    assert rows.count() == apps.filter(f"unix_micros(snapshot_ts) = {first}").count() > 0
    assert "BroadcastHashJoin" in rows._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ["hourly_usage_recording", "record_readings"])
def test_recorded_rows_of_a_resource_lie_together(spark, root, job):
    """In each partition a resource's hours follow each other, which keeps files small."""
    rows = getattr(recording, job)(spark, f"{root}/sf0.001")
    ids = [[r.resource_natural_id for r in part] for part in rows.rdd.glom().collect()]
    assert all(part == sorted(part) for part in ids)


def test_recorded_hours_of_an_app_share_a_file(spark, root):
    """Listings that arrive in many files are stored by resource, where a long id takes room once."""
    folder, run = f"{root}/sf0.001", new_run_dir(spark, "test-together")
    t = Tables(spark, folder)
    listings = [df.repartition(8) for df in (t.app_snap, t.process_snap, t.service_instance_snap)]
    recording.record_snapshots(StoredTables(spark, [folder]), *listings, run)
    stored = spark.read.parquet(f"{run}/screened_batch.parquet").where("meter = 'cfapps'")
    files = stored.selectExpr("resource_natural_id AS id", "_metadata.file_path AS file").distinct()
    assert files.count() == files.select("id").distinct().count() > 1


def _hourly_listings(spark, apps, hours):
    """Listings of as many apps with one process each, the same every hour."""
    at = "timestamp'2025-04-03 00:01:00' + make_interval(0, 0, 0, 0, cast(id div {0} AS int)) AS snapshot_ts".format(apps)
    guid = f"format_string('00000000-0000-4000-8000-%012d', id % {apps})"
    listed = spark.range(apps * hours).selectExpr("id", at, f"{guid} AS guid").selectExpr("*", "snapshot_ts AS received_at")
    space = "named_struct('guid', 'space', 'name', 'dev', 'organization_guid', '10000000-0000-4000-8000-000000000000') AS space"
    return (listed.selectExpr("snapshot_ts", "received_at", "guid", "concat('app-', guid) AS name", "'STARTED' AS state", space),
            listed.selectExpr("snapshot_ts", "received_at", "guid", "2L AS instances", "64L AS memory_in_mb",
                              "named_struct('app', named_struct('data', named_struct('guid', guid))) AS relationships"))


def test_tasks_sort_a_bounded_number_of_rows(spark, root, monkeypatch):
    """However little room repeated ids take, recorded rows are dealt to tasks by their number."""
    from usagebook.sources import store

    monkeypatch.setattr(store, "ROWS_PER_TASK", 500, raising=False)
    folder, run = f"{root}/sf0.001", new_run_dir(spark, "test-tasks")
    apps, processes = _hourly_listings(spark, apps=40, hours=48)
    instances = Tables(spark, folder).service_instance_snap.limit(0)
    recorded = recording.record_snapshots(StoredTables(spark, [folder]), apps, processes, instances, run)
    assert [tuple(r) for r in recorded.groupBy("value").count().collect()] == [(128, 40 * 48)]
    for table in ("screened_batch", "usage_measurement"):
        files = spark.read.parquet(f"{run}/{table}.parquet").selectExpr("_metadata.file_path AS file").groupBy("file").count()
        assert max(r["count"] for r in files.collect()) < 1000


def test_hours_of_a_resource_collapse_without_a_sort(spark):
    from usagebook.operators.recording import first_seen_resources

    rows = [(3, "a", "old", None), (2, "a", "new", "y"), (2, "a", "new", "x"), (2, "a", "new", None), (4, "a", "first", "x"), (5, "b", None, None)]
    seen = spark.createDataFrame(rows, "at long, resource_natural_id string, kind_natural_id string, org_id string").selectExpr(
        "timestamp_seconds(at) AS snapshot_ts", "'cfapps' AS meter", "resource_natural_id", "kind_natural_id", "org_id")
    first = first_seen_resources(seen)
    assert sorted(tuple(r) for r in first.collect()) == [("cfapps", "a", "new", "x"), ("cfapps", "b", None, None)]
    assert "HashAggregate" in first._jdf.queryExecution().executedPlan().toString()
