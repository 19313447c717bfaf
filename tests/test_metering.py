import pytest
from pyspark.sql import functions as F
from usagebook.operators import meters
from usagebook.operators.recording import UUID_PATTERN
from usagebook.plans import metering
from usagebook.sources.store import StoredTables
from usagebook.sources.tables import Tables, new_run_dir

JOBS = [
    "inventory_scan", "app_memory_usage", "service_instance_usage", "usage_attribution", "reading_union",
    "build_nodes", "observation_screen", "hourly_reading_dedup", "discover_meters", "discover_orgs",
    "discover_kinds", "discover_resources", "upsert_resources", "upsert_nodes",
]


def test_screening_keeps_rejected_rows_apart(spark, root):
    out = new_run_dir(spark, "test-screening")
    rows = metering.observation_screen(spark, f"{root}/odd", out)
    rejected = spark.read.parquet(f"{out}/quarantine.parquet")
    assert rejected.count() == rows.where("reason is not null").count() > 0


def test_changed_resources_bring_their_orgs_and_kinds(spark, root):
    """Every plan and well-formed org of a changed resource is stored afterwards, and none twice."""
    folder, out = f"{root}/sf0.01", new_run_dir(spark, "test-resources")
    metering.upsert_resources(spark, folder, out)
    before, after = StoredTables(spark, [folder]), StoredTables(spark, [folder, out])
    orgs = after.cf_org.select("id")
    assert orgs.distinct().count() == orgs.count() >= before.cf_org.count()
    named = after.usage_resource.where(F.col("cf_org_id").rlike(UUID_PATTERN)).select(F.lower("cf_org_id").alias("id"))
    changed = metering.latest_instance_changes(Tables(spark, folder).service_instance_snap)
    assert named.join(changed.select(F.lower("cf_org_id").alias("id")), "id", "left_semi").join(orgs, "id", "left_anti").count() == 0
    kinds = before.usage_resource.select("meter", F.col("kind_natural_id").alias("natural_id")).union(after.resource_kind.select("meter", "natural_id"))
    assert changed.selectExpr("meter", "kind_natural_id as natural_id").join(kinds, ["meter", "natural_id"], "left_anti").count() == 0


def test_an_apps_hours_stay_together(spark):
    """Listings made up for the test: 10 apps in each of 24 hours, with two processes each; the app of none has no memory."""
    listed = spark.range(0, 240, 1, 8).selectExpr(
        "timestamp_seconds(1743638400 + 3600 * (id div 10)) AS snapshot_ts", "concat('app-', id % 10) AS guid", "'shop' AS name",
        "'STARTED' AS state", "named_struct('guid', 's', 'name', 'dev', 'organization_guid', 'o') AS space",
        "named_struct('space', named_struct('data', named_struct('guid', 's'))) AS relationships")
    processes = listed.where("guid <> 'app-0'").selectExpr(
        "snapshot_ts", "named_struct('app', named_struct('data', named_struct('guid', guid))) AS relationships", "2L AS instances", "64L AS memory_in_mb")
    used = meters.app_memory_usage(listed, processes.union(processes)).withColumn("task", F.spark_partition_id())
    found = used.groupBy("resource_natural_id").agg(F.count_distinct("task"), F.count_distinct("snapshot_ts"), F.count("*"), F.min("value"), F.max("value"))
    assert {tuple(r) for r in found.collect()} == {(f"app-{i}", 1, 24, 24, 256 * (i > 0), 256 * (i > 0)) for i in range(10)}
