"""Metering jobs over the snapshot listings of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.operators import changes, meters, recording
from usagebook.plans.recording import write_screened
from usagebook.sources import inventory
from usagebook.sources.store import finish_run, read_written, write_table
from usagebook.sources.tables import Tables, new_run_dir


def inventory_scan(spark: SparkSession, folder: str) -> DataFrame:
    """All three listings as flat rows, read with explicit schemas."""
    t = Tables(spark, folder)
    return inventory.inventory_scan(t.app_snap, t.process_snap, t.service_instance_snap)


def inventory_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Change log of apps and service instances from each snapshot to the next."""
    t = Tables(spark, folder)
    return changes.inventory_changes(t.app_snap, t.process_snap, t.service_instance_snap)


def app_memory_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return meters.app_memory_usage(t.app_snap, t.process_snap)


def service_instance_usage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return meters.service_instance_usage(t.service_instance_snap)


def usage_attribution(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return meters.usage_attribution(t.app_snap, t.process_snap, t.service_instance_snap, t.cf_org)


def reading_union(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    details = [meters.app_usage_detail(t.app_snap, t.process_snap),
               meters.service_usage_detail(t.service_instance_snap)]
    return meters.reading_union(details, t.cf_org)


def build_nodes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return meters.build_nodes(t.app_snap, t.process_snap, t.service_instance_snap, t.cf_org)


def observation_screen(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All observations with their verdict; the rejected ones are also written to ``quarantine``."""
    return write_screened(recording.observation_screen(reading_union(spark, folder)), out or new_run_dir(spark, "screening"))


def _accepted(spark: SparkSession, folder: str) -> DataFrame:
    return recording.accepted(recording.observation_screen(reading_union(spark, folder)))


def hourly_reading_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Which snapshot claims each UTC hour; a snapshot is all rows of the three listings with one time."""
    t = Tables(spark, folder)
    return recording.hourly_reading_dedup(
        inventory.snapshot_arrivals(t.app_snap, t.process_snap, t.service_instance_snap), t.usage_reading)


def discover_meters(spark: SparkSession, folder: str) -> DataFrame:
    return recording.discover_meters(_accepted(spark, folder), Tables(spark, folder).usage_resource)


def discover_orgs(spark: SparkSession, folder: str) -> DataFrame:
    return recording.discover_orgs(_accepted(spark, folder), Tables(spark, folder).cf_org)


def discover_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return recording.discover_kinds(_accepted(spark, folder), Tables(spark, folder).usage_resource)


def discover_resources(spark: SparkSession, folder: str) -> DataFrame:
    return recording.discover_resources(_accepted(spark, folder), Tables(spark, folder).usage_resource)


def latest_instance_changes(instances: DataFrame) -> DataFrame:
    """Managed instances of the newest snapshot as resource changes (kind = plan, org from space)."""
    newest = instances.agg(F.max("snapshot_ts").alias("snapshot_ts"))
    org = F.col("space.organization_guid")
    return instances.filter(F.col("type") == "managed").join(newest, "snapshot_ts", "left_semi").select(
        F.lit(meters.SERVICE_METER).alias("meter"), F.col("guid").alias("natural_id"),
        F.col("relationships.service_plan.data.guid").alias("kind_natural_id"),
        F.when(org == "", F.lit(None).cast("string")).otherwise(org).alias("cf_org_id"),
    )


def upsert_resources(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Resources with the newest listing's plans and orgs; writes them and the orgs and kinds that are new."""
    t, out = Tables(spark, folder), out or new_run_dir(spark, "resources")
    changed = latest_instance_changes(t.service_instance_snap)
    seen = changed.select("meter", "kind_natural_id", F.lower("cf_org_id").alias("org_id"))
    write_table(recording.discover_orgs(seen.filter(F.col("org_id").rlike(recording.UUID_PATTERN)), t.cf_org), out, "cf_org")
    write_table(recording.discover_kinds(seen, t.usage_resource), out, "resource_kind")
    write_table(recording.upsert_resources(t.usage_resource, changed), out, "usage_resource", replaces=True)
    finish_run(spark, out)
    return read_written(spark, out, "usage_resource")


def upsert_nodes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    built = meters.build_nodes_detail(t.app_snap, t.process_snap, t.service_instance_snap, t.cf_org)
    return recording.upsert_nodes(t.resource_node, built)
