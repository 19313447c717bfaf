"""Inventory snapshot listings: apps, processes and service instances.

Each listing row carries ``snapshot_ts`` (time of the listing) and
``received_at`` (arrival). Relationship ids sit at
``relationships.<parent>.data.guid``; included parents (space, plan and
offering) are nested structs that may be missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCAN_COLUMNS = ("listing", "snapshot_ts", "received_at", "guid", "name", "state", "parent_guid",
                "org_guid", "plan_guid", "instances", "memory_in_mb")


def flat_apps(apps: DataFrame) -> DataFrame:
    return apps.select(
        F.lit("app").alias("listing"), "snapshot_ts", "received_at", "guid", "name", "state",
        F.col("relationships.space.data.guid").alias("parent_guid"),
        F.col("space.organization_guid").alias("org_guid"),
        F.lit(None).cast("string").alias("plan_guid"),
        F.lit(None).cast("long").alias("instances"),
        F.lit(None).cast("long").alias("memory_in_mb"),
    )


def flat_processes(processes: DataFrame) -> DataFrame:
    return processes.select(
        F.lit("process").alias("listing"), "snapshot_ts", "received_at", "guid",
        F.lit(None).cast("string").alias("name"), F.col("type").alias("state"),
        F.col("relationships.app.data.guid").alias("parent_guid"),
        F.lit(None).cast("string").alias("org_guid"),
        F.lit(None).cast("string").alias("plan_guid"),
        "instances", "memory_in_mb",
    )


def flat_instances(instances: DataFrame) -> DataFrame:
    return instances.select(
        F.lit("service_instance").alias("listing"), "snapshot_ts", "received_at", "guid", "name",
        F.col("type").alias("state"),
        F.col("relationships.space.data.guid").alias("parent_guid"),
        F.col("space.organization_guid").alias("org_guid"),
        F.col("relationships.service_plan.data.guid").alias("plan_guid"),
        F.lit(None).cast("long").alias("instances"),
        F.lit(None).cast("long").alias("memory_in_mb"),
    )


def inventory_scan(apps: DataFrame, processes: DataFrame, instances: DataFrame) -> DataFrame:
    """One flat row per listed app, process and service instance; repeats kept, text untouched."""
    return flat_apps(apps).unionByName(flat_processes(processes)).unionByName(flat_instances(instances))


def snapshot_arrivals(*listings: DataFrame) -> DataFrame:
    """One row per snapshot: its earliest ``received_at`` over the given listings."""
    parts = [df.select("snapshot_ts", "received_at") for df in listings]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy("snapshot_ts").agg(F.min("received_at").alias("received_at"))
