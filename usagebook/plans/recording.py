"""The hourly recording job and the one-off admin reading.

Recording claims each free UTC hour for the first snapshot received in it,
screens that snapshot's observations, then writes - in this order - the new
dimensions (meters, orgs, kinds, resources, merged report nodes), the hour's
measurements (partitioned by reading day) and finally the reading rows.
Loaders only trust facts whose reading exists, so a run that dies half-way
leaves no visible partial hour, and a repeated run finds every hour taken and
writes nothing new.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.functions import periods
from usagebook.operators import meters, recording
from usagebook.sources import inventory
from usagebook.sources.claims import HourClaims
from usagebook.sources.store import StoredTables, finish_run, read_written, tasks_for, with_reading_day, write_table
from usagebook.sources.tables import Tables, checkpointed, new_run_dir

log = logging.getLogger(__name__)

RECORDED_COLUMNS = ("reading_created_at", "meter", "resource_natural_id", "kind_natural_id", "org_id", "value")
ONEOFF_AT = "2025-04-05 12:30:00"


def _measurement_rows(obs: DataFrame) -> DataFrame:
    return with_reading_day(obs.select(
        (F.unix_seconds("reading_created_at") / 3600).cast("long").alias("reading_id"),
        "meter", "resource_natural_id", "value",
        F.lit(None).cast("long").alias("amount_microcredits"),
        F.lit(None).cast("long").alias("transaction_id"),
        F.lit(None).cast("long").alias("price_id"),
        "reading_created_at",
    )).drop("reading_created_at")


def _winning_rows(listings: list[DataFrame], winners: DataFrame) -> list[DataFrame]:
    """Each listing narrowed to the winning snapshots.

    The winners' time range is applied first as a plain range filter, which
    reaches the Parquet scan and skips files and row groups of other hours
    (all of them on a re-run that finds every hour taken); the semi join then
    keeps exactly the winning snapshots.
    """
    lo, hi = winners.agg(F.unix_micros(F.min("snapshot_ts")), F.unix_micros(F.max("snapshot_ts"))).first()
    if lo is None:
        return [df.filter(F.lit(False)) for df in listings]
    in_range = F.col("snapshot_ts").between(F.timestamp_micros(F.lit(lo)), F.timestamp_micros(F.lit(hi)))
    keep = F.broadcast(winners)  # at most one row per hour, however many rows the listings have
    return [df.filter(in_range).join(keep, "snapshot_ts", "left_semi") for df in listings]


def write_screened(screened: DataFrame, out_folder: str) -> DataFrame:
    """Store screened observations, which later steps then read, and the rejected ones apart; log how many these are."""
    write_table(screened, out_folder, "screened_batch", together="resource_natural_id")
    batch = read_written(screened.sparkSession, out_folder, "screened_batch")
    write_table(batch.filter(~F.col("accepted")), out_folder, "quarantine")
    for row in batch.groupBy("reason").count().collect():
        if row["reason"] is not None:
            log.warning("screening: %d observations rejected as %s", row["count"], row["reason"])
    return batch


def record_snapshots(store: StoredTables, apps: DataFrame, processes: DataFrame, instances: DataFrame,
                     out_folder: str, claims: HourClaims | None = None) -> DataFrame:
    """Record the winning snapshot of every free hour into ``out_folder``.

    With ``claims``, hours that another run is recording at the same time are left to it. Returns the
    recorded observations with their reading time.
    """
    spark = store.spark
    arrived = recording.hourly_reading_dedup(inventory.snapshot_arrivals(apps, processes, instances), store.usage_reading)
    # One row per claimed hour: computed once, read by every later step.
    winners = checkpointed(arrived.filter("accepted").select("snapshot_ts"))
    if claims is not None:
        hour = F.floor(F.unix_seconds("snapshot_ts") / 3600).cast("long")
        ours = claims.take([r.hour for r in winners.select(hour.alias("hour")).collect()], out_folder)
        winners = winners.filter(hour.isin(ours))
    if winners.isEmpty():
        return spark.createDataFrame([], "reading_created_at timestamp, meter string, resource_natural_id string, "
                                         "kind_natural_id string, org_id string, value bigint")
    apps, processes, instances = _winning_rows([apps, processes, instances], winners)

    # Meters and nodes both read only the winning snapshots' listing rows.
    details = [meters.app_usage_detail(apps, processes, tasks_for(apps.count() + processes.count())),
               meters.service_usage_detail(instances).repartition(tasks_for(instances.count()), "resource_natural_id")]
    screened = recording.observation_screen(meters.reading_union(details, store.cf_org))

    batch = write_screened(screened, out_folder)
    acc = recording.accepted(batch)

    # Dimensions first.
    write_table(recording.discover_meters(acc, store.usage_resource), out_folder, "meter")
    write_table(recording.discover_orgs(acc, store.cf_org), out_folder, "cf_org")
    write_table(recording.discover_kinds(acc, store.usage_resource), out_folder, "resource_kind")
    write_table(recording.discover_resources(acc, store.usage_resource), out_folder, "usage_resource")
    built = meters.build_nodes_detail(apps, processes, instances, store.cf_org)
    write_table(recording.changed_nodes(store.resource_node, built), out_folder, "resource_node")

    # Then facts, then the readings that make them visible.
    recorded = acc.withColumnRenamed("snapshot_ts", "reading_created_at")
    write_table(_measurement_rows(recorded), out_folder, "usage_measurement", partition_by="reading_day",
                together="resource_natural_id", rows=acc.count())
    write_table(recording.readings_for(winners.select("snapshot_ts")), out_folder, "usage_reading")
    if claims is not None:
        claims.check(out_folder)
    finish_run(spark, out_folder)
    return recorded.select(*RECORDED_COLUMNS)


def hourly_usage_recording(spark: SparkSession, folder: str, runs: tuple[str, ...] = (), out: str | None = None,
                           claims: str | None = None) -> DataFrame:
    """Meter and record every free hour of the folder's snapshots into a fresh run folder.

    ``runs`` are the folders of earlier runs, oldest first: hours that they recorded are taken. Runs
    that may overlap share a folder of ``claims``, so that each hour is recorded by one of them.
    """
    t = Tables(spark, folder)
    out = out or new_run_dir(spark, "recording")
    return record_snapshots(StoredTables(spark, [folder, *runs]), t.app_snap, t.process_snap, t.service_instance_snap,
                            out, HourClaims(spark, claims) if claims else None)


def record_readings(spark: SparkSession, folder: str) -> DataFrame:
    """Record the snapshots received first in each free hour; returns the new measurements."""
    t = Tables(spark, folder)
    out = new_run_dir(spark, "readings")
    rec = record_snapshots(StoredTables(spark, [folder]), t.app_snap, t.process_snap, t.service_instance_snap, out)
    return rec.select("reading_created_at", "meter", "resource_natural_id", "value",
                      F.lit(None).cast("long").alias("amount_microcredits"))


def record_oneoff(store: StoredTables, apps: DataFrame, requested: DataFrame, at, out_folder: str) -> DataFrame:
    """Manual reading of value 1 for requested apps, taking the hour of ``at`` as a non-periodic reading.

    When that hour already has a reading nothing is written and every row
    reports ``recorded = false``.
    """
    at_col: Column = periods.as_timestamp(at)
    obs = meters.oneoff_observations(apps, requested, at_col)
    hour = F.date_trunc("hour", at_col)
    free = store.usage_reading.filter(F.date_trunc("hour", "created_at") == hour).isEmpty()
    if free:
        write_table(obs, out_folder, "oneoff_batch")
        obs = read_written(store.spark, out_folder, "oneoff_batch")
        changes = obs.select("meter", F.col("resource_natural_id").alias("natural_id"), "kind_natural_id",
                             F.col("org_id").alias("cf_org_id"))
        write_table(recording.discover_meters(obs, store.usage_resource), out_folder, "meter")
        named = obs.filter(F.col("org_id").rlike(recording.UUID_PATTERN))  # malformed ids are no orgs
        write_table(recording.discover_orgs(named, store.cf_org), out_folder, "cf_org")
        write_table(recording.discover_kinds(obs, store.usage_resource), out_folder, "resource_kind")
        write_table(recording.upsert_resources(store.usage_resource, changes), out_folder, "usage_resource",
                    replaces=True)
        stamped = obs.withColumn("reading_created_at", at_col)
        write_table(_measurement_rows(stamped), out_folder, "usage_measurement", partition_by="reading_day")
        reading = store.spark.range(1).select(at_col.alias("snapshot_ts"))
        write_table(recording.readings_for(reading, periodic=False), out_folder, "usage_reading")
        finish_run(store.spark, out_folder)
    return obs.withColumn("recorded", F.lit(free))


def oneoff_usage(spark: SparkSession, folder: str, requested: DataFrame, at=ONEOFF_AT) -> DataFrame:
    t = Tables(spark, folder)
    out = new_run_dir(spark, "oneoff")
    return record_oneoff(StoredTables(spark, [folder]), t.app_snap, requested, at, out)
