"""Continuous metering, recording and feed monitoring over snapshot file streams.

No watermark is set anywhere: usage must never be dropped for lateness, so a
snapshot exported days late is still processed. The state that makes this
safe is explicit and bounded by the business, not by Spark's state store:

* the metering stream keeps the staged listing rows and recomputes only the
  snapshots a micro-batch touched; a snapshot's result is the version
  written by the last batch that touched it;
* the recording stream uses the stored readings (base tables plus every
  committed batch) as the set of claimed hours, and holds back the rows of
  hours whose first snapshot is still incomplete;
* the feed monitor keeps per-batch row counts per snapshot and sums them.

Every batch commits through :class:`BatchCommitLog`, so stopping, restarting
or replaying input already processed adds and loses nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagebook.operators import meters, quality, recording
from usagebook.plans.recording import RECORDED_COLUMNS, record_snapshots
from usagebook.sources import schemas
from usagebook.sources.store import StoredTables, compact_store, tasks_for
from usagebook.sources.tables import new_run_dir
from usagebook.streaming.listings import BatchCommitLog, split_listing, unified_stream

STAGED = "staged"
RESULT = "result"


def _run(stream: DataFrame, handler, checkpoint: str, trigger: dict | None = None) -> None:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    writer.start().awaitTermination()


# ---------------------------------------------------------------- app meter


def _staged_schema():
    from pyspark.sql import types as T
    fields = [T.StructField("listing", T.StringType()), T.StructField("snapshot_ts", T.TimestampType()),
              T.StructField("received_at", T.TimestampType())]
    fields += [T.StructField(n, s) for n, s in (("app", schemas.APP_SNAP), ("process", schemas.PROCESS_SNAP),
                                                ("service_instance", schemas.SERVICE_INSTANCE_SNAP))]
    return T.StructType(fields)


def _stage(rows: DataFrame, attempt: str) -> DataFrame:
    """Store a batch's listing rows and read them back; what was listed every hour lies together, so files stay small."""
    path = os.path.join(attempt, f"{STAGED}.parquet")
    listed = F.coalesce("app.guid", "process.guid", "service_instance.guid")
    rows.sortWithinPartitions(listed).write.parquet(path)
    return rows.sparkSession.read.schema(_staged_schema()).parquet(path)


def app_meter_handler(log: BatchCommitLog):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        attempt = log.new_attempt(batch_id)
        earlier = log.read(STAGED, _staged_schema())
        if earlier is not None:
            # A listing that has been staged before is a repeated export.
            batch = batch.join(earlier.select("listing", "snapshot_ts").distinct(), ["listing", "snapshot_ts"], "left_anti").select(*batch.columns)
        this = _stage(batch, attempt)
        touched = F.broadcast(this.select("snapshot_ts").distinct())  # a few per hour, however long the listings
        rows = this if earlier is None else earlier.drop("batch_id").unionByName(this)
        rows = rows.join(touched, "snapshot_ts", "left_semi")
        out = meters.app_memory_usage(split_listing(rows, "app"), split_listing(rows, "process"), tasks_for(rows.count()))
        out.write.parquet(os.path.join(attempt, f"{RESULT}.parquet"))
        log.commit(batch_id, attempt)
    return handle


def latest_versions(results: DataFrame | None, empty_schema: str, spark: SparkSession) -> DataFrame:
    """Per snapshot, the rows written by the last batch that touched it."""
    if results is None:
        return spark.createDataFrame([], empty_schema)
    newest = results.groupBy("snapshot_ts").agg(F.max("batch_id").alias("batch_id"))
    return results.join(F.broadcast(newest), ["snapshot_ts", "batch_id"], "left_semi").drop("batch_id")


def run_app_meter_stream(spark: SparkSession, landing: str, state_dir: str, trigger: dict | None = None) -> DataFrame:
    """Run (or resume) the app meter over the landing folder; returns the current result."""
    log = BatchCommitLog(spark, state_dir)
    stream = unified_stream(spark, landing, ("app", "process"))
    _run(stream, app_meter_handler(log), os.path.join(state_dir, "checkpoint"), trigger)
    return latest_versions(log.read(RESULT), "snapshot_ts timestamp, meter string, resource_natural_id string, "
                                             "kind_natural_id string, value bigint", spark)


def stream_app_memory_usage(spark: SparkSession, folder: str) -> DataFrame:
    return run_app_meter_stream(spark, folder, new_run_dir(spark, "app-meter-stream"))


# ---------------------------------------------------------------- recording


# What recording reads of the stored state; facts and ledger stay where they are.
RECORDING_STATE = ["cf_org", "usage_reading", "usage_resource", "resource_node"]


def _recording_store(spark: SparkSession, log: BatchCommitLog, base_folders: list[str],
                     compact_every: int) -> StoredTables:
    """Stored state for the next batch: the newest compaction (if any) plus the batches after it.

    Every ``compact_every`` committed batches the state is compacted into one
    folder, so the number of folders read stays bounded however long the
    stream runs. A compaction is committed by its marker like a batch.
    """
    runs = log.attempt_dirs()
    compactions = BatchCommitLog(spark, os.path.join(log.state_dir, "compactions")).attempt_dirs()
    base, done = list(base_folders), -1
    if compactions:
        done, folder = compactions[-1]
        base = [folder]
    pending = [d for bid, d in runs if bid > done]
    store = StoredTables(spark, base + pending)
    if compact_every and len(pending) >= compact_every:
        clog = BatchCommitLog(spark, os.path.join(log.state_dir, "compactions"))
        last = max(bid for bid, _ in runs)
        folder = clog.new_attempt(last)
        store = compact_store(store, folder, RECORDING_STATE)
        clog.commit(last, folder)
    return store


HELD = "held"


def undecided_hours(rows: DataFrame, readings: DataFrame, patience: int) -> DataFrame:
    """The free hours whose first received snapshot may still be incomplete, as rows of ``hour``.

    A snapshot is complete when all three listings have arrived, or when the feed has moved on by
    ``patience`` seconds since its first row came: it then has no such listing.
    """
    snapshots = rows.groupBy("snapshot_ts").agg(F.min("received_at").alias("received_at"), F.count_distinct("listing").alias("listings"))
    newest = rows.agg(F.max("received_at").alias("newest"))
    waiting = (F.col("listings") < 3) & (F.unix_seconds("newest") - F.unix_seconds("received_at") < patience)
    first = recording.hourly_reading_dedup(snapshots, readings).filter("accepted").select("snapshot_ts", "hour")
    # One row of the newest arrival beside one row per free hour.
    return first.join(snapshots, "snapshot_ts").join(F.broadcast(newest)).filter(waiting).select("hour")


def recording_handler(log: BatchCommitLog, base_folders: list[str], compact_every: int = 24, patience: int = 0):
    def with_held(batch: DataFrame) -> DataFrame:
        """The batch and the rows that the batch before held back."""
        done = log.attempt_dirs()
        if not done:
            return batch
        return batch.unionByName(batch.sparkSession.read.schema(_staged_schema()).parquet(os.path.join(done[-1][1], f"{HELD}.parquet")))

    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        attempt = log.new_attempt(batch_id)
        rows = _stage(with_held(batch), attempt)
        store = _recording_store(batch.sparkSession, log, base_folders, compact_every)
        # A few hours at most wait at a time.
        waiting = [r.hour for r in undecided_hours(rows, store.usage_reading, patience).collect()]
        held = F.date_trunc("hour", "snapshot_ts").isin(waiting)
        rows.filter(held).write.parquet(os.path.join(attempt, f"{HELD}.parquet"))
        rows = rows.filter(~held)
        recorded = record_snapshots(store, split_listing(rows, "app"), split_listing(rows, "process"),
                                    split_listing(rows, "service_instance"), attempt)
        recorded.write.parquet(os.path.join(attempt, f"{RESULT}.parquet"))
        log.commit(batch_id, attempt)
    return handle


def run_recording_stream(spark: SparkSession, landing: str, stored_folders: list[str], state_dir: str,
                         trigger: dict | None = None, compact_every: int = 24, patience: int = 6 * 3600) -> DataFrame:
    """Run (or resume) recording over the landing folder; returns every recorded observation so far.

    The listings of a snapshot may land apart. Its hour waits until all three are in, or until rows
    have been received ``patience`` seconds after its first one.
    """
    log = BatchCommitLog(spark, state_dir)
    _run(unified_stream(spark, landing), recording_handler(log, stored_folders, compact_every, patience),
         os.path.join(state_dir, "checkpoint"), trigger)
    res = log.read(RESULT)
    if res is None:
        return spark.createDataFrame([], "reading_created_at timestamp, meter string, resource_natural_id string, "
                                         "kind_natural_id string, org_id string, value bigint")
    return res.select(*RECORDED_COLUMNS)


def stream_usage_recording(spark: SparkSession, folder: str) -> DataFrame:
    """Record a folder whose exports are complete, so no listing needs to be waited for."""
    return run_recording_stream(spark, folder, [folder], new_run_dir(spark, "recording-stream"), patience=0)


# ---------------------------------------------------------------- feed monitor


def lateness_handler(log: BatchCommitLog):
    def handle(batch: DataFrame, batch_id: int) -> None:
        if log.is_committed(batch_id):
            return
        attempt = log.new_attempt(batch_id)
        counts = batch.groupBy("snapshot_ts").agg(
            F.min("received_at").alias("received_at"),
            F.count(F.when(F.col("listing") == "app", 1)).alias("apps"),
            F.count(F.when(F.col("listing") == "process", 1)).alias("processes"),
            F.count(F.when(F.col("listing") == "service_instance", 1)).alias("instances"))
        counts.write.parquet(os.path.join(attempt, f"{RESULT}.parquet"))
        log.commit(batch_id, attempt)
    return handle


def run_lateness_stream(spark: SparkSession, landing: str, state_dir: str, trigger: dict | None = None) -> DataFrame:
    log = BatchCommitLog(spark, state_dir)
    _run(unified_stream(spark, landing), lateness_handler(log), os.path.join(state_dir, "checkpoint"), trigger)
    res = log.read(RESULT)
    if res is None:
        res = spark.createDataFrame([], "snapshot_ts timestamp, received_at timestamp, apps long, processes long, "
                                        "instances long")
    arrivals = res.groupBy("snapshot_ts").agg(
        F.min("received_at").alias("received_at"), F.sum("apps").alias("apps"),
        F.sum("processes").alias("processes"), F.sum("instances").alias("instances"))
    return quality.snapshot_lateness(arrivals)


def snapshot_lateness(spark: SparkSession, folder: str) -> DataFrame:
    return run_lateness_stream(spark, folder, new_run_dir(spark, "lateness-stream"))
