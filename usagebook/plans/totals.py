"""Keeping the table of daily usage totals current."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.operators import pricing
from usagebook.operators.totals import daily_totals, reading_day
from usagebook.plans.charging import PRICING_AS_OF, price_period
from usagebook.sources.store import FINISHED, StoredTables, finish_run, path_exists, read_written, write_table
from usagebook.sources.tables import new_run_dir, table_path

TABLE = "daily_total"
SCHEMA = "org_id string, meter string, measurements long, quantity long, microcredits long, refreshed boolean, day date"


def _runs_with_totals(store: StoredTables) -> list[str]:
    return [f for f in store.folders if path_exists(store.spark, table_path(f, TABLE)) and path_exists(store.spark, os.path.join(f, FINISHED))]


def stored_totals(store: StoredTables) -> DataFrame:
    """The totals as they stand: of each day those of the newest run that wrote it.

    ``refreshed`` marks what the newest run priced.
    """
    out, runs = None, _runs_with_totals(store)
    for folder in runs:
        part = read_written(store.spark, folder, TABLE, SCHEMA).withColumn("refreshed", F.col("refreshed") & F.lit(folder == runs[-1]))
        out = part if out is None else out.join(part.select("day").distinct(), "day", "left_anti").select(*part.columns).unionByName(part)
    return out.select("org_id", "meter", "day", "measurements", "quantity", "microcredits", "refreshed")


def build_totals(store: StoredTables, out: str) -> None:
    """Write the totals of all stored measurements as they are."""
    facts = store.usage_measurement.withColumn("newly_priced", F.lit(False))
    write_table(daily_totals(facts, store.usage_reading, store.usage_resource), out, TABLE, partition_by="day")
    finish_run(store.spark, out)


def refresh_totals(store: StoredTables, as_of, out: str) -> None:
    """Price the month before ``as_of`` and write the totals of the days on which something got its price.

    Prices and totals become visible together. A day may reach into another month, so what it holds
    besides the priced month is read from the store.
    """
    priced, _ = price_period(store.spark, store, as_of, out)
    readings = store.usage_reading
    touched = priced.filter("newly_priced").select(reading_day("reading_created_at").alias("day")).distinct()
    of_days = readings.withColumn("day", reading_day()).join(touched, "day", "left_semi").select("id", "created_at")
    outside = of_days.join(pricing.period_readings(readings, as_of), "id", "left_anti")
    columns = ["reading_id", "meter", "resource_natural_id", "value", "amount_microcredits"]
    others = pricing.prune_to_readings(store.usage_measurement, outside).join(
        outside.select(F.col("id").alias("reading_id")), "reading_id", "left_semi").select(*columns, F.lit(False).alias("newly_priced"))
    facts = priced.select(*columns, "newly_priced").unionByName(others)
    write_table(daily_totals(facts, of_days, store.usage_resource), out, TABLE, partition_by="day")
    finish_run(store.spark, out)


def refresh_daily_totals(spark: SparkSession, folder: str, as_of=PRICING_AS_OF, runs: tuple[str, ...] = (),
                         out: str | None = None) -> DataFrame:
    """Price the month before ``as_of``, bring the daily totals up to date and return them all.

    ``runs`` are the folders of earlier runs, oldest first. Without totals in them, these are built first.
    """
    store = StoredTables(spark, [folder, *runs])
    if not _runs_with_totals(store):
        first = new_run_dir(spark, "totals")
        build_totals(store, first)
        store = store.with_run(first)
    out = out or new_run_dir(spark, "totals")
    refresh_totals(store, as_of, out)
    return stored_totals(store.with_run(out))
