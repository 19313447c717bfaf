"""Daily usage totals, which reports can read instead of every measurement."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.functions.joins import broadcast_if_small

TOTAL_KEY = ("org_id", "meter", "day")


def reading_day(created_at: str = "created_at"):
    return F.to_date(created_at)


def daily_totals(measurements: DataFrame, readings: DataFrame, resources: DataFrame) -> DataFrame:
    """``org_id, meter, day, measurements, quantity, microcredits, refreshed`` per org, meter and UTC day.

    ``refreshed`` tells if any of the measurements is ``newly_priced``. Facts shrink to one row per resource
    and day before they meet the resources, so a resource with very many rows is no burden to one task.
    """
    days = broadcast_if_small(readings.select(F.col("id").alias("reading_id"), reading_day().alias("day")), bounded_by=readings)
    per_resource = measurements.join(days, "reading_id").groupBy("meter", "resource_natural_id", "day").agg(
        F.count(F.lit(1)).alias("measurements"), F.sum("value").alias("quantity"),
        F.sum("amount_microcredits").alias("microcredits"), F.max("newly_priced").alias("refreshed"))
    orgs = broadcast_if_small(resources.groupBy("meter", F.col("natural_id").alias("resource_natural_id")).agg(
        F.min("cf_org_id").alias("org_id")), bounded_by=resources)
    return per_resource.join(orgs, ["meter", "resource_natural_id"], "left").groupBy(*TOTAL_KEY).agg(
        *(F.sum(c).cast("long").alias(c) for c in ("measurements", "quantity", "microcredits")), F.max("refreshed").alias("refreshed"))
