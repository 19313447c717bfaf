"""Pricing measurements in exact integer microcredits.

A price applies to one (meter, kind) over a half-open validity range
``[valid_from, valid_to)`` (null bounds are unbounded). Prices of one kind may
overlap; at any instant the applicable price is the one with the latest
``valid_from`` (null counts as earliest), then the highest id.

Overlaps are resolved once, on the small price table, into disjoint ranges.
Facts then join those ranges on (meter, kind) with a range condition, which
can match at most one range per row - keyless duplicate measurements are
never multiplied and never merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagebook.functions import money, periods
from usagebook.functions.joins import broadcast_if_small
from usagebook.operators.reports import prune_to_readings

KIND = ["meter", "kind_natural_id"]
PRICED_COLUMNS = ("reading_id", "meter", "resource_natural_id", "value", "amount_microcredits", "price_id",
                  "newly_priced")

# Sentinels for unbounded ends while sorting range boundaries.
def _min_ts():
    return F.lit("0001-01-01 00:00:00").cast("timestamp")


def _max_ts():
    return F.lit("9999-12-31 00:00:00").cast("timestamp")


def effective_price_ranges(prices: DataFrame) -> DataFrame:
    """Disjoint ``[range_from, range_to)`` per (meter, kind) with the price that applies there.

    Time is split at every bound of the kind's prices; each elementary range
    takes the winning price among those covering it; adjacent ranges of the
    same price merge. Null bounds mean unbounded; instants with no valid price
    have no row.
    """
    p = prices.select(*KIND, F.col("id").alias("price_id"), "microcredits_per_unit", "unit",
                      F.coalesce("valid_from", _min_ts()).alias("vf"), F.coalesce("valid_to", _max_ts()).alias("vt"))
    bounds = p.select(*KIND, F.explode(F.array("vf", "vt")).alias("t")).distinct()
    # A kind has few prices, so ordering its bounds is a small per-kind window.
    step = Window.partitionBy(*KIND).orderBy("t")
    pieces = bounds.withColumn("t_end", F.lead("t").over(step)).filter(F.col("t_end").isNotNull())
    covering = pieces.join(p, KIND).filter((F.col("vf") <= F.col("t")) & (F.col("vt") >= F.col("t_end")))
    win = covering.groupBy(*KIND, "t", "t_end").agg(
        F.max(F.struct("vf", "price_id", "microcredits_per_unit", "unit")).alias("w"))
    win = win.select(*KIND, "t", "t_end", F.col("w.price_id").alias("price_id"),
                     F.col("w.microcredits_per_unit").alias("microcredits_per_unit"), F.col("w.unit").alias("unit"))
    # Merge runs of the same price that touch: a new run starts where the
    # previous piece ends elsewhere or has another price.
    order = Window.partitionBy(*KIND).orderBy("t")
    starts = win.withColumn(
        "new_run",
        F.when((F.lag("t_end").over(order) == F.col("t")) & (F.lag("price_id").over(order) == F.col("price_id")),
               0).otherwise(1))
    runs = starts.withColumn("run", F.sum("new_run").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    merged = runs.groupBy(*KIND, "run", "price_id", "microcredits_per_unit", "unit").agg(
        F.min("t").alias("t"), F.max("t_end").alias("t_end"))
    return merged.select(
        *KIND,
        F.when(F.col("t") == _min_ts(), F.lit(None).cast("timestamp")).otherwise(F.col("t")).alias("range_from"),
        F.when(F.col("t_end") == _max_ts(), F.lit(None).cast("timestamp")).otherwise(F.col("t_end")).alias("range_to"),
        "price_id", "microcredits_per_unit", "unit",
    )


def in_range(ts, lower, upper):
    return (lower.isNull() | (lower <= ts)) & (upper.isNull() | (ts < upper))


def period_readings(readings: DataFrame, as_of, zone: str = periods.BUSINESS_ZONE) -> DataFrame:
    """Readings inside the local calendar month before ``as_of``."""
    start, end = periods.previous_local_month(as_of, zone)
    return readings.filter((F.col("created_at") >= start) & (F.col("created_at") < end)).select(
        "id", "created_at")


def price_measurements(measurements: DataFrame, readings: DataFrame, resources: DataFrame, prices: DataFrame,
                       as_of, zone: str = periods.BUSINESS_ZONE, enforce_validity: bool = True) -> DataFrame:
    """The period's measurements with unpriced rows priced at reading time.

    One row per measurement row (repeats kept) whose reading falls in the
    local month before ``as_of``. Rows already priced keep their amount and
    price id; rows with no resource or no valid price stay null.
    ``amount = microcredits_per_unit * value / unit``, truncated toward zero
    per row. ``newly_priced`` marks rows priced now.
    """
    period = period_readings(readings, as_of, zone)
    measurements = prune_to_readings(measurements, period)
    reads = broadcast_if_small(period.select(
        F.col("id").alias("reading_id"), F.col("created_at").alias("reading_created_at")), bounded_by=readings)
    kinds = broadcast_if_small(resources.groupBy("meter", F.col("natural_id").alias("resource_natural_id")).agg(
        F.min("kind_natural_id").alias("kind_natural_id")), bounded_by=resources)
    if enforce_validity:
        ranges = effective_price_ranges(prices)
    else:
        ranges = prices.groupBy(*KIND).agg(F.max(F.struct("id", "microcredits_per_unit", "unit")).alias("w")).select(
            *KIND, F.lit(None).cast("timestamp").alias("range_from"), F.lit(None).cast("timestamp").alias("range_to"),
            F.col("w.id").alias("price_id"), F.col("w.microcredits_per_unit").alias("microcredits_per_unit"),
            F.col("w.unit").alias("unit"))
    # Splitting n prices of a kind at their bounds yields fewer than 2n ranges.
    ranges = broadcast_if_small(ranges.select(
        *KIND, "range_from", "range_to", F.col("price_id").alias("new_price_id"), "microcredits_per_unit", "unit"),
        bounded_by=prices, per_row=2)

    facts = measurements.join(reads, "reading_id").join(kinds, ["meter", "resource_natural_id"], "left")
    cond = ((facts.meter == ranges.meter) & (facts.kind_natural_id == ranges.kind_natural_id)
            & in_range(facts.reading_created_at, ranges.range_from, ranges.range_to))
    joined = facts.join(ranges, cond, "left").select(facts["*"], "new_price_id", "microcredits_per_unit", "unit")

    unpriced = F.col("amount_microcredits").isNull()
    priceable = unpriced & F.col("new_price_id").isNotNull()
    amount = money.price_amount(F.col("microcredits_per_unit"), F.col("value"), F.col("unit"))
    return joined.select(
        "reading_id", "meter", "resource_natural_id", "value",
        F.when(priceable, amount).otherwise(F.col("amount_microcredits")).alias("amount_microcredits"),
        F.when(unpriced, F.col("new_price_id")).otherwise(F.col("price_id")).alias("price_id"),
        priceable.alias("newly_priced"),
        "transaction_id", "reading_created_at",
    )


def unpriced_kinds(resources: DataFrame, prices: DataFrame, at) -> DataFrame:
    """Kinds in use with no price valid at ``at``; ``never_priced`` when no price exists at all."""
    at_col = periods.as_timestamp(at)
    used = resources.groupBy(*KIND).agg(F.count(F.lit(1)).alias("resources"))
    price_info = prices.groupBy(*KIND).agg(
        F.max(in_range(at_col, F.col("valid_from"), F.col("valid_to"))).alias("valid_now"))
    joined = used.join(broadcast_if_small(price_info, bounded_by=prices), KIND, "left")
    return joined.filter(~F.coalesce(F.col("valid_now"), F.lit(False))).select(
        *KIND, "resources", F.col("valid_now").isNull().alias("never_priced"))


def change_prices(prices: DataFrame, new: DataFrame, start) -> DataFrame:
    """The price list after ``new`` prices come into force at ``start``.

    ``new`` holds one row of ``(meter, kind_natural_id, unit_of_measure, microcredits_per_unit, unit)`` per
    kind. Stored prices of these kinds that are valid at ``start`` end there; a new price lasts until the
    kind's next stored price begins. Earlier usage keeps its prices. Kinds that already have a price from
    exactly ``start`` on are left alone, so a repeated change adds nothing.
    """
    at = periods.as_timestamp(start)
    done = prices.where(F.col("valid_from") == at).select(*KIND).distinct()
    later = prices.where(F.col("valid_from") > at).groupBy(*KIND).agg(F.min("valid_from").alias("valid_to"))
    fresh = new.join(done, KIND, "left_anti").join(later, KIND, "left")
    last = prices.agg(F.coalesce(F.max("id"), F.lit(0)).alias("last"))
    # One list of prices has few kinds, so they are numbered in one task.
    number = F.row_number().over(Window.orderBy(*KIND))
    added = fresh.withColumn("n", number).join(F.broadcast(last)).select(
        (F.col("last") + F.col("n")).alias("id"), *KIND, "unit_of_measure", "microcredits_per_unit", "unit",
        at.alias("valid_from"), "valid_to")
    ended = prices.join(fresh.select(*KIND, F.lit(True).alias("ends")), KIND, "left").withColumn(
        "valid_to", F.when(F.col("ends") & in_range(at, F.col("valid_from"), F.col("valid_to")), at).otherwise(F.col("valid_to")))
    return ended.select(*added.columns).unionByName(added)
