"""What changed: inventory from one snapshot to the next, and charges from one month to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagebook.functions import money, periods
from usagebook.functions.joins import broadcast_if_small
from usagebook.operators.pricing import KIND, effective_price_ranges, in_range

ATTRIBUTES = ("name", "state", "space", "plan", "memory")


def listed_items(apps: DataFrame, processes: DataFrame, instances: DataFrame) -> DataFrame:
    """One row per snapshot and listed app or service instance, with its ``ATTRIBUTES``.

    An app's memory sums its processes in that snapshot. Processes meet their app in the same grouping, so
    there is no join of the listings. Of a repeated item each attribute takes its smallest value.
    """
    text, number = F.lit(None).cast("string"), F.lit(None).cast("long")
    rows = apps.select(
        F.lit("app").alias("listing"), "snapshot_ts", "guid", F.lit(True).alias("listed"), "name", "state",
        F.col("relationships.space.data.guid").alias("space"), text.alias("plan"), F.lit(0).cast("long").alias("memory"),
    ).unionByName(processes.select(
        F.lit("app").alias("listing"), "snapshot_ts", F.col("relationships.app.data.guid").alias("guid"), F.lit(False).alias("listed"),
        text.alias("name"), text.alias("state"), text.alias("space"), text.alias("plan"),
        (F.col("instances") * F.col("memory_in_mb")).alias("memory"),
    )).unionByName(instances.select(
        F.lit("service_instance").alias("listing"), "snapshot_ts", "guid", F.lit(True).alias("listed"), "name",
        F.col("type").alias("state"), F.col("relationships.space.data.guid").alias("space"),
        F.col("relationships.service_plan.data.guid").alias("plan"), number.alias("memory")))
    return rows.groupBy("listing", "snapshot_ts", "guid").agg(
        F.max("listed").alias("listed"), *(F.min(c).alias(c) for c in ATTRIBUTES[:-1]),
        F.sum("memory").cast("string").alias("memory")).filter("listed").drop("listed")


def inventory_changes(apps: DataFrame, processes: DataFrame, instances: DataFrame) -> DataFrame:
    """``listing, guid, snapshot_ts, attribute, old_value, new_value``: what differs from the snapshot before.

    An item that appears or vanishes has one row, for the attribute ``listed``.
    """
    times = apps.select(F.lit("app").alias("listing"), "snapshot_ts").unionByName(
        instances.select(F.lit("service_instance").alias("listing"), "snapshot_ts")).distinct()
    in_time = Window.partitionBy("listing").orderBy("snapshot_ts")
    times = times.select("listing", "snapshot_ts", F.lag("snapshot_ts").over(in_time).alias("previous_ts"),
                         F.lead("snapshot_ts").over(in_time).alias("next_ts"))
    # An item has one row per snapshot, so its history is a small window.
    history = Window.partitionBy("listing", "guid").orderBy("snapshot_ts")
    items = listed_items(apps, processes, instances).join(times, ["listing", "snapshot_ts"])
    items = items.withColumn("before", F.lag(F.struct("snapshot_ts", *ATTRIBUTES)).over(history)).withColumn(
        "seen_next", F.lead("snapshot_ts").over(history))

    def change(at, attribute, old, new):
        return F.struct(at.alias("snapshot_ts"), F.lit(attribute).alias("attribute"), old.alias("old_value"), new.alias("new_value"))

    now, stayed = F.col("snapshot_ts"), F.col("before.snapshot_ts").eqNullSafe(F.col("previous_ts"))
    found = [F.when(F.col("previous_ts").isNotNull() & ~stayed, change(now, "listed", F.lit("false"), F.lit("true"))),
             F.when(F.col("next_ts").isNotNull() & ~F.col("seen_next").eqNullSafe(F.col("next_ts")),
                    change(F.col("next_ts"), "listed", F.lit("true"), F.lit("false")))]
    found += [F.when(F.col("previous_ts").isNotNull() & stayed & ~F.col(f"before.{c}").eqNullSafe(F.col(c)),
                     change(now, c, F.col(f"before.{c}"), F.col(c))) for c in ATTRIBUTES]
    changes = items.select("listing", "guid", F.explode(F.filter(F.array(*found), lambda c: c.isNotNull())).alias("c"))
    return changes.select("listing", "guid", "c.*")


def charge_changes(previous: DataFrame, current: DataFrame, resources: DataFrame, prices: DataFrame, orgs: DataFrame,
                   old_prices_at) -> DataFrame:
    """Why each org's charge went from ``previous`` to ``current``, the priced measurements of two periods.

    ``price_effect`` is what the current use costs more than at the prices of ``old_prices_at``; at those
    prices, ``started`` and ``ended`` are due to resources of only one period, and ``use_effect`` to other use
    by the rest. The four always add up to the whole change. Measurements without an amount don't count.
    """
    at, resource = periods.as_timestamp(old_prices_at), ["meter", "resource_natural_id"]
    known = resources.groupBy("meter", F.col("natural_id").alias("resource_natural_id")).agg(
        F.min("kind_natural_id").alias("kind_natural_id"), F.min("cf_org_id").alias("org_id"))
    old = effective_price_ranges(prices).filter(in_range(at, F.col("range_from"), F.col("range_to"))).select(
        *KIND, "microcredits_per_unit", "unit")
    rates = known.join(broadcast_if_small(old, bounded_by=prices), KIND, "left").select(*resource, "microcredits_per_unit", "unit")
    amount = F.col("amount_microcredits")
    # Amounts are cut to whole microcredits per measurement, so old prices apply before anything is summed.
    priced_before = F.coalesce(money.price_amount(F.col("microcredits_per_unit"), F.col("value"), F.col("unit")), amount)
    now = current.filter(amount.isNotNull()).join(broadcast_if_small(rates, bounded_by=resources), resource, "left").groupBy(*resource).agg(
        F.sum(amount).alias("current"), F.sum(priced_before).alias("old"))
    before = previous.filter(amount.isNotNull()).groupBy(*resource).agg(F.sum(amount).alias("previous"))
    both = before.join(now, resource, "full").join(known.select(*resource, "org_id"), resource, "left")

    def total(value, name):
        return F.coalesce(F.sum(value), F.lit(0)).cast("long").alias(name)

    was, costs = F.col("previous"), F.col("old")
    effects = both.groupBy("org_id").agg(
        total(was, "previous"), total(F.col("current"), "current"), total(F.col("current") - costs, "price_effect"),
        total(F.when(was.isNull(), costs), "started"), total(F.when(costs.isNull(), -was), "ended"), total(costs - was, "use_effect"))
    owners = orgs.select(F.col("id").alias("org_id"), "customer_id")
    return effects.join(owners, "org_id", "left").select(
        "customer_id", "org_id", "previous", "current", "price_effect", "started", "ended", "use_effect")
