"""Recording: claim reading hours, screen observations, discover dimensions.

The stored state is the set of readings (at most one per UTC hour), the
dimension tables (meters, orgs, kinds, resources, report nodes) and the
measurement facts. Operators here compute what a batch of observations adds
to that state; writing is left to the jobs in ``usagebook.plans``.

Every step is a set operation (anti joins against stored keys, grouped
minimum/maximum per key), so the work is distributed by key and a recorded
snapshot recorded again adds nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagebook.functions.joins import broadcast_if_small

# Canonical UUID text: 8-4-4-4-12 hexadecimal digits, either case.
UUID_PATTERN = r"^[0-9A-Fa-f]{8}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{4}-[0-9A-Fa-f]{12}\z"

SCREEN_COLUMNS = ("snapshot_ts", "meter", "resource_natural_id", "kind_natural_id", "org_id", "value",
                  "accepted", "reason")


def stored_hours(readings: DataFrame) -> DataFrame:
    return readings.select(F.date_trunc("hour", "created_at").alias("hour")).distinct()


def hourly_reading_dedup(candidates: DataFrame, readings: DataFrame) -> DataFrame:
    """Which snapshot claims each UTC hour.

    ``candidates`` holds ``(snapshot_ts, received_at)``; one row per distinct
    snapshot (its earliest arrival). A snapshot is accepted when its hour has
    no stored reading and it is the first of that hour by ``received_at``, then
    ``snapshot_ts``. Stored readings are never replaced; losers are reported
    with ``accepted = false``.
    """
    snaps = candidates.groupBy("snapshot_ts").agg(F.min("received_at").alias("received_at"))
    snaps = snaps.withColumn("hour", F.date_trunc("hour", "snapshot_ts"))
    taken = broadcast_if_small(stored_hours(readings).withColumn("taken", F.lit(True)), bounded_by=readings)
    first = Window.partitionBy("hour").orderBy(F.col("received_at").asc_nulls_last(), "snapshot_ts")
    return (
        snaps.join(taken, "hour", "left")
        .withColumn("rank", F.row_number().over(first))
        .select("snapshot_ts", "received_at", "hour",
                (F.col("taken").isNull() & (F.col("rank") == 1)).alias("accepted"))
    )


def observation_screen(observations: DataFrame) -> DataFrame:
    """Screen observations: flag empty rows and malformed org ids, normalise org ids.

    ``reason`` is 'empty' when meter and resource id are both '', else
    'bad_org' when the org id is set but not canonical UUID text, else null.
    Valid org ids are lower-cased; '' becomes null. Negative, zero, huge and
    repeated values pass unchanged.
    """
    org = F.col("org_id")
    empty = (F.col("meter") == "") & (F.col("resource_natural_id") == "")
    bad_org = org.isNotNull() & (org != "") & ~org.rlike(UUID_PATTERN)
    reason = F.when(empty, F.lit("empty")).when(bad_org, F.lit("bad_org"))
    clean_org = F.when(org.isNull() | (org == "") | bad_org, F.when(bad_org, org)).otherwise(F.lower(org))
    return observations.select(
        "snapshot_ts", "meter", "resource_natural_id", "kind_natural_id",
        clean_org.alias("org_id"), "value", reason.isNull().alias("accepted"), reason.alias("reason"),
    )


def accepted(screened: DataFrame) -> DataFrame:
    return screened.filter(F.col("accepted"))


def discover_meters(accepted_obs: DataFrame, resources: DataFrame) -> DataFrame:
    """Meter names seen in accepted observations, not blank, not yet stored."""
    known = resources.select("meter").distinct()
    seen = accepted_obs.select("meter").filter(F.length(F.trim("meter")) > 0).distinct()
    return seen.join(broadcast_if_small(known, bounded_by=resources), "meter", "left_anti")


def discover_orgs(accepted_obs: DataFrame, orgs: DataFrame) -> DataFrame:
    """Unknown org ids (compared lower-case) of accepted observations, with no name or customer."""
    known = orgs.select(F.lower("id").alias("id")).distinct()
    seen = accepted_obs.filter(F.col("org_id").isNotNull()).select(F.col("org_id").alias("id")).distinct()
    return seen.join(broadcast_if_small(known, bounded_by=orgs), "id", "left_anti").select(
        "id", F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("customer_id"))


def discover_kinds(accepted_obs: DataFrame, resources: DataFrame) -> DataFrame:
    """(meter, kind) pairs of accepted observations not yet stored; '' is a valid kind."""
    known = resources.select("meter", F.col("kind_natural_id").alias("natural_id")).distinct()
    seen = accepted_obs.select("meter", F.col("kind_natural_id").alias("natural_id")).distinct()
    cond = (seen.meter.eqNullSafe(known.meter)) & (seen.natural_id.eqNullSafe(known.natural_id))
    return seen.join(broadcast_if_small(known, bounded_by=resources), cond, "left_anti").select(
        "meter", "natural_id", F.lit(None).cast("string").alias("name"))


def first_seen_resources(accepted_obs: DataFrame) -> DataFrame:
    """Per (meter, resource id), kind and org from its earliest snapshot.

    Ties in that snapshot take the smallest kind, then the smallest org id
    with nulls last. The hours of a resource collapse first, by a minimum that
    needs no sort, so only its few different kinds and orgs are compared.
    """
    key = ["meter", F.col("resource_natural_id").alias("natural_id")]
    seen = accepted_obs.groupBy(*key, "kind_natural_id", "org_id").agg(F.min("snapshot_ts").alias("snapshot_ts"))
    order = F.struct(
        "snapshot_ts", F.col("kind_natural_id").isNull(), "kind_natural_id",
        F.col("org_id").isNull(), "org_id")
    return seen.groupBy("meter", "natural_id").agg(
        F.min(order).alias("o")
    ).select("meter", "natural_id", F.col("o.kind_natural_id").alias("kind_natural_id"),
             F.col("o.org_id").alias("cf_org_id"))


def discover_resources(accepted_obs: DataFrame, resources: DataFrame) -> DataFrame:
    """Resources not yet stored as (meter, natural_id); stored resources never change."""
    known = resources.select("meter", "natural_id").distinct()
    return first_seen_resources(accepted_obs).join(known, ["meter", "natural_id"], "left_anti")


def upsert_resources(resources: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored resources with ``changes`` applied: a changed key takes the change's kind and org.

    ``changes`` holds (meter, natural_id, kind_natural_id, cf_org_id); repeated
    keys resolve to the smallest kind, then the smallest org (nulls last).
    Null can be assigned.
    """
    order = F.struct(F.col("kind_natural_id").isNull(), "kind_natural_id", F.col("cf_org_id").isNull(),
                     "cf_org_id")
    latest = changes.groupBy("meter", "natural_id").agg(F.min(order).alias("o")).select(
        "meter", "natural_id", F.col("o.kind_natural_id").alias("kind_natural_id"),
        F.col("o.cf_org_id").alias("cf_org_id"))
    kept = resources.join(latest.select("meter", "natural_id"), ["meter", "natural_id"], "left_anti")
    return kept.unionByName(latest)


NODE_KEY = ["customer_id", "resource_natural_id"]


def newest_nodes(built: DataFrame) -> DataFrame:
    """One node per (customer, resource id): that of the latest snapshot; ties take the greatest path."""
    return built.groupBy(*NODE_KEY).agg(F.max(F.struct("snapshot_ts", "path", "slug")).alias("n")).select(
        *NODE_KEY, F.col("n.slug").alias("slug"), F.col("n.path").alias("path"))


def changed_nodes(stored: DataFrame, built: DataFrame) -> DataFrame:
    """The newest built nodes that are not stored yet or have another slug or path there."""
    known = stored.select(*NODE_KEY, F.struct("slug", "path").alias("known")).distinct()
    return newest_nodes(built).join(known, NODE_KEY, "left").filter(
        ~F.struct("slug", "path").eqNullSafe(F.col("known"))).drop("known")


def upsert_nodes(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Merge built nodes (with ``snapshot_ts``) into stored nodes per (customer, resource id).

    The latest snapshot's node wins; ties take the greatest path. Keys not
    rebuilt keep their stored slug and path. The same resource under two
    customers stays two rows.
    """
    newest = newest_nodes(built)
    kept = stored.select(*NODE_KEY, "slug", "path").distinct().join(newest.select(*NODE_KEY), NODE_KEY, "left_anti")
    return kept.unionByName(newest)


def readings_for(snapshots: DataFrame, periodic: bool = True) -> DataFrame:
    """New reading rows for accepted snapshots; the id is the epoch hour of the reading.

    At most one reading exists per UTC hour, so the epoch hour is a unique,
    deterministic id: re-recording the same hour yields the same id.
    """
    return snapshots.select(
        (F.unix_seconds(F.col("snapshot_ts")) / 3600).cast("long").alias("id"),
        F.col("snapshot_ts").alias("created_at"),
        F.lit(periodic).alias("periodic"),
    )
