"""Meters: turn inventory snapshots into observations.

An observation is what a meter reports for one resource in one snapshot:
``(snapshot_ts, meter, resource_natural_id, kind_natural_id, value)`` plus the
org and customer it is attributed to and any lookup errors. Meters are plain
functions from listings to observation DataFrames, so a further meter plugs
in by producing the same columns (see :func:`reading_union`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagebook.functions import paths
from usagebook.functions.joins import broadcast_if_small

APP_METER = "cfapps"
SERVICE_METER = "cfservices"
ONEOFF_METER = "oneoff"

METER_COLUMNS = ("snapshot_ts", "meter", "resource_natural_id", "kind_natural_id", "value")
OBSERVATION_COLUMNS = ("snapshot_ts", "meter", "resource_natural_id", "kind_natural_id", "org_id",
                       "customer_id", "value", "errors")


def with_process_memory(apps: DataFrame, processes: DataFrame, tasks: int | None = None) -> DataFrame:
    """Listed apps with ``value``: instances x memory MB, summed over every process their snapshot lists for them.

    An app is listed again every hour, so both listings meet by app alone: its hours then stay next to each other,
    where repeating its ids takes hardly any room. They are sorted after the shuffle only, in ``tasks`` tasks if given:
    a task that reads a listing may hold far more rows than fit its memory.
    """
    used = processes.select("snapshot_ts", F.col("relationships.app.data.guid").alias("guid"),
                            (F.col("instances") * F.col("memory_in_mb")).alias("memory_mb")).filter(F.col("guid").isNotNull())
    rows = apps.withColumn("is_app", F.lit(True)).unionByName(used, allowMissingColumns=True)
    memory = F.sum("memory_mb").over(Window.partitionBy("guid", "snapshot_ts"))
    by_app = rows.repartition(tasks, "guid") if tasks else rows.repartition("guid")
    return (by_app.withColumn("value", F.coalesce(memory, F.lit(0)).cast("long")).filter("is_app").drop("is_app", "memory_mb"))


def _started_apps(apps: DataFrame) -> DataFrame:
    return apps.filter(F.col("state") == "STARTED")


def _space_org() -> list[Column]:
    """All that attribution needs of the included space, so that the rest of it need not be carried along."""
    return [F.col("space").isNull().alias("space_missing"), F.col("space.organization_guid").alias("space_org")]


def app_usage_detail(apps: DataFrame, processes: DataFrame, tasks: int | None = None) -> DataFrame:
    """App meter rows with the app's name and included space kept for attribution and nodes."""
    started = _started_apps(apps).select("snapshot_ts", "guid", "name", "space", *_space_org())
    return with_process_memory(started, processes, tasks).select(
        "snapshot_ts", F.lit(APP_METER).alias("meter"), F.col("guid").alias("resource_natural_id"),
        F.lit("").alias("kind_natural_id"), "value", "name", "space", "space_missing", "space_org",
        F.array().cast("array<string>").alias("meter_errors"),
        F.lit(None).cast("string").alias("plan_name"), F.lit(None).cast("string").alias("offering_name"),
    )


def app_memory_usage(apps: DataFrame, processes: DataFrame, tasks: int | None = None) -> DataFrame:
    """Memory MB of each STARTED app per snapshot, summed over its processes; 0 without any."""
    return app_usage_detail(apps, processes, tasks).select(*METER_COLUMNS)


def service_usage_detail(instances: DataFrame) -> DataFrame:
    """Service meter rows: value 1 per managed instance, plan as kind, names resolved."""
    plan = F.col("service_plan")
    offering = F.col("service_plan.service_offering")
    errors = F.filter(
        F.array(
            F.when(plan.isNull(), F.lit("plan not found")),
            F.when(offering.isNull(), F.lit("offering not found")),
        ),
        lambda e: e.isNotNull(),
    )
    return instances.filter(F.col("type") == "managed").select(
        "snapshot_ts", F.lit(SERVICE_METER).alias("meter"), F.col("guid").alias("resource_natural_id"),
        F.col("relationships.service_plan.data.guid").alias("kind_natural_id"),
        F.lit(1).cast("long").alias("value"), "name", "space", *_space_org(), errors.alias("meter_errors"),
        F.col("service_plan.name").alias("plan_name"),
        F.col("service_plan.service_offering.name").alias("offering_name"),
    )


def service_instance_usage(instances: DataFrame) -> DataFrame:
    return service_usage_detail(instances).select(
        *METER_COLUMNS, "plan_name", "offering_name", F.col("meter_errors").alias("errors"))


def _org_lookup(orgs: DataFrame) -> DataFrame:
    return broadcast_if_small(orgs.select(
        F.col("id").alias("org_key"), F.col("name").alias("org_name"), F.col("customer_id")))


def attribute(detail: DataFrame, orgs: DataFrame) -> DataFrame:
    """Resolve space -> org -> customer on meter detail rows.

    ``org_id`` is the included space's org guid ('' becomes null); a missing
    space keeps the row with a 'space not found' error ahead of the meter's
    own errors. An org unknown to the catalog keeps its id with no customer.
    """
    space_missing, org_raw = F.col("space_missing"), F.col("space_org")
    org_id = F.when(space_missing | (org_raw == ""), F.lit(None).cast("string")).otherwise(org_raw)
    errors = F.concat(
        F.when(space_missing, F.array(F.lit("space not found"))).otherwise(F.array().cast("array<string>")),
        F.col("meter_errors"),
    )
    lookup = _org_lookup(orgs)
    with_org = detail.withColumn("org_id", org_id).withColumn("errors", errors)
    return with_org.join(lookup, with_org.org_id == lookup.org_key, "left").drop("org_key")


def usage_attribution(apps: DataFrame, processes: DataFrame, instances: DataFrame,
                      orgs: DataFrame) -> DataFrame:
    """App and service observations with their org and customer."""
    return reading_union([app_usage_detail(apps, processes), service_usage_detail(instances)], orgs)


def reading_union(meter_details: list[DataFrame], orgs: DataFrame) -> DataFrame:
    """Concatenate every meter's attributed rows under their snapshot time; nothing is dropped."""
    out = None
    for d in meter_details:
        part = attribute(d, orgs).select(*OBSERVATION_COLUMNS)
        out = part if out is None else out.unionByName(part)
    return out


def build_nodes_detail(apps: DataFrame, processes: DataFrame, instances: DataFrame,
                       orgs: DataFrame) -> DataFrame:
    """Org, space and leaf report nodes, each with the latest ``snapshot_ts`` that produced it.

    Slugs sanitise every part; the org slug uses the catalog's org name ('' if
    unknown). Apps without an included space get only an orphan leaf under the
    unassigned customer.
    """
    app_rows = _started_apps(apps).select(
        "snapshot_ts", "guid", "space", F.lit("app").alias("leaf_kind"), F.col("name").alias("leaf_name"),
        F.lit(None).cast("string").alias("plan_name"), F.lit(None).cast("string").alias("offering_name"))
    svc_rows = instances.filter(F.col("type") == "managed").select(
        "snapshot_ts", "guid", "space", F.lit("svc").alias("leaf_kind"), F.col("name").alias("leaf_name"),
        F.col("service_plan.name").alias("plan_name"),
        F.col("service_plan.service_offering.name").alias("offering_name"))
    # The same app or instance is listed in every snapshot: collapse to one
    # row per distinct listing (keeping its latest snapshot) before slugging.
    rows = app_rows.unionByName(svc_rows).groupBy(
        "guid", "space", "leaf_kind", "leaf_name", "plan_name", "offering_name"
    ).agg(F.max("snapshot_ts").alias("snapshot_ts"))
    leaf = F.when(F.col("leaf_kind") == "app", paths.slug(F.lit("app"), F.col("leaf_name"))).otherwise(
        paths.slug(F.lit("svc"), F.col("offering_name"), F.col("plan_name"), F.col("leaf_name")))
    rows = rows.select("snapshot_ts", "guid", "space", "leaf_kind", leaf.alias("leaf_slug"))
    lookup = _org_lookup(orgs)
    rows = rows.join(lookup, rows.space.organization_guid == lookup.org_key, "left")
    customer = F.coalesce(F.col("customer_id"), F.lit(paths.UNASSIGNED_CUSTOMER))
    rows = rows.select("*", paths.slug(F.lit("cforg"), F.col("org_name")).alias("org_slug"),
                       paths.slug(F.lit("space"), F.col("space.name")).alias("space_slug"))
    org_slug, space_slug = F.col("org_slug"), F.col("space_slug")
    org_path = F.concat(F.lit("apps.usage."), org_slug)
    space_path = F.concat(org_path, F.lit("."), space_slug)
    orphan = F.col("space").isNull() & (F.col("leaf_kind") == "app")
    node = lambda rid, s, p: F.struct(rid.alias("resource_natural_id"), s.alias("slug"), p.alias("path"))
    nodes = F.when(
        ~orphan,
        F.array(
            node(F.col("space.organization_guid"), org_slug, org_path),
            node(F.col("space.guid"), space_slug, space_path),
            node(F.col("guid"), F.col("leaf_slug"), F.concat(space_path, F.lit("."), F.col("leaf_slug"))),
        ),
    ).otherwise(F.array(node(F.col("guid"), F.col("leaf_slug"),
                             F.concat(F.lit("orphan."), F.col("leaf_slug")))))
    built = rows.select(
        "snapshot_ts", F.when(orphan, F.lit(paths.UNASSIGNED_CUSTOMER)).otherwise(customer).alias("customer_id"),
        F.inline(nodes),
    )
    # An instance without its included space has no org or space id to hang
    # a node on; it keeps its leaf (under empty org and space names).
    return built.filter(F.col("resource_natural_id").isNotNull())


def build_nodes(apps: DataFrame, processes: DataFrame, instances: DataFrame, orgs: DataFrame) -> DataFrame:
    """Distinct report nodes built from every snapshot."""
    return build_nodes_detail(apps, processes, instances, orgs).select(
        "customer_id", "resource_natural_id", "slug", "path").distinct()


def oneoff_observations(apps: DataFrame, requested: DataFrame, at: Column) -> DataFrame:
    """Manual usage of value 1 for requested apps, whatever their state.

    Each app is taken from the latest snapshot at or before ``at`` that lists
    it; unknown apps give nothing; a guid requested twice gives one row.
    """
    req = requested.select(F.col("guid").alias("req_guid")).distinct()
    listed = apps.filter(F.col("snapshot_ts") <= at).join(
        req, F.col("guid") == F.col("req_guid"), "left_semi")
    latest = listed.groupBy("guid").agg(F.max_by(F.struct("snapshot_ts", "space"), F.struct(
        "snapshot_ts", F.col("space.organization_guid"))).alias("a"))
    org_raw = F.col("a.space.organization_guid")
    return latest.select(
        F.col("guid").alias("resource_natural_id"), F.lit(ONEOFF_METER).alias("meter"),
        F.lit("").alias("kind_natural_id"),
        F.when(org_raw == "", F.lit(None).cast("string")).otherwise(org_raw).alias("org_id"),
        F.lit(1).cast("long").alias("value"),
    )
