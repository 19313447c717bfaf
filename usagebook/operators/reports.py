"""Cost reports along the org / space / resource hierarchy.

Report nodes carry dotted paths (``apps.usage.cforg_<org>.space_<space>.<leaf>``).
Every report joins nodes to measurements on the resource id alone, so one node
gathers the usage of every meter for that id, and joins measurements to the
readings of the report period.

Scale notes: measurements are by far the largest input and one shared
resource can hold a large share of them. Each report first aggregates
measurements to one row per (period, resource) - partial aggregation happens
map-side, so a hot resource collapses before any shuffle - and only then joins
the much smaller node table and expands the rollup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from usagebook.functions import money, paths, periods
from usagebook.functions.joins import broadcast_if_small
from usagebook.sources.tables import checkpointed

REPORT_KEYS = ("customer_id", "period", "l1", "l2", "l3", "l4")


def relative_period_readings(readings: DataFrame, today, unit: str = "month", after: int = -1,
                             before: int = 0) -> DataFrame:
    """Readings with ``created_at`` in ``[trunc(today + after), trunc(today + before))``.

    ``period`` is ``created_at`` truncated to ``unit`` in the session zone (UTC).
    """
    lower, upper = periods.relative_bounds(today, unit, after, before)
    return (
        readings.filter((F.col("created_at") >= lower) & (F.col("created_at") < upper))
        .select("id", "created_at", "periodic", periods.truncate(F.col("created_at"), unit).alias("period"))
    )


def prune_to_readings(measurements: DataFrame, period_readings: DataFrame) -> DataFrame:
    """Add a ``reading_id`` range filter that the Parquet scan can use for row-group skipping.

    Measurements are appended in reading order, so the min/max reading id of
    the period bounds the row groups that can hold its rows. The exact
    membership test is still the join that follows.
    """
    lo, hi = period_readings.agg(F.min("id"), F.max("id")).first()
    if lo is None:
        return measurements.filter(F.lit(False))
    return measurements.filter(F.col("reading_id").between(lo, hi))


def period_resource_usage(measurements: DataFrame, period_readings: DataFrame) -> DataFrame:
    """Stored amounts summed per (period, resource id); null when every amount is null."""
    facts = prune_to_readings(measurements, period_readings).select(
        "reading_id", "resource_natural_id", "amount_microcredits")
    reads = broadcast_if_small(period_readings.select(F.col("id").alias("reading_id"), "period"))
    return (
        facts.join(reads, "reading_id")
        .groupBy("period", "resource_natural_id")
        .agg(F.sum("amount_microcredits").alias("microcredits"))
    )


def scoped_nodes(nodes: DataFrame, scope: paths.PathPattern = paths.DEFAULT_SCOPE) -> DataFrame:
    """Nodes whose path fits ``scope``, with their report levels l1..l4."""
    lv = paths.rollup_levels(F.col("path"))
    return nodes.filter(scope.matches(F.col("path"))).select(
        "customer_id", "resource_natural_id", *[c.alias(k) for k, c in lv.items()])


def _totals(sum_col: Column) -> list[Column]:
    return [
        sum_col.cast("long").alias("total_microcredits"),
        money.credits_rounded(sum_col, 3).alias("total_credits"),
        money.cost_rounded(sum_col).alias("total_cost"),
    ]


def usage_rollup(nodes: DataFrame, measurements: DataFrame, readings: DataFrame, today,
                 unit: str = "month", after: int = -1, before: int = 0,
                 scope: paths.PathPattern = paths.DEFAULT_SCOPE) -> DataFrame:
    """Microcredits, credits and cost per customer at every level of the hierarchy.

    Per customer, one row per rollup level over (period, l1, l2, l3, l4): a
    null key marks a subtotal. Credits are rounded to 3 decimals and cost (50
    per credit) to 2, both from the unrounded sum. Customers without usage in
    the period give no rows.
    """
    usage = period_resource_usage(measurements, relative_period_readings(readings, today, unit, after, before))
    joined = usage.join(scoped_nodes(nodes, scope), "resource_natural_id")
    keys = list(REPORT_KEYS)
    sets = [keys[:n] for n in range(len(keys), 0, -1)]
    agg = joined.groupingSets(sets, *keys).agg(F.sum("microcredits").alias("s"))
    return agg.select(*keys, *_totals(F.col("s")))


def usage_by_space(nodes: DataFrame, measurements: DataFrame) -> DataFrame:
    """All-time usage per customer, org and space, environment suffixes merged.

    Nodes under ``apps.usage.cforg*.space*`` with at least 5 labels join every
    measurement of their resource id. ``org`` keeps labels 1 to third-to-last
    and ``space`` labels 1 to second-to-last, minus one trailing environment
    suffix (``_test``, ``dev``, ``stage``, ``staging``, ``prod`` with optional
    '_'), even mid-word. Credits are exact (6 decimals, unrounded).
    """
    path = F.col("path")
    in_scope = (
        path.startswith("apps.usage.")
        & paths.label_at(path, 2).startswith("cforg")
        & paths.label_at(path, 3).startswith("space")
        & (paths.label_count(path) >= 5)
    )
    node_cols = nodes.filter(in_scope).select(
        "customer_id", "resource_natural_id",
        paths.label_range(path, 1, 2).alias("org"),
        F.regexp_replace(paths.label_range(path, 1, 1), r"_?(test|dev|stage|staging|prod)$", "")
        .alias("space"),
    )
    usage = measurements.groupBy("resource_natural_id").agg(
        F.sum("amount_microcredits").alias("microcredits"))
    s = F.sum("microcredits")
    return (
        usage.join(node_cols, "resource_natural_id")
        .groupBy("customer_id", "org", "space")
        .agg(s.cast("long").alias("total_microcredits"), money.credits_exact(s).alias("total_credits"))
    )


def usage_summary(nodes: DataFrame, measurements: DataFrame, readings: DataFrame, today,
                  unit: str = "month", after: int = -1, before: int = 0,
                  scope: paths.PathPattern = paths.DEFAULT_SCOPE) -> DataFrame:
    """Two-level report: each org with its spaces (sorted) and their totals."""
    usage = period_resource_usage(measurements, relative_period_readings(readings, today, unit, after, before))
    joined = usage.join(scoped_nodes(nodes, scope), "resource_natural_id")
    spaces = joined.groupBy("customer_id", "l1", "l3").agg(F.sum("microcredits").alias("microcredits"))
    return (
        spaces.groupBy("customer_id", F.col("l1").alias("org"))
        .agg(
            F.sum("microcredits").cast("long").alias("total_microcredits"),
            F.sort_array(F.collect_list(F.struct(
                F.col("l3").alias("space"), F.col("microcredits").cast("long").alias("microcredits")))
            ).alias("spaces"),
        )
    )


def usage_tree(rollup: DataFrame) -> DataFrame:
    """Nested report built from rollup rows: total -> org -> family -> space -> leaves.

    One row per (customer, period) with the tree as nested arrays of structs;
    leaves are typed ``app`` or ``service`` by their slug prefix. Children are
    nested by key, not by row order, and each level is sorted by name.
    The rollup (one row per resource and level, far fewer than the facts) is
    computed once and checkpointed, since all five levels read it.
    """
    base = checkpointed(rollup.filter(F.col("period").isNotNull()))
    leaf = (
        base.filter(F.col("l4").isNotNull())
        .groupBy("customer_id", "period", "l1", "l2", "l3")
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("l4").alias("name"),
            F.when(F.col("l4").startswith("app_"), "app")
            .when(F.col("l4").startswith("svc_"), "service").otherwise("other").alias("kind"),
            F.col("total_microcredits").alias("microcredits"),
        ))).alias("leaves"))
    )
    space = (
        base.filter(F.col("l3").isNotNull() & F.col("l4").isNull())
        .join(leaf, ["customer_id", "period", "l1", "l2", "l3"], "left")
        .groupBy("customer_id", "period", "l1", "l2")
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("l3").alias("name"), F.col("total_microcredits").alias("microcredits"), "leaves"
        ))).alias("spaces"))
    )
    family = (
        base.filter(F.col("l2").isNotNull() & F.col("l3").isNull())
        .join(space, ["customer_id", "period", "l1", "l2"], "left")
        .groupBy("customer_id", "period", "l1")
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("l2").alias("name"), F.col("total_microcredits").alias("microcredits"), "spaces"
        ))).alias("families"))
    )
    org = (
        base.filter(F.col("l1").isNotNull() & F.col("l2").isNull())
        .join(family, ["customer_id", "period", "l1"], "left")
        .groupBy("customer_id", "period")
        .agg(F.sort_array(F.collect_list(F.struct(
            F.col("l1").alias("name"), F.col("total_microcredits").alias("microcredits"), "families"
        ))).alias("orgs"))
    )
    total = base.filter(F.col("l1").isNull()).select(
        "customer_id", "period", F.col("total_microcredits").alias("microcredits"))
    return total.join(org, ["customer_id", "period"], "left")


def customer_search(customers: DataFrame, pattern: str) -> DataFrame:
    """Customers whose name matches ``pattern`` anywhere, case-insensitively."""
    return customers.filter(F.col("name").rlike("(?i)" + pattern))


def one_customer(customers: DataFrame, pattern: str) -> Row:
    """The customer whose name matches ``pattern``; an error if there is none or more than one."""
    found = customer_search(customers, pattern).orderBy("name", "id").limit(2).collect()
    if len(found) != 1:
        raise LookupError(f"{'several customers match' if found else 'no customer matches'} {pattern!r}")
    return found[0]
