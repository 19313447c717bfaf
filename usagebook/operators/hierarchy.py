"""Report-node trees: pattern matches, ancestors, descendants, moves and drift.

Nodes are ``(customer_id, resource_natural_id, slug, path)`` with dotted paths.
Tree relations are computed as equi-joins on path prefixes: every node
expands into its own prefixes (at most its depth), which then join nodes of
the same customer by exact path. No pair of unrelated nodes is ever formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.functions import paths
from usagebook.functions.patterns import matches_pattern

NODE_COLUMNS = ("customer_id", "resource_natural_id", "slug", "path")


def match_nodes(nodes: DataFrame, pattern: paths.PathPattern = paths.DEFAULT_SCOPE,
                customer_id: str | None = None) -> DataFrame:
    """Nodes whose path fits ``pattern`` (all customers, or one)."""
    out = nodes.filter(pattern.matches(F.col("path")))
    if customer_id is not None:
        out = out.filter(F.col("customer_id") == customer_id)
    return out.select(*NODE_COLUMNS)


def search_nodes(nodes: DataFrame, patterns: list[str]) -> DataFrame:
    """One row for each pattern and node that match, in a single pass over the nodes.

    Patterns are texts as described in ``usagebook.functions.patterns``. A pattern given twice counts
    once, and so does a node that matches in several ways.
    """
    path = F.col("path")
    hits = F.array_compact(F.array(*(F.when(matches_pattern(path, p), F.lit(p)) for p in dict.fromkeys(patterns))))
    return nodes.select(F.explode(hits).alias("pattern"), "customer_id", "resource_natural_id", "path")


def path_prefixes(path) -> F.Column:
    """Array of (depth, prefix) for every whole-label prefix of ``path``, itself included."""
    labels = paths.labels(path)
    return F.transform(
        F.sequence(F.lit(1), F.size(labels)),
        lambda n: F.struct(n.alias("depth"), F.array_join(F.slice(labels, 1, n), ".").alias("prefix")))


def node_ancestors(nodes: DataFrame) -> DataFrame:
    """For each node, the nodes of the same customer at or above it (whole-label prefixes)."""
    n = nodes.filter(F.col("path").isNotNull())
    expanded = n.select("customer_id", "resource_natural_id", F.inline(path_prefixes(F.col("path"))))
    anc = n.select("customer_id", F.col("resource_natural_id").alias("ancestor_resource_id"),
                   F.col("path").alias("prefix"))
    return expanded.join(anc, ["customer_id", "prefix"]).select(
        "customer_id", "resource_natural_id", "ancestor_resource_id", F.col("prefix").alias("ancestor_path"),
        F.col("depth").cast("int").alias("depth"))


def node_descendants(nodes: DataFrame, root_depth: int = 3) -> DataFrame:
    """For each root (a node whose path has ``root_depth`` labels), the nodes at or below it."""
    n = nodes.filter(F.col("path").isNotNull())
    roots = n.filter(paths.label_count(F.col("path")) == root_depth).select(
        "customer_id", F.col("resource_natural_id").alias("root_resource_id"), F.col("path").alias("root_path"))
    labels = paths.labels(F.col("path"))
    under = n.filter(F.size(labels) >= root_depth).withColumn(
        "root_path", F.array_join(F.slice(labels, 1, root_depth), "."))
    return under.join(roots, ["customer_id", "root_path"]).select(
        "customer_id", "root_resource_id", "root_path", "resource_natural_id", "path")


def move_nodes(nodes: DataFrame, moves: DataFrame) -> DataFrame:
    """Re-parent node subtrees within one customer.

    ``moves`` holds ``(customer_id, resource_natural_id, new_parent)``. A move
    is refused when the new parent equals or lies below the moved node. Every
    node of that customer at or below the moved path is rewritten to
    ``new_parent + '.' + last label of the moved path + remainder``. When
    moves overlap, a node follows the deepest moved ancestor. Returns one row
    per node with its resulting path and a ``moved`` flag.
    """
    moved_roots = moves.join(
        nodes.select("customer_id", "resource_natural_id", F.col("path").alias("from_path")),
        ["customer_id", "resource_natural_id"],
    ).filter(
        F.col("from_path").isNotNull() & ~paths.is_at_or_below(F.col("new_parent"), F.col("from_path"))
    ).select("customer_id", "from_path", "new_parent", F.col("resource_natural_id").alias("move_id"))
    expanded = nodes.filter(F.col("path").isNotNull()).select(
        "customer_id", "resource_natural_id", "path", F.inline(path_prefixes(F.col("path"))))
    hits = expanded.join(moved_roots, (expanded.customer_id == moved_roots.customer_id)
                         & (expanded.prefix == moved_roots.from_path)).select(
        expanded.customer_id, "resource_natural_id", "path", "depth", "from_path", "new_parent", "move_id")
    best = hits.groupBy("customer_id", "resource_natural_id", "path").agg(
        F.max(F.struct("depth", F.col("move_id"), "from_path", "new_parent")).alias("m"))
    last_label = F.element_at(paths.labels(F.col("m.from_path")), -1)
    rest = F.substring(F.col("path"), F.length(F.col("m.from_path")) + 1, 1 << 30)
    rewritten = best.select(
        "customer_id", "resource_natural_id", "path",
        F.concat(F.col("m.new_parent"), F.lit("."), last_label, rest).alias("new_path"))
    joined = nodes.join(rewritten, ["customer_id", "resource_natural_id", "path"], "left")
    return joined.select(
        "customer_id", "resource_natural_id", F.coalesce("new_path", "path").alias("path"),
        F.col("new_path").isNotNull().alias("moved"))


def latest_built(built: DataFrame) -> DataFrame:
    """Per (customer, resource id) the built node of the latest snapshot (ties: greatest path)."""
    return built.groupBy("customer_id", "resource_natural_id").agg(
        F.max(F.struct("snapshot_ts", "path")).alias("b")
    ).select("customer_id", "resource_natural_id", F.col("b.path").alias("built_path"))


def stale_node_paths(stored: DataFrame, built: DataFrame) -> DataFrame:
    """Stored nodes whose path differs from the one built from the latest snapshot listing them."""
    return stored.join(latest_built(built), ["customer_id", "resource_natural_id"]).filter(
        ~F.col("path").eqNullSafe(F.col("built_path"))
    ).select("customer_id", "resource_natural_id", F.col("path").alias("stored_path"), "built_path")


def shared_resource_nodes(nodes: DataFrame) -> DataFrame:
    """Resource ids held by two or more customers, whose usage reports would count twice."""
    pairs = nodes.select("resource_natural_id", "customer_id").distinct()
    return pairs.groupBy("resource_natural_id").agg(
        F.count("customer_id").alias("customers"),
        F.sort_array(F.collect_list("customer_id")).alias("customer_ids"),
    ).filter(F.col("customers") >= 2)


def kind_drift(resources: DataFrame, instances: DataFrame) -> DataFrame:
    """Stored service resources whose kind differs from the plan in the latest snapshot.

    Per instance, the plan of its row with the greatest snapshot time (ties:
    smallest plan) is found with one grouped minimum over an ordering struct.
    """
    plan = F.col("relationships.service_plan.data.guid")
    order = F.struct((-F.unix_micros("snapshot_ts")).alias("newest"), plan.isNull().alias("no_plan"),
                     plan.alias("plan"), F.col("snapshot_ts"))
    latest = instances.groupBy(F.col("guid").alias("natural_id")).agg(F.min(order).alias("o")).select(
        "natural_id", F.col("o.plan").alias("latest_kind"), F.col("o.snapshot_ts").alias("latest_snapshot_ts"))
    stored = resources.filter(F.col("meter") == "cfservices").select(
        "natural_id", F.col("kind_natural_id").alias("stored_kind"))
    return stored.join(latest, "natural_id").filter(
        F.col("latest_kind").isNotNull() & ~F.col("latest_kind").eqNullSafe(F.col("stored_kind"))
    ).select("natural_id", "stored_kind", "latest_kind", "latest_snapshot_ts")


def move_subtrees(table: DataFrame, moves: DataFrame, key: list[str], scope: list[str]) -> DataFrame:
    """Re-parent path subtrees of any table with a dotted ``path`` column.

    ``moves`` holds the ``key`` of each moved row and ``new_parent``. Rows
    sharing the ``scope`` columns (e.g. the customer) with a moved row and at
    or below its path are rewritten; a move into its own subtree is refused;
    with overlapping moves a row follows the deepest moved ancestor.
    """
    roots = moves.join(table.select(*key, *[c for c in scope if c not in key], F.col("path").alias("from_path")),
                       key).filter(
        F.col("from_path").isNotNull() & ~paths.is_at_or_below(F.col("new_parent"), F.col("from_path"))
    ).select(*scope, "from_path", "new_parent", F.struct(*key).alias("move_key"))
    expanded = table.filter(F.col("path").isNotNull()).select(
        *key, *[c for c in scope if c not in key], "path", F.inline(path_prefixes(F.col("path"))))
    hits = expanded.join(roots.withColumnRenamed("from_path", "prefix"), [*scope, "prefix"])
    best = hits.groupBy(*key, "path").agg(
        F.max(F.struct("depth", "move_key", F.col("prefix").alias("from_path"), "new_parent")).alias("m"))
    last_label = F.element_at(paths.labels(F.col("m.from_path")), -1)
    rest = F.substring(F.col("path"), F.length(F.col("m.from_path")) + 1, 1 << 30)
    rewritten = best.select(*key, "path", F.concat(F.col("m.new_parent"), F.lit("."), last_label, rest)
                            .alias("new_path"))
    joined = table.join(rewritten, [*key, "path"], "left")
    return joined.select(*[F.coalesce("new_path", "path").alias("path") if c == "path" else F.col(c)
                           for c in table.columns], F.col("new_path").isNotNull().alias("moved"))


def move_customers(customers: DataFrame, moves: DataFrame) -> DataFrame:
    """Re-parent customer subtrees (customer paths are one tree across all customers)."""
    return move_subtrees(customers, moves, ["id"], [])
