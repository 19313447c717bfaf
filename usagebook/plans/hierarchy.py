"""Node-tree jobs over the stored tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagebook.operators import hierarchy, meters
from usagebook.sources.tables import Tables


def match_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes in the default report scope: org, space and at least one leaf level."""
    return hierarchy.match_nodes(Tables(spark, folder).resource_node)


# Apps outside the platform's own org, orphans, data services of deployed spaces, and stray nodes.
REPORT_PATTERNS = ("apps|usage{2}.!cforg_platform%{1,2}.APP%@", "!orphan{3,4}", "*.space_prod%|space_staging%.svc_redis%|svc_s3%",
                   "orph*.*{1,}", "*{2}.cforg_%.space_data*.*{,1}")


def path_search(spark: SparkSession, folder: str, patterns: tuple[str, ...] = REPORT_PATTERNS) -> DataFrame:
    """All customers' nodes that match each of the patterns."""
    return hierarchy.search_nodes(Tables(spark, folder).resource_node, list(patterns))


def node_ancestors(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.node_ancestors(Tables(spark, folder).resource_node)


def node_descendants(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.node_descendants(Tables(spark, folder).resource_node)


def move_nodes(spark: SparkSession, folder: str, moves: DataFrame) -> DataFrame:
    return hierarchy.move_nodes(Tables(spark, folder).resource_node, moves)


def stale_node_paths(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    built = meters.build_nodes_detail(t.app_snap, t.process_snap, t.service_instance_snap, t.cf_org)
    return hierarchy.stale_node_paths(t.resource_node, built)


def shared_resource_nodes(spark: SparkSession, folder: str) -> DataFrame:
    return hierarchy.shared_resource_nodes(Tables(spark, folder).resource_node)


def kind_drift(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return hierarchy.kind_drift(t.usage_resource, t.service_instance_snap)


def move_customers(spark: SparkSession, folder: str, moves: DataFrame) -> DataFrame:
    """Customers with re-parented path subtrees; moves into their own subtree are refused."""
    return hierarchy.move_customers(Tables(spark, folder).billing_customer, moves)
