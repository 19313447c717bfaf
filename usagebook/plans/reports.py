"""Report jobs over the stored tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagebook.functions import paths
from usagebook.operators import reports
from usagebook.sources.tables import Tables

# Report parameters: the month before the report day, cut in UTC.
REPORT_DAY = "2025-02-10"
PERIOD_DAY = "2025-03-15"
SCOPE_ORG_WORD = "harbor"
SCOPE_SPACE_WORD = "api"


def usage_rollup(spark: SparkSession, folder: str, today=REPORT_DAY, unit="month", after=-1,
                 before=0) -> DataFrame:
    """Flagship: last month's cost per customer at every level of org, space and resource."""
    t = Tables(spark, folder)
    return reports.usage_rollup(t.resource_node, t.usage_measurement, t.usage_reading, today, unit,
                                after, before)


def scoped_usage(spark: SparkSession, folder: str, org_word=SCOPE_ORG_WORD,
                 space_word=SCOPE_SPACE_WORD, today=REPORT_DAY, pattern: paths.PathPattern | None = None) -> DataFrame:
    """The flagship rollup over nodes of orgs and spaces carrying the given words.

    A custom ``pattern`` of path levels overrides both words.
    """
    t = Tables(spark, folder)
    scope = pattern or paths.usage_scope((org_word,), (space_word,))
    return reports.usage_rollup(t.resource_node, t.usage_measurement, t.usage_reading, today,
                                scope=scope)


def usage_summary(spark: SparkSession, folder: str, today=REPORT_DAY) -> DataFrame:
    t = Tables(spark, folder)
    return reports.usage_summary(t.resource_node, t.usage_measurement, t.usage_reading, today)


def usage_by_space(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.usage_by_space(t.resource_node, t.usage_measurement)


def relative_period_readings(spark: SparkSession, folder: str, today=PERIOD_DAY, unit="month",
                             after=-1, before=0) -> DataFrame:
    t = Tables(spark, folder)
    return reports.relative_period_readings(t.usage_reading, today, unit, after, before)


def usage_tree(spark: SparkSession, folder: str, today=REPORT_DAY) -> DataFrame:
    """Nested per-customer, per-period report tree from the flagship rollup."""
    return reports.usage_tree(usage_rollup(spark, folder, today))


def customer_search(spark: SparkSession, folder: str, pattern: str = "group|office") -> DataFrame:
    """Customers whose name matches ``pattern`` anywhere, case-insensitively."""
    return reports.customer_search(Tables(spark, folder).billing_customer, pattern)
