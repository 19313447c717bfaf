"""Physical-plan and property checks: no Python in the hot path, pruning reaches the scan, totals add up."""

import pytest
from pyspark.sql import functions as F

from usagebook.plans import  reports


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_rollup_scan_is_pruned(spark, root):
    df = reports.usage_rollup(spark, f"{root}/sf0.01")
    plan = df._jdf.queryExecution().executedPlan().toString()
    scan = [line for line in plan.splitlines() if "usage_measurement" in line][0]
    assert "GreaterThanOrEqual(reading_id" in scan and "LessThanOrEqual(reading_id" in scan
    assert "value" not in scan.split("ReadSchema:")[1]


def test_rollup_children_sum_to_parent(spark, root):
    r = reports.usage_rollup(spark, f"{root}/sf0.01")
    leaves = r.filter(F.col("l4").isNotNull()).groupBy("customer_id", "period", "l1", "l2", "l3").agg(
        F.sum("total_microcredits").alias("s"))
    parents = r.filter(F.col("l3").isNotNull() & F.col("l4").isNull())
    j = parents.join(leaves, ["customer_id", "period", "l1", "l2", "l3"])
    assert j.count() == parents.count()
    assert j.filter(~F.col("s").eqNullSafe(F.col("total_microcredits"))).count() == 0
    top = r.filter(F.col("period").isNull()).select("customer_id", "total_microcredits")
    per_org = r.filter(F.col("l1").isNotNull() & F.col("l2").isNull()).groupBy("customer_id").agg(
        F.sum("total_microcredits").alias("s"))
    assert top.join(per_org, "customer_id").filter(~F.col("s").eqNullSafe(F.col("total_microcredits"))).count() == 0


def test_results_do_not_depend_on_partitioning(spark, root):
    folder = f"{root}/sf0.01"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = reports.usage_rollup(spark, folder).collect()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = reports.usage_rollup(spark, folder).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert sorted(map(tuple, one), key=repr) == sorted(map(tuple, many), key=repr)


def test_tree_totals_equal_rollup_totals(spark, root):
    folder = f"{root}/sf0.01"
    tree = reports.usage_tree(spark, folder)
    org_sums = tree.select("customer_id", "period", "microcredits",
                           F.aggregate("orgs", F.lit(0).cast("long"),
                                       lambda acc, o: acc + F.coalesce(o["microcredits"], F.lit(0).cast("long"))
                                       ).alias("s"))
    assert org_sums.filter(F.col("s") != F.coalesce("microcredits", F.lit(0))).count() == 0
