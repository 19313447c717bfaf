"""The whole charging cycle in one job: record what waits, price the month, itemise what is owed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.functions import money
from usagebook.functions.joins import broadcast_if_small
from usagebook.plans.charging import price_period
from usagebook.plans.recording import hourly_usage_recording
from usagebook.sources.store import StoredTables, finish_run
from usagebook.sources.tables import new_run_dir

STATEMENT_AS_OF = "2025-05-02 00:00:00"


def itemise(priced: DataFrame, resources: DataFrame, orgs: DataFrame) -> DataFrame:
    """Usage and cost per customer, org, meter and kind; usage of unknown resources, orgs or customers stays.

    Facts shrink to one row per resource before they meet its kind and org.
    """
    amount = F.col("amount_microcredits")
    used = priced.groupBy("meter", "resource_natural_id").agg(
        F.count(F.lit(1)).alias("measurements"), F.sum("value").alias("quantity"),
        F.count(F.when(amount.isNull(), 1)).alias("unpriced"), F.sum(amount).alias("microcredits"))
    known = resources.groupBy("meter", F.col("natural_id").alias("resource_natural_id")).agg(
        F.min("kind_natural_id").alias("kind_natural_id"), F.min("cf_org_id").alias("org_id"))
    owners = broadcast_if_small(orgs.select(F.col("id").alias("org_id"), "customer_id"), bounded_by=orgs)
    items = used.join(known, ["meter", "resource_natural_id"], "left").join(owners, "org_id", "left")
    sums = [F.sum(c).alias(c) for c in ("measurements", "quantity", "unpriced", "microcredits")]
    return items.groupBy("customer_id", "org_id", "meter", "kind_natural_id").agg(*sums).withColumn(
        "cost", money.cost_rounded(F.col("microcredits")))


def itemised_statement(spark: SparkSession, folder: str, as_of=STATEMENT_AS_OF, runs: tuple[str, ...] = (),
                       outs: tuple[str, str] | None = None) -> DataFrame:
    """Record all waiting snapshots, price the month before ``as_of`` and itemise it from the written state.

    ``runs`` are the folders of earlier runs, oldest first; ``outs`` are the new folders for what is
    recorded and what is priced. With both among the runs of a later call, that call returns the same rows.
    """
    recorded, priced = outs or (new_run_dir(spark, "recording"), new_run_dir(spark, "pricing"))
    hourly_usage_recording(spark, folder, runs, recorded)
    store = StoredTables(spark, [folder, *runs, recorded])
    month, _ = price_period(spark, store, as_of, priced)
    finish_run(spark, priced)
    return itemise(month, store.usage_resource, store.cf_org)
