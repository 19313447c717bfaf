"""Charges by who owned an org when its usage was measured."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.functions.joins import broadcast_if_small
from usagebook.operators.pricing import in_range


def org_charges(priced: DataFrame, resources: DataFrame) -> DataFrame:
    """``org_id, at, amount``: what each known org's resources cost at each reading.

    Facts shrink to one row per resource and reading before they meet the resources, so a resource
    with very many rows is no burden to one task.
    """
    per_resource = priced.filter(F.col("amount_microcredits").isNotNull()).groupBy(
        "meter", "resource_natural_id", F.col("reading_created_at").alias("at")).agg(F.sum("amount_microcredits").alias("amount"))
    orgs = resources.groupBy("meter", F.col("natural_id").alias("resource_natural_id")).agg(F.min("cf_org_id").alias("org_id"))
    known = broadcast_if_small(orgs.filter(F.col("org_id").isNotNull()), bounded_by=resources)
    return per_resource.join(known, ["meter", "resource_natural_id"]).groupBy("org_id", "at").agg(F.sum("amount").alias("amount"))


def charges_then_and_now(priced: DataFrame, resources: DataFrame, owners: DataFrame, orgs: DataFrame) -> DataFrame:
    """``customer_id, owned_then, owned_now, difference`` for every customer with charges on either side.

    ``owners(org_id, customer_id, owned_from, owned_to)`` is the history of the orgs' owners; periods are
    half-open, a null end is unbounded, and those of one org don't overlap. ``owned_then`` sums the
    charges of orgs at the times when the customer owned them, ``owned_now`` those of the orgs that
    are the customer's in ``orgs``. Usage without a known org or owner is left out.
    """
    charges = org_charges(priced, resources)
    then = charges.join(broadcast_if_small(owners.filter(F.col("customer_id").isNotNull())), "org_id").filter(
        in_range(F.col("at"), F.col("owned_from"), F.col("owned_to"))).groupBy("customer_id").agg(F.sum("amount").alias("owned_then"))
    current = orgs.filter(F.col("customer_id").isNotNull()).select(F.col("id").alias("org_id"), "customer_id")
    now = charges.join(broadcast_if_small(current, bounded_by=orgs), "org_id").groupBy("customer_id").agg(F.sum("amount").alias("owned_now"))
    sides = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("owned_then", "owned_now")]
    return then.join(now, "customer_id", "full").select("customer_id", *sides).withColumn(
        "difference", F.col("owned_then") - F.col("owned_now"))
