"""What is wrong with the rows of a batch before it is appended to a stored table.

Each check returns ``id, problem`` per batch row: the first rule that the row breaks, or null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagebook.functions.joins import broadcast_if_small

TRANSACTION_TYPES = ("iaa_pop_start", "iaa_pop_end", "usage_post")


def _taken(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """The batch with ``taken``: whether a row's id is stored or repeats within the batch."""
    known = stored.select("id").distinct().withColumn("stored", F.lit(True))
    repeats = F.count(F.lit(1)).over(Window.partitionBy("id")) > 1
    return batch.join(known, "id", "left").withColumn("taken", F.col("stored").isNotNull() | repeats).drop("stored")


def _first(*rules: tuple[Column, str]) -> Column:
    return F.coalesce(F.when(F.col("taken"), F.lit("id taken")), *(F.when(broken, F.lit(name)) for broken, name in rules)).alias("problem")


def price_problems(batch: DataFrame, stored: DataFrame, resources: DataFrame) -> DataFrame:
    """Prices need an id of their own and a kind that some resource has."""
    kinds = resources.select("meter", "kind_natural_id").distinct().withColumn("used", F.lit(True))
    rows = _taken(batch, stored).join(kinds, ["meter", "kind_natural_id"], "left")
    return rows.select("id", _first((F.col("used").isNull(), "unknown kind")))


def reading_problems(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Readings need an id and a UTC hour of their own."""
    hour = F.date_trunc("hour", "created_at").alias("hour")
    full = stored.select(hour).unionByName(batch.select(hour)).groupBy("hour").count().where("count > 1").select("hour", F.lit(True).alias("full"))
    return _taken(batch, stored).withColumn("hour", hour).join(full, "hour", "left").select("id", _first((F.col("full").isNotNull(), "hour taken")))


def transaction_problems(batch: DataFrame, stored: DataFrame, accounts: DataFrame) -> DataFrame:
    """Transactions need an id of their own, a known type, known accounts, each of them once, and entries that balance."""
    used = batch.select("id", F.explode("entries.account_id").alias("account_id"))
    known = broadcast_if_small(accounts.select(F.col("id").alias("account_id")), bounded_by=accounts)
    strange = used.join(known, "account_id", "left_anti").select("id").distinct().withColumn("strange", F.lit(True))
    entries, names = F.coalesce("entries", F.array()), F.coalesce("entries.account_id", F.array())
    balance = F.aggregate(entries, F.lit(0).cast("decimal(38,0)"), lambda total, e: (
        total + F.coalesce(e["amount_microcredits"] * e["direction"], F.lit(0))).cast("decimal(38,0)"))
    return _taken(batch, stored).join(strange, "id", "left").select("id", _first(
        (~F.coalesce(F.col("type").isin(*TRANSACTION_TYPES), F.lit(False)), "unknown type"),
        (F.col("strange").isNotNull(), "unknown account"),
        (F.size(F.array_distinct(names)) < F.size(names), "account twice"), (balance != 0, "unbalanced")))
