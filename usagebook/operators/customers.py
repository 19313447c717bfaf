"""Customer master data: onboarding with time-ordered ids, and re-keying.

Customer ids are time-ordered UUID text (version 7 layout): 48 bits of
Unix milliseconds, then bits derived from a caller-supplied key, so the same
request always yields the same id and ids sort by creation time. Names repeat
across customers, so the key, not the name, identifies a request.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagebook.functions.numbering import numbered
from usagebook.operators import ledger


def time_ordered_id(created_at: Column, key: Column) -> Column:
    """UUIDv7-shaped text: unix milliseconds, version 7, variant bits, then a hash of ``key``."""
    ms = F.lpad(F.hex(F.unix_millis(created_at)), 12, "0")
    h = F.sha2(key.cast("string"), 256)
    variant = F.substring(F.lit("89ab"), (F.conv(F.substring(h, 4, 1), 16, 10).cast("int") % 4) + 1, 1)
    raw = F.concat(ms, F.lit("7"), F.substring(h, 1, 3), variant, F.substring(h, 5, 15))
    return F.lower(F.concat_ws("-", F.substring(raw, 1, 8), F.substring(raw, 9, 4), F.substring(raw, 13, 4),
                               F.substring(raw, 17, 4), F.substring(raw, 21, 12)))


def onboard_customers(requests: DataFrame, first_old_id: int, first_account_id: int) -> tuple[DataFrame, DataFrame]:
    """New customers and one account per account type for each.

    ``requests`` holds ``(key, name, created_at)``. Returns
    ``(customers, accounts)``; ``old_id`` and account ids continue from the
    given starts in key order.
    """
    spark = requests.sparkSession
    indexed = numbered(requests.select("key", "name", "created_at"), "key", column="n")
    customers = indexed.select(
        time_ordered_id(F.col("created_at"), F.col("key")).alias("id"), (F.col("n") + first_old_id).alias("old_id"),
        "name", F.lit(None).cast("long").alias("tier_id"), F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("slug"), "n")
    # Every customer gets one account of each of the four fixed account types.
    types = spark.createDataFrame([(i, t[0]) for i, t in enumerate(ledger.ACCOUNT_TYPES)], "t_index int, type int")
    k = len(ledger.ACCOUNT_TYPES)
    accounts = customers.select("id", "n").crossJoin(F.broadcast(types))
    accounts = accounts.select((F.col("n") * k + F.col("t_index") + first_account_id).alias("id"),
                               F.col("type").cast("int").alias("type"), F.col("id").alias("customer_id"))
    return customers.drop("n"), accounts


def rekey_map(customers: DataFrame, created_at: Column) -> DataFrame:
    """Old id -> new time-ordered id per customer, keyed by the customer's ``old_id``."""
    return customers.select(F.col("id").alias("previous_id"),
                            time_ordered_id(created_at, F.col("old_id")).alias("new_id"))


def apply_rekey(table: DataFrame, id_map: DataFrame, column: str, reverse: bool = False) -> DataFrame:
    """Rewrite ``column`` through the id map (or back); ids not in the map are kept."""
    src, dst = ("new_id", "previous_id") if reverse else ("previous_id", "new_id")
    m = id_map.select(F.col(src).alias("__from"), F.col(dst).alias("__to"))
    joined = table.join(m, table[column] == m["__from"], "left")
    return joined.select(*[F.coalesce("__to", column).alias(column) if c == column else F.col(c)
                           for c in table.columns])
