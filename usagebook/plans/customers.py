"""Customer onboarding and re-keying jobs over the stored tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.operators import customers
from usagebook.operators.catalog import KeyClash
from usagebook.sources.store import StoredTables, finish_run, write_table
from usagebook.sources.tables import Tables, new_run_dir

REKEY_AT = "2025-01-01 00:00:00"


def onboard(spark: SparkSession, folder: str, requests: DataFrame, runs: tuple[str, ...] = (),
            out: str | None = None) -> DataFrame:
    """Create customers and their four accounts; writes both and returns the new accounts with names.

    Requests are refused if one of them is repeated or has been fulfilled before, in the folder or in
    one of the earlier ``runs``.
    """
    t = StoredTables(spark, [folder, *runs])
    repeated = requests.groupBy("key").count().filter(F.col("count") > 1)
    if not repeated.isEmpty():
        raise KeyClash("requests rejected: a key is repeated, so two customers would share an id")
    first_old = (t.billing_customer.agg(F.max("old_id")).first()[0] or 0) + 1
    first_acc = (t.ledger_account.agg(F.max("id")).first()[0] or 0) + 1
    new_customers, new_accounts = customers.onboard_customers(requests, first_old, first_acc)
    known = t.billing_customer.join(new_customers.select("id"), "id", "left_semi")
    if not known.isEmpty():
        raise KeyClash(f"requests rejected: already a customer, e.g. {known.first().id}")
    out = out or new_run_dir(spark, "onboard")
    write_table(new_customers, out, "billing_customer")
    write_table(new_accounts, out, "ledger_account")
    finish_run(spark, out)
    return new_accounts.join(new_customers.select(F.col("id").alias("customer_id"), "name", "old_id"), "customer_id")


def rekey_customers(spark: SparkSession, folder: str, at=REKEY_AT) -> DataFrame:
    """Give every customer a new time-ordered id and rewrite orgs, accounts, transactions and nodes.

    Writes the rewritten tables to a fresh run folder and returns the id map
    (``previous_id``, ``new_id``), which also reverses the change.
    """
    t = Tables(spark, folder)
    id_map = customers.rekey_map(t.billing_customer, F.lit(at).cast("timestamp"))
    out = new_run_dir(spark, "rekey")
    write_table(id_map, out, "customer_id_map")
    id_map = spark.read.parquet(f"{out}/customer_id_map.parquet")
    write_table(customers.apply_rekey(t.billing_customer, id_map, "id"), out, "billing_customer", replaces=True)
    write_table(customers.apply_rekey(t.cf_org, id_map, "customer_id"), out, "cf_org", replaces=True)
    write_table(customers.apply_rekey(t.ledger_account, id_map, "customer_id"), out, "ledger_account",
                replaces=True)
    write_table(customers.apply_rekey(t.ledger_txn, id_map, "customer_id"), out, "ledger_txn", replaces=True)
    write_table(customers.apply_rekey(t.resource_node, id_map, "customer_id"), out, "resource_node", replaces=True)
    finish_run(spark, out)
    return id_map
