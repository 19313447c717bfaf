"""Catalog jobs: keyed lookups, checked appends and referenced deletes over one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagebook.operators import batches, catalog
from usagebook.sources.store import StoredTables, finish_run, read_written, write_table
from usagebook.sources.tables import Tables, new_run_dir


def key_lookup(spark: SparkSession, folder: str, keys: DataFrame) -> DataFrame:
    """Report nodes for requested (customer_id, slug) keys; a key may return several nodes."""
    return catalog.key_lookup(Tables(spark, folder).resource_node, keys, ["customer_id", "slug"])


def bulk_delete(spark: SparkSession, folder: str, requested: DataFrame) -> DataFrame:
    """Delete orgs by id unless a resource or report node still references them; writes the org table."""
    t = Tables(spark, folder)
    outcomes = catalog.delete_outcomes(
        t.cf_org, requested, "id", [(t.usage_resource, "cf_org_id"), (t.resource_node, "resource_natural_id")])
    out = new_run_dir(spark, "delete")
    write_table(outcomes, out, "delete_outcome")
    outcomes = read_written(spark, out, "delete_outcome")
    write_table(catalog.apply_deletes(t.cf_org, outcomes, "id"), out, "cf_org", replaces=True)
    finish_run(spark, out)
    return outcomes


def catalog_append(spark: SparkSession, folder: str, batch: DataFrame, runs: tuple[str, ...] = (),
                   out: str | None = None) -> DataFrame:
    """Stored orgs plus a batch of new ones; the whole batch is refused on any key clash.

    Orgs that earlier ``runs`` have added are stored too, so the same batch can't be added again.
    """
    stored = StoredTables(spark, [folder, *runs]).cf_org
    rows = catalog.append_unique(stored, batch, ["id"])
    out = out or new_run_dir(spark, "orgs")
    write_table(batch.select(*stored.columns), out, "cf_org")
    finish_run(spark, out)
    return rows


def append_batches(spark: SparkSession, folder: str, prices: DataFrame, readings: DataFrame, transactions: DataFrame,
                   runs: tuple[str, ...] = (), out: str | None = None) -> DataFrame:
    """Append prices, readings and ledger transactions; a batch with any row at fault is refused whole.

    Returns ``batch, id, problem, appended`` for every batch row. What earlier ``runs`` have appended is
    stored too, so the same batch can't be appended again.
    """
    t, out = StoredTables(spark, [folder, *runs]), out or new_run_dir(spark, "batches")
    given = {"price": ("price_list", prices), "reading": ("usage_reading", readings), "transaction": ("ledger_txn", transactions)}
    found = {"price": batches.price_problems(prices, t.price_list, t.usage_resource),
             "reading": batches.reading_problems(readings, t.usage_reading),
             "transaction": batches.transaction_problems(transactions, t.ledger_txn, t.ledger_account)}
    rows = [problems.select(F.lit(name).alias("batch"), "id", "problem") for name, problems in found.items()]
    write_table(rows[0].unionByName(rows[1]).unionByName(rows[2]), out, "append_outcome")
    outcome = read_written(spark, out, "append_outcome")
    refused = [r.batch for r in outcome.where("problem is not null").select("batch").distinct().collect()]
    for name, (table, batch) in given.items():
        if name not in refused:
            write_table(batch.select(*t.read(table).columns), out, table)
    finish_run(spark, out)
    return outcome.withColumn("appended", ~F.col("batch").isin(refused) if refused else F.lit(True))


def measurement_append(spark: SparkSession, folder: str, batch: DataFrame, readings: DataFrame | None = None,
                       runs: tuple[str, ...] = ()) -> DataFrame:
    """Append measurements without deduplication, written partitioned by reading hour.

    ``readings(id, created_at)`` gives the times of the batch's readings that are not stored yet. Returns
    the stored rows, those of earlier ``runs`` included, plus the appended ones. Within a partition each
    resource's rows lie together, so its long id takes little room wherever they are written.
    """
    t = StoredTables(spark, [folder, *runs])
    stored = t.usage_measurement
    known = t.usage_reading.select("id", "created_at")
    reads = (known if readings is None else known.unionByName(readings).distinct()).select(F.col("id").alias("reading_id"), F.col("created_at").alias("reading_created_at"))
    out = new_run_dir(spark, "append")
    hour = F.coalesce(F.date_format("reading_created_at", "yyyy-MM-dd-HH"), F.lit("unknown"))
    hours = batch.join(reads, "reading_id", "left").withColumn("reading_hour", hour).drop("reading_created_at")
    write_table(hours, out, "usage_measurement", partition_by="reading_hour")
    finish_run(spark, out)
    appended = read_written(spark, out, "usage_measurement").select(*stored.columns)
    return catalog.append_rows(stored, appended).sortWithinPartitions("resource_natural_id")


def integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Every key, reference, value and format rule broken in the folder's tables."""
    from usagebook.operators import audit
    return audit.integrity_audit(Tables(spark, folder))


def table_listing(spark: SparkSession, folder: str) -> DataFrame:
    """The customer listing: every customer by name, nulls last, then id."""
    return Tables(spark, folder).billing_customer.orderBy(F.col("name").asc_nulls_last(), "id")


def bulk_update(spark: SparkSession, folder: str, changes: DataFrame) -> DataFrame:
    """Org names overwritten by key from ``changes`` (id, name); unknown ids change nothing."""
    return catalog.bulk_update(Tables(spark, folder).cf_org, changes, ["id"], ["name"])
