"""Pricing, ledger and month-close jobs over the stored tables of one folder."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from usagebook.functions import periods
from usagebook.operators import changes, ledger, ownership, pricing
from usagebook.sources.store import REPLACED_READINGS, StoredTables, finish_run, read_written, with_reading_day, write_table
from usagebook.sources.tables import Tables, new_run_dir

log = logging.getLogger(__name__)

PRICING_AS_OF = "2025-04-02 00:00:00"
PREVIOUS_AS_OF, OLD_PRICES_AT = "2025-03-02 00:00:00", "2025-03-01 04:59:00"
UNPRICED_AT = "2025-03-15 00:00:00"


def price_period(spark: SparkSession, store, as_of, out_folder: str,
                 zone: str = periods.BUSINESS_ZONE) -> tuple[DataFrame, int]:
    """Price the period's unpriced measurements and write all its facts anew, partitioned by reading day.

    Once the run has finished they stand in for the stored facts of these readings, so a priced row
    is never priced again.

    Returns the written rows and the count of newly priced rows.
    """
    priced = pricing.price_measurements(store.usage_measurement, store.usage_reading, store.usage_resource,
                                        store.price_list, as_of, zone)
    # Stored facts lie by hour. By resource they take much less room on their way to the files of each day.
    priced = priced.sortWithinPartitions("resource_natural_id")
    # The count is observed while the rows are written, not by another pass.
    seen = Observation("pricing")
    priced = priced.observe(seen, F.count(F.when(F.col("newly_priced"), 1)).alias("newly"))
    write_table(with_reading_day(priced), out_folder, "usage_measurement", partition_by="reading_day",
                together="resource_natural_id")
    period = pricing.period_readings(store.usage_reading, as_of, zone)
    write_table(period.select(F.col("id").alias("reading_id")), out_folder, REPLACED_READINGS)
    written = read_written(spark, out_folder, "usage_measurement")
    newly = seen.get["newly"]
    log.info("pricing: %d measurements newly priced for the period before %s", newly, as_of)
    return written, newly


def price_measurements(spark: SparkSession, folder: str, as_of=PRICING_AS_OF) -> DataFrame:
    """Price the month before ``as_of``; never reprices a priced row."""
    out = new_run_dir(spark, "pricing")
    written, _ = price_period(spark, Tables(spark, folder), as_of, out)
    finish_run(spark, out)
    return written.select(*pricing.PRICED_COLUMNS)


def effective_price_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return pricing.effective_price_ranges(Tables(spark, folder).price_list)


def unpriced_kinds(spark: SparkSession, folder: str, at=UNPRICED_AT) -> DataFrame:
    t = Tables(spark, folder)
    return pricing.unpriced_kinds(t.usage_resource, t.price_list, at)


def unbalanced_transactions(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.unbalanced_transactions(Tables(spark, folder).ledger_txn)


def trial_balance(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.trial_balance(Tables(spark, folder).ledger_txn)


def ledger_wide(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger.ledger_wide(t.ledger_txn, t.ledger_account)


def credit_balance(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger.credit_balance(t.ledger_txn, t.ledger_account)


class UnbalancedLedger(RuntimeError):
    pass


def next_transaction_id(txns: DataFrame) -> int:
    return (txns.agg(F.max("id")).first()[0] or 0) + 1


def append_transactions(txns: DataFrame, accounts: DataFrame, out_folder: str) -> DataFrame:
    """Write new transactions with their entries and finish the run; refuse them all if one is unbalanced.

    Transactions of customers without the accounts they need have null entries. They stay pending, unless
    nobody has such accounts: the ledger itself is then incomplete and the write is refused.
    """
    spark = txns.sparkSession
    # Both gates are row checks (a transaction holds its entries), observed
    # while the pending transactions are staged.
    gates = Observation("posting")
    imbalance = ledger.signed_sum(F.coalesce(F.col("entries"), F.array()))
    txns = txns.observe(gates, F.count(F.when(F.col("entries").isNull(), 1)).alias("without_accounts"),
                        F.count(F.when(imbalance != 0, 1)).alias("unbalanced"))
    write_table(txns, out_folder, "pending_txn")
    if gates.get["unbalanced"]:
        raise UnbalancedLedger("a new transaction does not balance")
    if waiting := gates.get["without_accounts"]:
        if accounts.filter(F.col("type").isin(ledger.CREDIT_POOL, ledger.CREDITS_USED)).isEmpty():
            raise UnbalancedLedger("the ledger has no credit_pool and credits_used accounts")
        log.warning("posting: %d customers lack a credit_pool or credits_used account; their usage is not posted yet", waiting)
    ready = read_written(spark, out_folder, "pending_txn").filter(F.col("entries").isNotNull())
    write_table(ready, out_folder, "ledger_txn")
    finish_run(spark, out_folder)
    return ready


def close_month_run(store: StoredTables, as_of, out_folder: str, zone: str = periods.BUSINESS_ZONE) -> DataFrame:
    """Price and post one month as a unit; returns the new transactions (possibly none).

    Writes the priced facts, then the new ``usage_post`` transactions in one
    ledger append. The write is refused when any new transaction does not
    balance. Usage of a customer who lacks a credit_pool or credits_used
    account is left out; the next close of the month after the accounts are
    opened posts it, and until then the reconciliation shows it.
    """
    spark = store.spark
    priced, _ = price_period(spark, store, as_of, out_folder, zone)
    totals = ledger.customer_period_totals(priced, store.usage_resource, store.cf_org)
    postings = ledger.usage_postings(totals, store.ledger_txn, as_of, zone)
    txns = ledger.usage_transactions(postings, store.ledger_account, next_transaction_id(store.ledger_txn))
    return append_transactions(txns, store.ledger_account, out_folder)


def close_month(spark: SparkSession, folder: str, as_of=PRICING_AS_OF) -> DataFrame:
    """Monthly close of the month before ``as_of`` into a fresh run folder."""
    out = new_run_dir(spark, "close")
    return close_month_run(StoredTables(spark, [folder]), as_of, out)


def reading_periods(spark: SparkSession, folder: str, zone: str = periods.BUSINESS_ZONE) -> DataFrame:
    """Each reading with the half-open UTC bounds of the business month it is charged in."""
    r = Tables(spark, folder).usage_reading
    local = F.from_utc_timestamp("created_at", zone)
    start_local = F.date_trunc("month", local)
    end_local = F.add_months(start_local, 1).cast("timestamp")
    return r.select("id", "created_at", F.to_utc_timestamp(start_local, zone).alias("period_start"),
                    F.to_utc_timestamp(end_local, zone).alias("period_end"))


def _period_totals(t, as_of):
    priced = pricing.price_measurements(t.usage_measurement, t.usage_reading, t.usage_resource, t.price_list, as_of)
    return ledger.customer_period_totals(priced, t.usage_resource, t.cf_org)


def customer_period_totals(spark: SparkSession, folder: str, as_of=PRICING_AS_OF) -> DataFrame:
    """Priced microcredits per customer for the business month before ``as_of`` (nothing written)."""
    return _period_totals(Tables(spark, folder), as_of)


def past_owner_charges(spark: SparkSession, folder: str, owners: DataFrame, as_of=PRICING_AS_OF, runs: tuple[str, ...] = ()) -> DataFrame:
    """The month before ``as_of`` charged to the orgs' owners of that time, beside what today's owners would get.

    ``owners`` is the history of the orgs' owners; ``runs`` are the folders of earlier runs. Nothing is written.
    """
    t = StoredTables(spark, [folder, *runs])
    priced = pricing.price_measurements(t.usage_measurement, t.usage_reading, t.usage_resource, t.price_list, as_of)
    return ownership.charges_then_and_now(priced, t.usage_resource, owners, t.cf_org)


def charge_change_explained(spark: SparkSession, folder: str, previous=PREVIOUS_AS_OF, current=PRICING_AS_OF, old_prices_at=OLD_PRICES_AT,
                            runs: tuple[str, ...] = ()) -> DataFrame:
    """Why each org's charge changed between the months before ``previous`` and before ``current`` (nothing written)."""
    t = StoredTables(spark, [folder, *runs])
    months = [pricing.price_measurements(t.usage_measurement, t.usage_reading, t.usage_resource, t.price_list, as_of)
              for as_of in (previous, current)]
    return changes.charge_changes(*months, t.usage_resource, t.price_list, t.cf_org, old_prices_at)


def usage_transactions(spark: SparkSession, folder: str, as_of=PRICING_AS_OF) -> DataFrame:
    """The amounts a close of the month before ``as_of`` would post, per customer."""
    t = Tables(spark, folder)
    return ledger.usage_postings(_period_totals(t, as_of), t.ledger_txn, as_of)


def ledger_entries(spark: SparkSession, folder: str, as_of=PRICING_AS_OF) -> DataFrame:
    """The entries a close of the month before ``as_of`` would append (nothing written)."""
    t = Tables(spark, folder)
    postings = ledger.usage_postings(_period_totals(t, as_of), t.ledger_txn, as_of)
    return ledger.posted_entries(
        ledger.usage_transactions(postings, t.ledger_account, next_transaction_id(t.ledger_txn)))


def agreement_rollover(spark: SparkSession, folder: str, grants: DataFrame, end, runs: tuple[str, ...] = (),
                       out: str | None = None) -> DataFrame:
    """Expire credits left at the end of the agreements and grant those of the next; returns what was appended.

    ``runs`` are the folders of earlier runs, oldest first: what they have rolled over stays as it is.
    """
    store = StoredTables(spark, [folder, *runs])
    txns = ledger.agreement_rollover(store.ledger_txn, store.ledger_account, grants, end,
                                     next_transaction_id(store.ledger_txn))
    return append_transactions(txns, store.ledger_account, out or new_run_dir(spark, "rollover")).select(
        "customer_id", "type", "occurred_at", "entries")


def customer_accounts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ledger.customer_accounts(t.billing_customer, t.ledger_account)


def accounting_equation(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.accounting_equation(Tables(spark, folder).ledger_account)


def customer_entries(spark: SparkSession, folder: str, requests: DataFrame) -> DataFrame:
    t = Tables(spark, folder)
    return ledger.customer_entries(t.ledger_txn, t.ledger_account, t.billing_customer, requests)


def posting_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Missing, doubled and outdated usage posts: used against posted credits per customer and month."""
    t = Tables(spark, folder)
    return ledger.posting_reconciliation(t.usage_measurement, t.usage_reading, t.usage_resource, t.cf_org,
                                         t.ledger_account, t.ledger_txn)


def price_change(spark: SparkSession, folder: str, new: DataFrame, start) -> DataFrame:
    """Bring new prices into force at ``start``; writes and returns the whole new price list."""
    out = new_run_dir(spark, "prices")
    changed = pricing.change_prices(Tables(spark, folder).price_list, new, start)
    write_table(changed, out, "price_list", replaces=True)
    finish_run(spark, out)
    return read_written(spark, out, "price_list")
