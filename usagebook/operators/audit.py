"""Integrity audit: the stored tables' key, reference, value and format rules as one report.

Parquet enforces no constraints, so the rules a database would have refused
at write time are checked here as set operations and reported as
``(table, rule, key)`` rows, ``key`` being the offending key as JSON. Fact
checks first reduce the fact table to its distinct keys (a partial
aggregate), so the audit stays cheap on the largest table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagebook.functions import paths
from usagebook.operators import hierarchy, ledger
from usagebook.operators.recording import UUID_PATTERN

# Path check of customers and report nodes: dotted labels of [A-Za-z0-9_], none empty.
PATH_PATTERN = r"^[A-Za-z0-9_]+(\.[A-Za-z0-9_]+)*\z"
MAX_SLUG = 256


def _report(df: DataFrame, table: str, rule: str, key: list[str]) -> DataFrame:
    return df.select(F.lit(table).alias("table"), F.lit(rule).alias("rule"),
                     F.to_json(F.struct(*[F.col(k) for k in key])).alias("key"))


def _duplicates(df: DataFrame, table: str, key: list[str], rule: str = "duplicate_key") -> DataFrame:
    return _report(df.groupBy(*key).count().filter(F.col("count") > 1), table, rule, key)


def _nulls(df: DataFrame, table: str, cols: list[str], key: list[str]) -> list[DataFrame]:
    return [_report(df.filter(F.col(c).isNull()), table, f"null_{c}", key) for c in cols]


def _missing(child: DataFrame, parent: DataFrame, table: str, rule: str, on: list[tuple[str, str]]) -> DataFrame:
    present = F.lit(True)
    for _, p in on:
        present = present & F.col(p).isNotNull()
    keys = child.select(*[F.col(c).alias(p) for c, p in on]).filter(present).distinct()
    pk = parent.select(*[p for _, p in on]).distinct()
    return _report(keys.join(pk, [p for _, p in on], "left_anti"), table, rule, [p for _, p in on])


def _fact_keys(facts: DataFrame) -> DataFrame:
    """The distinct reading ids and the distinct (meter, resource) pairs of the facts, in one scan.

    Each row contributes one tagged key of each kind; the distinct is a partial
    aggregate, so a partition's millions of rows shrink to its few thousand
    keys before the shuffle.
    """
    kinds = F.array(
        F.struct(F.lit("reading").alias("dim"), F.col("reading_id"),
                 F.lit(None).cast("string").alias("meter"), F.lit(None).cast("string").alias("resource_natural_id")),
        F.struct(F.lit("resource").alias("dim"), F.lit(None).cast("long").alias("reading_id"),
                 F.col("meter"), F.col("resource_natural_id")),
    )
    return facts.select(F.inline(kinds)).distinct()


def _fact_references(facts: DataFrame, readings: DataFrame, resources: DataFrame) -> DataFrame:
    """Unknown readings and resources, blank meters and blank resource ids of the facts.

    The distinct fact keys are joined once to the readings and once to the
    resources, and one projection emits every rule a key breaks, so the facts
    are read a single time for all four rules.
    """
    known_readings = readings.select(F.col("id").alias("reading_id"), F.lit(True).alias("known_reading")).distinct()
    known_resources = resources.select("meter", F.col("natural_id").alias("resource_natural_id"),
                                       F.lit(True).alias("known_resource")).distinct()
    keys = (_fact_keys(facts).join(known_readings, "reading_id", "left")
            .join(known_resources, ["meter", "resource_natural_id"], "left"))
    is_reading, is_resource = F.col("dim") == "reading", F.col("dim") == "resource"
    meter, resource = F.col("meter"), F.col("resource_natural_id")

    def rule(name, when, *key):
        return F.when(when, F.struct(F.lit(name).alias("rule"), F.to_json(F.struct(*key)).alias("key")))

    rules = F.array(
        rule("unknown_reading", is_reading & F.col("reading_id").isNotNull() & F.col("known_reading").isNull(),
             F.col("reading_id").alias("id")),
        rule("unknown_resource", is_resource & meter.isNotNull() & resource.isNotNull()
             & F.col("known_resource").isNull(), meter, resource.alias("natural_id")),
        rule("blank_meter", is_resource & (F.length(F.trim(meter)) == 0), meter),
        rule("blank_resource", is_resource & (resource == ""), meter, resource),
    )
    hits = keys.select(F.inline(F.filter(rules, lambda r: r.isNotNull()))).distinct()
    return hits.select(F.lit("usage_measurement").alias("table"), "rule", "key")


def _fact_nulls(facts: DataFrame) -> DataFrame:
    """Fact keys with a null key column or value, one row per (rule, key), in one filtered scan."""
    cols = ["reading_id", "meter", "resource_natural_id", "value"]
    key = ["reading_id", "meter", "resource_natural_id"]
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    rules = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(f"null_{c}")) for c in cols]), lambda r: r.isNotNull())
    hits = facts.filter(any_null).select(*key, F.explode(rules).alias("rule")).distinct()
    return hits.select(F.lit("usage_measurement").alias("table"), "rule",
                       F.to_json(F.struct(*[F.col(k) for k in key])).alias("key"))


def integrity_audit(t) -> DataFrame:
    """Every rule violation in the stored tables of ``t`` (an object with one attribute per table)."""
    orgs, customers, prices = t.cf_org, t.billing_customer, t.price_list
    readings, facts, resources = t.usage_reading, t.usage_measurement, t.usage_resource
    nodes, accounts, txns = t.resource_node, t.ledger_account, t.ledger_txn
    entries = ledger.entries(txns)
    checks = [
        _duplicates(orgs, "cf_org", ["id"]),
        _duplicates(customers, "billing_customer", ["id"]),
        _duplicates(customers, "billing_customer", ["old_id"], "duplicate_old_id"),
        _duplicates(prices, "price_list", ["id"]),
        _duplicates(readings, "usage_reading", ["id"]),
        _duplicates(readings.select(F.date_trunc("hour", "created_at").alias("hour")), "usage_reading", ["hour"],
                    "two_readings_in_hour"),
        _duplicates(resources, "usage_resource", ["meter", "natural_id"]),
        _duplicates(nodes, "resource_node", ["customer_id", "resource_natural_id"]),
        _duplicates(accounts, "ledger_account", ["id"]),
        _duplicates(txns, "ledger_txn", ["id"]),
        _duplicates(entries, "ledger_entry", ["transaction_id", "account_id"]),
        _fact_nulls(facts),
        *_nulls(readings, "usage_reading", ["created_at", "periodic"], ["id"]),
        *_nulls(resources, "usage_resource", ["kind_natural_id", "cf_org_id"], ["meter", "natural_id"]),
        *_nulls(customers, "billing_customer", ["old_id", "name"], ["id"]),
        *_nulls(accounts, "ledger_account", ["type"], ["id"]),
        *_nulls(txns, "ledger_txn", ["type"], ["id"]),
        *_nulls(entries, "ledger_entry", ["direction"], ["transaction_id", "account_id"]),
        _missing(orgs, customers, "cf_org", "unknown_customer", [("customer_id", "id")]),
        _missing(resources, orgs, "usage_resource", "unknown_org", [("cf_org_id", "id")]),
        _fact_references(facts, readings, resources),
        _missing(nodes.filter(F.col("customer_id") != paths.UNASSIGNED_CUSTOMER), customers, "resource_node",
                 "unknown_customer", [("customer_id", "id")]),
        _missing(accounts, customers, "ledger_account", "unknown_customer", [("customer_id", "id")]),
        _missing(entries, accounts, "ledger_entry", "unknown_account", [("account_id", "id")]),
        _report(txns.filter(~F.col("type").isin(*ledger.TRANSACTION_TYPES)), "ledger_txn", "bad_type", ["id"]),
        _report(accounts.filter(~F.col("type").isin(*[a[0] for a in ledger.ACCOUNT_TYPES])), "ledger_account",
                "bad_type", ["id"]),
        _report(entries.filter(~F.col("direction").isin(-1, 1)), "ledger_entry", "bad_direction",
                ["transaction_id", "account_id"]),
        _report(ledger.unbalanced_transactions(txns), "ledger_txn", "unbalanced", ["id"]),
        _report(orgs.filter(~F.col("id").rlike(UUID_PATTERN)), "cf_org", "bad_uuid", ["id"]),
        _report(nodes.filter(F.length("slug") > MAX_SLUG), "resource_node", "slug_too_long",
                ["customer_id", "resource_natural_id"]),
        _report(customers.filter(F.length("slug") > MAX_SLUG), "billing_customer", "slug_too_long", ["id"]),
        _report(nodes.filter(F.col("path").isNotNull() & ~F.col("path").rlike(PATH_PATTERN)), "resource_node",
                "bad_path", ["customer_id", "resource_natural_id"]),
        _report(customers.filter(F.col("path").isNotNull() & ~F.col("path").rlike(PATH_PATTERN)), "billing_customer",
                "bad_path", ["id"]),
        _report(hierarchy.shared_resource_nodes(nodes), "resource_node", "under_two_customers",
                ["resource_natural_id"]),
    ]
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out
