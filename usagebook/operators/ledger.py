"""Double-entry ledger: checks, views, balances and monthly posting.

A transaction is one row with its entries as an array of
``struct<account_id, direction, amount_microcredits>``; the header and its
entries can therefore never be written apart. Signed amounts
(``amount * direction``) of a sound transaction sum to zero.

Account types: 200 liabilities and 201 credit_pool (normal balance -1),
400 expenses and 401 credits_used (normal balance +1).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagebook.functions import money, periods
from usagebook.functions.joins import broadcast_if_small
from usagebook.functions.numbering import numbered

LIABILITIES, CREDIT_POOL, EXPENSES, CREDITS_USED = 200, 201, 400, 401

# Account types: id, name, normal balance.
ACCOUNT_TYPES = [
    (200, "liabilities", -1),
    (201, "credit_pool", -1),
    (400, "expenses", 1),
    (401, "credits_used", 1),
]

TRANSACTION_TYPES = ("usage_post", "iaa_pop_start", "iaa_pop_end")


def _type_name(col):
    expr = F.lit(None).cast("string")
    for tid, name, _ in reversed(ACCOUNT_TYPES):
        expr = F.when(col == tid, F.lit(name)).otherwise(expr)
    return expr


def _normal(col):
    expr = F.lit(None).cast("int")
    for tid, _, normal in reversed(ACCOUNT_TYPES):
        expr = F.when(col == tid, F.lit(normal)).otherwise(expr)
    return expr


def signed_sum(entries) -> F.Column:
    """Sum of amount x direction over an entries array; null amounts are ignored, empty gives 0."""
    return F.aggregate(
        entries, F.lit(0).cast("long"),
        lambda acc, e: acc + F.coalesce(e["amount_microcredits"] * e["direction"], F.lit(0).cast("long")))


def unbalanced_transactions(txns: DataFrame) -> DataFrame:
    """Transactions whose signed entry amounts do not sum to zero; no entries balance."""
    imbalance = signed_sum(F.coalesce(F.col("entries"), F.array()))
    return txns.select("id", "customer_id", "type", imbalance.alias("imbalance")).filter(F.col("imbalance") != 0)


def entries(txns: DataFrame) -> DataFrame:
    """One row per entry: ``transaction_id, account_id, direction, amount_microcredits`` plus header columns."""
    return txns.select(
        F.col("id").alias("transaction_id"), "occurred_at", "type", "customer_id",
        F.inline(F.coalesce(F.col("entries"), F.array().cast(txns.schema["entries"].dataType))),
    )


def trial_balance(txns: DataFrame) -> DataFrame:
    """Signed sum of the whole ledger in credits (exact, 6 decimals) and the number of entries.

    Zero when sound; null when there is no non-null amount. Always one row.
    """
    per_txn = txns.select(
        F.aggregate(F.coalesce("entries", F.array().cast(txns.schema["entries"].dataType)),
                    F.struct(F.lit(None).cast("long").alias("s"), F.lit(0).cast("long").alias("n")),
                    lambda acc, e: F.struct(
                        F.when(e["amount_microcredits"].isNull(), acc["s"]).otherwise(
                            F.coalesce(acc["s"], F.lit(0).cast("long"))
                            + e["amount_microcredits"] * e["direction"]).alias("s"),
                        (acc["n"] + 1).alias("n"))).alias("t"))
    total = F.sum("t.s")
    return per_txn.agg(money.credits_exact(total).alias("total_credits"),
                       F.coalesce(F.sum("t.n"), F.lit(0)).cast("long").alias("entries"))


def ledger_wide(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Every entry with its account and account type; the transaction header is not joined."""
    acc = broadcast_if_small(accounts.select(
        F.col("id").alias("account_id"), F.col("type").alias("account_type"),
        F.col("customer_id").alias("account_customer_id")))
    e = entries(txns).select("transaction_id", "account_id", "direction", "amount_microcredits")
    return e.join(acc, "account_id", "left").select(
        "transaction_id", "account_id", "direction", "amount_microcredits", "account_type",
        "account_customer_id", _type_name(F.col("account_type")).alias("type_name"),
        _normal(F.col("account_type")).alias("normal"))


def credit_balance(txns: DataFrame, accounts: DataFrame) -> DataFrame:
    """Running balance of each customer's credit pool, transaction by transaction.

    A customer may have many transactions, so the running sum is computed in
    two passes instead of one window over the whole customer: running sums
    within (customer, month) slices, then a small per-customer prefix of the
    slice totals added back as an offset.
    """
    pools = broadcast_if_small(accounts.filter(F.col("type") == CREDIT_POOL).select(
        F.col("id").alias("account_id"), F.col("customer_id").alias("pool_customer")))
    e = entries(txns).join(pools, "account_id")
    deltas = e.groupBy(F.col("pool_customer").alias("customer_id"), "transaction_id", "occurred_at").agg(
        F.coalesce(F.sum(F.col("amount_microcredits") * F.col("direction")), F.lit(0)).cast("long").alias("delta"))
    sliced = deltas.withColumn(
        "slice", F.coalesce(F.date_trunc("month", "occurred_at"), F.lit("0001-01-01").cast("timestamp")))
    within = Window.partitionBy("customer_id", "slice").orderBy(
        F.col("occurred_at").asc_nulls_first(), "transaction_id").rowsBetween(Window.unboundedPreceding, 0)
    local = sliced.withColumn("local", F.sum("delta").over(within))
    totals = sliced.groupBy("customer_id", "slice").agg(F.sum("delta").alias("slice_total"))
    before = Window.partitionBy("customer_id").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.withColumn("offset", F.coalesce(F.sum("slice_total").over(before), F.lit(0)))
    return local.join(offsets.select("customer_id", "slice", "offset"), ["customer_id", "slice"]).select(
        "customer_id", "transaction_id", "occurred_at", "delta", (F.col("local") + F.col("offset")).alias("balance"))


# --------------------------------------------------------------------------
# Legacy conversion
# --------------------------------------------------------------------------

LEGACY_ENTRY = "struct<account_id:bigint,direction:int,amount_credits:decimal(38,6)>"


def backfill_legacy(legacy: DataFrame) -> DataFrame:
    """Convert legacy ledger rows to the current form.

    Legacy rows keep amounts as decimal credits (``amount_credits``) and times
    as zoneless UTC wall-clock values (``timestamp_ntz``). Amounts become
    integer microcredits by an exact decimal multiply (null stays null); times become UTC
    instants. A fractional microcredit is an error, not a rounding.
    """
    def to_micro(e):
        micro = e["amount_credits"] * F.lit(money.MICROCREDITS_PER_CREDIT)
        return F.struct(
            e["account_id"].alias("account_id"), e["direction"].alias("direction"),
            F.when(micro.isNull() | (micro == F.floor(micro)), micro.cast("long"))
            .otherwise(F.raise_error(F.lit("fractional microcredit in legacy amount")).cast("long"))
            .alias("amount_microcredits"))

    return legacy.select(
        "id",
        F.to_utc_timestamp(F.col("occurred_at").cast("timestamp"), "UTC").alias("occurred_at"),
        "description", "type", "customer_id",
        F.transform("entries", to_micro).alias("entries"),
    )


# --------------------------------------------------------------------------
# Monthly posting
# --------------------------------------------------------------------------


def customer_period_totals(priced: DataFrame, resources: DataFrame, orgs: DataFrame) -> DataFrame:
    """Sum of priced microcredits per customer: measurement -> resource -> org -> customer.

    Unpriced rows and orgs without a customer are left out. Measurements are
    first summed per resource (a partial aggregate), so a resource with very
    many rows never reaches the joins as more than one row.
    """
    per_resource = priced.filter(F.col("amount_microcredits").isNotNull()).groupBy(
        "meter", "resource_natural_id").agg(F.sum("amount_microcredits").alias("amount"))
    res = resources.select("meter", F.col("natural_id").alias("resource_natural_id"),
                           F.col("cf_org_id").alias("org_id")).distinct()
    org = broadcast_if_small(orgs.filter(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("org_id"), "customer_id"))
    return (per_resource.join(res, ["meter", "resource_natural_id"]).join(org, "org_id")
            .groupBy("customer_id").agg(F.sum("amount").cast("long").alias("total_microcredits")))


def period_description(start, end) -> F.Column:
    return F.format_string("Monthly usage %s--%s", F.date_format(start, "yyyy-MM-dd"), F.date_format(end, "yyyy-MM-dd"))


def usage_postings(totals: DataFrame, ledger: DataFrame, as_of, zone: str = periods.BUSINESS_ZONE) -> DataFrame:
    """Amount to post per customer: the period total minus usage already posted for that period end.

    A second close of the same month posts nothing; late usage or a moved org
    posts the difference. Zero differences are skipped, negative ones posted.
    """
    start, end = periods.previous_local_month(as_of, zone)
    # A post without a customer can't be made up for; the reconciliation reports it.
    posted = ledger.filter((F.col("type") == "usage_post") & (F.col("occurred_at") == end) & F.col("customer_id").isNotNull()).select(
        "customer_id", F.explode(F.coalesce("entries", F.array().cast(ledger.schema["entries"].dataType))).alias("e"))
    posted = posted.filter(F.col("e.direction") == 1).groupBy("customer_id").agg(
        F.sum("e.amount_microcredits").alias("posted"))
    diff = totals.join(posted, "customer_id", "full").select(
        "customer_id",
        (F.coalesce("total_microcredits", F.lit(0)) - F.coalesce("posted", F.lit(0))).cast("long").alias("amount"))
    return diff.filter(F.col("amount") != 0).select(
        "customer_id", "amount", end.alias("occurred_at"), period_description(start, end).alias("description"))


def _entry(account: str, direction: F.Column) -> F.Column:
    return F.struct(F.col(account).alias("account_id"), direction.cast("int").alias("direction"),
                    F.col("amount").alias("amount_microcredits"))


def usage_transactions(postings: DataFrame, accounts: DataFrame, first_id: int) -> DataFrame:
    """One balanced ``usage_post`` per posting: credit_pool -1 and credits_used +1 for the amount.

    Each customer's lowest account id per type is used. Transaction ids run
    from ``first_id`` in customer order.
    """
    acc = accounts.filter(F.col("type").isin(CREDIT_POOL, CREDITS_USED)).groupBy("customer_id").agg(
        F.min(F.when(F.col("type") == CREDIT_POOL, F.col("id"))).alias("pool"),
        F.min(F.when(F.col("type") == CREDITS_USED, F.col("id"))).alias("used"))
    joined = postings.join(acc, "customer_id", "left")
    ids = numbered(joined, "customer_id", first=first_id)
    return ids.select(
        "id", "occurred_at", "description", F.lit("usage_post").alias("type"), "customer_id",
        F.when(F.col("pool").isNotNull() & F.col("used").isNotNull(),
               F.array(_entry("pool", F.lit(-1)), _entry("used", F.lit(1)))).alias("entries"))


def agreement_rollover(txns: DataFrame, accounts: DataFrame, grants: DataFrame, end, first_id: int) -> DataFrame:
    """Transactions that expire unused credits when agreements end and grant those of the next ones.

    ``grants`` holds ``(customer_id, amount_microcredits)`` of the agreements that start at ``end``.
    Only customers with a liabilities and a credit_pool account take part; the lowest id of each is
    used. What is left in all of a customer's pools up to ``end`` expires. Grants dated ``end`` do not
    count as left over, and a customer who has one gets no other, so a repeated rollover adds nothing.
    """
    at = periods.as_timestamp(end)
    starts_now = F.col("type").eqNullSafe("iaa_pop_start") & F.col("occurred_at").eqNullSafe(at)
    pair = accounts.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.min(F.when(F.col("type") == CREDIT_POOL, F.col("id"))).alias("pool"),
        F.min(F.when(F.col("type") == LIABILITIES, F.col("id"))).alias("liability")).dropna()
    pools = broadcast_if_small(accounts.filter(F.col("type") == CREDIT_POOL).select(
        F.col("id").alias("account_id"), "customer_id"))
    until = txns.filter((F.col("occurred_at").isNull() | (F.col("occurred_at") <= at)) & ~starts_now)
    left = entries(until).drop("customer_id").join(pools, "account_id").groupBy("customer_id").agg(
        F.sum(F.col("amount_microcredits") * F.col("direction")).alias("amount"))
    granted = grants.groupBy("customer_id").agg(F.sum("amount_microcredits").alias("amount")).join(
        txns.filter(starts_now).select("customer_id"), "customer_id", "left_anti")
    expired = left.select("customer_id", "amount", F.lit("iaa_pop_end").alias("type"), F.lit(-1).alias("direction"),
                          F.lit("Unused credits expired").alias("description"))
    renewed = granted.select("customer_id", "amount", F.lit("iaa_pop_start"), F.lit(1), F.lit("Credits granted"))
    new = numbered(expired.union(renewed).filter(F.col("amount") > 0).join(pair, "customer_id"), "customer_id", "type",
                   first=first_id)
    return new.select("id", at.alias("occurred_at"), "description", "type", "customer_id", F.array(
        _entry("pool", F.col("direction")), _entry("liability", -F.col("direction"))).alias("entries"))


def account_types(spark) -> DataFrame:
    return spark.createDataFrame(ACCOUNT_TYPES, "id int, name string, normal int")


def customer_accounts(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    """One account per (customer, account type): the lowest account id."""
    per = accounts.groupBy("customer_id", "type").agg(F.min("id").alias("account_id"))
    names = customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name"))
    return per.join(names, "customer_id", "left").select(
        "customer_id", "customer_name", F.col("type").alias("account_type"), "account_id")


def customer_entries(txns: DataFrame, accounts: DataFrame, customers: DataFrame, requests: DataFrame) -> DataFrame:
    """Entries on accounts of the requested (customer name, account type) pairs; names match exactly."""
    req = requests.select(F.col("name").alias("customer_name"), F.col("type").alias("account_type")).distinct()
    named = accounts.join(customers.select(F.col("id").alias("customer_id"), F.col("name").alias("customer_name")),
                          "customer_id")
    wanted = named.join(broadcast_if_small(req), (named.customer_name == req.customer_name)
                        & (named.type == req.account_type), "left_semi")
    acc = broadcast_if_small(wanted.select(F.col("id").alias("account_id"), "customer_name",
                                           F.col("type").alias("account_type")))
    return entries(txns).join(acc, "account_id").select(
        "customer_name", "account_type", "transaction_id", "account_id", "direction", "amount_microcredits")


def accounting_equation(accounts: DataFrame) -> DataFrame:
    """Names of the top-level account types in use (id a multiple of 100), joined by ' + ' per normal side."""
    types = account_types(accounts.sparkSession)
    used = types.join(accounts.select(F.col("type").alias("id")).distinct(), "id", "left_semi").filter(
        F.col("id") % 100 == 0)
    return used.groupBy("normal").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("id", "name"))), lambda s: s["name"]),
                     " + ").alias("equation"))


def posted_entries(txns: DataFrame) -> DataFrame:
    """New transactions flattened to entries, as they will be appended."""
    return entries(txns).select("transaction_id", "customer_id", "occurred_at", "account_id", "direction",
                                "amount_microcredits")


def posting_reconciliation(measurements: DataFrame, readings: DataFrame, resources: DataFrame, orgs: DataFrame,
                           accounts: DataFrame, txns: DataFrame, zone: str = periods.BUSINESS_ZONE) -> DataFrame:
    """Priced usage against posted usage per customer and local month, also where they agree.

    A month is named by its end, the first instant of the next one. ``used`` sums the stored amounts
    of the month's facts, ``posted`` the signed entries on credits-used accounts of the ``usage_post``
    transactions dated at that instant, ``transactions`` counts these. Unknown customers are null.
    """
    # Facts shrink to one row per reading and resource before any join.
    facts = measurements.where("amount_microcredits is not null").groupBy("reading_id", "meter", "resource_natural_id").agg(
        F.sum("amount_microcredits").alias("amount"))
    local = F.date_trunc("month", F.from_utc_timestamp("created_at", zone))
    months = broadcast_if_small(readings.select(
        F.col("id").alias("reading_id"), F.to_utc_timestamp(F.add_months(local, 1).cast("timestamp"), zone).alias("period_end")))
    monthly = facts.join(months, "reading_id").groupBy("period_end", "meter", "resource_natural_id").agg(
        F.sum("amount").alias("amount"))
    owners = resources.groupBy("meter", F.col("natural_id").alias("resource_natural_id")).agg(F.min("cf_org_id").alias("org_id"))
    customers = broadcast_if_small(orgs.select(F.col("id").alias("org_id"), "customer_id"))
    used = monthly.join(owners, ["meter", "resource_natural_id"], "left").join(customers, "org_id", "left").select(
        "customer_id", "period_end", F.col("amount").alias("used"), F.lit(0).alias("posted"), F.lit(0).alias("transactions"))
    posts = txns.where("type = 'usage_post'").select("customer_id", F.col("occurred_at").alias("period_end"), "entries")
    credited = accounts.where(F.col("type") == CREDITS_USED).select(F.col("id").alias("account_id"))
    amounts = posts.select("customer_id", "period_end", F.explode("entries").alias("e")).select(
        "customer_id", "period_end", F.col("e.account_id").alias("account_id"),
        (F.col("e.amount_microcredits") * F.col("e.direction")).alias("posted")).join(credited, "account_id", "left_semi")
    none = F.lit(0)
    # Grouping the union instead of joining it lets null customers and months meet.
    both = used.union(amounts.select("customer_id", "period_end", none, F.coalesce("posted", none), none)).union(
        posts.select("customer_id", "period_end", none, none, F.lit(1)))
    total = both.groupBy("customer_id", "period_end").agg(*(F.sum(c).cast("long").alias(c) for c in ("used", "posted", "transactions")))
    return total.withColumn("difference", F.col("used") - F.col("posted"))
