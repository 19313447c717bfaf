"""Explicit schemas for every stored table and snapshot listing.

Tables are always read with these schemas, never inferred, so a file with a
drifting layout fails loudly instead of silently changing types.
"""

from pyspark.sql import types as T

_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_TS = T.TimestampType()
_B = T.BooleanType()


def _f(name, dtype, nullable=True):
    return T.StructField(name, dtype, nullable)


def _guid_ref():
    return T.StructType([_f("data", T.StructType([_f("guid", _S)]))])


INCLUDED_SPACE = T.StructType([_f("guid", _S), _f("name", _S), _f("organization_guid", _S)])

APP_SNAP = T.StructType([
    _f("snapshot_ts", _TS), _f("received_at", _TS), _f("guid", _S), _f("name", _S),
    _f("state", _S), _f("created_at", _TS), _f("updated_at", _TS),
    _f("relationships", T.StructType([_f("space", _guid_ref())])),
    _f("space", INCLUDED_SPACE),
])

PROCESS_SNAP = T.StructType([
    _f("snapshot_ts", _TS), _f("received_at", _TS), _f("guid", _S), _f("type", _S),
    _f("instances", _L), _f("memory_in_mb", _L), _f("disk_in_mb", _L),
    _f("relationships", T.StructType([_f("app", _guid_ref())])),
])

SERVICE_INSTANCE_SNAP = T.StructType([
    _f("snapshot_ts", _TS), _f("received_at", _TS), _f("guid", _S), _f("name", _S),
    _f("type", _S),
    _f("relationships", T.StructType([_f("space", _guid_ref()), _f("service_plan", _guid_ref())])),
    _f("space", INCLUDED_SPACE),
    _f("service_plan", T.StructType([
        _f("guid", _S), _f("name", _S),
        _f("service_offering", T.StructType([_f("guid", _S), _f("name", _S)])),
    ])),
])

CF_ORG = T.StructType([_f("id", _S), _f("name", _S), _f("customer_id", _S)])

CUSTOMER_ACCOUNT_HOLDERS = T.StructType([
    _f("id", _S), _f("old_id", _L), _f("name", _S), _f("tier_id", _L), _f("path", _S), _f("slug", _S),
])

PRICE_LIST = T.StructType([
    _f("id", _L), _f("meter", _S), _f("kind_natural_id", _S), _f("unit_of_measure", _S),
    _f("microcredits_per_unit", _L), _f("unit", _L), _f("valid_from", _TS), _f("valid_to", _TS),
])

USAGE_READING = T.StructType([_f("id", _L), _f("created_at", _TS), _f("periodic", _B)])

USAGE_MEASUREMENT = T.StructType([
    _f("reading_id", _L), _f("meter", _S), _f("resource_natural_id", _S), _f("value", _L),
    _f("amount_microcredits", _L), _f("transaction_id", _L), _f("price_id", _L),
])

USAGE_RESOURCE = T.StructType([
    _f("meter", _S), _f("natural_id", _S), _f("kind_natural_id", _S), _f("cf_org_id", _S),
])

RESOURCE_NODE = T.StructType([
    _f("customer_id", _S), _f("resource_natural_id", _S), _f("slug", _S), _f("path", _S),
])

LEDGER_ACCOUNT = T.StructType([_f("id", _L), _f("type", _I), _f("customer_id", _S)])

LEDGER_ENTRY = T.StructType([_f("account_id", _L), _f("direction", _I), _f("amount_microcredits", _L)])

LEDGER_TXN = T.StructType([
    _f("id", _L), _f("occurred_at", _TS), _f("description", _S), _f("type", _S),
    _f("customer_id", _S), _f("entries", T.ArrayType(LEDGER_ENTRY)),
])

RESOURCE_KIND = T.StructType([_f("meter", _S), _f("natural_id", _S), _f("name", _S)])

METER = T.StructType([_f("meter", _S)])

# Observations are what a meter reports for one snapshot.
OBSERVATION = T.StructType([
    _f("snapshot_ts", _TS), _f("meter", _S), _f("resource_natural_id", _S),
    _f("kind_natural_id", _S), _f("org_id", _S), _f("customer_id", _S), _f("value", _L),
    _f("errors", T.ArrayType(_S)),
])

TABLES = {
    "app_snap": APP_SNAP,
    "process_snap": PROCESS_SNAP,
    "service_instance_snap": SERVICE_INSTANCE_SNAP,
    "cf_org": CF_ORG,
    "billing_customer": CUSTOMER_ACCOUNT_HOLDERS,
    "price_list": PRICE_LIST,
    "usage_reading": USAGE_READING,
    "usage_measurement": USAGE_MEASUREMENT,
    "usage_resource": USAGE_RESOURCE,
    "resource_node": RESOURCE_NODE,
    "ledger_account": LEDGER_ACCOUNT,
    "ledger_txn": LEDGER_TXN,
}
