"""Declared schemas of the event tables and the canonical column names."""

from __future__ import annotations

from pyspark.sql import types as T

# The 31 columns of the source event table, in stored order, with their declared types.
_TS = T.TimestampNTZType()
_MONEY = T.DecimalType(10, 2)
SOURCE_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()), ("userID", T.LongType()), ("siteInstanceID", T.IntegerType()),
    ("dateUTC", _TS), ("type", T.StringType()), ("userStatus", T.StringType()),
    ("customerID", T.StringType()), ("country", T.StringType()), ("email", T.StringType()),
    ("companyName", T.StringType()), ("productID", T.IntegerType()), ("recruitMode", T.StringType()),
    ("customerCreatedTimeUTC", _TS), ("currentPackageName", T.StringType()),
    ("currentPackageAmountEUR", _MONEY), ("currentSubsStatus", T.StringType()),
    ("currentSubsStartDate", _TS), ("currentSubsEndDate", _TS), ("convertedFromTrial", T.ByteType()),
    ("totalRevenueEUR", _MONEY), ("initialSubsStartDate", _TS), ("lastPaymentReceivedOn", _TS),
    ("lastAmountPaidEUR", _MONEY), ("subscriptionUpgradedAt", _TS), ("previousPackageName", T.StringType()),
    ("previousProductID", T.IntegerType()), ("subscriptionCanceledAt", _TS),
    ("cancellationReason", T.StringType()), ("timeCreatedAtUTC", _TS), ("timeUpdatedAtUTC", _TS),
    ("timeModifiedDB", _TS),
]

SOURCE_SCHEMA: T.StructType = T.StructType(
    [T.StructField(name, dtype, name != "id") for name, dtype in SOURCE_FIELDS]
)
SOURCE_COLUMNS: list[str] = SOURCE_SCHEMA.fieldNames()

# The change feed carries the source columns plus the change kind and the extract time.
CHANGE_SCHEMA: T.StructType = T.StructType(
    SOURCE_SCHEMA.fields
    + [
        T.StructField("change_op", T.StringType(), True),
        T.StructField("extracted_at", T.TimestampNTZType(), True),
    ]
)

# The all-text export: the same 31 names, every column a string.
EXPORT_SCHEMA: T.StructType = T.StructType(
    [T.StructField(name, T.StringType(), True) for name in SOURCE_COLUMNS]
)

# Source name -> canonical name of the thirteen analysed columns.
CANONICAL_NAMES: dict[str, str] = {
    "id": "event_id",
    "userID": "user_id",
    "dateUTC": "event_ts",
    "type": "event_type",
    "country": "country",
    "companyName": "company",
    "customerCreatedTimeUTC": "created_ts",
    "currentPackageName": "package",
    "currentPackageAmountEUR": "list_price",
    "initialSubsStartDate": "start_ts",
    "lastPaymentReceivedOn": "payment_ts",
    "lastAmountPaidEUR": "amount",
    "subscriptionCanceledAt": "cancel_ts",
}

CANONICAL_COLUMNS: list[str] = list(CANONICAL_NAMES.values())

# Money columns and the type of money sums.
MONEY = T.DecimalType(10, 2)
MONEY_SUM = T.DecimalType(20, 2)
