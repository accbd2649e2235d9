"""Building small source tables inside tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from subscope.schema import SOURCE_SCHEMA, T


def _value(field, raw):
    if raw is None or raw == "":
        return None
    if isinstance(field.dataType, T.TimestampNTZType):
        return dt.datetime.fromisoformat(raw) if isinstance(raw, str) else raw
    if isinstance(field.dataType, T.DecimalType):
        return Decimal(str(raw))
    if isinstance(field.dataType, (T.LongType, T.IntegerType, T.ByteType)):
        return int(raw)
    return raw


def source_frame(spark, records: list[dict]):
    """A DataFrame with the 31 source columns; absent fields are NULL."""
    rows = [tuple(_value(f, r.get(f.name)) for f in SOURCE_SCHEMA.fields) for r in records]
    return spark.createDataFrame(rows, SOURCE_SCHEMA)


EDGE_COLUMNS = (
    "id,userID,dateUTC,type,country,companyName,currentPackageName,customerCreatedTimeUTC,"
    "initialSubsStartDate,lastPaymentReceivedOn,lastAmountPaidEUR,subscriptionCanceledAt"
).split(",")

# Twelve made-up events covering ties, early payments, NULLs and type spellings.
EDGE_CSV = """\
1,1,2024-01-01 23:00:00,new,DE,A,Premium,2023-12-30 23:00:00,2024-01-01 23:00:00,2024-01-01 23:00:00,100.00,
2,2,2024-01-03 01:00:00,New,FR,B,premium,2024-01-02 19:00:00,2024-01-03 01:00:00,2024-01-04 09:00:00,100.00,
3,3,2024-01-03 10:00:00,trial,DE,C,Standard,,2024-01-03 10:00:00,,,
4,3,2024-01-05 22:00:00,cancelled,DE,C,Standard,,2024-01-03 10:00:00,,,2024-01-05 22:00:00
5,1,2024-02-01 08:00:00,renewed,DE,A,Premium,2023-12-30 23:00:00,2024-01-01 23:00:00,2024-02-01 07:59:59,100.00,
6,4,2024-02-10 12:00:00,upgraded,,D,Professional,2024-02-11 00:00:00,2024-02-10 12:00:00,2024-02-10 12:00:00,250.00,
7,5,2024-02-29 00:00:00,new,FR,E,,2024-02-19 00:00:00,2024-02-29 00:00:00,2024-02-29 00:00:00,0.00,
8,6,2024-02-29 06:00:00,new,DE,F,Standard,2024-02-28 18:00:00,2024-02-29 06:00:00,2024-02-29 06:00:00,,
9,2,2024-04-02 01:00:00,Cancelled,FR,B,premium,2024-01-02 19:00:00,2024-01-03 01:00:00,2024-03-03 01:00:00,100.00,2024-04-02 01:00:00
10,5,2024-04-02 05:00:00,canceled,FR,E,,2024-02-19 00:00:00,2024-02-29 00:00:00,2024-02-29 00:00:00,0.00,2024-03-01 00:00:00
11,7,2024-04-03 00:30:00,,NL,G,Standard,2024-04-01 00:30:00,2024-04-03 00:30:00,,,
12,8,,new,DE,H,Standard,2024-04-01 00:00:00,2024-04-04 00:00:00,2024-04-04 00:00:00,49.00,
"""


def edge_records() -> list[dict]:
    out = []
    for line in EDGE_CSV.strip().splitlines():
        out.append(dict(zip(EDGE_COLUMNS, line.split(","))))
    return out
