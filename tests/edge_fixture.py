"""A hand-made eight-chat fixture that exercises every edge of the daily KPIs.

All rows are made up for the tests.  Dates are in 2024.  The chats cover a
reply at exactly 60 s, a reply that is 61 s by second boundaries but 60 s
elapsed, a NULL test flag, tied parts, a test account, a chat crossing
midnight, a chat without parts, an unknown client, a day outside the calendar
and an orphan part.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from pyspark.sql import types as T

from supportlens.schemas import REQUIRED_COLUMNS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat("2024-" + text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat("2024-" + text)


# (id, client, created, rating, outside, first closed, last closed)
CHATS = [
    (1, 1, "01-01 10:00:00", 5, False, "01-01 10:10:00", "01-01 10:20:00"),
    (2, 1, "01-01 20:00:00.900", None, True, None, None),
    (3, 2, "01-01 11:00:00", 3, False, "01-01 11:05:00", "01-01 11:05:00"),
    (4, 3, "01-02 09:00:00", 1, False, "01-02 09:01:00", "01-02 09:01:00"),
    (5, 1, "01-03 23:59:30", 4, None, "01-04 00:09:30", "01-04 00:09:30"),
    (6, 1, "01-03 12:00:00", None, False, None, None),
    (7, 9, "01-03 13:00:00", 2, False, "01-03 13:01:00", "01-03 13:01:00"),
    (8, 1, "01-05 10:00:00", 2, False, "01-05 10:02:00", "01-05 10:02:00"),
]

# (part id, chat id, created, first agent reply)
PARTS = [
    (11, 1, "01-01 10:00:10", False),
    (12, 1, "01-01 10:01:00", True),
    (13, 1, "01-01 10:20:00", False),
    (21, 2, "01-01 20:01:01.100", True),
    (31, 3, "01-01 11:00:30", True),
    (32, 3, "01-01 11:00:30", False),
    (41, 4, "01-02 09:00:05", True),
    (51, 5, "01-04 00:09:30", None),
    (71, 7, "01-03 13:00:20", True),
    (81, 8, "01-05 10:00:15", True),
    (99, 42, "01-01 08:00:00", False),
]

ACCOUNTS = [(1, False), (2, None), (3, True)]

DAYS = ["01-01", "01-02", "01-03", "01-04"]


def schema_of(source: str) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in REQUIRED_COLUMNS[source].items()])


def write_edge_tables(spark: SparkSession, folder: str, client_1_flag: bool | None = False) -> str:
    """Write the four edge tables as Parquet under ``folder`` and return it."""
    def opt(v):
        return ts(v) if v else None

    chats = [
        (cid, client, 100 + cid, 200 + cid, ts(created), False, "closed", rating, outside,
         opt(first), opt(last))
        for cid, client, created, rating, outside, first, last in CHATS
    ]
    parts = [
        (pid, cid, ts(created), ts(created), "comment", flag)
        for pid, cid, created, flag in PARTS
    ]
    accounts = [(cid, client_1_flag if cid == 1 else flag) for cid, flag in ACCOUNTS]
    tables = {
        "chats": chats,
        "chat_parts": parts,
        "accounts": accounts,
        "calendar_days": [(day(d),) for d in DAYS],
    }
    for name, rows in tables.items():
        spark.createDataFrame(rows, schema_of(name)).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder
