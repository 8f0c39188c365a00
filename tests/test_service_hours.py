"""Open time of clients' support against a minute-by-minute count.

All chats, periods and clients are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from zoneinfo import ZoneInfo

import pytest

from supportlens import jobs
from table_writer import write_tables

BERLIN, NEW_YORK = "Europe/Berlin", "America/New_York"

#: client: (zone, ISO weekday, opens, closes)
HOURS = {
    # Open around both changes of the clock in Berlin, which fall on a Sunday night.
    1: [(BERLIN, 7, 0, 1440), (BERLIN, 1, 540, 1020), (BERLIN, 6, 1380, 1440)],
    # 15:00 to 18:00 in Berlin overlaps 09:30 to 16:00 in New York, but not the same in every week of March.
    2: [(zone, day, a, b) for day in range(1, 6) for zone, a, b in ((BERLIN, 900, 1080), (NEW_YORK, 570, 960), (BERLIN, 1000, 1100))],
    # Nobody knows this zone.
    3: [("Mars/Olympus", 1, 0, 1440)],
    # Monday in Auckland starts on Sunday in UTC.
    4: [("Pacific/Auckland", 1, 0, 600), ("Asia/Kolkata", 3, 15, 1425)],
}

#: (client, created, seconds to the first reply, seconds to the last close)
CHATS = [
    (1, "2024-03-31 00:30:00", 30, 3 * 3600),
    (1, "2024-03-30 22:59:30.7", 90, 86_400),
    (1, "2024-10-27 00:10:00", 61, 4 * 3600),
    (1, "2024-10-28 07:59:00", 119, 60 * 86_400),
    (1, "2024-10-28 07:59:00", 121, -5),
    (2, "2024-03-11 13:29:00", 110, 7 * 3600),
    (2, "2024-03-29 17:59:59", 3 * 86_400, 9 * 86_400),
    (2, "2024-04-03 02:00:00", None, None),
    (2, "2023-12-30 12:00:00", 1, 400 * 86_400),
    (3, "2024-03-04 12:00:00", 500_000, 900_000),
    (4, "2024-09-29 10:59:00", 45, 20 * 86_400),
    (4, "2024-04-07 21:00:00", 70, 7200),
    (5, "2024-04-07 21:00:00", 70, 7200),
]


def _is_open(client: int, moment: dt.datetime) -> bool:
    for zone, day, opens, closes in HOURS[client]:
        if not zone.startswith("Mars"):
            local = moment.replace(tzinfo=dt.UTC).astimezone(ZoneInfo(zone))
            if local.isoweekday() == day and opens <= local.hour * 60 + local.minute < closes:
                return True
    return False


def _open_seconds(client: int, start: dt.datetime, end: dt.datetime) -> int:
    total, at = 0, start
    while at < end:
        until = min(end, at.replace(second=0) + dt.timedelta(minutes=1))
        total += int((until - at).total_seconds()) * _is_open(client, at)
        at = until
    return total


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    chats, parts = [], []
    for k, (client, created, reply, close) in enumerate(CHATS):
        created = dt.datetime.fromisoformat(created)
        closed = None if close is None else created + dt.timedelta(seconds=close)
        chats.append({"conversation_id": k, "client_id": client, "created_at_utc": created, "last_closed_at_utc": closed})
        if reply is not None:
            at = created + dt.timedelta(seconds=reply)
            parts.append({"conversation_part_id": k, "conversation_id": k, "created_at_utc": at, "is_first_agent_reply": True})
    hours = [
        {"client_id": client, "time_zone": zone, "day_of_week": day, "opens_minute": opens, "closes_minute": closes}
        for client, periods in HOURS.items()
        for zone, day, opens, closes in periods
    ]
    return write_tables(
        spark,
        str(tmp_path_factory.mktemp("hours")),
        chats=chats + chats[:3],
        chat_parts=parts,
        accounts=[{"client_id": c} for c in range(1, 6)],
        opening_hours=hours,
    )


def test_open_time_equals_a_count_of_minutes(spark, folder):
    want: dict = {}
    for client, created, reply, close in CHATS:
        if client not in HOURS:
            continue
        start = dt.datetime.fromisoformat(created).replace(microsecond=0)
        row = want.setdefault((client, start.date().replace(day=1)), [0, 0, 0, []])
        row[0] += 1
        row[1] += _is_open(client, start)
        if reply is not None:
            row[2] += _open_seconds(client, start, start + dt.timedelta(seconds=reply)) <= 60
        if close is not None:
            row[3].append(_open_seconds(client, start, start + dt.timedelta(seconds=close)))
    want = {k: (n, opened, ok / n, sum(c) / len(c) if c else None) for k, (n, opened, ok, c) in want.items()}
    got = {(r[0], r[1]): tuple(r[2:]) for r in jobs.opening_hours_kpis_monthly(spark, folder).collect()}
    assert got == want


def test_no_chats_give_no_rows(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path), accounts=[{"client_id": 1}])
    assert jobs.opening_hours_kpis_monthly(spark, folder).collect() == []
