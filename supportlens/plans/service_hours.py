"""KPIs that count time only while a client's support is open."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.kpi import REPLY_THRESHOLD_SECONDS, chat_count, ratio
from supportlens.functions.time import epoch_second, month_start
from supportlens.operators.opening_hours import open_seconds, weekly_patterns
from supportlens.plans.kpis import real_chat_facts
from supportlens.sources.tables import Sources

_MOMENTS = ("created_at_utc", "first_agent_replied_at_utc", "last_closed_at_utc")


def opening_hours_kpis_monthly(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Per client and creation month: real chats, those created while support was open,
    the share first answered within ``threshold`` open seconds and the mean open
    seconds to the last close.

    Clients without opening hours are left out.  A client whose hours all name
    unknown zones is never open.  A first pass finds the days the timestamps span,
    since the clocks' changes in that span decide how many weekly patterns a client has.
    """
    facts = real_chat_facts(sources)
    hours = sources.opening_hours
    moments = F.array(*_MOMENTS)
    first, last = facts.agg(
        F.min(F.to_date(F.array_min(moments))), F.max(F.to_date(F.array_max(moments)))
    ).first()
    facts = facts.join(hours.select("client_id"), "client_id", "left_semi")
    # Without chats any span does.
    today = datetime.date.today()
    patterns = weekly_patterns(hours, first or today, last or today)
    created, replied, closed = (epoch_second(c) for c in _MOMENTS)
    known = F.coalesce("patterns", F.array().cast(patterns.schema["patterns"].dataType))
    open_facts = (
        facts.join(patterns, "client_id", "left")
        .withColumn("patterns", known)
        .select(
            "client_id",
            month_start("created_at_utc").alias("month_start"),
            open_seconds(created, created + 1).alias("created_open"),
            open_seconds(created, replied).alias("to_reply"),
            open_seconds(created, closed).alias("to_close"),
        )
    )
    monthly = open_facts.groupBy("client_id", "month_start").agg(
        chat_count(),
        F.count_if(F.col("created_open") > 0).alias("created_open_count"),
        F.count_if(F.col("to_reply") <= threshold).alias("_in_time"),
        F.avg("to_close").alias("avg_open_handling_seconds"),
    )
    return monthly.select(
        "client_id",
        "month_start",
        "chat_count",
        "created_open_count",
        ratio("_in_time", "chat_count").alias("open_reachability"),
        "avg_open_handling_seconds",
    )
