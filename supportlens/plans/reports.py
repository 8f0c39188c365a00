"""Operational reports around the KPI mart.

Each report starts from chat-level facts of real chats (one row per chat,
messages already reduced to the first reply) and aggregates them.  Where a
report needs an ordering -- running totals, week-over-week changes, trailing
windows -- the ordering runs on the already aggregated, time-bounded table
(one row per day, week or month), never on chats or messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.functions.kpi import (
    REPLY_THRESHOLD_SECONDS,
    answered_count,
    answered_in_time,
    avg_handling_seconds,
    avg_rating,
    chat_count,
    is_outside_hours,
    outside_count,
    ratio,
)
from supportlens.functions.text import normalise_label, normalised_tag_set
from supportlens.functions.time import epoch_second, hour_of_day, iso_day_of_week
from supportlens.operators.accounts import test_client_ids
from supportlens.operators.calendar import fill_calendar
from supportlens.operators.chat_facts import chat_facts
from supportlens.operators.dedupe import distinct_chats, distinct_parts
from supportlens.operators.percentiles import nearest_rank_percentiles
from supportlens.plans.kpis import real_chat_facts
from supportlens.plans.quality import longest_idle_gap_per_chat
from supportlens.sources.tables import Sources

# Reply-time buckets of the first-reply histogram: (label, lowest, highest), bounds inclusive.
REPLY_TIME_BUCKETS = (
    ("le_0", None, 0),
    ("1_30", 1, 30),
    ("31_60", 31, 60),
    ("61_120", 61, 120),
    ("121_300", 121, 300),
    ("301_900", 301, 900),
    ("901_3600", 901, 3600),
    ("gt_3600", 3601, None),
)
NO_REPLY_BUCKET = "no_reply"

# Buckets of a chat's number of messages: (label, most messages); chats without any have their own.
MESSAGE_COUNT_BUCKETS = (("1", 1), ("2-5", 5), ("6-20", 20), ("over 20", None))

SECONDS_PER_WEEK = 7 * 24 * 3600


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def hourly_volume_heatmap(sources: Sources) -> DataFrame:
    """Real chats per ISO weekday x hour of creation; all 168 cells present."""
    facts = real_chat_facts(sources, with_parts=False)
    cells = facts.groupBy(
        iso_day_of_week("created_at_utc").alias("day_of_week"),
        hour_of_day("created_at_utc").alias("hour_of_day"),
    ).agg(chat_count(), outside_count("outside_flag_count"))
    grid = (
        _spark(facts)
        .range(1)
        .select(F.explode(F.sequence(F.lit(1), F.lit(7))).alias("day_of_week"))
        .select("day_of_week", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour_of_day"))
    )
    return fill_calendar(grid, cells, ["day_of_week", "hour_of_day"], ["chat_count", "outside_flag_count"])


def _reply_bucket(seconds: str = "seconds_to_first_reply"):
    s = F.col(seconds)
    expr = F.when(s.isNull(), F.lit(NO_REPLY_BUCKET))
    for label, low, high in REPLY_TIME_BUCKETS:
        cond = F.lit(True)
        if low is not None:
            cond = cond & (s >= low)
        if high is not None:
            cond = cond & (s <= high)
        expr = expr.when(cond, F.lit(label))
    return expr


def first_reply_time_histogram(sources: Sources) -> DataFrame:
    """Real chats per first-reply-time bucket, unanswered chats included, with shares."""
    facts = real_chat_facts(sources)
    counts = facts.groupBy(_reply_bucket().alias("bucket")).agg(chat_count())
    labels = [label for label, _, _ in REPLY_TIME_BUCKETS] + [NO_REPLY_BUCKET]
    spine = _spark(facts).createDataFrame([(b,) for b in labels], "bucket string")
    filled = fill_calendar(spine, counts, ["bucket"], ["chat_count"])
    # Nine rows: the share is taken over the whole (tiny) histogram.
    total = F.sum("chat_count").over(Window.partitionBy())
    return filled.withColumn("share", F.try_divide(F.col("chat_count").cast("double"), total.cast("double")))


def handling_time_by_message_count_bucket(sources: Sources) -> DataFrame:
    """First-response share and mean handling time of real chats per bucket of message counts."""
    messages = distinct_parts(sources.chat_parts.select("conversation_part_id", "conversation_id"))
    counts = messages.groupBy("conversation_id").agg(F.count(F.lit(1)).alias("_n"))
    facts = real_chat_facts(sources).join(counts, "conversation_id", "left")
    bucket = F.when(F.col("_n").isNull(), "none")
    for label, most in MESSAGE_COUNT_BUCKETS:
        bucket = bucket.when(F.lit(True) if most is None else F.col("_n") <= most, label)
    rows = facts.groupBy(bucket.alias("bucket")).agg(chat_count(), answered_count("_answered"), avg_handling_seconds())
    spine = _spark(facts).createDataFrame([(b,) for b in ["none", *(label for label, _ in MESSAGE_COUNT_BUCKETS)]], "bucket string")
    filled = fill_calendar(spine, rows, ["bucket"], ["chat_count"])
    return filled.select("bucket", "chat_count", ratio("_answered", "chat_count").alias("chat_reachability"), "chat_avg_handling_time_seconds")


def _answered_reply_seconds(sources: Sources) -> DataFrame:
    facts = real_chat_facts(sources)
    return facts.filter(F.col("seconds_to_first_reply").isNotNull()).select(
        F.col("created_day").alias("date_day"), "seconds_to_first_reply"
    )


def exact_reply_time_percentiles_daily(sources: Sources) -> DataFrame:
    """Per creation day: exact nearest-rank median and 90th percentile of reply seconds."""
    return nearest_rank_percentiles(
        _answered_reply_seconds(sources),
        ["date_day"],
        "seconds_to_first_reply",
        {"p50_seconds": 0.5, "p90_seconds": 0.9},
        count_name="answered_count",
    ).select("date_day", "answered_count", "p50_seconds", "p90_seconds")


def reply_time_by_hour_of_day(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Per UTC creation hour and office-hours group: first-response share and median reply.

    For shift planning: which hours of the day miss the one-minute target.
    The counts are plain partial aggregates; the exact median orders only each
    group's histogram of distinct reply seconds, so a busy hour costs its
    number of distinct values, not its number of chats.  At most 48 groups
    (plus a NULL hour for chats without a creation time) meet in the final
    null-safe join.
    """
    facts = real_chat_facts(sources).withColumns(
        {
            "hour_of_day": hour_of_day("created_at_utc"),
            "outside_office_hours": is_outside_hours(),
        }
    )
    keys = ["hour_of_day", "outside_office_hours"]
    counts = facts.groupBy(*keys).agg(chat_count(), answered_count("answered_in_time_count", threshold))
    medians = nearest_rank_percentiles(
        facts, keys, "seconds_to_first_reply", {"p50_seconds": 0.5}, count_name="answered_count"
    ).withColumnsRenamed({k: f"_{k}" for k in keys})
    joined = counts.join(
        medians,
        [F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys],
        "left",
    )
    return joined.select(
        *keys,
        "chat_count",
        "answered_in_time_count",
        ratio("answered_in_time_count", "chat_count").alias("chat_reachability"),
        F.coalesce(F.col("answered_count"), F.lit(0)).alias("answered_count"),
        "p50_seconds",
    )


def rating_by_first_reply_bucket(sources: Sources) -> DataFrame:
    """Per first-reply-time bucket and inbound channel: real chats, rated chats, mean rating.

    Shows whether faster first replies go with better ratings; unanswered
    chats form their own bucket.  One grouped pass over chat-level facts.
    """
    chats = sources.read("chats", ["source_channel"])
    facts = chat_facts(chats, sources.chat_parts, sources.accounts, ["source_channel"])
    return facts.groupBy(_reply_bucket().alias("reply_bucket"), "source_channel").agg(
        chat_count(), F.count("rating").alias("rated_chat_count"), avg_rating()
    )


# Relative rank accuracy of the approximate percentiles: 1 / 10,000 of a group.
PERCENTILE_ACCURACY = 10_000


def approx_reply_time_percentiles_daily(sources: Sources) -> DataFrame:
    """Per creation day: approximate median and 90th percentile of reply seconds.

    ``percentile_approx`` keeps a bounded sketch per group, merged across
    tasks, so memory does not grow with the number of chats in a day.
    """
    answered = _answered_reply_seconds(sources)
    daily = answered.groupBy("date_day").agg(
        F.count(F.lit(1)).alias("answered_count"),
        F.percentile_approx("seconds_to_first_reply", [0.5, 0.9], PERCENTILE_ACCURACY).alias("_p"),
    )
    return daily.select(
        "date_day",
        "answered_count",
        F.col("_p")[0].cast("bigint").alias("p50_seconds"),
        F.col("_p")[1].cast("bigint").alias("p90_seconds"),
    )


def approx_agent_handling_percentiles(sources: Sources) -> DataFrame:
    """Per agent: approximate median and 95th percentile of handling seconds over closed real chats."""
    facts = real_chat_facts(sources, with_parts=False).filter(
        F.col("agent_assignee_id").isNotNull() & F.col("seconds_to_last_close").isNotNull()
    )
    per_agent = facts.groupBy("agent_assignee_id").agg(
        F.count(F.lit(1)).alias("closed_chat_count"),
        F.percentile_approx("seconds_to_last_close", [0.5, 0.95], PERCENTILE_ACCURACY).alias("_p"),
    )
    return per_agent.select(
        "agent_assignee_id",
        "closed_chat_count",
        F.col("_p")[0].cast("bigint").alias("p50_seconds"),
        F.col("_p")[1].cast("bigint").alias("p95_seconds"),
    )


# Relative standard deviation of the distinct-contact sketch (HyperLogLog++).
DISTINCT_CONTACTS_RSD = 0.01


def approx_distinct_contacts_daily(sources: Sources) -> DataFrame:
    """Per creation day: exact real-chat count and approximate distinct contacts."""
    facts = real_chat_facts(sources, with_parts=False, extra_columns=["author_contact_id"])
    return facts.groupBy(F.col("created_day").alias("date_day")).agg(
        chat_count(),
        F.approx_count_distinct("author_contact_id", DISTINCT_CONTACTS_RSD).cast("bigint").alias(
            "approx_contact_count"
        ),
    )


def rolling_reachability(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Trailing 7- and 28-day first-response share for every calendar day.

    Each day's counts are sent to the 28 days whose trailing window contains
    it (an ``explode`` of the small daily table), then summed per receiving
    day: no range join and no ordering of chats.
    """
    facts = real_chat_facts(sources)
    daily = facts.groupBy("created_day").agg(
        chat_count(), answered_count("answered", threshold)
    )
    spread = daily.select(
        "chat_count", "answered", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("_lag"), "created_day"
    ).withColumn("date_day", F.date_add("created_day", F.col("_lag")))
    in_week = F.col("_lag") <= 6
    windows = spread.groupBy("date_day").agg(
        F.sum(F.when(in_week, F.col("chat_count")).otherwise(0)).cast("bigint").alias("chats_7d"),
        F.sum(F.when(in_week, F.col("answered")).otherwise(0)).cast("bigint").alias("answered_7d"),
        F.sum("chat_count").cast("bigint").alias("chats_28d"),
        F.sum("answered").cast("bigint").alias("answered_28d"),
    )
    filled = fill_calendar(
        sources.calendar_days.select("date_day"),
        windows,
        ["date_day"],
        ["chats_7d", "answered_7d", "chats_28d", "answered_28d"],
    )
    return filled.select(
        "date_day",
        "chats_7d",
        "answered_7d",
        ratio("answered_7d", "chats_7d").alias("reachability_7d"),
        "chats_28d",
        "answered_28d",
        ratio("answered_28d", "chats_28d").alias("reachability_28d"),
    )


def week_over_week_volume_change(sources: Sources) -> DataFrame:
    """Real chats per calendar ISO week with the change against the week before."""
    calendar = sources.read("calendar_days", ["iso_week"]).select("date_day", "iso_week")
    facts = real_chat_facts(sources, with_parts=False).join(
        calendar.withColumnRenamed("date_day", "created_day"), "created_day", "inner"
    )
    weekly = facts.groupBy("iso_week").agg(chat_count())
    weeks = fill_calendar(calendar.select("iso_week").distinct(), weekly, ["iso_week"], ["chat_count"])
    # One row per calendar week: the ordering runs over a table bounded by the calendar.
    previous = F.lag("chat_count").over(Window.partitionBy().orderBy("iso_week"))
    with_prev = weeks.withColumn("previous_chat_count", previous)
    change = F.col("chat_count") - F.col("previous_chat_count")
    return with_prev.select(
        "iso_week",
        "chat_count",
        "previous_chat_count",
        change.alias("change"),
        F.try_divide(change.cast("double"), F.col("previous_chat_count").cast("double")).alias("pct_change"),
    )


TOP_AGENTS = 5


def top_agents_monthly(sources: Sources, top: int = TOP_AGENTS) -> DataFrame:
    """Per creation month, the agents assigned the most real chats (ties: smaller id)."""
    facts = real_chat_facts(sources, with_parts=False).filter(F.col("agent_assignee_id").isNotNull())
    per_agent = facts.groupBy(
        F.trunc("created_day", "month").alias("month_start"), "agent_assignee_id"
    ).agg(chat_count())
    order = Window.partitionBy("month_start").orderBy(F.desc("chat_count"), F.asc("agent_assignee_id"))
    ranked = per_agent.withColumn("rank", F.row_number().over(order).cast("int"))
    return ranked.filter(F.col("rank") <= top).select("month_start", "rank", "agent_assignee_id", "chat_count")


def repeat_contact_rate_daily(sources: Sources) -> DataFrame:
    """Per creation day, the share of real chats whose contact opened another real
    chat in the 7 x 24 hours before.

    Chats are put in 7-day buckets per contact.  An earlier chat within 7 days
    lies either earlier in the same bucket (so the bucket's first chat is
    earlier) or in the previous bucket (so that bucket's last chat is within
    7 days).  Both tests need only per-bucket minima and maxima, aggregated
    map-side, so a contact with a huge number of chats is never gathered in
    one task.
    """
    facts = real_chat_facts(sources, with_parts=False, extra_columns=["author_contact_id"]).filter(
        F.col("author_contact_id").isNotNull()
    )
    chats = facts.select(
        "conversation_id",
        "author_contact_id",
        "created_at_utc",
        "created_day",
        F.floor(epoch_second("created_at_utc") / F.lit(SECONDS_PER_WEEK)).alias("_bucket"),
    )
    buckets = chats.groupBy("author_contact_id", "_bucket").agg(
        F.min("created_at_utc").alias("_bucket_first"), F.max("created_at_utc").alias("_bucket_last")
    )
    same = buckets.select("author_contact_id", "_bucket", "_bucket_first")
    previous = buckets.select(
        "author_contact_id", (F.col("_bucket") + 1).alias("_bucket"), F.col("_bucket_last").alias("_prev_last")
    )
    window_start = F.col("created_at_utc") - F.expr("INTERVAL 168 HOURS")
    flagged = (
        chats.join(same, ["author_contact_id", "_bucket"], "inner")
        .join(previous, ["author_contact_id", "_bucket"], "left")
        .withColumn(
            "_repeat",
            (F.col("_bucket_first") < F.col("created_at_utc"))
            | F.coalesce(F.col("_prev_last") >= window_start, F.lit(False)),
        )
    )
    daily = flagged.groupBy(F.col("created_day").alias("date_day")).agg(
        chat_count(), F.count_if("_repeat").alias("repeat_count")
    )
    return daily.withColumn("repeat_rate", ratio("repeat_count", "chat_count"))


def new_vs_returning_contacts_daily(sources: Sources) -> DataFrame:
    """Per day: contacts with real chats, split into first-time and returning."""
    facts = real_chat_facts(sources, with_parts=False, extra_columns=["author_contact_id"]).filter(
        F.col("author_contact_id").isNotNull()
    )
    contact_days = facts.select(F.col("created_day").alias("date_day"), "author_contact_id").distinct()
    first_days = contact_days.groupBy("author_contact_id").agg(F.min("date_day").alias("_first_day"))
    marked = contact_days.join(first_days, "author_contact_id", "inner")
    daily = marked.groupBy("date_day").agg(
        F.count(F.lit(1)).alias("contact_count"),
        F.count_if(F.col("date_day") == F.col("_first_day")).alias("new_contact_count"),
    )
    return daily.withColumn(
        "returning_contact_count", F.col("contact_count") - F.col("new_contact_count")
    )


def reopened_chats_daily(sources: Sources) -> DataFrame:
    """Per creation day: closed real chats and those reopened and closed again."""
    facts = real_chat_facts(sources, with_parts=False)
    daily = facts.groupBy(F.col("created_day").alias("date_day")).agg(
        F.count("first_closed_at_utc").alias("closed_chat_count"),
        F.count_if(
            F.col("first_closed_at_utc").isNotNull() & (F.col("last_closed_at_utc") > F.col("first_closed_at_utc"))
        ).alias("reopened_chat_count"),
    )
    return daily.withColumn("reopen_rate", ratio("reopened_chat_count", "closed_chat_count"))


def first_close_backlog_daily(sources: Sources) -> DataFrame:
    """For every calendar day: real chats opened by its end and not yet first-closed.

    A chat is in the backlog from its creation day up to the day before its
    first close.  Each chat contributes +1 on its creation day and -1 on the
    day it leaves (never before it entered); a running sum over the days --
    a table bounded by the time span, not by the chats -- gives the backlog,
    including chats created before the calendar starts.
    """
    facts = real_chat_facts(sources, with_parts=False).select(
        "created_day", F.to_date("first_closed_at_utc").alias("closed_day")
    )
    leave_day = F.greatest(F.col("created_day"), F.col("closed_day"))
    # Without a creation time a chat never enters the backlog; its close still counts.
    dated = facts.filter(F.col("created_day").isNotNull())
    entered = dated.groupBy(F.col("created_day").alias("day")).agg(
        F.count(F.lit(1)).alias("new_chat_count")
    )
    left = (
        dated.filter(F.col("closed_day").isNotNull())
        .groupBy(leave_day.alias("day"))
        .agg(F.count(F.lit(1)).alias("_left"))
    )
    closed = (
        facts.filter(F.col("closed_day").isNotNull())
        .groupBy(F.col("closed_day").alias("day"))
        .agg(F.count(F.lit(1)).alias("closed_count"))
    )
    calendar_days = sources.calendar_days.select(F.col("date_day").alias("day"))
    days = (
        calendar_days.unionByName(entered.select("day"))
        .unionByName(left.select("day"))
        .unionByName(closed.select("day"))
        .distinct()
    )
    movements = fill_calendar(
        fill_calendar(fill_calendar(days, entered, ["day"], ["new_chat_count"]), left, ["day"], ["_left"]),
        closed,
        ["day"],
        ["closed_count"],
    )
    # One row per day with any movement or in the calendar: bounded by the time span.
    running = Window.partitionBy().orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    backlog = movements.withColumn(
        "backlog_count", F.sum(F.col("new_chat_count") - F.col("_left")).over(running).cast("bigint")
    )
    return backlog.join(calendar_days, "day", "left_semi").select(
        F.col("day").alias("date_day"), "backlog_count", "new_chat_count", "closed_count"
    )


def agent_backlog_daily(sources: Sources) -> DataFrame:
    """Per assigned agent and calendar day: real chats opened by the day's end and
    not yet first-closed, with the day's new and first-closed chats.

    For workload balancing.  A row appears for every calendar day on which the
    agent holds a backlog or received or first-closed a chat; unassigned chats
    form the agent NULL.  Each chat becomes at most three dated movements
    (created, left the backlog, first closed), summed per agent and day with a
    map-side partial step, so an agent holding a third of all chats still
    costs one row per day and input split.  The running sum orders one
    agent's days, never its chats; each movement row then covers the days up
    to the agent's next movement, clipped to the supplied calendar.
    """
    agent = "agent_assignee_id"
    facts = (
        real_chat_facts(sources, with_parts=False)
        .select(agent, "created_day", F.to_date("first_closed_at_utc").alias("closed_day"))
        .filter(F.col("created_day").isNotNull())  # without a creation time a chat never enters
    )
    closed = F.col("closed_day")

    def movement(day, new: int, left, first_closed: int):
        return F.struct(
            day.alias("day"),
            F.lit(new).alias("new"),
            F.lit(left).alias("left") if isinstance(left, int) else left.alias("left"),
            F.lit(first_closed).alias("closed"),
        )

    moves = F.array(
        movement(F.col("created_day"), 1, 0, 0),
        movement(F.greatest(F.col("created_day"), closed), 0, F.when(closed.isNotNull(), 1).otherwise(0), 0),
        movement(closed, 0, 0, 1),
    )
    events = (
        facts.select(agent, F.explode(moves).alias("e"))
        .select(agent, "e.*")
        .filter(F.col("day").isNotNull() & (F.col("new") + F.col("left") + F.col("closed") > 0))
    )
    per_day = events.groupBy(agent, "day").agg(
        F.sum("new").cast("bigint").alias("new_chat_count"),
        F.sum("left").cast("bigint").alias("_left"),
        F.sum("closed").cast("bigint").alias("closed_count"),
    )
    agent_days = Window.partitionBy(agent).orderBy("day")
    running = agent_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = per_day.withColumns(
        {
            "backlog_count": F.sum(F.col("new_chat_count") - F.col("_left")).over(running).cast("bigint"),
            "_next_day": F.lead("day").over(agent_days),
        }
    )
    calendar = sources.calendar_days.select("date_day")
    first_day = calendar.agg(F.min("date_day")).scalar()
    last_day = calendar.agg(F.max("date_day")).scalar()
    # The backlog holds from a movement day until the day before the next one.
    until = F.when(
        F.col("backlog_count") > 0, F.coalesce(F.date_sub(F.col("_next_day"), 1), last_day)
    ).otherwise(F.col("day"))
    start = F.greatest(F.col("day"), first_day)
    stop = F.least(until, last_day)
    spans = held.select(
        agent,
        "day",
        "backlog_count",
        "new_chat_count",
        "closed_count",
        F.explode(F.when(start <= stop, F.sequence(start, stop)).otherwise(F.array())).alias("date_day"),
    )
    moved_today = F.col("date_day") == F.col("day")
    daily = spans.select(
        "date_day",
        agent,
        "backlog_count",
        F.when(moved_today, F.col("new_chat_count")).otherwise(F.lit(0).cast("bigint")).alias("new_chat_count"),
        F.when(moved_today, F.col("closed_count")).otherwise(F.lit(0).cast("bigint")).alias("closed_count"),
    )
    return daily.join(calendar, "date_day", "left_semi")


def tag_counts_monthly(sources: Sources) -> DataFrame:
    """Per creation month and normalised tag: real chats carrying the tag."""
    chats = sources.read("chats", ["tags"])
    facts = chat_facts(chats, None, sources.accounts, ["tags"])
    tagged = facts.select(
        F.trunc("created_day", "month").alias("month_start"),
        F.explode(normalised_tag_set("tags")).alias("tag"),
    )
    return tagged.groupBy("month_start", "tag").agg(chat_count())


def tag_reply_time_monthly(sources: Sources, threshold: int = REPLY_THRESHOLD_SECONDS) -> DataFrame:
    """Per creation month and folded agent tag: real chats, first-response share and
    mean handling time, to see which topics are slow.

    A chat counts once under each of its distinct folded tags; untagged chats
    do not appear.  Tags are exploded from chat-level facts (one row per
    chat), and the grouped sums are computed partially before the shuffle, so
    a tag on a third of all chats costs one row per input split.
    """
    chats = sources.read("chats", ["tags"])
    facts = chat_facts(chats, sources.chat_parts, sources.accounts, ["tags"])
    tagged = facts.select(
        F.trunc("created_day", "month").alias("month_start"),
        F.explode(normalised_tag_set("tags")).alias("tag"),
        "seconds_to_first_reply",
        "seconds_to_last_close",
    )
    monthly = tagged.groupBy("month_start", "tag").agg(
        chat_count(), answered_count("answered_in_time_count", threshold), avg_handling_seconds()
    )
    return monthly.select(
        "month_start",
        "tag",
        "chat_count",
        "answered_in_time_count",
        ratio("answered_in_time_count", "chat_count").alias("chat_reachability"),
        "chat_avg_handling_time_seconds",
    )


def conversation_message_gaps_daily(sources: Sources) -> DataFrame:
    """Per creation day: how long real chats fall silent, to spot stalled conversations.

    For every real chat with two or more messages, its longest silence between
    consecutive messages (in whole seconds, rounded down) comes from the
    time-sliced gap search of :func:`longest_idle_gap_per_chat`; per creation
    day the exact nearest-rank median and 90th percentile of those silences
    are taken over their histogram, never a sorted list of chats.
    """
    gaps = longest_idle_gap_per_chat(sources).select(
        "conversation_id", F.floor("max_gap_seconds").cast("bigint").alias("longest_gap_seconds")
    )
    real = real_chat_facts(sources, with_parts=False).select(
        "conversation_id", F.col("created_day").alias("date_day")
    )
    return nearest_rank_percentiles(
        real.join(gaps, "conversation_id", "inner"),
        ["date_day"],
        "longest_gap_seconds",
        {"p50_gap_seconds": 0.5, "p90_gap_seconds": 0.9},
        count_name="chat_count",
    ).select("date_day", "chat_count", "p50_gap_seconds", "p90_gap_seconds")


def test_account_activity_daily(sources: Sources) -> DataFrame:
    """Per creation day and test account: the chats the corrected KPIs exclude."""
    chats = distinct_chats(sources.chats.select("conversation_id", "client_id", "created_at_utc"))
    test_chats = chats.join(test_client_ids(sources.accounts), "client_id", "left_semi")
    return test_chats.groupBy(F.to_date("created_at_utc").alias("date_day"), "client_id").agg(chat_count())


def status_label_counts(sources: Sources) -> DataFrame:
    """Chats per normalised state label against the open flag."""
    chats = distinct_chats(sources.chats.select("conversation_id", "status_label", "is_currently_open"))
    return chats.groupBy(normalise_label("status_label").alias("status")).agg(
        chat_count(),
        F.count_if(F.col("is_currently_open").eqNullSafe(True)).alias("open_flag_true_count"),
        F.count_if(F.col("is_currently_open").isNull()).alias("open_flag_null_count"),
    )
