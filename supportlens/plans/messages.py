"""What customers and agents write: waits for answers, and chats as readable text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.text import normalise_label
from supportlens.functions.time import epoch_second, month_start, whole_seconds_between
from supportlens.operators.accounts import exclude_test_accounts
from supportlens.operators.dedupe import distinct_parts
from supportlens.operators.percentiles import nearest_rank_percentiles
from supportlens.operators.running import neighbours, running_sum
from supportlens.plans.agents import MESSAGE_SLICE_SECONDS
from supportlens.plans.kpis import real_chat_facts
from supportlens.sources.tables import Sources

#: Messages on one page of a transcript.
PAGE_MESSAGES = 500

# A letter, a mark or a digit, in any script.
_WORD = r"[\p{L}\p{M}\p{N}]"
_ORDER = ("created_at_utc", "conversation_part_id")


def _real_chats(sources: Sources) -> DataFrame:
    return exclude_test_accounts(sources.chats.select("conversation_id", "client_id"), sources.accounts)


def agent_response_times_monthly(sources: Sources, slice_seconds: int = MESSAGE_SLICE_SECONDS) -> DataFrame:
    """Per month and answering agent: how often a customer waited for an answer, and the
    median and 90th percentile of the seconds.

    A wait begins with a customer's message that no other of theirs precedes since the last
    answer, and ends with the next answer.  Beginnings and ends alternate, so neighbouring
    messages are compared twice: first to find these, then to pair them.  Both times
    messages are ordered within a minute of a chat only.
    """
    parts = sources.read("chat_parts", ["author_type", "author_id"])
    author = normalise_label("author_type")
    comments = parts.filter((normalise_label("part_type") == "comment") & author.isin("user", "admin"))
    messages = distinct_parts(comments.select("conversation_id", *_ORDER, (author == "admin").alias("by_agent"), "author_id"))
    part = F.floor(epoch_second("created_at_utc") / slice_seconds)
    columns = ("by_agent", "author_id")

    turns = neighbours(messages, "conversation_id", part, _ORDER, columns).filter("before.by_agent <> after.by_agent")
    first = messages.groupBy("conversation_id").agg(F.min(F.struct(*_ORDER, *columns)).alias("after")).filter("not after.by_agent")
    turns = turns.select("conversation_id", "after.*").union(first.select("conversation_id", "after.*"))
    waits = neighbours(turns, "conversation_id", part, _ORDER, columns).filter("after.by_agent")
    waits = waits.join(_real_chats(sources), "conversation_id", "left_semi").select(
        month_start("before.created_at_utc").alias("month_start"),
        F.col("after.author_id").alias("agent_id"),
        whole_seconds_between("before.created_at_utc", "after.created_at_utc").alias("seconds"),
    )
    return nearest_rank_percentiles(
        waits, ["month_start", "agent_id"], "seconds", {"p50_seconds": 0.5, "p90_seconds": 0.9}, count_name="wait_count"
    )


def chat_transcripts(sources: Sources, page_messages: int = PAGE_MESSAGES, slice_seconds: int = MESSAGE_SLICE_SECONDS) -> DataFrame:
    """Every real chat as pages of text, one line or more for each message with a body.

    Messages are numbered within a minute of a chat, counted on from the minutes before, so
    no chat is ever held or sorted whole; a page is put together from its own messages.
    """
    parts = sources.read("chat_parts", ["author_type", "body"])
    written = parts.filter("body is not null").select("conversation_id", *_ORDER, "author_type", "body")
    written = distinct_parts(written.join(_real_chats(sources), "conversation_id", "left_semi")).withColumn("_one", F.lit(1))
    part = F.floor(epoch_second("created_at_utc") / slice_seconds)
    numbered = running_sum(written, ["conversation_id"], part, _ORDER, "_one", "number")

    # As text a timestamp keeps its wall-clock time whatever the session's time zone.
    time = F.substring(F.col("created_at_utc").cast("string"), 1, 19)
    line = F.concat(time, F.lit(" "), F.coalesce("author_type", F.lit("unknown")), F.lit(": "), "body")
    page = (F.floor((F.col("number") - 1) / page_messages) + 1).cast("bigint").alias("page_number")
    pages = numbered.groupBy("conversation_id", page).agg(
        F.count(F.lit(1)).alias("message_count"),
        F.min("created_at_utc").alias("first_message_at_utc"),
        F.array_sort(F.collect_list(F.struct("number", line.alias("line")))).alias("_lines"),
    )
    transcript = F.array_join(F.transform("_lines", lambda m: m["line"]), "\n").alias("transcript")
    return pages.select("conversation_id", "page_number", "message_count", "first_message_at_utc", transcript)


def recurring_questions(sources: Sources) -> DataFrame:
    """Opening questions that several contacts ask in the same words, with what they cost.

    A chat opens with its customer's earliest comment that has a word.  Case, punctuation and
    white space don't matter.  Chats without a contact count as chats, not as contacts.
    """
    parts = sources.read("chat_parts", ["author_type", "body"])
    asked = parts.filter((normalise_label("part_type") == "comment") & (normalise_label("author_type") == "user") & F.col("body").rlike(_WORD))
    opening = asked.groupBy("conversation_id").agg(F.min(F.struct(*_ORDER, "body"))["body"].alias("body"))
    words = F.regexp_extract_all("body", F.lit(f"({_WORD}+)"), F.lit(1))
    facts = real_chat_facts(sources, with_parts=False, extra_columns=["author_contact_id"])
    chats = facts.join(opening, "conversation_id").withColumn("question", F.lower(F.array_join(words, " ")))
    questions = chats.groupBy("question").agg(
        F.count(F.lit(1)).alias("chat_count"),
        F.count_distinct("author_contact_id").alias("contact_count"),
        F.count_distinct("client_id").alias("client_count"),
        F.avg("seconds_to_last_close").alias("avg_handling_time_seconds"),
    )
    return questions.filter("contact_count >= 2")
