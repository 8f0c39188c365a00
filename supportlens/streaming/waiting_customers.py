"""A live list of the chats in which a customer waits for an agent's answer.

Spark keeps a row of state per conversation: its chat, when it was last answered, and when each
customer's message was written, so a message that is delivered again, or long after its answer,
changes nothing.  Each batch appends the conversations it touched to ``changes/``; the newest
row of each is its current state.  A batch that is repeated after a stop appends equal rows,
which do no harm.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from supportlens.functions.text import normalise_label
from supportlens.operators.accounts import exclude_test_accounts
from supportlens.schemas import ACCOUNTS, CHAT_PARTS, CHATS
from supportlens.sources.tables import read_source
from supportlens.streaming.kpi_streams import source_schema, start_with_state_on_disk

_CHAT_COLUMNS = ("conversation_id", "client_id", "agent_assignee_id", "last_closed_at_utc")
_MESSAGE_COLUMNS = ("conversation_id", "conversation_part_id", "created_at_utc", "part_type", "author_type")

_CHANGE = "conversation_id bigint, client_id bigint, agent_assignee_id bigint, waiting_since_utc timestamp_ntz, unanswered_count bigint"


def changed_chats(spark: SparkSession, chats_path: str, parts_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the conversations that new chats or messages touch, as they stand after each batch."""

    def files(path: str, source: str, columns: tuple[str, ...]) -> DataFrame:
        reader = spark.readStream.schema(source_schema(source, columns))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        return reader.parquet(path)

    chats = files(chats_path, CHATS, _CHAT_COLUMNS).select("conversation_id", F.struct(*_CHAT_COLUMNS[1:]).alias("chat"))
    author = normalise_label("author_type")
    comments = files(parts_path, CHAT_PARTS, _MESSAGE_COLUMNS).filter((normalise_label("part_type") == "comment") & author.isin("user", "admin"))
    moment = F.struct(F.col("created_at_utc").alias("at"), F.col("conversation_part_id").alias("part"))
    messages = comments.select("conversation_id", F.when(author == "admin", moment).alias("answer"), F.when(author == "user", moment).alias("message"))
    rows = chats.unionByName(messages, allowMissingColumns=True)
    # Copies of a chat are identical, so the largest is any of them.
    state = rows.groupBy("conversation_id").agg(
        F.max("chat").alias("chat"), F.max("answer").alias("answered"), F.collect_set("message").alias("messages")
    )
    closed = F.col("chat.last_closed_at_utc")

    def is_open(message: Column) -> Column:
        return (F.col("answered").isNull() | (message > F.col("answered"))) & (closed.isNull() | (message["at"] > closed))

    waiting = state.withColumn("messages", F.filter("messages", is_open))
    since, count = F.array_min("messages")["at"], F.size("messages").cast("bigint")
    return waiting.select("conversation_id", "chat.client_id", "chat.agent_assignee_id", since.alias("waiting_since_utc"), count.alias("unanswered_count"))


def waiting_customers(
    spark: SparkSession, chats_path: str, parts_path: str, accounts_path: str, state_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Process every file that arrived since the last run, then return the chats of real clients
    with an unanswered message, since when, and how many such messages there are."""
    changes = f"{state_dir.rstrip('/')}/changes"

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(changes)

    changed = changed_chats(spark, chats_path, parts_path, max_files_per_trigger)
    writer = changed.writeStream.outputMode("update").foreachBatch(append).trigger(availableNow=True)
    query = start_with_state_on_disk(spark, writer.option("checkpointLocation", f"{state_dir.rstrip('/')}/checkpoint"))
    query.awaitTermination()

    rows = spark.read.schema(f"{_CHANGE}, batch_id bigint").parquet(changes)
    columns = ("client_id", "agent_assignee_id", "waiting_since_utc", "unanswered_count")
    latest = rows.groupBy("conversation_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("chat"))
    waiting = latest.select("conversation_id", "chat.*").filter("unanswered_count > 0")
    accounts = read_source(spark, accounts_path, ACCOUNTS)
    return exclude_test_accounts(waiting, accounts).select("conversation_id", *columns)
