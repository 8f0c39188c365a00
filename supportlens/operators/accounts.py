"""Client-account filters.

Real traffic is a chat of a known account whose test flag is not true; a NULL
flag marks an ordinary client.  The original model's filter (``!= true`` after
an inner join) also drops NULL flags, which is kept separately for the
as-written variant.

The account table is a dimension: the semi join below is broadcast by Spark's
own size check (``spark.sql.autoBroadcastJoinThreshold`` on the scan's
statistics) and becomes a shuffled join beyond it, where adaptive execution
splits the partition of a client that owns a large share of the chats.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def real_client_ids(accounts: DataFrame) -> DataFrame:
    """Ids of accounts whose test flag is false or NULL."""
    return accounts.filter(~F.col("is_test_account").eqNullSafe(True)).select("client_id")


def test_client_ids(accounts: DataFrame) -> DataFrame:
    """Ids of accounts flagged as test accounts."""
    return accounts.filter(F.col("is_test_account").eqNullSafe(True)).select("client_id")


def exclude_test_accounts(chats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Rows of ``chats`` whose client is a known, non-test account.

    A NULL ``client_id`` never matches; unknown ids drop out.  Row multiplicity
    of ``chats`` is kept (a semi join never multiplies).
    """
    return chats.join(real_client_ids(accounts), "client_id", "left_semi")


def join_clients(chats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Attach ``is_test_account`` by inner join on ``client_id``, as stored."""
    return chats.join(accounts.select("client_id", "is_test_account"), "client_id", "inner")


def filter_test_accounts_strict(rows: DataFrame) -> DataFrame:
    """The original filter ``is_test_account != true`` after :func:`join_clients`.

    SQL comparison with NULL is not true, so NULL flags are dropped as well.
    """
    return rows.filter(F.col("is_test_account") != F.lit(True))


def chats_with_unknown_client(chats: DataFrame, accounts: DataFrame) -> DataFrame:
    """Chats whose ``client_id`` is NULL or matches no account, with the reason."""
    unmatched = chats.join(accounts.select("client_id"), "client_id", "left_anti")
    return unmatched.withColumn(
        "reason",
        F.when(F.col("client_id").isNull(), F.lit("null_client")).otherwise(F.lit("unknown_client")),
    )
