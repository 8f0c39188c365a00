"""Replacing ids by pseudonyms that only the holder of a secret can trace back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Columns that name a contact or an agent, and columns of names and free text.
PERSON_IDS = ("author_contact_id", "agent_assignee_id", "author_id")
FREE_TEXTS = ("rating_remark", "body", "account_name")

_ROUNDS = 6
_HALF = 0xFFFFFFFF


def pseudonym(id: Column | str, secret: str) -> Column:
    """A 64-bit id's pseudonym, another 64-bit number; NULL stays NULL.

    The id's two halves take turns in being combined with a keyed digest of the other one.
    Each turn can be undone, so different ids always get different pseudonyms, and no table
    of pairs is kept: one secret gives the same pseudonyms in every table and run.
    """
    id = F.col(id) if isinstance(id, str) else id

    def turn(halves: Column, k: Column) -> Column:
        digest = F.sha2(F.concat_ws(":", F.lit(secret), k.cast("string"), halves["low"].cast("string")), 256)
        mixed = halves["high"].bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"))
        return F.struct(halves["low"].alias("high"), mixed.alias("low"))

    def joined(halves: Column) -> Column:
        return F.shiftleft(halves["high"], 32).bitwiseOR(halves["low"])

    halves = F.struct(F.shiftrightunsigned(id, 32).alias("high"), id.bitwiseAND(F.lit(_HALF)).alias("low"))
    return F.when(id.isNotNull(), F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), halves, turn, joined))


def without_personal_data(table: DataFrame, secret: str) -> DataFrame:
    """A source table with pseudonyms for persons and without names and free text."""
    ids = {c: pseudonym(c, secret) for c in PERSON_IDS if c in table.columns}
    texts = {c: F.lit(None).cast(table.schema[c].dataType) for c in FREE_TEXTS if c in table.columns}
    return table.withColumns(ids | texts) if ids | texts else table
