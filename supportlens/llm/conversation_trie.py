"""The trie of conversations that begin alike, with totals of every subtree.

Built the way a van Emde Boas layout is: sequences of turns are cut at half depth,
and what lies above and below the cuts is treated alike and at the same time.

1. Blocks: two neighbouring blocks of turns get one name, then two of those, and so on.
2. Cuts: a prefix up to a cut is named from the prefix before it and the block between
   them, first in the middle, then in the middle of both halves.  After log2(depth)
   rounds every prefix has a name that conversations share as far as they agree.
3. Totals: lower trees' totals are grafted onto the nodes above their cut, first
   across cuts between single turns, last across the one in the middle.

Every round is a join by conversation and place with one partner for each row, so
neither a long conversation nor a turn that many of them share meets in one task.
Between rounds tables are written to the shared folder.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from hashlib import sha256
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.llm.shared import stored
from supportlens.operators.running import running_sum

#: Words of a text: runs of anything but space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]++"
#: Turns of a conversation are put in order within so many turn numbers.
_TURN_SLICE = 1024
#: Ids that are joined into one text before digests are taken.
_ID_RANGE = 1 << 16


class Trie(NamedTuple):
    #: (conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens); a node is
    #: known by its smallest conversation and its depth.
    nodes: DataFrame
    #: (conv_id, depth, member): the node at which each conversation ends.
    ends: DataFrame


def _name(*columns: Column | str) -> list[Column]:
    """128 bits that stand for the columns' values."""
    return [F.xxhash64(F.lit(k), *columns).alias(f"name{k}") for k in (1, 2)]


def _union(tables: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.union, tables)


def _placed(turns: DataFrame, id: str, turn: str, role: str, text: str) -> DataFrame:
    """(conv, depth, words, name1, name2) for each turn, depths from 1."""
    said = [F.coalesce(F.col(c), F.lit("")) for c in (role, text)]
    words = F.regexp_count(said[1], F.lit(WORD)).cast("bigint")
    rows = turns.select(F.col(id).cast("bigint").alias("conv"), F.col(turn).alias("turn"), words.alias("words"), *_name(*said), F.lit(1).alias("one"))
    part = F.floor(F.col("turn") / _TURN_SLICE)
    placed = running_sum(rows.filter("conv is not null"), ["conv"], part, ["turn", "name1", "name2"], "one", "depth")
    return stored(placed.select("conv", "depth", "words", "name1", "name2"), "turns")


def _prefixes(turns: DataFrame, rounds: int) -> DataFrame:
    """(conv, depth, name1, name2): a name of each conversation's first ``depth`` turns."""
    blocks = [turns.select("conv", (F.col("depth") - 1).alias("at"), "name1", "name2")]
    for _ in range(1, rounds):
        halves = [F.max(F.when(F.col("at") % 2 == side, F.col(c))).alias(f"{c}_{side}") for side in (0, 1) for c in ("name1", "name2")]
        pairs = blocks[-1].groupBy("conv", F.floor(F.col("at") / 2).alias("at")).agg(*halves).filter("name1_1 is not null")
        blocks.append(stored(pairs.select("conv", "at", *_name("name1_0", "name2_0", "name1_1", "name2_1")), "blocks"))
    nothing = F.lit(0).cast("bigint")
    known = [turns.filter("depth = 1").select("conv", nothing.alias("depth"), nothing.alias("name1"), nothing.alias("name2"))]
    for k in reversed(range(rounds)):
        before = _union(known).select("conv", "depth", F.col("name1").alias("before1"), F.col("name2").alias("before2"))
        block = blocks[k].filter("at % 2 = 0").withColumn("depth", F.col("at") * (1 << k))
        cut = block.join(before, ["conv", "depth"])
        known.append(stored(cut.select("conv", (F.col("depth") + (1 << k)).alias("depth"), *_name("before1", "before2", "name1", "name2")), "cuts"))
    return _union(known[1:])


def _subtree_totals(nodes: DataFrame, paths: DataFrame, rounds: int) -> DataFrame:
    """(conv, depth, n_leaves, saved_tokens), each node's own values and those of all nodes below it."""
    sums = [F.sum(c).alias(c) for c in ("n_leaves", "saved_tokens")]
    own = (F.col("n_convs") - 1) * F.col("words")
    totals = [nodes.select("conv", "depth", (F.col("n_children") == 0).cast("bigint").alias("n_leaves"), own.alias("saved_tokens"))]
    above = F.col("depth") - 1
    for k in range(rounds):
        span = 1 << k
        # Trees that begin right below a cut between two blocks of this length.
        tops = _union(totals).filter((above % (2 * span) == span)).groupBy("conv", "depth").agg(*sums)
        tops = tops.select("conv", (F.floor(above / span) - 1).alias("block"), "n_leaves", "saved_tokens")
        upper = paths.select("conv", F.floor(above / span).alias("block"), "depth", "top").filter("block % 2 = 0")
        grafted = tops.join(upper, ["conv", "block"]).groupBy(F.col("top").alias("conv"), "depth").agg(*sums)
        totals.append(stored(grafted, "grafted"))
    return _union(totals).groupBy("conv", "depth").agg(*sums)


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, id: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> Trie:
    """The trie of all conversations' turns in order of their turn numbers.

    Turns are equal if role and text are; null counts as empty.  A null turn number comes
    first, and turns of one number are put in an order that depends on them alone.  Rows
    without a conversation id are left out.  ``conversations`` may name further ids that have
    no turns; they end at the root.  ``saved_tokens`` are the words that need not be
    processed again when each node's text is read once for all conversations through it.
    Without conversations the trie is empty.
    """
    placed = _placed(turns, id, turn, role, text)
    ids = placed.select("conv").distinct()
    if conversations is not None:
        ids = ids.union(conversations.select(F.col(id).cast("bigint")).filter(F.col(id).isNotNull())).distinct()
    ids = stored(ids, "conversations")
    root, count = ids.agg(F.min("conv"), F.count("*")).first()
    rounds = int(placed.agg(F.max("depth")).first()[0] or 0).bit_length()
    none = placed.limit(0)
    prefixes = _prefixes(placed, rounds) if rounds else none

    # A node's smallest conversation stands for it.
    shared = prefixes.groupBy("depth", "name1", "name2").agg(F.min("conv").alias("top"), F.count("*").alias("n_convs"))
    paths = stored(prefixes.join(shared, ["depth", "name1", "name2"]).select("conv", "depth", "top", "n_convs"), "paths")

    parents = paths.select("conv", (F.col("depth") + 1).alias("depth"), F.col("top").alias("parent"))
    nodes = paths.filter("conv = top").select("conv", "depth", "n_convs").join(placed.select("conv", "depth", "words"), ["conv", "depth"])
    nodes = nodes.join(parents, ["conv", "depth"], "left").withColumn("parent", F.coalesce("parent", F.lit(root).cast("bigint")))
    nodes = stored(nodes, "nodes")
    children = nodes.groupBy(F.col("parent").alias("conv"), (F.col("depth") - 1).alias("depth")).agg(F.count("*").alias("n_children"))
    n_children = F.coalesce("n_children", F.lit(0).cast("bigint")).alias("n_children")
    nodes = stored(nodes.join(children, ["conv", "depth"], "left").select("conv", "depth", "parent", "n_convs", "words", n_children), "nodes")
    totals = stored(_subtree_totals(nodes, paths, rounds), "totals")
    nodes = nodes.join(totals, ["conv", "depth"]).select(
        F.col("conv").alias("conv_id"), "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens"
    )

    first = totals.filter("depth = 1").agg(F.count("*").alias("n"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    top = first.filter(F.lit(count > 0)).select(
        F.lit(root).cast("bigint"), F.lit(0).cast("bigint"), F.lit(None).cast("bigint"), F.lit(count).cast("bigint"), "n",
        F.coalesce("n_leaves", F.lit(1)), F.coalesce("saved_tokens", F.lit(0)),
    )

    last = placed.groupBy("conv").agg(F.max("depth").alias("depth"))
    ends = paths.join(last, ["conv", "depth"]).select(F.col("top").alias("conv_id"), "depth", F.col("conv").alias("member"))
    silent = ids.join(last, "conv", "left_anti").select(F.lit(root).cast("bigint"), F.lit(0).cast("bigint"), "conv")
    return Trie(nodes.union(top), ends.union(silent))


def member_digests(ends: DataFrame) -> DataFrame:
    """(conv_id, depth, sha256): the SHA-256 in hex of each node's members, ascending and joined by commas.

    Members are joined into texts by ranges of ids first.  A node's texts are then hashed
    one after the other, so the longest list is never held whole.
    """
    ranges = ends.groupBy("conv_id", "depth", F.floor(F.col("member") / _ID_RANGE).alias("range")).agg(
        F.array_join(F.array_sort(F.collect_set("member")).cast("array<string>"), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, hashed = None, None
        for batch in batches:
            done = []
            for conv, depth, ids in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "depth", "ids")), strict=True):
                if (conv, depth) == node:
                    hashed.update(b"," + ids.encode())
                else:
                    if node:
                        done.append((*node, hashed.hexdigest()))
                    node, hashed = (conv, depth), sha256(ids.encode())
            yield _digests(done)
        if node:
            yield _digests([(*node, hashed.hexdigest())])

    ordered = ranges.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", "range")
    return ordered.mapInArrow(digest, "conv_id bigint, depth bigint, sha256 string")


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    types = {"conv_id": pa.int64(), "depth": pa.int64(), "sha256": pa.string()}
    return pa.record_batch([pa.array([r[k] for r in rows], t) for k, t in enumerate(types.values())], names=list(types))
