"""Passages that several documents share, found by content-defined anchors.

Anchors are short stretches of words, chosen by the hashes of the words around
them so that every LEAST_WORDS words in a row hold one, wherever they stand.
Around anchors that other documents have too, all stretches of LEAST_WORDS words
are compared by digest; those that are shared make up the passages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from supportlens.llm import shingles
from supportlens.llm.shared import stored

#: Words of a passage at least, and of an anchor.
LEAST_WORDS, ANCHOR_WORDS = 50, 15
#: Places for an anchor in LEAST_WORDS words.
_PLACES = LEAST_WORDS - ANCHOR_WORDS + 1
#: Bits to mark rows by their hash, 8 MB in all; past some ten million marked rows they tell fewer apart.
ROW_BITS = 1 << 26


def _sliding(pick: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest (``pick``) of each value and the ``width`` - 1 after it."""
    out, done = values.copy(), 1
    while done < width:
        step = min(done, width - done)
        out[:-step] = pick(out[:-step], out[step:])
        done += step
    return out


def anchors(data: np.ndarray, begin: np.ndarray, end: np.ndarray, own: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The words where anchors begin, and the anchors' hashes: the least hash of each LEAST_WORDS words of a text."""
    n = len(begin) - LEAST_WORDS + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    hashes = shingles.span_hashes(data, begin[: 1 - ANCHOR_WORDS], end[ANCHOR_WORDS - 1 :])
    text = np.searchsorted(own, np.arange(len(begin)), side="right")
    least = np.zeros_like(hashes)
    least[:n] = np.where(text[:n] == text[LEAST_WORDS - 1 :], _sliding(np.minimum, hashes, _PLACES)[:n], 0)
    # A hash is the least of some stretch around it if none of their least ones is greater.
    at = np.flatnonzero((_sliding(np.maximum, least[::-1], _PLACES)[::-1] == hashes) & (hashes > 0))
    return at, hashes[at]


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(row, id, at, digest) of each anchor; ``at`` counts the text's words."""
    for batch in batches:
        for piece in shingles.pieces(batch, 2):
            data, starts = shingles.text_bytes(piece.column(2))
            begin, end, own = shingles.word_spans(data, starts)
            at, hashes = anchors(data, begin, end, own)
            text = np.searchsorted(own, at, side="right") - 1
            columns = [piece.column(0).take(pa.array(text)), piece.column(1).take(pa.array(text))]
            columns += [pa.array((at - own[text]).astype(np.int32)), pa.array(hashes.view(np.int64))]
            yield pa.record_batch(columns, names=["row", "id", "at", "digest"])


def _stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(id, start, length, digest) of all LEAST_WORDS words in a row that hold one of the
    text's given anchors; start and length count code points."""
    for batch in batches:
        for piece in shingles.pieces(batch, 1):
            data, starts = shingles.text_bytes(piece.column(1))
            begin, end, own = shingles.word_spans(data, starts)
            text = np.repeat(np.arange(len(piece)), np.asarray(pc.list_value_length(piece.column(2))))
            at = own[text] + np.asarray(piece.column(2).flatten())
            # Counts of anchors that a stretch beginning at a word holds, as differences.
            held = np.bincount(np.maximum(at - _PLACES + 1, own[text]), minlength=len(begin) + 1)
            held = np.cumsum(held - np.bincount(at + 1, minlength=len(begin) + 1))
            first = np.flatnonzero(held > 0)
            text = np.searchsorted(own, first, side="right") - 1
            inside = first + LEAST_WORDS <= own[text + 1]
            first, text = first[inside], text[inside]
            begins, ends = begin[first], end[first + LEAST_WORDS - 1]
            letters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
            columns = [piece.column(0).take(pa.array(text))]
            columns += [pa.array((letters[b] - letters[a]).astype(np.int32)) for a, b in ((starts[text], begins), (begins, ends))]
            columns += [pa.array(shingles.span_hashes(data, begins, ends).view(np.int64))]
            yield pa.record_batch(columns, names=["id", "start", "length", "digest"])


def _shared(found: DataFrame) -> DataFrame:
    """(digest, first_id) of the digests that several documents have."""
    owners = found.groupBy("digest").agg(F.min("id").alias("first_id"), F.max("id").alias("last_id"))
    # Written out, the shared digests come back without a partitioning, so that
    # Spark deals both sides of the join anew and can split a very common one.
    return stored(owners.where("first_id <> last_id").select("digest", "first_id"), "digests")


def _likely(rows: DataFrame, asked: DataFrame) -> DataFrame:
    """All rows that ``asked`` has and few others, so that the join with it moves few texts for nothing."""
    bit = F.pmod(F.xxhash64("row"), F.lit(ROW_BITS))
    bucket, place = F.bitmap_bucket_number(bit), F.bitmap_bit_position(bit)
    marked = asked.select(bucket.alias("bucket"), place.alias("place")).groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits"))
    placed = rows.withColumn("bucket", bucket).withColumn("place", place).join(F.broadcast(marked), "bucket")
    byte = F.conv(F.hex(F.substring("bits", F.floor(F.col("place") / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return placed.where(F.getbit(byte, (F.col("place") % 8).cast("int")) == 1).select(*rows.columns)


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, passages, repeated_chars, removable) for each document with a passage that another has too.

    A passage has LEAST_WORDS words or more.  ``passages`` lists (start, end,
    first_id) by start, in code points, ends exclusive; ``first_id`` is the
    smallest id that has the passage's first LEAST_WORDS words.  ``removable``
    holds those whose ``first_id`` is another document, which can go while one
    copy stays.  Rows of one id count as one document, so do all rows with a null
    id; null and empty texts have no passages.
    """
    rows = docs.select(F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    # Two hashes that start apart tell different rows apart.
    rows = rows.withColumn("row", F.struct(F.xxhash64("id", "text").alias("x"), F.xxhash64(F.lit(1), "id", "text").alias("y")))
    # Found twice rather than stored, as all anchors take a good part of the input's size.
    marks = rows.select("row", "id", "text").mapInArrow(_anchor_rows, "row struct<x:bigint,y:bigint>, id bigint, at int, digest bigint")
    asked = stored(marks.join(_shared(marks), "digest").groupBy("row").agg(F.collect_set("at").alias("at")), "asked")
    near = _likely(rows, asked).join(asked, "row").select("id", "text", "at")
    near = near.mapInArrow(_stretches, "id bigint, start int, length int, digest bigint")
    near = stored(near, "stretches")
    found = near.join(_shared(near), "digest").select("id", "start", (F.col("start") + F.col("length")).alias("end"), "first_id")
    in_text = Window.partitionBy("id").orderBy("start", "end")
    starts_run = F.coalesce(F.col("start") > F.lag("end").over(in_text), F.lit(True)).cast("int")
    runs = found.withColumn("new", starts_run).withColumn("run", F.sum("new").over(in_text)).groupBy("id", "run")
    runs = runs.agg(
        F.min("start").alias("start"), F.max("end").alias("end"), F.min_by("first_id", "start").alias("first_id")
    )
    result = runs.groupBy("id").agg(
        F.sort_array(F.collect_list(F.struct("start", "end", "first_id"))).alias("passages"), F.sum(F.col("end") - F.col("start")).alias("repeated_chars")
    )
    return result.select(
        F.col("id").alias(id), "passages", "repeated_chars", F.filter("passages", lambda p: ~p["first_id"].eqNullSafe(F.col("id"))).alias("removable")
    )
