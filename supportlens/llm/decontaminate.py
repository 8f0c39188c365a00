"""Passages of test sets in training texts, found by spaced seeds.

A seed is a stretch of words of which a fixed mask ignores some, so that it is
also found where those words were replaced.  Seeds of documents and test items
are joined by hash; the hits at one alignment then show which words around them
are equal.
"""

from __future__ import annotations

import functools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words that count (1) and words that are ignored (0).
MASKS = ("111011001", "110100111", "101101110")
#: A shared passage has so many equal words, which are this share of its words.
LEAST_EQUAL, LEAST_SHARE = 13, 0.6
#: Parts of one passage may be shifted against each other by so many inserted or missing words.
MOST_SHIFT = 4
#: Shorter test items would be in many texts by chance.
LEAST_ITEM_WORDS = 5
#: Up to this many seeds of test items (about 100 bytes each) are sent to every executor.
MOST_BROADCAST_SEEDS = 500_000


def _folded(letter: str) -> str:
    """The letter that stands for all cases of one, as far as that is a single letter."""
    return letter.casefold() if len(letter.casefold()) == 1 else letter.lower()


#: Letters of all scripts that have another case, and what they are compared as.
_CASED = [c for c in map(chr, range(0x20000)) if _folded(c) != c and len(_folded(c)) == 1]


def _seeds(texts: DataFrame) -> DataFrame:
    """The row's other columns with (at, mask, seed) for each seed of ``words``: the
    word where it begins, the mask, and a hash of the words that the mask keeps."""
    last = F.size("words") - len(MASKS[0])
    rows = texts.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("at"))
    hashes = [F.xxhash64(F.lit(m), *[F.get("words", F.col("at") + k) for k in kept(m)]) for m in range(len(MASKS))]
    return rows.select("*", F.posexplode(F.array(*hashes)).alias("mask", "seed")).drop("words")


def kept(mask: int) -> list[int]:
    """Places in a mask whose words count."""
    return [k for k, c in enumerate(MASKS[mask]) if c == "1"]


def _words(text: Column) -> Column:
    """Runs of letters and digits in one case."""
    folded = F.translate(F.coalesce(text, F.lit("")), "".join(_CASED), "".join(map(_folded, _CASED)))
    # Capitals write this letter as two.
    return F.split(F.replace(folded, F.lit("ß"), F.lit("ss")), r"[^\p{L}\p{N}]+")


def _short_items(items: DataFrame, texts: DataFrame) -> DataFrame | None:
    """Places of items that are shorter than a mask, which have to be there word for word."""
    items = items.select("_item", F.array_remove("words", "").alias("words")).withColumn("n", F.size("words"))
    items = items.where((F.col("n") >= LEAST_ITEM_WORDS) & (F.col("n") < len(MASKS[0])))
    lengths = [row[0] for row in items.select("n").distinct().collect()]
    if not lengths:
        return None
    found = []
    for n in lengths:
        last = F.size("words") - n
        rows = texts.select("*", F.explode(F.when(last >= 0, F.sequence(F.lit(0), last))).alias("first_word"))
        rows = rows.select("_doc", "first_word", F.array_join(F.slice("words", F.col("first_word") + 1, n), " ").alias("stretch"))
        wanted = items.where(F.col("n") == n).select("_item", "n", F.array_join("words", " ").alias("stretch"))
        found.append(rows.join(wanted, "stretch").select("_doc", "_item", "n", F.col("n").alias("equal"), "first_word"))
    return functools.reduce(DataFrame.union, found)


def find_contamination(
    docs: DataFrame, tests: DataFrame, id: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text"
) -> DataFrame:
    """One row (id, item, equal_words, item_words, first_word) for each document and
    test item that share a passage.

    All seeds that a document and an item share at one alignment show together
    which of the item's words are there in their places.  Inserted or missing words shift
    the rest of a passage, so alignments up to MOST_SHIFT words apart are added up:
    ``equal_words``; a stretch between two such changes that is shorter than a mask has no
    seed and adds nothing.  A pair counts from LEAST_EQUAL such words, or three quarters of the
    item where that is less, if at least LEAST_SHARE of the words from the first to the
    last of them are equal.  ``first_word`` is the word of the document where the item
    begins, or would.  Items shorter than a mask count where a text has all their words in
    a row; those under LEAST_ITEM_WORDS words are never found.  Null and empty texts have
    no passages.  Rows of one id count as one document.
    """
    items = tests.select(F.col(item).alias("_item"), _words(F.col(item_text)).alias("words"))
    seeds = _seeds(items.withColumn("n", F.size("words"))).withColumnRenamed("at", "item_at").distinct()
    if seeds.limit(MOST_BROADCAST_SEEDS + 1).count() <= MOST_BROADCAST_SEEDS:
        seeds = F.broadcast(seeds)
    texts = docs.select(F.col(id).alias("_doc"), _words(F.col(text)).alias("words"))
    hits = _seeds(texts).join(seeds, ["seed", "mask"])
    aligned = hits.groupBy("_doc", "_item", "n", (F.col("at") - F.col("item_at")).alias("first_word"))
    places = F.array(*[F.array(*map(F.lit, kept(m))) for m in range(len(MASKS))])
    # At most one (place, mask) for each seed of the item, however often the text repeats the passage.
    found = aligned.agg(F.collect_set(F.struct("item_at", "mask")).alias("hits")).withColumn(
        "equal", F.array_distinct(F.flatten(F.transform("hits", lambda h: F.transform(places[h["mask"]], lambda k: k + h["item_at"]))))
    )
    # Ranges of alignments that overlap by half: any two that are close enough are together in one.
    ranges = F.array(*[F.struct(F.lit(k), F.floor((F.col("first_word") + k * MOST_SHIFT) / (2 * MOST_SHIFT))) for k in (0, 1)])
    shifted = found.withColumn("range", F.explode(ranges)).groupBy("_doc", "_item", "n", "range").agg(
        F.array_distinct(F.flatten(F.collect_list("equal"))).alias("equal"),
        # A word of the text stands for one word of an item that repeats itself.
        F.size(F.array_distinct(F.flatten(F.collect_list(F.transform("equal", lambda k: k + F.col("first_word")))))).alias("own"),
        F.min_by("first_word", F.struct(F.array_min("equal"), "first_word")).alias("first_word"),
    )
    equal, stretch = F.least(F.size("equal"), "own"), F.array_max("equal") - F.array_min("equal") + 1
    shifted = shifted.where((equal >= F.least(F.lit(LEAST_EQUAL), F.ceil(F.col("n") * 0.75))) & (equal >= LEAST_SHARE * stretch))
    shifted = shifted.select("_doc", "_item", "n", equal.alias("equal"), "first_word")
    short = _short_items(items, texts)
    if short is not None:
        shifted = shifted.union(short)
    best = shifted.groupBy("_doc", "_item").agg(F.max(F.struct("equal", -F.col("first_word"), "n")).alias("m"))
    return best.select(
        F.col("_doc").alias(id), F.col("_item").alias(item),
        F.col("m.equal").alias("equal_words"), F.col("m.n").alias("item_words"), (-F.col("m.col2")).alias("first_word"),
    )
