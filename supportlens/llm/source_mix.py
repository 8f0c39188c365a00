"""Mixing sources of training text to target weights.

The words of each source are packed end to end into blocks of fixed length.  The
mix has as many slots as the targets hold blocks, dealt over output shards by a
pseudorandom permutation of all slots: the sources' counts in a shard are a
multinomial draw under the condition that all shards together meet the targets.
Within its source a slot's number goes through another permutation, a new one for
each pass over the source, and gives the block to take.  Slots and blocks then
meet in one join by number, so no source is ever shuffled, sorted or held whole.

Everything is built from DataFrame functions and depends on ids, texts and the seed
alone: a rerun, or a task repeated after a lost executor, gives the same mix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from supportlens.llm.shared import stored
from supportlens.operators.running import running_sum

#: Words of a text: runs of anything but space and the control characters tab to carriage return.
WORD = r"[^\x20\x09-\x0D]++"
#: The sources' weights in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: Words of the mix as a share of all words.
MIX_SHARE = 1.5
#: How often a source, and so each of its texts, is taken at most.
MOST_PASSES = 2
BLOCK_WORDS = 128
#: Blocks in one output shard.
SHARD_BLOCKS = 8192

#: Rounds of a permutation.
_ROUNDS = 24
#: Slots that one row is expanded into.
_RUN = 4096
#: Documents of a source are put in order within so many groups of hashed ids.
_GROUPS = 1 << 16


def permuted(index: Column, size: Column, *key: Column | int) -> Column:
    """Where a pseudorandom permutation of 0 .. size - 1, chosen by ``key``, puts ``index``.

    Each round pairs every place with another one and exchanges the two or not, which
    keeps it a permutation whatever the size.
    """
    key = [k if isinstance(k, Column) else F.lit(k) for k in key]

    def exchange(place: Column, turn: Column) -> Column:
        other = F.pmod(F.xxhash64(*key, turn) - place, size)
        swap = F.xxhash64(*key, turn, F.greatest(place, other)).bitwiseAND(1) == 1
        return F.when(swap, other).otherwise(place)

    return F.aggregate(F.sequence(F.lit(1), F.lit(_ROUNDS)), index.cast("bigint"), exchange)


def source_targets(
    sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = MIX_SHARE, most_passes: int = MOST_PASSES
) -> DataFrame:
    """(source, source_no, source_size, target) for each source of rows (source, size).

    Sources are numbered by name, null last, and weigh ``weights`` in turn.  Together
    they get ``share`` of all words by weight, none more than ``most_passes`` times its
    own; what one can't take goes to the others by weight.

    One row per source is put in order here, never documents.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    number = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (number % len(weights) + 1).cast("int"))
    most = F.col("source_size") * most_passes
    named = sources.select("source", number.alias("source_no"), "source_size", weight.alias("_weight"), most.alias("_most"))
    # Sources fill up in order of most / weight.  The level at which the rest shares out
    # rises as long as the next source is full below it and falls afterwards.
    filling = Window.orderBy(F.col("_most") / F.col("_weight"), "source_no")
    full = F.coalesce(F.sum("_most").over(filling.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weight = F.sum("_weight").over(filling.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) * share - full) / open_weight
    levels = named.withColumn("_level", level).withColumn("_level", F.max("_level").over(everything))
    target = F.least(F.col("_most").cast("double"), F.col("_weight") * F.col("_level"))
    return levels.select("source", "source_no", "source_size", target.alias("target"))


def placed_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source", **mix) -> DataFrame:
    """(id, text_key, source, source_no, source_size, target, size, start) for each row of ``docs``.

    ``size`` is the number of words (null or blank: 0) and ``start`` the document's first
    word in its packed source.  Rows that repeat an id take part each for itself.
    ``mix`` goes to ``source_targets``.
    """
    rows = docs.select(
        F.col(id).alias("id"),
        F.xxhash64(text).alias("text_key"),
        F.col(source).cast("string").alias("source"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint").alias("size"),
    )
    rows = stored(rows, "document-sizes")
    targets = stored(source_targets(rows, **mix), "source-targets")
    named = targets.withColumnRenamed("source", "_name")
    rows = rows.join(named, F.col("source").eqNullSafe(F.col("_name"))).drop("_name")
    group = F.pmod(F.xxhash64("id"), F.lit(_GROUPS))
    ends = running_sum(rows, ["source_no"], group, ["id", "size", "text_key"], "size", "_end")
    return stored(ends.withColumn("start", F.col("_end") - F.col("size")).drop("_end"), "placed-documents")


def drawn_slots(targets: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """(shard, slot, source_no, block): which block each slot of the mix takes."""
    blocks = F.ceil(F.col("source_size") / block_words)
    # The last block is shorter, so targets are counted in blocks of the source's mean length.
    wanted = F.coalesce(F.round(F.try_divide(F.col("target") * blocks, F.col("source_size"))), F.lit(0)).cast("bigint")
    sources = targets.filter("source_size > 0").select("source_no", blocks.alias("_blocks"), wanted.alias("_wanted")).filter("_wanted > 0")
    before = F.sum("_wanted").over(Window.orderBy("source_no")) - F.col("_wanted")
    sources = sources.select("*", before.alias("_before"), F.sum("_wanted").over(Window.partitionBy()).alias("_all"))
    runs = sources.withColumn("_run", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_wanted") - 1, F.lit(_RUN).cast("bigint"))))
    # Few small rows that become very many: a fixed number of tasks keeps Spark from putting them all into one.
    runs = runs.repartition(int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions")), "source_no", "_run")
    last = F.least(F.col("_run") + _RUN, "_wanted") - 1
    slots = runs.withColumn("_n", F.explode(F.sequence("_run", last)))
    place = permuted(F.col("_before") + F.col("_n"), F.col("_all"), seed)
    within = F.col("_n") % F.col("_blocks")
    block = permuted(within, F.col("_blocks"), seed, F.col("source_no"), F.floor(F.col("_n") / F.col("_blocks")))
    drawn = slots.select("source_no", place.alias("_place"), block.alias("block"))
    return drawn.select(F.floor(F.col("_place") / shard_blocks).alias("shard"), (F.col("_place") % shard_blocks).alias("slot"), "source_no", "block")


def mix_sources(placed: DataFrame, block_words: int = BLOCK_WORDS, shard_blocks: int = SHARD_BLOCKS, seed: int = 0) -> DataFrame:
    """The mix of ``placed_documents``, as parts of documents.

    Returns (shard, slot, source_no, id, text_key, start, first_word, words): the slot's
    block holds ``words`` words of the document from its ``first_word`` (from 0) on.
    Documents without words have no part.  An empty table gives an empty mix.
    """
    targets = placed.select("source_no", "source_size", "target").distinct()
    length = F.lit(block_words)
    end = F.col("start") + F.col("size")
    blocks = F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))
    parts = placed.filter("size > 0").select("source_no", "id", "text_key", "start", end.alias("_end"), F.explode(blocks).alias("block"))
    low = F.greatest("start", F.col("block") * length)
    high = F.least("_end", (F.col("block") + 1) * length)
    parts = parts.select("source_no", "block", "id", "text_key", "start", (low - F.col("start")).alias("first_word"), (high - low).alias("words"))
    # Spark expects as few slots as there are rows they are expanded from and would send them to every executor.
    slots = drawn_slots(targets, block_words, shard_blocks, seed).hint("merge")
    return slots.join(parts, ["source_no", "block"]).drop("block")


def _joined(words: Column, cut: Column) -> Column:
    return F.array_join(F.slice(words, cut["first_word"].cast("int") + 1, cut["words"].cast("int")), " ")


def mixed_texts(mixed: DataFrame, docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(shard, slot, text): the blocks of ``mix_sources`` as texts, words joined by single spaces."""
    texts = docs.select(F.col(id).alias("_id"), F.xxhash64(text).alias("_key"), F.col(text).alias("_text")).dropDuplicates(["_id", "_key"])
    cuts = F.array_sort(F.collect_set(F.struct("first_word", "words")))
    asked = mixed.groupBy("id", "text_key").agg(cuts.alias("_cuts"))
    words = F.regexp_extract_all(F.col("_text"), F.lit(WORD), F.lit(0))
    found = asked.join(texts, F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))).withColumn("_words", words)
    part = F.transform("_cuts", lambda c: F.struct(c.alias("cut"), _joined(F.col("_words"), c).alias("part")))
    found = found.select(F.col("id").alias("_id"), F.col("text_key").alias("_key"), F.explode(part).alias("_part"))
    same = F.col("id").eqNullSafe(F.col("_id")) & (F.col("text_key") == F.col("_key"))
    same = same & (F.col("first_word") == F.col("_part.cut.first_word")) & (F.col("words") == F.col("_part.cut.words"))
    parts = mixed.join(found, same)
    ordered = F.array_sort(F.collect_list(F.struct("start", "first_word", "_part.part")))
    return parts.groupBy("shard", "slot").agg(F.array_join(F.transform(ordered, lambda p: p["part"]), " ").alias("text"))
