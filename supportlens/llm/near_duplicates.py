"""Near-duplicate documents by min-max hashing of their word shingles.

Every hash of a shingle set gives two signature values, its smallest and its
largest hashed shingle, so half as many hashes are computed.  Values are joined
into bands; documents that share a band are candidates, and a link counts once
the full shingle sets confirm it.

Documents with equal sets count as one throughout.  A band shared by many
documents is not expanded into pairs: all are compared with its most central
member, which links most groups of copies at once.  What stays apart is described
by how it differs from the shingles usual in its bucket.  Two members that are
linked, and not both linked with the most usual one, share some of these
differences.  Members that share one that few have are compared.  Those that only
common differences can link are compared in blocks, each group with the others.
So every two documents of a band end up linked, compared or ruled out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from supportlens.llm import shingles
from supportlens.llm.shared import components, stored

#: Links have 100 * intersection >= this * union.
SIMILARITY = 75
#: A link at the threshold shares none of the bands once in 100,000 times.
BANDS, BAND_VALUES = 43, 5
#: Buckets up to this size are compared in full.
SMALL_BUCKET = 24
#: Shingles of the sets that a task compares with as many others at once, 8 bytes each.
BLOCK_SHINGLES = 500_000
#: Up to so many (id, set) keys, 16 bytes each, are sent to every executor.
MOST_BROADCAST_KEYS = 1_000_000

_SCALE = np.random.default_rng(20240503).integers(1, 1 << 31, 128, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def signatures(hashes: np.ndarray, starts: np.ndarray, n_hashes: int) -> np.ndarray:
    """Smallest and largest value of each set under each hash; sets lie end to end and none is empty."""
    values = np.empty((len(starts) - 1, 2 * n_hashes), np.uint32)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    for k in range(n_hashes):
        hashed = short * _SCALE[k]
        values[:, 2 * k] = np.minimum.reduceat(hashed, starts[:-1])
        values[:, 2 * k + 1] = np.maximum.reduceat(hashed, starts[:-1])
    return values


def bands(sets: list[np.ndarray], n_bands: int, per_band: int) -> np.ndarray:
    """One key for each band of each set."""
    if not sets:
        return np.zeros((0, n_bands), np.int64)
    starts = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
    n = n_bands * per_band
    values = signatures(np.concatenate(sets), starts, -(-n // 2))[:, :n].astype(np.uint64)
    keys = np.zeros((len(sets), n_bands), np.uint64) + np.arange(n_bands, dtype=np.uint64)
    for k in range(per_band):
        keys = shingles.mix(keys * np.uint64(0x9E3779B97F4A7C15) + values[:, k::per_band])
    return keys.view(np.int64)


def _set_key(own: np.ndarray) -> int:
    """One number for a whole set."""
    places = np.arange(1, len(own) + 1, dtype=np.uint64)
    return int(shingles.mix(np.array([np.sum(shingles.mix(own + places))], np.uint64)).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    values = np.concatenate([np.zeros(0, np.int64), *arrays]).astype(np.int64, copy=False)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in shingles.pieces(batch, 1):
            sets = shingles.shingle_sets(piece.column(1))
            full = [s for s in sets if len(s)]
            keys = iter(bands(full, BANDS, BAND_VALUES))
            columns = [
                piece.column(0),
                pa.array([len(s) for s in sets], pa.int64()),
                pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                _lists([next(keys) if len(s) else np.zeros(0, np.int64) for s in sets]),
            ]
            yield pa.record_batch(columns, names=["id", "n", "set", "bands"])


def _full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for piece in shingles.pieces(batch, 1):
            sets = shingles.shingle_sets(piece.column(1))
            keep = [k for k, (s, key) in enumerate(zip(sets, piece.column(2).to_pylist(), strict=True)) if len(s) and _set_key(s) == key]
            yield pa.record_batch(
                [piece.column(2).take(pa.array(keep, pa.int64())), _lists([sets[k].view(np.int64) for k in keep])], names=["set", "shingles"]
            )


def _buckets(sketches: DataFrame) -> DataFrame:
    """(band, set, n, size) of the bands that several sets share."""
    members = sketches.select("set", "n", F.explode("bands").alias("band"))
    shared = members.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    return stored(members.join(shared, "band"), "buckets")


def _centres(buckets: DataFrame) -> DataFrame:
    """Each bucket's member that shares bands with most others: (band, centre, centre_n, weight)."""
    weight = buckets.groupBy("set").agg(F.sum("size").alias("weight"))
    ranked = buckets.join(weight, "set").groupBy("band").agg(F.max(F.struct("weight", "set", "n")).alias("m"))
    return ranked.select("band", F.col("m.set").alias("centre"), F.col("m.n").alias("centre_n"), F.col("m.weight").alias("weight"))


def _alike_in_size(a: str, b: str) -> Column:
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILARITY


def _with_centre(centred: DataFrame) -> DataFrame:
    pairs = centred.where("`set` <> centre").where(_alike_in_size("n", "centre_n"))
    return pairs.select(F.col("set").alias("a"), F.col("centre").alias("b")).distinct()


def _all_pairs(buckets: DataFrame) -> DataFrame:
    """Pairs within small buckets whose members are in different groups."""
    other = buckets.select("band", *[F.col(c).alias(f"_{c}") for c in ("set", "n", "group")])
    pairs = buckets.join(other, "band").where("`set` < _set and `group` <> _group").where(_alike_in_size("n", "_n"))
    return pairs.select(F.col("set").alias("a"), F.col("_set").alias("b")).distinct()


def _gathered(centred: DataFrame) -> DataFrame:
    """(bucket, set, n, group): each member once for all buckets that belong together.

    Buckets of one centre become one, and join the bucket of the weightiest centre that
    their own centre shares a band with.  So a group of copies, whose members share ever
    other bands, is not gone through once for each of these bands.
    """
    above = centred.groupBy(F.col("set").alias("centre")).agg(F.max(F.struct("weight", "centre")).alias("above"))
    members = centred.select("centre", "set", "n", "group").distinct()
    return members.join(above, "centre").select(F.col("above.centre").alias("bucket"), "set", "n", "group").distinct()


def _differences(centred: DataFrame, sets: DataFrame) -> DataFrame:
    """(bucket, set, n, group, rest): the shingles that either a member or its bucket's centre has, but not both."""
    members = _gathered(centred)
    theirs = sets.select(F.col("set").alias("bucket"), F.col("shingles").alias("_theirs"))
    both = members.join(sets, "set").join(theirs, "bucket")
    return stored(both.select("bucket", "set", "n", "group", _either("shingles", "_theirs").alias("rest")), "differences")


def _either(a: str, b: str) -> Column:
    """Values of two lists that only one of them has."""
    return F.concat(F.array_except(a, b), F.array_except(b, a))


def _from_usual(differences: DataFrame) -> DataFrame:
    """Count differences from what most members of a bucket have: (bucket, set, n, group, rest,
    excess, least).

    How many shingles two members differ in does not depend on what their rests are counted from:
    it is the size of both rests less twice what they share.  Linked sets differ in at most
    (100 - SIMILARITY) of (100 + SIMILARITY) parts of their joint size, so two members are
    linked if 2 * (100 + SIMILARITY) * shared rest >= the sum of both ``excess``.
    ``least`` holds the bucket's least excess and whose it is.
    """
    counts = differences.select("bucket", F.explode("rest").alias("part")).groupBy("bucket", "part").agg(F.count("*").alias("_n"))
    sizes = differences.groupBy("bucket").agg(F.count("*").alias("_size"))
    # At most twice as many as a member's rest has on average.
    usual = counts.join(sizes, "bucket").where("2 * _n > _size").groupBy("bucket").agg(F.collect_list("part").alias("_usual"))
    rest = F.when(F.col("_usual").isNull(), F.col("rest")).otherwise(_either("rest", "_usual"))
    moved = differences.join(usual, "bucket", "left").select("bucket", "set", "n", "group", rest.alias("rest"))
    excess = (100 + SIMILARITY) * F.size("rest") - (100 - SIMILARITY) * F.col("n")
    moved = stored(moved.withColumn("excess", excess), "differences")
    return moved.join(moved.groupBy("bucket").agg(F.min(F.struct("excess", "set")).alias("least")), "bucket")


def _usual_links(rests: DataFrame) -> DataFrame:
    """Links that need no shared differences.  Whoever has one has one with the least excess too."""
    certain = rests.where(F.col("excess") + F.col("least.excess") <= 0).where(F.col("set") != F.col("least.set"))
    return certain.select(F.col("set").alias("a"), F.col("least.set").alias("b"))


def _by_difference(rests: DataFrame) -> DataFrame:
    """(bucket, part, size, weight, set, n, group, excess, least, common): members put together by
    differences that several groups share.

    Differences that the same members have count as one, ``weight`` being their number;
    ``least`` is the least excess of these members.
    ``common`` is how many of a member's differences are shared by more than SMALL_BUCKET.
    """
    parts = rests.select("bucket", "set", "n", "group", "excess", F.explode("rest").alias("part"))
    who = [F.bit_xor(F.xxhash64(F.lit(k), "set")).alias(f"who{k}") for k in (1, 2)]
    ends = [F.min("group").alias("x"), F.max("group").alias("y"), F.min("excess").alias("least")]
    shared = parts.groupBy("bucket", "part").agg(F.count("*").alias("size"), *ends, *who)
    alike = shared.where("x <> y").groupBy("bucket", "size", "who1", "who2", "least").agg(F.min("part").alias("part"), F.count("*").alias("weight"))
    found = parts.join(alike.select("bucket", "part", "size", "weight", "least"), ["bucket", "part"])
    common = F.sum(F.when(F.col("size") > SMALL_BUCKET, F.col("weight")).otherwise(0)).over(Window.partitionBy("bucket", "set"))
    return stored(found.withColumn("common", common), "by-difference")


def _difference_pairs(by_difference: DataFrame) -> DataFrame:
    """Pairs that may share enough differences, going by those that few members have.

    Of the common ones two members share at most the mean of what each has.
    """
    rare = by_difference.where(F.col("size") <= SMALL_BUCKET)
    rare = rare.withColumn("excess", F.col("excess") - (100 + SIMILARITY) * F.col("common")).select("bucket", "part", "weight", "set", "n", "group", "excess")
    other = rare.select("bucket", "part", *[F.col(c).alias(f"_{c}") for c in ("set", "n", "group", "excess")])
    pairs = rare.join(other, ["bucket", "part"]).where("`set` < _set and `group` <> _group").where(_alike_in_size("n", "_n"))
    pairs = pairs.groupBy("bucket", "set", "_set").agg(F.sum("weight").alias("shared"), F.first(F.col("excess") + F.col("_excess")).alias("excess"))
    enough = pairs.where(2 * (100 + SIMILARITY) * F.col("shared") >= F.col("excess"))
    return enough.select(F.col("set").alias("a"), F.col("_set").alias("b")).distinct()


def _still_open(by_difference: DataFrame, groups: DataFrame) -> DataFrame:
    """(bucket, set, n, group) of members that common differences may link, in buckets of several groups.

    A member that common differences alone can't link with the least different of the others
    is left out: it shares a rare one with each partner, which has been seen to.
    """
    common = by_difference.where(F.col("size") > SMALL_BUCKET)
    common = common.where(2 * (100 + SIMILARITY) * F.col("common") >= F.col("excess") + F.col("least"))
    members = common.select("bucket", "set", "n").distinct()
    members = members.join(groups.toDF("set", "component"), "set", "left").withColumn("group", F.coalesce("component", "set"))
    members = stored(members.drop("component"), "members")
    mixed = members.groupBy("bucket").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y").select("bucket")
    return members.join(mixed, "bucket")


def _blocks(members: DataFrame) -> DataFrame:
    """(bucket, block, set, group, single): members dealt into blocks of about BLOCK_SHINGLES.

    A group that fills a block has blocks of its own, whose ``single`` is that group.
    """
    groups = members.groupBy("bucket", "group").agg(F.sum("n").alias("_shingles"))
    own = groups.where(F.col("_shingles") >= BLOCK_SHINGLES).withColumnRenamed("_shingles", "_own")
    small = groups.where(F.col("_shingles") < BLOCK_SHINGLES).groupBy("bucket").agg(F.sum("_shingles").alias("_shingles"))
    dealt = members.join(own, ["bucket", "group"], "left").join(small, "bucket", "left")

    def deal(what: str, shingles: str) -> Column:
        return F.pmod(F.xxhash64(F.lit("block"), what), F.ceil(F.col(shingles) / BLOCK_SHINGLES))

    single = F.when(F.col("_own").isNotNull(), F.col("group"))
    block = F.when(single.isNull(), F.xxhash64(deal("group", "_shingles"))).otherwise(F.xxhash64("group", deal("set", "_own")))
    return dealt.select("bucket", block.alias("block"), "set", "group", single.alias("single"))


def _compare_blocks(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links (a, b) between members of a bucket that are in different groups.

    Blocks are compared with each other, but for those of one and the same group, so a large
    group costs its size times the number of the others.  No pair but a link leaves a task.
    """
    members = stored(_blocks(members), "blocks")
    blocks = members.select("bucket", "block", "single").distinct()
    other = blocks.toDF("bucket", "_block", "_single")
    pairs = blocks.join(other, "bucket").where("block <= _block and not (single is not null and single <=> _single)")
    sides = F.when(F.col("block") == F.col("_block"), F.array("block")).otherwise(F.array("block", "_block"))
    sides = pairs.select("bucket", F.xxhash64("bucket", "block", "_block").alias("pair"), F.posexplode(sides).alias("side", "block"))
    rows = members.join(sides, ["bucket", "block"]).join(sets, "set").select("pair", "side", "set", "group", "shingles")
    return rows.groupBy("pair").applyInArrow(_block_links, "a bigint, b bigint").distinct()


def _block_links(rows: pa.Table) -> pa.Table:
    """Links between two blocks, or within one: for each member one link with each other group."""
    rows = rows.combine_chunks()
    side, keys, groups = (rows.column(c).to_numpy() for c in ("side", "set", "group"))
    lists = rows.column("shingles").combine_chunks()
    values, ends = lists.flatten().to_numpy(), np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
    sizes = np.diff(ends)
    theirs = np.flatnonzero(side == side.max())
    owner = np.repeat(np.arange(len(keys)), sizes)
    chosen = np.flatnonzero(side[owner] == side.max())
    chosen = chosen[np.argsort(values[chosen], kind="stable")]
    sorted_values, owner = values[chosen], owner[chosen]
    links = [np.zeros((0, 2), np.int64)]
    for a in np.flatnonzero(side == 0):
        own = values[ends[a] : ends[a + 1]]
        first, last = np.searchsorted(sorted_values, own, "left"), np.searchsorted(sorted_values, own, "right")
        found = last - first
        places = np.arange(found.sum()) + np.repeat(first - np.cumsum(found) + found, found)
        both = np.bincount(owner[places], minlength=len(keys))[theirs]
        alike = theirs[(both * 100 >= (sizes[a] + sizes[theirs] - both) * SIMILARITY) & (groups[theirs] != groups[a])]
        alike = alike[np.unique(groups[alike], return_index=True)[1]]
        links.append(np.column_stack([np.full(len(alike), keys[a]), keys[alike]]))
    found = np.concatenate(links)
    return pa.table({"a": found[:, 0], "b": found[:, 1]})


def near_duplicates(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for each row of ``docs``.

    Documents are linked from a Jaccard similarity of SIMILARITY percent of their
    distinct shingles; ``component_id`` is the smallest id that links reach and
    ``kept`` marks its row.  A null or blank text has no shingles and links with
    nothing, itself its component.  A row with a null id links with nothing, has a
    null component and is kept.  Rows that repeat an id are kept or dropped each
    by its own text.
    """
    key = F.col(id).cast("bigint")
    rows = docs.select(key.alias("id"), F.col(text).alias("text"))
    sketched = stored(rows.mapInArrow(_sketch, "id bigint, n bigint, `set` bigint, bands array<bigint>"), "sketches")
    usable = sketched.where(F.col("id").isNotNull() & F.col("set").isNotNull())
    first = usable.groupBy("set").agg(F.min("id").alias("id"))
    buckets = _buckets(usable.select("set", "n", "bands").dropDuplicates(["set"]))

    # Full sets of the candidates alone, each from one of its documents.
    wanted = stored(buckets.select("set").distinct().join(first, "set"), "candidates")
    if wanted.count() <= MOST_BROADCAST_KEYS:
        wanted = F.broadcast(wanted)
    texts = rows.join(wanted, "id").select("id", "text", "set")
    sets = stored(texts.mapInArrow(_full_sets, "`set` bigint, shingles array<bigint>").dropDuplicates(["set"]), "sets")

    def confirmed(pairs: DataFrame) -> DataFrame:
        a, b = (sets.select(F.col("set").alias(c), F.col("shingles").alias(f"s{c}")) for c in "ab")
        both = F.size(F.array_intersect("sa", "sb"))
        either = F.size("sa") + F.size("sb") - both
        return stored(pairs.join(a, "a").join(b, "b").where(both * 100 >= either * SIMILARITY).select("a", "b"), "links")

    centred = stored(buckets.join(_centres(buckets), "band"), "centred")
    groups = stored(components(confirmed(_with_centre(centred))), "groups")

    # Buckets whose members are not all in one group yet.
    placed = centred.join(groups.withColumnRenamed("id", "set"), "set", "left")
    placed = stored(placed.withColumn("group", F.coalesce("component", "set")).drop("component"), "placed")
    mixed = placed.groupBy("band").agg(F.min("group").alias("x"), F.max("group").alias("y")).where("x <> y")
    left = stored(placed.join(mixed.select("band"), "band"), "open")
    links = groups.toDF("a", "b").union(confirmed(_all_pairs(left.where(F.col("size") <= SMALL_BUCKET))))

    differences = _differences(left.where(F.col("size") > SMALL_BUCKET), sets)
    if not differences.isEmpty():
        rests = _from_usual(differences)
        by_difference = _by_difference(rests)
        links = links.union(_usual_links(rests)).union(confirmed(_difference_pairs(by_difference)))
        groups = stored(components(links), "groups")
        links = groups.toDF("a", "b").union(_compare_blocks(_still_open(by_difference, groups), sets))
    groups = components(links)

    placed = first.join(groups.withColumnRenamed("id", "set"), "set", "left")
    placed = placed.withColumn("group", F.coalesce("component", "set"))
    smallest = placed.groupBy("group").agg(F.min("id").alias("component_id"))
    by_set = stored(placed.join(smallest, "group").select("set", "component_id"), "components")
    result = sketched.select("id", "n", F.when(F.col("id").isNotNull(), F.col("set")).alias("set")).join(by_set, "set", "left")
    component = F.coalesce("component_id", "id")
    return result.select(
        F.col("id").alias(id), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )
