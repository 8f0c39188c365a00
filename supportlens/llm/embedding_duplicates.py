"""Near-duplicate vectors by refining a neighbour graph (NN-descent).

Vectors that random hyperplanes leave together give first neighbours; there are
enough sets of hyperplanes for nearly every link to be seen already here.  Then
the neighbours of each vector, and those that have it as a neighbour, are
compared with each other, until no round finds a new neighbour.  The graph holds
only neighbours close enough to lead to links.  A vector whose list of
neighbours is full may have more: every comparison also yields a forest that
joins all vectors it saw linked, so full lists part no group, and lists are
enlarged to the whole component of links in the end, which is compared in full,
in blocks.  Equal vectors take part as one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from supportlens.llm.shared import components, stored

#: Links have at least this cosine.
SIMILARITY = 0.93
#: Neighbours in the graph have at least this one.
NEAR = 0.8
#: Neighbours in a vector's list, and vectors compared at once.
NEIGHBOURS, BLOCK = 10, 1000
#: Share of the pairs with a cosine of SIMILARITY that no set of hyperplanes may put into one block.
MISSED = 0.001

_EDGES = "a bigint, b bigint, cosine double, joins boolean"


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Vectors of one length as rows of length one."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = np.asarray(column.flatten()).reshape(len(column), -1).astype(np.float64)
    return values / np.sqrt((values * values).sum(axis=1))[:, None]


def _forest(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs that join all vertices of each component of a graph, given as a matrix of flags."""
    left, parents, children = linked.any(axis=1), [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for root in np.flatnonzero(left).tolist():
        waiting = [root] if left[root] else []
        left[root] = False
        while waiting:
            at = waiting.pop()
            new = np.flatnonzero(linked[at] & left)
            left[new] = False
            parents.append(np.full(len(new), at))
            children.append(new)
            waiting.extend(new.tolist())
    return np.concatenate(parents), np.concatenate(children)


def _nearest(table: pa.Table) -> pa.Table:
    """Of the vectors in a block, each one's nearest others, and (``joins``) a forest of their links."""
    ids, vectors = np.asarray(table["id"]), _matrix(table["v"])
    cosines = vectors @ vectors.T
    np.fill_diagonal(cosines, -1)
    k = min(NEIGHBOURS, len(ids) - 1)
    best = np.argpartition(-cosines, k - 1, axis=1)[:, :k] if k > 0 else np.zeros((len(ids), 0), int)
    found = np.take_along_axis(cosines, best, axis=1)
    row, at = np.nonzero(found >= NEAR)
    one, other = _forest(cosines >= SIMILARITY)
    a, b = np.concatenate([row, one]), np.concatenate([best[row, at], other])
    return pa.table({"a": ids[a], "b": ids[b], "cosine": cosines[a, b], "joins": np.arange(len(a)) >= len(row)})


def _count_links(table: pa.Table) -> pa.Table:
    """For the asking rows of each component, how many vectors the asked ones they link with stand for."""
    ids, group, asks, copies = (np.asarray(table[c]) for c in ("id", "component", "asks", "copies"))
    vectors = _matrix(table["v"])
    order = np.argsort(group, kind="stable")
    out_ids, out_links = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for rows in np.split(order, np.flatnonzero(np.diff(group[order])) + 1):
        mine, theirs = rows[asks[rows]], rows[~asks[rows]]
        links = (vectors[mine] @ vectors[theirs].T >= SIMILARITY) & (ids[mine][:, None] != ids[theirs])
        out_ids.append(ids[mine])
        out_links.append(links @ copies[theirs])
    return pa.table({"id": np.concatenate(out_ids), "links": np.concatenate(out_links).astype(np.int64)})


def _blocks(rows: DataFrame, *keys: str) -> DataFrame:
    """Put rows of one key into blocks of about BLOCK rows, in column ``block``, so that any two meet in one."""
    n = F.count("*")
    sizes = rows.groupBy(*keys).agg(F.when(n <= BLOCK, 1).otherwise(F.ceil(2 * n / BLOCK)).cast("bigint").alias("parts"))
    dealt = rows.join(stored(sizes, "sizes"), [*keys]).withColumn("own", F.pmod(F.xxhash64("id", *keys), "parts"))
    others = F.filter(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1), lambda k: (k != F.col("own")) | (F.col("parts") == 1))
    met = dealt.withColumn("other", F.explode(others))
    return met.withColumn("block", F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).drop("parts", "own", "other")


def _same_side(cosine: float) -> float:
    """How likely two vectors are on one side of a random hyperplane."""
    return 1 - np.arccos(np.clip(cosine, -1, 1)) / np.pi


def tables_for(planes: int) -> int:
    """How many sets of so many hyperplanes keep the missed pairs under MISSED."""
    return int(np.ceil(np.log(MISSED) / np.log1p(-(_same_side(SIMILARITY) ** planes)))) if planes else 1


def _planes(good: DataFrame) -> int:
    """Hyperplanes a set with which the largest group of comparable vectors takes the least work."""
    largest = good.groupBy("label", "length").count().orderBy(F.desc("count")).first()
    if largest is None or largest["count"] <= BLOCK:
        return 0
    some = good.where((F.col("label") == F.lit(largest["label"])) & (F.col("length") == largest["length"])).select("v").limit(BLOCK)
    vectors = _matrix(some.toArrow()["v"])
    # Vectors that share a direction are parted less often.
    usual = _same_side(((vectors.sum(axis=0) ** 2).sum() / len(vectors) - 1) / (len(vectors) - 1))
    return min(range(63), key=lambda k: tables_for(k) * max(1, 2 * largest["count"] / BLOCK * usual**k))


def _best(edges: DataFrame) -> DataFrame:
    """Each vector's list: its NEIGHBOURS nearest."""
    pairs = edges.groupBy("a", "b").agg(F.max("cosine").alias("cosine"))
    lists = pairs.groupBy("a").agg(F.slice(F.sort_array(F.collect_list(F.struct("cosine", "b")), False), 1, NEIGHBOURS).alias("l"))
    return stored(lists.select("a", F.explode("l").alias("e")).select("a", F.col("e.b").alias("b"), F.col("e.cosine").alias("cosine")), "graph")


def usable_vector(v: Column) -> Column:
    """Whether a vector has a direction: no null or non-finite component, and not all zero."""
    fine = F.forall(v, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return F.coalesce(fine & F.exists(v, lambda x: x != 0), F.lit(False))


def embedding_duplicates(rows: DataFrame, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for each row.

    Vectors of equal label and length are linked from a cosine of SIMILARITY.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the
    smallest id that links reach and ``kept`` marks its row.  A null label, id or
    vector, a vector of zeros, or one with a null or non-finite component links
    with nothing.  Rows that repeat an id count as one vector, the first in the
    order of their components.
    """
    all_rows = rows.select(F.col(id).cast("bigint").alias("id"), F.col(vector).cast("array<double>").alias("v"), F.col(label).alias("label"))
    good = all_rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable_vector(F.col("v")))
    good = good.groupBy("id").agg(F.min(F.struct("label", "v")).alias("m")).select("id", "m.*", F.size("m.v").alias("length"))
    # Two hashes that start apart tell different vectors apart.
    marked = good.withColumns({f"h{k}": F.xxhash64(F.lit(k), "v") for k in range(2)})
    good, same = stored(marked, "vectors"), ["label", "length", "h0", "h1"]
    twins = stored(good.groupBy(*same).agg(F.min("id").alias("first"), F.count("*").alias("copies")), "twins")
    stands_for = stored(good.select("id", *same).join(twins, same).select("id", "first", "copies"), "members")
    own = stands_for.where("id = first").select("id", "copies")
    good = stored(good.drop("h0", "h1").join(own, "id"), "vectors")
    n_bits = _planes(good)
    n_tables, drawn = tables_for(n_bits), {}

    @F.arrow_udf("array<bigint>")
    def sides(vectors: pa.Array) -> pa.Array:
        """Which side of each hyperplane a vector is on, as one number a table."""
        out = []
        for v in vectors:
            x = np.asarray(v.values)
            if len(x) not in drawn:
                drawn[len(x)] = np.random.default_rng(len(x)).standard_normal((n_tables * n_bits, len(x)))
            out.append(((drawn[len(x)] @ x > 0).reshape(n_tables, n_bits) @ (1 << np.arange(n_bits))).astype(np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    hashed = good.select("*", F.posexplode(sides("v") if n_bits else F.array_repeat(F.lit(0).cast("bigint"), 1)).alias("table", "side"))
    blocks = _blocks(hashed, "label", "length", "table", "side")
    found = stored(blocks.groupBy("label", "length", "table", "side", "block").applyInArrow(_nearest, _EDGES), "near")
    graph, joins, size = _best(found.where("not joins")), found.where("joins").select("a", "b"), (-1, 0)
    vectors = good.select("id", "v", "copies")
    while True:
        both = graph.union(graph.select("b", "a", "cosine"))
        # Lists only lose neighbours to closer ones, so neither count ever falls.
        before, size = size, tuple(graph.agg(F.count("*"), F.count_if(F.col("cosine") >= SIMILARITY)).first())
        if size == before or not size[0]:
            break
        around = both.select(F.col("a").alias("centre"), F.col("b").alias("id")).union(both.select(F.col("a").alias("centre"), F.col("a").alias("id")))
        members = _blocks(around.distinct(), "centre").join(vectors.select("id", "v"), "id")
        found = stored(members.groupBy("centre", "block").applyInArrow(_nearest, _EDGES), "near")
        graph = _best(both.union(found.where("not joins").drop("joins")))
        joins = joins.union(found.where("joins").select("a", "b"))

    groups = components(graph.where(F.col("cosine") >= SIMILARITY).select("a", "b").union(joins))
    placed = stored(groups.join(vectors, "id"), "placed")
    # Small components share a block; a large one is dealt into blocks, each of which asks each.
    sizes = placed.groupBy("component").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("parts"))
    dealt = placed.join(stored(sizes, "sizes"), "component").withColumn("own", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    packs = max(1, placed.count() // BLOCK)
    dealt = dealt.withColumn("pack", F.when(F.col("parts") > 1, F.col("component")).otherwise(F.pmod(F.xxhash64("component"), F.lit(packs))))
    dealt = dealt.select("*", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other"))
    asking = dealt.select("pack", "parts", F.col("own").alias("i"), F.col("other").alias("j"), "id", "component", "copies", "v", F.lit(True).alias("asks"))
    asked = dealt.select("pack", "parts", F.col("other").alias("i"), F.col("own").alias("j"), "id", "component", "copies", "v", F.lit(False).alias("asks"))
    counted = asking.union(asked).withColumn("length", F.size("v")).groupBy(F.col("parts") > 1, "length", "pack", "i", "j")
    counted = counted.applyInArrow(_count_links, "id bigint, links bigint").groupBy("id").agg(F.sum("links").alias("links"))
    found = stored(counted.join(groups, "id").withColumnRenamed("id", "first"), "found")
    # A vector also links with its copies.
    found = stands_for.join(found, "first", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"), F.coalesce("component", "first").alias("component")
    )
    component = F.coalesce("component", "id")
    return all_rows.select("id").join(found, "id", "left").select(
        F.col("id").alias(id), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def audit_recall(rows: DataFrame, result: DataFrame, every: int = 50, id: str = "vec_id", vector: str = "embedding", label: str = "label") -> float:
    """Share of the true links of every ``every``-th vector that ``result`` counts, by comparing these with all rows."""
    usable = rows.where(usable_vector(F.col(vector)) & F.col(label).isNotNull())
    asked = usable.where(F.col(id) % every == 0).select(F.col(id).alias("q"), F.col(label).alias("l"), F.col(vector).alias("w"))
    dot = F.aggregate(F.zip_with(vector, "w", lambda x, y: x.cast("double") * y), F.lit(0.0), lambda s, x: s + x)

    def norm(c: str) -> Column:
        return F.sqrt(F.aggregate(c, F.lit(0.0), lambda s, x: s + x.cast("double") * x))

    pairs = usable.join(asked, (F.col(label) == F.col("l")) & (F.col(id) != F.col("q")))
    true = pairs.where(dot / norm(vector) / norm("w") >= SIMILARITY).count()
    counted = result.where(F.col(id) % every == 0).agg(F.sum("n_links")).first()[0]
    return counted / true if true else 1.0
