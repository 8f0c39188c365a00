"""The source mix on rows made up for the tests."""

from __future__ import annotations

import collections
import os
import re

import pytest
from pyspark.sql import functions as F

from supportlens.llm import jobs, source_mix

SCHEMA = "doc_id bigint, text string, source string, size string"


def _docs(spark, rows):
    """An extra column bears a name that the operator uses itself."""
    return spark.createDataFrame([(*r, "extra") for r in rows], SCHEMA)


def _words(doc: int, n: int) -> str:
    return " \t".join(f"w{doc}_{k}" for k in range(n)) + "\n"


ROWS = [
    *[(k, _words(k, 40 + 7 * k), "web") for k in range(60)],
    *[(100 + k, _words(k, 30), "books") for k in range(9)],
    *[(200 + k, _words(k, 90), None) for k in range(30)],
    (300, _words(300, 9000), "code"), (301, "", "code"), (302, None, "code"), (303, " \n", "blank"), (None, _words(5, 50), "web"),
    (3, _words(3, 61), "web"), (3, _words(3, 61), "web"),
]


def _brute_targets(sizes: dict) -> dict:
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    left, target, open_ = 1.5 * sum(sizes.values()), {}, set(names)
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if weight[s] * level > 2 * sizes[s]}
        if not full:
            target |= {s: weight[s] * level for s in open_}
            break
        target |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("size", [1, 2, 3, 10, 97, 1000])
def test_permutation_hits_every_place_once(spark, size):
    rows = spark.range(size).select(*[source_mix.permuted(F.col("id"), F.lit(size), seed).alias(str(seed)) for seed in (1, 2)]).collect()
    first, second = ([r[k] for r in rows] for k in (0, 1))
    assert sorted(first) == sorted(second) == list(range(size))
    assert size < 50 or first != second


def test_mix_meets_targets_and_repeats_itself(spark):
    placed = source_mix.placed_documents(_docs(spark, ROWS))
    mixed = source_mix.mix_sources(placed, block_words=16, shard_blocks=50)
    sizes = collections.Counter()
    for _, text, source in ROWS:
        sizes[source] += len((text or "").split())
    rows = placed.collect()
    assert len(rows) == len(ROWS)
    want = _brute_targets(sizes)
    assert {r["source"]: r["target"] for r in rows} == pytest.approx(want)

    name = {r["source_no"]: r["source"] for r in rows}
    parts = mixed.collect()
    taken = collections.Counter()
    by_document, slots = collections.Counter(), {}
    for p in parts:
        taken[name[p["source_no"]]] += p["words"]
        by_document[p["source_no"], p["start"]] += p["words"]
        slots.setdefault((p["shard"], p["slot"]), []).append(p["words"])
    assert all(abs(taken[s] - want[s]) <= 16 for s in want)
    size = {(r["source_no"], r["start"]): r["size"] for r in rows if r["size"]}
    assert all(n <= 2 * size[k] for k, n in by_document.items())
    assert max(map(sum, slots.values())) == 16 and len(slots) == len(set(slots))
    assert {slot for _, slot in slots} == set(range(50))

    again = source_mix.placed_documents(_docs(spark, ROWS[::-1]).repartition(5))
    same = source_mix.mix_sources(again, block_words=16, shard_blocks=50).select(*mixed.columns)
    assert collections.Counter(same.collect()) == collections.Counter(parts)


def test_shards_hold_every_source_in_its_share(spark):
    rows = [(k, _words(k, 500), "abc"[k % 3]) for k in range(120)]
    mixed = source_mix.mix_sources(source_mix.placed_documents(_docs(spark, rows)), block_words=10, shard_blocks=1500)
    counts = collections.Counter((r["shard"], r["source_no"]) for r in mixed.select("shard", "slot", "source_no").distinct().collect())
    # 9,000 blocks in six shards; a source with a share p has about 1500 p in each, give or take its deviation.
    totals = collections.Counter()
    for (_, source), n in counts.items():
        totals[source] += n
    for (_, source), n in counts.items():
        p = totals[source] / 9000
        assert abs(n - 1500 * p) < 5 * (1500 * p * (1 - p)) ** 0.5


def test_mixed_texts_are_the_packed_words(spark):
    docs = _docs(spark, ROWS)
    mixed = source_mix.mix_sources(source_mix.placed_documents(docs), block_words=16, shard_blocks=50)
    texts = source_mix.mixed_texts(mixed, docs).collect()
    assert len(texts) == mixed.select("shard", "slot").distinct().count()
    words = collections.Counter(w for r in texts for w in r["text"].split(" "))
    possible = {w for _, text, _ in ROWS for w in (text or "").split()}
    assert set(words) <= possible and sum(words.values()) == mixed.agg(F.sum("words")).first()[0]
    # Words of one document follow each other as in its text.
    for r in texts:
        own = [tuple(map(int, re.match(r"w(\d+)_(\d+)", w).groups())) for w in r["text"].split(" ")]
        assert all(b in ((a[0], a[1] + 1), (b[0], 0)) for a, b in zip(own, own[1:]))


def test_empty_table(spark):
    docs = _docs(spark, [])
    placed = source_mix.placed_documents(docs)
    mixed = source_mix.mix_sources(placed)
    assert placed.count() == mixed.count() == source_mix.mixed_texts(mixed, docs).count() == 0


def test_report_of_a_folder(spark, tmp_path):
    _docs(spark, ROWS).drop("size").write.parquet(os.path.join(tmp_path, "documents.parquet"))
    rows = jobs.document_mix(spark, str(tmp_path)).collect()
    assert collections.Counter(r["doc_id"] for r in rows) == collections.Counter(r[0] for r in ROWS)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    code = next(r for r in rows if r["doc_id"] == 300)
    assert code["size"] == code["source_size"] == 9000 and abs(code["taken"] - code["target"]) <= source_mix.BLOCK_WORDS
