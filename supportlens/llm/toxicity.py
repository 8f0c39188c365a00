"""Toxicity scores by nearest labelled examples.

Examples are labelled texts as TF-IDF vectors over the words that tell the two
labels apart.  A text's nearest examples by exact cosine vote, each with its
squared cosine.  The examples lie in an inverted index in blocks; a block whose
largest weights cannot reach the nearest examples found so far is skipped.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm.shared import stored

#: At most this many labelled rows are learned from; beyond, those of the smallest hashed ids.
MOST_EXAMPLES = 20_000
#: How far from chance a word's share of toxic examples must lie (chi-square, one degree of freedom).
LEAST_CHI_SQUARE = 60.0
#: At most this many words, those farthest from chance.
MOST_TERMS = 5_000
#: Voting neighbours, and the weight of the examples' overall rate among the votes.
NEIGHBOURS, PRIOR_WEIGHT = 15, 0.5
#: Examples in one block of the index.
BLOCK = 128

_WORD = re.compile(r"\w+")


class Example(NamedTuple):
    id: int
    label: int
    terms: dict[int, int]


class NeighbourIndex:
    """Exact top-k cosine search over a bounded set of examples."""

    def __init__(self, terms: dict[str, int], examples: list[Example]):
        frequency = Counter(t for e in examples for t in e.terms)
        self.terms = terms
        self.idf = {t: math.log((1 + len(examples)) / (1 + frequency[t])) + 1 for t in terms.values()}
        blank = [e.label for e in examples if not e.terms]
        self.rate = (sum(e.label for e in examples) + 1) / (len(examples) + 2)
        #: Of texts without any of the words.
        self.blank_rate = (sum(blank) + self.rate) / (len(blank) + 1)
        # Like examples side by side make blocks that differ in what they hold.
        self.examples = sorted((e for e in examples if e.terms), key=lambda e: (sorted(e.terms), e.id))
        n_blocks = -(-len(self.examples) // BLOCK)
        self.highest = np.zeros((len(terms), n_blocks), np.float32)
        self.postings: dict[tuple[int, int], tuple[list[int], list[float]]] = {}
        for k, e in enumerate(self.examples):
            for t, w in self.weights(e.terms).items():
                at, values = self.postings.setdefault((t, k // BLOCK), ([], []))
                at.append(k % BLOCK)
                values.append(w)
                self.highest[t, k // BLOCK] = max(self.highest[t, k // BLOCK], np.float32(w))
        self.postings = {k: (np.array(a), np.array(v)) for k, (a, v) in self.postings.items()}
        self.known: dict[tuple, tuple[float, list[tuple[int, int, float]]]] = {}

    def count(self, text: str) -> dict[int, int]:
        """How often each of the index's words is in a text."""
        found = Counter(map(self.terms.get, _WORD.findall(text.lower())))
        found.pop(None, None)
        return dict(found)

    def weights(self, counts: dict[int, int]) -> dict[int, float]:
        raw = {t: (1 + math.log(n)) * self.idf[t] for t, n in counts.items()}
        length = math.sqrt(sum(w * w for w in raw.values()))
        return {t: w / length for t, w in raw.items()}

    def nearest(self, counts: dict[int, int], k: int) -> list[tuple[float, int]]:
        """The k examples of highest cosine (and place in the index), best first; ties go to the earlier place."""
        query = self.weights(counts)
        bounds = np.array([*query.values()]) @ self.highest[[*query]]
        best: list[tuple[float, int]] = []
        for block in np.argsort(-bounds, kind="stable").tolist():
            if bounds[block] <= 0 or len(best) == k and bounds[block] < -best[-1][0] - 1e-6:
                break
            scores = np.zeros(BLOCK)
            for t, w in query.items():
                if (posting := self.postings.get((t, block))) is not None:
                    scores[posting[0]] += w * posting[1]
            at = np.flatnonzero(scores)
            best = sorted([*best, *zip((-scores[at]).round(12).tolist(), (at + block * BLOCK).tolist(), strict=True)])[:k]
        return [(-s, e) for s, e in best]

    def score(self, text: str) -> tuple[float, list[tuple[int, int, float]]]:
        """Score from 0 to 1, and the three nearest examples as (id, label, cosine)."""
        counts = self.count(text)
        if not counts:
            return self.blank_rate, []
        key = tuple(sorted(counts.items()))
        if key not in self.known:
            near = [(self.examples[e], s) for s, e in self.nearest(counts, NEIGHBOURS)]
            weight = sum(s * s for _, s in near)
            toxic = sum(s * s for e, s in near if e.label)
            score = (toxic + PRIOR_WEIGHT * self.rate) / (weight + PRIOR_WEIGHT)
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[key] = score, [(e.id, e.label, s) for e, s in near[:3]]
        return self.known[key]


def learn(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "toxic") -> NeighbourIndex:
    """An index of at most MOST_EXAMPLES labelled texts.

    Rows of ``labels`` with a null id or a label other than 0 and 1 are left out;
    an id with both labels counts as 1.  Equal texts count once.  Without any
    labelled text the index is empty and every score is one half.
    """
    labelled = labels.where(F.col(label).isin(0, 1) & F.col(id).isNotNull()).groupBy(F.col(id).alias("_id"))
    labelled = labelled.agg(F.max(label).cast("int").alias("_label")).orderBy(F.xxhash64("_id"), "_id").limit(MOST_EXAMPLES)
    rows = docs.select(F.col(id).cast("bigint").alias("_id"), F.coalesce(F.col(text), F.lit("")).alias("t"))
    # The broadcast side has MOST_EXAMPLES rows of two numbers at most.
    rows = rows.join(F.broadcast(labelled), "_id").select("_id", "_label", "t")
    rows = stored(rows.mapInArrow(_count_words, "id bigint, label int, same binary, words map<string,int>"), "examples")
    examples = rows.groupBy("same").agg(F.min_by(F.struct("id", "label", "words"), "id").alias("e")).select("e.*")
    totals = {r[0]: r[1] for r in examples.groupBy("label").count().collect()}
    n1, n0 = totals.get(1, 0), totals.get(0, 0)
    n = n1 + n0
    by_word = examples.select("label", F.explode("words").alias("w", "times")).groupBy("w")
    by_word = by_word.agg(F.sum("label").cast("double").alias("a"), F.sum(1 - F.col("label")).cast("double").alias("b"))
    a, b = F.col("a"), F.col("b")
    spread = (a + b) * (n - a - b) * n1 * n0
    chosen = by_word.where(spread > 0).withColumn("chi", n * (a * (n0 - b) - b * (n1 - a)) ** 2 / spread)
    chosen = chosen.where((F.col("chi") >= LEAST_CHI_SQUARE) & (a + b >= 5)).orderBy(F.desc("chi"), "w").limit(MOST_TERMS)
    terms = {r["w"]: k for k, r in enumerate(chosen.collect())}
    own = F.map_filter("words", lambda w, _: w.isin(*terms)) if terms else F.create_map().cast("map<string,int>")
    found = [Example(i, y, {terms[w]: k for w, k in ws.items()}) for i, y, ws in examples.select("id", "label", own).collect()]
    return NeighbourIndex(terms, found)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each word is in each text, and a digest that equal texts share."""
    for batch in batches:
        texts = [t.lower() for t in batch.column(2).to_pylist()]
        words = pa.array([list(Counter(_WORD.findall(t)).items()) for t in texts], pa.map_(pa.string(), pa.int32()))
        same = pa.array([hashlib.blake2b(t.encode(), digest_size=16).digest() for t in texts], pa.binary())
        yield pa.record_batch([batch.column(0), batch.column(1), same, words], names=["id", "label", "same", "words"])


def score_toxicity(docs: DataFrame, index: NeighbourIndex, text: str = "text") -> DataFrame:
    """Add ``toxicity`` (0 to 1, higher: label 1 is likelier) and ``evidence``, the
    nearest examples, from each whole text alone.  A null text counts as empty;
    texts without a word of the index get the rate of such examples.  Columns of
    these names that the input has already are replaced."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    near = pa.list_(pa.struct([("id", pa.int64()), ("label", pa.int32()), ("cosine", pa.float64())]))

    @F.arrow_udf("score double, evidence array<struct<id:bigint,label:int,cosine:double>>")
    def judge(texts: pa.Array) -> pa.Array:
        found = [shared.value.score(t.as_py()) for t in texts]
        evidence = [[{"id": i, "label": y, "cosine": s} for i, y, s in e] for _, e in found]
        return pa.StructArray.from_arrays([pa.array([s for s, _ in found], pa.float64()), pa.array(evidence, near)], ["score", "evidence"])

    judged = docs.withColumn("evidence", judge(F.coalesce(F.col(text), F.lit(""))))
    return judged.withColumns({"toxicity": F.col("evidence")["score"], "evidence": F.col("evidence")["evidence"]})
