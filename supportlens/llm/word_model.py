"""Scores of texts by a masked language model over words.

A small network gives each word of a text its probability from the two words on
either side.  The most frequent words of the corpus are told apart, each with
weights of its own; rarer ones share those of a class by their hash, in which all
count alike.  A word's probability is that of the turns on its way through a
Huffman tree of words, so all words compete and yet few weights are read for each.
Each task trains on its own part of the corpus; their networks are averaged.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm import shingles
from supportlens.llm.shared import stored

#: Words with weights of their own, and bits of the hash that tells the classes of others.
KNOWN, CLASS_BITS = 50_000, 14
#: Places of the words that predict one, and the network's hidden units, of which the first is always 1.
PLACES, HIDDEN = (-2, -1, 1, 2), 16
REACH = max(PLACES)
BATCH, RATE = 4096, 0.2
#: The nodes of the tree that most words pass, which are computed for all words at once.
TOP = 48


class Vocabulary(NamedTuple):
    """Known words' hashes in order; ids are places in them, then come the classes.

    ``log_share`` is a word's share of its id.  A word's way through the tree is a turn, 1 or
    -1, at each node: those at the last TOP nodes are in ``top``, 0 where it doesn't pass, and
    from ``starts`` of its id on, ``nodes`` and ``turns`` hold the others.
    """

    words: np.ndarray
    log_share: np.ndarray
    top: np.ndarray
    starts: np.ndarray
    nodes: np.ndarray
    turns: np.ndarray
    #: By node, the log of how much more often words take the turn 1.
    odds: np.ndarray

    def ids(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return _class(words)
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[at] == words, at, len(self.words) + _class(words))


def _class(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - CLASS_BITS)).astype(np.int64)


def vocabulary(words: np.ndarray, counts: np.ndarray, class_counts: np.ndarray, class_words: np.ndarray) -> Vocabulary:
    """Place known words and classes in a tree by how often they occur.  ``class_words`` is
    the number of different words in each class; a word never met counts as one more."""
    order = np.argsort(words)
    counts = np.concatenate([counts[order], class_counts]).tolist()
    n = len(counts)
    parent, turn, odds = np.zeros(2 * n - 1, np.int64), np.ones(2 * n - 1, np.int8), np.zeros(n - 1)
    heap = [(count, k) for k, count in enumerate(counts)]
    heapq.heapify(heap)
    for node in range(n - 1):
        (less, a), (more, b) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[a, b]], turn[a], odds[node] = n + node, -1, np.log((more + 0.5) / (less + 0.5))
        heapq.heappush(heap, (less + more, n + node))
    leaf, at, steps = np.arange(n), np.arange(n), []
    while len(leaf):
        steps.append((leaf, parent[at] - n, turn[at]))
        above = parent[at] < 2 * n - 2
        leaf, at = leaf[above], parent[at][above]
    leaf, nodes, turns = (np.concatenate(column) for column in zip(*steps, strict=True))
    # Nodes are made from the rarest to the root.
    is_top = nodes >= n - 1 - TOP
    top = np.zeros((n, TOP), np.int8)
    top[leaf[is_top], nodes[is_top] - (n - 1 - TOP)] = turns[is_top]
    leaf, nodes, turns = leaf[~is_top], nodes[~is_top], turns[~is_top]
    order_of_leaves = np.argsort(leaf, kind="stable")
    starts = np.concatenate([[0], np.cumsum(np.bincount(leaf, minlength=n))])
    log_share = np.concatenate([np.zeros(len(words)), -np.log(class_words + 1)])
    return Vocabulary(words[order], log_share, top, starts, nodes[order_of_leaves], turns[order_of_leaves], odds)


class Network:
    """Predicts words from those around them; the id after the last stands beyond a text's ends.

    The rows of ``weights`` belong to the words around, the places, and the nodes of the tree.
    """

    def __init__(self, known: Vocabulary, weights: np.ndarray | None = None):
        self.known, n = known, len(known.log_share)
        if weights is None:
            weights = np.zeros((2 * n + len(PLACES), HIDDEN), np.float32)
            weights[: n + 1] = np.random.default_rng(7).standard_normal((n + 1, HIDDEN)) * 0.3
            weights[n + 1 : n + 1 + len(PLACES)] = np.random.default_rng(8).standard_normal((len(PLACES), HIDDEN))
            weights[n + 1 + len(PLACES) :, 0] = known.odds
        self.weights = weights
        self.words, self.places, self.tree = np.split(weights, [n + 1, n + 1 + len(PLACES)])

    def hidden(self, window: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The window's words; then for those within REACH of neither end, where words stand, and their hidden units."""
        words, at = self.words.take(window, axis=0), np.flatnonzero(window[REACH:-REACH] < len(self.words) - 1)
        n = len(window) - 2 * REACH
        hidden = np.tanh(sum(words[_beside(p, n)] * place for p, place in zip(PLACES, self.places, strict=True)))
        hidden[:, 0] = 1
        return words, at, hidden.take(at, axis=0)

    def ways(self, hidden: np.ndarray, target: np.ndarray) -> tuple[np.ndarray, ...]:
        """The turns to the targets at the top nodes, and how much less likely than the other turn each
        is; then for all further steps the node and its weights, the turn, its target, the target's
        hidden units, and the same."""
        top = self.known.top.take(target, axis=0).astype(np.float32)
        lengths = self.known.starts[target + 1] - self.known.starts[target]
        first = np.cumsum(lengths) - lengths
        at = np.arange(lengths.sum()) + np.repeat(self.known.starts[target] - first, lengths)
        node, turn, owner = self.known.nodes.take(at), self.known.turns.take(at), np.repeat(np.arange(len(target)), lengths)
        weights = self.tree.take(node, axis=0)
        units = hidden.take(owner, axis=0)
        lean = (units * weights) @ np.ones(HIDDEN, np.float32) * turn
        return top, _against((hidden @ self.tree[-TOP:].T) * top), node, weights, turn, owner, units, _against(lean)

    def log_probability(self, window: np.ndarray) -> np.ndarray:
        """Of each word that is within REACH of neither end of the window."""
        _, at, hidden = self.hidden(window)
        top, against, _, _, _, owner, _, further = self.ways(hidden, window[REACH:-REACH].take(at))
        against *= np.abs(top, out=top)
        against += 1
        total = np.log(against, out=against).sum(axis=1)
        return -total - np.bincount(owner, np.log(1 + further), len(total))


def _beside(place: int, n: int) -> slice:
    return slice(REACH + place, REACH + place + n)


# These work in place, as new arrays of this size cost more than the sums.
def _against(lean: np.ndarray) -> np.ndarray:
    lean = np.negative(lean, out=lean)
    return np.exp(np.minimum(lean, np.float32(80), out=lean), out=lean)


def _error(against: np.ndarray, turn: np.ndarray) -> np.ndarray:
    against /= 1 + against
    against *= turn
    return against


class Training:
    """Fits a network by steps that get smaller for weights that have moved much (AdaGrad)."""

    def __init__(self, known: Vocabulary):
        self.network = Network(known)
        self.moved = np.ones_like(self.network.weights)
        #: How often each row of the weights was used.
        self.used = np.zeros(len(self.moved), np.int64)

    def learn(self, window: np.ndarray) -> None:
        network = self.network
        words, at, hidden = network.hidden(window)
        top, against, node, weights, turn, owner, units, further = network.ways(hidden, window[REACH:-REACH].take(at))
        top_error, error = _error(against, top), _error(further, turn)
        back = top_error @ network.tree[-TOP:] + _summed(owner, _scaled(weights, error), len(hidden))
        slope = np.zeros((len(window) - 2 * REACH, HIDDEN), np.float32)
        slope[at] = back * (1 - hidden * hidden)

        around, places = np.zeros_like(words), np.zeros_like(network.places)
        for k, p in enumerate(PLACES):
            beside = _beside(p, len(slope))
            around[beside] += slope * network.places[k]
            places[k] = np.einsum("ij,ij->j", slope, words[beside])
        n = len(network.words)
        passed = np.ones(len(top), np.float32) @ np.abs(top, out=top)
        self._move(np.arange(len(self.used) - TOP, len(self.used)), top_error.T @ hidden, passed.astype(np.int64))
        self._move(np.arange(n, n + len(PLACES)), places, len(hidden))
        self._move_each(0, window, around)
        self._move_each(n + len(PLACES), node, _scaled(units, error))

    def _move_each(self, start: int, rows: np.ndarray, slopes: np.ndarray) -> None:
        """Move rows, counted from ``start``, that may repeat by the sums of their slopes."""
        used = np.bincount(rows, minlength=1)
        found = np.flatnonzero(used > 0)
        place = np.zeros(len(used), np.int64)
        place[found] = np.arange(len(found))
        self._move(start + found, _summed(place.take(rows), slopes, len(found)), used.take(found))

    def _move(self, rows: np.ndarray, slope: np.ndarray, used: np.ndarray | int) -> None:
        # Numpy's take is several times quicker than an index here.
        self.used[rows] += used
        moved = self.moved.take(rows, axis=0)
        moved += slope * slope
        self.moved[rows] = moved
        slope *= RATE
        slope /= np.sqrt(moved, out=moved)
        slope += self.network.weights.take(rows, axis=0)
        self.network.weights[rows] = slope


def _scaled(rows: np.ndarray, by: np.ndarray) -> np.ndarray:
    return np.einsum("i,ij->ij", by, rows)


def _summed(place: np.ndarray, rows: np.ndarray, n: int) -> np.ndarray:
    """The sum of the rows at each of n places.  Two hidden units are added at once, as the parts of a complex number."""
    sums = np.zeros((HIDDEN // 2, n), np.complex64)
    for total, units in zip(sums, rows.view(np.complex64).T, strict=True):
        np.add.at(total, place, units)
    return np.ascontiguousarray(sums.T).view(np.float32)


def _hashed_words(batches: Iterator[pa.RecordBatch], text: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for batch in batches:
        for piece in shingles.pieces(batch, text):
            yield shingles.word_hashes(*shingles.text_bytes(piece.column(text)))


def _windows(ids: np.ndarray, starts: np.ndarray, beyond: int) -> Iterator[np.ndarray]:
    """The texts' words with REACH times ``beyond`` around each text, in pieces that overlap by what their ends need."""
    text = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    padded = np.full(len(ids) + REACH * len(starts), beyond)
    padded[np.arange(len(ids)) + REACH * (text + 1)] = ids
    for k in range(0, len(padded) - 2 * REACH, BATCH):
        window = padded[k : k + BATCH + 2 * REACH]
        if (window[REACH:-REACH] != beyond).any():
            yield window


class WordModel(NamedTuple):
    vocabulary: Vocabulary
    weights: np.ndarray


def _vocabulary_of(texts: DataFrame) -> Vocabulary:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, _ in _hashed_words(batches, 0):
            met, n = np.unique(words, return_counts=True)
            yield pa.record_batch([pa.array(met.view(np.int64)), pa.array(n)], names=["word", "n"])

    counts = stored(texts.mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")), "words")
    known = counts.orderBy(F.desc("n"), "word").limit(KNOWN).toArrow()
    words, n = known["word"].to_numpy().view(np.uint64), known["n"].to_numpy()
    classes = counts.groupBy(F.shiftrightunsigned("word", 64 - CLASS_BITS).alias("class")).agg(F.sum("n").alias("n"), F.count("*").alias("words"))
    classes = classes.toArrow()
    totals = np.zeros((2, 1 << CLASS_BITS), np.int64)
    totals[:, classes["class"].to_numpy()] = classes["n"].to_numpy(), classes["words"].to_numpy()
    # What is left of the classes without the known words.
    np.subtract.at(totals[0], _class(words), n)
    np.subtract.at(totals[1], _class(words), 1)
    return vocabulary(words, n, *totals)


def train(docs: DataFrame, text: str = "text") -> WordModel:
    """Learn from every word of every text.

    Gathers the known words, the classes' counts and the averaged weights, whose
    size does not depend on the corpus.  A row of weights is averaged over the tasks
    by how often each used it.
    """
    texts = docs.select(text)
    known = _vocabulary_of(texts)
    units = [f"u{k}" for k in range(HIDDEN)]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training = Training(known)
        for words, starts in _hashed_words(batches, 0):
            for window in _windows(known.ids(words), starts, len(known.log_share)):
                training.learn(window)
        rows = np.flatnonzero(training.used)
        used = training.used[rows]
        sums = training.network.weights[rows].astype(np.float64) * used[:, None]
        yield pa.record_batch([pa.array(rows), pa.array(used), *map(pa.array, sums.T)], names=["row", "used", *units])

    parts = texts.mapInArrow(fit, ", ".join(["row bigint, used bigint", *(f"{u} double" for u in units)]))
    sums = parts.groupBy("row").agg(*[F.sum(c).alias(c) for c in ("used", *units)]).toArrow()
    weights = Network(known).weights
    weights[sums["row"].to_numpy()] = np.stack([sums[u].to_numpy() for u in units], axis=1) / sums["used"].to_numpy()[:, None]
    return WordModel(known, weights)


def score_texts(docs: DataFrame, model: WordModel, text: str = "text") -> DataFrame:
    """Add ``n_words``, ``log_likelihood``, the sum over the words of the log-probability
    of each given its neighbours, and ``mean_log_likelihood``, which compares texts of
    different length.  A null or blank text has no words, a sum of 0 and a null mean.
    Columns of these names that the input has already are replaced."""

    @F.arrow_udf("n bigint, score double")
    def score(texts: pa.Array) -> pa.Array:
        known, network, n, total = model.vocabulary, Network(*model), [], []
        for words, starts in _hashed_words([pa.record_batch([texts], names=["text"])], 0):
            ids = known.ids(words)
            value = np.concatenate([np.zeros(0), *map(network.log_probability, _windows(ids, starts, len(known.log_share)))])
            sums = np.concatenate([[0.0], np.cumsum(value + known.log_share[ids])])
            n.append(np.diff(starts))
            total.append(sums[starts[1:]] - sums[starts[:-1]])
        columns = [pa.array(np.concatenate(n).astype(np.int64)), pa.array(np.concatenate(total))]
        return pa.StructArray.from_arrays(columns, ["n", "score"])

    scored = docs.withColumn("n_words", score(F.coalesce(F.col(text), F.lit(""))))
    n, total = F.col("n_words")["n"], F.col("n_words")["score"]
    return scored.withColumns({"log_likelihood": total, "mean_log_likelihood": F.when(n > 0, total / n), "n_words": n})
