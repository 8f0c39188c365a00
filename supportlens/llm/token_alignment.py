"""Which tokens of two tokenizers stand for the same text.

A text is cut at single spaces between words, which tokens of neither side cross.  A
word's tokens don't depend on the words around it, so each worker runs both tokenizers
over a word when it first meets it and remembers the ids.  The tokens of many texts are
then aligned at once by where they end.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.llm.byte_bpe import PIECES, byte_letters
from supportlens.llm.shared import stored
from supportlens.llm.shingles import pieces

#: Bytes, about, of the words that a worker remembers before it starts afresh.
REMEMBERED = 240 << 20
#: Texts are aligned in runs of about so many bytes.
RUN_BYTES = 1 << 19

#: How the second tokenizer writes a space in its pieces.
_SPACE_MARK = "▁"

#: A single space between two words.
_GAP = re.compile(r" (?<=\S )(?=\S)")

_SCHEMA = """`row` bigint, id bigint, n_a bigint, n_b bigint, n_groups bigint, groups string,
    links array<struct<a:int,b:int,n:int>>"""


def _piece_bytes(model: sentencepiece.SentencePieceProcessor, i: int) -> bytes:
    piece = model.id_to_piece(i)
    return bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace(_SPACE_MARK, " ").encode()


class Aligner:
    """Aligns the tokens of a byte-level BPE (a) with those of a piece model (b)."""

    def __init__(self, definition: str, model: bytes):
        parsed, letters = json.loads(definition), byte_letters()
        special = {t["content"] for t in parsed["added_tokens"]}
        # Ids rise in the order of merges, so they serve as ranks.
        ranks = {bytes(map(letters.__getitem__, token)): i for token, i in parsed["model"]["vocab"].items() if token not in special}
        self.encoder = tiktoken.Encoding("bytes", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids_b = range(self.pieces.get_piece_size())
        self.bytes_b = [_piece_bytes(self.pieces, i) for i in ids_b]
        #: Whether some piece of b goes on after a word's end, so that texts can't be cut into words.
        self.crossing = any(_SPACE_MARK in self.pieces.id_to_piece(i).lstrip(_SPACE_MARK) for i in ids_b)
        #: Above all ids of both sides.
        self.size = max(len(ids_b), *(i + 1 for i in ranks.values()))
        self.lengths_a, self.lengths_b = np.zeros(self.size, np.int64), np.zeros(self.size, np.int64)
        self.lengths_a[list(ranks.values())] = list(map(len, ranks))
        self.lengths_b[: len(ids_b)] = list(map(len, self.bytes_b))
        #: Every id with each mark that can follow it in a list of groups.
        self.names = pa.array([f"{i}{mark}" for mark in (",", "|", ";", "") for i in range(self.size)])
        #: Both sides' ids, four bytes each, of the words met so far, and about how many bytes that takes.
        self.known: dict[str, tuple[bytes, bytes] | None] = {}
        self.held = 0

    def learn(self, words: Iterable[str]) -> None:
        """Encode new words; None stands for one that side b's tokens don't spell."""
        words = list(words)
        # One tokenizer after the other is quicker than turn by turn.
        ids_a = [self.encoder.encode_ordinary(" " + w) for w in words]
        ids_b = self.pieces.encode(words, num_threads=1)
        for word, a, b in zip(words, ids_a, ids_b):
            # Side a has a token for every byte, so it spells any text.
            spelt = b"".join([self.bytes_b[i] for i in b]) == b" " + word.encode()
            self.known[word] = (array("i", a).tobytes(), array("i", b).tobytes()) if spelt else None
        self.held += sum(map(len, words)) * 8 + len(words) * 300

    def encode(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Both sides' ids of each text, four bytes each; none where side b's tokens don't spell
        a space and the text."""
        cut = [([t] if self.crossing else _GAP.split(t)) if t else [] for t in texts]
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        self.learn(set(chain.from_iterable(cut)).difference(self.known))
        found = [list(map(self.known.__getitem__, words)) for words in cut]
        return [(b"", b"") if not ids or None in ids else tuple(map(b"".join, zip(*ids))) for ids in found]

    def align(self, texts: list[str]) -> list[pa.Array]:
        """The columns n_a, n_b, n_groups, groups and links of ``align_documents``."""
        packed = list(zip(*self.encode(texts)))
        a, b = (np.frombuffer(b"".join(ids), np.int32).astype(np.int64) for ids in packed)
        # Where each text's tokens begin, and where the last text's end.
        from_a, from_b = (np.cumsum([0, *map(len, ids)]) // 4 for ids in packed)
        ends_a, ends_b = np.cumsum(self.lengths_a[a]), np.cumsum(self.lengths_b[b])

        # A token of a overlaps those of b from ``first`` to ``last``; a group ends where both sides end.
        last = np.searchsorted(ends_b, ends_a)
        closes = ends_b[last] == ends_a
        first = np.concatenate([[0], (last + closes)[:-1]])
        partners = last - first + 1
        partner = np.arange(partners.sum()) + np.repeat(first - np.cumsum(partners) + partners, partners)
        text = np.repeat(np.arange(len(texts)), np.diff(from_a))
        links = np.repeat((text * self.size + a) * self.size, partners) + b[partner]

        n_groups = np.diff(np.concatenate([[0], np.cumsum(closes)])[from_a])
        numbers = map(pa.array, (np.diff(from_a), np.diff(from_b), n_groups))
        end_a = np.flatnonzero(closes)
        return [*numbers, self.listed(a, b, end_a, last[end_a], from_a + from_b), self.counted(links, len(texts))]

    def listed(self, a: np.ndarray, b: np.ndarray, end_a: np.ndarray, end_b: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Each text's groups as text, given the last tokens of all groups on both sides."""
        closes_a, closes_b = np.zeros(len(a), np.int64), np.zeros(len(b), np.int64)
        closes_a[end_a] = closes_b[end_b] = 1
        # A token of a comes after those of b in earlier groups, one of b after those of a up to its own group.
        place_a = np.arange(len(a)) + np.concatenate([[0], end_b + 1])[np.cumsum(closes_a) - closes_a]
        place_b = np.arange(len(b)) + (end_a + 1)[np.cumsum(closes_b) - closes_b]
        names = np.empty(len(a) + len(b), np.int64)
        names[place_a] = a + self.size * closes_a
        names[place_b] = b + self.size * 2 * closes_b
        # No mark follows a text's last group.
        names[bounds[1:][np.diff(bounds) > 0] - 1] += self.size
        return pc.binary_join(_lists(bounds, self.names.take(pa.array(names))), "")

    def counted(self, links: np.ndarray, n_texts: int) -> pa.Array:
        """Each text's different links and how often it has them."""
        links, times = np.unique(links, return_counts=True)
        bounds = np.searchsorted(links, np.arange(n_texts + 1) * self.size**2)
        numbers = [pa.array(n.astype(np.int32)) for n in (links // self.size % self.size, links % self.size, times)]
        return _lists(bounds, pa.StructArray.from_arrays(numbers, names=["a", "b", "n"]))


def _lists(bounds: np.ndarray, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


@functools.lru_cache(1)
def aligner(definition: str, model: bytes) -> Aligner:
    """One aligner a worker, whatever number of tasks it runs."""
    return Aligner(definition, model)


def align_documents(docs: DataFrame, byte_bpe_file: str, piece_file: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """(row, id, n_a, n_b, n_groups, groups, links) for each row of ``docs``.

    Side a encodes a space and the text, side b the text, to which it adds the space itself.
    Special tokens' strings in texts are plain text.  Where tokens of both sides end together
    a group ends; ``groups`` lists them as ``a1,a2|b1;a3|b2,b3``.  ``links`` counts every pair of
    ids whose tokens overlap.  A null or empty text, or one that a side's tokens don't spell
    exactly, has no tokens: zeros and empty lists.  ``row`` tells apart rows that repeat an id.
    Side b may have rules that normalise its input, but none that reaches across a space.

    Both files are read where the query is built; executors need no copy.
    """
    with open(byte_bpe_file, encoding="utf-8") as f:
        definition = f.read()
    with open(piece_file, "rb") as f:
        model = f.read()

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tools = aligner(definition, model)
        for batch in batches:
            for run in pieces(batch, 2, RUN_BYTES):
                columns = [run.column(0), run.column(1), *tools.align([t or "" for t in run.column(2).to_pylist()])]
                yield pa.record_batch(columns, names=["row", "id", "n_a", "n_b", "n_groups", "groups", "links"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id).cast("bigint").alias("id"), F.col(text).alias("text"))
    return rows.mapInArrow(align, _SCHEMA)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """(a, b, documents, best): in how many documents a pair of ids is linked, and whether
    no other partner of the same a is linked in more."""
    pairs = aligned.select(F.explode("links").alias("l")).groupBy("l.a", "l.b").agg(F.count(F.lit(1)).alias("documents"))
    pairs = stored(pairs, "pair-counts")
    most = pairs.groupBy("a").agg(F.max("documents").alias("_most"))
    return pairs.join(most, "a").select("a", "b", "documents", (F.col("documents") == F.col("_most")).alias("best"))


def rate_links(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """(row, n_links, n_best, count_sum) for each document with links.

    How many links it has, how many of them join an id with its most usual partner, and the
    sum of the pairs' document counts over all links.
    """
    links = aligned.select("row", F.explode("links").alias("l")).select("row", "l.a", "l.b", "l.n")
    # The pairs grow with the corpus, so they are never sent to every executor.
    rated = links.join(counts.hint("merge"), ["a", "b"])
    return rated.groupBy("row").agg(
        F.sum("n").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("documents")).alias("count_sum"),
    )
