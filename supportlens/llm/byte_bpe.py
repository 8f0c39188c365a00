"""Byte-level BPE: encoding by a priority queue of merge ranks over a doubly
linked list of symbols, decoding by joining vocabulary strings.

Reads the JSON file of a public byte-level BPE tokenizer; trains nothing.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: How this family of tokenizers cuts a text into the pieces that merges never cross.
PIECES = r" ?\p{L}+| ?\p{N}+|'s|'t|'re|'ve|'m|'ll|'d| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

#: Pieces whose tokens a worker remembers; past half of them, those not met again are forgotten.
REMEMBERED = 400_000

#: Characters from here on are rare, and the standard library's patterns are slow with classes that hold them.
_RARE = re.compile("[\U00010000-\U0010ffff]")


@functools.cache
def _usual_pieces() -> re.Pattern[str]:
    """PIECES for texts without rare characters, in the standard library's quicker patterns."""
    usual = "".join(map(chr, range(0x10000)))
    runs = {name: regex.findall(rf"{name}+", usual) for name in (r"\s", r"\p{L}", r"\p{N}")}
    space, letter, number = ("".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in found) for found in runs.values())
    pattern = PIECES.replace(r"[^\s\p{L}\p{N}]", f"[^{space}{letter}{number}]").replace(r"\p{L}", f"[{letter}]")
    return re.compile(pattern.replace(r"\p{N}", f"[{number}]").replace(r"\s", f"[{space}]").replace(r"\S", f"[^{space}]"))


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary: the byte's own
    character where that is printable, else the next free one from U+0100."""
    own = [*range(33, 127), *range(161, 173), *range(174, 256)]
    free = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(free)}


class _Known(dict):
    """Ids of the pieces met so far, four bytes each; a new piece is merged when it is first asked for."""

    def __init__(self, merge: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.merge = merge
        self.older: dict[str, bytes] = {}

    def __missing__(self, piece: str) -> bytes:
        ids = self[piece] = self.older.get(piece) or array("i", self.merge(piece)).tobytes()
        return ids

    def age(self) -> None:
        """Forget the pieces that weren't met since the last call."""
        self.older = dict(self)
        self.clear()


class ByteBpe:
    """One tokenizer: ``encode`` a text to ids, ``decode`` ids to a text."""

    def __init__(self, definition: str):
        parsed = json.loads(definition)
        vocab, letters = parsed["model"]["vocab"], byte_letters()
        self.strings = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.strings |= {i: content.encode() for content, i in self.special.items()}
        self.of_byte = [0] * 256
        for letter, b in letters.items():
            self.of_byte[b] = vocab[letter]
        merges = parsed["model"]["merges"]
        #: The rank of a pair of ids, or None; by rank, the id of both together.
        self.rank_of = {(vocab[a], vocab[b]): rank for rank, (a, b) in enumerate(merges)}.get
        self.merged = [vocab[a + b] for a, b in merges]
        self.cut, self.cut_usual = regex.compile(PIECES), _usual_pieces()
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.known = _Known(self.merge)
        #: Every id's bytes, by id.
        self.table = pa.array(map(self.strings.get, range(max(self.strings) + 1)), pa.binary())

    def merge(self, piece: str) -> tuple[int, ...]:
        """Ids of one piece."""
        of_byte, rank_of, merged = self.of_byte, self.rank_of, self.merged
        ids = list(map(of_byte.__getitem__, piece.encode()))
        n = len(ids)
        #: The rank of each symbol with the next one.
        ranks = list(map(rank_of, zip(ids, ids[1:])))
        # An entry of the queue is rank * n + position: by rank, then from the left.
        queue = [rank * n + i for i, rank in enumerate(ranks) if rank is not None]
        if not queue:
            return tuple(ids)
        heapify(queue)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        ids.append(-1)  # the end pairs with nothing
        ranks.append(None)
        while queue:
            rank, i = divmod(heappop(queue), n)
            if ranks[i] != rank:  # stale: one of the two was merged since
                continue
            j = after[i]
            ids[i] = new = merged[rank]
            ids[j] = -1
            ranks[j] = None
            after[i] = k = after[j]
            ranks[i] = rank = rank_of((new, ids[k]))
            if k < n:
                before[k] = i
                if rank is not None:
                    heappush(queue, rank * n + i)
            if i:
                h = before[i]
                ranks[h] = rank = rank_of((ids[h], new))
                if rank is not None:
                    heappush(queue, rank * n + h)
        return tuple([i for i in ids if i >= 0])

    def encode(self, text: str) -> list[int]:
        """Ids of a text; the strings of special tokens in it become those tokens."""
        return array("i", self.packed(text)).tolist()

    def packed(self, text: str) -> bytes:
        """The same ids, four bytes each."""
        if self.cut_special and any(s in text for s in self.special):
            parts = self.cut_special.split(text)
            return b"".join(array("i", [self.special[p]]).tobytes() if k % 2 else self.packed(p) for k, p in enumerate(parts))
        if len(self.known) > REMEMBERED // 2:
            self.known.age()
        cut = self.cut if _RARE.search(text) else self.cut_usual
        return b"".join(map(self.known.__getitem__, cut.findall(text)))

    def decode(self, ids: list[int]) -> str:
        return b"".join(map(self.strings.__getitem__, ids)).decode("utf-8", "replace")

    def decode_all(self, lists: pa.ListArray) -> pa.Array:
        """The texts of many lists of ids, joined at once; one by one only where some aren't UTF-8."""
        tokens = pa.ListArray.from_arrays(lists.offsets, self.table.take(lists.values))
        try:
            return pc.binary_join(tokens, b"").cast(pa.string())
        except pa.ArrowInvalid:
            return pa.array(map(self.decode, lists.to_pylist()), pa.string())


@functools.lru_cache(2)
def tokenizer(definition: str) -> ByteBpe:
    """One tokenizer a worker, whatever number of tasks it runs."""
    return ByteBpe(definition)


def encode_texts(docs: DataFrame, tokenizer_file: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Add each whole text's token ids as an array column, replacing a column of
    that name.  A null or empty text has no tokens.

    ``tokenizer_file`` is read where the query is built; executors need no copy.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    def encode(texts: pa.Array) -> pa.Array:
        bpe = tokenizer(definition)
        packed = [bpe.packed(t.as_py()) for t in texts]
        ends = pa.array(accumulate((len(p) // 4 for p in packed), initial=0), pa.int32())
        values = b"".join(packed)
        return pa.ListArray.from_arrays(ends, pa.Array.from_buffers(pa.int32(), len(values) // 4, [None, pa.py_buffer(values)]))

    # Spark repeats a deterministic function in each expression that uses its result.
    once = F.arrow_udf(encode, "array<int>").asNondeterministic()
    return docs.withColumn(ids, once(F.coalesce(F.col(text), F.lit(""))))


def decode_ids(ids: Column, tokenizer_file: str) -> Column:
    """The text that token ids stand for; bytes that aren't UTF-8 become U+FFFD."""
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()

    @F.arrow_udf("string")
    def decode(lists: pa.Array) -> pa.Array:
        return tokenizer(definition).decode_all(lists)

    return decode(ids)
