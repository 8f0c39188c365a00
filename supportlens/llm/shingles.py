"""Word shingles of Arrow text batches as 64-bit hashes, computed with numpy.

Words are maximal runs of bytes other than space and the control characters
tab to carriage return, with A-Z lower-cased.  A document's shingles are its
runs of five consecutive words; a document with fewer words has one shingle,
its whole word sequence; a document without words has none.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE_WORDS = 5

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Which bytes part words.
SPACE = np.zeros(256, dtype=bool)
SPACE[[32, *range(9, 14)]] = True
#: Odd multipliers, one for each word of a shingle.
_PLACE = np.random.default_rng(20240501).integers(1, 1 << 63, SHINGLE_WORDS, dtype=_U) * _U(2) + _U(1)
#: A byte's value in a word's hash.
_BYTE = np.random.default_rng(20240502).integers(1, 1 << 63, 256, dtype=_U)

_powers: list[np.ndarray] = [np.ones(1, _U), np.ones(1, _U)]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits."""
    x = (x ^ (x >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _power_tables(n: int) -> list[np.ndarray]:
    if len(_powers[0]) < n:
        for k, base in enumerate((_BASE, _INVERSE)):
            steps = np.full(n, base, _U)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end, and where each text starts (one more
    than the number of texts).  A null text is empty."""
    column = column.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(column) + 1, np.int64)
    data = np.frombuffer(column.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def pieces(batch: pa.RecordBatch, text: int, most_bytes: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows holding about ``most_bytes`` of text each
    (a longer text stays whole, alone)."""
    lengths = np.asarray(pc.binary_length(batch.column(text)).fill_null(0).cast(pa.int64()))
    start = size = 0
    for k, n in enumerate(lengths.tolist()):
        if k > start and size + n > most_bytes:
            yield batch.slice(start, k - start)
            start, size = k, 0
        size += n
    if start < len(lengths):
        yield batch.slice(start)


def word_spans(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte of every word, the byte after it, and where each text's words start."""
    n = len(data)
    is_word = ~SPACE[data]
    first, last = is_word.copy(), is_word.copy()
    first[1:] &= ~is_word[:-1]
    last[:-1] &= ~is_word[1:]
    edges = starts[(starts > 0) & (starts < n)]
    first[edges] = is_word[edges]
    last[edges - 1] = is_word[edges - 1]
    begin, end = np.flatnonzero(first), np.flatnonzero(last)
    return begin, end + 1, np.searchsorted(begin, starts)


def word_hashes(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and where each text's words start."""
    if not len(data):
        return np.zeros(0, _U), np.zeros(len(starts), np.int64)
    begin, end, own = word_spans(data, starts)
    return span_hashes(_LOWER[data], begin, end), own


def span_hashes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each span of bytes, the same wherever the span stands."""
    powers, inverses = _power_tables(len(data))
    total = np.concatenate([np.zeros(1, _U), np.cumsum(_BYTE[data] * powers[: len(data)], dtype=_U)])
    return mix((total[end] - total[begin]) * inverses[begin] + (end - begin).astype(_U))


def shingle_hashes(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every shingle in text order (repeats included), and where each
    text's shingles start."""
    counts = np.diff(starts)
    per_text = np.where(counts >= SHINGLE_WORDS, counts - SHINGLE_WORDS + 1, np.minimum(counts, 1))
    out = np.concatenate([[0], np.cumsum(per_text)])
    if not out[-1]:
        return np.zeros(0, _U), out
    padded = np.concatenate([words, np.zeros(SHINGLE_WORDS, _U)])
    at = np.repeat(starts[:-1] - out[:-1], per_text) + np.arange(out[-1])
    left = np.repeat(counts, per_text)
    hashes = np.zeros(out[-1], _U)
    for k in range(SHINGLE_WORDS):
        hashes += np.where(left > k, padded[at + k], _U(0)) * _PLACE[k]
    return mix(hashes + np.minimum(left, SHINGLE_WORDS).astype(_U)), out


def shingle_sets(column: pa.Array) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text."""
    hashes, starts = shingle_hashes(*word_hashes(*text_bytes(column)))
    sets = []
    for a, b in zip(starts[:-1].tolist(), starts[1:].tolist(), strict=True):
        own = np.sort(hashes[a:b])
        if len(own) > 1:
            own = own[np.concatenate([[True], own[1:] != own[:-1]])]
        sets.append(own)
    return sets
