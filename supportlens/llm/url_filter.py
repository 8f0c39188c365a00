"""Allow and block rules for web addresses, matched by a bit-parallel automaton.

A rule is a glob over the canonical address, the lower-cased host followed by
the path: ``?`` stands for one character, ``*`` for any run without ``/`` and
``**`` for any run.  All rules are packed into the bits of a row of 64-bit
words (Shift-And); one step over a character moves all rules of all addresses
of a batch at once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_U = np.uint64
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """What to do with addresses that one of the globs fits."""

    action: str
    name: str
    globs: tuple[str, ...]


def prefix_rule(action: str, host: str, path: str) -> Rule:
    """A rule for a host, its subdomains, and paths that start with ``path``."""
    return Rule(action, host + path, (f"{host}{path}**", f"**.{host}{path}**" if not host else f"*.{host}{path}**"))


#: Pages of little use as text in any crawl: accounts, carts, feeds, searches and files.
JUNK_PAGES = tuple(
    Rule("block", glob, (glob,))
    for glob in (
        "**/login**", "**/signup**", "**/cart/**", "**/checkout**", "**/wp-admin/**", "**/feed/**", "**/search/**",
        "**.jpg", "**.png", "**.gif", "**.zip", "**.exe", "**.css", "**.js",
    )
)


class GlobAutomaton:
    """All globs at once.  A glob of n single characters has n + 1 bits: bit k is
    set while its first k characters fit what has been read."""

    def __init__(self, globs: Sequence[str]):
        parsed = [self._parse(g) for g in globs]
        bits = sum(len(chars) + 1 for chars, _ in parsed)
        self.words = max(1, -(-bits // 64))
        alphabet = sorted({ord(c) for chars, _ in parsed for c in chars if c is not None} | {ord("/")})
        self.alphabet = np.array(alphabet, np.uint32)
        shape = (len(alphabet) + 1, bits)  # the last row: every character that no glob names
        step, stay = np.zeros(shape, bool), np.zeros(shape, bool)
        start, self.final = np.zeros(bits, bool), []
        slash, at = alphabet.index(ord("/")), 0
        for chars, loops in parsed:
            start[at] = True
            for k, c in enumerate(chars):
                step[alphabet.index(ord(c)) if c is not None else slice(None), at + k + 1] = True
            for k, over_slash in loops.items():
                stay[:, at + k] = True
                stay[slash, at + k] = over_slash
            at += len(chars) + 1
            self.final.append(at - 1)
        self.start, self.step, self.stay = self._pack(start[None])[0], self._pack(step), self._pack(stay)

    @staticmethod
    def _parse(glob: str) -> tuple[list[str | None], dict[int, bool]]:
        """Single characters (None fits any), and where runs may stand: whether they may hold ``/``."""
        chars: list[str | None] = []
        loops: dict[int, bool] = {}
        k = 0
        while k < len(glob):
            if glob[k] == "*":
                double = glob[k : k + 2] == "**"
                loops[len(chars)] = loops.get(len(chars), False) or double
                k += 1 + double
            else:
                chars.append(None if glob[k] == "?" else glob[k])
                k += 1
        return chars, loops

    def _pack(self, flags: np.ndarray) -> np.ndarray:
        padded = np.zeros((len(flags), self.words * 64), np.uint8)
        padded[:, : flags.shape[1]] = flags
        return np.packbits(padded, axis=1, bitorder="little").view(_U)

    def matches(self, texts: Iterable[str]) -> np.ndarray:
        """A row of flags for each text: which globs fit all of it."""
        texts = list(texts)
        lengths = np.array([len(t) for t in texts], np.int64)
        order = np.argsort(-lengths, kind="stable")
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        where = np.minimum(np.searchsorted(self.alphabet, codes), len(self.alphabet) - 1)
        kinds = np.where(self.alphabet[where] == codes, where, len(self.alphabet))
        begin = (np.cumsum(lengths) - lengths)[order]
        falling = -lengths[order]
        state = np.tile(self.start, (len(texts), 1))
        for k in range(int(lengths.max(initial=0))):
            now = state[: np.searchsorted(falling, -k)]  # texts with a character here
            kind = kinds[begin[: len(now)] + k]
            moved = now << _U(1)
            moved[:, 1:] |= now[:, :-1] >> _U(63)
            now[:] = (moved & self.step[kind]) | (now & self.stay[kind])
        found = np.zeros((len(texts), len(self.final)), bool)
        for g, bit in enumerate(self.final):
            found[order, g] = (state[:, bit // 64] >> _U(bit % 64)) & _U(1)
        return found


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.regexp_extract(_after_scheme(url), "^[^/?#]*", 0), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; else empty."""
    return F.regexp_extract(_after_scheme(url), "^[^/?#]*([^?#]*)", 1)


def _after_scheme(url: Column) -> Column:
    url = F.coalesce(url, F.lit(""))
    at = F.instr(url, "://")
    return F.when(at > 0, F.substr(url, at + 3)).otherwise("")


def judge_urls(pages: DataFrame, rules: Sequence[Rule], junk: Sequence[Rule] = JUNK_PAGES, url: str = "url") -> DataFrame:
    """Add host, path, rule, verdict and junk_glob to each row.

    Of the ``rules`` that fit, the one with the longest name decides (of equally
    long ones, the first listed); where none fits, ``junk`` globs decide likewise,
    and where none of these fits either, the address is allowed.  ``rule`` names
    the deciding rule of ``rules`` and ``junk_glob`` that of ``junk``.  A null url
    or one without ``://`` has an empty host and path.  Columns of these names
    that the input has already are replaced.  Rows are neither moved nor merged.
    """
    listed = [sorted(part, key=lambda r: -len(r.name)) for part in (rules, junk)]
    ranked = [*listed[0], *listed[1]]
    owner = np.array([k for k, r in enumerate(ranked) for _ in r.globs], np.int64)
    globs = [g for r in ranked for g in r.globs]
    n_rules = len(listed[0])

    @F.pandas_udf("rule string, verdict string, junk_glob string")
    def judge(addresses: pd.Series) -> pd.DataFrame:
        fits = GlobAutomaton(globs).matches(addresses)
        first = np.where(fits.any(axis=1), owner[fits.argmax(axis=1)], -1) if globs else np.full(len(addresses), -1)
        return pd.DataFrame(
            {
                "rule": [ranked[k].name if 0 <= k < n_rules else None for k in first],
                "verdict": [ranked[k].action if k >= 0 else "allow" for k in first],
                "junk_glob": [ranked[k].name if k >= n_rules else None for k in first],
            }
        )

    placed = pages.withColumns({"host": host_of(F.col(url)), "path": path_of(F.col(url))})
    judged = placed.withColumn("rule", judge(F.concat("host", "path")))
    found = F.col("rule")
    return judged.withColumns({"verdict": found["verdict"], "junk_glob": found["junk_glob"], "rule": found["rule"]})
