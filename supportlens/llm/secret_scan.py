"""Secret scanning of versioned texts with a ledger of scanned contents.

Every text is addressed by its SHA-256.  The ledger is a Parquet table of
(digest, rules_version, findings): a text whose digest is there for the current
rules is not scanned again, however many paths and versions hold it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class SecretRule(NamedTuple):
    """A kind of secret: its pattern, and the shortest accepted length of a group (0: the whole match)."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule("assign", r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]+", 0, 32),
    SecretRule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    SecretRule("web_token", r"\beyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
)

FINDINGS = "array<struct<kind:string,start:int,end:int>>"


def rules_version(rules: Sequence[SecretRule]) -> str:
    """Changes whenever a rule does, so that texts are then scanned anew."""
    return hashlib.sha256(repr([tuple(r) for r in rules]).encode()).hexdigest()[:16]


def scanner(rules: Sequence[SecretRule]) -> Callable[[str], list[tuple[str, int, int]]]:
    """A function that lists the (kind, start, end) found in a text, by start and
    then in the order of the rules.  Offsets count code points; ends are exclusive."""
    # Runs of one character class are searched at full length at once, which finds the same matches.
    compiled = [(r, re.compile(r"[0-9a-f]{%d,}" % r.least if r.pattern == r"[0-9a-f]+" else r.pattern)) for r in rules]

    def scan(text: str) -> list[tuple[str, int, int]]:
        found = [
            (m.start(), k, m.end())
            for k, (rule, pattern) in enumerate(compiled)
            for m in pattern.finditer(text)
            if m.end(rule.group) - m.start(rule.group) >= rule.least
        ]
        return [(rules[k].kind, start, end) for start, k, end in sorted(found)]

    return scan


def scan_secrets(files: DataFrame, ledger: str, rules: Sequence[SecretRule] = RULES, text: str = "text") -> DataFrame:
    """Add ``secrets``, the findings in each row's text, scanning only texts that
    the ledger at path ``ledger`` does not have for these rules.

    A null text counts as empty.  Copies, also thousands of them, are scanned
    once.  A column named ``secrets`` in the input is replaced.
    """
    spark = files.sparkSession
    version = rules_version(rules)
    schema = f"digest binary, rules_version string, findings {FINDINGS}"
    content = F.coalesce(F.col(text), F.lit(""))
    digest = F.unhex(F.sha2(content, 256))

    def known() -> DataFrame:
        table = spark.read.schema(schema).parquet(ledger).where(F.col("rules_version") == version)
        return table.dropDuplicates(["digest"])  # two runs at once can both scan a text

    texts = files.select(digest.alias("digest"), content.alias("content"))
    try:
        texts = texts.join(known().select("digest"), "digest", "left_anti")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
    # One copy of each text leaves a task, and one is scanned.
    unseen = texts.groupBy("digest").agg(F.first("content").alias("content"))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = scanner(rules)
        kinds = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            found = [[dict(zip(("kind", "start", "end"), f, strict=True)) for f in find(t)] for t in batch.column(1).to_pylist()]
            yield pa.record_batch(
                [batch.column(0), pa.array([version] * len(found), pa.string()), pa.array(found, kinds)],
                names=["digest", "rules_version", "findings"],
            )

    unseen.mapInArrow(scan, schema).write.mode("append").parquet(ledger)
    # Most texts hold nothing: only those with findings take part in the join.
    hits = known().where(F.size("findings") > 0).select(F.col("digest").alias("_digest"), F.col("findings").alias("secrets"))
    rows = files.drop("secrets").withColumn("_digest", digest)
    return rows.join(hits, "_digest", "left").drop("_digest").withColumn(
        "secrets", F.coalesce("secrets", F.array().cast(FINDINGS))
    )


def mask(text: Column, findings: Column) -> Column:
    """The text with each found span replaced by its kind in brackets; of spans that
    overlap, the later one loses what the earlier one covers."""
    text = F.coalesce(text, F.lit(""))

    def step(s: Column, f: Column) -> Column:
        covered = f["end"] <= s["at"]
        gap = F.substr(text, s["at"] + 1, F.greatest(f["start"] - s["at"], F.lit(0)))
        longer = F.concat(s["done"], gap, F.lit("["), f["kind"], F.lit("]"))
        return F.struct(F.greatest(s["at"], f["end"]).alias("at"), F.when(covered, s["done"]).otherwise(longer).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    masked = F.aggregate(findings, start, step, lambda s: F.concat(s["done"], F.substr(text, s["at"] + 1)))
    return F.when(F.size(findings) > 0, masked).otherwise(text)
