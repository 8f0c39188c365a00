"""Personal data in texts: well-formed addresses and numbers, and less well-formed
ones that a classifier accepts.

Strict patterns with checks give the certain finds.  Looser candidates (phone
numbers without a country code, spelled-out mail addresses) are labelled by
weak supervision: labelers look at the format, at lists of known words and at the
words before, and each votes for, against or not at all.  Expectation
maximisation over all candidates estimates how far each labeler can be trusted,
and the resulting labels train the classifier of candidates.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A match is set between these; the second also replaces the first within texts.
_MARK, _OTHER = "\x01", "\x02"

#: Strict kinds in their order.  Possessive repeats match the same and need no stack on long runs;
#: a mail address is tried once from the start of a run of its letters, or from the end of the last match.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9]){13,}+",  # shorter runs are no card
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: Looser candidates.
CANDIDATES = {
    "local_phone": r"(?<![0-9+(.-])\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "spelled_email": r"(?<![A-Za-z0-9])[A-Za-z0-9._-]{1,64}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,63}(?:\x20?(?:\.|[(\[]dot[)\]])\x20?[A-Za-z0-9-]{1,63}){1,5}",
}
#: Words that stand before contact data, in the languages of the corpus; and endings of mail hosts.
CONTEXT = ("tel", "phone", "call", "mobile", "fax", "contact", "mail", "reach", "telefon", "anruf", "appel", "llam", "correo")
HOST_ENDINGS = ("com", "org", "net", "edu", "gov", "info", "io", "de", "fr", "es", "uk", "eu")
#: How many characters before a candidate the context labeler reads.
CONTEXT_CHARS = 30

#: Pieces of a text that are counted off together; an even number, as every other piece is a match.
PIECES = 256

_SPANS = "array<struct<start:int,end:int,value:string,before:string>>"


def _matches(text: Column, pattern: str, accepted: Callable[[Column], Column]) -> Column:
    """(start, end, value, before) of each accepted leftmost match; offsets count code points."""
    parts = F.split(F.regexp_replace(text, f"({pattern})", f"{_MARK}$1{_MARK}"), _MARK, -1)
    start = F.struct(F.lit(0).alias("at"), F.lit(False).alias("inside"), F.lit("").alias("last"), F.array().cast(_SPANS).alias("found"))

    def step(s: Column, part: Column) -> Column:
        end = s["at"] + F.length(part)
        span = F.struct(s["at"].alias("start"), end.alias("end"), part.alias("value"), s["last"].alias("before"))
        return F.struct(
            end.alias("at"), (~s["inside"]).alias("inside"), F.right(part, F.lit(CONTEXT_CHARS)).alias("last"),
            F.when(s["inside"] & accepted(part), F.concat(s["found"], F.array(span))).otherwise(s["found"]).alias("found"),
        )

    def shifted(s: Column) -> Callable[[Column], Column]:
        return lambda f: F.struct((f["start"] + s["at"]).alias("start"), (f["end"] + s["at"]).alias("end"), f["value"].alias("value"), f["before"].alias("before"))

    def join(s: Column, block: Column) -> Column:
        found = F.concat(s["found"], F.array(F.transform(block["found"], shifted(s))))
        return F.struct((s["at"] + block["at"]).alias("at"), found.alias("found"))

    def located(parts: Column) -> Column:
        """Each step copies the finds before it, so they are gathered in blocks, which are then joined."""
        blocks = F.transform(F.sequence(F.lit(1), F.size(parts), F.lit(PIECES)), lambda k: F.slice(parts, k, PIECES))
        blocks = F.transform(blocks, lambda block: F.aggregate(block, start, step))
        none = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{_SPANS}>").alias("found"))
        return F.aggregate(blocks, none, join, lambda s: F.flatten(s["found"]))

    # As an element of a list the pieces are made once, not for every block.
    return F.when(F.size(parts) > 1, F.transform(F.array(parts), located)[0]).otherwise(F.array().cast(_SPANS))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether the check digit is right."""
    def add(total: Column, k: Column) -> Column:
        d = F.substr(digits, F.length(digits) - k, F.lit(1)).cast("int") * (1 + k % 2)
        return total + F.when(d > 9, d - 9).otherwise(d)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def _accepted(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(|[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))
    if kind == "card":
        return F.when(n.between(14, 19), _luhn(_digits(value))).otherwise(False)
    return n.between(10, 15) if kind == "phone" else F.lit(True)


def _accepting(kind: str) -> Callable[[Column], Column]:
    return lambda value: _accepted(kind, value)


def strict_spans(text: Column) -> dict[str, Column]:
    """By kind, the certain finds in a text."""
    present = {"email": "@", "phone": "+"}
    found = {}
    for kind, pattern in PATTERNS.items():
        spans = _matches(text, pattern, _accepting(kind))
        found[kind] = F.when(F.instr(text, present[kind]) > 0, spans).otherwise(F.array().cast(_SPANS)) if kind in present else spans
    return found


def _votes(kind: str, value: Column, before: Column) -> Column:
    """One vote (1 for, -1 against, 0 none) of each labeler: format, known words, context."""
    if kind == "local_phone":
        shape = F.when(value.rlike(r"^(\([0-9]{3}\) |[0-9]{3}[ .-])[0-9]{3}[.-][0-9]{4}$"), 1).otherwise(-1)
        known = F.when(value.rlike(r"^\(?[01]"), -1).otherwise(0)  # no area code begins so
    else:
        shape = F.when(value.rlike(r"[(\[]dot[)\]]"), 1).otherwise(0)
        known = F.when(value.rlike(rf"(?i)[^a-z]({'|'.join(HOST_ENDINGS)})$"), 1).otherwise(-1)
    context = F.when(before.rlike(rf"(?i)\b({'|'.join(CONTEXT)})"), 1).when(before.rlike(r"[0-9][^\p{L}]*$"), -1).otherwise(0)
    return F.array(shape, known, context)


def estimate_labels(patterns: Sequence[tuple[tuple[int, ...], int]], rounds: int = 50) -> dict[tuple[int, ...], float]:
    """For each pattern of votes (given with its count), the chance that its candidates are personal data.

    Expectation maximisation: each labeler that votes is right with a chance of its
    own, at first 0.8, and labelers err independently.  Two candidates' worth of that
    first belief stay, so few candidates move it little.
    """
    right = [0.8] * (len(patterns[0][0]) if patterns else 0)
    share, chance = 0.5, {}
    for _ in range(rounds):
        for votes, _ in patterns:
            odds = math.log(share / (1 - share)) + sum(v * math.log(r / (1 - r)) for v, r in zip(votes, right, strict=True))
            chance[votes] = 1 / (1 + math.exp(-odds))
        total = sum(n for _, n in patterns)
        share = (sum(chance[v] * n for v, n in patterns) + 1) / (total + 2)
        for k in range(len(right)):
            agreed = sum((chance[v] if v[k] > 0 else 1 - chance[v]) * n for v, n in patterns if v[k])
            right[k] = min(0.99, max(0.5, (agreed + 1.6) / (sum(n for v, n in patterns if v[k]) + 2)))
    return chance


def fit_classifier(rows: Sequence[tuple[tuple[int, ...], float, int]], steps: int = 400) -> list[float]:
    """Weights (a constant first) of a logistic regression on votes, labels as chances, with counts."""
    weights = [0.0] * (1 + len(rows[0][0]) if rows else 1)
    total = sum(n for _, _, n in rows)
    for _ in range(steps):
        slope = [0.01 * w for w in weights]
        for votes, label, n in rows:
            x = (1, *votes)
            error = 1 / (1 + math.exp(-sum(a * b for a, b in zip(weights, x, strict=True)))) - label
            slope = [s + error * a * n / total for s, a in zip(slope, x, strict=True)]
        weights = [w - 0.5 * s for w, s in zip(weights, slope, strict=True)]
    return weights


def _voting(kind: str) -> Callable[[Column], Column]:
    return lambda s: F.struct(
        F.lit(kind).alias("kind"), s["start"].alias("start"), s["end"].alias("end"), _votes(kind, s["value"], s["before"]).alias("votes")
    )


def _candidates(text: Column) -> Column:
    """Loose candidates of all kinds as (kind, start, end, votes)."""
    hint = {"local_phone": r"[0-9]{3}[ .-][0-9]{4}", "spelled_email": r"[(\[]at[)\]]"}
    none = F.array().cast("array<struct<kind:string,start:int,end:int,votes:array<int>>>")
    lists = []
    for kind, pattern in CANDIDATES.items():
        spans = F.transform(_matches(text, pattern, _accepting(kind)), _voting(kind))
        lists.append(F.when(text.rlike(hint[kind]), spans).otherwise(none))
    return F.concat(*lists)


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``personal_data``, the (kind, start, end) found in each whole text, by start and then kind.

    Every strict find is kept; a looser candidate is added where the classifier
    gives it a chance over one half and it overlaps no strict find.  Offsets count
    code points, ends are exclusive.  A null or empty text has none.  A column of
    that name in the input is replaced.
    """
    def clean(frame: DataFrame) -> DataFrame:
        return frame.withColumn("_text", F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(_MARK), F.lit(_OTHER)))

    order = {kind: k for k, kind in enumerate([*PATTERNS, *CANDIDATES])}

    def span(kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(order[kind]).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind"))

    def apart(c: Column) -> Column:
        return ~F.exists("_strict", lambda s: (s["start"] < c["end"]) & (c["start"] < s["end"]))

    strict = F.concat(*[F.transform(spans, span(kind)) for kind, spans in strict_spans(F.col("_text")).items()])
    # Parts of certain finds would teach the classifier to refuse what looks like them.
    open_texts = clean(docs.select(text)).withColumn("_loose", _candidates(F.col("_text"))).where(F.size("_loose") > 0)
    loose = open_texts.withColumn("_strict", strict).select(F.explode(F.filter("_loose", apart)).alias("c"))
    # The candidates' votes have three values each: 27 patterns at most.
    votes = loose.groupBy("c.votes").count().collect()
    patterns = sorted((tuple(v), n) for v, n in votes)
    labels = estimate_labels(patterns)
    constant, *weights = fit_classifier([(v, labels[v], n) for v, n in patterns])

    found = clean(docs).withColumn("_strict", strict)
    if patterns:
        def likely(c: Column) -> Column:
            return sum((c["votes"][k] * w for k, w in enumerate(weights)), F.lit(constant)) > 0

        number = F.create_map(*[F.lit(x) for kind in CANDIDATES for x in (kind, order[kind])])
        loose = F.transform(
            F.filter(_candidates(F.col("_text")), lambda c: likely(c) & apart(c)),
            lambda c: F.struct(c["start"].alias("start"), number[c["kind"]].alias("order"), c["end"].alias("end"), c["kind"].alias("kind")),
        )
        found = found.withColumn("_strict", F.concat("_strict", loose))
    spans = F.transform(F.array_sort("_strict"), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    return found.withColumn("personal_data", spans).drop("_text", "_strict")
