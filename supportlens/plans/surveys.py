"""What moves the satisfaction score that users give after a chat."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.kpi import answered_in_time, is_outside_hours
from supportlens.plans.kpis import real_chat_facts
from supportlens.sources.tables import Sources

#: Facts of a chat whose effects are estimated, after the intercept.
DRIVERS = ("answered_in_time", "outside_office_hours", "reopened", "handling_hours")
_SECONDS_PER_HOUR = 3600


def latest_scores(survey_answers: DataFrame) -> DataFrame:
    """(conversation_id, score): each chat's latest answer that has a score, ties by larger survey id."""
    latest = F.max_by("score", F.struct("answered_at_utc", "survey_id")).alias("score")
    return survey_answers.filter("score is not null").groupBy("conversation_id").agg(latest)


def _solve(matrix: list[list[Fraction]]) -> list[list[Fraction]] | None:
    """The inverse of a square matrix, exactly; None if it has none."""
    n = len(matrix)
    rows = [row + [Fraction(int(i == k)) for k in range(n)] for i, row in enumerate(matrix)]
    for k in range(n):
        pivot = next((i for i in range(k, n) if rows[i][k]), None)
        if pivot is None:
            return None
        rows[k], rows[pivot] = rows[pivot], rows[k]
        rows[k] = [x / rows[k][k] for x in rows[k]]
        for i in range(n):
            if i != k and rows[i][k]:
                rows[i] = [x - rows[i][k] * y for x, y in zip(rows[i], rows[k], strict=True)]
    return [row[n:] for row in rows]


def survey_score_drivers(sources: Sources) -> DataFrame:
    """Ordinary least squares of the survey score on how the chat went.

    One row per driver, ``intercept`` included: its effect on the score with the
    others held equal, the classical standard error and the number of chats.
    Effects are NULL for fewer than six chats or facts that determine each other.

    Spark sums the products of every two facts as whole numbers, which merge exactly
    in any order; only those 21 sums reach the driver, where the normal
    equations are solved in fractions.  So rounding never decides whether the fit is unique.
    """
    facts = real_chat_facts(sources).filter("last_closed_at_utc is not null")
    reopened = F.col("last_closed_at_utc") > F.col("first_closed_at_utc")
    columns = {
        "intercept": F.lit(1),
        DRIVERS[0]: F.coalesce(answered_in_time(), F.lit(False)).cast("int"),
        DRIVERS[1]: is_outside_hours().cast("int"),
        DRIVERS[2]: F.coalesce(reopened, F.lit(False)).cast("int"),
        DRIVERS[3]: F.col("seconds_to_last_close"),
        "score": F.col("score"),
    }
    scored = facts.join(latest_scores(sources.survey_answers), "conversation_id").select(
        *[c.cast("decimal(18,0)").alias(name) for name, c in columns.items()]
    )
    names = list(columns)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i:]]
    sums = scored.agg(*[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs]).first()
    product = {p: Fraction(int(total or 0)) for pair, total in zip(pairs, sums, strict=True) for p in (pair, pair[::-1])}

    drivers = names[:-1]
    count = int(product["intercept", "intercept"])
    inverse = _solve([[product[a, b] for b in drivers] for a in drivers]) if count > len(drivers) else None
    rows = [(name, None, None, count) for name in drivers]
    if inverse is not None:
        effects = [sum(x * product[b, "score"] for x, b in zip(row, drivers, strict=True)) for row in inverse]
        explained = sum(e * product[a, "score"] for e, a in zip(effects, drivers, strict=True))
        variance = (product["score", "score"] - explained) / (count - len(drivers))
        per_unit = [_SECONDS_PER_HOUR if name == "handling_hours" else 1 for name in drivers]
        rows = [
            (name, float(effect * unit), math.sqrt(variance * inverse[k][k]) * unit, count)
            for k, (name, effect, unit) in enumerate(zip(drivers, effects, per_unit, strict=True))
        ]
    return sources.spark.createDataFrame(rows, "driver string, effect double, std_error double, chat_count bigint")
