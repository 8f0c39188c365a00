"""Forecast of daily real-chat volume, inside and outside office hours.

The history is the corrected daily volume on the calendar (zero on quiet
days), one row per day and office-hours group -- Spark aggregates it from the
chats, so its size is bounded by the calendar whatever the data volume.  Per
group a Poisson regression with a log link fits

    log E[chats on day t] = a + b * years since start + weekday effect

(growth compounds, and the week has a strong cycle), trained on every day of
the calendar up to the cutoff.  Every calendar day after the cutoff
is forecast with a 95% interval from the Poisson spread around the fitted
mean.  The cutoff defaults to the last calendar day with any chat, so "future" means
calendar days the data has not reached yet; an earlier cutoff backtests the
model on days that did happen.
"""

from __future__ import annotations

import datetime

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.kpi import is_outside_hours
from supportlens.functions.time import iso_day_of_week
from supportlens.plans.kpis import real_chat_facts
from supportlens.sources.tables import Sources

HOURS_GROUPS = ("inside", "outside")
_Z95 = 1.959964


def daily_volume_history(sources: Sources) -> DataFrame:
    """Real chats per calendar day and office-hours group, zero on quiet days."""
    facts = real_chat_facts(sources, with_parts=False)
    daily = facts.groupBy(F.col("created_day").alias("date_day")).agg(
        F.count_if(is_outside_hours()).alias("outside"),
        F.count_if(~is_outside_hours()).alias("inside"),
    )
    calendar = sources.calendar_days.select("date_day")
    filled = calendar.join(daily, "date_day", "left").na.fill(0, list(HOURS_GROUPS))
    return filled.select(
        "date_day",
        F.explode(
            F.array(*[F.struct(F.lit(g).alias("hours_group"), F.col(g).alias("chat_count")) for g in HOURS_GROUPS])
        ).alias("g"),
    ).select("date_day", "g.hours_group", "g.chat_count")


def _features(rows: DataFrame, origin: datetime.date) -> DataFrame:
    years = F.datediff("date_day", F.lit(origin)) / F.lit(365.25)
    return rows.withColumns({"years": years, "weekday": (iso_day_of_week("date_day") - 1).cast("double")})


def forecast_daily_volume(
    sources: Sources,
    cutoff: datetime.date | None = None,
) -> DataFrame:
    """Forecast per calendar day after ``cutoff`` and office-hours group.

    Columns: date_day, hours_group, forecast_chat_count, lower_95, upper_95,
    training_start, cutoff.
    """
    history = daily_volume_history(sources).cache()
    start, last = history.agg(F.min("date_day"), F.max(F.when(F.col("chat_count") > 0, F.col("date_day")))).first()
    cutoff = cutoff or last
    if cutoff is None:
        return history.limit(0)  # no real chat at all: nothing to learn from
    encoder = OneHotEncoder(inputCols=["weekday"], outputCols=["weekday_vec"], dropLast=True)
    assembler = VectorAssembler(inputCols=["years", "weekday_vec"], outputCol="features")
    forecasts = []
    for group in HOURS_GROUPS:
        series = _features(history.filter(F.col("hours_group") == group), start)
        train = series.filter(F.col("date_day").between(F.lit(start), F.lit(cutoff)))
        future = series.filter(F.col("date_day") > F.lit(cutoff))
        encoded = encoder.fit(train)
        prepared = assembler.transform(encoded.transform(train)).withColumn(
            "label", F.col("chat_count").cast("double")
        )
        model = GeneralizedLinearRegression(family="poisson", link="log", maxIter=50).fit(prepared)
        predicted = model.transform(assembler.transform(encoded.transform(future)))
        mean = F.col("prediction")
        forecasts.append(
            predicted.select(
                "date_day",
                "hours_group",
                mean.alias("forecast_chat_count"),
                F.greatest(F.lit(0.0), mean - F.lit(_Z95) * F.sqrt(mean)).alias("lower_95"),
                (mean + F.lit(_Z95) * F.sqrt(mean)).alias("upper_95"),
                F.lit(start).alias("training_start"),
                F.lit(cutoff).alias("cutoff"),
            )
        )
    return forecasts[0].unionByName(forecasts[1])
