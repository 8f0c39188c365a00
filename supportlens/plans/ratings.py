"""Learning the end-user rating from chat facts, and predicting it for unrated chats.

Features per real chat, all derived by Spark from the sources: whether and
how fast the first agent reply came, whether and after how long the chat was
last closed, whether it was reopened, whether it began outside office hours,
how many messages and agent comments it holds, and its inbound channel.
Message counts are per-chat aggregates that Spark pre-aggregates inside each
input split, so a conversation holding a large share of all messages costs
one row.  A random forest (Spark ML, trained on the executors) regresses the
1..5 rating on rated chats; unrated chats get its prediction.

Ratings carry little signal in these facts, so the honest measure is the
held-out error next to always predicting the mean rating:
:func:`rating_model_evaluation` reports both.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.evaluation import RegressionEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from supportlens.functions.text import normalise_label
from supportlens.operators.chat_facts import chat_facts
from supportlens.sources.tables import Sources

_NUMERIC_FEATURES = (
    "answered",
    "log_reply_seconds",
    "closed",
    "log_handling_seconds",
    "reopened",
    "outside_hours",
    "log_messages",
    "log_agent_comments",
)
SEED = 7
# A leaf averages at least this many rated chats, so weak or absent signal
# shrinks the prediction towards the mean instead of fitting noise.
MIN_CHATS_PER_LEAF = 100


def _log_seconds(column: str) -> F.Column:
    return F.log1p(F.greatest(F.coalesce(F.col(column), F.lit(0)), F.lit(0)).cast("double"))


def rating_features(sources: Sources) -> DataFrame:
    """One row per real chat: id, rating (NULL if unrated) and model features."""
    chats = sources.read("chats", ["source_channel"])
    parts = sources.read("chat_parts", ["author_type"])
    facts = chat_facts(chats, sources.chat_parts, sources.accounts, ["source_channel"])
    counts = (
        parts.dropDuplicates(["conversation_part_id"])
        .groupBy("conversation_id")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            F.count_if(
                (normalise_label("part_type") == "comment") & (normalise_label("author_type") == "admin")
            ).alias("agent_comments"),
        )
    )
    rows = facts.join(counts, "conversation_id", "left")
    return rows.select(
        "conversation_id",
        F.col("rating").cast("double").alias("rating"),
        F.col("seconds_to_first_reply").isNotNull().cast("double").alias("answered"),
        _log_seconds("seconds_to_first_reply").alias("log_reply_seconds"),
        F.col("seconds_to_last_close").isNotNull().cast("double").alias("closed"),
        _log_seconds("seconds_to_last_close").alias("log_handling_seconds"),
        F.coalesce(F.col("last_closed_at_utc") > F.col("first_closed_at_utc"), F.lit(False))
        .cast("double")
        .alias("reopened"),
        F.col("was_conversation_outside_office_hours").eqNullSafe(True).cast("double").alias("outside_hours"),
        F.log1p(F.coalesce(F.col("messages"), F.lit(0)).cast("double")).alias("log_messages"),
        F.log1p(F.coalesce(F.col("agent_comments"), F.lit(0)).cast("double")).alias("log_agent_comments"),
        F.coalesce(normalise_label("source_channel"), F.lit("unknown")).alias("channel"),
    )


def rating_pipeline() -> Pipeline:
    return Pipeline(
        stages=[
            StringIndexer(inputCol="channel", outputCol="channel_index", handleInvalid="keep"),
            OneHotEncoder(inputCols=["channel_index"], outputCols=["channel_vec"], handleInvalid="keep"),
            VectorAssembler(inputCols=[*_NUMERIC_FEATURES, "channel_vec"], outputCol="features"),
            RandomForestRegressor(
                labelCol="rating",
                featuresCol="features",
                numTrees=40,
                maxDepth=6,
                minInstancesPerNode=MIN_CHATS_PER_LEAF,
                seed=SEED,
            ),
        ]
    )


def _clipped(prediction: str = "prediction") -> F.Column:
    return F.least(F.lit(5.0), F.greatest(F.lit(1.0), F.col(prediction)))


def predict_ratings(sources: Sources) -> DataFrame:
    """Unrated real chats with their predicted rating (1..5, a real number)."""
    features = rating_features(sources).cache()
    rated = features.filter(F.col("rating").isNotNull())
    model = rating_pipeline().fit(rated)
    unrated = features.filter(F.col("rating").isNull())
    return model.transform(unrated).select("conversation_id", _clipped().alias("predicted_rating"))


def rating_model_evaluation(sources: Sources, test_share: float = 0.25) -> DataFrame:
    """Held-out root mean squared error of the model and of the mean-rating baseline."""
    rated = rating_features(sources).filter(F.col("rating").isNotNull())
    train, test = rated.randomSplit([1 - test_share, test_share], seed=SEED)
    train, test = train.cache(), test.cache()
    predicted = rating_pipeline().fit(train).transform(test).withColumn("prediction", _clipped())
    evaluator = RegressionEvaluator(labelCol="rating", predictionCol="prediction", metricName="rmse")
    mean_rating = train.agg(F.avg("rating")).first()[0]
    baseline = test.withColumn("prediction", F.lit(mean_rating))
    spark = rated.sparkSession
    return spark.createDataFrame(
        [(evaluator.evaluate(predicted), evaluator.evaluate(baseline), test.count())],
        "model_rmse double, mean_baseline_rmse double, test_chats bigint",
    )
