"""Visitor behaviour predictions, returned with the observed outcomes for backtesting.

Each model is trained only on events dated before a cutoff. Training examples are built one period
earlier, where the labels are already known, and the model then scores examples built at the cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.events import with_date
from reelmart.operators.keyed import join_lookup
from reelmart.scratch import materialize

DEEP_WATCH_THRESHOLD = 0.75

_PAIR_KEYS = ["media_id", "visitor_key"]

# Smoothing pseudo-count: shrinks small-sample means towards zero by adding this many
# zero-residual viewings.
_PRIOR_VIEWINGS = 3


def deep_watch_probabilities(
    events: DataFrame, cutoff: date, training_days: int = 14
) -> DataFrame:
    """Predict whether each video-visitor pair seen on or after ``cutoff`` reaches 75% viewed."""
    percent_viewed = F.col("percent_viewed")
    viewings = materialize(
        with_date(events, *_PAIR_KEYS, "date")
        .filter(percent_viewed.between(0, 1))
        .groupBy(*_PAIR_KEYS, "date")
        .agg(F.max(percent_viewed).alias("share"))
    )
    history = viewings.filter(F.col("date") < cutoff)
    predictions = _fit_and_predict(
        _build_deep_watch_examples(history, cutoff - timedelta(days=training_days)),
        _build_deep_watch_examples(viewings, cutoff),
        features=["media_effect", "visitor_effect", "earlier_viewings"],
        label="watched_deep",
    )
    return predictions.select(
        "media_id",
        F.col("visitor_key").alias("visitor_id"),
        "watched_deep",
        "probability",
    )


def _build_deep_watch_examples(viewings: DataFrame, cutoff: date) -> DataFrame:
    """Build labelled examples for pairs seen on or after ``cutoff``, with pre-cutoff features.

    The media effect is the smoothed mean deviation of a video's viewed share from 0.5. The visitor
    effect is the visitor's smoothed mean residual after subtracting the media effects.
    """
    is_feature_period = F.col("date") < cutoff
    is_label_period = F.col("date") >= cutoff

    def smoothed_mean(residual: Column) -> Column:
        return F.sum(residual) / (F.count("*") + _PRIOR_VIEWINGS)

    pairs = viewings.groupBy(*_PAIR_KEYS).agg(
        F.avg(F.when(is_feature_period, F.col("share") - 0.5)).alias("depth"),
        F.log1p(F.count_if(is_feature_period)).alias("earlier_viewings"),
        (F.max(F.when(is_label_period, F.col("share"))) >= DEEP_WATCH_THRESHOLD).alias(
            "watched_deep"
        ),
    )
    pairs = materialize(pairs)
    historical_pairs = pairs.filter(F.col("depth").isNotNull())
    media_effects = historical_pairs.groupBy("media_id").agg(
        smoothed_mean(F.col("depth")).alias("media_effect")
    )
    visitor_effects = (
        join_lookup(historical_pairs, media_effects, ["media_id"])
        .groupBy("visitor_key")
        .agg(
            smoothed_mean(F.col("depth") - F.col("media_effect")).alias(
                "visitor_effect"
            )
        )
    )
    labelled_pairs = pairs.filter(F.col("watched_deep").isNotNull())
    examples = join_lookup(
        join_lookup(labelled_pairs, media_effects, ["media_id"]),
        visitor_effects,
        ["visitor_key"],
    )
    return examples.fillna(0.0, ["media_effect", "visitor_effect"])


def return_probabilities(
    events: DataFrame, cutoff: date, horizon_days: int = 14
) -> DataFrame:
    """Predict whether each visitor seen before ``cutoff`` returns within ``horizon_days``."""
    visitor_days = materialize(
        with_date(events, "visitor_key", "date")
        .select("visitor_key", "date")
        .distinct()
    )
    predictions = _fit_and_predict(
        _build_return_examples(
            visitor_days, cutoff - timedelta(days=horizon_days), horizon_days
        ),
        _build_return_examples(visitor_days, cutoff, horizon_days),
        features=["absence", "tenure", "active_days", "recent_days"],
        label="returned",
    )
    return predictions.select(
        F.col("visitor_key").alias("visitor_id"), "returned", "probability"
    )


def _build_return_examples(
    visitor_days: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Build recency and frequency features and a label for each visitor seen before ``cutoff``."""
    day_offset = F.datediff("date", F.lit(cutoff))
    age_days = F.when(day_offset < 0, -day_offset)
    examples = visitor_days.groupBy("visitor_key").agg(
        F.log(F.min(age_days)).alias("absence"),
        F.log(F.max(age_days)).alias("tenure"),
        F.log1p(F.count(age_days)).alias("active_days"),
        F.log1p(F.count_if(age_days <= 2 * horizon_days)).alias("recent_days"),
        F.bool_or(day_offset.between(0, horizon_days - 1)).alias("returned"),
    )
    return examples.filter(F.col("absence").isNotNull())


def _fit_and_predict(
    training_set: DataFrame, scoring_set: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a logistic regression and add the ``probability`` of ``label`` to ``scoring_set``."""
    training_set = materialize(
        training_set.select(*features, F.col(label).cast("double").alias("label"))
    )
    row_count, positive_count = training_set.agg(
        F.count("*"), F.count_if(F.col("label") > 0)
    ).first()
    if positive_count in (0, row_count):
        # The training set is empty or has a single class, so fall back to the smoothed base rate.
        return scoring_set.withColumn(
            "probability", F.lit((positive_count + 1) / (row_count + 2))
        )

    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4)
    model = regression.fit(assembler.transform(training_set))
    predictions = model.transform(assembler.transform(scoring_set))
    return predictions.withColumn(
        "probability", vector_to_array(F.col("probability"))[1]
    )
