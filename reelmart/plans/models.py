"""Jobs that train models on viewing history.

Jobs with a ``cutoff`` or ``start`` train only on events before that date, leaving later events as
a holdout set for evaluation.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import (
    automation,
    behaviour,
    effects,
    forecasts,
    predictions,
    recommendations,
)
from reelmart.operators.events import with_date
from reelmart.sources.inputs import has_tables, read_events, read_tables

HOLDOUT_START = date(2025, 5, 19)
FORECAST_START = date(2025, 5, 26)


def recommend_media(
    spark: SparkSession, data_dir: str, *, cutoff: date = HOLDOUT_START, offers: int = 5
) -> DataFrame:
    """Return ranked recommendations of unwatched videos for each visitor."""
    training_events = with_date(read_events(spark, data_dir)).filter(
        F.col("date") < cutoff
    )
    return recommendations.recommend(training_events, offers)


def predict_deep_watch(
    spark: SparkSession, data_dir: str, *, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that a visitor watches 75% of a video, with actual outcomes."""
    return predictions.deep_watch_probabilities(read_events(spark, data_dir), cutoff)


def predict_visitor_return(
    spark: SparkSession, data_dir: str, *, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Predict each known visitor's two-week return probability, with actual outcomes."""
    return predictions.return_probabilities(read_events(spark, data_dir), cutoff)


def forecast_media_plays(
    spark: SparkSession, data_dir: str, *, start: date = FORECAST_START
) -> DataFrame:
    """Return forecast and actual daily plays per video for the week beginning on ``start``."""
    return forecasts.forecast_plays(read_events(spark, data_dir), start)


def segment_visitors(
    spark: SparkSession, data_dir: str, *, segments: int = 5
) -> DataFrame:
    """Cluster visitors into behavioural segments by viewing volume and watch depth."""
    return behaviour.segments(read_events(spark, data_dir), segments)


def flag_automated_viewers(
    spark: SparkSession, data_dir: str, *, limits_only: bool = False
) -> DataFrame:
    """Score each visitor for bot-like or kiosk-like viewing, with the reasons for each flag.

    The model is trained on ``audit_events`` and ``visitor_reviews``. If either table is missing or
    ``limits_only`` is set, falls back to four fixed thresholds that flag only extreme cases.
    """
    training_tables = ("audit_events", "visitor_reviews")
    model = None
    if not limits_only and has_tables(spark, data_dir, *training_tables):
        model = automation.fit_automation(
            *read_tables(spark, data_dir, *training_tables)
        )
    return automation.predict_automation_scores(read_events(spark, data_dir), model)


def engagement_effects(
    spark: SparkSession, data_dir: str, *, penalty: float = 5
) -> DataFrame:
    """Estimate video, visitor and embed site effects on percent viewed, controlling for each other.

    A video seen only by highly engaged visitors has a high mean but not a high effect. ``penalty``
    is the regularization strength: it shrinks the effects of entities with few plays towards 0,
    equivalent to adding that many plays at the global mean.
    """
    return effects.fit_engagement_effects(read_events(spark, data_dir), penalty)
