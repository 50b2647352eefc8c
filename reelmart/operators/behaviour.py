"""Visitor behaviour analysis: marketing segmentation and rule-based bot and kiosk detection."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import clip_share
from reelmart.functions.times import time_bucket
from reelmart.operators.events import with_time
from reelmart.operators.frames import union_all, filter_not_null
from reelmart.operators.keyed import split_skewed_keys, anti_join
from reelmart.scratch import materialize

# Activity levels that humans rarely reach. Meeting any one of them flags a visitor.
AUTOMATION_THRESHOLDS = {
    "views_per_video": 25,
    "views_per_day": 40,
    "hours_per_day": 12,
    "peak_hourly_views": 60,
}


def segments(events: DataFrame, num_segments: int = 5, seed: int = 7) -> DataFrame:
    """Assign each visitor a k-means ``segment`` based on plays, videos and mean share watched.

    Segments are numbered from the lightest viewers to the heaviest.
    """
    visitors = materialize(
        filter_not_null(events, "visitor_key")
        .groupBy(F.col("visitor_key").alias("visitor_id"))
        .agg(
            F.count("*").alias("plays"),
            F.count_distinct("media_id").alias("videos"),
            F.coalesce(F.avg(clip_share(F.col("percent_viewed"))), F.lit(0.0)).alias(
                "avg_share"
            ),
        )
    )
    if visitors.isEmpty():
        return visitors.withColumn("segment", F.lit(0))

    log_transformed = visitors.withColumns(
        {"log_plays": F.log1p("plays"), "log_videos": F.log1p("videos")}
    )
    feature_cols = ["log_plays", "log_videos", "avg_share"]
    assembled = VectorAssembler(inputCols=feature_cols, outputCol="raw").transform(
        log_transformed
    )
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(
        assembled
    )
    scaled = scaler.transform(assembled)
    # Unlike the default solver, "row" handles fewer distinct points than segments.
    model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.01, solver="row").fit(
        scaled
    )

    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    segment_ids = F.lit([sorted(centroids).index(centroid) for centroid in centroids])
    return model.transform(scaled).select(
        *visitors.columns, F.get(segment_ids, F.col("prediction")).alias("segment")
    )


def automation_scores(
    events: DataFrame, limits: dict[str, float] = AUTOMATION_THRESHOLDS
) -> DataFrame:
    """Compute each visitor's bot and kiosk signals, a ``score`` in 0..1, and the ``reasons``.

    Kiosks loop a few videos all day, and bots play faster than a human can. When the strongest
    signal reaches its threshold, the score is 0.5 and ``is_automated`` becomes true. Duplicate
    events from overlapping polls count once.
    """
    non_skewed, skewed = split_skewed_keys(
        filter_not_null(events, "visitor_key"), "visitor_key"
    )
    subsets = [_select_plays(non_skewed).repartition("visitor_id")]
    if skewed is not None:
        subsets.append(_select_plays(skewed))
    signals = union_all([_compute_automation_signals(plays) for plays in subsets])
    max_ratio = F.greatest(
        F.lit(0.0), *(F.col(name) / limit for name, limit in limits.items())
    )
    reasons = F.array_compact(
        F.array(*(F.when(F.col(name) >= limit, name) for name, limit in limits.items()))
    )
    return signals.withColumns(
        {
            "score": max_ratio / (1 + max_ratio),
            "is_automated": max_ratio >= 1,
            "reasons": F.array_join(reasons, ","),
        }
    )


def _select_plays(events: DataFrame) -> DataFrame:
    visitor_id = F.col("visitor_key").alias("visitor_id")
    return with_time(events).select(visitor_id, "event_key", "media_id", "time")


def _compute_automation_signals(plays: DataFrame) -> DataFrame:
    """Compute the threshold metrics, with no extra shuffle if plays are partitioned by visitor."""
    hour = time_bucket(F.col("time"), 3600)
    facet_cols = {
        "media_id": F.col("media_id"),
        "day": F.floor(hour / 24),
        "hour": hour,
    }

    def build_grouping_key(facet: str) -> Column:
        masked_cols = (
            F.when(F.lit(name == facet), value).alias(name)
            for name, value in facet_cols.items()
        )
        return F.struct(F.lit(facet == "media_id").alias("is_video"), *masked_cols)

    facet_counts = (
        plays.distinct()
        .select("visitor_id", F.inline(F.array(*map(build_grouping_key, facet_cols))))
        .groupBy("visitor_id", "is_video", *facet_cols)
        .agg(F.count("*").alias("views"))
    )

    def facet_views(facet: str) -> Column:
        return F.when(F.col(facet).isNotNull(), F.col("views"))

    return facet_counts.groupBy("visitor_id").agg(
        F.sum(F.when(F.col("is_video"), F.col("views"))).alias("views"),
        F.avg(facet_views("media_id")).alias("views_per_video"),
        F.avg(facet_views("day")).alias("views_per_day"),
        F.try_divide(F.count("hour"), F.count("day")).alias("hours_per_day"),
        F.max(facet_views("hour")).alias("peak_hourly_views"),
    )


def drop_automated_events(
    events: DataFrame, scores: DataFrame | None = None
) -> DataFrame:
    """Drop events from visitors flagged in ``scores``, which defaults to ``automation_scores``."""
    scores = automation_scores(events) if scores is None else scores
    flagged = scores.filter("is_automated").select(
        F.col("visitor_id").alias("visitor_key")
    )
    # Materialize the small key set so Spark knows its size and can broadcast it, avoiding a shuffle
    # of the events.
    return anti_join(events, materialize(flagged), ["visitor_key"])
