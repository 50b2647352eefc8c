"""The daily engagement fact table: plays per video, visitor and date, with video-level measures.

``play_rate``, ``total_watch_time`` and ``watched_percent_media`` describe the whole video and
repeat on each of its rows, so they must not be summed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import mean_share, partial_share_aggs, sum_columns
from reelmart.functions.times import utc_date
from reelmart.operators.events import with_date
from reelmart.operators.frames import union_all
from reelmart.operators.keyed import join_lookup
from reelmart.operators.snapshots import parse_snapshot_names, with_media_id

FACT_GRAIN = ("media_id", "visitor_id", "date")


def daily_plays(events: DataFrame) -> DataFrame:
    """Aggregate events to the fact grain, using only additive measures so loads can be merged."""
    return (
        with_date(events)
        .groupBy("media_id", F.col("visitor_key").alias("visitor_id"), "date")
        .agg(F.count("*").alias("play_count"), *partial_share_aggs("percent_viewed"))
    )


def fold_daily_plays(partials: DataFrame) -> DataFrame:
    """Merge partial ``daily_plays`` aggregates computed from disjoint sets of events."""
    return partials.groupBy(*FACT_GRAIN).agg(
        *sum_columns("play_count", "share_sum", "share_count")
    )


def select_event_columns(plays: DataFrame) -> DataFrame:
    """Select the fact columns that are derived only from events."""
    return plays.select(
        *FACT_GRAIN, "play_count", mean_share().alias("watched_percent_event")
    )


def build_event_fact(events: DataFrame) -> DataFrame:
    """Build the fact table without video-level measures, for reports that do not need them."""
    return select_event_columns(daily_plays(events))


def measure_state(stats: DataFrame, engagement: DataFrame) -> DataFrame:
    """Return each video's latest snapshot from each feed, as ``stats`` and ``curve``."""
    feeds = map(with_media_id, (stats, engagement))
    return fold_measure_state(_measure_candidates(*feeds, "source_file"))


def fold_measure_state(states: DataFrame) -> DataFrame:
    """Merge ``measure_state`` results computed from different files."""
    return states.groupBy("media_id").agg(
        F.max("stats").alias("stats"), F.max("curve").alias("curve")
    )


def select_measures(state: DataFrame) -> DataFrame:
    """Select the fact table's three video-level measures, one row per video."""
    return state.select("media_id", *_measure_columns())


def get_latest_measures(stats: DataFrame, engagement: DataFrame) -> DataFrame:
    """Return one row per video with the measures from its latest snapshot in each feed."""
    return select_measures(measure_state(stats, engagement))


def join_measures(plays: DataFrame, measures: DataFrame) -> DataFrame:
    """Join the results of ``daily_plays`` and ``get_latest_measures`` into the fact table."""
    return _select_fact_columns(join_lookup(plays, measures, ["media_id"]))


def fact_media_engagement(
    events: DataFrame, stats: DataFrame, engagement: DataFrame
) -> DataFrame:
    """Build the fact table with each video's latest measures, regardless of the row's date."""
    return join_measures(daily_plays(events), get_latest_measures(stats, engagement))


def fact_as_of(events: DataFrame, stats: DataFrame, engagement: DataFrame) -> DataFrame:
    """Build the fact table with point-in-time measures as of the end of each row's date.

    Snapshots and view dates are merged into one timeline per video, with at most one row per day,
    and the latest snapshot is forward-filled. This reduces the as-of join to an equi-join.
    """
    snapshots = _measure_candidates(
        parse_snapshot_names(stats),
        parse_snapshot_names(engagement),
        "stamp",
        "source_file",
    )
    snapshot_time = F.coalesce("stats.stamp", "curve.stamp")
    view_dates = with_date(events, "media_id", "date").select(
        "media_id", "date", F.lit(True).alias("watched")
    )
    running_window = Window.partitionBy("media_id").orderBy("date")
    timeline = (
        union_all(
            [
                snapshots.withColumn("date", utc_date(snapshot_time)),
                view_dates.distinct(),
            ]
        )
        .groupBy("media_id", "date")
        .agg(*(F.max(name).alias(name) for name in ("stats", "curve", "watched")))
        .withColumns(
            {name: F.max(name).over(running_window) for name in ("stats", "curve")}
        )
        .filter("watched")
        .select("media_id", "date", *_measure_columns())
    )
    return _select_fact_columns(
        join_lookup(daily_plays(events), timeline, ["media_id", "date"])
    )


def _measure_candidates(
    stats: DataFrame, engagement: DataFrame, *order_by: str
) -> DataFrame:
    """Union both feeds, packing each snapshot into a struct that sorts by ``order_by``."""
    return union_all(
        [
            stats.select(
                "media_id",
                F.struct(*order_by, "play_rate", "hours_watched").alias("stats"),
            ),
            engagement.select(
                "media_id", F.struct(*order_by, "engagement").alias("curve")
            ),
        ]
    )


def _measure_columns() -> list[Column]:
    return [
        F.col("stats.play_rate").alias("play_rate"),
        F.col("stats.hours_watched").alias("total_watch_time"),
        F.col("curve.engagement").alias("watched_percent_media"),
    ]


def _select_fact_columns(df: DataFrame) -> DataFrame:
    return df.select(
        *FACT_GRAIN,
        "play_count",
        "play_rate",
        "total_watch_time",
        mean_share().alias("watched_percent_event"),
        "watched_percent_media",
    )
