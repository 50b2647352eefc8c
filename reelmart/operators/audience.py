"""Audience metrics: exact reach, loyalty and retention.

Windows in this module run over distinct days or weeks, so their size is bounded by the date range,
regardless of how many events a video or visitor has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.measures import partial_share_aggs, sum_columns
from reelmart.functions.times import SECONDS_PER_DAY, seconds_between, week_start
from reelmart.functions.urls import placement_columns
from reelmart.operators.events import with_date, with_time
from reelmart.operators.frames import filter_not_null
from reelmart.operators.keyed import join_lookup


def viewing_days(events: DataFrame) -> DataFrame:
    """Return the distinct ``(media_id, visitor_key, date)`` rows that contain no nulls."""
    columns = ("media_id", "visitor_key", "date")
    return with_date(events, *columns).select(*columns).distinct()


def rolling_reach(events: DataFrame, window_days: Sequence[int] = (7, 28)) -> DataFrame:
    """Count distinct viewers per video and active day, and over each trailing ``window_days``.

    Each view adds 1 on its date and subtracts 1 when the window expires or the viewer next watches,
    whichever is first. Reach is the running sum of these deltas, so no viewer sets are stored.
    """
    reach_cols = {days: f"viewers_{days}d" for days in window_days}

    def build_delta(
        day: Column, increment: int, expiring_window: int | None = None
    ) -> Column:
        deltas = (
            F.lit(increment - (days == expiring_window)).alias(name)
            for days, name in reach_cols.items()
        )
        return F.struct(
            day.alias("date"), F.lit(increment).alias("viewers_1d"), *deltas
        )

    next_date = F.lead("date").over(
        Window.partitionBy("media_id", "visitor_key").orderBy("date")
    )
    expirations = [
        build_delta(F.least(F.date_add("date", days), "next_date"), 0, days)
        for days in window_days
    ]
    cumulative_window = Window.partitionBy("media_id").orderBy("date")
    return (
        viewing_days(events)
        .withColumn("next_date", next_date)
        .select(
            "media_id", F.inline(F.array(build_delta(F.col("date"), 1), *expirations))
        )
        .groupBy("media_id", "date")
        .agg(*sum_columns("viewers_1d", *reach_cols.values()))
        .withColumns(
            {name: F.sum(name).over(cumulative_window) for name in reach_cols.values()}
        )
        .filter(F.col("viewers_1d") > 0)
    )


def new_and_returning(events: DataFrame) -> DataFrame:
    """Split each video's daily viewers into first-time, new-to-video and repeat counts."""
    days = viewing_days(events)
    first_visits = days.groupBy("visitor_key").agg(F.min("date").alias("debut"))
    first_viewing = F.min("date").over(Window.partitionBy("media_id", "visitor_key"))
    history = join_lookup(
        days.withColumn("first_viewing", first_viewing), first_visits, ["visitor_key"]
    )

    is_first_visit = F.col("date") == F.col("debut")
    is_repeat = F.col("date") > F.col("first_viewing")
    return history.groupBy("media_id", "date").agg(
        F.count("*").alias("viewers"),
        F.count_if(is_first_visit).alias("first_time_visitors"),
        F.count_if(~is_first_visit & ~is_repeat).alias("new_to_media"),
        F.count_if(is_repeat).alias("repeat_viewers"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute weekly retention for visitor cohorts defined by their first active week."""
    dated = with_date(events, "visitor_key", "date")
    weeks = dated.select("visitor_key", week_start(F.col("date")).alias("week"))
    week_number = (F.datediff("week", "cohort_week") / 7).cast("int")
    weekly_active = (
        weeks.distinct()
        .withColumn(
            "cohort_week", F.min("week").over(Window.partitionBy("visitor_key"))
        )
        .groupBy("cohort_week", week_number.alias("week_number"))
        .agg(F.count("*").alias("active_visitors"))
    )
    # Every member is active in week 0, so the maximum weekly count is the cohort size.
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    cohorts = weekly_active.withColumn("cohort_size", cohort_size)
    return cohorts.withColumn(
        "retention", F.col("active_visitors") / F.col("cohort_size")
    )


def visitor_profiles(events: DataFrame) -> DataFrame:
    """Compute each visitor's recency, frequency, favourite video, share watched and play rank."""
    grouping_sets = [["visitor_key", "media_id"], ["visitor_key", "date"]]
    facets = (
        with_date(events, "visitor_key")
        .groupingSets(grouping_sets, "visitor_key", "media_id", "date")
        .agg(
            (F.grouping("date") == 0).alias("is_day"),
            F.count("*").alias("plays"),
            *partial_share_aggs("percent_viewed"),
        )
    )

    def sum_over_days(name: str) -> Column:
        return F.sum(F.when(F.col("is_day"), F.col(name)))

    favourite_sort_key = F.when(
        F.col("media_id").isNotNull(), F.struct(-F.col("plays"), "media_id")
    )
    profiles = facets.groupBy(F.col("visitor_key").alias("visitor_id")).agg(
        sum_over_days("plays").alias("plays"),
        F.count("date").alias("active_days"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("media_id").alias("videos"),
        F.min(favourite_sort_key)["media_id"].alias("favourite_media"),
        F.try_divide(sum_over_days("share_sum"), sum_over_days("share_count")).alias(
            "avg_percent_viewed"
        ),
    )
    return join_lookup(profiles, _rank_play_counts(events), ["plays"])


def _rank_play_counts(events: DataFrame) -> DataFrame:
    """Build a lookup from each distinct ``plays`` count to its ``plays_rank``.

    Ranking visitors directly would sort them all in one task. This sorts only the distinct play
    counts, of which there are fewer than sqrt(2n) for n events: 1.4 million for a trillion events.
    """
    histogram = (
        filter_not_null(events, "visitor_key")
        .groupBy("visitor_key")
        .agg(F.count("*").alias("plays"))
        .groupBy("plays")
        .agg(F.count("*").alias("visitors"))
    )
    cumulative_visitors = F.sum("visitors").over(Window.orderBy(F.desc("plays")))
    return histogram.select(
        "plays", (cumulative_visitors - F.col("visitors") + 1).alias("plays_rank")
    )


def first_touch(events: DataFrame) -> DataFrame:
    """Attribute each visitor and all their plays to the site and campaign of their first view."""
    visitors = (
        with_time(events, "visitor_key", "time")
        .groupBy("visitor_key")
        .agg(
            F.min(F.struct("time", "embed_url")).alias("first"),
            F.max("time").alias("last_time"),
            F.count("*").alias("plays"),
        )
    )
    is_returning = (
        seconds_between(F.col("first.time"), F.col("last_time")) >= SECONDS_PER_DAY
    )
    sources = visitors.groupBy(*placement_columns(F.col("first.embed_url"))).agg(
        F.count("*").alias("visitors"),
        F.sum("plays").alias("plays"),
        F.count_if(is_returning).alias("returning_visitors"),
    )
    return sources.withColumn(
        "return_rate", F.col("returning_visitors") / F.col("visitors")
    )
