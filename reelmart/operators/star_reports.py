"""Reports over the star schema.

Percent viewed is the unweighted mean of the fact table's daily means, not a mean over events.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.measures import (
    pooled_mean_share,
    partial_share_aggs,
    sum_columns,
)
from reelmart.operators.frames import union_all
from reelmart.operators.keyed import join_lookup


def union_star_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the three tables, adding ``table_name`` and filling missing columns with nulls."""
    table_names = ("fact_media_engagement", "dim_media", "dim_visitor")
    return union_all(
        [
            tables[name].select(F.lit(name).alias("table_name"), "*")
            for name in table_names
        ]
    )


def denormalize_fact(
    fact: DataFrame, media: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Left join the media and visitor dimension attributes onto the fact table."""
    media_attributes = media.select("media_id", "title", "url", "channel")
    return join_lookup(
        join_lookup(fact, media_attributes, ["media_id"]), visitors, ["visitor_id"]
    )


def summarize_media(fact: DataFrame, media: DataFrame) -> DataFrame:
    """Aggregate plays, reach and percent viewed per video, adding its title and lifetime hours."""
    per_video = fact.groupBy("media_id").agg(
        F.sum("play_count").alias("plays"),
        F.count_distinct("visitor_id").alias("unique_viewers"),
        F.avg("watched_percent_event").alias("avg_percent_viewed"),
    )
    return per_video.join(
        media.select("media_id", "title", "hours_watched"), "media_id", "left"
    )


def channel_scorecard(
    fact: DataFrame, media: DataFrame, measures: DataFrame
) -> DataFrame:
    """Aggregate video count, plays, reach, percent viewed and lifetime hours per channel.

    A single scan of the fact table produces one row per video and one per viewer in each channel.
    Hours are then joined from ``measures`` (one row per video), so they are not double counted.
    """
    partial_aggregates = (
        _with_channel(fact, media)
        .groupingSets(
            [["channel", "media_id"], ["channel", "visitor_id"]],
            "channel",
            "media_id",
            "visitor_id",
        )
        .agg(
            (F.grouping("media_id") == 0).alias("is_video"),
            F.sum("play_count").alias("plays"),
            *partial_share_aggs("watched_percent_event"),
        )
    )
    # Count viewers first to keep per-viewer rows out of the join.
    video_aggs = [
        F.sum(F.when(F.col("is_video"), F.col(name))).alias(name)
        for name in ("plays", "share_sum", "share_count")
    ]
    per_video = partial_aggregates.groupBy("channel", "media_id").agg(
        F.count("visitor_id").alias("viewers"), *video_aggs
    )
    return (
        join_lookup(per_video, measures, ["media_id"])
        .groupBy("channel")
        .agg(
            F.count("media_id").alias("videos"),
            F.sum("plays").alias("plays"),
            F.sum("viewers").alias("unique_viewers"),
            pooled_mean_share().alias("avg_percent_viewed"),
            F.sum("total_watch_time").alias("lifetime_hours"),
        )
    )


def engagement_cube(
    fact: DataFrame, media: DataFrame, visitors: DataFrame
) -> DataFrame:
    """Build a cube of plays, exact reach and percent viewed by channel, country and month.

    ``level`` is a bitmask of the rolled-up dimensions: 4 for channel, 2 for country, 1 for month.
    Each visitor has one country, so reach is additive across countries. Only channel and month
    need per-visitor subtotals, which expands each row 4 times instead of 8.
    """
    monthly = (
        _with_channel(fact, media)
        .groupBy("channel", "visitor_id", F.trunc("date", "month").alias("month"))
        .agg(
            F.sum("play_count").alias("plays"),
            *partial_share_aggs("watched_percent_event"),
        )
    )
    grouping_sets = [["channel", "month"], ["channel"], ["month"], []]
    per_visitor = (
        join_lookup(monthly, visitors.select("visitor_id", "country"), ["visitor_id"])
        .groupingSets(
            [["visitor_id", "country", *dimensions] for dimensions in grouping_sets],
            "visitor_id",
            "country",
            "channel",
            "month",
        )
        .agg(
            (4 * F.grouping("channel") + F.grouping("month")).alias("inner_level"),
            *sum_columns("plays", "share_sum", "share_count"),
        )
    )
    group_keys = ["inner_level", "channel", "month"]
    cube = per_visitor.groupingSets(
        [[*group_keys, "country"], group_keys], *group_keys, "country"
    ).agg(
        (F.col("inner_level") + 2 * F.grouping("country")).alias("level"),
        F.sum("plays").alias("plays"),
        F.count("visitor_id").alias("unique_viewers"),
        pooled_mean_share().alias("avg_percent_viewed"),
    )
    return cube.select(
        "level",
        "channel",
        "country",
        "month",
        "plays",
        "unique_viewers",
        "avg_percent_viewed",
    )


def _with_channel(fact: DataFrame, media: DataFrame) -> DataFrame:
    return join_lookup(fact, media.select("media_id", "channel"), ["media_id"])
