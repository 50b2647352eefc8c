"""Reports on visitor reach, retention, sessions and viewing paths."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators import (
    audience,
    households,
    journeys,
    lineups,
    media_graph,
    overlap,
)
from reelmart.sources.inputs import read_events


def rolling_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day unique viewer counts per video."""
    return audience.rolling_reach(read_events(spark, data_dir))


def new_vs_returning_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each video's daily viewers into new overall, new to the video, and returning."""
    return audience.new_and_returning(read_events(spark, data_dir))


def visitor_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the visitors in each weekly cohort who return in later weeks."""
    return audience.cohort_retention(read_events(spark, data_dir))


def visitor_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each visitor's recency, frequency, favourite video and rank by plays."""
    return audience.visitor_profiles(read_events(spark, data_dir))


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's events, splitting on inactivity gaps of over 30 minutes."""
    return journeys.sessions(read_events(spark, data_dir))


def max_reach_lineup(
    spark: SparkSession, data_dir: str, *, size: int = 20
) -> DataFrame:
    """Select campaign videos for high combined reach and report each one's incremental reach."""
    return lineups.build_reach_lineup(read_events(spark, data_dir), size)


def next_media_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the transitions from each video to the next one played."""
    return journeys.transitions(read_events(spark, data_dir))


def audience_overlap(
    spark: SparkSession, data_dir: str, *, min_shared: int = 5
) -> DataFrame:
    """Compute audience overlap for video pairs with at least ``min_shared`` viewers in common."""
    return overlap.shared_audiences(read_events(spark, data_dir), min_shared)


def visitor_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group visitor keys linked by shared IP addresses, to count audiences by household."""
    return households.households(read_events(spark, data_dir))


def household_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unique viewers and households per video."""
    return households.household_reach(read_events(spark, data_dir))


def first_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visitors by first-touch site and campaign, and those returning a day or more later."""
    return audience.first_touch(read_events(spark, data_dir))


def media_pagerank(
    spark: SparkSession, data_dir: str, *, iterations: int = 20
) -> DataFrame:
    """Compute each video's PageRank in the video-to-video transition graph."""
    return media_graph.compute_media_pagerank(read_events(spark, data_dir), iterations)


def media_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of videos watched in sequence, as candidate playlists."""
    return media_graph.detect_playlist_communities(read_events(spark, data_dir))
