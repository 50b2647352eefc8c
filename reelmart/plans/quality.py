"""Data quality and completeness reports for the polled feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from reelmart import feeds
from reelmart.operators import quality
from reelmart.sources.inputs import read_events, read_table, read_tables

AUDIT_DATE = date(2025, 6, 2)


def orphan_media_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List videos that have events but are missing from the media dimension, with the reason."""
    return quality.orphan_media(
        *read_tables(spark, data_dir, "view_events", "media_metadata", "media_stats")
    )


def snapshot_freshness(
    spark: SparkSession,
    data_dir: str,
    *,
    audit_date: date = AUDIT_DATE,
    max_age_days: int = 7
) -> DataFrame:
    """Report polling regularity and staleness as of ``audit_date`` for each video and feed."""
    snapshots = {feed: read_table(spark, data_dir, feed) for feed in feeds.MEDIA_FEEDS}
    return quality.snapshot_freshness(snapshots, audit_date, max_age_days)


def event_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, distinct values and lengths for each string column of the events."""
    return quality.profile_fields(read_events(spark, data_dir))


def poll_overlap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the duplicate and late-arriving events landed on each polling day."""
    return quality.poll_overlap(read_events(spark, data_dir))


def poll_gap_report(
    spark: SparkSession, data_dir: str, *, event_limit: int = feeds.EVENT_LIMIT
) -> DataFrame:
    """Report whether each poll hit its event limit before reaching a previously ingested event."""
    return quality.poll_gaps(read_events(spark, data_dir), event_limit)


def reconcile_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile API play counts with events from the same period to measure polling coverage."""
    return quality.play_count_coverage(
        *read_tables(spark, data_dir, "view_events", "media_stats")
    )
