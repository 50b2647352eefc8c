"""Live activity: plays per channel over a one-hour window that slides every 15 minutes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.file_names import file_stamp
from reelmart.functions.measures import partial_share_aggs, sum_columns
from reelmart.functions.times import SECONDS_PER_DAY, seconds_between, time_bucket_start
from reelmart.operators.events import with_time
from reelmart.operators.keyed import join_lookup

PERIOD_SECONDS = 60 * 60
STEP_SECONDS = 15 * 60
MAX_DELAY_SECONDS = 7 * SECONDS_PER_DAY


def with_rejection_reason(events: DataFrame) -> DataFrame:
    """Add ``time``, and a rejection ``reason`` for rows that are late or have no parseable time.

    Lateness is measured against the poll that ingested the row, not against other rows, so the
    result does not depend on the order in which files are processed.
    """
    delay = seconds_between(F.col("time"), file_stamp(F.col("source_file")))
    reason = F.when(F.isnull("time"), "unreadable_time").when(
        delay > MAX_DELAY_SECONDS, "too_late"
    )
    return with_time(events).withColumn("reason", reason)


def channel_periods(events: DataFrame, channels: DataFrame) -> DataFrame:
    """Aggregate plays and share sums per channel and sliding window, for events with a ``time``."""
    buckets = events.groupBy(
        "media_id", time_bucket_start(F.col("time"), STEP_SECONDS).alias("step")
    ).agg(F.count("*").alias("plays"), *partial_share_aggs("percent_viewed"))
    sliding_window = F.window(
        "step", f"{PERIOD_SECONDS} seconds", f"{STEP_SECONDS} seconds"
    )
    windowed = join_lookup(buckets, channels, ["media_id"]).withColumn(
        "period", sliding_window
    )
    return merge_channel_periods(
        windowed.withColumn("period_start", F.col("period.start"))
    )


def merge_channel_periods(partials: DataFrame) -> DataFrame:
    """Merge partial ``channel_periods`` aggregates computed over disjoint sets of events."""
    grouped = partials.groupBy("channel", "period_start")
    return grouped.agg(*sum_columns("plays", "share_sum", "share_count"))
