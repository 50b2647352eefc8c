"""Timestamp parsing and deduplication for viewing events."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.times import instant, written_date
from reelmart.operators.frames import filter_not_null, with_column_no_pushdown

# Among duplicates, prefer the row from the latest poll, then the highest percent viewed.
_DEDUP_ORDER = (
    "source_file",
    "percent_viewed",
    "media_id",
    "visitor_key",
    "received_at",
)


def with_date(events: DataFrame, *required: str) -> DataFrame:
    """Add ``date`` as written in ``received_at`` and drop rows with nulls in ``required``."""
    return filter_not_null(
        with_column_no_pushdown(events, "date", written_date(F.col("received_at"))),
        *required
    )


def with_time(events: DataFrame, *required: str) -> DataFrame:
    """Add the event timestamp as ``time`` and drop rows with nulls in ``required``."""
    return filter_not_null(
        with_column_no_pushdown(events, "time", instant(F.col("received_at"))),
        *required
    )


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Return the latest row per ``event_key``, with the number of occurrences in ``copies``.

    Polls overlap because each one restarts from the newest event. Rows with a null key cannot be
    deduplicated and are all kept.
    """
    deduplicated = (
        filter_not_null(events, "event_key")
        .groupBy("event_key")
        .agg(
            F.max(F.struct(*_DEDUP_ORDER)).alias("newest"), F.count("*").alias("copies")
        )
        .select("event_key", "newest.*", "copies")
    )
    null_key_events = events.filter(F.isnull("event_key")).select(
        "event_key", *_DEDUP_ORDER
    )
    return deduplicated.unionByName(null_key_events.withColumn("copies", F.lit(1)))


def count_views(events: DataFrame, keys: Sequence[str], share: Column) -> DataFrame:
    """Aggregate ``raw_plays`` (row count), ``views``, ``share_sum`` and ``share_count`` per group.

    Shares are aggregated over views. Rows with the same ``event_key`` count as one view with their
    maximum share; each row with a null key counts as a separate view.
    """
    is_null_key = F.col("event_key").isNull()
    per_event = events.groupBy(*keys, "event_key").agg(
        F.count("*").alias("copies"),
        F.when(is_null_key, F.sum(share)).otherwise(F.max(share)).alias("share_sum"),
        F.count(share).alias("shares"),
    )

    def count_deduplicated(column: str) -> Column:
        return F.sum(
            F.when(is_null_key, F.col(column)).otherwise(
                F.least(F.col(column), F.lit(1))
            )
        )

    return per_event.groupBy(*keys).agg(
        F.sum("copies").alias("raw_plays"),
        count_deduplicated("copies").alias("views"),
        F.sum("share_sum").alias("share_sum"),
        count_deduplicated("shares").alias("share_count"),
    )


def get_audiences(events: DataFrame) -> DataFrame:
    """Return the distinct ``(media_id, visitor_key)`` pairs where neither is null."""
    return (
        filter_not_null(events, "media_id", "visitor_key")
        .select("media_id", "visitor_key")
        .distinct()
    )
