"""Validate raw files and parse them into typed records.

The functions take rows with ``feed``, ``source_file`` and a text ``body`` from any source: JSON
folders, a table of files, or payloads landed from captures.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions import payloads
from reelmart.functions.file_names import extract_feed, file_name, is_valid_file_name
from reelmart.operators.frames import filter_not_null, with_column_no_pushdown
from reelmart.schemas import RECORD_FIELDS, STATS_MEASURES


def with_feed_and_source_file(files: DataFrame) -> DataFrame:
    """Derive ``feed`` (null if unrecognized) and ``source_file`` from ``path`` where missing."""
    derived_cols = {
        "feed": extract_feed(F.col("path")),
        "source_file": file_name(F.col("path")),
    }
    coalesced_cols = {
        name: F.coalesce(name, derived_cols[name])
        for name in derived_cols.keys() & set(files.columns)
    }
    return files.withColumns(derived_cols | coalesced_cols)


def parse_snapshot_records(
    files: DataFrame, feed: str, fields: str | None = None
) -> DataFrame:
    """Parse each valid file of a per-video feed into a row, using ``fields`` or the feed schema."""
    valid_files = files.filter(
        (F.col("feed") == feed) & payloads.is_snapshot(F.col("body"))
    )
    record = payloads.decode(F.col("body"), fields or RECORD_FIELDS[feed])
    return with_column_no_pushdown(valid_files, "record", record).select(
        "source_file", "record.*"
    )


def parse_event_records(files: DataFrame, *carry: str) -> DataFrame:
    """Parse valid event files into one typed row per event, with its ``pos`` in the file."""
    valid_files = files.filter(
        (F.col("feed") == feeds.EVENTS) & (payloads.batch_size(F.col("body")) > 0)
    )
    batch = payloads.decode(
        F.col("body"), f"array<struct<{RECORD_FIELDS[feeds.EVENTS]}>>"
    )
    exploded = valid_files.select(
        "source_file", *carry, F.posexplode(batch).alias("pos", "event")
    )
    return exploded.select("source_file", "pos", *carry, "event.*")


def parse_files(files: DataFrame) -> DataFrame:
    """Validate each file once, then set its skip ``reason`` or parse it into its feed's column."""
    schemas = {feed: RECORD_FIELDS[feed] for feed in feeds.MEDIA_FEEDS}
    schemas[feeds.EVENTS] = f"array<struct<{RECORD_FIELDS[feeds.EVENTS]}>>"
    payload_cols = [
        F.when(
            F.isnull("reason") & (F.col("feed") == feed),
            payloads.decode(F.col("body"), schema),
        ).alias(feed)
        for feed, schema in schemas.items()
    ]
    return (
        with_column_no_pushdown(files, "reason", skip_reason())
        .select("*", *payload_cols)
        .drop("body")
    )


def select_feed_records(parsed_files: DataFrame, feed: str) -> DataFrame:
    """Select one feed's typed records from the output of ``parse_files``."""
    valid_files = parsed_files.filter(F.isnull("reason") & (F.col("feed") == feed))
    return valid_files.select(
        "source_file", F.inline(feed) if feed == feeds.EVENTS else f"{feed}.*"
    )


def split_parsed_feeds(parsed_files: DataFrame) -> feeds.FeedReader:
    """Split parsed files into one DataFrame per feed using ``select_feed_records``."""
    feed_order = (feeds.EVENTS, feeds.METADATA, feeds.STATS, feeds.ENGAGEMENT)
    return feeds.FeedReader(
        *(select_feed_records(parsed_files, feed) for feed in feed_order)
    )


def explode_assets(metadata: DataFrame) -> DataFrame:
    """Explode metadata snapshots to one row per asset; a snapshot without assets keeps one row."""
    exploded = metadata.select(
        "*", F.posexplode_outer("assets").alias("asset_pos", "asset")
    )
    return exploded.select(
        "source_file",
        "asset_pos",
        "hashed_id",
        "id",
        "name",
        "created",
        F.col("project.name").alias("channel"),
        F.col("asset.type").alias("asset_type"),
        F.col("asset.url").alias("asset_url"),
    )


def serialize_stats(stats: DataFrame) -> DataFrame:
    """Serialize typed statistics to ``source_file`` and a JSON ``body`` with all six measures."""
    return stats.select("source_file", payloads.encode(*STATS_MEASURES).alias("body"))


def skip_reason() -> Column:
    """Return the reason the loaders skip a file, or null if the file is loaded."""
    body = F.col("body")
    is_event_feed = F.col("feed") == feeds.EVENTS
    batch_size = payloads.batch_size(body)
    is_valid = F.when(is_event_feed, batch_size > 0).otherwise(
        payloads.is_snapshot(body)
    )
    is_empty = F.when(is_event_feed, batch_size == 0).otherwise(
        payloads.is_empty_object(body)
    )
    # Short-circuit on valid files so that only the few invalid ones are parsed again.
    return (
        F.when(F.col("feed").isNull(), "unknown_feed")
        .when(is_valid, None)
        .when(~payloads.is_json(body), "invalid_json")
        .when(is_empty, "empty_payload")
        .otherwise("wrong_shape")
    )


def quarantine_reason() -> Column:
    """Return ``skip_reason``, or ``bad_name`` for an otherwise valid file with a malformed name."""
    has_invalid_name = ~is_valid_file_name(F.col("source_file"), F.col("feed"))
    return F.coalesce(skip_reason(), F.when(has_invalid_name, "bad_name"))


def observed_fields(files: DataFrame) -> DataFrame:
    """List each feed's observed top-level fields and JSON types, with their first and last file."""
    body = F.col("body")
    batch = F.when(payloads.batch_size(body) > 0, payloads.parse_batch_elements(body))
    snapshot = F.when(payloads.is_snapshot(body), F.array(body))
    records = F.when(F.col("feed") == feeds.EVENTS, batch).otherwise(snapshot)
    return (
        filter_not_null(files, "feed")
        .select("feed", "path", F.explode(records).alias("record"))
        .select("feed", "path", F.inline(payloads.field_types(F.col("record"))))
        .groupBy("feed", "field", "json_type")
        .agg(
            F.count("*").alias("records"),
            F.min("path").alias("first_path"),
            F.max("path").alias("last_path"),
        )
    )
