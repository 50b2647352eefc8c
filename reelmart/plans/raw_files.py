"""Jobs that load, validate, compact and export raw JSON files.

``data_dir`` contains either the ``raw/{feed}/`` directories or a ``raw_files`` table of their
files. It can also be a raw zone of landed or compacted files.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.file_names import file_date, file_stamp, extract_top_folder
from reelmart.functions.payloads import decode
from reelmart.operators import raw_files
from reelmart.operators.frames import count_rows_by_table
from reelmart.operators.snapshots import mark_latest, with_media_id
from reelmart.schemas import STATS_FIELDS, STATS_MEASURES
from reelmart.scratch import resolve_output_dir, temporary
from reelmart.sources.inputs import read_table, table_path
from reelmart.sources.merging import distinct_partitions, upsert
from reelmart.sources.outputs import overwrite_json_lines, overwrite_parquet
from reelmart.sources.raw_folders import read_raw_files, require_all_feeds
from reelmart.sources.raw_zone import PACKED_FILES
from reelmart.sources.store import open_store


class LostFilesError(RuntimeError):
    """Raised when source files are missing from the landing table after compaction."""


def load_metadata_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load metadata files as typed rows, one per asset, tagged with the source file."""
    return raw_files.explode_assets(_read_snapshots(spark, data_dir, feeds.METADATA))


def load_stats_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load statistics files as typed rows, with the media ID and fetch time from each file name."""
    fetched_at = file_stamp(F.col("source_file")).alias("fetched_at")
    stats = with_media_id(_read_snapshots(spark, data_dir, feeds.STATS))
    return stats.select("source_file", "media_id", fetched_at, *STATS_MEASURES)


def load_engagement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load engagement files as typed rows and flag each video's latest snapshot."""
    # Only the curve's length is needed. Read elements as strings so that any type is counted.
    snapshots = _read_snapshots(
        spark,
        data_dir,
        feeds.ENGAGEMENT,
        "engagement double, engagement_data array<string>",
    )
    slice_counts = snapshots.select(
        "source_file", "engagement", F.array_size("engagement_data").alias("slices")
    )
    return mark_latest(slice_counts).select(
        "source_file", "media_id", "engagement", "slices", "is_latest"
    )


def load_event_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load event files as typed rows, one per element of each file's JSON array."""
    files = read_raw_files(spark, data_dir, feeds.EVENTS)
    return raw_files.parse_event_records(files).drop("pos", "embed_url")


def parse_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse all raw files into the four report input tables and return their row counts.

    ``output_dir`` can then be passed to other jobs as their ``data_dir``.
    """
    require_all_feeds(spark, data_dir)
    root = resolve_output_dir(spark, output_dir)
    events = raw_files.parse_event_records(
        read_raw_files(spark, data_dir, feeds.EVENTS)
    ).drop("pos")
    snapshots = {
        feed: _read_snapshots(spark, data_dir, feed) for feed in feeds.MEDIA_FEEDS
    }
    output_tables = {
        name: overwrite_parquet(df, table_path(root, name))
        for name, df in {"view_events": events, **snapshots}.items()
    }
    return count_rows_by_table(output_tables)


def quarantine_raw_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine malformed, misplaced and misnamed files, and return each with its reason.

    In a single pass, every file is written in full to either ``raw_files/verdict=quarantined`` or
    ``raw_files/verdict=passed`` under ``output_dir``.
    """
    checked_files = read_raw_files(spark, data_dir).select(
        "path", "body", raw_files.quarantine_reason().alias("reason")
    )
    verdict = F.when(F.isnull("reason"), "passed").otherwise("quarantined")
    output_df = overwrite_parquet(
        checked_files.withColumn("verdict", verdict),
        f"{resolve_output_dir(spark, output_dir)}/raw_files",
        partition_by=["verdict"],
    )
    body_bytes = F.octet_length("body").cast("long").alias("body_bytes")
    return output_df.filter(F.col("verdict") == "quarantined").select(
        "path", "reason", body_bytes
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types observed in each feed, to detect API schema drift."""
    return raw_files.observed_fields(read_raw_files(spark, data_dir))


def compact_raw_zone(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact small raw files into a landing table partitioned by feed and date, and return it.

    Invalid files are included. The table is published only after verifying that it contains every
    file's path and checksum. The source files are left in place.
    """
    feed = extract_top_folder(F.col("path"))
    source_files = read_raw_files(spark, data_dir).withColumns(
        {
            "feed": feed,
            "file_date": file_date(F.col("source_file")),
            "checksum": F.xxhash64("body"),
        }
    )
    store = open_store(spark, output_dir)
    with store.load("pack") as load, temporary(source_files) as files:
        upsert(load, PACKED_FILES, files, ["path"])
        compacted = load.read(PACKED_FILES, distinct_partitions(files, "file_date"))
        if (
            missing_count := _fingerprint_files(files)
            .exceptAll(_fingerprint_files(compacted))
            .count()
        ):
            raise LostFilesError(
                f"{missing_count} files are missing from {store.root.path}"
            )
    # Derive feed from the path, because partition directories cannot distinguish '' from null.
    return store.read(PACKED_FILES).select(
        "path", feed.alias("feed"), "source_file", "file_date", "body"
    )


def export_stats_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export typed statistics as JSON payloads with their file names, and read them back."""
    payloads = raw_files.serialize_stats(read_table(spark, data_dir, "media_stats"))
    output_df = overwrite_json_lines(
        payloads, f"{resolve_output_dir(spark, output_dir)}/media_stats_json"
    )
    decoded_df = output_df.withColumn("record", decode(F.col("body"), STATS_FIELDS))
    return decoded_df.select("source_file", "body", "record.*")


def _read_snapshots(
    spark: SparkSession, data_dir: str, feed: str, schema: str | None = None
) -> DataFrame:
    return raw_files.parse_snapshot_records(
        read_raw_files(spark, data_dir, feed), feed, schema
    )


def _fingerprint_files(files: DataFrame) -> DataFrame:
    return files.select("path", F.xxhash64("body"))
