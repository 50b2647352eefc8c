"""Operators that extract media IDs and select the latest snapshots of the three per-video feeds."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.file_names import file_id, file_stamp
from reelmart.operators.frames import filter_not_null, with_column_no_pushdown
from reelmart.operators.keyed import greatest_per_key, join_lookup
from reelmart.schemas import STATS_MEASURES


def with_media_id(snapshots: DataFrame) -> DataFrame:
    """Add ``media_id`` parsed from the file name, or ``''`` if the name has no ID."""
    return with_column_no_pushdown(snapshots, "media_id", file_id(F.col("source_file")))


def parse_snapshot_names(snapshots: DataFrame) -> DataFrame:
    """Parse ``media_id`` and ``stamp`` from the file name, dropping rows that lack either."""
    parsed = with_column_no_pushdown(
        with_media_id(snapshots), "stamp", file_stamp(F.col("source_file"))
    )
    return parsed.filter((F.col("media_id") != "") & F.col("stamp").isNotNull())


def get_latest_snapshots(snapshots: DataFrame, *columns: str) -> DataFrame:
    """Return ``source_file`` and ``columns`` of each video's latest snapshot by file name."""
    projected = with_media_id(snapshots).select("media_id", "source_file", *columns)
    return greatest_per_key(projected, ["media_id"], "source_file")


def mark_latest(snapshots: DataFrame) -> DataFrame:
    """Add ``media_id`` and an ``is_latest`` flag for each video's latest snapshot by file name."""
    latest = get_latest_snapshots(snapshots).withColumnRenamed(
        "source_file", "latest_file"
    )
    joined = join_lookup(with_media_id(snapshots), latest, ["media_id"])
    is_latest = F.col("source_file") == F.col("latest_file")
    return joined.withColumn("is_latest", is_latest).drop("latest_file")


def latest_stats(stats: DataFrame) -> DataFrame:
    """Return the latest statistics and the ``snapshots`` count for each ``media_id``."""
    return fold_latest_stats(with_media_id(stats).withColumn("snapshots", F.lit(1)))


def fold_latest_stats(partials: DataFrame) -> DataFrame:
    """Merge partial ``latest_stats`` results computed over disjoint sets of files."""
    return (
        partials.groupBy("media_id")
        .agg(
            F.max(F.struct("source_file", *STATS_MEASURES)).alias("latest"),
            F.sum("snapshots").alias("snapshots"),
        )
        .select("media_id", "latest.*", "snapshots")
    )


def get_latest_metadata(metadata: DataFrame, **columns: Column) -> DataFrame:
    """Return ``media_id`` and ``columns`` from the latest metadata snapshot per ``hashed_id``."""
    projected = filter_not_null(metadata, "hashed_id").select(
        F.col("hashed_id").alias("media_id"),
        F.col("source_file").alias("_version"),
        *(column.alias(name) for name, column in columns.items()),
    )
    return greatest_per_key(projected, ["media_id"], "_version").drop("_version")


def pair_with_engagement(
    stats: DataFrame, engagement: DataFrame, within_seconds: int = 60
) -> DataFrame:
    """Left join statistics to the engagement snapshots from the same poll.

    Both inputs need the columns added by ``parse_snapshot_names``. An engagement snapshot matches
    if it is for the same video and at most ``within_seconds`` later. The join key includes a time
    bucket to avoid comparing every pair of snapshots in a video's history.
    """
    epoch_seconds = F.unix_seconds("stamp")
    time_bucket = F.floor(epoch_seconds / within_seconds)
    left = stats.select(
        F.col("source_file").alias("stats_file"),
        "media_id",
        "stamp",
        "play_count",
        F.col("engagement").alias("stats_engagement"),
        time_bucket.alias("slot"),
    )
    right = engagement.select(
        F.col("source_file").alias("engagement_file"),
        F.col("engagement").alias("feed_engagement"),
        F.col("media_id").alias("partner_media"),
        epoch_seconds.alias("partner_second"),
        F.explode(F.array(time_bucket - 1, time_bucket)).alias("partner_slot"),
    )
    join_conditions = [
        F.col("media_id") == F.col("partner_media"),
        F.col("slot") == F.col("partner_slot"),
        (F.col("partner_second") - epoch_seconds).between(0, within_seconds),
    ]
    joined = left.join(right, join_conditions, "left")
    return joined.drop("slot", "partner_media", "partner_second", "partner_slot")
