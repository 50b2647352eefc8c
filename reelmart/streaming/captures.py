"""Streaming jobs for polled API responses and snapshots. ``options`` are passed to ``StreamJob``."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.times import utc_date
from reelmart.operators.frames import union_all, filter_not_null
from reelmart.operators.responses import RESPONSE_KEY
from reelmart.operators.snapshots import pair_with_engagement, parse_snapshot_names
from reelmart.sources import raw_zone
from reelmart.sources.merging import cached, distinct_partitions
from reelmart.sources.store import Load, Table
from reelmart.streaming.runner import StreamJob


def _drop_superseded_unpaired_rows(pairs: DataFrame) -> DataFrame:
    """Drop unpaired stats rows whose matching engagement snapshot has since arrived."""
    matched_file = F.max("engagement_file").over(
        Window.partitionBy("stamp_date", "stats_file")
    )
    should_keep = F.isnotnull("engagement_file") | matched_file.isNull()
    return pairs.withColumn("stays", should_keep).filter("stays").drop("stays")


SEEN_SNAPSHOTS = Table(
    "seen_snapshots",
    """feed string, source_file string, media_id string, stamp timestamp, play_count bigint,
    engagement double, stamp_date date""",
    partition_by=("stamp_date",),
)
SNAPSHOT_PAIRS = Table(
    "snapshot_pairs",
    """stats_file string, engagement_file string, media_id string, play_count bigint,
    stats_engagement double, feed_engagement double, stamp_date date""",
    partition_by=("stamp_date",),
    fold=_drop_superseded_unpaired_rows,
)


def stream_route_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Route each captured response to the raw zone or its reject table exactly once.

    ``output_dir`` is the raw zone. Returns landed and rejected responses with their ``outcome``.
    """
    job = StreamJob("route_responses", spark, data_dir, output_dir, **options)
    job.run(job.source("api_responses"), raw_zone.land)
    landed_df = job.store.read(raw_zone.PAYLOADS).filter(F.col("media_id").isNotNull())
    routed_df = union_all(
        [
            landed_df.withColumn("outcome", F.lit("landed")),
            job.store.read(raw_zone.REJECTS),
        ]
    )
    return routed_df.select(*RESPONSE_KEY, "outcome", "source_file", "body")


def stream_pair_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Join stats and engagement snapshots from the same poll as both feeds stream in.

    Stats without a match are stored unpaired and joined whenever the engagement snapshot arrives.
    """
    job = StreamJob("pair_snapshots", spark, data_dir, output_dir, **options)
    streams = [
        parse_snapshot_names(job.source(feed)).withColumn("feed", F.lit(feed))
        for feed in (feeds.STATS, feeds.ENGAGEMENT)
    ]
    job.run(
        _with_stamp_date(union_all(streams)).select(*SEEN_SNAPSHOTS.columns),
        _append_snapshots_and_pairs,
    )
    return job.store.read(SNAPSHOT_PAIRS).drop("stamp_date")


def _append_snapshots_and_pairs(load: Load, snapshots: DataFrame) -> None:
    """Append the new snapshots and every pair that includes at least one of them."""
    is_stats = F.col("feed") == feeds.STATS
    with cached(snapshots):
        # A poll can span midnight, so an engagement snapshot may be dated the day after its stats.
        candidate_dates = F.array(
            *(F.date_add("stamp_date", offset) for offset in (-1, 0, 1))
        )
        seen = load.read(
            SEEN_SNAPSHOTS, distinct_partitions(snapshots, F.explode(candidate_dates))
        )
        new_stats_pairs = pair_with_engagement(
            snapshots.filter(is_stats), seen.union(snapshots).filter(~is_stats)
        )
        seen_stats_pairs = pair_with_engagement(
            seen.filter(is_stats), snapshots.filter(~is_stats)
        )
        pairs = new_stats_pairs.union(
            filter_not_null(seen_stats_pairs, "engagement_file")
        )
        load.append(SEEN_SNAPSHOTS, snapshots)
        load.append(SNAPSHOT_PAIRS, _with_stamp_date(pairs))


def _with_stamp_date(df: DataFrame) -> DataFrame:
    return df.withColumn("stamp_date", utc_date(F.col("stamp")))
