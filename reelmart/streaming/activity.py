"""Streaming jobs for view events. ``options`` are passed to ``StreamJob``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.measures import mean_share
from reelmart.functions.times import utc_date
from reelmart.operators import activity, journeys
from reelmart.operators.events import with_date
from reelmart.operators.snapshots import get_latest_metadata
from reelmart.schemas import INPUT_TABLES
from reelmart.scratch import materialize
from reelmart.sources.inputs import read_table
from reelmart.sources.merging import append_missing
from reelmart.sources.store import Load, Table
from reelmart.streaming.runner import StreamJob

EVENT_DEDUP_KEYS = ("event_key", "media_id", "visitor_key", "received_at")


def _with_period_date(periods: DataFrame) -> DataFrame:
    return periods.withColumn("period_date", utc_date(F.col("period_start")))


UNIQUE_EVENTS = Table(
    "unique_events",
    """event_key string, media_id string, visitor_key string, received_at string,
    percent_viewed double, date date""",
    partition_by=("date",),
)
CHANNEL_PERIODS = Table(
    "channel_periods",
    """channel string, period_start timestamp, plays bigint, share_sum double, share_count bigint,
    period_date date""",
    partition_by=("period_date",),
    fold=lambda periods: _with_period_date(activity.merge_channel_periods(periods)),
    keys=("channel", "period_start"),
)
QUARANTINED_EVENTS = Table(
    "set_aside_events",
    f"{INPUT_TABLES['view_events']}, reason string",
    partition_by=("reason",),
)
SESSIONS = Table(
    "sessions",
    """visitor_id string, session_start timestamp, session_end timestamp, plays bigint,
    max_percent_viewed double""",
    fold=journeys.fold_sessions,
    keys=("visitor_id",),
)


def stream_unique_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Deduplicate events from overlapping polls, no matter how late a duplicate arrives.

    Duplicates share a date, so each batch is checked only against the matching date partitions.
    """

    def process_batch(load: Load, events: DataFrame) -> None:
        deduplicated_df = events.groupBy(*EVENT_DEDUP_KEYS).agg(
            F.max("percent_viewed").alias("percent_viewed")
        )
        append_missing(
            load, UNIQUE_EVENTS, with_date(deduplicated_df), EVENT_DEDUP_KEYS
        )

    job = StreamJob("unique_events", spark, data_dir, output_dir, **options)
    job.run(job.source("view_events"), process_batch)
    return job.store.read(UNIQUE_EVENTS).drop("date")


def stream_channel_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Count plays per channel in one-hour windows that slide every 15 minutes.

    Events with an unparseable timestamp, or polled more than a week late, are quarantined in
    ``set_aside_events``. The video-to-channel lookup is read from the metadata table at startup.
    """
    metadata = read_table(spark, data_dir, "media_metadata")
    channels = materialize(get_latest_metadata(metadata, channel=F.col("project.name")))

    def process_batch(load: Load, events: DataFrame) -> None:
        classified_df = activity.with_rejection_reason(events)
        load.append(
            QUARANTINED_EVENTS, classified_df.filter(F.col("reason").isNotNull())
        )
        periods = activity.channel_periods(
            classified_df.filter(F.isnull("reason")), channels
        )
        load.append(CHANNEL_PERIODS, _with_period_date(periods))

    job = StreamJob("channel_activity", spark, data_dir, output_dir, **options)
    job.run(job.source("view_events"), process_batch)
    periods = job.store.read(CHANNEL_PERIODS).withColumn(
        "avg_percent_viewed", mean_share()
    )
    return periods.select("channel", "period_start", "plays", "avg_percent_viewed")


def stream_visitor_sessions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Sessionize view events, merging stored sessions when a late event bridges the gap.

    Each batch writes only its own sessions. Adjoining sessions are merged on read and on compaction.
    """

    def process_batch(load: Load, events: DataFrame) -> None:
        load.append(
            SESSIONS,
            journeys.fold_sessions(
                journeys.build_session_fragments(events).drop("slot")
            ),
        )

    job = StreamJob("visitor_sessions", spark, data_dir, output_dir, **options)
    job.run(job.source("view_events"), process_batch)
    return job.store.read(SESSIONS)
