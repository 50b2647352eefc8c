"""Incremental load jobs for the star schema stored in ``output_dir``.

Merges and upserts return the full table, with a ``change`` column recording how this run affected
each row. ``files_from`` and ``files_before`` set the range of event file names to read. Loads are
idempotent, so the range may overlap earlier runs without double counting.

Full refresh, streaming and incremental jobs maintain the same warehouse and can share a directory.
Once a job registers the tables in a catalog ``database``, they reflect every later load by any job.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.operators.keyed import greatest_per_key
from reelmart.operators.responses import decode_responses
from reelmart.operators.star_reports import union_star_tables
from reelmart.scratch import materialize
from reelmart.sources import increments, raw_sync, warehouse
from reelmart.sources.inputs import read_events, read_table, read_tables
from reelmart.sources.manifests import IncrementalReader
from reelmart.sources.raw_folders import open_raw_files, require_all_feeds
from reelmart.sources.store import open_store


def sync_raw_zone(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
    feed_folders: str = "",
) -> DataFrame:
    """Run the daily sync, processing only new, late, replaced or removed raw JSON files.

    The resulting three tables match a full refresh from the current files. Invalid files are
    listed in the ``skipped_files`` table. If a feed's directory is missing, nothing is modified.
    Returns the union of all three tables with a ``table_name`` column.
    """
    require_all_feeds(spark, data_dir, feed_folders=feed_folders)
    store = open_store(spark, output_dir)
    raw_sync.sync(store, open_raw_files(spark, data_dir, feed_folders=feed_folders))
    return union_star_tables(warehouse.register_star(store, database).by_name())


def merge_fact_increment(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_from: str | None = None,
    files_before: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Merge new event files, including late-arriving events, into the daily fact table.

    Previously ingested Parquet files are skipped. A row is marked ``updated`` if its play count
    increased, and stays ``kept`` if only video-level measures changed. Existing dimension tables
    are updated in the same load.
    """
    store = open_store(spark, output_dir)
    previous_release = store.release()
    warehouse.merge(
        store,
        data_dir,
        _read_events_in_range(spark, data_dir, files_from, files_before),
    )
    warehouse.register_star(store, database)
    return increments.read_fact_changes(store, previous_release)


def backfill_fact_dates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first: date,
    last: date,
    database: str | None = None,
) -> DataFrame:
    """Rebuild only the fact table dates ``first`` to ``last``, using the full event history.

    Returns the event-based columns of the full fact table, read through its registered table.
    """
    store = open_store(spark, output_dir)
    with warehouse.loading(store, "backfill") as load:
        increments.rebuild_dates(load, read_events(spark, data_dir), first, last)
    return warehouse.register_star(store, database).fact.select(
        "media_id", "visitor_id", "date", "play_count", "watched_percent_event"
    )


def upsert_dim_visitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_from: str | None = None,
    files_before: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Upsert new event files into the visitor dimension; late-arriving events can correct rows."""
    store = open_store(spark, output_dir)
    previous_release = store.release()
    events = _read_events_in_range(spark, data_dir, files_from, files_before)
    with warehouse.loading(store, "upsert") as load:
        if events is None:
            reader = IncrementalReader(
                load, data_dir, ["view_events"], [increments.VISITOR_STATE]
            )
            if reader.has_news("view_events"):
                reader.record()
                events = reader.read("view_events")
        if events is not None:
            increments.upsert_visitors(load, events)
    warehouse.register_star(store, database)
    return increments.read_visitor_changes(store, previous_release)


def upsert_dim_media(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
) -> DataFrame:
    """Upsert newly captured metadata and statistics into the media dimension.

    If the dimension does not exist yet, it is first initialized from the two snapshot tables.
    """
    store = open_store(spark, output_dir)
    if not store.release().has(increments.MEDIA_STATE):
        with warehouse.loading(store, "first-load") as load:
            increments.upsert_media(
                load, *read_tables(spark, data_dir, "media_metadata", "media_stats")
            )

    previous_release = store.release()
    api_responses = read_table(spark, data_dir, "api_responses")
    with warehouse.loading(store, "upsert") as load:
        increments.upsert_media(
            load,
            *(
                _snapshots_from_captures(api_responses, feed)
                for feed in (feeds.METADATA, feeds.STATS)
            ),
        )
    warehouse.register_star(store, database)
    return increments.read_media_changes(store, previous_release)


def _read_events_in_range(
    spark: SparkSession, data_dir: str, files_from: str | None, files_before: str | None
) -> DataFrame | None:
    """Read events from files in ``[files_from, files_before)``, or ``None`` if neither is set."""
    if files_from is None and files_before is None:
        return None
    events = read_events(spark, data_dir)
    if files_from is not None:
        events = events.filter(F.col("source_file") >= files_from)
    if files_before is not None:
        events = events.filter(F.col("source_file") < files_before)
    return events


def _snapshots_from_captures(api_responses: DataFrame, feed: str) -> DataFrame:
    """Decode responses into snapshots, keeping the latest per file name as landing does."""
    decoded = decode_responses(api_responses, feed).drop("media_id", "description")
    return materialize(
        greatest_per_key(decoded, ["source_file"], "fetched_at", "run_id")
    )
