"""Streaming jobs that update the warehouse. ``options`` are passed to ``StreamJob``.

The output directory can be shared with full refresh or incremental jobs if runs do not overlap.
``database`` is a catalog database whose tables reflect every completed micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators.star_reports import union_star_tables
from reelmart.sources import catalog, increments, raw_sync, warehouse
from reelmart.sources.raw_folders import (
    has_raw_folder,
    open_raw_files,
    stream_raw_files,
)
from reelmart.sources.store import Load
from reelmart.streaming.runner import StreamJob


def stream_raw_to_catalog(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
    **options,
) -> DataFrame:
    """Update all three star schema tables as the four feeds' raw JSON files arrive, in any order.

    ``data_dir`` contains the ``raw`` folder or a ``raw_files`` table. Files must land atomically.
    Invalid files are recorded in ``skipped_files``. The warehouse must be new or maintained by
    ``sync_raw_zone``. Returns the union of the three tables, with a ``table_name`` column.
    """
    job = _build_star_job("raw_files", spark, data_dir, output_dir, database, options)
    release = job.store.release()
    if warehouse.has_star(release) and not release.has(warehouse.INGESTED_FILES):
        raise warehouse.NotAWarehouseError(
            "Run sync_raw_zone first, to record this star's files"
        )

    def ingest_batch(load: Load, files_df: DataFrame) -> None:
        raw_sync.ingest_files(load, raw_sync.filter_pending_files(load, files_df))

    # Runs as a separate load because a replayed micro-batch must contain the same files.
    def ingest_missed_files() -> None:
        if has_raw_folder(spark, data_dir):
            raw_sync.ingest_empty_and_hidden_files(
                job.store, open_raw_files(spark, data_dir)
            )

    job.run(
        stream_raw_files(spark, data_dir, job.files_per_batch),
        ingest_batch,
        ingest_missed_files,
    )
    if job.store.release().number == release.number:
        ingest_missed_files()
    return union_star_tables(warehouse.register_star(job.store, database).by_name())


def stream_daily_fact(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
    **options,
) -> DataFrame:
    """Update the daily fact table as event files arrive, including arbitrarily late events.

    Snapshot tables are static inputs whose new files are ingested at startup. Event files already
    processed by a refresh, merge or backfill are skipped.
    """
    job = _build_star_job("daily_fact", spark, data_dir, output_dir, database, options)
    warehouse.merge_measures(job.store, data_dir)
    job.run(
        job.source("view_events"), partial(increments.merge_event_files, streamed=True)
    )
    return warehouse.register_star(job.store, database).fact


def stream_dim_visitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    database: str | None = None,
    **options,
) -> DataFrame:
    """Upsert into the visitor dimension, correcting rows whenever an earlier event arrives late."""
    job = _build_star_job("dim_visitor", spark, data_dir, output_dir, database, options)
    job.run(job.source("view_events"), increments.upsert_visitors)
    return warehouse.register_star(job.store, database).visitors


def stream_latest_stats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Update each video's latest statistics as snapshots arrive, in any order."""
    job = StreamJob("latest_stats", spark, data_dir, output_dir, **options)
    job.run(job.source("media_stats"), increments.add_stats)
    return job.store.read(increments.LATEST_STATS)


def _build_star_job(
    name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    database: str | None,
    options: dict,
) -> StreamJob:
    job = StreamJob(name, spark, data_dir, output_dir, **options)
    if database is not None:
        catalog.attach(job.store, database)
    return job
