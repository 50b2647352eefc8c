"""Jobs that refresh, query, validate and maintain the star schema in ``output_dir``.

``refresh_id`` identifies a refresh, typically by its scheduled time. Rerunning an interrupted
refresh with the same ID resumes it, unless the input files have changed. ``database`` registers
the tables in the catalog instead of as temporary views.
"""

import warnings
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.operators import facts, raw_files, star_reports
from reelmart.operators.behaviour import drop_automated_events
from reelmart.operators.frames import count_rows_by_table, filter_not_null
from reelmart.operators.keyed import join_lookup
from reelmart.plans.models import flag_automated_viewers
from reelmart.plans.tables import build_daily_plays
from reelmart.scratch import resolve_output_dir, temporary
from reelmart.sources import (
    erasure,
    raw_sync,
    raw_zone,
    snapshot_archive,
    validation,
    warehouse,
)
from reelmart.sources.inputs import read_events, read_tables
from reelmart.sources.manifests import FILE_IDENTITY, Manifest
from reelmart.sources.raw_folders import ZoneFiles, open_raw_files, require_all_feeds
from reelmart.sources.store import TableStore, open_store

ARCHIVE_CUTOFF = date(2025, 5, 19)
INACTIVITY_CUTOFF = date(2025, 5, 1)

VIEWER_REPORT_SQL = """
    SELECT media_id,
           count(DISTINCT visitor_id) AS unique_viewers,
           avg(watched_percent_event) AS avg_percent_viewed
    FROM IDENTIFIER(:fact)
    GROUP BY media_id
"""

CHANNEL_BY_COUNTRY_SQL = """
    WITH per_visitor AS (
        SELECT m.channel, f.visitor_id, sum(f.play_count) AS plays
        FROM fact_media_engagement f LEFT JOIN dim_media m ON f.media_id = m.media_id
        GROUP BY m.channel, f.visitor_id
    )
    SELECT p.channel, v.country, sum(p.plays) AS plays, count(p.visitor_id) AS unique_viewers
    FROM per_visitor p LEFT JOIN dim_visitor v ON p.visitor_id = v.visitor_id
    GROUP BY p.channel, v.country
"""

LOAD_COVERAGE_SQL = """
    WITH per_visitor AS (
        SELECT media_id, visitor_id, sum(play_count) AS plays,
               sum(watched_percent_event) AS share_sum, count(watched_percent_event) AS share_count,
               max(total_watch_time) AS total_watch_time,
               max(watched_percent_media) AS watched_percent_media
        FROM fact_media_engagement GROUP BY media_id, visitor_id
    ), per_media AS (
        SELECT media_id, sum(plays) AS plays, count(p.visitor_id) AS unique_viewers,
               try_divide(sum(share_sum), sum(share_count)) AS avg_percent_viewed,
               count(DISTINCT country) AS countries, max(total_watch_time) AS total_watch_time,
               max(watched_percent_media) AS watched_percent_media
        FROM per_visitor p LEFT JOIN dim_visitor v ON p.visitor_id = v.visitor_id
        GROUP BY media_id
    )
    SELECT p.media_id, plays, coalesce(e.count, 0) - plays AS missing_plays, unique_viewers,
           avg_percent_viewed, countries, total_watch_time, watched_percent_media, title
    FROM per_media p
    LEFT JOIN {event_counts} e ON p.media_id <=> e.media_id
    LEFT JOIN dim_media m ON p.media_id = m.media_id
"""


def viewer_report(
    spark: SparkSession, fact_table: str = warehouse.FACT.name
) -> DataFrame:
    """Report unique viewers and mean fraction watched per video from a registered fact table."""
    return spark.sql(VIEWER_REPORT_SQL, {"fact": fact_table})


def media_viewer_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report unique viewers and mean fraction watched per video.

    The report needs only the event-derived part of the fact table, so only that part is written
    and registered, as ``fact_daily_plays``.
    """
    build_daily_plays(spark, data_dir, output_dir).createOrReplaceTempView(
        "fact_daily_plays"
    )
    return viewer_report(spark, "fact_daily_plays")


def human_viewer_report(
    spark: SparkSession, data_dir: str, *, limits_only: bool = False
) -> DataFrame:
    """Build the viewer report, excluding visitors flagged by ``flag_automated_viewers``."""
    scores = flag_automated_viewers(spark, data_dir, limits_only=limits_only)
    fact = facts.build_event_fact(
        drop_automated_events(read_events(spark, data_dir), scores)
    )
    fact.createOrReplaceTempView("human_daily_plays")
    report = viewer_report(spark, "human_daily_plays")
    spark.catalog.dropTempView("human_daily_plays")
    return report


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh_id: str | None = None,
    database: str | None = None,
    feed_folders: str = "",
) -> DataFrame:
    """Rebuild and register the star schema from raw JSON files; return the denormalized fact table.

    Invalid files are skipped and recorded in the ``skipped_files`` table. If a feed directory is
    missing, the job fails before writing anything. If a file is replaced or deleted during the
    run, nothing is published; files added during the run are picked up by the next load.
    ``feed_folders`` overrides the default ``raw/{feed}/`` directories, for example
    ``events=views/,media_stats=counters/``.
    """
    if feed_folders:
        require_all_feeds(spark, data_dir, feed_folders=feed_folders)
    store = open_store(spark, output_dir)
    source = open_raw_files(spark, data_dir, feed_folders=feed_folders)
    run_id = refresh_id and f"{refresh_id}.{source.version()}"
    if not warehouse.is_refreshed(store, run_id):
        with temporary(
            raw_files.parse_files(raw_files.with_feed_and_source_file(source.read()))
        ) as parsed:
            require_all_feeds(spark, data_dir, parsed, feed_folders)
            manifest = Manifest(
                parsed.select(F.col("feed").alias("input"), *FILE_IDENTITY)
            )
            records = raw_files.split_parsed_feeds(parsed)
            skipped = filter_not_null(parsed, "reason")
            check_input = source.require_unchanged
            warehouse.rebuild(
                store,
                records,
                manifest,
                run_id,
                skipped=skipped,
                check_input=check_input,
            )
    star = warehouse.register_star(store, database)
    return star_reports.denormalize_fact(star.fact, star.media, star.visitors)


def refresh_star(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh_id: str | None = None,
    database: str | None = None,
    archive_dir: str | None = None,
) -> DataFrame:
    """Rebuild and register the star schema from the parsed tables; return row counts per table.

    If ``archive_superseded_snapshots`` has run on ``archive_dir`` (by default, the output directory
    or else the data directory), only live and new snapshots are read.
    """
    store = open_store(spark, output_dir)
    candidate_stores = (
        TableStore(spark, folder) for folder in (store.root.path, data_dir)
    )
    default_archive = next(filter(snapshot_archive.is_archive, candidate_stores), None)
    archive = TableStore(spark, archive_dir) if archive_dir else default_archive
    warehouse.refresh_from_tables(store, data_dir, refresh_id, archive)
    return count_rows_by_table(warehouse.register_star(store, database).by_name())


def captures_to_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    refresh_id: str | None = None,
    database: str | None = None,
    event_limit: int | None = feeds.EVENT_LIMIT,
) -> DataFrame:
    """Run the daily pipeline: land API captures, update the star schema and report per video.

    Maintains a ``raw_zone`` and a ``warehouse`` under ``output_dir``, and parses only payloads that
    are new to the warehouse. Both stages are atomic and idempotent, so an interrupted job can
    safely be rerun.
    """
    root = resolve_output_dir(spark, output_dir)
    raw_store = TableStore(spark, f"{root}/raw_zone")
    warehouse_store = TableStore(spark, f"{root}/warehouse")
    responses, pages = read_tables(spark, data_dir, "api_responses", "event_pages")
    with raw_store.load("ingest") as load:
        raw_zone.land(load, responses, pages, event_limit)
    raw_sync.sync(warehouse_store, ZoneFiles(raw_store), refresh_id)
    star = warehouse.register_star(warehouse_store, database)
    return star_reports.summarize_media(star.fact, star.media)


def adhoc_star_sql(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    sql: str = CHANNEL_BY_COUNTRY_SQL,
) -> DataFrame:
    """Run any SQL over ``dim_media``, ``dim_visitor`` and ``fact_media_engagement``.

    The tables are those in ``output_dir``, whichever jobs loaded them, and are built first if it is
    empty. The default query gives plays and viewers by channel and country.
    """
    warehouse.register_star(_build_warehouse(spark, data_dir, output_dir))
    return spark.sql(sql)


def validate_star(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the stored star schema for grain violations, null keys, orphans and missing events.

    Uses the tables in ``output_dir``, building them first if it is empty, and reconciles them with
    the events in ``data_dir``. Results are written alongside the tables as ``star_checks``.
    Only dates and event files that have changed since the last validation are read.
    """
    return validation.validate(_build_warehouse(spark, data_dir, output_dir), data_dir)


def load_coverage_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report audience metrics and the count of events not yet loaded per video in the fact table.

    Uses the tables in ``output_dir``, building them first if it is empty.
    """
    warehouse.register_star(_build_warehouse(spark, data_dir, output_dir))
    event_counts = read_events(spark, data_dir).groupBy("media_id").count()
    return spark.sql(LOAD_COVERAGE_SQL, event_counts=event_counts)


def archive_superseded_snapshots(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = ARCHIVE_CUTOFF,
) -> DataFrame:
    """Archive snapshots older than ``cutoff`` that no star schema table needs.

    New snapshots are ingested into ``output_dir``, which holds a live table and an archive table
    per feed. ``refresh_star`` then reads the live tables. Returns every snapshot with the
    ``reason`` it is live or archived.
    """
    store = open_store(spark, output_dir)
    snapshot_archive.take_in(store, data_dir)
    snapshot_archive.archive(store, cutoff)
    return snapshot_archive.inventory(store, cutoff)


def anonymise_inactive_visitors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    cutoff: date = INACTIVITY_CUTOFF,
    database: str | None = None,
) -> DataFrame:
    """Erase the keys and IP addresses of visitors with no plays on or after ``cutoff``.

    An empty ``output_dir`` is first loaded with the events, visitor dimension and fact table. All
    plays are preserved. Superseded table versions written by this run are deleted. Versions from
    earlier runs are listed in ``_pending_erasure.txt`` with a warning, and contain the keys until
    you delete them. Returns the fact table with each visitor's IP address and country.
    """
    store = open_store(spark, output_dir)
    if not warehouse.has_star(store.release()):
        warehouse.store_events(store, data_dir)
    if pending_paths := erasure.anonymise(store, cutoff):
        pending_file = store.root / erasure.PENDING_FILE
        message = f"Erasure is not complete: remove the {len(pending_paths)} paths in {pending_file}"
        warnings.warn(message, erasure.ErasurePendingWarning, stacklevel=2)
    star = warehouse.register_star(store, database)
    return join_lookup(star.fact, star.visitors, ["visitor_id"]).select(
        *facts.FACT_GRAIN,
        "play_count",
        "watched_percent_event",
        "ip_address",
        "country",
    )


def _build_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> TableStore:
    store = open_store(spark, output_dir)
    warehouse.require_warehouse(store.release())
    if not warehouse.has_star(store.release()):
        warehouse.refresh_from_tables(store, data_dir)
    return store
