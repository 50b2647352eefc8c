"""Warehouse operations: full refresh, incremental merge and SQL table registration."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame

from reelmart import feeds
from reelmart.feeds import FeedReader
from reelmart.schemas import STATS_FIELDS
from reelmart.sources import catalog, increments, snapshot_archive
from reelmart.sources.inputs import FEED_TABLES, read_events, read_feeds
from reelmart.sources.manifests import INPUT_FILES, IncrementalReader, Manifest
from reelmart.sources.merging import latest_load_wins
from reelmart.sources.store import Load, Release, Table, TableStore

# The star schema tables exposed to readers.
DIM_MEDIA = Table(
    "dim_media",
    """media_id string, title string, url string, channel string, created_at string,
    play_count int, play_rate double, hours_watched double, engagement double,
    visitors_count int, load_count int""",
)
DIM_VISITOR = Table(
    "dim_visitor", "visitor_id string, ip_address string, country string"
)
FACT = Table(
    "fact_media_engagement",
    """media_id string, visitor_id string, date date, play_count bigint, play_rate double,
    total_watch_time double, watched_percent_event double, watched_percent_media double""",
    partition_by=("date",),
)
STAR_TABLES = (DIM_MEDIA, DIM_VISITOR, FACT)

SKIPPED_FILES = Table("skipped_files", "path string, reason string")
STAR_CHECKS = Table("star_checks", "check_name string, violations bigint")

# Raw files ingested into the star schema, with each snapshot's parsed payload. Deleted files have
# a null version.
INGESTED_FILES = Table(
    "taken_files",
    f"""path string, size bigint, version bigint, load_number bigint, reason string,
    feed string, source_file string,
    media_metadata struct<hashed_id: string, name: string, created: string,
        project: struct<name: string>, assets: array<struct<type: string, url: string>>>,
    media_stats struct<{STATS_FIELDS}>, media_engagement struct<engagement: double>""",
    fold=partial(latest_load_wins, key="path"),
    keys=("path",),
)

_STATE_TABLES = (
    increments.MEDIA_STATE,
    increments.VISITOR_STATE,
    increments.DAILY_PLAYS,
    increments.MEASURE_STATE,
)

_log = logging.getLogger(__name__)


class NotAWarehouseError(ValueError):
    """Raised when a non-empty store lacks the tables a job requires."""


class Star(NamedTuple):
    """The dimension and fact DataFrames, in ``STAR_TABLES`` order."""

    media: DataFrame
    visitors: DataFrame
    fact: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        """Return the DataFrames keyed by table name."""
        return {table.name: df for table, df in zip(STAR_TABLES, self)}


@contextmanager
def loading(
    warehouse: TableStore, writer: str, run_id: str | None = None
) -> Iterator[Load]:
    """Open a warehouse load and sync the catalog after it is published."""
    require_warehouse(warehouse.release())
    with warehouse.load(writer, run_id) as load:
        yield load
    catalog.sync_databases(warehouse)


def refresh(
    warehouse: TableStore,
    source: FeedReader,
    refresh_id: str | None = None,
    *,
    on_written: Callable[[str], None] | None = None,
) -> Star:
    """Rebuild the star schema from arbitrary source DataFrames and return the stored tables.

    Reusing a ``refresh_id`` resumes an interrupted refresh or skips an already published one.
    The refresh starts over if any source file has been added, deleted or replaced.
    """
    manifest = Manifest.of_frames(warehouse.spark, dict(zip(FEED_TABLES, source)))
    run_id = refresh_id and f"{refresh_id}.{manifest.version()}"
    if not is_refreshed(warehouse, run_id):
        rebuild(warehouse, source, manifest, run_id, on_written=on_written)
    return read_star(warehouse)


def refresh_from_tables(
    warehouse: TableStore,
    data_dir: str,
    refresh_id: str | None = None,
    archive: TableStore | None = None,
) -> None:
    """Run a full refresh from ``data_dir``, recording its files so later merges can skip them.

    If ``archive`` is given, ingest new snapshots into it and read snapshots from its live tables.
    """
    spark = warehouse.spark
    manifest = Manifest.of_tables(spark, data_dir, FEED_TABLES)
    run_id = refresh_id and f"{refresh_id}.{manifest.version()}"
    if is_refreshed(warehouse, run_id):
        return
    if archive:
        snapshot_archive.take_in(archive, data_dir)
        snapshots = snapshot_archive.read_live_snapshots(archive)
        source = FeedReader(
            read_events(spark, data_dir), *map(snapshots.get, FEED_TABLES[1:])
        )
    else:
        source = read_feeds(spark, data_dir)
    rebuild(warehouse, source, manifest, run_id, whole_files=True)


def is_refreshed(warehouse: TableStore, run_id: str | None) -> bool:
    """Return whether ``run_id`` is the last published refresh."""
    return bool(run_id) and warehouse.has_published("refresh", run_id)


def rebuild(
    warehouse: TableStore,
    source: FeedReader,
    manifest: Manifest,
    run_id: str | None = None,
    *,
    whole_files: bool = False,
    skipped: DataFrame | None = None,
    check_input: Callable[[], None] | None = None,
    on_written: Callable[[str], None] | None = None,
) -> None:
    """Overwrite the star schema tables and publish them atomically with their input ``manifest``.

    Readers see the old tables until all three new ones are complete. If an input file is replaced
    during the run, ``check_input`` (by default, the manifest's check) raises and nothing is
    published. ``whole_files`` indicates that ``source`` contains every row of the manifest's files.
    ``skipped`` files are recorded alongside the tables. If ``on_written`` is given, the tables are
    written sequentially and it is called with each table's name.
    """
    with warehouse.load("refresh", run_id) as load:
        table_groups = [
            increments.build_media_tables(source.metadata, source.stats),
            increments.build_visitor_tables(source.events),
            increments.build_play_tables(
                source.events, keep_events=load.has(increments.EVENTS)
            )
            | increments.build_measure_tables(source.stats, source.engagement)
            | {
                INPUT_FILES: manifest.entries(
                    load, _STATE_TABLES if whole_files else ()
                )
            }
            | ({} if skipped is None else {SKIPPED_FILES: skipped}),
        ]
        load.drop(INGESTED_FILES)
        load.drop(SKIPPED_FILES)
        if on_written:
            for table, group in zip(STAR_TABLES, table_groups):
                load.replace_all(group)
                on_written(table.name)
        else:
            load.replace_all(
                {table: df for group in table_groups for table, df in group.items()}
            )
        (check_input or manifest.require_unchanged)()
    catalog.sync_databases(warehouse)


def merge(
    warehouse: TableStore, data_dir: str, events: DataFrame | None = None
) -> None:
    """Merge new files from ``data_dir`` into the fact table and any existing dimensions.

    Files fully ingested by an earlier load are skipped. If ``events`` is given, it is merged
    instead of the events in ``data_dir``.
    """
    with loading(warehouse, "merge") as load:
        has_media = load.has(increments.MEDIA_STATE)
        input_names = [feeds.STATS, feeds.ENGAGEMENT]
        input_names += [feeds.METADATA] * has_media + ["view_events"] * (events is None)
        targets = {
            increments.DAILY_PLAYS,
            increments.MEASURE_STATE,
            *filter(load.has, _STATE_TABLES),
        }
        reader = IncrementalReader(load, data_dir, input_names, targets)

        def plan_if_new_files(
            step: Callable[..., None], *inputs: str
        ) -> list[Callable[[], None]]:
            return [partial(step, load, *map(reader.read, inputs))] * reader.has_news(
                *inputs
            )

        steps = plan_if_new_files(
            increments.upsert_measures, feeds.STATS, feeds.ENGAGEMENT
        )
        if has_media:
            steps += plan_if_new_files(
                increments.upsert_media, feeds.METADATA, feeds.STATS
            )
        if events is None:
            steps += plan_if_new_files(increments.merge_event_files, "view_events")
        else:
            steps.append(partial(increments.merge_event_files, load, events))
        if steps:
            load.together(*steps, *[reader.record] * reader.has_news(*input_names))


def merge_measures(warehouse: TableStore, data_dir: str) -> None:
    """Merge new files into the fact table's video-level measures only."""
    with loading(warehouse, "measures") as load:
        input_names = [feeds.STATS, feeds.ENGAGEMENT]
        reader = IncrementalReader(
            load, data_dir, input_names, [increments.MEASURE_STATE]
        )
        if reader.has_news(*input_names):
            upsert = partial(
                increments.upsert_measures, load, *map(reader.read, input_names)
            )
            load.together(upsert, reader.record)


def store_events(warehouse: TableStore, data_dir: str) -> None:
    """Initialize a warehouse with the events in ``data_dir`` and their visitor and fact tables."""
    with loading(warehouse, "first-load") as load:
        manifest = Manifest.of_tables(warehouse.spark, data_dir, ["view_events"])
        events = read_events(warehouse.spark, data_dir)
        tables = increments.build_play_tables(events, keep_events=True)
        tables |= increments.build_visitor_tables(events)
        load.replace_all(tables | {INPUT_FILES: manifest.entries(load, tables)})
        manifest.require_unchanged()


def has_star(release: Release) -> bool:
    """Return whether ``release`` contains any of the star schema's state tables."""
    return any(map(release.has, _STATE_TABLES))


def require_warehouse(release: Release) -> None:
    """Raise if a non-empty ``release`` has neither star schema tables nor a snapshot archive."""
    is_archive = any(map(release.has, snapshot_archive.LIVE_TABLES.values()))
    if release.folders and not (has_star(release) or is_archive):
        table_names = ", ".join(release.folders)
        raise NotAWarehouseError(
            f"Refresh this store first; it holds only {table_names}"
        )


def read_star(warehouse: TableStore) -> Star:
    """Read all star schema tables from the latest release, regardless of which jobs wrote them."""
    release = warehouse.release()
    require_warehouse(release)
    return Star(
        increments.read_dim_media(warehouse, release),
        increments.read_dim_visitor(warehouse, release),
        increments.read_fact(warehouse, release),
    )


def register_star(warehouse: TableStore, database: str | None = None) -> Star:
    """Register the star schema tables for SQL queries and return them as DataFrames.

    Without ``database``, they are temporary views of the current release. With it, they are
    registered in that catalog database and synced after every load. Tables that have not been
    built yet are not registered and are returned as empty DataFrames.
    """
    spark = warehouse.spark
    built = catalog.star_tables(warehouse.release())
    if missing := [table.name for table in STAR_TABLES if table.name not in built]:
        _log.warning("%s has no %s yet", warehouse.root.path, " and no ".join(missing))
    if database is not None:
        catalog.attach(warehouse, database)
        return Star(
            *(
                (
                    spark.table(f"{database}.{t.name}")
                    if t.name in built
                    else warehouse.read(t, [])
                )
                for t in STAR_TABLES
            )
        )
    catalog.sync_databases(warehouse)
    star = read_star(warehouse)
    for name, df in star.by_name().items():
        if name in built:
            df.createOrReplaceTempView(name)
        else:
            spark.catalog.dropTempView(name)
    return star
