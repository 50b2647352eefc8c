"""Incrementally sync the star schema from changed raw files, matching a full rebuild.

The warehouse tracks each ingested file by path, size and version, and stores its parsed content:
snapshot fields in the file's record, and events in a date-partitioned table. New files are simply
appended. When a file is replaced or deleted, its data is removed and values fall back to the stored
content of the remaining files, without rereading them.
"""

import uuid
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.operators import raw_files
from reelmart.operators.frames import union_all, filter_not_null
from reelmart.operators.keyed import anti_join
from reelmart.scratch import temporary
from reelmart.sources import increments, warehouse
from reelmart.sources.file_inventory import FileSource
from reelmart.sources.manifests import FILE_IDENTITY, INPUT_FILES
from reelmart.sources.store import Load, Table, TableStore
from reelmart.sources.warehouse import SKIPPED_FILES, INGESTED_FILES


def sync(store: TableStore, source: FileSource, sync_id: str | None = None) -> None:
    """Sync the star schema in ``store`` with the files in ``source`` in a single load.

    Nothing is written if no files changed. A warehouse with no record of ingested files is rebuilt.
    An interrupted sync publishes nothing; a retry with the same ``sync_id`` and the same files
    reuses the tables that were already completed.
    """
    # The run ID is prefixed with the source's bookmark so the next run can resume from it.
    bookmark = store.release().last_runs.get("sync", "").partition(".")[0]
    run_suffix = f"{sync_id}.{source.version()}" if sync_id else uuid.uuid4().hex[:12]
    with warehouse.loading(store, "sync", f"{source.bookmark()}.{run_suffix}") as load:
        if not load.has(INGESTED_FILES):
            ingest_files(load, source.read())
            return
        inventory, candidate_filter = source.changed_since(bookmark)
        with temporary(
            _detect_file_changes(
                inventory, load.read(INGESTED_FILES).filter(candidate_filter)
            )
        ) as changes:
            if not changes.isEmpty():
                new_or_modified = source.read(filter_not_null(changes, "version"))
                ingest_files(
                    load,
                    union_all([new_or_modified, changes.filter(F.isnull("version"))]),
                )


def ingest_empty_and_hidden_files(store: TableStore, source: FileSource) -> None:
    """Ingest new empty and hidden files, which Spark's file stream ignores."""
    is_empty_or_hidden = (F.col("size") == 0) | F.col("path").rlike("/[_.][^/]*$")
    with warehouse.loading(store, "overlooked") as load:
        with temporary(
            filter_pending_files(load, source.listing().filter(is_empty_or_hidden))
        ) as files:
            if not files.isEmpty():
                ingest_files(load, source.read(files))


def filter_pending_files(load: Load, files: DataFrame) -> DataFrame:
    """Return the ``files`` whose current version has not been ingested."""
    if load.is_empty(INGESTED_FILES):
        return files
    return anti_join(files, load.read(INGESTED_FILES), FILE_IDENTITY)


def ingest_files(load: Load, files: DataFrame) -> None:
    """Ingest ``files``, replacing any previously ingested file with the same path.

    A null ``version`` marks a deleted file. Invalid files contribute no data and are listed in
    ``SKIPPED_FILES`` for as long as they remain in the source.
    """
    with temporary(
        raw_files.parse_files(raw_files.with_feed_and_source_file(files))
    ) as parsed:
        records = _to_file_records(parsed, load.number)
        events = raw_files.select_feed_records(parsed, feeds.EVENTS)
        skipped = filter_not_null(parsed, "reason", "version").select(
            *SKIPPED_FILES.columns
        )
        if not load.has(INGESTED_FILES):
            load.drop(INPUT_FILES)
            load.replace_all(
                {INGESTED_FILES: records, SKIPPED_FILES: skipped}
                | increments.build_play_tables(events, keep_events=True)
                | increments.build_visitor_tables(events)
                | _build_snapshot_tables(records)
            )
            return

        ingested = load.read(INGESTED_FILES)
        is_event_batch = F.col("feed") == feeds.EVENTS
        still_skipped = anti_join(load.read(SKIPPED_FILES), parsed, ["path"])
        steps = [
            partial(load.append, INGESTED_FILES, records),
            partial(load.replace, SKIPPED_FILES, still_skipped.union(skipped)),
        ]
        changed_feeds = {row.feed for row in parsed.select("feed").distinct().collect()}
        if changed_feeds.intersection(feeds.MEDIA_FEEDS):
            steps.append(partial(_ingest_snapshots, load, ingested, records))
        if feeds.EVENTS in changed_feeds:
            event_file_names = parsed.filter(is_event_batch).select("source_file")
            steps.append(
                partial(increments.replace_event_files, load, event_file_names, events)
            )
        if changed_feeds:
            load.together(*steps)


def _detect_file_changes(inventory: DataFrame, taken: DataFrame) -> DataFrame:
    """Return new, modified and deleted files. Deleted files have a null size and version."""
    current_state = F.struct("size", "version")
    ingested = filter_not_null(taken, "version").select(
        "path", current_state.alias("was")
    )
    joined = inventory.join(ingested, "path", "full")
    return joined.filter(~current_state.eqNullSafe(F.col("was"))).drop("was")


def _to_file_records(parsed: DataFrame, load_number: int) -> DataFrame:
    """Convert parsed files to ``INGESTED_FILES`` rows, keeping only fields the star schema uses."""
    column_exprs = {
        "load_number": F.lit(load_number).cast("long"),
        feeds.METADATA: F.col(feeds.METADATA).dropFields(
            "id", "duration", "description"
        ),
        feeds.ENGAGEMENT: F.col(feeds.ENGAGEMENT).dropFields("engagement_data"),
    }
    return parsed.withColumns(column_exprs).select(*INGESTED_FILES.columns)


def _build_snapshot_tables(records: DataFrame) -> dict[Table, DataFrame]:
    stats, metadata, engagement = (
        raw_files.select_feed_records(records, f) for f in feeds.MEDIA_FEEDS
    )
    return increments.build_media_tables(
        metadata, stats
    ) | increments.build_measure_tables(stats, engagement)


def _ingest_snapshots(load: Load, taken: DataFrame, records: DataFrame) -> None:
    """Append new snapshots, or rebuild their tables if a valid snapshot was replaced or deleted."""
    valid_snapshots = taken.filter(
        F.isnull("reason") & F.col("feed").isin(*feeds.MEDIA_FEEDS)
    )
    if valid_snapshots.join(records.select("path"), "path", "semi").isEmpty():
        load.append_all(_build_snapshot_tables(records))
    else:
        load.drop(INPUT_FILES)
        load.replace_all(
            _build_snapshot_tables(
                anti_join(valid_snapshots, records, ["path"]).union(records)
            )
        )
