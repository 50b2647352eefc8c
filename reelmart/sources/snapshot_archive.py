"""Store each snapshot feed in two tables: a live table read by refreshes, and an archive table.

Archiving updates both atomically, so each snapshot is in exactly one table even after a failure.
"""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.operators.frames import union_all
from reelmart.operators.keyed import anti_join
from reelmart.operators.retention import SUPERSEDED, assign_retention_reasons
from reelmart.schemas import INPUT_TABLES
from reelmart.scratch import materialize
from reelmart.sources.manifests import INPUT_FILES, IncrementalReader
from reelmart.sources.store import Load, Table, TableStore

LIVE_TABLES = {feed: Table(feed, INPUT_TABLES[feed]) for feed in feeds.MEDIA_FEEDS}
ARCHIVE_TABLES = {
    feed: Table(f"{feed}_archive", INPUT_TABLES[feed]) for feed in feeds.MEDIA_FEEDS
}
# Track ingested input files and snapshot names so that ingestion doesn't have to scan the archive.
SNAPSHOT_INPUT_FILES = Table("snapshot_input_files", INPUT_FILES.schema)
SNAPSHOT_NAMES = Table("snapshot_names", "feed string, source_file string")

_SNAPSHOT_KEY = ["source_file"]


class SnapshotIntegrityError(RuntimeError):
    """Raised when archiving would lose snapshots or leave them in both tables."""


def is_archive(store: TableStore) -> bool:
    """Return whether ``store`` contains all the live snapshot tables."""
    return all(map(store.release().has, LIVE_TABLES.values()))


def take_in(store: TableStore, data_dir: str) -> None:
    """Append snapshots from ``data_dir`` to the live tables, skipping any already live or archived.

    Previously ingested input files are not reread. Snapshots are identified by ``source_file``.
    """
    with store.load("take-in") as load:
        reader = IncrementalReader(
            load,
            data_dir,
            feeds.MEDIA_FEEDS,
            LIVE_TABLES.values(),
            SNAPSHOT_INPUT_FILES,
        )

        def append_new_snapshots(feed: str) -> None:
            snapshots = reader.read(feed)
            if load.has(LIVE_TABLES[feed]):
                snapshots = anti_join(
                    snapshots,
                    load.read(SNAPSHOT_NAMES).filter(F.col("feed") == feed),
                    _SNAPSHOT_KEY,
                )
            load.append(LIVE_TABLES[feed], snapshots)

        if changed_feeds := [feed for feed in LIVE_TABLES if reader.has_news(feed)]:
            load.together(
                reader.record,
                *(partial(append_new_snapshots, feed) for feed in changed_feeds),
            )
            names = [
                reader.read(feed).select(F.lit(feed).alias("feed"), *_SNAPSHOT_KEY)
                for feed in changed_feeds
            ]
            load.append(SNAPSHOT_NAMES, union_all(names))


def read_live_snapshots(store: TableStore) -> dict[str, DataFrame]:
    """Read each feed's live snapshots, which produce the same star schema as the full history."""
    release = store.release()
    return {feed: store.scan(table, release) for feed, table in LIVE_TABLES.items()}


def archive(store: TableStore, cutoff: date) -> None:
    """Archive superseded snapshots in full, publishing only if none are lost or duplicated."""
    with store.load("archive") as load:
        count_deltas = []
        for feed, table in LIVE_TABLES.items():
            live, names_before = load.read(table), _read_snapshot_names(load, feed)
            reasons = assign_retention_reasons(live, feed, cutoff)
            to_archive = materialize(
                reasons.filter(F.col("reason") == SUPERSEDED).select("source_file")
            )
            if not to_archive.isEmpty():
                load.append(
                    ARCHIVE_TABLES[feed],
                    live.join(to_archive, "source_file", "left_semi"),
                )
                load.replace(table, live.join(to_archive, "source_file", "left_anti"))
                count_deltas += [
                    names.withColumns({"feed": F.lit(feed), "copies": F.lit(sign)})
                    for names, sign in (
                        (names_before, -1),
                        (_read_snapshot_names(load, feed), 1),
                    )
                ]
        if count_deltas:
            net_deltas = (
                union_all(count_deltas).groupBy("feed", "source_file").sum("copies")
            )
            if mismatch_count := net_deltas.filter(F.col("sum(copies)") != 0).count():
                raise SnapshotIntegrityError(
                    f"{mismatch_count} snapshots in {store.root.path}"
                )


def inventory(store: TableStore, cutoff: date) -> DataFrame:
    """Return ``feed``, ``source_file``, ``reason`` and ``archived`` for every stored snapshot."""
    release, dfs = store.release(), []
    for feed, table in LIVE_TABLES.items():
        live = assign_retention_reasons(store.scan(table, release), feed, cutoff)
        archived = store.scan(ARCHIVE_TABLES[feed], release).withColumn(
            "reason", F.lit(SUPERSEDED)
        )
        dfs += [
            df.withColumns({"feed": F.lit(feed), "archived": F.lit(is_archived)})
            for df, is_archived in (
                (live, False),
                (archived.select(*live.columns), True),
            )
        ]
    return union_all(dfs).select("feed", "source_file", "reason", "archived")


def _read_snapshot_names(load: Load, feed: str) -> DataFrame:
    return (
        load.read(LIVE_TABLES[feed])
        .union(load.read(ARCHIVE_TABLES[feed]))
        .select("source_file")
    )
