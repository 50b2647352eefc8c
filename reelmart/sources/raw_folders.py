"""Sources for raw JSON files, one payload per file, at ``raw/{feed}/{label}_{stamp}.json``.

Files can be read from those folders, from a ``raw_files`` table with one row per file, or from a
raw zone. All sources return the same rows, so raw file jobs can use them interchangeably.
"""

import hashlib
from collections.abc import Collection, Mapping
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.file_names import file_date, file_name
from reelmart.operators.frames import union_all, filter_not_null
from reelmart.operators.keyed import anti_join
from reelmart.operators.raw_files import with_feed_and_source_file
from reelmart.sources.file_inventory import (
    FileSource,
    ScannedFolder,
    open_folder,
    with_content_identity,
)
from reelmart.sources.folders import Folder
from reelmart.sources.inputs import read_table, stream_table
from reelmart.sources.manifests import FILE_IDENTITY, Manifest
from reelmart.sources.merging import distinct_partitions, in_partitions
from reelmart.sources.raw_zone import (
    PACKED_FILES,
    PAYLOADS,
    SUPERSEDED_PAYLOADS,
    read_landed_files,
)
from reelmart.sources.store import Partition, Release, TableStore


def open_raw_files(
    spark: SparkSession, data_dir: str, feed: str | None = None, feed_folders: str = ""
) -> FileSource:
    """Return a source for the raw files in ``data_dir``, optionally limited to one feed.

    ``feed_folders`` overrides the default ``raw/{feed}/`` folders, e.g. ``events=views/``. Each
    folder contains files or a raw zone. Paths are always reported under the default folder name.
    """
    root = Folder(spark, data_dir)
    if feed_folders:
        folders = feeds.parse_folders(feed_folders)
        selected_feeds = [feed] if feed else feeds.ALL_FEEDS
        return _PerFeedFileSource(
            {
                name: _open_feed(spark, root / folders[name], name)
                for name in selected_feeds
            }
        )
    prefix = f"raw/{feed}/" if feed else ""
    if has_raw_folder(spark, data_dir):
        return open_folder(spark, root / (prefix or "raw"), prefix or "raw/")
    if root.exists("_releases") and not root.exists("raw_files.parquet"):
        return ZoneFiles(TableStore(spark, data_dir), feed)
    return _TableFileSource(spark, data_dir, prefix)


def read_raw_files(
    spark: SparkSession, data_dir: str, feed: str | None = None, feed_folders: str = ""
) -> DataFrame:
    """Read ``path``, ``body``, ``feed`` and ``source_file`` for each file in ``open_raw_files``."""
    return with_feed_and_source_file(
        open_raw_files(spark, data_dir, feed, feed_folders)
        .read()
        .select("path", "body")
    )


def stream_raw_files(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream files from the ``raw`` folder, or rows from the ``raw_files`` table."""
    if has_raw_folder(spark, data_dir):
        folder = Folder(spark, f"{data_dir}/raw")
        return ScannedFolder(spark, folder, "raw/").stream(files_per_batch)
    return with_content_identity(
        stream_table(spark, data_dir, "raw_files", files_per_batch)
    )


def has_raw_folder(spark: SparkSession, data_dir: str) -> bool:
    """Return whether ``data_dir`` stores its raw files individually in a ``raw`` folder."""
    return Folder(spark, data_dir).exists("raw")


def require_all_feeds(
    spark: SparkSession,
    data_dir: str,
    files: DataFrame | None = None,
    feed_folders: str = "",
) -> None:
    """Raise if a feed's folder is missing, since a rebuild would then delete valid data.

    For sources without physical folders, look for the feeds in ``files`` if it is provided.
    """
    root = Folder(spark, data_dir)
    folders = feeds.parse_folders(feed_folders)
    if feed_folders or has_raw_folder(spark, data_dir):
        present_feeds = {
            feed for feed, folder in folders.items() if root.exists(folder)
        }
    else:
        files = read_raw_files(spark, data_dir) if files is None else files
        distinct_feeds = filter_not_null(files, "feed").select("feed").distinct()
        present_feeds = {row.feed for row in distinct_feeds.collect()}
    if missing := [
        folder.rstrip("/")
        for feed, folder in folders.items()
        if feed not in present_feeds
    ]:
        raise FileNotFoundError(f"{data_dir} lacks {', '.join(missing)}")


class ZoneFiles(FileSource):
    """File source for a raw zone's landed payloads, plus any packed files they don't supersede.

    The inventory has no file sizes because it does not read bodies. Changed date partitions are
    detected by comparing releases.
    """

    def __init__(self, zone: TableStore, feed: str | None = None):
        self._zone, self._feed = zone, feed

    def read(self, files: DataFrame | None = None) -> DataFrame:
        if files is None:
            return self._of_days(None)
        return self._of_days(distinct_partitions(files, _date_from_path())).join(
            files, "path", "semi"
        )

    def version(self) -> str:
        return self.bookmark()

    def require_unchanged(self) -> None:
        """Do nothing, since a zone's published data is immutable."""

    def bookmark(self) -> str:
        return self._mark_of(self._zone.release())

    def changed_since(self, bookmark: str) -> tuple[DataFrame, Column]:
        previous = self._zone.earlier_release(int(bookmark.partition("-")[0] or 0))
        if self._mark_of(previous) != bookmark:
            return super().changed_since(bookmark)
        latest = self._zone.release()
        tables = (PAYLOADS, SUPERSEDED_PAYLOADS, PACKED_FILES)
        changed_dates = {
            day
            for table in tables
            for day in latest.changed_partitions(table, previous)
        }
        return self._of_days(changed_dates).select(*FILE_IDENTITY), in_partitions(
            _date_from_path(), changed_dates
        )

    def _mark_of(self, release: Release) -> str:
        content = repr((self._zone.root.path, release.folders)).encode()
        return f"{release.number}-{hashlib.sha256(content).hexdigest()[:12]}"

    def _of_days(self, dates: Collection[Partition] | None) -> DataFrame:
        path = F.format_string("raw/%s/%s", "feed", "source_file").alias("path")
        landed = read_landed_files(self._zone, self._feed, dates)
        df = landed.select(path, "version", "body", "feed", "source_file")
        if self._zone.release().has(PACKED_FILES):
            packed = self._zone.read(PACKED_FILES, dates)
            if self._feed:
                packed = packed.filter(F.col("feed") == self._feed)
            packed_files = packed.select(
                "path", F.coalesce("checksum", F.lit(0)).alias("version"), "body"
            )
            df = df.unionByName(
                with_feed_and_source_file(anti_join(packed_files, df, ["path"]))
            )
        return df.withColumn("size", F.lit(None).cast("long"))


class _TableFileSource(FileSource):
    """File source for the rows of a ``raw_files`` table whose path starts with ``prefix``."""

    def __init__(self, spark: SparkSession, data_dir: str, prefix: str):
        self._manifest = Manifest.of_tables(spark, data_dir, ["raw_files"])
        df = read_table(spark, data_dir, "raw_files").filter(
            F.col("path").startswith(prefix)
        )
        self._rows = with_content_identity(df)

    def read(self, files: DataFrame | None = None) -> DataFrame:
        return self._rows if files is None else self._rows.join(files, "path", "semi")

    def version(self) -> str:
        return self._manifest.version()

    def require_unchanged(self) -> None:
        self._manifest.require_unchanged()


class _PerFeedFileSource(FileSource):
    """File source that combines a separate source for each feed."""

    def __init__(self, sources: Mapping[str, FileSource]):
        self._sources = sources

    @cached_property
    def inventory(self) -> DataFrame:
        return union_all([source.inventory for source in self._sources.values()])

    def read(self, files: DataFrame | None = None) -> DataFrame:
        def filter_by_feed(feed: str) -> DataFrame | None:
            return files and files.filter(F.col("path").startswith(f"raw/{feed}/"))

        return union_all(
            [
                with_feed_and_source_file(source.read(filter_by_feed(feed)))
                for feed, source in self._sources.items()
            ]
        )

    def require_unchanged(self) -> None:
        for source in self._sources.values():
            source.require_unchanged()


def _date_from_path() -> Column:
    return file_date(file_name(F.col("path")))


def _open_feed(spark: SparkSession, path: str, feed: str) -> FileSource:
    if Folder(spark, path).exists("_releases"):
        return ZoneFiles(TableStore(spark, path), feed)
    return open_folder(spark, path, f"raw/{feed}/")
