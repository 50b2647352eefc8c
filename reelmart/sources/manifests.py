"""Manifests that record the path, size and version of each file read by a load.

The version is the file's modification time in milliseconds. A load stores its manifest along with
its tables. This lets a restarted load verify that its input is unchanged, and lets later loads
skip processed files regardless of arrival time or file name.
"""

import hashlib
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.frames import union_all
from reelmart.operators.keyed import anti_join
from reelmart.sources.folders import literal
from reelmart.sources.inputs import read_table, table_paths
from reelmart.sources.store import Load, Table

FILE_IDENTITY = ["path", "size", "version"]

# ``taken_by`` lists the target tables that have fully ingested the file.
INPUT_FILES = Table(
    "input_files",
    """input string, path string, size bigint, version bigint, load_number bigint,
    taken_by array<string>""",
)


class InputChangedError(RuntimeError):
    """A file was replaced or removed while a load was reading it. Nothing was published."""


def file_identity_columns() -> list[Column]:
    """Return the ``FILE_IDENTITY`` columns of a file scan, as of when the scan was defined."""
    return [
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_size").alias("size"),
        F.unix_millis("_metadata.file_modification_time").alias("version"),
    ]


def filter_scan_by_paths(scan_df: DataFrame, paths: Collection[str]) -> DataFrame:
    """Restrict a file scan to ``paths``. Other files are pruned without being opened."""
    return scan_df.filter(F.col("_metadata.file_path").isin(list(paths)))


def digest(files_df: DataFrame) -> str:
    """Return a short hash that changes whenever a file is added, removed or replaced."""
    hashes = F.xxhash64(*FILE_IDENTITY).cast("decimal(20, 0)")
    return hashlib.sha256(
        repr(files_df.agg(F.sum(hashes)).first()[0]).encode()
    ).hexdigest()[:12]


def raise_if_changed(changed_df: DataFrame) -> None:
    """Raise if ``changed_df`` contains any files, reporting the first ``path`` in sort order."""
    if changed_path := changed_df.agg(F.min("path")).first()[0]:
        raise InputChangedError(
            f"{changed_path} has been replaced or removed; start the job again"
        )


class Manifest:
    """A point-in-time listing of input files, with ``input`` and ``FILE_IDENTITY`` columns."""

    def __init__(
        self,
        files_df: DataFrame,
        replaced_df: DataFrame | None = None,
        is_complete: bool = True,
    ):
        self.files = files_df
        self._replaced = replaced_df
        self._is_whole = is_complete

    @classmethod
    def of_tables(
        cls, spark: SparkSession, data_dir: str, names: Iterable[str]
    ) -> "Manifest":
        """Build a manifest of the named input tables. Call this before reading the tables."""
        return cls._of_paths(
            spark, {name: table_paths(spark, data_dir, name) for name in names}
        )

    @classmethod
    def of_frames(
        cls, spark: SparkSession, input_dfs: Mapping[str, DataFrame]
    ) -> "Manifest":
        """Build a manifest of the files that each DataFrame reads, fully or partially."""
        paths_by_input = {
            name: map(unquote, df.inputFiles()) for name, df in input_dfs.items()
        }
        return cls._of_paths(
            spark,
            {name: list(map(literal, paths)) for name, paths in paths_by_input.items()},
        )

    @classmethod
    def _of_paths(
        cls, spark: SparkSession, paths_by_input: Mapping[str, list[str]]
    ) -> "Manifest":
        is_replaced = (F.col("length") != F.col("_metadata.file_size")) | (
            F.col("modificationTime") != F.col("_metadata.file_modification_time")
        )
        listing_dfs = [
            spark.read.load(paths, "binaryFile", recursiveFileLookup=True).select(
                F.lit(name).alias("input"),
                *file_identity_columns(),
                is_replaced.alias("is_replaced"),
            )
            for name, paths in paths_by_input.items()
        ]
        files_df = union_all(listing_dfs)
        return cls(
            files_df.drop("is_replaced"),
            files_df.filter("is_replaced"),
            all(paths_by_input.values()),
        )

    def version(self) -> str:
        """Return the ``digest`` of the files. An input with no files is always treated as new."""
        return digest(self.files) if self._is_whole else uuid.uuid4().hex[:12]

    def require_unchanged(self) -> None:
        """Raise if any file has changed since the manifest was created."""
        if self._replaced is not None:
            raise_if_changed(self._replaced)

    def entries(self, load: Load, target_tables: Iterable[Table] = ()) -> DataFrame:
        """Return the manifest as ``INPUT_FILES`` rows."""
        return self.files.withColumns(
            {
                "load_number": F.lit(load.number).cast("long"),
                "taken_by": _table_names_array(target_tables),
            }
        )


class IncrementalReader:
    """Reads a load's input tables, skipping files already ingested by all ``target_tables``.

    Downstream writes must be idempotent, since a replaced file is reread in full. Only the paths
    of new files are collected to the driver.
    """

    def __init__(
        self,
        load: Load,
        data_dir: str,
        names: Sequence[str],
        target_tables: Collection[Table],
        ledger: Table = INPUT_FILES,
    ):
        self._load = load
        self._data_dir = data_dir
        self._takers = target_tables
        self._ledger = ledger
        self._new = Manifest.of_tables(load.spark, data_dir, names).files
        self._paths: dict[str, list[str]] | None = None
        if not load.is_empty(ledger):
            pending_targets = F.array_except(
                _table_names_array(target_tables), "taken_by"
            )
            ingested_df = load.read(ledger).filter(F.size(pending_targets) == 0)
            self._new = anti_join(self._new, ingested_df, FILE_IDENTITY)
            self._paths = {name: [] for name in names}
            for name, path in self._new.select("input", "path").collect():
                self._paths[name].append(path)

    def has_news(self, *names: str) -> bool:
        """Return whether any of the named tables has unprocessed files."""
        return self._paths is None or any(self._paths[name] for name in names)

    def read(self, name: str) -> DataFrame:
        """Read the rows from a table's new and replaced files."""
        df = read_table(self._load.spark, self._data_dir, name)
        return (
            df if self._paths is None else filter_scan_by_paths(df, self._paths[name])
        )

    def record(self) -> None:
        """Mark the files as ingested. The ledger entries are published with the load's output."""
        self._load.append(
            self._ledger, Manifest(self._new).entries(self._load, self._takers)
        )


def _table_names_array(tables: Iterable[Table]) -> Column:
    return F.lit([table.name for table in tables]).cast("array<string>")
