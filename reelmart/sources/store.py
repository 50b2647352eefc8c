"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet folder in place exposes partial data if a job fails, and a retry cannot tell
what was already appended. Instead, a *load* writes only new folders and commits by publishing a
*release*: a small JSON file listing every table's current folders. Readers use the latest release.

    {root}/{table}/load=000000007-refresh-0602/[date=2025-06-01/]part-*.parquet
    {root}/_releases/000000007.json

Tables of partial aggregates are merge-on-read and define a merge function, ``fold``. A load appends
only its own aggregates, so its cost scales with the new data. When a partition spans several
folders, readers merge the smaller ones (*deltas*) into the largest (*base*) without shuffling the
unaffected base rows. If the deltas grow too large, the load compacts them once for all readers.

A store supports one load at a time. If two overlap, the second to finish fails to publish.
"""

import json
import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import asdict, dataclass, field
from datetime import date
from functools import cached_property, partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelmart.operators.frames import union_all
from reelmart.operators.keyed import merge_changes, split_by_bloom_filter
from reelmart.scratch import resolve_output_dir
from reelmart.sources.folders import Folder

# A partition value or its string representation.
Partition = date | int | str | None

# Maximum number of folders per partition before an append triggers compaction.
MAX_PIECES = 32
# A partition with no writes for this many releases is compacted into a single folder.
SETTLED_AFTER = 32
# Maximum total size of a table's deltas in a release, to keep their Bloom filter sparse.
MAX_DELTA_BYTES = 256 << 20

# Spark's folder name for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Stores a recent release number, so the latest release can be found without listing them all.
_RELEASE_HINT_FILE = "_releases/recent"


@dataclass(frozen=True)
class Table:
    """A table definition. Partitions are identified by the value of the last partition column."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()
    #: Merges rows from multiple appends into the result a single load of all their input would give.
    fold: Callable[[DataFrame], DataFrame] | None = None
    #: Merge keys: ``fold`` only combines rows that match on these columns.
    keys: tuple[str, ...] = ()

    @cached_property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


class PartitionLayout(NamedTuple):
    """Folders by role: ``whole`` for single-folder partitions, else ``bases`` and ``deltas``."""

    whole: list[str]
    bases: list[str]
    deltas: list[str]


@dataclass
class Release:
    """A version of the store: each table's folders and each writer's last published run ID."""

    number: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    last_runs: dict[str, str] = field(default_factory=dict)
    #: Per table, the size in bytes of each folder in a multi-folder partition.
    sizes: dict[str, dict[str, int]] = field(default_factory=dict)
    #: Per table, the last release that may have deleted rows.
    replaced_in: dict[str, int] = field(default_factory=dict)
    #: The catalog databases attached to this store.
    databases: list[str] = field(default_factory=list)

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists, even if it is empty."""
        return table.name in self.folders

    def folders_of(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> list[str]:
        """Return a table's folders, optionally filtered to ``partitions``."""
        folders = self.folders.get(table.name, [])
        return (
            folders
            if partitions is None
            else _filter_folders_by_partition(folders, partitions)
        )

    def layout(self, table: Table, folders: Collection[str]) -> PartitionLayout:
        """Classify a table's ``folders`` as whole partitions, bases or deltas."""
        layout = PartitionLayout([], [], [])
        sizes = self.sizes.get(table.name, {})
        for partition_folders in _pieces(folders).values():
            base, *deltas = sorted(
                partition_folders, key=lambda f: (-sizes.get(f, 0), f)
            )
            (layout.bases if deltas else layout.whole).append(base)
            layout.deltas.extend(deltas)
        return layout

    def changed_partitions(self, table: Table, previous: "Release") -> set[str]:
        """Return the partitions whose folders differ from ``previous``, as named in their paths."""
        changed_folders = set(self.folders_of(table)) ^ set(previous.folders_of(table))
        return {get_partition_value(folder) for folder in changed_folders}


class TableStore:
    """A collection of versioned tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = Folder(spark, root)
        self._made: set[str] = set()

    def release(self) -> Release:
        """Return the latest release. Release 0 represents an empty store."""
        number = self._recent_number()
        while self.root.exists(_release_file(number + 1)):
            number += 1
        return self.earlier_release(number)

    def earlier_release(self, number: int) -> Release:
        """Return the release with the given number, or release 0 if it does not exist."""
        if not self.root.exists(_release_file(number)):
            return Release()
        return Release(**json.loads(self.root.read_text(_release_file(number))))

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions at the latest release, isolated from later loads."""
        return self.scan(table, self.release(), partitions)

    def scan(
        self,
        table: Table,
        release: Release,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read a table as of ``release``."""
        return self._read_folded(table, release, release.folders_of(table, partitions))

    def compare(
        self, table: Table, previous: Release
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return old and new versions of rows possibly changed since ``previous``, and the rest."""
        latest = self.release()
        changed = latest.changed_partitions(table, previous)
        old, current = (
            set(release.folders_of(table, changed)) for release in (previous, latest)
        )
        added_df = self.read_folders(table, current - old)
        common = current & old
        affected_df, unaffected_df = split_by_bloom_filter(
            self._read_folded(table, latest, common), added_df, table.keys
        )
        before_df = affected_df
        if common != old:
            before_df, _ = split_by_bloom_filter(
                self._read_folded(table, previous, old), added_df, table.keys
            )
        other_df = self._read_folded(
            table, latest, set(latest.folders_of(table)) - current
        )
        return (
            before_df,
            table.fold(affected_df.union(added_df)),
            unaffected_df.union(other_df),
        )

    def has_published(self, writer: str, run_id: str) -> bool:
        """Return whether ``run_id`` is the last run published by ``writer``."""
        return self.release().last_runs.get(writer) == run_id

    @contextmanager
    def load(self, writer: str, run_id: str | None = None) -> Iterator["Load"]:
        """Stage changes and publish them if the block exits without an error.

        Reusing the ``run_id`` of an interrupted load resumes it: completed tables are reused, and
        the partially written table is rewritten.
        """
        load = Load(self, writer, run_id or uuid.uuid4().hex[:12])
        yield load
        load.publish()

    def unused_paths(self) -> list[str]:
        """List paths the latest release no longer references, for a retention policy to delete.

        Loads never delete files, so running queries are unaffected. Paths from in-progress or
        resumable loads are excluded.
        """
        unused = [*self.root.glob("_releases/*.json")[:-1], *self.old_versions()]
        return [self.root / name for name in unused]

    def old_versions(self) -> list[str]:
        """List the data folders among ``unused_paths``, as ``{table}/{folder}``."""
        release, unused = self.release(), []
        for path in self.root.glob("*/load=*"):
            table, _, folder = path.partition("/")
            if load_number(folder) > release.number:
                continue
            current = release.folders.get(table, [])
            used = {
                f"{table}/{leaf}"
                for leaf in current
                if leaf.partition("/")[0] == folder
            }
            depth = min(used, default=path).count("/") - 1
            unused += [
                leaf
                for leaf in self.root.glob(path + "/*=*" * depth)
                if leaf not in used
            ]
        return unused

    def expire_own_versions(self) -> None:
        """Delete only the ``old_versions`` created through this instance."""
        for name in self.old_versions():
            if "/".join(name.split("/")[:2]) in self._made:
                Folder(self.spark, self.root / name).remove()

    def read_folders(self, table: Table, folders: Collection[str]) -> DataFrame:
        """Read the given table folders, as listed in a release, without merging deltas."""
        reader = self.spark.read.schema(table.schema)
        if not folders:
            return reader.parquet().limit(0)
        base_path = self.root / table.name
        paths = sorted(f"{base_path}/{folder}" for folder in folders)
        return (
            reader.option("basePath", base_path).parquet(*paths).select(*table.columns)
        )

    def _read_folded(
        self, table: Table, release: Release, folders: Collection[str]
    ) -> DataFrame:
        whole, bases, deltas = release.layout(table, folders)
        if not (table.fold and deltas):
            return self.read_folders(table, folders)
        read = partial(self.read_folders, table)
        if table.keys:
            merged_df = merge_changes(read(bases), read(deltas), table.keys, table.fold)
        else:
            merged_df = table.fold(read(bases + deltas)).select(*table.columns)
        return union_all([merged_df, read(whole)]) if whole else merged_df

    def _recent_number(self) -> int:
        # The hint is overwritten in place, so it may be missing, partially written or stale.
        with suppress(Py4JJavaError, ValueError):
            if self.root.exists(
                _release_file(number := int(self.root.read_text(_RELEASE_HINT_FILE)))
            ):
                return number
        release_files = self.root.glob("_releases/*.json")
        return int(re.search(r"\d+", release_files[-1])[0]) if release_files else 0


class Load:
    """A write transaction. It writes each table at most once and can read its own writes."""

    def __init__(self, store: TableStore, writer: str, run_id: str):
        if not re.fullmatch(r"[\w.-]+", writer + run_id):
            raise ValueError(
                f"Use letters, digits, '_', '.' and '-' only: {writer!r}, {run_id!r}"
            )
        self.run_id = run_id
        self.spark = store.spark
        self._store = store
        self._release = store.release()
        self._release.number += 1
        self.number = self._release.number
        self._release.last_runs[writer] = run_id
        self._folder = f"load={self._release.number:09d}-{writer}-{run_id}"
        self._folded_folder = (
            f"load={self._release.number:09d}.folded-{writer}-{run_id}"
        )
        self._written: set[str] = set()
        self._has_changes = False

    def has(self, table: Table) -> bool:
        """Return whether ``table`` exists, even if it is empty."""
        return self._release.has(table)

    def is_empty(self, table: Table) -> bool:
        """Return whether ``table`` has no data folders."""
        return not self._folders(table)

    def read(
        self, table: Table, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Read a table or selected partitions, including this load's staged changes."""
        return self._store.scan(table, self._release, partitions)

    def append(self, table: Table, df: DataFrame) -> None:
        """Append ``df``, compacting fragmented or cold partitions in the same write."""
        groups = _pieces(self._folders(table)).values()
        to_compact = [
            folder for group in groups for folder in self._due_for_merging(table, group)
        ]
        if to_compact:
            df = self._store.read_folders(table, to_compact).union(
                df.select(*table.columns)
            )
            df = table.fold(df) if table.fold else df
        self._swap(table, to_compact, df)

    def together(self, *steps: Callable[[], None]) -> None:
        """Run steps that write different tables concurrently, to avoid leaving cores idle."""
        inherit_context = inheritable_thread_target(self._store.spark)
        with ThreadPoolExecutor(len(steps)) as pool:
            for future in [pool.submit(inherit_context(step)) for step in steps]:
                future.result()

    def replace_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Overwrite multiple tables concurrently."""
        self.together(
            *(partial(self.replace, table, df) for table, df in tables.items())
        )

    def append_all(self, tables: Mapping[Table, DataFrame]) -> None:
        """Append to multiple tables concurrently."""
        self.together(
            *(partial(self.append, table, df) for table, df in tables.items())
        )

    def replace(
        self,
        table: Table,
        df: DataFrame,
        partitions: Collection[Partition] | None = None,
        *,
        kept: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table, or only the given partitions, with ``df``.

        Rows outside the given partitions are appended to their own partitions. ``kept`` holds
        existing rows to retain, filtered from the table itself. They are already partitioned, so
        they are written without a shuffle.
        """
        self._swap(table, self._release.folders_of(table, partitions), df, kept)
        self._release.replaced_in[table.name] = self.number

    def drop(self, table: Table) -> None:
        """Drop ``table`` from the release. Its folders remain as old versions."""
        self._has_changes |= self._release.folders.pop(table.name, None) is not None

    def add_database(self, database: str) -> None:
        """Record that a catalog database is attached to this store."""
        if database not in self._release.databases:
            self._release.databases.append(database)
            self._has_changes = True

    def publish(self) -> None:
        """Commit any staged changes atomically as a new release."""
        if self._written or self._has_changes:
            self._store.root.create_text(
                _release_file(self.number),
                json.dumps(asdict(self._release), indent=1),
                draft=f"_releases/{self._folder}.draft",
            )
            self._store.root.write_bytes(_RELEASE_HINT_FILE, str(self.number).encode())

    def _folders(self, table: Table) -> list[str]:
        return self._release.folders_of(table)

    def _size(self, table: Table, folder: str) -> int:
        cached_sizes = self._release.sizes.get(table.name, {})
        return cached_sizes.get(folder) or self._store.root.size(
            f"{table.name}/{folder}"
        )

    def _due_for_merging(self, table: Table, folders: list[str]) -> list[str]:
        """Select which of a partition's folders to compact.

        Cold merge-on-read partitions are fully compacted. Fragmented partitions skip their largest
        folders, as long as each is larger than all smaller folders combined.
        """
        is_cold = self.number - max(map(load_number, folders)) > SETTLED_AFTER
        if table.fold and table.partition_by and is_cold and len(folders) > 1:
            return folders
        if len(folders) < MAX_PIECES:
            return []
        sizes = {folder: self._size(table, folder) for folder in folders}
        candidates = sorted(folders, key=sizes.get)
        while len(candidates) > 2 and sizes[candidates[-1]] > sum(
            map(sizes.get, candidates[:-1])
        ):
            candidates.pop()
        return candidates

    def _overgrown(self, table: Table) -> list[str]:
        """Select partition folders to compact to meet ``MAX_DELTA_BYTES``, largest deltas first."""

        def get_delta_bytes(folders: list[str]) -> int:
            return sum(
                self._size(table, f)
                for f in self._release.layout(table, folders).deltas
            )

        partitions = sorted(_pieces(self._folders(table)).values(), key=get_delta_bytes)
        to_compact = []
        remaining_bytes = sum(map(get_delta_bytes, partitions))
        while remaining_bytes > MAX_DELTA_BYTES:
            remaining_bytes -= get_delta_bytes(partitions[-1])
            to_compact += partitions.pop()
        return to_compact

    def _swap(
        self,
        table: Table,
        removed: Collection[str],
        df: DataFrame,
        kept: DataFrame | None = None,
    ) -> None:
        if table.name in self._written:
            raise ValueError(f"This load has already written {table.name}")
        self._written.add(table.name)
        self._relist(table, removed, self._write(table, df, self._folder, kept))
        if table.fold and (to_compact := self._overgrown(table)):
            compacted_df = table.fold(self._store.read_folders(table, to_compact))
            self._relist(
                table, to_compact, self._write(table, compacted_df, self._folded_folder)
            )

    def _relist(
        self, table: Table, removed: Collection[str], added: Collection[str]
    ) -> None:
        folders = sorted(set(self._folders(table)).difference(removed).union(added))
        fragments = [
            f for group in _pieces(folders).values() if len(group) > 1 for f in group
        ]
        self._release.sizes[table.name] = {f: self._size(table, f) for f in fragments}
        self._release.folders[table.name] = folders

    def _write(
        self, table: Table, df: DataFrame, folder: str, kept: DataFrame | None = None
    ) -> list[str]:
        root = self._store.root
        target = f"{table.name}/{folder}"
        if not root.exists(target):
            self._store._made.add(target)
        if not root.exists(f"{target}/_SUCCESS"):
            df = df.select(*table.columns)
            if table.partition_by:
                # Rebalance to avoid small files while still splitting large partitions across tasks.
                df = df.hint("rebalance", *table.partition_by)
            if kept is not None:
                df = df.union(kept.select(*table.columns))
            writer = df.write.mode("overwrite").option(
                "partitionOverwriteMode", "static"
            )
            writer.partitionBy(*table.partition_by).parquet(root / target)
        leaf_dirs = root.glob(
            "/".join([target, *(f"{name}=*" for name in table.partition_by)])
        )
        return [leaf.removeprefix(f"{table.name}/") for leaf in leaf_dirs]


def open_store(spark: SparkSession, root: str | None) -> TableStore:
    """Open the store at ``root``, defaulting to a new store in the shared folder."""
    return TableStore(spark, resolve_output_dir(spark, root))


def load_number(folder: str) -> int:
    """Parse the load number from a table folder's name."""
    return int(re.search(r"\d+", folder)[0])


def get_partition_value(folder: str) -> str:
    """Return the last partition value in a folder's path, or ``''`` if it is unpartitioned."""
    return folder.partition("/")[2].rpartition("=")[2]


def _release_file(number: int) -> str:
    return f"_releases/{number:09d}.json"


def _pieces(folders: Collection[str]) -> dict[str, list[str]]:
    """Group folders by partition."""
    folders_by_partition = defaultdict(list)
    for folder in folders:
        folders_by_partition[folder.partition("/")[2]].append(folder)
    return dict(folders_by_partition)


def _filter_folders_by_partition(
    folders: list[str], partitions: Collection[Partition]
) -> list[str]:
    partition_values = {
        NULL_PARTITION if value is None else str(value) for value in partitions
    }
    return [
        folder for folder in folders if get_partition_value(folder) in partition_values
    ]
