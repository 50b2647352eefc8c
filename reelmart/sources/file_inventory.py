"""List directories of many small files into an inventory table and read selected files.

Spark's built-in readers keep every path in driver memory, and skip empty files and files whose
names start with ``_`` or ``.``. To avoid this, executors list directories through Arrow file
systems and the listing is materialized as a table. Executors also fetch file contents, once per
file and only for the requested rows.
"""

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from functools import cached_property, partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.frames import union_all
from reelmart.operators.keyed import anti_join
from reelmart.scratch import materialize
from reelmart.shipping import ship_library
from reelmart.sources.folders import Folder, literal
from reelmart.sources.inputs import file_stream_reader
from reelmart.sources.manifests import (
    FILE_IDENTITY,
    digest,
    file_identity_columns,
    raise_if_changed,
)

# Limit on the total size of hidden files read on the driver when Arrow cannot open a directory.
MAX_HIDDEN_BYTES = 64 << 20

_ENTRY_SCHEMA = "path string, size long, version long"
_ENTRY_ARROW_SCHEMA = pa.schema(
    {"path": pa.string(), "size": pa.int64(), "version": pa.int64()}
)
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length long, content binary"
)
_URI_SCHEME_PATTERN = r"^([^:/]+):(//[^/]*)?"

_ENTRIES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20
# Small-file reads are dominated by I/O latency, so each task fetches several concurrently.
_MAX_CONCURRENT_FETCHES = 16


class FileSource(ABC):
    """A source of files, each identified by its ``path``, ``size`` and ``version``."""

    @abstractmethod
    def read(self, files_df: DataFrame | None = None) -> DataFrame:
        """Read all files, or the given ``inventory`` rows, with their contents in ``body``."""

    def listing(self) -> DataFrame:
        """List all files without their contents."""
        return self.read().select(*FILE_IDENTITY)

    @cached_property
    def inventory(self) -> DataFrame:
        """A point-in-time snapshot of ``listing`` that is stable across repeated reads."""
        return self.listing()

    def version(self) -> str:
        """Return a digest that changes whenever a file is added, removed or replaced."""
        return digest(self.inventory)

    @abstractmethod
    def require_unchanged(self) -> None:
        """Raise if a file in the ``inventory`` was replaced or removed. New files are allowed."""

    def bookmark(self) -> str:
        """Return a token that sources with a change history can use to detect later changes."""
        return ""

    def changed_since(self, bookmark: str) -> tuple[DataFrame, Column]:
        """Return the inventory rows that may have changed, and a ``path`` predicate for them."""
        return self.inventory, F.lit(True)


def open_folder(spark: SparkSession, path: str, prefix: str) -> FileSource:
    """Return a source for the files under ``path``, with ``prefix`` added to each relative path.

    Hidden directories contain in-progress writes and are skipped.
    """
    folder = Folder(spark, path)
    with suppress(OSError, ValueError, ImportError, pa.ArrowException):
        filesystem, root = resolve_arrow_path(folder.path)
        if filesystem.get_file_info(root).type == fs.FileType.Directory:
            return ListedFolder(spark, folder.path, prefix)
    return ScannedFolder(spark, folder, prefix)


def resolve_arrow_path(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop path to an Arrow file system and a path within it."""
    scheme, authority, uri_path = re.match(
        f"{_URI_SCHEME_PATTERN}(.*)", path, re.DOTALL
    ).groups("")
    if scheme == "file":
        return fs.LocalFileSystem(), uri_path
    filesystem, bucket = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{authority}/"
    )
    return filesystem, bucket.rstrip("/") + uri_path


class ListedFolder(FileSource):
    """A directory listed and read on executors. Each subdirectory is listed by a single task."""

    def __init__(self, spark: SparkSession, path: str, prefix: str):
        ship_library(spark)
        self._spark, self._place = spark, (path, prefix)
        shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._tasks = min(shuffle_partitions, 4 * spark.sparkContext.defaultParallelism)

    @cached_property
    def inventory(self) -> DataFrame:
        return materialize(self.listing())

    def listing(self) -> DataFrame:
        root_df = self._spark.range(0, 1, 1, 1).select(
            F.lit(self._place[1]).alias("path")
        )
        top_level_df = root_df.mapInArrow(
            partial(_list_entries, *self._place, False), _ENTRY_SCHEMA
        )
        repartitioned_df = top_level_df.repartition(self._tasks)
        return repartitioned_df.mapInArrow(
            partial(_list_entries, *self._place, True), _ENTRY_SCHEMA
        )

    def read(self, files_df: DataFrame | None = None) -> DataFrame:
        requested_df = (self.inventory if files_df is None else files_df).select(
            *FILE_IDENTITY
        )
        fetched_df = requested_df.repartition(self._tasks, "path").mapInArrow(
            partial(_fetch_files, *self._place), f"{_ENTRY_SCHEMA}, body binary"
        )
        return fetched_df.withColumn("body", F.col("body").cast("string"))

    def require_unchanged(self) -> None:
        raise_if_changed(anti_join(self.inventory, self.listing(), FILE_IDENTITY))


class ScannedFolder(FileSource):
    """A directory on a file system only Spark can open. Its listing stays in the driver JVM."""

    def __init__(self, spark: SparkSession, folder: Folder, prefix: str):
        self._spark = spark
        self._folder = folder
        self._prefix = prefix

    def stream(self, files_per_batch: int | None) -> DataFrame:
        """Stream each file once as it arrives, skipping empty and hidden files."""
        reader = file_stream_reader(self._spark, files_per_batch).option(
            "recursiveFileLookup", True
        )
        return self._files_of(
            reader.load(literal(self._folder.path), "binaryFile", _BINARY_FILE_SCHEMA)
        )

    def read(self, files_df: DataFrame | None = None) -> DataFrame:
        if files_df is None:
            return self._all
        min_version = files_df.agg(F.min("version")).first()[0]
        return self._all.filter(F.col("version") >= min_version).join(
            files_df, "path", "semi"
        )

    def require_unchanged(self) -> None:
        current_source = ScannedFolder(self._spark, self._folder, self._prefix)
        raise_if_changed(
            anti_join(self.inventory, current_source.inventory, FILE_IDENTITY)
        )

    @cached_property
    def _all(self) -> DataFrame:
        spark, jvm = self._spark, self._spark._jvm
        scan_df = spark.read.load(
            literal(self._folder.path), "binaryFile", recursiveFileLookup=True
        )
        non_empty_files_df = self._files_of(scan_df)
        uris = (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(scan_df._jdf.inputFiles())
            .toSeq()
        )
        string_encoder = getattr(jvm, "org.apache.spark.sql.Encoders").STRING()
        uri_dataset = spark._jsparkSession.createDataset(uris, string_encoder)
        paths_df = DataFrame(uri_dataset.toDF(), spark).select(
            self._named(F.col("value"))
        )
        defaults = {"size": F.lit(0).cast("long"), "version": F.lit(0).cast("long")}
        empty_files_df = paths_df.join(non_empty_files_df, "path", "anti").withColumns(
            defaults | {"body": F.lit("")}
        )
        max_depth = paths_df.agg(F.max(F.size(F.split("path", "/")))).first()[0]
        return union_all(
            [non_empty_files_df, empty_files_df, self._hidden(max(max_depth or 0, 2))]
        )

    def _files_of(self, scan_df: DataFrame) -> DataFrame:
        _, size, version = file_identity_columns()
        body = F.col("content").cast("string").alias("body")
        return scan_df.select(
            self._named(F.col("_metadata.file_path")), size, version, body
        )

    def _named(self, uri: Column) -> Column:
        depth = re.sub(_URI_SCHEME_PATTERN, "", self._folder.path).count("/")
        decoded_uri = F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))
        relative_path = F.regexp_replace(
            decoded_uri, rf"{_URI_SCHEME_PATTERN}(?:/[^/]+){{{depth}}}/", ""
        )
        return F.concat(F.lit(self._prefix), relative_path).alias("path")

    def _hidden(self, max_depth: int) -> DataFrame:
        folder = self._folder
        patterns = ("[^_.]*/" * depth + "[_.]*" for depth in range(max_depth))
        names = [
            name
            for pattern in patterns
            for name in folder.glob(pattern)
            if folder.is_file(name)
        ]
        if sum(map(folder.size, names)) > MAX_HIDDEN_BYTES:
            raise ValueError(
                f"{folder.path} has too much in files that start with '_' or '.'"
            )
        columns = {
            "path": pa.array([self._prefix + name for name in names], pa.string()),
            "body": pa.array(list(map(folder.read_text, names)), pa.string()),
        }
        return with_content_identity(self._spark.createDataFrame(pa.table(columns)))


def with_content_identity(files_df: DataFrame) -> DataFrame:
    """Derive ``size`` and ``version`` from ``body``, using a checksum since there is no mtime."""
    size = F.octet_length("body").cast("long")
    version = F.xxhash64("body")
    return files_df.select("path", size.alias("size"), version.alias("version"), "body")


def _list_entries(
    location: str, prefix: str, to_the_end: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Expand directory entries (null size) into their children, recursively if ``to_the_end``."""
    filesystem, root = resolve_arrow_path(location)

    def list_directory(directory: str) -> Iterator[dict]:
        full_path = f"{root}/{directory.removeprefix(prefix)}".rstrip("/")
        for info in filesystem.get_file_info(fs.FileSelector(full_path)):
            name = info.base_name
            if info.is_file and not re.fullmatch(r"\..*\.crc|.*\._COPYING_", name):
                yield {
                    "path": directory + name,
                    "size": info.size,
                    "version": info.mtime_ns // 10**6,
                }
            elif info.type == fs.FileType.Directory and not name.startswith(("_", ".")):
                subdirectory = f"{directory}{name}/"
                yield from (
                    list_directory(subdirectory)
                    if to_the_end
                    else [{"path": subdirectory}]
                )

    input_entries = (entry for batch in batches for entry in batch.to_pylist())
    expanded_entries = (
        f
        for e in input_entries
        for f in (list_directory(e["path"]) if e.get("size") is None else [e])
    )
    while entries := list(islice(expanded_entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_pylist(entries, _ENTRY_ARROW_SCHEMA)


def _fetch_files(
    location: str, prefix: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    filesystem, root = resolve_arrow_path(location)

    def read_bytes(path: str) -> bytes:
        with filesystem.open_input_stream(
            f"{root}/{path.removeprefix(prefix)}", None
        ) as stream:
            return stream.readall()

    with ThreadPoolExecutor(_MAX_CONCURRENT_FETCHES) as pool:
        for batch in batches:
            chunk_ids = np.cumsum(batch["size"].to_numpy()) // _BYTES_PER_BATCH
            for chunk_id in np.unique(chunk_ids):
                chunk = batch.filter(chunk_ids == chunk_id)
                bodies = list(pool.map(read_bytes, chunk["path"].to_pylist()))
                yield chunk.append_column("body", pa.array(bodies, pa.binary()))
