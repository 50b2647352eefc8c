"""Batch and streaming readers for the input tables in a data directory.

Each table is at ``{data_dir}/{name}.parquet``, either a single Parquet file or a directory. If that
path is missing, batch reads fall back to a table store in the directory: a warehouse for events,
or an archive for live snapshots. This lets reports run directly on sync or archive output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from reelmart.feeds import FeedReader
from reelmart.schemas import INPUT_TABLES
from reelmart.sources.folders import Folder
from reelmart.sources.store import TableStore

# Parsed feed tables, in the order ``FeedReader`` expects.
FEED_TABLES = ("view_events", "media_metadata", "media_stats", "media_engagement")

# By default, Spark's file source ignores files over a week older than the newest it has seen.
# Backlogs can be older than that.
_MAX_FILE_AGE = "36500d"

# Limit the micro-batch size so that a large backlog is processed in restartable steps.
_BYTES_PER_BATCH = 256 * 1024**3


def table_path(data_dir: str, name: str) -> str:
    """Return the Parquet path of an input table in ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def table_paths(spark: SparkSession, data_dir: str, name: str) -> list[str]:
    """Return the ``table_path``, falling back to the store's directories for that table."""
    if not has_tables(spark, data_dir, name):
        store = TableStore(spark, data_dir)
        if (folders := store.release().folders.get(name)) is not None:
            return [store.root / f"{name}/{folder}" for folder in folders]
    return [table_path(data_dir, name)]


def has_tables(spark: SparkSession, data_dir: str, *names: str) -> bool:
    """Return whether all the named input tables exist as plain Parquet in ``data_dir``."""
    return all(Folder(spark, data_dir).exists(f"{name}.parquet") for name in names)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(
        *table_paths(spark, data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read the named input tables in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``view_events`` table, the primary input for most jobs."""
    return read_table(spark, data_dir, "view_events")


def read_feeds(spark: SparkSession, data_dir: str) -> FeedReader:
    """Read the four parsed feed tables used to build the star schema."""
    return FeedReader(*read_tables(spark, data_dir, *FEED_TABLES))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table, reading each Parquet file once as it arrives."""
    reader = file_stream_reader(spark, files_per_batch).schema(INPUT_TABLES[name])
    # A streaming path must be a directory or a glob; the braces make it work for a single file too.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")


def file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a reader that streams each file once, regardless of age, in bounded micro-batches."""
    reader = spark.readStream.option("maxFileAge", _MAX_FILE_AGE)
    if files_per_batch:
        return reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.option("maxBytesPerTrigger", _BYTES_PER_BATCH)
