"""Scratch storage in the shared directory configured by ``spark.checkpoint.dir``."""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.sources.folders import Folder


def get_shared_dir(spark: SparkSession) -> str:
    """Return the shared directory accessible to all executors.

    If none is configured, create one under the SQL warehouse that is deleted on application exit.
    """
    sc = spark.sparkContext
    if (
        configured_dir := spark.conf.get("spark.checkpoint.dir", None)
        or sc.getCheckpointDir()
    ):
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured_dir)
        return configured_dir
    fallback_dir = Folder(
        spark, f"{spark.conf.get('spark.sql.warehouse.dir')}/scratch-{uuid.uuid4().hex}"
    )
    sc.setCheckpointDir(fallback_dir.path)
    fallback_dir.remove_on_exit()
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/reelmart/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir``, defaulting to a new scratch directory."""
    return output_dir or new_scratch_dir(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing it as Parquet in the shared directory and reading it back.

    The result survives executor loss, supports column pruning, and has size statistics that Spark
    checks before broadcasting it. It is written to a new directory that is deleted on application
    exit.
    """
    materialized_df, folder = _write_scratch(rows)
    folder.remove_on_exit()
    return materialized_df


def materialize_partitions(
    rows: DataFrame, column: str, values: Sequence[str]
) -> dict[str, DataFrame]:
    """Materialize one table per ``column`` value in a single pass. Values must be path-safe."""
    spark = rows.sparkSession
    folder = Folder(spark, new_scratch_dir(spark, "step"))
    rows.write.mode("errorifexists").partitionBy(column).parquet(folder.path)
    folder.remove_on_exit()

    def read_partition(value: str) -> DataFrame:
        paths = (folder / name for name in folder.glob(f"{column}={value}"))
        partition_df = spark.read.schema(rows.drop(column).schema).parquet(*paths)
        return partition_df.withColumn(column, F.lit(value))

    return {value: read_partition(value) for value in values}


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` only for a ``with`` block, so long jobs do not fill the disk."""
    materialized_df, folder = _write_scratch(rows)
    try:
        yield materialized_df
    finally:
        folder.remove()


def _write_scratch(rows: DataFrame) -> tuple[DataFrame, Folder]:
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "step")
    rows.write.mode("errorifexists").parquet(path)
    return spark.read.schema(rows.schema).parquet(path), Folder(spark, path)
