"""Writers for output tables that are fully overwritten on each run."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def overwrite_parquet(
    df: DataFrame,
    path: str,
    *,
    single_file: bool = False,
    partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and return the written table.

    Use ``single_file`` to export a small table to a tool that expects one file. It adds a shuffle,
    so only the write runs as a single task and upstream stages stay parallel.
    """
    writer = (df.repartition(1) if single_file else df).write.partitionBy(*partition_by)
    writer.mode("overwrite").option("partitionOverwriteMode", "static").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def overwrite_json_lines(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the JSON Lines table at ``path`` with ``df`` and return the written table."""
    df.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return df.sparkSession.read.schema(df.schema).option("mode", "FAILFAST").json(path)
