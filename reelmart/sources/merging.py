"""Row-level upserts and appends that read and rewrite only the affected partitions.

In every table used here the key determines the partition, so incoming rows can only conflict with
existing rows in the same partition.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager, nullcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.keyed import anti_join
from reelmart.sources.store import NULL_PARTITION, Load, Partition, Table


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` within the context. Lost cache blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def distinct_partitions(
    rows: DataFrame, partition_col: Column | str
) -> list[Partition]:
    """Collect the distinct partition values (dates or buckets) in ``rows`` as strings.

    Their cardinality is low regardless of the row count.
    """
    partitions_df = rows.select(partition_col).toDF("partition").distinct()
    return [
        row[0]
        for row in partitions_df.select(F.col("partition").cast("string")).collect()
    ]


def in_partitions(partition_col: Column, partition_names: Collection[str]) -> Column:
    """Return a predicate matching the given partitions, named as in their directory paths."""
    return F.coalesce(partition_col.cast("string"), F.lit(NULL_PARTITION)).isin(
        list(partition_names)
    )


def latest_load_wins(rows: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the highest ``load_number``. Used as a fold."""
    agg_exprs = (
        F.max_by(name, "load_number").alias(name)
        for name in rows.columns
        if name != key
    )
    return rows.groupBy(key).agg(*agg_exprs)


def upsert(load: Load, table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Insert ``rows``, replacing any existing rows with the same keys."""
    if load.is_empty(table):
        load.replace(table, rows)
        return
    with cached(rows):
        if affected_partitions := distinct_partitions(rows, table.partition_by[-1]):
            unmatched_df = anti_join(load.read(table, affected_partitions), rows, keys)
            load.replace(
                table,
                unmatched_df.union(rows.select(*table.columns)),
                affected_partitions,
            )


def filter_new_rows(
    load: Load, table: Table, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the ``rows`` whose keys are not yet in the table."""
    if load.is_empty(table):
        return rows
    existing_df = load.read(table, distinct_partitions(rows, table.partition_by[-1]))
    return anti_join(rows, existing_df, keys)


def append_missing(
    load: Load, table: Table, rows: DataFrame, keys: Sequence[str]
) -> None:
    """Append only the ``rows`` whose keys are not yet in the table, so reruns are idempotent."""
    with nullcontext() if load.is_empty(table) else cached(rows):
        load.append(table, filter_new_rows(load, table, rows, keys))
