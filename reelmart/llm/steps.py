"""Shared utilities for multi-step corpus jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.keyed import with_running_totals
from reelmart.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup at the end of each query, instead of at garbage collection.

    A multi-step job then only needs disk space for its largest step, not for all steps combined.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def checkpoint_step(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage so that the result survives executor loss."""
    with shuffles_freed(rows.sparkSession):
        return materialize(rows)


def with_offsets(
    rows: DataFrame,
    name: str,
    amount: Column,
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add column ``name``: the exclusive prefix sum of ``amount`` per ``keys``, in ``order``.

    Rows are split into similarly sized range partitions and summed in parallel, so neither unkeyed
    input nor a skewed key ends up in a single task. ``order`` must have no ties.
    """
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        "_range", F.spark_partition_id()
    )
    totals = with_running_totals(
        checkpoint_step(partitioned), keys, order, F.col("_range"), **{name: amount}
    )
    return totals.withColumn(name, F.col(name) - amount).drop("_range")


def int_div(dividend: Column | str, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all long values."""
    return F.call_function("div", dividend, F.lit(divisor))


def ceil_div(dividend: Column, divisor: int) -> Column:
    """Divide ``dividend`` by ``divisor``, rounding up."""
    return int_div(dividend + (divisor - 1), divisor)
