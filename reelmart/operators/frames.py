"""DataFrame helpers shared by the other operators."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def count_rows_by_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the number of ``rows`` for each ``table_name``."""
    counts = [
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("rows"))
        for name, df in tables.items()
    ]
    return union_all(counts)


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with any null in ``columns``. Unlike ``dropna``, this allows predicate pushdown."""
    return reduce(lambda acc, name: acc.filter(F.col(name).isNotNull()), columns, df)


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as parsed text, and block pushdown of later filters on it.

    Predicate pushdown inlines the column's expression into the filter, re-evaluating it for every
    reference. Spark cannot inline the output of ``explode``, so it is computed only once.
    """
    return df.withColumn(name, F.explode(F.array(expr)))
