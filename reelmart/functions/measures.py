"""Numeric and aggregate expressions shared by the reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def clip_share(share: Column) -> Column:
    """Clamp ``share`` to [0, 1], preserving nulls."""
    return F.when(share < 0, 0.0).when(share > 1, 1.0).otherwise(share)


def total(amount: Column | str) -> Column:
    """Sum ``amount``, returning 0 when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def sum_columns(*names: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the original column name."""
    return [F.sum(name).alias(name) for name in names]


def partial_share_aggs(share: Column | str) -> list[Column]:
    """Return ``share_sum`` and ``share_count``, the additive partial aggregates of a mean."""
    return [F.sum(share).alias("share_sum"), F.count(share).alias("share_count")]


def mean_share() -> Column:
    """Compute the mean from one row's ``partial_share_aggs``, or null if the count is zero."""
    return F.try_divide("share_sum", "share_count")


def pooled_mean_share() -> Column:
    """Aggregate ``partial_share_aggs`` across rows into a mean, or null if the count is zero."""
    return F.try_divide(F.sum("share_sum"), F.sum("share_count"))


def hash_bucket(key: Column | str, num_buckets: int) -> Column:
    """Hash ``key``, even if null, to a stable bucket from 0 to ``num_buckets - 1``."""
    return F.pmod(F.xxhash64(key), F.lit(num_buckets)).cast("int")


def deterministic_uniform(key: Column | str, seed: int) -> Column:
    """Return a pseudorandom value in [0, 1) that is stable across task retries."""
    return F.pmod(F.xxhash64(F.lit(seed), key), F.lit(2**32)) / 2**32
