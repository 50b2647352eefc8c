"""Per-key operations that stay parallel under heavy data skew.

One viral video, one kiosk or the null visitor key can account for a third of a table. A plain
window or shuffle join would send all of those rows to one task; these functions avoid that.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from reelmart.functions.measures import sum_columns
from reelmart.operators.frames import union_all, filter_not_null
from reelmart.scratch import materialize

# Maximum number of slots in a Bloom filter of keys. Each slot is one 64-bit word.
KEY_SLOTS = 1 << 21

# A key with more rows than this is considered skewed and is not processed in a single task.
CROWDED_ROWS = 10_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    match_nulls: bool = False,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a ``lookup`` with one row per key.

    No broadcast is forced: Spark broadcasts the lookup if it is under the session's threshold,
    and otherwise adaptive execution splits the skewed partitions of ``rows`` across tasks. Spark
    only splits a join that has its own shuffles on both sides and whose partitioning nothing
    downstream relies on. Comparing with ``<=>`` ensures both, since it shuffles on derived keys.
    For the same reason, combine two lookups on the same keys before joining them to ``rows``.
    """
    if not match_nulls:
        lookup = filter_not_null(lookup, *keys)
    aliases = {key: f"_lookup_{key}" for key in keys}
    conditions = [F.col(key).eqNullSafe(F.col(alias)) for key, alias in aliases.items()]
    return rows.join(lookup.withColumnsRenamed(aliases), conditions, how).drop(
        *aliases.values()
    )


def anti_join(rows: DataFrame, excluded: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys do not occur in ``excluded``, using null-safe equality."""
    return join_lookup(
        rows, excluded.select(*keys), keys, "left_anti", match_nulls=True
    )


def bloom_slot_and_mask_sql(hash_sql: str) -> tuple[str, str]:
    """Build SQL for a key's Bloom filter slot and four-bit mask from its 64-bit hash."""
    bits = (
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in range(40, 64, 6)
    )
    return f"pmod({hash_sql}, {KEY_SLOTS})", f"({' | '.join(bits)})"


def split_by_bloom_filter(
    rows: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible key matches with ``changes`` and definite non-matches.

    Broadcasts a Bloom filter of the changed keys (at most ``KEY_SLOTS`` rows), so ``rows`` is not
    shuffled. With ten million keys, the false positive rate is under 1%.
    """
    key_hash = F.xxhash64(*keys).alias("_hash")
    slot, mask = map(F.expr, bloom_slot_and_mask_sql("_hash"))
    bloom_filter = (
        changes.select(key_hash)
        .groupBy(slot.alias("_slot"))
        .agg(F.bit_or(mask).alias("_bits"))
    )
    may_match = (slot == F.col("_slot")) & (mask.bitwiseAND(F.col("_bits")) == mask)
    hashed = rows.select("*", key_hash)
    return tuple(
        hashed.join(F.broadcast(bloom_filter), may_match, how).drop("_hash")
        for how in ("semi", "anti")
    )


def merge_changes(
    base: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    fold: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge ``changes`` into a pre-aggregated ``base``. Most unaffected rows bypass ``fold``."""
    candidates, unaffected = split_by_bloom_filter(base, changes, keys)
    return unaffected.unionByName(fold(candidates.unionByName(changes)))


def split_skewed_keys(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into keys with at most ``CROWDED_ROWS`` rows and skewed keys (or ``None``).

    The first can be shuffled by key once, for any number of groupings and windows within a key.
    """
    hashed = rows.withColumn("_hash", F.xxhash64(key))
    counts = hashed.groupBy("_hash").count()
    skewed = materialize(counts.filter(F.col("count") > CROWDED_ROWS).select("_hash"))
    if skewed.isEmpty():
        return rows, None
    return tuple(
        join_lookup(hashed, skewed, ["_hash"], how).drop("_hash")
        for how in ("anti", "semi")
    )


def greatest_per_key(
    rows: DataFrame, keys: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the row with the greatest ``order`` values for each key. Nulls sort lowest.

    Partial aggregation means each task shuffles at most one row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    max_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_winner")
    return rows.groupBy(*keys).agg(max_row).select(*keys, "_winner.*")


def top_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key by ``order``, with a 1-based ``rank``.

    For ``n`` up to 1,000, Spark limits each key to ``n`` rows per task before the shuffle.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("rank", rank).filter(F.col("rank") <= n)


def with_running_totals(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **amounts: Column,
) -> DataFrame:
    """Add a per-key running total, including the current row, for each entry in ``amounts``.

    ``block`` splits a key's rows into contiguous ranges, so it must be non-decreasing in ``order``.
    Blocks are summed in parallel, each offset by the total of the preceding blocks.
    """
    block_rows = rows.withColumns({"_block": block, **amounts})
    offset_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rows = (
        block_rows.groupBy(*keys, "_block")
        .agg(*sum_columns(*amounts))
        .withColumns({name: F.sum(name).over(offset_window) for name in amounts})
    )
    row_window = _block_window(keys, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return _apply_block_windows(
        block_rows, seed_rows, {name: F.sum(name).over(row_window) for name in amounts}
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    block: Column,
    **values: Column,
) -> DataFrame:
    """Add the previous row's value for each entry in ``values``, or null for a key's first row.

    See ``with_running_totals`` for ``block``. Each block is seeded with the last row of the
    preceding block.
    """
    block_rows = rows.withColumns({"_block": block, **values})
    seed_window = Window.partitionBy(*keys).orderBy("_block")
    seed_rows = (
        block_rows.groupBy(*keys, "_block")
        .agg(*(F.max_by(name, F.struct(*order)).alias(name) for name in values))
        .withColumns({name: F.lag(name).over(seed_window) for name in values})
    )
    row_window = _block_window(keys, order)
    return _apply_block_windows(
        block_rows, seed_rows, {name: F.lag(name).over(row_window) for name in values}
    )


def _block_window(keys: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(*keys, "_block").orderBy(F.desc("_carried"), *order)


def _apply_block_windows(
    block_rows: DataFrame, seed_rows: DataFrame, window_cols: dict[str, Column]
) -> DataFrame:
    """Prepend each block's seed row, evaluate the window columns, then drop the seed rows."""
    combined = union_all(
        [
            block_rows.withColumn("_carried", F.lit(False)),
            seed_rows.withColumn("_carried", F.lit(True)),
        ]
    )
    return (
        combined.withColumns(window_cols)
        .filter(~F.col("_carried"))
        .drop("_block", "_carried")
    )


def label_changes(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Label each row of ``after`` with its ``change``: ``inserted``, ``updated`` or ``kept``."""
    values = F.struct(*(name for name in after.columns if name not in keys))
    previous = before.select(*keys, values.alias("_before"))
    change_type = (
        F.when(F.col("_before").isNull(), "inserted")
        .when(F.col("_before") == values, "kept")
        .otherwise("updated")
    )
    joined = join_lookup(after, previous, keys, match_nulls=True)
    return joined.select(*after.columns, change_type.alias("change"))
