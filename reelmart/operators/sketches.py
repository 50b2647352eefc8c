"""Approximate aggregations using sketches: bounded-size summaries built per task, then merged."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.times import week_start
from reelmart.operators.events import with_date
from reelmart.operators.frames import filter_not_null

# 2^13 HyperLogLog registers: 4 KiB at most, with a standard error of about 1.2%.
_HLL_PRECISION = 13

# The rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000
QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p90": 0.9}

_MERGE_GROUPS = 256


def viewer_sketch() -> Column:
    """Aggregate non-null ``visitor_key`` values into a HyperLogLog sketch."""
    # Hash the keys first because the sketch would otherwise skip empty strings.
    visitor_hash = F.when(F.col("visitor_key").isNotNull(), F.xxhash64("visitor_key"))
    return F.hll_sketch_agg(visitor_hash, _HLL_PRECISION)


def estimate_viewers(events: DataFrame) -> DataFrame:
    """Compute exact plays and approximate distinct viewers per video in a single shuffle."""
    return events.groupBy("media_id").agg(
        F.count("*").alias("plays"),
        F.hll_sketch_estimate(viewer_sketch()).alias("approx_viewers"),
    )


def build_daily_reach_sketches(events: DataFrame) -> DataFrame:
    """Build one HyperLogLog sketch of visitors per country and date."""
    return (
        with_date(events, "visitor_key", "date")
        .groupBy("country", "date")
        .agg(viewer_sketch().alias("sketch"))
    )


def roll_up_reach(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches to estimate visitors per country by day, week, month and overall."""
    day = F.col("date")
    period_starts = {
        "day": day,
        "week": week_start(day),
        "month": F.trunc(day, "month"),
        "all": F.lit(None).cast("date"),
    }
    periods = [
        F.struct(F.lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    ]
    return (
        sketches.select("country", "sketch", F.inline(F.array(*periods)))
        .groupBy("country", "grain", "period_start")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_viewers"))
    )


def estimate_share_quantiles(events: DataFrame) -> DataFrame:
    """Estimate per-video quartiles and the 90th percentile of ``percent_viewed`` values in 0..1."""
    estimates = F.percentile_approx(
        "percent_viewed", list(QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        events.filter(F.col("percent_viewed").between(0, 1))
        .groupBy("media_id")
        .agg(
            F.count("*").alias("views"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def find_heavy_hitters(events: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Find the visitors and IP addresses that account for at least ``min_share`` of all rows.

    The result is approximate, but never includes values below half of ``min_share``. A
    frequent-items sketch that tracks m values overestimates by less than 3.5 / m of the rows, and
    never underestimates. It is sized to keep that error under a quarter of ``min_share``.
    """
    max_items_tracked = F.lit(round(16 / min_share))
    renamed = events.withColumnRenamed("visitor_key", "visitor")
    unpivoted = renamed.unpivot([], ["visitor", "ip"], "kind", "value")
    # Merge in two stages so that no single task has to merge a sketch from every partition.
    partial_sketches = (
        filter_not_null(unpivoted, "value")
        .groupBy("kind", F.spark_partition_id() % _MERGE_GROUPS)
        .agg(
            F.count("*").alias("rows"),
            F.call_function(
                "approx_top_k_accumulate", F.col("value"), max_items_tracked
            ).alias("sketch"),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), max_items_tracked
    )
    frequent_items = partial_sketches.groupBy("kind").agg(
        F.sum("rows").alias("rows"),
        F.call_function(
            "approx_top_k_estimate", merged_sketch, max_items_tracked
        ).alias("items"),
    )
    return (
        frequent_items.select("kind", "rows", F.inline("items"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("rows"))
        .select(
            "kind", F.col("item").alias("value"), F.col("count").alias("approx_plays")
        )
    )
