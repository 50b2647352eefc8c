"""Approximate reports that trade a little accuracy for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators import overlap, sketches
from reelmart.scratch import resolve_output_dir
from reelmart.sources.inputs import read_events
from reelmart.sources.outputs import overwrite_parquet


def approx_viewer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact play counts and approximate unique viewers per video."""
    return sketches.estimate_viewers(read_events(spark, data_dir))


def approx_reach_rollup(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly, monthly and overall reach per country.

    Writes one compact sketch per country and day to ``daily_reach``, then rolls up every period
    from those sketches alone.
    """
    daily_sketches = sketches.build_daily_reach_sketches(read_events(spark, data_dir))
    return sketches.roll_up_reach(
        overwrite_parquet(
            daily_sketches, f"{resolve_output_dir(spark, output_dir)}/daily_reach"
        )
    )


def approx_watch_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quartiles and 90th percentile of percent viewed per video."""
    return sketches.estimate_share_quantiles(read_events(spark, data_dir))


def approx_heavy_sources(
    spark: SparkSession, data_dir: str, *, share: float = 0.002
) -> DataFrame:
    """Find heavy hitters: visitors and IP addresses with at least ``share`` of all events each."""
    return sketches.find_heavy_hitters(read_events(spark, data_dir), share)


def approx_similar_audiences(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = 0.3,
    sample_size: int | None = None,
) -> DataFrame:
    """Find videos with similar audiences without an all-pairs comparison.

    Similarities are exact by default, or estimated from ``sample_size`` viewers if it is set.
    """
    events = read_events(spark, data_dir)
    return overlap.find_similar_audiences(events, threshold, sample_size=sample_size)
