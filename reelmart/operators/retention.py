"""Retention policy: identify the snapshots that the star schema still depends on."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.file_names import file_stamp
from reelmart.functions.times import utc_date
from reelmart.operators.dimensions import preferred_assets
from reelmart.operators.frames import union_all
from reelmart.operators.snapshots import get_latest_metadata, get_latest_snapshots

SUPERSEDED = "superseded"


def assign_retention_reasons(
    snapshots: DataFrame, feed: str, cutoff: date
) -> DataFrame:
    """Label each ``source_file`` of a feed with its retention ``reason``, or ``superseded``.

    In priority order, a file is retained if it is its video's ``latest`` snapshot, contains its
    ``best_asset``, has no timestamp (``no_stamp``), or is ``recent`` (on or after ``cutoff``).
    """
    if feed == feeds.METADATA:
        retained_by_reason = {
            "latest": get_latest_metadata(snapshots, source_file=F.col("source_file")),
            "best_asset": preferred_assets(snapshots),
        }
    else:
        retained_by_reason = {"latest": get_latest_snapshots(snapshots)}
    ranked_reasons = [
        df.select(
            "source_file", F.struct(F.lit(priority), F.lit(reason)).alias("claim")
        )
        for priority, (reason, df) in enumerate(retained_by_reason.items())
    ]
    file_date = utc_date(file_stamp(F.col("source_file")))
    age_reason = (
        F.when(file_date.isNull(), "no_stamp")
        .when(file_date >= cutoff, "recent")
        .otherwise(SUPERSEDED)
    )
    return (
        union_all([snapshots.select("source_file"), *ranked_reasons])
        .groupBy("source_file")
        .agg(F.min("claim")["col2"].alias("need"))
        .select("source_file", F.coalesce("need", age_reason).alias("reason"))
    )
