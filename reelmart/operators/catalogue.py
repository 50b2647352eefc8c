"""Video-level reports from the snapshot feeds: metadata history, assets and statistics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.assets import asset_rank, best_asset
from reelmart.functions.file_names import file_stamp
from reelmart.functions.times import SECONDS_PER_WEEK, time_bucket, utc_date
from reelmart.operators.frames import filter_not_null
from reelmart.operators.keyed import (
    greatest_per_key,
    join_lookup,
    with_lag,
    with_running_totals,
)
from reelmart.operators.snapshots import (
    get_latest_metadata,
    get_latest_snapshots,
    parse_snapshot_names,
)


def media_history(metadata: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each video's title and channel."""
    labels = F.struct(
        F.col("name").alias("title"), F.col("project.name").alias("channel")
    )
    snapshots = metadata.select(
        F.col("hashed_id").alias("media_id"),
        file_stamp(F.col("source_file")).alias("stamp"),
        "source_file",
        labels.alias("labels"),
    )
    deduplicated = greatest_per_key(
        filter_not_null(snapshots, "media_id", "stamp"),
        ["media_id", "stamp"],
        "source_file",
    )

    window_args = {
        "keys": ["media_id"],
        "order": ["stamp"],
        "block": time_bucket(F.col("stamp"), SECONDS_PER_WEEK),
    }
    lagged = with_lag(deduplicated, **window_args, before=F.col("labels"))
    changes = lagged.filter(~F.col("before").eqNullSafe(F.col("labels")))
    numbered = with_running_totals(changes, **window_args, version=F.lit(1))

    # Each change sets valid_from for its own version and valid_to for the previous one.
    is_version_start = F.col("version") == F.col("affected")
    versions = (
        numbered.withColumn(
            "affected", F.explode(F.array(F.col("version") - 1, "version"))
        )
        .filter(F.col("affected") >= 1)
        .groupBy("media_id", "affected")
        .agg(
            F.max(F.when(is_version_start, F.col("labels"))).alias("labels"),
            F.min("stamp").alias("valid_from"),
            F.max(F.when(~is_version_start, F.col("stamp"))).alias("valid_to"),
        )
    )
    return versions.select(
        "media_id",
        F.col("affected").cast("int").alias("version"),
        "labels.*",
        "valid_from",
        "valid_to",
        F.isnull("valid_to").alias("is_current"),
    )


def asset_inventory(metadata: DataFrame) -> DataFrame:
    """Count current assets, videos and preferred assets per channel and asset type."""
    current = get_latest_metadata(
        metadata, channel=F.col("project.name"), assets=F.col("assets")
    )
    exploded = current.withColumn(
        "best", best_asset(F.col("assets"))["position"]
    ).select(
        "media_id",
        "channel",
        "best",
        F.posexplode("assets.type").alias("position", "asset_type"),
    )
    return exploded.groupBy("channel", "asset_type").agg(
        asset_rank(F.col("asset_type")).alias("asset_rank"),
        F.count("*").alias("assets"),
        F.count_distinct("media_id").alias("videos"),
        F.count_if(F.col("position") == F.col("best")).alias("preferred"),
    )


def stats_growth(stats: DataFrame) -> DataFrame:
    """Compute deltas of cumulative plays and hours between polling days, handling resets."""
    snapshots = filter_not_null(parse_snapshot_names(stats), "play_count").select(
        "media_id",
        utc_date(F.col("stamp")).alias("date"),
        "stamp",
        "source_file",
        "play_count",
        "hours_watched",
    )
    daily = greatest_per_key(snapshots, ["media_id", "date"], "stamp", "source_file")

    def lag(name: str) -> Column:
        return F.lag(name).over(Window.partitionBy("media_id").orderBy("date"))

    is_reset = F.coalesce(F.col("play_count") < lag("play_count"), F.lit(False))

    def compute_delta(name: str) -> Column:
        return F.when(is_reset, F.col(name)).otherwise(F.try_subtract(name, lag(name)))

    return daily.select(
        "media_id",
        "date",
        "play_count",
        F.datediff("date", lag("date")).alias("days_since"),
        is_reset.alias("is_reset"),
        compute_delta("play_count").alias("plays_gained"),
        compute_delta("hours_watched").alias("hours_gained"),
    )


def dropoff_points(engagement: DataFrame) -> DataFrame:
    """Find the steepest drop in each video's latest curve and where views first fall to half."""
    curve = F.col("engagement_data")
    initial_views = F.get(curve, 0)
    losses = F.transform(
        curve, lambda views, position: F.try_subtract(F.get(curve, position - 1), views)
    )
    is_halved = F.transform(
        curve, lambda views: views <= F.shiftright(initial_views, 1)
    )

    def find_first_index(values: Column, target: Column) -> Column:
        return (F.nullif(F.array_position(values, target), F.lit(0)) - 1).cast("int")

    max_loss = F.array_max("losses")
    return (
        _get_latest_curves(engagement)
        .withColumn("losses", losses)
        .select(
            "media_id",
            F.size(curve).alias("slices"),
            find_first_index(F.col("losses"), max_loss).alias("worst_slice"),
            (max_loss / initial_views).alias("worst_loss_share"),
            find_first_index(is_halved, F.lit(True)).alias("half_slice"),
        )
    )


def retention_curves(
    engagement: DataFrame, metadata: DataFrame, steps: int = 10
) -> DataFrame:
    """Compute audience retention per channel over ``steps`` equal intervals of its videos.

    Curves of any length are sampled at the same relative positions and weighted by initial views.
    """
    curve = F.col("engagement_data")
    index = F.floor(F.col("step") * (F.size(curve) - 1) / steps).cast("int")
    points = (
        _get_latest_curves(engagement)
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.lit(steps))))
        .select(
            "media_id",
            (F.col("step") / steps).alias("position"),
            F.get(curve, 0).cast("double").alias("opening"),
            F.get(curve, index).cast("double").alias("views"),
        )
    )
    channels = get_latest_metadata(metadata, channel=F.col("project.name"))
    return (
        join_lookup(filter_not_null(points, "views"), channels, ["media_id"])
        .groupBy("channel", "position")
        .agg(
            F.count("*").alias("videos"),
            (F.sum("views") / F.sum("opening")).alias("retained"),
        )
    )


def _get_latest_curves(engagement: DataFrame) -> DataFrame:
    """Return each video's latest curve, if it has at least two points and initial views above 0."""
    curve = F.col("engagement_data")
    latest = get_latest_snapshots(engagement, "engagement_data")
    return latest.filter(
        (F.col("media_id") != "") & (F.size(curve) >= 2) & (F.get(curve, 0) > 0)
    )
