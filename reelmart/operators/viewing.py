"""Per-video viewing metrics computed from events.

Window functions in this module run over daily or weekly aggregates rather than raw events.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions import urls
from reelmart.functions.measures import clip_share, mean_share, total
from reelmart.functions.times import utc_date, week_start, written_date
from reelmart.operators.events import count_views, with_date
from reelmart.operators.frames import filter_not_null
from reelmart.operators.keyed import join_lookup, top_per_key, with_running_totals
from reelmart.operators.snapshots import get_latest_metadata

# Minimum fraction of a video that a viewer must watch to reach each funnel step.
FUNNEL_STEPS = {
    "reached_25": 0.25,
    "reached_50": 0.5,
    "reached_75": 0.75,
    "completed": 1.0,
}

_DEPTH_BLOCKS = 256


def count_daily_plays(events: DataFrame) -> DataFrame:
    """Count ``plays`` per video and date, excluding events that lack either."""
    return (
        with_date(events, "media_id", "date")
        .groupBy("media_id", "date")
        .agg(F.count("*").alias("plays"))
    )


def corrected_viewing(events: DataFrame) -> DataFrame:
    """Compute per-video metrics, deduplicating overlapping polls and weighting views equally."""
    views = count_views(events, ["media_id"], F.col("percent_viewed"))
    reach = events.groupBy("media_id").agg(
        F.count_distinct("visitor_key").alias("unique_viewers")
    )
    return join_lookup(views, reach, ["media_id"], match_nulls=True).select(
        "media_id",
        "raw_plays",
        "views",
        (F.col("raw_plays") / F.col("views")).alias("overcount"),
        "unique_viewers",
        mean_share().alias("avg_percent_viewed"),
    )


def watch_time(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Compute daily views and watch hours per video (additive, unlike the API's lifetime hours)."""
    durations = get_latest_metadata(
        metadata.filter(F.col("duration") > 0), duration=F.col("duration")
    )
    share = clip_share(F.col("percent_viewed"))
    views = count_views(with_date(events), ["media_id", "date"], share)
    hours = F.col("share_sum") * F.col("duration") / 3600
    return join_lookup(views, durations, ["media_id"]).select(
        "media_id", "date", "views", hours.alias("hours_watched")
    )


def weekly_top_media(
    events: DataFrame, metadata: DataFrame, top_n: int = 3
) -> DataFrame:
    """Return the ``top_n`` videos by unique viewers for each channel and week."""
    weekly = (
        with_date(events, "media_id", "date")
        .groupBy("media_id", week_start(F.col("date")).alias("week"))
        .agg(
            F.count_distinct("visitor_key").alias("unique_viewers"),
            F.count("*").alias("plays"),
        )
    )
    media_attributes = get_latest_metadata(
        metadata, channel=F.col("project.name"), title=F.col("name")
    )
    ranked = top_per_key(
        join_lookup(weekly, media_attributes, ["media_id"]),
        ["channel", "week"],
        [F.desc("unique_viewers"), F.desc("plays"), F.asc("media_id")],
        top_n,
    )
    return ranked.select(
        "channel", "week", "rank", "media_id", "title", "unique_viewers", "plays"
    )


def depth_funnel(events: DataFrame) -> DataFrame:
    """Count the viewers reaching each video quartile and compute the exact median watch depth."""
    depth, viewers = F.col("depth"), F.col("viewers")
    histogram = (
        filter_not_null(events, "media_id", "visitor_key")
        .groupBy("media_id", "visitor_key")
        .agg(F.max("percent_viewed").alias("depth"))
        .groupBy("media_id", "depth")
        .agg(F.count("*").alias("viewers"))
    )
    funnel = histogram.groupBy("media_id").agg(
        F.sum(viewers).alias("viewers"),
        *(
            total(F.when(depth >= step, viewers)).alias(name)
            for name, step in FUNNEL_STEPS.items()
        ),
    )
    funnel = funnel.withColumn("completion_rate", F.col("completed") / viewers)
    return funnel.join(
        _compute_median_depths(filter_not_null(histogram, "depth")), "media_id", "left"
    )


def _compute_median_depths(histogram: DataFrame) -> DataFrame:
    """Compute medians from cumulative counts; ``F.median`` buffers a video's values in one task."""
    depth, viewers = F.col("depth"), F.col("viewers")
    cumulative = with_running_totals(
        histogram,
        ["media_id"],
        order=["depth"],
        block=F.floor(clip_share(depth) * _DEPTH_BLOCKS),
        up_to=viewers,
    )
    viewer_counts = histogram.groupBy("media_id").agg(F.sum(viewers).alias("size"))
    # A depth is a median value if at most half of the viewers fall on each side of it.
    count_below = F.col("up_to") - viewers
    count_above = F.col("size") - F.col("up_to")
    is_median = 2 * F.greatest(count_below, count_above) <= F.col("size")
    median_rows = join_lookup(cumulative, viewer_counts, ["media_id"]).filter(is_median)
    return median_rows.groupBy("media_id").agg(F.avg(depth).alias("median_depth"))


def embed_sites(events: DataFrame) -> DataFrame:
    """Aggregate plays, reach, video count and percent viewed per embed site and campaign."""
    return events.groupBy(*urls.placement_columns(F.col("embed_url"))).agg(
        F.count("*").alias("plays"),
        F.count_distinct("visitor_key").alias("unique_viewers"),
        F.count_distinct("media_id").alias("videos"),
        F.avg("percent_viewed").alias("avg_percent_viewed"),
    )


def launch_curves(events: DataFrame, metadata: DataFrame) -> DataFrame:
    """Count plays and new viewers per video and week since creation, with running totals."""
    launch_dates = get_latest_metadata(metadata, launch=written_date(F.col("created")))
    daily = (
        with_date(events, "media_id", "date")
        .groupBy("media_id", "visitor_key", "date")
        .count()
    )
    daily_with_age = (
        join_lookup(daily, launch_dates, ["media_id"], "inner")
        .filter(F.col("date") >= F.col("launch"))
        .withColumn("age_week", F.floor(F.datediff("date", "launch") / 7).cast("int"))
    )
    visit_num = F.row_number().over(
        Window.partitionBy("media_id", "visitor_key").orderBy("date")
    )
    weekly = (
        daily_with_age.withColumn(
            "is_new", F.col("visitor_key").isNotNull() & (visit_num == 1)
        )
        .groupBy("media_id", "age_week")
        .agg(F.sum("count").alias("plays"), F.count_if("is_new").alias("new_viewers"))
    )
    cumulative_window = Window.partitionBy("media_id").orderBy("age_week")
    return weekly.withColumns(
        {
            "total_plays": F.sum("plays").over(cumulative_window),
            "total_viewers": F.sum("new_viewers").over(cumulative_window),
        }
    )


def play_spikes(
    events: DataFrame,
    baseline_days: int = 14,
    z_threshold: int = 3,
    min_plays: int = 10,
) -> DataFrame:
    """Find days when a video's plays are over ``z_threshold`` standard deviations above baseline.

    The comparison is rearranged to use integer arithmetic, so rounding cannot affect the result.
    """
    date_window = Window.partitionBy("media_id").orderBy(F.unix_date("date"))
    baseline_window = date_window.rangeBetween(-baseline_days, -1)
    plays = F.col("plays").cast("decimal(15, 0)")

    def sum_over_baseline(value: Column) -> Column:
        return F.coalesce(F.sum(value).over(baseline_window), F.lit(0))

    daily = count_daily_plays(events).withColumns(
        {
            "age": F.datediff("date", F.min("date").over(date_window)),
            "sum": sum_over_baseline(plays),
            "squares": sum_over_baseline(plays * plays),
        }
    )
    # With n baseline days, scaled_diff is n * (plays - mean) and scaled_variance is n^2 * variance.
    scaled_diff = baseline_days * plays - F.col("sum")
    scaled_variance = baseline_days * F.col("squares") - F.col("sum") * F.col("sum")
    is_spike = (scaled_diff > 0) & (
        scaled_diff * scaled_diff > z_threshold**2 * scaled_variance
    )
    is_eligible = (F.col("age") >= baseline_days) & (F.col("plays") >= min_plays)
    return daily.filter(is_eligible & is_spike).select(
        "media_id",
        "date",
        "plays",
        (F.col("sum").cast("double") / baseline_days).alias("baseline_mean"),
        (F.sqrt(scaled_variance) / baseline_days).alias("baseline_stddev"),
    )


def relabel_impact(events: DataFrame, history: DataFrame, days: int = 7) -> DataFrame:
    """Compare plays in the ``days`` before and after each change in ``media_history``.

    The day of the change is excluded. ``lift`` is the ratio of plays after to plays before; it does
    not imply that the new title or channel caused the difference.
    """
    offsets = F.lit([offset for offset in range(-days, days + 1) if offset])
    comparison_dates = (
        history.filter(F.col("version") > 1)
        .select(
            "media_id",
            "version",
            "title",
            "channel",
            utc_date(F.col("valid_from")).alias("changed_on"),
        )
        .withColumn("offset", F.explode(offsets))
        .withColumn("date", F.date_add("changed_on", F.col("offset")))
    )
    play_totals = (
        join_lookup(comparison_dates, count_daily_plays(events), ["media_id", "date"])
        .groupBy("media_id", "version", "title", "channel", "changed_on")
        .agg(
            total(F.when(F.col("offset") < 0, F.col("plays"))).alias("plays_before"),
            total(F.when(F.col("offset") > 0, F.col("plays"))).alias("plays_after"),
        )
    )
    return play_totals.withColumn("lift", F.try_divide("plays_after", "plays_before"))
