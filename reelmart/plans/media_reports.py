"""Reports on videos, channels and the sites that embed them."""

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators import catalogue, facts, star_reports, viewing
from reelmart.operators.dimensions import dim_media, dim_visitor, preferred_assets
from reelmart.operators.snapshots import latest_stats
from reelmart.sources.inputs import read_events, read_feeds, read_table, read_tables


def channel_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare channels by reach, plays and watch time, counting lifetime hours once per video."""
    events, metadata, stats, engagement = read_feeds(spark, data_dir)
    return star_reports.channel_scorecard(
        facts.build_event_fact(events),
        dim_media(metadata, stats),
        facts.get_latest_measures(stats, engagement),
    )


def engagement_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays and exact reach by channel, visitor country and month, with all subtotals."""
    events, metadata, stats, _ = read_feeds(spark, data_dir)
    return star_reports.engagement_cube(
        facts.build_event_fact(events), dim_media(metadata, stats), dim_visitor(events)
    )


def top_media_per_channel(
    spark: SparkSession, data_dir: str, *, places: int = 3
) -> DataFrame:
    """Return the top videos by unique viewers for each channel and week."""
    return viewing.weekly_top_media(
        *read_tables(spark, data_dir, "view_events", "media_metadata"), places
    )


def corrected_viewer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report deduplicated plays and percent viewed per video, weighting views equally."""
    return viewing.corrected_viewing(read_events(spark, data_dir))


def daily_watch_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hours watched per video and day from events and durations, as an additive measure."""
    return viewing.watch_time(
        *read_tables(spark, data_dir, "view_events", "media_metadata")
    )


def watch_depth_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the viewers who reached 25%, 50%, 75% and 100% of each video."""
    return viewing.depth_funnel(read_events(spark, data_dir))


def embed_site_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report engagement by embed site and campaign."""
    return viewing.embed_sites(read_events(spark, data_dir))


def media_launch_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each video's growth in plays and viewers by week since creation."""
    return viewing.launch_curves(
        *read_tables(spark, data_dir, "view_events", "media_metadata")
    )


def play_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect spikes in each video's daily plays against a trailing two-week baseline."""
    return viewing.play_spikes(read_events(spark, data_dir))


def asset_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the current video renditions per channel and how often each is the preferred asset."""
    return catalogue.asset_inventory(read_table(spark, data_dir, "media_metadata"))


def media_stats_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play and watch hour deltas between polling days from the API's lifetime counters."""
    return catalogue.stats_growth(read_table(spark, data_dir, "media_stats"))


def media_dropoff_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find where viewer drop-off is largest in each video's latest engagement curve."""
    return catalogue.dropoff_points(read_table(spark, data_dir, "media_engagement"))


def channel_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience retention per channel at every 10% of video duration."""
    return catalogue.retention_curves(
        *read_tables(spark, data_dir, "media_engagement", "media_metadata")
    )


def relabel_impact(spark: SparkSession, data_dir: str, *, days: int = 7) -> DataFrame:
    """Compare a video's plays in the days before and after each title or channel change."""
    history = catalogue.media_history(read_table(spark, data_dir, "media_metadata"))
    return viewing.relabel_impact(read_events(spark, data_dir), history, days)


def preferred_media_assets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's playback URL with its asset type rank and source snapshot."""
    return preferred_assets(read_table(spark, data_dir, "media_metadata"))


def latest_media_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each video's latest statistics with full 64-bit counters, even if it has no assets."""
    return latest_stats(read_table(spark, data_dir, "media_stats"))
