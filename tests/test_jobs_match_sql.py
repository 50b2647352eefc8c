"""Compare every job that has an exact result against its reference SQL query."""

from functools import partial, update_wrapper
from pathlib import Path

import pytest

from reelmart.plans import (
    audience_reports,
    incremental,
    ingestion,
    media_reports,
    models,
    quality,
    raw_files,
    tables,
    warehouse,
)
from reelmart.specs import load_spec
from reelmart.streaming import activity, captures, star
from tests.support import assert_same_rows, query_duckdb, collect_rows, get_sample_dir


def with_fixed_thresholds(job):
    """Restrict bot detection to fixed thresholds, since SQL cannot express the learned model."""
    return update_wrapper(partial(job, limits_only=True), job)


JOBS = [
    (ingestion.land_media_snapshots, "landed_snapshots"),
    (ingestion.land_event_batches, "landed_events"),
    (ingestion.ingest_poll_runs, "run_log"),
    (ingestion.land_complete_captures, "complete_captures"),
    (ingestion.expand_requests, "requests"),
    (ingestion.decode_stats_responses, "stats_responses"),
    (ingestion.decode_metadata_responses, "metadata_responses"),
    (ingestion.decode_engagement_responses, "engagement_responses"),
    (ingestion.flatten_event_pages, "fetched_events"),
    (ingestion.ingest_outcomes, "request_outcomes"),
    (ingestion.event_run_counts, "run_event_counts"),
    (ingestion.api_error_rates, "error_rates"),
    (ingestion.accept_responses, "response_verdicts"),
    (ingestion.audit_event_pages, "page_ledger"),
    (raw_files.compact_raw_zone, "packed_files"),
    (raw_files.load_metadata_files, "metadata_file_assets"),
    (raw_files.load_stats_files, "stats_file_rows"),
    (raw_files.load_engagement_files, "engagement_file_rows"),
    (raw_files.load_event_files, "event_file_rows"),
    (raw_files.parse_raw_files, "parsed_row_counts"),
    (raw_files.quarantine_raw_files, "quarantined_files"),
    (raw_files.schema_drift_report, "observed_fields"),
    (tables.build_dim_media, "dim_media"),
    (tables.build_dim_visitor, "dim_visitor"),
    (tables.build_fact_media_engagement, "fact_media_engagement"),
    (tables.build_dim_media_current, "dim_media_current"),
    (tables.dedupe_polled_events, "deduplicated_events"),
    (tables.build_fact_as_of, "fact_as_of"),
    (tables.build_media_history, "media_history"),
    (tables.build_daily_plays, "daily_plays"),
    (tables.build_fact_deduplicated, "fact_deduplicated"),
    (warehouse.media_viewer_report, "viewer_report"),
    (warehouse.refresh_warehouse, "labelled_raw_fact"),
    (warehouse.captures_to_report, "captured_media_summary"),
    (warehouse.refresh_star, "star_row_counts"),
    (warehouse.validate_star, "star_checks"),
    (warehouse.adhoc_star_sql, "channel_by_country"),
    (warehouse.load_coverage_report, "load_coverage"),
    (warehouse.archive_superseded_snapshots, "snapshot_retention"),
    (with_fixed_thresholds(warehouse.human_viewer_report), "human_viewer_report"),
    (warehouse.anonymise_inactive_visitors, "anonymised_fact"),
    (incremental.sync_raw_zone, "raw_star_rows"),
    (incremental.upsert_dim_media, "upserted_dim_media"),
    (quality.orphan_media_report, "orphan_media"),
    (quality.snapshot_freshness, "snapshot_freshness"),
    (quality.event_field_profile, "event_field_profile"),
    (quality.poll_overlap_report, "poll_overlap"),
    (quality.reconcile_play_counts, "play_count_coverage"),
    (quality.poll_gap_report, "poll_gaps"),
    (media_reports.asset_inventory, "asset_inventory"),
    (media_reports.channel_scorecard, "channel_scorecard"),
    (media_reports.engagement_cube, "engagement_cube"),
    (media_reports.top_media_per_channel, "weekly_top_media"),
    (media_reports.corrected_viewer_report, "corrected_viewing"),
    (media_reports.daily_watch_time, "watch_time"),
    (media_reports.media_stats_growth, "stats_growth"),
    (media_reports.watch_depth_funnel, "depth_funnel"),
    (media_reports.embed_site_report, "embed_sites"),
    (media_reports.media_dropoff_points, "dropoff_points"),
    (media_reports.media_launch_curve, "launch_curves"),
    (media_reports.play_spikes, "play_spikes"),
    (media_reports.preferred_media_assets, "preferred_assets"),
    (media_reports.latest_media_stats, "latest_stats"),
    (media_reports.channel_retention_curve, "retention_curves"),
    (media_reports.relabel_impact, "relabel_impact"),
    (audience_reports.rolling_unique_viewers, "rolling_reach"),
    (audience_reports.new_vs_returning_viewers, "new_and_returning"),
    (audience_reports.visitor_cohort_retention, "cohort_retention"),
    (audience_reports.visitor_sessions, "sessions"),
    (audience_reports.visitor_profiles, "visitor_profiles"),
    (audience_reports.audience_overlap, "shared_audiences"),
    (audience_reports.next_media_transitions, "transitions"),
    (audience_reports.visitor_households, "households"),
    (audience_reports.household_reach, "household_reach"),
    (audience_reports.first_touch_attribution, "first_touch"),
    (audience_reports.media_pagerank, "media_pagerank"),
    (with_fixed_thresholds(models.flag_automated_viewers), "automation_scores"),
    (star.stream_raw_to_catalog, "raw_star_rows"),
    (star.stream_daily_fact, "fact_media_engagement"),
    (star.stream_dim_visitor, "dim_visitor"),
    (star.stream_latest_stats, "latest_stats"),
    (captures.stream_route_responses, "routed_responses"),
    (captures.stream_pair_snapshots, "snapshot_pairs"),
    (activity.stream_unique_events, "unique_events"),
    (activity.stream_channel_activity, "channel_activity"),
    (activity.stream_visitor_sessions, "session_spans"),
]

STORING_JOBS = [
    (job, statement)
    for job, statement in JOBS
    if job.__module__ in (tables.__name__, warehouse.__name__, incremental.__name__)
    or job in (ingestion.ingest_poll_runs, ingestion.land_complete_captures)
]

parametrize_jobs = pytest.mark.parametrize(
    ("job", "statement"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)


@parametrize_jobs
def test_job_matches_reference_sql(spark, data_dir, job, statement):
    expected = query_duckdb(load_spec(statement), data_dir)
    assert expected, "these tables do not exercise the job"
    assert_same_rows(collect_rows(job(spark, data_dir)), expected)


@pytest.mark.parametrize(
    ("job", "statement"), STORING_JOBS, ids=[job.__name__ for job, _ in STORING_JOBS]
)
def test_job_handles_nulls_and_duplicate_keys(spark, job, statement):
    sample_dir = get_sample_dir("odd")
    if not Path(sample_dir).exists():
        pytest.skip("the sample tables have no odd copy")
    assert_same_rows(
        collect_rows(job(spark, sample_dir)),
        query_duckdb(load_spec(statement), sample_dir),
    )


@parametrize_jobs
def test_job_handles_empty_tables(spark, empty_dir, job, statement):
    if job in (
        warehouse.refresh_warehouse,
        raw_files.parse_raw_files,
        incremental.sync_raw_zone,
    ):
        with pytest.raises(FileNotFoundError):
            job(spark, empty_dir)
    else:
        assert_same_rows(
            collect_rows(job(spark, empty_dir)),
            query_duckdb(load_spec(statement), empty_dir),
        )
