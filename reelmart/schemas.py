"""Explicit schemas for the API payloads and input tables. Schema inference is never used."""

from reelmart import feeds

# The fields read from each payload. Unknown fields stay in the raw zone and are ignored on read.
STATS_FIELDS = """
    load_count bigint, play_count bigint, play_rate double, hours_watched double,
    engagement double, visitors bigint"""
METADATA_FIELDS = """
    hashed_id string, id bigint, name string, created string, duration double, description string,
    project struct<name: string>, assets array<struct<type: string, url: string>>"""
ENGAGEMENT_FIELDS = "engagement double, engagement_data array<bigint>"
EVENT_FIELDS = """
    event_key string, media_id string, visitor_key string, received_at string,
    percent_viewed double, ip string, country string, embed_url string"""

STATS_MEASURES = (
    "load_count",
    "play_count",
    "play_rate",
    "hours_watched",
    "engagement",
    "visitors",
)

# Record schema per feed. A record is a full snapshot or one element of an event batch.
RECORD_FIELDS = {
    feeds.STATS: STATS_FIELDS,
    feeds.METADATA: METADATA_FIELDS,
    feeds.ENGAGEMENT: ENGAGEMENT_FIELDS,
    feeds.EVENTS: EVENT_FIELDS,
}

# Input table schemas: API captures not yet landed, landed files as text, and parsed records.
INPUT_TABLES = {
    "poll_runs": "run_id bigint, started_at timestamp, media_ids string",
    "api_responses": """
        run_id bigint, feed string, media_id string, fetched_at timestamp,
        status int, body string""",
    "event_pages": "run_id bigint, page int, fetched_at timestamp, status int, body string",
    "raw_files": "path string, body string",
    "view_events": f"source_file string, {EVENT_FIELDS}",
    "media_metadata": f"source_file string, {METADATA_FIELDS}",
    "media_stats": f"source_file string, {STATS_FIELDS}",
    "media_engagement": f"source_file string, {ENGAGEMENT_FIELDS}",
    # Traffic audit: unfiltered events for a subset of visitors, and the reviewers' verdicts.
    "audit_events": f"source_file string, {EVENT_FIELDS}",
    "visitor_reviews": """
        review_id bigint, visitor_key string, reviewed_at timestamp, verdict string""",
}
