"""Feed definitions and poller conventions for the video-hosting API."""

from typing import NamedTuple

from pyspark.sql import DataFrame

STATS = "media_stats"
METADATA = "media_metadata"
ENGAGEMENT = "media_engagement"
EVENTS = "events"

MEDIA_FEEDS = (STATS, METADATA, ENGAGEMENT)
ALL_FEEDS = (*MEDIA_FEEDS, EVENTS)

# API path of each per-video feed; %s is the video id placeholder.
ENDPOINTS = {
    STATS: "/stats/medias/%s.json",
    METADATA: "/medias/%s.json",
    ENGAGEMENT: "/stats/medias/%s/engagement.json",
}

# File name prefix for event batches, and the maximum number of events saved per poll.
EVENT_BATCH_LABEL = "all_events"
EVENT_LIMIT = 100

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429


def parse_folders(settings: str = "") -> dict[str, str]:
    """Parse comma-separated ``feed=folder`` overrides; other feeds default to ``raw/{feed}/``."""
    overrides = dict(
        setting.split("=", 1) for setting in settings.split(",") if setting
    )
    if unknown_feeds := overrides.keys() - set(ALL_FEEDS):
        raise ValueError(f"There is no feed called {', '.join(sorted(unknown_feeds))}")
    return {
        feed: overrides.get(feed, f"raw/{feed}").strip("/") + "/" for feed in ALL_FEEDS
    }


class FeedReader(NamedTuple):
    """Typed DataFrames for the four feeds."""

    events: DataFrame
    metadata: DataFrame
    stats: DataFrame
    engagement: DataFrame
