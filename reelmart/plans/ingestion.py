"""Jobs that land captured API responses in the raw zone and audit each poll.

Landing jobs take the raw zone as ``output_dir``. They are idempotent: rerunning them on the same
or overlapping input adds no duplicates. A run's event batch is replaced when more of its pages
arrive or the limit changes. Set ``event_limit`` to ``None`` to disable the limit.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.payloads import decode
from reelmart.operators import pages, polling, responses
from reelmart.operators.keyed import join_lookup
from reelmart.operators.raw_files import parse_event_records
from reelmart.schemas import STATS_MEASURES
from reelmart.scratch import resolve_output_dir
from reelmart.sources import raw_zone
from reelmart.sources.inputs import read_table, read_tables
from reelmart.sources.store import open_store

_RESPONSE_COLUMNS = ("run_id", "media_id", "fetched_at", "source_file")
_VIEWING_COLUMNS = (
    "event_key",
    "media_id",
    "visitor_key",
    "received_at",
    "percent_viewed",
)


def ingest_poll_runs(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    event_limit: int | None = feeds.EVENT_LIMIT,
) -> DataFrame:
    """Land all four feeds of every poll run, and return the log of what each run saved.

    Payloads, rejected responses and the log are published together. Responses from runs that are
    not in ``poll_runs`` are ignored.
    """
    runs, *capture_dfs = read_tables(
        spark, data_dir, "poll_runs", "api_responses", "event_pages"
    )
    api_responses, event_pages = (
        join_lookup(df, runs.select("run_id"), ["run_id"], "left_semi")
        for df in capture_dfs
    )
    store = open_store(spark, output_dir)
    with store.load("ingest") as load, raw_zone.judged(
        api_responses, event_pages
    ) as validated:
        load.together(
            lambda: raw_zone.land_validated(load, *validated, event_limit),
            lambda: raw_zone.log_runs(
                load, polling.run_log(runs, *validated, event_limit)
            ),
        )
    run_log = store.read(raw_zone.RUN_LOG).join(
        runs.select("run_id"), "run_id", "left_semi"
    )
    return run_log.drop("started_at", "start_date")


def land_complete_captures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    feed_folders: str = "",
) -> DataFrame:
    """Land all snapshots and fetched events, using one directory per feed.

    ``feed_folders`` maps feeds to directories, e.g. ``events=views/,media_stats=counters/``.
    Returns their full contents, with ``body`` for snapshots and ``event_keys`` for event batches.
    """
    root = resolve_output_dir(spark, output_dir)
    folders = feeds.parse_folders(feed_folders)
    api_responses, event_pages = read_tables(
        spark, data_dir, "api_responses", "event_pages"
    )
    raw_zone.land_by_feed(root, folders, api_responses, event_pages)
    is_batch = F.col("feed") == feeds.EVENTS
    events = decode(F.col("body"), "array<struct<event_key: string>>")
    return raw_zone.read_by_feed(spark, root, folders).select(
        "path",
        "feed",
        "run_id",
        F.when(~is_batch, F.col("body")).alias("body"),
        F.when(is_batch, events["event_key"]).alias("event_keys"),
    )


def land_media_snapshots(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Land valid per-video responses under timestamped file names and return the landed snapshots.

    Other responses are written to the raw zone's ``rejected_responses`` table with their status.
    """
    store = open_store(spark, output_dir)
    with store.load("ingest") as load:
        raw_zone.land(load, responses=read_table(spark, data_dir, "api_responses"))
    snapshots = raw_zone.read_landed_files(store).filter(F.col("media_id").isNotNull())
    return snapshots.select("feed", "source_file", "media_id", "fetched_at", "body")


def land_event_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    event_limit: int | None = feeds.EVENT_LIMIT,
) -> DataFrame:
    """Land each poll's first ``event_limit`` events as one JSON batch; return the landed events."""
    event_pages = read_table(spark, data_dir, "event_pages")
    store = open_store(spark, output_dir)
    with store.load("ingest") as load:
        raw_zone.land(load, pages=event_pages, event_limit=event_limit)
    events = parse_event_records(
        raw_zone.read_landed_files(store, feeds.EVENTS), "run_id"
    )
    return events.select("source_file", "pos", "run_id", *_VIEWING_COLUMNS)


def expand_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each run's list of videos into the required API requests."""
    return responses.expand_requests(read_table(spark, data_dir, "poll_runs"))


def accept_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status and validity of each distinct response, as a dry run of landing."""
    return responses.response_verdicts(read_table(spark, data_dir, "api_responses"))


def decode_stats_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid statistics responses into typed rows."""
    return _read_decoded_responses(spark, data_dir, feeds.STATS).select(
        *_RESPONSE_COLUMNS, *STATS_MEASURES
    )


def decode_metadata_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid metadata responses into typed rows, including nested asset arrays."""
    channel = F.col("project.name").alias("channel")
    decoded = _read_decoded_responses(spark, data_dir, feeds.METADATA)
    return decoded.select(
        *_RESPONSE_COLUMNS, "hashed_id", "id", "name", "created", channel, "assets"
    )


def decode_engagement_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode valid engagement responses into typed rows, including engagement curves."""
    return _read_decoded_responses(spark, data_dir, feeds.ENGAGEMENT)


def audit_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each event page is accepted for its run, or why pagination stopped at it."""
    return pages.page_ledger(read_table(spark, data_dir, "event_pages"))


def flatten_event_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each poll's pages into ordered events, including those beyond the batch limit."""
    events = pages.explode_page_events(read_table(spark, data_dir, "event_pages"))
    return events.select(
        "run_id", "page", "pos", "seq", *_VIEWING_COLUMNS, "ip", "country"
    )


def ingest_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the request outcome per run, video and feed: saved, failed or no response."""
    return polling.request_outcomes(
        *read_tables(spark, data_dir, "poll_runs", "api_responses")
    )


def event_run_counts(
    spark: SparkSession, data_dir: str, *, event_limit: int | None = feeds.EVENT_LIMIT
) -> DataFrame:
    """Count the events each poll saved or dropped at its limit, with its pagination stop reason."""
    runs, event_pages = read_tables(spark, data_dir, "poll_runs", "event_pages")
    return pages.run_event_counts(runs, event_pages, event_limit)


def api_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report API failures, timeouts and rate limiting per feed and hour."""
    return polling.error_rates(
        *read_tables(spark, data_dir, "api_responses", "event_pages")
    )


def _read_decoded_responses(spark: SparkSession, data_dir: str, feed: str) -> DataFrame:
    return responses.decode_responses(
        read_table(spark, data_dir, "api_responses"), feed
    )
