"""Raw zone storage: complete API payloads keyed by file name, with many per Parquet file.

One file per payload would create billions of small files, so the file name is stored as a column
and the zone is partitioned by feed and date. Payloads are append-only and deduplicated on read: a
payload is superseded by a later one with the same name, and an event batch by a newer batch of the
same run. Each load records the superseded payloads and each run's latest batch in two small index
tables. Loads therefore scan only the dates and runs in their input, and reads need no ranking.
"""

from collections.abc import Callable, Collection, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.functions.times import utc_date
from reelmart.operators.frames import union_all
from reelmart.operators.keyed import greatest_per_key, join_lookup, anti_join
from reelmart.operators.pages import build_event_batches, judge_pages
from reelmart.operators.responses import (
    RESPONSE_KEY,
    get_accepted_responses,
    judge_responses,
    rejected_responses,
)
from reelmart.sources.merging import (
    cached,
    distinct_partitions,
    filter_new_rows,
    upsert,
)
from reelmart.sources.store import Load, Partition, Table, TableStore

_EDITION_FIELD = (
    "edition struct<captured_pages: bigint, landing: bigint, checksum: bigint>"
)
# An index entry holds the columns needed to deduplicate payloads, without the body.
_INDEX_ENTRY_SCHEMA = f"""feed string, source_file string, run_id bigint, fetched_at timestamp, {_EDITION_FIELD},
    fetch_date date"""

PAYLOADS = Table(
    "payloads",
    f"""source_file string, run_id bigint, media_id string, fetched_at timestamp, body string,
    {_EDITION_FIELD}, feed string, fetch_date date""",
    partition_by=("feed", "fetch_date"),
)
LATEST_BATCHES = Table(
    "newest_batches",
    _INDEX_ENTRY_SCHEMA,
    fold=lambda entries: greatest_per_key(entries, ["run_id"], "edition", "fetched_at"),
    keys=("run_id",),
)
SUPERSEDED_PAYLOADS = Table(
    "superseded_payloads", _INDEX_ENTRY_SCHEMA, partition_by=("fetch_date",)
)
# Raw files packed from folders, including invalid ones, keyed by full path.
PACKED_FILES = Table(
    "packed_files",
    "path string, source_file string, body string, checksum bigint, feed string, file_date date",
    partition_by=("feed", "file_date"),
)
REJECTS = Table(
    "rejected_responses",
    """run_id bigint, feed string, media_id string, fetched_at timestamp, status int,
    outcome string, body string, fetch_date date""",
    partition_by=("fetch_date",),
)
RUN_LOG = Table(
    "run_log",
    """run_id bigint, started_at timestamp, requested bigint, saved bigint, rejected bigint,
    events_saved bigint, start_date date""",
    partition_by=("start_date",),
)

# Columns that uniquely identify a stored payload.
_PAYLOAD_KEYS = ["feed", "source_file", "run_id", "fetched_at", "edition"]


@contextmanager
def judged(
    responses: DataFrame | None, pages: DataFrame | None
) -> Iterator[tuple[DataFrame | None, DataFrame | None]]:
    """Yield responses and pages with validation results, cached so each body is validated once."""
    with ExitStack() as stack:
        yield tuple(
            None if df is None else stack.enter_context(cached(validate(df)))
            for df, validate in ((responses, judge_responses), (pages, judge_pages))
        )


def land(
    load: Load,
    responses: DataFrame | None = None,
    pages: DataFrame | None = None,
    event_limit: int | None = feeds.EVENT_LIMIT,
) -> None:
    """Append the valid payloads and rejected responses that are not already in the zone."""
    with judged(responses, pages) as validated:
        land_validated(load, *validated, event_limit)


def land_validated(
    load: Load,
    responses: DataFrame | None,
    pages: DataFrame | None,
    event_limit: int | None,
) -> None:
    """Land responses and pages that the caller has already validated and cached with ``judged``."""
    payloads = [load.read(PAYLOADS, [])]
    candidates = []
    appends = {}
    with ExitStack() as stack:
        if responses is not None:
            accepted = get_accepted_responses(responses)
            rejected = rejected_responses(responses)
            candidates.append(_with_fetch_date(accepted))
            payloads.append(
                filter_new_rows(load, PAYLOADS, candidates[-1], RESPONSE_KEY)
            )
            appends[REJECTS] = filter_new_rows(
                load, REJECTS, _with_fetch_date(rejected), RESPONSE_KEY
            )
        if pages is not None:
            stored_batches = _read_stored_batches(load, pages)
            batches = _find_changed_batches(
                load, build_event_batches(pages, event_limit), stored_batches
            )
            candidates.append(stack.enter_context(cached(_with_fetch_date(batches))))
            payloads.append(candidates[-1])
        load.together(
            _prepare_index_update(
                load, _select_index_entries(union_all([payloads[0], *candidates]))
            ),
            partial(load.append_all, appends | {PAYLOADS: union_all(payloads)}),
        )


def land_by_feed(
    root: str, folders: Mapping[str, str], responses: DataFrame, pages: DataFrame
) -> None:
    """Land each feed in a separate zone in its folder under ``root``, with no event limit."""
    for feed, folder in folders.items():
        with TableStore(responses.sparkSession, f"{root}/{folder}").load(
            "ingest"
        ) as load:
            if feed == feeds.EVENTS:
                land(load, pages=pages, event_limit=None)
            else:
                land(load, responses.filter(F.col("feed") == feed))


def read_by_feed(
    spark: SparkSession, root: str, folders: Mapping[str, str]
) -> DataFrame:
    """Read the files written by ``land_by_feed``, adding a ``path`` relative to ``root``."""
    return union_all(
        [
            read_landed_files(TableStore(spark, f"{root}/{folder}"), feed).withColumn(
                "path", F.concat(F.lit(folder), "source_file")
            )
            for feed, folder in folders.items()
        ]
    )


def log_runs(load: Load, run_log: DataFrame) -> None:
    """Upsert run statistics into ``RUN_LOG`` by ``run_id``."""
    upsert(
        load,
        RUN_LOG,
        run_log.withColumn("start_date", utc_date(F.col("started_at"))),
        ["run_id"],
    )


def read_landed_files(
    zone: TableStore,
    feed: str | None = None,
    dates: Collection[Partition] | None = None,
) -> DataFrame:
    """Return one payload per ``feed`` and ``source_file``, optionally filtered by feed and date.

    Only the latest event batch of each run is kept. Responses with the same name are deduplicated
    by latest fetch time, then highest run ID; event batches by highest run ID. Few payloads are
    superseded, so the anti join is normally a broadcast and the bodies are not shuffled.
    ``version`` distinguishes payloads that have been stored under the same name.
    """
    release = zone.release()
    payloads, superseded = (
        zone.scan(table, release, dates) for table in (PAYLOADS, SUPERSEDED_PAYLOADS)
    )
    if not release.has(SUPERSEDED_PAYLOADS):
        entries = _select_index_entries(zone.scan(PAYLOADS, release))
        superseded = _find_superseded(entries, _get_latest_batches(entries))
    if feed:
        payloads = payloads.filter(F.col("feed") == feed)
    current_payloads = anti_join(payloads, superseded, _PAYLOAD_KEYS)
    return current_payloads.withColumn("version", F.xxhash64(*_PAYLOAD_KEYS)).drop(
        "edition"
    )


def _prepare_index_update(load: Load, new_entries: DataFrame) -> Callable[[], None]:
    """Return a step that updates both index tables for the runs and dates in ``new_entries``.

    File names include the date, so payloads with the same name share a partition. A run's new batch
    also frees the name of its previous batch, which may have a different date. If the indexes do
    not exist yet, they are backfilled for all dates.
    """
    if not load.has(SUPERSEDED_PAYLOADS):
        entries = _select_index_entries(load.read(PAYLOADS)).union(new_entries)
        latest_batches = _get_latest_batches(entries)
        indexes = {
            LATEST_BATCHES: latest_batches,
            SUPERSEDED_PAYLOADS: _find_superseded(entries, latest_batches),
        }
        return partial(load.replace_all, indexes)
    new_batches = _get_latest_batches(new_entries)
    stored_batches = load.read(LATEST_BATCHES)
    replaced = _filter_by_run_range(stored_batches, new_batches).join(
        new_batches.select("run_id"), "run_id", "semi"
    )
    affected_dates = distinct_partitions(
        new_entries.unionByName(replaced), "fetch_date"
    )
    entries = _select_index_entries(load.read(PAYLOADS, affected_dates)).union(
        new_entries
    )
    latest_batches = LATEST_BATCHES.fold(
        _filter_by_run_range(stored_batches, entries).unionByName(new_batches)
    )
    return partial(
        load.together,
        partial(load.append, LATEST_BATCHES, new_batches),
        partial(
            load.replace,
            SUPERSEDED_PAYLOADS,
            _find_superseded(entries, latest_batches),
            affected_dates,
        ),
    )


def _read_stored_batches(load: Load, pages: DataFrame) -> DataFrame | None:
    """Return the latest stored batches covering the runs in ``pages``, or None for a new zone."""
    if load.is_empty(PAYLOADS):
        return None
    if load.has(LATEST_BATCHES):
        return _filter_by_run_range(load.read(LATEST_BATCHES), pages)
    return _get_latest_batches(_select_index_entries(load.read(PAYLOADS)))


def _select_index_entries(payloads: DataFrame) -> DataFrame:
    return payloads.select(*SUPERSEDED_PAYLOADS.columns)


def _get_latest_batches(entries: DataFrame) -> DataFrame:
    return LATEST_BATCHES.fold(entries.filter(F.col("feed") == feeds.EVENTS))


def _filter_by_run_range(batches: DataFrame, reference_df: DataFrame) -> DataFrame:
    """Filter ``batches`` to the ``run_id`` range of ``reference_df``, using predicate pushdown."""
    min_run_id, max_run_id = reference_df.agg(F.min("run_id"), F.max("run_id")).first()
    return batches.filter(F.col("run_id").between(min_run_id, max_run_id))


def _find_superseded(entries: DataFrame, latest_batches: DataFrame) -> DataFrame:
    is_snapshot = F.col("feed") != feeds.EVENTS
    current_entries = greatest_per_key(
        entries.filter(is_snapshot).unionByName(latest_batches),
        ["feed", "source_file"],
        F.when(is_snapshot, F.col("fetched_at")),
        "run_id",
    )
    return anti_join(entries, current_entries, _PAYLOAD_KEYS)


def _find_changed_batches(
    load: Load, batches: DataFrame, latest_batches: DataFrame | None
) -> DataFrame:
    """Return new or changed batches, unless the run's latest stored batch captured more pages."""
    checksum = F.xxhash64("source_file", "body").alias("checksum")
    load_number = F.lit(load.number).cast("long").alias("landing")
    batches = batches.withColumn(
        "edition", F.struct("captured_pages", load_number, checksum)
    )
    if latest_batches is None:
        return batches
    stored_editions = latest_batches.select("run_id", F.col("edition").alias("stored"))
    page_count_diff = F.col("captured_pages") - F.col("stored.captured_pages")
    checksum_changed = F.col("edition.checksum") != F.col("stored.checksum")
    is_new_or_changed = (
        F.isnull("stored")
        | (page_count_diff > 0)
        | (page_count_diff == 0) & checksum_changed
    )
    return (
        join_lookup(batches, stored_editions, ["run_id"])
        .filter(is_new_or_changed)
        .drop("stored")
    )


def _with_fetch_date(df: DataFrame) -> DataFrame:
    return df.withColumn("fetch_date", utc_date(F.col("fetched_at")))
