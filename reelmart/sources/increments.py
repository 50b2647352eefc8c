"""State tables for the star schema and the incremental loads that update them.

Full refreshes, merges, backfills and streams all write these tables, and the ``read_*`` functions
convert them to the standard fact and dimension schemas. The result always equals a full rebuild
over all data loaded so far. A load appends aggregates of its own input and rewrites nothing else.

The fact table's video-level measures are stored once per video and joined on read. Denormalizing
them onto every row would force a rewrite of all history for each new snapshot.
"""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import feeds
from reelmart.operators import dimensions, facts, snapshots
from reelmart.operators.events import with_date
from reelmart.operators.frames import union_all
from reelmart.operators.keyed import (
    merge_changes,
    join_lookup,
    label_changes,
    anti_join,
)
from reelmart.schemas import INPUT_TABLES, STATS_FIELDS
from reelmart.scratch import temporary
from reelmart.sources.merging import cached, distinct_partitions
from reelmart.sources.store import Load, Release, Table, TableStore

DAILY_PLAYS = Table(
    "daily_plays",
    """media_id string, visitor_id string, play_count bigint, share_sum double,
    share_count bigint, date date""",
    partition_by=("date",),
    fold=facts.fold_daily_plays,
    keys=facts.FACT_GRAIN,
)
MEASURE_STATE = Table(
    "measure_state",
    """media_id string, stats struct<source_file: string, play_rate: double, hours_watched: double>,
    curve struct<source_file: string, engagement: double>""",
    fold=facts.fold_measure_state,
    keys=("media_id",),
)
VISITOR_STATE = Table(
    "visitor_state",
    """visitor_id string, first_ip struct<seen_at: bigint, ip: string>,
    first_country struct<seen_at: bigint, ip: string, country: string>""",
    fold=dimensions.fold_visitor_state,
    keys=("visitor_id",),
)
MEDIA_STATE = Table(
    "media_state",
    f"""media_id string,
    description struct<merit: int, source_file: string, title: string, url: string,
        channel: string, created_at: string>,
    counters struct<source_file string, {STATS_FIELDS}>""",
    fold=dimensions.fold_media_state,
    keys=("media_id",),
)
LATEST_STATS = Table(
    "latest_stats",
    f"media_id string, source_file string, {STATS_FIELDS}, snapshots bigint",
    fold=snapshots.fold_latest_stats,
    keys=("media_id",),
)

# Source events for the fact table, retained in stores where rows may need to be retracted.
EVENTS = Table(
    "view_events", f"{INPUT_TABLES['view_events']}, date date", partition_by=("date",)
)

# Ledgers of already merged input. Events are tracked per file and date, because a backfill loads
# only some dates from a file. A file's events may span several micro-batches, so a stream skips
# only what non-streaming jobs have merged.
MERGED_EVENTS = Table(
    "merged_events", "source_file string, date date, streamed boolean"
)
MERGED_SNAPSHOTS = Table("merged_snapshots", "feed string, source_file string")

_FILE_DATE_KEYS = ["source_file", "date"]
_NULL_DAY_SENTINEL = 2**31 - 1
_FACT_INPUT_COLUMNS = [
    "source_file",
    "media_id",
    "visitor_key",
    "received_at",
    "percent_viewed",
]


def build_media_tables(metadata: DataFrame, stats: DataFrame) -> dict[Table, DataFrame]:
    """Build the media dimension state and ledger entries from snapshots."""
    return {
        MEDIA_STATE: dimensions.media_state(metadata, stats),
        MERGED_SNAPSHOTS: union_all(
            [
                _select_snapshot_keys(feeds.METADATA, metadata),
                _select_snapshot_keys(feeds.STATS, stats),
            ]
        ),
    }


def build_visitor_tables(events: DataFrame) -> dict[Table, DataFrame]:
    """Build the visitor dimension state from events."""
    return {VISITOR_STATE: dimensions.visitor_state(events)}


def build_measure_tables(
    stats: DataFrame, engagement: DataFrame
) -> dict[Table, DataFrame]:
    """Build the fact table's measure state from snapshots."""
    return {MEASURE_STATE: facts.measure_state(stats, engagement)}


def build_play_tables(
    events: DataFrame, *, keep_events: bool = False, streamed: bool = False
) -> dict[Table, DataFrame]:
    """Build daily play aggregates and ledger entries, optionally retaining the source events."""
    dated_df = with_date(events)
    tables = {
        DAILY_PLAYS: facts.daily_plays(events),
        MERGED_EVENTS: _ledger(dated_df, streamed),
    }
    return tables | ({EVENTS: dated_df} if keep_events else {})


def merge_event_files(load: Load, events: DataFrame, *, streamed: bool = False) -> None:
    """Merge complete event files into the fact table, skipping files that are already merged.

    Also updates the visitor dimension if the store has one. A micro-batch is cached so it is
    scanned once. For batch input, each table scans only the columns it needs, which is cheaper
    than caching.
    """
    events = _prune_columns(load, events)
    with cached(events) if streamed else nullcontext():
        unmerged_df = _filter_unmerged_events(
            load, with_date(events), events, ignore_streamed=streamed
        )
        added = build_play_tables(
            unmerged_df, keep_events=load.has(EVENTS), streamed=streamed
        )
        load.append_all(
            added
            | (build_visitor_tables(unmerged_df) if load.has(VISITOR_STATE) else {})
        )


def replace_event_files(load: Load, names: DataFrame, events: DataFrame) -> None:
    """Replace all data loaded from the ``source_file`` values in ``names`` with ``events``.

    The store must retain its events. New files are appended. For previously merged files, the
    date partitions they contributed to are rebuilt. Other partitions are read only if a visitor's
    first-seen attributes are retracted, since the new values may come from any other file.
    """
    ledger_df = load.read(MERGED_EVENTS)
    join_keys = ["source_file"]
    affected_dates = distinct_partitions(
        join_lookup(ledger_df, names, join_keys, "semi"), "date"
    )
    if not affected_dates:
        load.append_all(
            build_play_tables(events, keep_events=True) | build_visitor_tables(events)
        )
        return

    existing_df = load.read(EVENTS, affected_dates)
    dated_df = with_date(events)
    rebuilt_df = anti_join(existing_df, names, join_keys).unionByName(dated_df)
    removed = join_lookup(existing_df, names, join_keys, "semi")
    remaining = anti_join(load.read(EVENTS), names, join_keys)
    updated_ledger_df = anti_join(ledger_df, names, join_keys).union(_ledger(dated_df))
    load.together(
        partial(load.replace, EVENTS, rebuilt_df, affected_dates),
        partial(
            load.replace, DAILY_PLAYS, facts.daily_plays(rebuilt_df), affected_dates
        ),
        partial(load.replace, MERGED_EVENTS, updated_ledger_df),
        partial(_replace_visitors, load, removed, remaining, dated_df),
    )


def rebuild_dates(
    load: Load, events: DataFrame, start_date: date, end_date: date
) -> None:
    """Rebuild the fact partitions from ``start_date`` through ``end_date`` using ``events``.

    Dates in the range with no events end up empty. No other partition is read or written. If the
    store has a visitor dimension, the events are upserted into it, but nothing is retracted.
    """
    if start_date > end_date:
        raise ValueError(f"The range {start_date} to {end_date} is empty")
    dates = [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]
    events = _prune_columns(load, events)
    # received_at starts with the date, so this string range filter is pushed down to the scan.
    prefiltered_df = events.filter(
        F.col("received_at").between(str(start_date), str(end_date + timedelta(days=1)))
    )
    with cached(
        with_date(prefiltered_df).filter(F.col("date").between(start_date, end_date))
    ) as in_range_df:
        load.replace(DAILY_PLAYS, facts.daily_plays(in_range_df), dates)
        new_entries_df = _filter_unmerged_events(
            load, _ledger(in_range_df), in_range_df, ignore_streamed=True
        )
        load.append(MERGED_EVENTS, new_entries_df)
        if load.has(EVENTS):
            load.replace(EVENTS, in_range_df, dates)
        if load.has(VISITOR_STATE):
            upsert_visitors(load, in_range_df)


def upsert_measures(load: Load, stats: DataFrame, engagement: DataFrame) -> None:
    """Upsert snapshots into the measure state. Only videos with a newer snapshot are written."""
    state_df = facts.measure_state(stats, engagement)
    if not load.is_empty(MEASURE_STATE):
        existing_df = load.read(MEASURE_STATE).toDF(
            "media_id", "stored_stats", "stored_curve"
        )
        stats_unchanged, curve_unchanged = (
            F.greatest(col_name, f"stored_{col_name}").eqNullSafe(
                F.col(f"stored_{col_name}")
            )
            for col_name in ("stats", "curve")
        )
        state_df = join_lookup(state_df, existing_df, ["media_id"]).filter(
            ~(stats_unchanged & curve_unchanged)
        )
    load.append(MEASURE_STATE, state_df)


def upsert_visitors(load: Load, events: DataFrame) -> None:
    """Upsert events into the visitor dimension. This operation is idempotent."""
    load.append(VISITOR_STATE, dimensions.visitor_state(events))


def upsert_media(load: Load, metadata: DataFrame, stats: DataFrame) -> None:
    """Upsert snapshots into the media dimension, skipping file names that are already merged."""
    unmerged_dfs = _filter_unmerged_snapshots(
        load, feeds.METADATA, metadata
    ), _filter_unmerged_snapshots(load, feeds.STATS, stats)
    load.append_all(build_media_tables(*unmerged_dfs))


def add_stats(load: Load, stats: DataFrame) -> None:
    """Add snapshots to the table of each video's latest statistics."""
    load.append(LATEST_STATS, snapshots.latest_stats(stats))


def read_fact(store: TableStore, release: Release | None = None) -> DataFrame:
    """Read the daily fact table, joined with each video's latest measures."""
    release = release or store.release()
    measures_df = facts.select_measures(store.scan(MEASURE_STATE, release))
    return facts.join_measures(store.scan(DAILY_PLAYS, release), measures_df)


def read_dim_visitor(store: TableStore, release: Release | None = None) -> DataFrame:
    """Read the visitor dimension."""
    return dimensions.visitor_rows(
        store.scan(VISITOR_STATE, release or store.release())
    )


def read_dim_media(store: TableStore, release: Release | None = None) -> DataFrame:
    """Read the media dimension."""
    return dimensions.media_rows(store.scan(MEDIA_STATE, release or store.release()))


def read_fact_changes(store: TableStore, since: Release) -> DataFrame:
    """Read the daily fact table with a ``change`` label on each row.

    Rows where only the video-level measures changed are labeled ``kept``.
    """
    measures_df = facts.select_measures(store.read(MEASURE_STATE))
    comparison_dfs = (
        facts.join_measures(plays_df, measures_df)
        for plays_df in store.compare(DAILY_PLAYS, since)
    )
    return _label_load_changes(*comparison_dfs, facts.FACT_GRAIN)


def read_visitor_changes(store: TableStore, since: Release) -> DataFrame:
    """Read the visitor dimension with a ``change`` label on each row."""
    comparison_dfs = map(dimensions.visitor_rows, store.compare(VISITOR_STATE, since))
    return _label_load_changes(*comparison_dfs, ["visitor_id"])


def read_media_changes(store: TableStore, since: Release) -> DataFrame:
    """Read the media dimension with a ``change`` label on each row."""
    return _label_load_changes(
        *map(dimensions.media_rows, store.compare(MEDIA_STATE, since)), ["media_id"]
    )


def _replace_visitors(
    load: Load, removed: DataFrame, remaining: DataFrame, added: DataFrame
) -> None:
    """Upsert ``added`` events and recompute visitors whose state depends on ``removed`` events."""
    existing_df = load.read(VISITOR_STATE)
    keys = VISITOR_STATE.keys
    state_dfs = map(dimensions.visitor_state, (removed, added))
    with temporary(
        dimensions.visitors_to_recompute(existing_df, *state_dfs)
    ) as affected_df:
        if affected_df.isEmpty():
            upsert_visitors(load, added)
            return
        affected_keys_df = affected_df.toDF("visitor_key")
        affected_events_df = join_lookup(
            remaining, affected_keys_df, ["visitor_key"], "semi", match_nulls=True
        )
        recomputed_df = dimensions.visitor_state(affected_events_df.unionByName(added))
        unaffected_df = anti_join(existing_df, affected_df, keys)
        load.replace(
            VISITOR_STATE,
            merge_changes(unaffected_df, recomputed_df, keys, VISITOR_STATE.fold),
        )


def _label_load_changes(
    before_df: DataFrame,
    after_df: DataFrame,
    unaffected_df: DataFrame,
    keys: Sequence[str],
) -> DataFrame:
    """Compare only the rows affected by a load and label all other rows ``kept``."""
    return label_changes(before_df, after_df, keys).union(
        unaffected_df.withColumn("change", F.lit("kept"))
    )


def _prune_columns(load: Load, events: DataFrame) -> DataFrame:
    """Select only the columns the store's tables need, since Spark does not prune when caching."""
    if load.has(EVENTS):
        return events
    return events.select(
        *_FACT_INPUT_COLUMNS, *["ip", "country"] * load.has(VISITOR_STATE)
    )


def _ledger(dated_df: DataFrame, streamed: bool = False) -> DataFrame:
    return (
        dated_df.select(*_FILE_DATE_KEYS)
        .distinct()
        .withColumn("streamed", F.lit(streamed))
    )


def _filter_unmerged_events(
    load: Load, df: DataFrame, events: DataFrame, ignore_streamed: bool
) -> DataFrame:
    """Return the rows of ``df`` (derived from ``events``) whose file and date are not yet merged.

    File names increase over time, so filtering the ledger by name range matches few entries, and
    usually none. Only rows within the name range and dates of those entries are shuffled for the
    anti join.
    """
    if load.is_empty(MERGED_EVENTS):
        return df
    # Use epoch days, since Python dates do not convert to Spark dates correctly for all years.
    source_file = F.col("source_file")
    epoch_day = F.coalesce(F.unix_date("date"), F.lit(_NULL_DAY_SENTINEL))
    min_file, max_file = (
        events.select(source_file)
        .distinct()
        .agg(F.min(source_file), F.max(source_file))
        .first()
    )
    ledger_df = load.read(MERGED_EVENTS).filter(source_file.between(min_file, max_file))
    if ignore_streamed:
        ledger_df = ledger_df.filter(~F.col("streamed").eqNullSafe(True))
    file_ranges = (
        ledger_df.groupBy(epoch_day)
        .agg(F.min(source_file), F.max(source_file))
        .collect()
    )
    if not file_ranges:
        return df
    epoch_days, min_files, max_files = zip(*file_ranges)
    may_be_merged = (
        source_file.isNotNull()
        & source_file.between(min(min_files), max(max_files))
        & epoch_day.isin(*epoch_days)
    )
    unmatched_df = anti_join(df.filter(may_be_merged), ledger_df, _FILE_DATE_KEYS)
    return df.filter(~may_be_merged).union(unmatched_df)


def _select_snapshot_keys(feed: str, df: DataFrame) -> DataFrame:
    return df.select(F.lit(feed).alias("feed"), "source_file")


def _filter_unmerged_snapshots(load: Load, feed: str, df: DataFrame) -> DataFrame:
    if load.is_empty(MERGED_SNAPSHOTS):
        return df
    ledger_df = load.read(MERGED_SNAPSHOTS).filter(F.col("feed") == feed)
    return anti_join(df, ledger_df, ["source_file"])
