"""Incremental loads match a full rebuild, are idempotent, and rewrite only affected data."""

from collections import Counter
from datetime import date

import pytest

from reelmart.feeds import FeedReader
from reelmart.plans import incremental
from reelmart.plans.warehouse import adhoc_star_sql, validate_star
from reelmart.sources import increments, warehouse
from reelmart.sources.inputs import read_feeds
from reelmart.sources.store import TableStore
from reelmart.specs import load_spec
from reelmart.streaming.star import stream_daily_fact
from tests.support import (
    add_input_file,
    assert_same_rows,
    query_duckdb,
    collect_rows,
    get_sample_dir,
    collect_tuples,
    write_tables,
)

APRIL = "all_events_2025-04-14"
MAY = "all_events_2025-05-19"
WEEK = {"first": date(2025, 4, 7), "last": date(2025, 4, 13)}


def event(
    poll_date: str, received_at: str, visitor_key: str | None = "v", **overrides
) -> dict:
    source_file = f"all_events_2025-{poll_date}T06-00-00.json"
    return {
        "source_file": source_file,
        "media_id": "a",
        "visitor_key": visitor_key,
        "received_at": received_at,
        **overrides,
    }


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (incremental.merge_fact_increment, "fact_media_engagement"),
        (incremental.upsert_dim_visitor, "dim_visitor"),
    ],
)
def test_overlapping_loads_match_full_rebuild(
    spark, awkward_dir, tmp_path, job, statement
):
    job(spark, awkward_dir, str(tmp_path), files_from=MAY)
    job(spark, awkward_dir, str(tmp_path), files_before=APRIL)
    merged_df = job(
        spark, awkward_dir, str(tmp_path), files_from="all_events_2025-04-01"
    )
    assert collect_tuples(merged_df.select("change").distinct()) == {
        ("inserted",),
        ("updated",),
        ("kept",),
    }

    rerun_df = job(spark, awkward_dir, str(tmp_path))
    assert collect_tuples(rerun_df.select("change").distinct()) == {("kept",)}
    assert_same_rows(
        collect_rows(rerun_df.drop("change")),
        query_duckdb(load_spec(statement), awkward_dir),
    )


def test_merge_writes_only_affected_date_partitions(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    initial_events = [
        event("04-02", "2025-04-01", percent_viewed=0.25),
        event("04-02", "2025-04-01"),
        event("04-03", "2025-04-02"),
    ]
    incremental.merge_fact_increment(
        spark,
        write_tables(tmp_path / "first", view_events=initial_events),
        store.root.path,
    )
    unaffected_files = store.read(
        increments.DAILY_PLAYS, [date(2025, 4, 2)]
    ).inputFiles()

    # The second input directory omits the initial events, so the merge cannot reread them.
    late_events = [
        event("05-20", "2025-04-01", percent_viewed=0.75),
        event("05-20", "junk"),
    ]
    merged_df = incremental.merge_fact_increment(
        spark, write_tables(tmp_path / "late", view_events=late_events), store.root.path
    )
    assert collect_tuples(
        merged_df, "date", "play_count", "watched_percent_event", "change"
    ) == {
        (date(2025, 4, 1), 3, 0.5, "updated"),
        (date(2025, 4, 2), 1, None, "kept"),
        (None, 1, None, "inserted"),
    }
    assert (
        store.read(increments.DAILY_PLAYS, [date(2025, 4, 2)]).inputFiles()
        == unaffected_files
    )


def test_measures_use_latest_snapshot_across_loads(spark, tmp_path):
    def run_merge(dir_name: str, **tables: list[dict]):
        data_dir = write_tables(tmp_path / dir_name, **tables)
        merged_df = incremental.merge_fact_increment(
            spark, data_dir, str(tmp_path / "out")
        )
        return collect_tuples(merged_df, "play_rate", "watched_percent_media", "change")

    older, newer = (
        {"source_file": f"a_2025-04-{day}T06-00-00.json"} for day in ("01", "09")
    )
    events = [event("04-02", "2025-04-01")]
    assert run_merge(
        "first", view_events=events, media_stats=[{**newer, "play_rate": 0.5}]
    ) == {(0.5, None, "inserted")}
    late_snapshots = {
        "media_stats": [{**older, "play_rate": 0.1}],
        "media_engagement": [{**older, "engagement": 0.75}],
    }
    assert run_merge("second", **late_snapshots) == {(0.5, 0.75, "kept")}


def test_late_event_updates_first_seen_attributes(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    write_tables(
        data_dir,
        view_events=[
            event("04-09", "2025-04-08", visitor_key, ip="old", country="DE")
            for visitor_key in ("a", "b", None)
        ],
    )
    incremental.upsert_dim_visitor(spark, str(data_dir), output_dir)
    add_input_file(
        data_dir,
        "view_events",
        [
            event("05-20", "2025-04-01", None, ip="new"),
            event("05-20", "2025-04-01", "a", ip="old"),
            event("05-20", "2025-05-01", "b", ip="new"),
            event("05-20", "2025-05-01", "c"),
        ],
    )
    assert collect_tuples(
        incremental.upsert_dim_visitor(spark, str(data_dir), output_dir, files_from=MAY)
    ) == {
        (None, "new", "DE", "updated"),
        ("a", "old", "DE", "kept"),
        ("b", "old", "DE", "kept"),
        ("c", None, None, "inserted"),
    }


def test_dim_media_upsert_is_idempotent(spark, awkward_dir, tmp_path):
    initial_df = incremental.upsert_dim_media(spark, awkward_dir, str(tmp_path))
    assert (
        Counter(row["change"] for row in collect_rows(initial_df))["kept"]
        < initial_df.count()
    )
    rerun_df = incremental.upsert_dim_media(spark, awkward_dir, str(tmp_path))
    assert collect_tuples(rerun_df) == {
        (*row[:-1], "kept") for row in collect_tuples(initial_df)
    }
    stored_df = increments.read_dim_media(TableStore(spark, str(tmp_path)))
    assert collect_tuples(stored_df) == collect_tuples(initial_df.drop("change"))


def test_backfill_overwrites_only_dates_in_range(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_events = [
        event("04-13", f"2025-04-{day}") for day in ("06", "07", "10")
    ] + [event("04-13", "junk")]
    incremental.merge_fact_increment(
        spark, write_tables(tmp_path / "first", view_events=initial_events), output_dir
    )

    # The corrected source drops the April 10 event and adds late events in and outside the range.
    late_events = [
        event("04-20", received_at)
        for received_at in (
            "2025-04-06",
            "2025-04-07",
            "2025-04-13T23:59:59-05:00",
            "2025-04-14",
            "junk",
        )
    ]
    data_dir = write_tables(
        tmp_path / "corrected",
        view_events=[*initial_events[:2], initial_events[3], *late_events],
    )
    for _ in range(2):
        assert collect_tuples(
            incremental.backfill_fact_dates(spark, data_dir, output_dir, **WEEK),
            "date",
            "play_count",
        ) == {
            (date(2025, 4, 6), 1),
            (date(2025, 4, 7), 2),
            (date(2025, 4, 13), 1),
            (None, 1),
        }

    merged_df = incremental.merge_fact_increment(spark, data_dir, output_dir)
    assert_same_rows(
        collect_rows(merged_df.drop("change")),
        query_duckdb(load_spec("fact_media_engagement"), data_dir),
    )


def test_batch_and_streaming_jobs_keep_shared_warehouse_consistent(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    feeds = read_feeds(spark, awkward_dir)
    partial_feeds = FeedReader(
        feeds.events.filter(f"source_file < '{APRIL}'"),
        *(snapshots_df.filter("source_file < 'b'") for snapshots_df in feeds[1:]),
    )
    warehouse.refresh(TableStore(spark, output_dir), partial_feeds)
    play_count_gap = dict(
        collect_tuples(validate_star(spark, awkward_dir, output_dir))
    )["play_count_gap"]
    assert play_count_gap == feeds.events.count() - partial_feeds.events.count() > 0

    incremental.backfill_fact_dates(spark, awkward_dir, output_dir, **WEEK)
    incremental.merge_fact_increment(spark, awkward_dir, output_dir, files_from=MAY)
    stream_daily_fact(spark, awkward_dir, output_dir)
    for table in warehouse.STAR_TABLES:
        stored_df = adhoc_star_sql(
            spark, "not read", output_dir, sql=f"FROM {table.name} SELECT *"
        )
        assert_same_rows(
            collect_rows(stored_df), query_duckdb(load_spec(table.name), awkward_dir)
        )
    single_day_df = spark.sql(
        "SELECT * FROM fact_media_engagement WHERE date = '2025-04-08'"
    )
    assert (
        "PartitionFilters: [isnotnull(date"
        in single_day_df._jdf.queryExecution().toString()
    )


def test_rejects_non_warehouse_store(spark, awkward_dir, tmp_path):
    with TableStore(spark, str(tmp_path)).load("other") as load:
        load.replace(warehouse.STAR_CHECKS, load.read(warehouse.STAR_CHECKS))
    for job in (incremental.merge_fact_increment, validate_star):
        with pytest.raises(warehouse.NotAWarehouseError):
            job(spark, awkward_dir, str(tmp_path))


def test_small_increment_appends_only_delta_rows(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    warehouse.refresh(store, read_feeds(spark, get_sample_dir("sf0.01")))
    initial_folders = store.release().folders
    late_events = [
        event("06-02", f"2025-05-{20 + i % 10}", f"v{i}") for i in range(100)
    ]
    data_dir = write_tables(tmp_path / "late", view_events=late_events)
    incremental.merge_fact_increment(spark, data_dir, store.root.path)
    for table in (increments.DAILY_PLAYS, increments.VISITOR_STATE):
        folders_before = set(initial_folders[table.name])
        folders_after = set(store.release().folders[table.name])
        assert folders_before < folders_after
        assert store.read_folders(table, folders_after - folders_before).count() == 100


def test_backfill_rejects_empty_date_range(spark, awkward_dir):
    with pytest.raises(ValueError):
        incremental.backfill_fact_dates(
            spark, awkward_dir, first=WEEK["last"], last=WEEK["first"]
        )
