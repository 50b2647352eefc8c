"""Loads use input manifests to detect replaced files and skip already processed ones."""

from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.operators.quality import star_checks
from reelmart.plans.incremental import merge_fact_increment
from reelmart.plans.tables import build_dim_media
from reelmart.plans.warehouse import (
    archive_superseded_snapshots,
    refresh_star,
    validate_star,
)
from reelmart.schemas import INPUT_TABLES
from reelmart.sources import warehouse
from reelmart.sources.increments import VISITOR_STATE
from reelmart.sources.inputs import read_events, read_feeds
from reelmart.sources.manifests import INPUT_FILES, InputChangedError
from reelmart.sources.store import Load, TableStore
from reelmart.specs import load_spec
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_input_file,
    make_arrow_table,
    assert_same_rows,
    query_duckdb,
    make_df,
    collect_rows,
    spoil,
    collect_tuples,
    make_view_event,
    write_tables,
)


def replace_events(data_dir: str, *visitor_ids: str) -> None:
    rows = [
        make_view_event("1", "2025-04-01", visitor_id) for visitor_id in visitor_ids
    ]
    path = Path(data_dir) / "view_events.parquet/part-000.parquet"
    pq.write_table(make_arrow_table(INPUT_TABLES["view_events"], rows), path)


def assert_visitors(store: TableStore, *visitor_ids: str) -> None:
    star = warehouse.read_star(store)
    for df in (star.visitors, star.fact):
        assert collect_tuples(df, "visitor_id") == set(zip(visitor_ids))


def inject_publish_failure(monkeypatch, skipping: int = 0) -> None:
    """Let ``skipping`` loads succeed, then fail one at publish time, after its tables are written."""
    original_publish, publish_calls = Load.publish, []

    def publish_or_fail(load: Load) -> None:
        publish_calls.append(load)
        if len(publish_calls) == skipping + 1:
            raise InterruptedError
        original_publish(load)

    monkeypatch.setattr(Load, "publish", publish_or_fail)


def test_refresh_restarts_when_input_file_is_overwritten(spark, tmp_path):
    def fail_after_dim_visitor(table_name: str) -> None:
        if table_name == "dim_visitor":
            raise InterruptedError

    data_dir = write_tables(tmp_path / "in put")
    store = TableStore(spark, str(tmp_path / "out"))
    replace_events(data_dir, "old")
    with pytest.raises(InterruptedError):
        warehouse.refresh(
            store,
            read_feeds(spark, data_dir),
            "night",
            on_written=fail_after_dim_visitor,
        )
    replace_events(data_dir, "new")
    warehouse.refresh(store, read_feeds(spark, data_dir), "night")
    assert_visitors(store, "new")

    file_stat = (tmp_path / "in put/view_events.parquet/part-000.parquet").stat()
    manifest_df = store.read(INPUT_FILES).filter("input = 'view_events'")
    assert collect_tuples(manifest_df, "size", "version") == {
        (file_stat.st_size, file_stat.st_mtime_ns // 10**6)
    }


def test_in_memory_inputs_are_always_treated_as_changed(spark, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    feeds = read_feeds(spark, write_tables(tmp_path / "in"))
    for visitor_id in ("old", "new"):
        events_df = make_df(
            spark, "view_events", [make_view_event("1", "2025-04-01", visitor_id)]
        )
        warehouse.refresh(store, feeds._replace(events=events_df), "night")
    assert_visitors(store, "new")


def test_refresh_star_detects_replaced_file(spark, tmp_path, monkeypatch):
    data_dir = write_tables(tmp_path / "in")
    store = TableStore(spark, str(tmp_path / "out"))
    replace_events(data_dir, "old")
    inject_publish_failure(monkeypatch)
    with pytest.raises(InterruptedError):
        refresh_star(spark, data_dir, store.root.path, refresh_id="night")
    replace_events(data_dir, "new")
    for _ in range(2):
        refresh_star(spark, data_dir, store.root.path, refresh_id="night")
    assert_visitors(store, "new")
    assert store.release().number == 1


def test_file_replaced_during_refresh_aborts_publish(spark, tmp_path):
    def replace_input_after_fact_write(table_name: str) -> None:
        if table_name == "fact_media_engagement":
            replace_events(data_dir, "new")

    data_dir = write_tables(tmp_path / "in")
    store = TableStore(spark, str(tmp_path / "out"))
    with pytest.raises(InputChangedError, match="view_events"):
        warehouse.refresh(
            store,
            read_feeds(spark, data_dir),
            on_written=replace_input_after_fact_write,
        )
    assert store.release().number == 0


def test_merge_reads_only_new_files_regardless_of_snapshot_age(spark, tmp_path):
    def make_stats(media_id: str, day: int, play_rate: float) -> dict:
        return {
            "source_file": f"{media_id}_2025-04-0{day}T06-00-00.json",
            "play_rate": play_rate,
        }

    events = [
        make_view_event("1", "2025-04-01", media_id=media_id) for media_id in "ab"
    ]
    latest_stats = [make_stats("a", 9, 0.5)]
    data_dir = write_tables(
        tmp_path / "in put", view_events=events, media_stats=latest_stats
    )
    store = TableStore(spark, str(tmp_path / "out"))
    refresh_star(spark, data_dir, store.root.path)
    spoil(*tmp_path.glob("in put/*/*.parquet"))
    add_input_file(
        data_dir, "media_stats", [make_stats("a", 1, 0.1), make_stats("b", 1, 0.25)]
    )
    merged_df = merge_fact_increment(spark, data_dir, store.root.path)
    assert collect_tuples(merged_df, "media_id", "play_rate") == {
        ("a", 0.5),
        ("b", 0.25),
    }

    previous_release = store.release()
    merge_fact_increment(spark, data_dir, store.root.path)
    assert store.release() == previous_release


def test_refresh_reads_only_live_snapshots_after_archive_retry(
    spark, tmp_path, monkeypatch
):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "out")
    late_stats = [tables["media_stats"].pop() for _ in range(9)]
    data_dir, reference_dir = (
        write_tables(tmp_path / dir_name, **tables) for dir_name in ("in", "whole")
    )
    inject_publish_failure(monkeypatch, skipping=1)
    with pytest.raises(InterruptedError):
        archive_superseded_snapshots(spark, data_dir, output_dir)
    retention_df = archive_superseded_snapshots(spark, data_dir, output_dir)
    assert_same_rows(
        collect_rows(retention_df),
        query_duckdb(load_spec("snapshot_retention"), data_dir),
    )

    spoil(*tmp_path.glob("in/media_*/*.parquet"))
    spoil(*tmp_path.glob("out/*_archive/*/*.parquet"))
    for input_dir in (data_dir, reference_dir):
        add_input_file(input_dir, "media_stats", late_stats)
    refresh_star(spark, data_dir, output_dir)
    for table_name in (table.name for table in warehouse.STAR_TABLES):
        assert_same_rows(
            collect_rows(spark.table(table_name)),
            query_duckdb(load_spec(table_name), reference_dir),
        )
    assert collect_tuples(build_dim_media(spark, output_dir)) == collect_tuples(
        spark.table("dim_media")
    )


def test_validation_after_single_day_load_reads_only_that_partition(spark, tmp_path):
    tables = generate_edge_case_tables()
    output_dir = str(tmp_path / "out")
    tables["view_events"].append(make_view_event("0", "2025-03-05", media_id="orphan"))
    data_dir, reference_dir = (
        write_tables(tmp_path / dir_name, **tables) for dir_name in ("in", "whole")
    )
    initial_violations = dict(
        collect_tuples(validate_star(spark, data_dir, output_dir))
    )

    # The new snapshots resolve an orphan media key in a different date partition.
    snapshot = {"source_file": "orphan_2025-04-01T06-00-00.json"}
    invalid_event = make_view_event("1", "2025-04-08", None, percent_viewed=7.0)
    late_events = [
        invalid_event | {"media_id": media_id} for media_id in (None, "x", "y")
    ]
    for input_dir in (data_dir, reference_dir):
        add_input_file(input_dir, "view_events", late_events)
        add_input_file(input_dir, "media_stats", [snapshot])
        add_input_file(
            input_dir,
            "media_metadata",
            [snapshot | {"hashed_id": "orphan", "assets": [{}]}],
        )
    merge_fact_increment(spark, data_dir, output_dir)
    stored_files = tmp_path.glob("out/daily_plays/*/*/*.parquet")
    spoil(
        *(
            path
            for path in stored_files
            if path.parent.name != f"date={date(2025, 4, 8)}"
        )
    )
    spoil(tmp_path / "in/view_events.parquet/part-000.parquet")

    updated_checks = collect_rows(validate_star(spark, data_dir, output_dir))
    assert_same_rows(
        updated_checks, query_duckdb(load_spec("star_checks"), reference_dir)
    )
    assert {
        "check_name": "orphan_media",
        "violations": initial_violations["orphan_media"] + 1,
    } in updated_checks


def test_deleted_dimension_keys_trigger_full_revalidation(spark, tmp_path):
    data_dir = write_tables(tmp_path / "in")
    store = TableStore(spark, str(tmp_path / "out"))
    replace_events(data_dir, "one", "two")
    validate_star(spark, data_dir, store.root.path)
    # Deliberately delete a dimension key and drop a row from the source events.
    with store.load("damage") as load:
        load.replace(
            VISITOR_STATE, load.read(VISITOR_STATE).filter("visitor_id = 'one'")
        )
    replace_events(data_dir, "one")
    checks = collect_tuples(validate_star(spark, data_dir, store.root.path))
    assert {("orphan_visitor", 1), ("play_count_gap", 1)} <= checks
    full_checks_df = star_checks(
        *warehouse.read_star(store), read_events(spark, data_dir)
    )
    assert checks == collect_tuples(full_checks_df)
