"""Tests that anonymisation erases expired keys or lists where they may remain (synthetic data)."""

import warnings
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelmart.plans.incremental import merge_fact_increment
from reelmart.plans.warehouse import anonymise_inactive_visitors, refresh_star
from reelmart.sources import erasure, increments, warehouse
from reelmart.sources.store import TableStore
from reelmart.specs import expand_spec_references, load_spec
from tests.support import (
    add_input_file,
    assert_same_rows,
    query_duckdb,
    collect_rows,
    shuffle_traffic,
    make_view_event,
    write_tables,
)

EVENTS = [
    make_view_event(
        "1",
        "2025-03-01",
        "gone-early",
        ip="gone-address",
        country="DE",
        percent_viewed=0.5,
    ),
    make_view_event(
        "1",
        "2025-04-30T23:59:59-05:00",
        "gone-just",
        ip="gone-address",
        percent_viewed=1.0,
    ),
    make_view_event("1", "junk", "gone-undated"),
    make_view_event("1", "2025-04-30", "", percent_viewed=0.25),
    make_view_event(
        "1", "2025-04-30", None, ip="192.0.2.1", country="FR", percent_viewed=0.25
    ),
    make_view_event("1", "2025-03-01", "back", ip="192.0.2.2"),
    make_view_event("2", "2025-05-01T00:00:00+09:00", "back"),
]
ANONYMISED_VISITORS_SQL = expand_spec_references(
    "WITH kept AS ({anonymised_events}) FROM (WITH view_events AS (FROM kept) FROM ({dim_visitor}))"
)


def find_files_with_expired_values(directory: Path) -> set[Path]:
    files = directory.glob("**/*.parquet")
    return {
        file
        for file in files
        if "gone-" in str(pq.ParquetFile(file).read().to_pylist())
    }


@pytest.fixture
def events_dir(spark, tmp_path):
    return write_tables(tmp_path / "in", view_events=EVENTS)


def test_fresh_warehouse_files_contain_no_expired_keys(spark, events_dir, tmp_path):
    store = TableStore(spark, str(tmp_path / "out"))
    with warnings.catch_warnings():
        warnings.simplefilter("error", erasure.ErasurePendingWarning)
        fact_df = anonymise_inactive_visitors(
            spark, events_dir, store.root.path, database="erased"
        )
        release = store.release()
        anonymise_inactive_visitors(spark, events_dir, store.root.path)
    assert store.release() == release
    assert find_files_with_expired_values(tmp_path / "out") == set()
    assert (tmp_path / "out" / erasure.PENDING_FILE).read_text() == ""
    for df, sql in (
        (fact_df, load_spec("anonymised_fact")),
        (store.read(increments.EVENTS).drop("date"), load_spec("anonymised_events")),
        (spark.table("erased.dim_visitor"), ANONYMISED_VISITORS_SQL),
    ):
        assert_same_rows(collect_rows(df), query_duckdb(sql, events_dir))
    assert "first-load" in release.folders_of(increments.EVENTS, [date(2025, 5, 1)])[0]

    add_input_file(
        events_dir, "view_events", [make_view_event("3", "2025-06-01", "new")]
    )
    merge_fact_increment(spark, events_dir, store.root.path)
    assert store.read(increments.EVENTS).count() == len(EVENTS) + 1
    assert find_files_with_expired_values(tmp_path / "out") == set()


def test_files_from_previous_runs_are_reported_but_not_deleted(
    spark, events_dir, tmp_path
):
    out = tmp_path / "out"
    refresh_star(spark, events_dir, str(out))
    affected_files = find_files_with_expired_values(out)
    with pytest.warns(erasure.ErasurePendingWarning, match="not complete"):
        fact_df = anonymise_inactive_visitors(spark, "not read", str(out))
    assert_same_rows(
        collect_rows(fact_df), query_duckdb(load_spec("anonymised_fact"), events_dir)
    )
    visitors = collect_rows(spark.table("dim_visitor"))
    assert_same_rows(visitors, query_duckdb(ANONYMISED_VISITORS_SQL, events_dir))

    assert find_files_with_expired_values(out) == affected_files
    pending_dirs = (out / erasure.PENDING_FILE).read_text().splitlines()
    assert set(pending_dirs) == {f"file:{file.parent}" for file in affected_files}


def test_cutoff_is_configurable(spark, events_dir):
    fact_df = anonymise_inactive_visitors(spark, events_dir, cutoff=date(2025, 4, 30))
    assert {row["visitor_id"] for row in collect_rows(fact_df)} == {
        None,
        "",
        "gone-just",
        "back",
    }


def test_active_visitor_rows_are_not_shuffled(spark, tmp_path):
    active_events = [
        make_view_event("1", day, f"back-{n % 10}", media_id=str(n))
        for n in range(2_500)
        for day in ("2025-04-30", "2025-05-02")
    ]
    data_dir = write_tables(tmp_path / "in", view_events=EVENTS + active_events)
    store = TableStore(spark, str(tmp_path / "out"))
    warehouse.store_events(store, data_dir)
    with shuffle_traffic(spark) as shuffle_metrics:
        erasure.anonymise(store, date(2025, 5, 1))
    assert 0 < shuffle_metrics["rows"] < 1_000
    fact_df = anonymise_inactive_visitors(spark, data_dir, store.root.path)
    assert_same_rows(
        collect_rows(fact_df), query_duckdb(load_spec("anonymised_fact"), data_dir)
    )
