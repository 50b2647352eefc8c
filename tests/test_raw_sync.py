"""Tests that syncing and streaming synthetic JSON files on disk match a full refresh."""

import json
import uuid
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.plans.incremental import sync_raw_zone
from reelmart.plans.warehouse import (
    media_viewer_report,
    refresh_warehouse,
    validate_star,
)
from reelmart.sources import warehouse
from reelmart.sources.file_inventory import ListedFolder, ScannedFolder
from reelmart.sources.manifests import InputChangedError
from reelmart.sources.raw_folders import open_raw_files, read_raw_files
from reelmart.sources.store import Load, TableStore
from reelmart.specs import load_spec
from reelmart.streaming.star import stream_raw_to_catalog
from tests.support import (
    assert_same_rows,
    query_duckdb,
    collect_rows,
    spoil,
    collect_tuples,
    write_tables,
)
from tests.test_manifests import inject_publish_failure
from tests.test_streaming import inject_batch_failure
from tests.test_warehouse import RAW_ZONE, event

BEST_ASSET_FILE = "media_metadata/aaa1_2025-06-18T06-00-00.json"
LATEST_STATS_FILE = "media_stats/aaa1_2025-06-19T06-00-00.json"
FIRST_EVENTS_FILE = "events/all_events_2025-06-18T06-00-00.json"
LAST_EVENTS_FILE = "events/all_events_2025-06-20T06-00-00.json"
EDGE_CASE_FILES = {
    "media_stats/_2025-06-21T06-00-00.json": {"play_rate": 0.875},
    "events/.hidden.json": [event("", "v9", "2025-06-21", 0.5)],
    "events/empty.json": None,
}


class RawFolder:
    """A raw zone on disk, with an in-memory copy of each file's expected contents."""

    def __init__(self, root: Path):
        self.root = root
        self.path = str(root)
        self.bodies = {}
        self.write(RAW_ZONE)

    def write(self, payloads: dict) -> None:
        """Write each payload as JSON, and ``None`` as an empty file."""
        for name, payload in payloads.items():
            file = self.root / "raw" / name
            file.parent.mkdir(parents=True, exist_ok=True)
            self.bodies[f"raw/{name}"] = "" if payload is None else json.dumps(payload)
            file.write_text(self.bodies[f"raw/{name}"])

    def remove(self, name: str) -> None:
        (self.root / "raw" / name).unlink()
        del self.bodies[f"raw/{name}"]

    def spoil(self) -> None:
        spoil(*(self.root / path for path in self.bodies))

    def assert_gives(self, actual_df) -> None:
        files = [{"path": path, "body": body} for path, body in self.bodies.items()]
        data_dir = write_tables(self.root / uuid.uuid4().hex, raw_files=files)
        assert_same_rows(
            collect_rows(actual_df), query_duckdb(load_spec("raw_star_rows"), data_dir)
        )


@pytest.fixture
def raw(tmp_path):
    return RawFolder(tmp_path / "in put")


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "out"))


def mount(spark, raw: RawFolder) -> str:
    """Mount the folder on Hadoop ViewFs, which only Spark can open, and return its URI."""
    name = f"mount{uuid.uuid4().hex}"
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set(f"fs.viewfs.mounttable.{name}.link./data", raw.root.parent.as_uri())
    return f"viewfs://{name}/data/{raw.root.name}"


def add_pre_publish_hook(monkeypatch, hook) -> None:
    """Call ``hook`` after a refresh writes its tables but before it publishes them."""
    replace_all = Load.replace_all
    monkeypatch.setattr(Load, "replace_all", lambda *args: (replace_all(*args), hook()))


@pytest.mark.parametrize("way", ["listed", "scanned", "per_feed", "removed"])
def test_refresh_publishes_nothing_if_raw_file_changes(
    spark, raw, store, monkeypatch, way
):
    def modify_input() -> None:
        if way == "removed":
            raw.remove(LATEST_STATS_FILE)
        else:
            raw.write({LATEST_STATS_FILE: {"play_count": 1}})

    data_dir = mount(spark, raw) if way == "scanned" else raw.path
    folders = "events=raw/events" if way == "per_feed" else ""
    add_pre_publish_hook(monkeypatch, modify_input)
    with pytest.raises(InputChangedError, match=LATEST_STATS_FILE):
        refresh_warehouse(spark, data_dir, store.root.path, feed_folders=folders)
    assert store.release().number == 0


def test_files_arriving_mid_refresh_are_deferred_to_next_refresh(
    spark, raw, store, monkeypatch
):
    def refresh_and_get_visitors() -> set[str]:
        fact = refresh_warehouse(spark, raw.path, store.root.path, refresh_id="night")
        return {row["visitor_id"] for row in collect_rows(fact)}

    late_files = {"events/late.json": [event("aaa1", "newcomer", "2025-06-21", 0.5)]}
    add_pre_publish_hook(monkeypatch, lambda: raw.write(late_files))
    before = refresh_and_get_visitors()
    monkeypatch.undo()
    assert refresh_and_get_visitors() - before == {"newcomer"}


def test_sync_matches_full_refresh_and_reads_only_changed_files(spark, raw, store):
    def sync_and_verify() -> None:
        raw.assert_gives(
            sync_raw_zone(spark, raw.path, store.root.path, database="synced")
        )
        raw.spoil()

    sync_and_verify()
    late_events = [event("aaa1", "v1", "2025-06-01T00:00:00Z", 0.5, ip="192.0.2.9")]
    raw.write(
        EDGE_CASE_FILES | {"events/all_events_2025-06-02T06-00-00.json": late_events}
    )
    sync_and_verify()
    # Values fall back to older files, a visitor is deleted, and a skipped file becomes valid.
    raw.write(
        {BEST_ASSET_FILE: None, LATEST_STATS_FILE: [], "events/empty.json": late_events}
    )
    raw.write(
        {
            "events/.hidden.json": [event("", "v8", "2025-06-21", 0.5)],
            FIRST_EVENTS_FILE: {},
        }
    )
    raw.remove(LAST_EVENTS_FILE)
    sync_and_verify()
    assert dict(collect_tuples(store.read(warehouse.SKIPPED_FILES))) == {
        f"raw/{BEST_ASSET_FILE}": "invalid_json",
        f"raw/{LATEST_STATS_FILE}": "wrong_shape",
        f"raw/{FIRST_EVENTS_FILE}": "wrong_shape",
        "raw/media_stats/aaa1_2025-06-20T06-00-00.json": "wrong_shape",
        "raw/events/old/all_events_2025-06-01T06-00-00.json": "unknown_feed",
    }
    before = store.release()
    sync_and_verify()
    assert store.release() == before


def test_replacing_files_reads_only_affected_dates_if_first_seen_events_remain(
    spark, raw, store, tmp_path
):
    def make_event(visitor: str, day: int) -> dict:
        return event(
            "aaa1", visitor, f"2025-07-0{day}T09:00:00Z", 0.5, ip=f"192.0.2.{day}"
        )

    raw.write(
        {
            "events/first.json": [make_event("regular", 1)],
            "events/resent.json": [make_event("new", 2)],
        }
    )
    raw.write({"events/withdrawn.json": [make_event("regular", 2)]})
    sync_raw_zone(spark, raw.path, store.root.path)
    state_folders = store.release().folders["visitor_state"]
    event_files = tmp_path.glob("out/view_events/*/*/*.parquet")
    spoil(*(file for file in event_files if file.parent.name != "date=2025-07-02"))

    raw.write({"events/resent.json": [make_event("new", 2), make_event("newer", 2)]})
    raw.remove("events/withdrawn.json")
    raw.assert_gives(sync_raw_zone(spark, raw.path, store.root.path))
    assert set(state_folders) < set(store.release().folders["visitor_state"])


def test_visitors_are_correct_for_all_unchanged_removed_and_added_combinations(
    spark, raw, store
):
    event_variants = [None] + [
        {"received_at": ts, **values}
        for ts in ("2025-07-01T09:00:00Z", "2025-07-02T09:00:00Z", "junk")
        for values in (
            {},
            {"ip": ts},
            {"country": ts},
            {"ip": "same", "country": "same"},
        )
    ]
    cases = dict(enumerate(product(event_variants, repeat=3)))
    cases[None] = (event_variants[8], event_variants[4], None)
    unchanged, removed, added = (
        [
            {"visitor_key": n and f"case{n}", **case[i]}
            for n, case in cases.items()
            if case[i]
        ]
        for i in range(3)
    )
    raw.write({"events/staying.json": unchanged, "events/replaced.json": removed})
    sync_raw_zone(spark, raw.path, store.root.path)
    raw.write({"events/replaced.json": added})
    raw.assert_gives(sync_raw_zone(spark, raw.path, store.root.path))


def test_interrupted_sync_restarts_with_current_files(spark, raw, store, monkeypatch):
    before = collect_rows(sync_raw_zone(spark, raw.path, store.root.path))
    raw.write({FIRST_EVENTS_FILE: None})
    inject_publish_failure(monkeypatch)
    with pytest.raises(InterruptedError):
        sync_raw_zone(spark, raw.path, store.root.path)
    assert warehouse.read_star(store).fact.count() == sum(
        "fact" in r["table_name"] for r in before
    )
    raw.write(
        {
            FIRST_EVENTS_FILE: RAW_ZONE[LAST_EVENTS_FILE],
            LATEST_STATS_FILE: {"play_count": 1},
        }
    )
    folders = "events=raw/events"
    raw.assert_gives(
        sync_raw_zone(spark, raw.path, store.root.path, feed_folders=folders)
    )


def test_reports_and_validation_use_synced_events(spark, raw, store):
    sync_raw_zone(spark, raw.path, store.root.path)
    raw.remove(FIRST_EVENTS_FILE)
    sync_raw_zone(spark, raw.path, store.root.path)
    assert collect_tuples(media_viewer_report(spark, store.root.path)) == {
        ("aaa1", 2, 0.875),
        ("ccc3", 1, 0.5),
        ("ddd4", 1, 0.0),
    }
    checks = dict(
        collect_tuples(validate_star(spark, store.root.path, store.root.path))
    )
    assert (checks["play_count_gap"], checks["orphan_media"]) == (0, 2)


def test_syncs_and_refreshes_can_alternate(spark, raw, store):
    sync_raw_zone(spark, raw.path, store.root.path)
    raw.write(EDGE_CASE_FILES)
    refresh_warehouse(spark, raw.path, store.root.path)
    with pytest.raises(warehouse.NotAWarehouseError):
        stream_raw_to_catalog(spark, raw.path, store.root.path)
    raw.assert_gives(sync_raw_zone(spark, raw.path, store.root.path))


def test_stream_publishes_each_batch_and_recovers_from_failures(
    spark, raw, store, monkeypatch
):
    def run_stream():
        options = {"database": "streamed", "files_per_batch": 9}
        return stream_raw_to_catalog(spark, raw.path, store.root.path, **options)

    inject_batch_failure(monkeypatch, 1, published=False)
    with pytest.raises(StreamingQueryException):
        run_stream()
    assert store.read(warehouse.INGESTED_FILES).count() == 9
    for name, df in warehouse.read_star(store).by_name().items():
        assert collect_tuples(
            spark.newSession().table(f"streamed.{name}")
        ) == collect_tuples(df)

    inject_batch_failure(monkeypatch, 1, published=True)
    with pytest.raises(StreamingQueryException):
        run_stream()
    raw.spoil()
    raw.write(EDGE_CASE_FILES)
    raw.assert_gives(run_stream())
    skipped = collect_tuples(store.read(warehouse.SKIPPED_FILES))
    assert ("raw/events/empty.json", "invalid_json") in skipped


def test_executors_list_folders_and_read_each_file_once(spark, raw):
    assert isinstance(open_raw_files(spark, raw.path), ListedFolder)
    plan = (
        read_raw_files(spark, raw.path)._jdf.queryExecution().optimizedPlan().toString()
    )
    assert plan.count("MapInArrow") == plan.count("Relation") == 1
    assert "LocalRelation" not in plan and "LogicalRDD" not in plan


def test_spark_only_file_system_produces_same_results(spark, raw, store):
    mount_uri = mount(spark, raw)
    raw.write(EDGE_CASE_FILES)
    assert isinstance(open_raw_files(spark, mount_uri), ScannedFolder)
    assert collect_tuples(read_raw_files(spark, mount_uri), "path", "body") == set(
        raw.bodies.items()
    )
    sync_raw_zone(spark, mount_uri, store.root.path)
    raw.write({FIRST_EVENTS_FILE: None, LATEST_STATS_FILE: {"play_count": 1}})
    raw.assert_gives(sync_raw_zone(spark, mount_uri, store.root.path))
