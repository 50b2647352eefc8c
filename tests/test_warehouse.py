"""Tests for the full refresh, using a small on-disk raw zone of hand-written synthetic data."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from reelmart.operators.dimensions import dim_media
from reelmart.operators.facts import fact_media_engagement
from reelmart.operators.quality import star_checks
from reelmart.plans import raw_files, tables
from reelmart.plans.ingestion import land_media_snapshots
from reelmart.plans.warehouse import (
    adhoc_star_sql,
    archive_superseded_snapshots,
    refresh_star,
    refresh_warehouse,
    viewer_report,
)
from reelmart.sources import snapshot_archive, warehouse
from reelmart.sources.inputs import read_feeds
from reelmart.sources.raw_folders import read_raw_files
from reelmart.sources.store import TableStore
from reelmart.specs import load_spec
from tests.support import (
    add_input_file,
    assert_same_rows,
    query_duckdb,
    make_df,
    collect_rows,
    collect_tuples,
    parse_utc,
    write_tables,
)

JUNE_18 = date(2025, 6, 18)
JUNE_19 = date(2025, 6, 19)


def metadata(media_id: str, name: str, *assets: tuple, **extra_fields) -> dict:
    return {
        "hashed_id": media_id,
        "name": name,
        "assets": [{"type": asset_type, "url": url} for asset_type, url in assets],
        **extra_fields,
    }


def stats(*values) -> dict:
    return dict(
        zip(
            (
                "load_count",
                "play_count",
                "play_rate",
                "hours_watched",
                "engagement",
                "visitors",
            ),
            values,
        )
    )


def event(
    media_id: str,
    visitor_key: str | None,
    received_at: str,
    percent_viewed: float | None,
    **extra_fields,
) -> dict:
    return {
        "media_id": media_id,
        "visitor_key": visitor_key,
        "received_at": received_at,
        "percent_viewed": percent_viewed,
        **extra_fields,
    }


DUPLICATED_EVENT = event(
    "aaa1", "v1", "2025-06-18T02:00:00Z", 0.75, ip="192.0.2.1", country="DE"
)
SOCIAL_METADATA = {"project": {"name": "Social"}, "created": "2025-01-01T00:00:00Z"}
RAW_ZONE = {
    "media_metadata/aaa1_2025-06-18T06-00-00.json": metadata(
        "aaa1",
        "Old",
        ("OriginalFile", "a-orig"),
        ("Mp4VideoFile", "a-mp4"),
        **SOCIAL_METADATA,
    ),
    "media_metadata/aaa1_2025-06-19T06-00-00.json": metadata(
        "aaa1", "New", ("HdMp4VideoFile", "a-hd"), **SOCIAL_METADATA
    ),
    "media_metadata/bbb2_2025-06-19T06-00-00.json": metadata(
        "bbb2", "Stills", ("StillImageFile", "b-first"), (None, "b-second")
    ),
    "media_metadata/ccc3_2025-06-19T06-00-00.json": metadata("ccc3", "No assets"),
    "media_metadata/ddd4_2025-06-19T06-00-00.json": metadata(
        "ddd4", "No stats", ("Mp4VideoFile", "d-mp4")
    ),
    "media_stats/aaa1_2025-06-18T06-00-00.json": stats(10, 5, 0.25, 1.5, 0.5, 8),
    "media_stats/aaa1_2025-06-19T06-00-00.json": stats(20, 8, 0.5, 2.5, 0.625, 16),
    "media_stats/aaa1_2025-06-20T06-00-00.json": [],
    "media_stats/bbb2_2025-06-19T06-00-00.json": stats(3_000_000_000, 0, 0, 0, 0, 1),
    "media_stats/ccc3_2025-06-19T06-00-00.json": stats(9, 1, 0.125, 0.5, 0.5, 8),
    "media_stats/50% more+ unstamped.json": {"play_count": 99},
    "media_engagement/aaa1_2025-06-18T06-00-00.json": {"engagement": 0.25},
    "media_engagement/aaa1_2025-06-19T06-00-00.json": {
        "engagement": 0.75,
        "unused": [1, 2],
    },
    "events/all_events_2025-06-18T06-00-00.json": [
        event("aaa1", "v1", "2025-06-18T01:00:00Z", 0.25, country="US"),
        DUPLICATED_EVENT,
    ],
    "events/all_events_2025-06-19T06-00-00.json": [
        DUPLICATED_EVENT,
        event("aaa1", "v2", "2025-06-18T23:30:00-05:00", 1, ip="192.0.2.8"),
        event("aaa1", None, "2025-06-19T01:00:00Z", None, country="FR"),
    ],
    "events/all_events_2025-06-20T06-00-00.json": [
        event("ccc3", "v1", "2025-06-19T12:00:00Z", 0.5, ip="192.0.2.2"),
        event("ddd4", "v2", "junk", 0, ip="192.0.2.7"),
    ],
    "events/old/all_events_2025-06-01T06-00-00.json": [DUPLICATED_EVENT],
}


def write_raw_zone(root, without: str = "nothing") -> str:
    for name, payload in RAW_ZONE.items():
        if not name.startswith(without):
            file = root / "raw" / name
            file.parent.mkdir(parents=True, exist_ok=True)
            file.write_text(json.dumps(payload, indent=1))
    return str(root)


def assert_expected_star(spark, prefix: str = "") -> None:
    assert collect_tuples(spark.table(f"{prefix}dim_media")) == {
        (
            "aaa1",
            "Old",
            "a-mp4",
            "Social",
            "2025-01-01T00:00:00Z",
            8,
            0.5,
            2.5,
            0.625,
            16,
            20,
        ),
        ("bbb2", "Stills", "b-first", None, None, 0, 0.0, 0.0, 0.0, 1, None),
    }
    assert collect_tuples(spark.table(f"{prefix}dim_visitor")) == {
        ("v1", "192.0.2.1", "US"),
        ("v2", "192.0.2.8", None),
        (None, None, "FR"),
    }
    assert collect_tuples(spark.table(f"{prefix}fact_media_engagement")) == {
        ("aaa1", "v1", JUNE_18, 3, 0.5, 2.5, 1.75 / 3, 0.75),
        ("aaa1", "v2", JUNE_18, 1, 0.5, 2.5, 1.0, 0.75),
        ("aaa1", None, JUNE_19, 1, 0.5, 2.5, None, 0.75),
        ("ccc3", "v1", JUNE_19, 1, 0.125, 0.5, 0.5, None),
        ("ddd4", "v2", None, 1, None, None, 0.0, None),
    }
    assert collect_tuples(viewer_report(spark, f"{prefix}fact_media_engagement")) == {
        ("aaa1", 2, (1.75 / 3 + 1) / 2),
        ("ccc3", 1, 0.5),
        ("ddd4", 1, 0.0),
    }


def test_refresh_builds_expected_tables_idempotently(spark, tmp_path):
    raw_dir = write_raw_zone(tmp_path / "in put")
    output_dir = str(tmp_path / "out")
    for _ in range(2):
        refresh_warehouse(spark, raw_dir, output_dir)
        assert_expected_star(spark)
    assert collect_tuples(
        TableStore(spark, output_dir).read(warehouse.SKIPPED_FILES)
    ) == {
        ("raw/media_stats/aaa1_2025-06-20T06-00-00.json", "wrong_shape"),
        ("raw/events/old/all_events_2025-06-01T06-00-00.json", "unknown_feed"),
    }
    sql = """SELECT title, sum(f.play_count)
             FROM fact_media_engagement f JOIN dim_media USING (media_id) GROUP BY title"""
    assert collect_tuples(adhoc_star_sql(spark, "not read", output_dir, sql=sql)) == {
        ("Old", 5)
    }


def test_refresh_updates_catalog_tables(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    initial_raw_dir = write_raw_zone(
        tmp_path / "earlier", without="events/all_events_2025-06-20"
    )
    refresh_warehouse(spark, initial_raw_dir, output_dir, database="video")
    assert spark.table("video.fact_media_engagement").count() == 3
    refresh_warehouse(
        spark, write_raw_zone(tmp_path / "later"), output_dir, database="video"
    )
    assert_expected_star(spark.newSession(), "video.")


def test_missing_feed_fails_before_replacing_tables(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    refresh_warehouse(spark, write_raw_zone(tmp_path / "whole"), output_dir)
    partial_raw_dir = write_raw_zone(tmp_path / "partial", without="media_engagement")
    with pytest.raises(FileNotFoundError, match="raw/media_engagement"):
        refresh_warehouse(spark, partial_raw_dir, output_dir)
    assert TableStore(spark, output_dir).release().number == 1

    (tmp_path / "partial/raw/media_engagement").mkdir()
    assert collect_tuples(
        refresh_warehouse(spark, partial_raw_dir, output_dir)
        .select("watched_percent_media")
        .distinct()
    ) == {(None,)}


def test_raw_folders_and_raw_files_table_return_same_rows(spark, tmp_path):
    files = [
        {"path": f"raw/{name}", "body": json.dumps(payload, indent=1)}
        for name, payload in RAW_ZONE.items()
    ]
    table_df = read_raw_files(spark, write_tables(tmp_path / "table", raw_files=files))
    assert collect_tuples(
        read_raw_files(spark, write_raw_zone(tmp_path / "folders"))
    ) == collect_tuples(table_df)


def test_reads_empty_and_hidden_files(spark, tmp_path):
    edge_case_files = {
        "raw/media_stats/aaa1_2025-06-21T06-00-00.json": "",
        "raw/media_stats/_2025-06-21T06-00-00.json": '{"play_count": 1}',
        "raw/events/.50% é+.json": "[]",
        "raw/events/old/empty 50%+.json": "",
    }
    raw_dir = write_raw_zone(tmp_path)
    for path, body in edge_case_files.items():
        (tmp_path / path).write_text(body)
    base_files = {
        f"raw/{name}": json.dumps(payload, indent=1)
        for name, payload in RAW_ZONE.items()
    }
    assert collect_tuples(read_raw_files(spark, raw_dir), "path", "body") == set(
        (base_files | edge_case_files).items()
    )


def test_feed_folder_can_be_overridden(spark, tmp_path):
    write_raw_zone(tmp_path)
    (tmp_path / "raw/events").rename(tmp_path / "views")
    refresh_warehouse(
        spark, str(tmp_path), feed_folders="events=views/", refresh_id="night"
    )
    assert_expected_star(spark)


def test_interrupted_refresh_rebuilds_when_new_files_arrive(spark, tmp_path):
    def make_view_events(visitor_key: str) -> list[dict]:
        return [
            {
                "source_file": visitor_key,
                **event("aaa1", visitor_key, "2025-06-18", 0.5),
            }
        ]

    def interrupt_refresh(table_name: str) -> None:
        if table_name == "dim_visitor":
            raise InterruptedError

    data_dir = write_tables(tmp_path / "in", view_events=make_view_events("first"))
    store = TableStore(spark, str(tmp_path / "out"))
    with pytest.raises(InterruptedError):
        warehouse.refresh(
            store, read_feeds(spark, data_dir), "night", on_written=interrupt_refresh
        )
    add_input_file(data_dir, "view_events", make_view_events("second"))
    star = warehouse.refresh(store, read_feeds(spark, data_dir), "night")
    for table_df in (star.visitors, star.fact):
        assert collect_tuples(table_df, "visitor_id") == {("first",), ("second",)}


def test_archiving_retains_snapshots_required_by_star_schema(
    spark, awkward_dir, tmp_path
):
    first_run_rows, rerun_rows = (
        collect_tuples(archive_superseded_snapshots(spark, awkward_dir, str(tmp_path)))
        for _ in range(2)
    )
    assert first_run_rows == rerun_rows
    assert {(reason, archived) for _, _, reason, archived in first_run_rows} >= {
        ("latest", False),
        ("superseded", True),
    }
    store = TableStore(spark, str(tmp_path))
    feeds = read_feeds(spark, awkward_dir)
    live_dfs = {
        feed: store.read(table) for feed, table in snapshot_archive.LIVE_TABLES.items()
    }
    assert len(first_run_rows) == sum(df.count() for df in feeds[1:])
    assert_same_rows(
        collect_rows(dim_media(live_dfs["media_metadata"], live_dfs["media_stats"])),
        query_duckdb(load_spec("dim_media"), awkward_dir),
    )
    fact_df = fact_media_engagement(
        feeds.events, live_dfs["media_stats"], live_dfs["media_engagement"]
    )
    assert_same_rows(
        collect_rows(fact_df),
        query_duckdb(load_spec("fact_media_engagement"), awkward_dir),
    )


def test_refresh_from_parsed_tables_builds_expected_star(spark, tmp_path):
    raw_files.parse_raw_files(
        spark, write_raw_zone(tmp_path / "in"), str(tmp_path / "parsed")
    )
    refresh_star(spark, str(tmp_path / "parsed"))
    assert_expected_star(spark)


def test_refresh_from_compacted_files_and_landed_responses_builds_expected_star(
    spark, tmp_path
):
    name = "media_stats/aaa1_2025-06-19T06-00-00.json"
    raw_dir = write_raw_zone(tmp_path / "in")
    zone_dir = str(tmp_path / "zone")
    (tmp_path / "in/raw" / name).write_text('{"play_count": -1}')
    raw_files.compact_raw_zone(spark, raw_dir, zone_dir)

    response = {"run_id": 1, "feed": "media_stats", "media_id": "aaa1", "status": 200}
    response |= {
        "fetched_at": parse_utc("2025-06-19T06:00:00"),
        "body": json.dumps(RAW_ZONE[name]),
    }
    land_media_snapshots(
        spark, write_tables(tmp_path / "captures", api_responses=[response]), zone_dir
    )
    refresh_warehouse(spark, zone_dir)
    assert_expected_star(spark)
    assert read_raw_files(spark, zone_dir).count() == len(RAW_ZONE)


def test_interrupted_refresh_is_not_published_and_resumes(spark, awkward_dir, tmp_path):
    store, baseline_store = (
        TableStore(spark, str(tmp_path / name)) for name in ("stopped", "unbroken")
    )
    feeds = read_feeds(spark, awkward_dir)
    initial_feeds = feeds._replace(
        events=feeds.events.filter("source_file < 'all_events_2025-04'"),
        stats=feeds.stats.filter("source_file < 'b'"),
    )
    initial_table_rows = [
        collect_rows(table_df) for table_df in warehouse.refresh(store, initial_feeds)
    ]

    def interrupt_refresh(table_name: str) -> None:
        raise InterruptedError(table_name)

    with pytest.raises(InterruptedError, match="dim_media"):
        warehouse.refresh(store, feeds, "night", on_written=interrupt_refresh)
    for table_df, rows in zip(warehouse.read_star(store), initial_table_rows):
        assert_same_rows(collect_rows(table_df), rows)

    # dim_media was already written, so the resumed refresh must not read the metadata again.
    unreadable_metadata_feeds = feeds._replace(
        metadata=feeds.metadata.filter(F.raise_error("read again").isNull())
    )
    for resumed_df, baseline_df in zip(
        warehouse.refresh(store, unreadable_metadata_feeds, "night"),
        warehouse.refresh(baseline_store, feeds),
    ):
        assert_same_rows(collect_rows(resumed_df), collect_rows(baseline_df))
    warehouse.refresh(store, unreadable_metadata_feeds, "night")
    assert store.release().number == 2


def test_star_checks_count_data_quality_violations(spark):
    media_df = make_df(spark, warehouse.DIM_MEDIA.schema, [{"media_id": "a"}] * 3)
    visitors_df = make_df(spark, warehouse.DIM_VISITOR.schema, [{}, {}])
    fact_df = make_df(
        spark,
        warehouse.FACT.schema,
        [{"play_count": 1}] * 2
        + [{"media_id": "b", "visitor_id": "v", "date": JUNE_18, "play_count": 1}],
    )
    events_df = make_df(
        spark,
        "view_events",
        [
            {"percent_viewed": percent_viewed}
            for percent_viewed in (-0.1, 0, 1, 1.1, None, None, None)
        ],
    )
    assert dict(
        collect_tuples(star_checks(media_df, visitors_df, fact_df, events_df))
    ) == {
        "duplicate_media": 2,
        "duplicate_visitor": 1,
        "duplicate_fact": 1,
        "null_media": 2,
        "null_visitor": 2,
        "null_date": 2,
        "orphan_media": 1,
        "orphan_visitor": 1,
        "share_out_of_range": 2,
        "play_count_gap": 4,
    }


def test_fact_supports_single_file_output_and_is_fully_overwritten(
    spark, awkward_dir, empty_dir, tmp_path
):
    fact_df = tables.build_fact_media_engagement(
        spark, awkward_dir, str(tmp_path), single_file=True
    )
    assert len(fact_df.inputFiles()) == 1
    assert fact_df.schema == make_df(spark, warehouse.FACT.schema, []).schema
    assert tables.build_fact_media_engagement(spark, empty_dir, str(tmp_path)).isEmpty()


def test_fact_can_be_partitioned_by_date(spark, awkward_dir, tmp_path):
    fact_df = tables.build_fact_media_engagement(
        spark, awkward_dir, str(tmp_path), partition_by_date=True
    )
    assert all("/date=" in file for file in fact_df.inputFiles())
    assert_same_rows(
        collect_rows(fact_df),
        query_duckdb(load_spec("fact_media_engagement"), awkward_dir),
    )


def test_quarantine_preserves_all_file_contents(spark, awkward_dir, tmp_path):
    quarantined_df = raw_files.quarantine_raw_files(spark, awkward_dir, str(tmp_path))
    stored_df = spark.read.parquet(str(tmp_path / "raw_files"))
    assert collect_tuples(stored_df, "path", "body") == collect_tuples(
        read_raw_files(spark, awkward_dir), "path", "body"
    )
    assert collect_tuples(
        stored_df.filter("verdict = 'quarantined'"), "path", "reason"
    ) == collect_tuples(quarantined_df, "path", "reason")


def test_repeated_compaction_does_not_duplicate_files(spark, tmp_path):
    output_dir = str(tmp_path / "packed")
    raw_files.compact_raw_zone(
        spark, write_raw_zone(tmp_path / "first", without="events"), output_dir
    )
    compacted_df = raw_files.compact_raw_zone(
        spark, write_raw_zone(tmp_path / "second", without="media_metadata"), output_dir
    )
    assert {
        path: json.loads(body)
        for path, body in collect_tuples(compacted_df, "path", "body")
    } == {f"raw/{name}": payload for name, payload in RAW_ZONE.items()}
    assert len(compacted_df.inputFiles()) < len(RAW_ZONE)


def test_stats_json_export_round_trips(spark, data_dir):
    exported_rows = collect_rows(raw_files.export_stats_json(spark, data_dir))
    expected_by_file = {
        row.pop("source_file"): row
        for row in collect_rows(read_feeds(spark, data_dir).stats)
    }
    assert len(exported_rows) == len(expected_by_file)
    for row in exported_rows:
        source_file = row.pop("source_file")
        body = row.pop("body")
        assert row == json.loads(body) == expected_by_file[source_file]
        assert "\n" not in body
