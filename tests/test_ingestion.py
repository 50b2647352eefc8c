"""Raw zone ingestion: reruns, interruptions, file name collisions and limits. Payloads are synthetic."""

import json

import pytest

from reelmart.operators import pages, polling, responses
from reelmart.plans import ingestion
from reelmart.plans.warehouse import captures_to_report
from reelmart.sources import raw_zone
from reelmart.sources.inputs import read_tables
from reelmart.sources.store import Load, TableStore
from reelmart.specs import load_spec
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    collect_rows,
    spoil,
    collect_tuples,
    parse_utc,
    write_tables,
)

ZONE_TABLES = (raw_zone.PAYLOADS, raw_zone.REJECTS, raw_zone.RUN_LOG)


def make_response(
    run_id: int, seconds: str, status: int | None = 200, body: str | None = '{"a": 1}'
) -> dict:
    fetched_at = parse_utc(f"2025-06-02T10:00:{seconds}")
    return {
        "run_id": run_id,
        "feed": "media_stats",
        "media_id": "aaa1",
        "fetched_at": fetched_at,
        "status": status,
        "body": body,
    }


def page(run_id: int, page_number: int, events: list[dict]) -> dict:
    return {
        "run_id": run_id,
        "page": page_number,
        "fetched_at": parse_utc("2025-06-02T10:00:00"),
        "status": 200,
        "body": json.dumps(events),
    }


def test_ingestion_is_idempotent(spark, awkward_dir, tmp_path):
    store = TableStore(spark, str(tmp_path))
    ingestion.ingest_poll_runs(spark, awkward_dir, str(tmp_path))
    initial_rows = [collect_rows(store.read(table)) for table in ZONE_TABLES]
    ingestion.ingest_poll_runs(spark, awkward_dir, str(tmp_path))
    for table, rows in zip(ZONE_TABLES, initial_rows):
        assert rows
        assert_same_rows(collect_rows(store.read(table)), rows)


@pytest.mark.parametrize("stopped_stage", [1, 2])
def test_daily_job_recovers_after_interruption(
    spark, awkward_dir, tmp_path, monkeypatch, stopped_stage
):
    original_publish, publish_calls = Load.publish, []

    def publish_or_fail(load: Load) -> None:
        publish_calls.append(load)
        if len(publish_calls) == stopped_stage:
            raise InterruptedError
        original_publish(load)

    monkeypatch.setattr(Load, "publish", publish_or_fail)
    with pytest.raises(InterruptedError):
        captures_to_report(spark, awkward_dir, str(tmp_path), refresh_id="night")
    report_df = captures_to_report(
        spark, awkward_dir, str(tmp_path), refresh_id="night"
    )
    assert_same_rows(
        collect_rows(report_df),
        query_duckdb(load_spec("captured_media_summary"), awkward_dir),
    )


def test_file_name_collision_keeps_latest_response_regardless_of_arrival_order(
    spark, tmp_path
):
    zone_dir = str(tmp_path / "zone")
    api_responses = [
        make_response(9, "00.2"),
        make_response(1, "00.7", body='{"winner": true}'),
        make_response(8, "00.5"),
        make_response(7, "00.9", 500),
    ]
    for i, response in enumerate(api_responses):
        landed_df = ingestion.land_media_snapshots(
            spark, write_tables(tmp_path / str(i), api_responses=[response]), zone_dir
        )
    assert collect_tuples(landed_df, "source_file", "body") == {
        ("aaa1_2025-06-02T10-00-00.json", '{"winner": true}')
    }
    assert collect_tuples(
        TableStore(spark, zone_dir).read(raw_zone.REJECTS),
        "run_id",
        "status",
        "outcome",
    ) == {(7, 500, "bad_status")}


def test_event_limit_truncates_mid_page_and_preserves_unknown_fields(spark):
    events = [
        {
            "event_key": str(i),
            "agent": {"tags": ["a,b", None]},
            "big": 10**30,
            "note": "é\n",
        }
        for i in range(9)
    ]
    pages_df = make_df(
        spark,
        "event_pages",
        [page(1, 3, events[6:]), page(1, 1, events[:3]), page(1, 2, events[3:6])],
    )
    (batch,) = collect_rows(pages.build_event_batches(pages_df, event_limit=5))
    assert json.loads(batch["body"]) == events[:5]
    with pytest.raises(ValueError):
        pages.build_event_batches(pages_df, event_limit=0)


def test_keeps_one_batch_per_run_across_new_pages_and_limit_changes(spark, tmp_path):
    events = [{"event_key": str(i)} for i in range(6)]
    first_page = page(1, 1, events[:3])
    second_page = page(1, 2, events[3:])
    second_page["fetched_at"] = parse_utc("2025-06-03T00:00:01")

    def land_pages(
        dir_name: str, event_pages: list[dict], event_limit: int | None
    ) -> set[tuple]:
        data_dir = write_tables(tmp_path / dir_name, event_pages=event_pages)
        landed_df = ingestion.land_event_batches(
            spark, data_dir, str(tmp_path / "zone"), event_limit=event_limit
        )
        return collect_tuples(landed_df.groupBy("source_file").count())

    final_name = "all_events_2025-06-03T00-00-01.json"
    assert land_pages("early", [first_page], 100) == {
        ("all_events_2025-06-02T10-00-00.json", 3)
    }
    assert land_pages("cut", [first_page, second_page], 2) == {(final_name, 2)}
    assert land_pages("whole", [first_page, second_page], None) == {(final_name, 6)}
    assert land_pages("stale", [first_page], None) == {(final_name, 6)}


def test_returned_run_log_contains_only_input_runs(spark, tmp_path):
    for run_id in (1, 2):
        run = {
            "run_id": run_id,
            "started_at": parse_utc("2025-06-02T10:00:00"),
            "media_ids": "a",
        }
        data_dir = write_tables(tmp_path / str(run_id), poll_runs=[run])
        run_log_df = ingestion.ingest_poll_runs(spark, data_dir, str(tmp_path / "zone"))
    assert collect_tuples(run_log_df, "run_id") == {(2,)}


def test_landing_and_logging_reuse_cached_body_validation(spark, awkward_dir):
    runs_df, *capture_dfs = read_tables(
        spark, awkward_dir, "poll_runs", "api_responses", "event_pages"
    )
    with raw_zone.judged(*capture_dfs) as (responses_df, pages_df):
        for df in (
            polling.run_log(runs_df, responses_df, pages_df),
            responses.get_accepted_responses(responses_df),
            responses.rejected_responses(responses_df),
            pages.build_event_batches(pages_df),
        ):
            leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
            node_names = [leaves.apply(i).nodeName() for i in range(leaves.size())]
            uncached_indices = [
                i
                for i, node_name in enumerate(node_names)
                if node_name != "InMemoryRelation"
            ]
            assert not any(
                "body" in leaves.apply(i).schema().names() for i in uncached_indices
            )


def test_sequence_numbers_are_contiguous_across_page_blocks(spark):
    pages_df = (
        spark.range(1, 25_001)
        .filter("id <> 23456")
        .selectExpr(
            "1L AS run_id", "int(id) AS page", "200 AS status", "'[{}, {}]' AS body"
        )
    )
    summary_df = pages.explode_page_events(pages_df).selectExpr(
        "count(*)", "count_if(seq = 2 * page - 1 + pos)", "max(page)"
    )
    assert collect_tuples(summary_df) == {(46_910, 46_910, 23_455)}


def test_superseded_batch_is_restored_when_file_name_no_longer_collides(
    spark, tmp_path
):
    def land_pages(dir_name: str, *event_pages: dict) -> set[tuple]:
        data_dir = write_tables(tmp_path / dir_name, event_pages=list(event_pages))
        landed_df = ingestion.land_event_batches(
            spark, data_dir, str(tmp_path / "zone")
        )
        return collect_tuples(landed_df.groupBy("run_id", "source_file").count())

    run1_page, run2_page = (page(run_id, 1, [{"event_key": "k"}]) for run_id in (1, 2))
    late_page = page(2, 2, [{"event_key": "l"}]) | {
        "fetched_at": parse_utc("2025-06-05T00:00:00")
    }
    colliding_name = "all_events_2025-06-02T10-00-00.json"
    assert land_pages("both", run1_page, run2_page) == {(2, colliding_name, 1)}
    assert land_pages("more", run2_page, late_page) == {
        (1, colliding_name, 1),
        (2, "all_events_2025-06-05T00-00-00.json", 2),
    }


def test_daily_job_does_not_reread_earlier_payloads(spark, tmp_path):
    def run_daily_job(day: int) -> set[tuple]:
        overrides = {"fetched_at": parse_utc(f"2025-06-0{day}T10:00:00")}
        data_dir = write_tables(
            tmp_path / str(day),
            api_responses=[make_response(day, "00") | overrides],
            event_pages=[page(day, 1, [{"media_id": "aaa1"}]) | overrides],
        )
        report_df = captures_to_report(spark, data_dir, str(tmp_path / "out"))
        return collect_tuples(report_df, "media_id", "plays")

    assert run_daily_job(2) == {("aaa1", 1)}
    spoil(*tmp_path.glob("out/raw_zone/payloads/*/*/*/*.parquet"))
    assert run_daily_job(3) == {("aaa1", 2)}
    landed_df = raw_zone.read_landed_files(
        TableStore(spark, str(tmp_path / "out/raw_zone"))
    )
    assert "Aggregate" not in landed_df._jdf.queryExecution().optimizedPlan().toString()
