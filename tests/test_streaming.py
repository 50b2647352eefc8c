"""Streams give the batch answer, whatever the order of arrival and wherever they are stopped."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from reelmart.sources.store import Load, TableStore
from reelmart.specs import load_spec
from reelmart.streaming import activity, captures, star
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_input_file,
    assert_same_rows,
    query_duckdb,
    collect_rows,
    collect_tuples,
    parse_utc,
    write_tables,
)

STREAMS = [
    (star.stream_daily_fact, ["view_events"], "fact_media_engagement"),
    (star.stream_dim_visitor, ["view_events"], "dim_visitor"),
    (star.stream_latest_stats, ["media_stats"], "latest_stats"),
    (captures.stream_route_responses, ["api_responses"], "routed_responses"),
    (
        captures.stream_pair_snapshots,
        ["media_stats", "media_engagement"],
        "snapshot_pairs",
    ),
    (activity.stream_unique_events, ["view_events"], "unique_events"),
    (activity.stream_channel_activity, ["view_events"], "channel_activity"),
    (activity.stream_visitor_sessions, ["view_events"], "session_spans"),
]


def inject_batch_failure(monkeypatch, batch: int, *, published: bool) -> None:
    """Make a stream fail once, just before or just after it publishes a batch."""
    publish, stops = Load.publish, [str(batch)]

    def publish_and_stop(load: Load) -> None:
        if stops != [load.run_id]:
            return publish(load)
        stops.clear()
        if published:
            publish(load)
        raise InterruptedError

    monkeypatch.setattr(Load, "publish", publish_and_stop)


@pytest.mark.parametrize(
    ("job", "streamed", "statement"),
    STREAMS,
    ids=[job.__name__ for job, _, _ in STREAMS],
)
def test_shuffled_files_and_stops_give_the_batch_answer(
    spark, tmp_path, monkeypatch, job, streamed, statement
):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    tables = generate_edge_case_tables(seed=2)
    write_tables(
        data_dir,
        **{name: rows for name, rows in tables.items() if name not in streamed},
    )
    for name in streamed:
        random.Random(name).shuffle(tables[name])

    def deliver(part: int) -> None:
        for name in streamed:
            add_input_file(data_dir, name, tables[name][part::3])

    deliver(0)
    inject_batch_failure(monkeypatch, 1, published=True)
    with pytest.raises(StreamingQueryException):
        job(spark, str(data_dir), output_dir, files_per_batch=1)
    deliver(1)
    deliver(2)
    inject_batch_failure(monkeypatch, 2, published=False)
    with pytest.raises(StreamingQueryException):
        job(spark, str(data_dir), output_dir, files_per_batch=1)

    actual, expected = (
        collect_rows(job(spark, str(data_dir), output_dir, files_per_batch=1)),
        query_duckdb(load_spec(statement), data_dir),
    )
    if job is activity.stream_unique_events:
        copies = {
            tuple(row[name] for name in actual[0]) for row in tables["view_events"]
        }
        assert {tuple(row.values()) for row in actual} <= copies
        actual, expected = (
            [{**row, "percent_viewed": None} for row in rows]
            for rows in (actual, expected)
        )
    assert_same_rows(actual, expected)


def test_a_late_file_bridges_sessions_over_several_days(spark, tmp_path):
    def deliver(*times: str):
        add_input_file(
            tmp_path,
            "view_events",
            [{"visitor_key": "kiosk", "received_at": time} for time in times],
        )
        return activity.stream_visitor_sessions(
            spark, str(tmp_path), str(tmp_path / "out")
        )

    non_stop = [
        f"2025-04-{day:02d}T{hour:02d}:{minute}"
        for day in (2, 3, 4, 5)
        for hour in range(24)
        for minute in ("10", "40")
    ]
    assert deliver("2025-04-01T23:20", *non_stop).count() == 2

    add_input_file(
        tmp_path,
        "view_events",
        [{"visitor_key": "kiosk", "received_at": "2025-04-01T23:50"}],
    )
    os.utime(max((tmp_path / "view_events.parquet").iterdir()), (0, 10**9))
    assert collect_tuples(deliver(), "session_start", "session_end", "plays") == {
        (
            parse_utc("2025-04-01T23:20"),
            parse_utc("2025-04-05T23:40"),
            len(non_stop) + 2,
        )
    }


def test_a_partner_from_after_midnight_replaces_the_unpaired_row(spark, tmp_path):
    data_dir = tmp_path / "in"
    output_dir = str(tmp_path / "out")
    stats_file = "a_2025-04-01T23-59-30.json"
    partner = "a_2025-04-02T00-00-30.json"
    write_tables(data_dir, media_stats=[{"source_file": stats_file}])
    assert collect_tuples(
        captures.stream_pair_snapshots(spark, str(data_dir), output_dir),
        "stats_file",
        "engagement_file",
    ) == {(stats_file, None)}
    add_input_file(
        data_dir,
        "media_engagement",
        [{"source_file": partner}, {"source_file": "a_2025-04-02T00-00-31.json"}],
    )
    assert collect_tuples(
        captures.stream_pair_snapshots(spark, str(data_dir), output_dir),
        "stats_file",
        "engagement_file",
    ) == {(stats_file, partner)}


def test_very_late_and_untimed_events_are_set_aside(spark, tmp_path):
    times = ["2025-04-01T00:00:00Z", "2025-03-31T23:59:59Z", "junk"]
    events = [
        {"source_file": "all_events_2025-04-08T00-00-00.json", "received_at": time}
        for time in times
    ]
    periods = activity.stream_channel_activity(
        spark, write_tables(tmp_path / "in", view_events=events), str(tmp_path / "out")
    )
    assert [row["plays"] for row in collect_rows(periods)] == [1, 1, 1, 1]
    set_aside = TableStore(spark, str(tmp_path / "out")).read(
        activity.QUARANTINED_EVENTS
    )
    assert collect_tuples(set_aside, "received_at", "reason") == {
        (times[1], "too_late"),
        ("junk", "unreadable_time"),
    }
