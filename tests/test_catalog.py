"""Tests that catalog tables are updated atomically after every load, without copying data."""

from datetime import date

import pytest
from pyspark.sql import SparkSession

from reelmart.plans import incremental
from reelmart.plans.warehouse import refresh_star
from reelmart.sources import catalog, increments, warehouse
from reelmart.sources.store import TableStore
from reelmart.specs import load_spec
from reelmart.streaming.star import stream_daily_fact
from tests.awkward import generate_edge_case_tables
from tests.support import (
    add_input_file,
    assert_same_rows,
    query_duckdb,
    collect_rows,
    settings,
    count_shuffled_rows,
    spoil,
    collect_tuples,
    make_view_event,
    write_tables,
)


def test_every_load_type_is_visible_to_another_session(spark, tmp_path):
    tables = generate_edge_case_tables()
    out = str(tmp_path / "out")
    reader_session = spark.newSession()
    events = tables.pop("view_events")
    stats = tables.pop("media_stats")
    source_files = sorted({row["source_file"] for row in events})
    initial_batch, merge_batch, stream_batch = (
        [row for row in events if row["source_file"] in source_files[n::3]]
        for n in range(3)
    )
    data_dir = write_tables(
        tmp_path / "in", view_events=initial_batch, media_stats=stats[::2], **tables
    )

    def assert_up_to_date(*table_names: str) -> None:
        for name in table_names:
            catalog_df = reader_session.sql(f"SELECT * FROM every_load.{name}")
            assert_same_rows(
                collect_rows(catalog_df), query_duckdb(load_spec(name), data_dir)
            )

    refresh_star(spark, data_dir, out, database="every_load")
    assert_up_to_date(*catalog.VIEWS)
    add_input_file(data_dir, "view_events", merge_batch)
    add_input_file(data_dir, "media_stats", stats[1::2])
    incremental.merge_fact_increment(spark, data_dir, out)
    assert_up_to_date(*catalog.VIEWS)
    add_input_file(data_dir, "view_events", stream_batch)
    incremental.upsert_dim_visitor(spark, data_dir, out)
    assert_up_to_date("dim_visitor")
    stream_daily_fact(spark, data_dir, out)
    assert_up_to_date(*catalog.VIEWS)
    upserted_df = incremental.upsert_dim_media(spark, data_dir, out).drop("change")
    assert collect_tuples(
        reader_session.table("every_load.dim_media")
    ) == collect_tuples(upserted_df)


def test_single_day_merge_writes_one_partition_and_limits_read_shuffle(spark, tmp_path):
    history = [
        make_view_event("1", f"2025-04-0{1 + n % 3}", f"v{n}", ip="old")
        for n in range(6000)
    ]
    data_dir = write_tables(tmp_path / "in", view_events=history)
    store = TableStore(spark, str(tmp_path / "out"))
    refresh_star(spark, data_dir, store.root.path, database="one_day")
    existing_files = set(tmp_path.glob("out/**/*.parquet"))
    add_input_file(
        data_dir, "view_events", [make_view_event("2", "2025-04-02", "v2", ip="new")]
    )
    incremental.merge_fact_increment(
        spark, data_dir, store.root.path, database="one_day"
    )

    new_files = set(tmp_path.glob("out/**/*.parquet")) - existing_files
    assert {file.parent.name for file in new_files if "date=" in str(file)} == {
        "date=2025-04-02"
    }
    assert spark.read.parquet(*map(str, new_files)).count() < 10
    visitors = increments.read_dim_visitor(store)
    plays = store.read(increments.DAILY_PLAYS)
    assert collect_tuples(visitors.filter("ip_address = 'new'"), "visitor_id") == {
        ("v2",)
    }
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        for df in (visitors, spark.table("one_day.dim_visitor"), plays):
            assert count_shuffled_rows(df) < 10


def test_catalog_reflects_merge_with_delta_compaction(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("reelmart.sources.store.MAX_DELTA_BYTES", 0)
    history = [
        make_view_event("1", f"2025-04-0{day}T09:00:00Z", ip="later") for day in (1, 2)
    ]
    data_dir = write_tables(tmp_path / "in", view_events=history)
    out = str(tmp_path / "out")
    refresh_star(spark, data_dir, out, database="folded")
    add_input_file(
        data_dir,
        "view_events",
        [make_view_event("2", "2025-04-01T08:00:00Z", ip="earlier")],
    )
    merged_df = incremental.merge_fact_increment(spark, data_dir, out)

    assert collect_tuples(merged_df, "play_count", "change") == {
        (2, "updated"),
        (1, "kept"),
    }
    for name in ("dim_visitor", "fact_media_engagement"):
        catalog_df = spark.table(f"folded.{name}")
        assert_same_rows(
            collect_rows(catalog_df), query_duckdb(load_spec(name), data_dir)
        )
    assert count_shuffled_rows(spark.table("folded.dim_visitor")) == 0


def test_interrupted_catalog_update_leaves_tables_consistent(
    spark, tmp_path, monkeypatch
):
    data_dir = write_tables(
        tmp_path / "in", view_events=[make_view_event("1", "2025-04-01")]
    )
    out = str(tmp_path / "out")
    date_range = {"first": date(2025, 4, 1), "last": date(2025, 4, 2)}
    refresh_star(spark, data_dir, out, database="stopped")
    add_input_file(
        data_dir,
        "view_events",
        [make_view_event("2", f"2025-04-0{day}") for day in (1, 2)],
    )
    original_sql, observed = SparkSession.sql, []

    def get_total_plays() -> int:
        return original_sql(
            spark, "SELECT sum(play_count) FROM stopped.fact_media_engagement"
        ).first()[0]

    def patched_sql(session, statement: str, *args):
        if (
            statement.startswith("ALTER VIEW `stopped`.current_star")
            and "stop" not in observed
        ):
            observed.append("stop")
            raise InterruptedError
        result = original_sql(session, statement, *args)
        if statement.startswith("ALTER"):
            observed.append(get_total_plays())
        return result

    monkeypatch.setattr(SparkSession, "sql", patched_sql)
    with pytest.raises(InterruptedError):
        incremental.backfill_fact_dates(spark, data_dir, out, **date_range)
    assert get_total_plays() == 1
    incremental.merge_fact_increment(spark, data_dir, out)
    assert set(observed) == {1, "stop", 3} and get_total_plays() == 3


def test_query_never_joins_tables_from_different_loads(spark, tmp_path, monkeypatch):
    old_dir, new_dir = (
        write_tables(
            tmp_path / visitor,
            view_events=[make_view_event("1", "2025-04-01", visitor)],
        )
        for visitor in ("old", "new")
    )
    refresh_star(spark, old_dir, str(tmp_path / "out"), database="at_once")
    original_sql, observed = SparkSession.sql, set()
    join_query = """SELECT f.visitor_id AS in_fact, v.visitor_id AS in_dimension
        FROM at_once.fact_media_engagement f FULL JOIN at_once.dim_visitor v USING (visitor_id)"""

    def patched_sql(session, statement: str, *args):
        result = original_sql(session, statement, *args)
        if statement.startswith("ALTER"):
            observed.update(collect_tuples(original_sql(spark, join_query)))
        return result

    monkeypatch.setattr(SparkSession, "sql", patched_sql)
    refresh_star(spark, new_dir, str(tmp_path / "out"))
    assert observed == {("old", "old"), ("new", "new")}


def test_query_prunes_unused_tables_partitions_and_columns(spark, tmp_path):
    events = [make_view_event("1", f"2025-04-0{day}", f"v{day}") for day in (1, 2)]
    data_dir = write_tables(tmp_path / "in", view_events=events)
    refresh_star(spark, data_dir, str(tmp_path / "out"), database="pruned")
    for pruned_glob in (
        "visitor_state/*",
        "media_state/*",
        "daily_plays/*/date=2025-04-01",
    ):
        spoil(*tmp_path.glob(f"out/{pruned_glob}/*.parquet"))
    day_df = spark.sql(
        "SELECT visitor_id FROM pruned.fact_media_engagement WHERE date = '2025-04-02'"
    )
    assert collect_tuples(day_df) == {("v2",)}
    plan = day_df._jdf.queryExecution().executedPlan().toString()
    assert "share_sum" not in plan and "visitor_state" not in plan


def test_expired_release_partitions_are_dropped_from_catalog(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(catalog, "KEPT_RELEASES", 1)
    data_dir = write_tables(tmp_path / "in", view_events=[make_view_event("1", "junk")])
    for _ in range(3):
        refresh_star(spark, data_dir, str(tmp_path / "out"), database="tidy")
    (external_table,) = (
        t.name for t in spark.catalog.listTables("tidy") if "daily_plays" in t.name
    )
    assert spark.sql(f"SHOW PARTITIONS tidy.{external_table}").count() == 2
    assert len(list(tmp_path.glob("out/daily_plays/*/*/*.parquet"))) == 3
    assert collect_tuples(
        spark.table("tidy.fact_media_engagement"), "date", "play_count"
    ) == {(None, 1)}


def test_unbuilt_table_is_not_registered(spark, tmp_path, caplog):
    data_dir = write_tables(tmp_path, view_events=[make_view_event("1", "2025-04-01")])
    incremental.merge_fact_increment(spark, data_dir, database="partial")
    registered = [
        spark.catalog.tableExists(f"partial.{table.name}")
        for table in warehouse.STAR_TABLES
    ]
    assert registered == [False, False, True]
    assert "has no dim_media and no dim_visitor yet" in caplog.text


def test_table_built_later_is_registered_in_existing_database(spark, tmp_path):
    data_dir = write_tables(
        tmp_path / "in", view_events=[make_view_event("1", "2025-04-01")]
    )
    incremental.merge_fact_increment(
        spark, data_dir, str(tmp_path / "out"), database="growing"
    )
    incremental.upsert_dim_visitor(spark, data_dir, str(tmp_path / "out"))
    assert collect_tuples(spark.table("growing.dim_visitor"), "visitor_id") == {("v",)}
