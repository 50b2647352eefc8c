"""Tests for the table store: atomic releases, partition-level updates and resumable loads."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmart import scratch
from reelmart.sources.store import Table, TableStore
from tests.support import make_df, settings, count_shuffled_rows, collect_tuples

DAYS = Table("days", "value int, day date", partition_by=("day",))
NOTES = Table("notes", "value int")
COUNTS = Table(
    "counts",
    "key long, n long, day date",
    partition_by=("day",),
    fold=lambda df: df.groupBy("key", "day").agg(F.sum("n").alias("n")),
    keys=("key", "day"),
)
MONDAY = date(2025, 3, 3)
TUESDAY = date(2025, 3, 4)


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path / "a store"))


def days(spark, *rows: tuple):
    return make_df(
        spark, DAYS.schema, [{"value": value, "day": day} for value, day in rows]
    )


def test_unwritten_table_is_empty(store):
    assert store.read(DAYS).columns == ["value", "day"]
    assert store.read(DAYS).isEmpty()


def test_replace_overwrites_only_specified_partitions(spark, store):
    with store.load("test") as load:
        load.replace(DAYS, days(spark, (1, MONDAY), (2, TUESDAY), (3, None)))
    monday_files = store.read(DAYS, [MONDAY]).inputFiles()
    with store.load("test") as load:
        load.replace(DAYS, days(spark, (4, None)), [TUESDAY, None])
    assert collect_tuples(store.read(DAYS)) == {(1, MONDAY), (4, None)}
    assert store.read(DAYS, [MONDAY]).inputFiles() == monday_files


def test_failed_load_publishes_no_tables(spark, store):
    with store.load("test") as load:
        load.replace(NOTES, days(spark, (1, None)))
    with pytest.raises(InterruptedError), store.load("test") as load:
        load.replace(NOTES, days(spark, (2, None)))
        load.append(DAYS, days(spark, (2, MONDAY)))
        assert collect_tuples(load.read(NOTES)) == {(2,)}
        raise InterruptedError
    assert collect_tuples(store.read(NOTES)) == {(1,)}
    assert store.read(DAYS).isEmpty()


def test_resumed_load_rewrites_only_incomplete_tables(spark, store, tmp_path):
    with pytest.raises(InterruptedError), store.load("test", "night") as load:
        load.replace(NOTES, days(spark, (1, None)))
        load.replace(DAYS, days(spark, (1, MONDAY)))
        raise InterruptedError
    # Remove the _SUCCESS marker to simulate an interrupted write.
    (marker,) = Path(tmp_path).glob("*/days/load=*/_SUCCESS")
    marker.unlink()

    with store.load("test", "night") as load:
        load.replace(
            NOTES,
            days(spark, (1, None)).withColumn("value", F.raise_error("computed again")),
        )
        load.replace(DAYS, days(spark, (2, TUESDAY)))
    assert collect_tuples(store.read(NOTES)) == {(1,)}
    assert collect_tuples(store.read(DAYS)) == {(2, TUESDAY)}
    assert store.has_published("test", "night")
    assert store.unused_paths() == []


def test_read_snapshot_is_isolated_from_later_loads(spark, store):
    with store.load("test") as load:
        load.replace(NOTES, days(spark, (1, None)))
    snapshot_df = store.read(NOTES)
    with store.load("test") as load:
        load.replace(NOTES, days(spark, (2, None)))
    assert collect_tuples(snapshot_df) == {(1,)}


def test_only_one_concurrent_load_publishes(spark, store):
    with pytest.raises(FileExistsError), store.load("slow") as slow_load:
        slow_load.replace(NOTES, days(spark, (1, None)))
        with store.load("quick") as quick_load:
            quick_load.replace(NOTES, days(spark, (2, None)))
    assert collect_tuples(store.read(NOTES)) == {(2,)}


def test_repeated_appends_trigger_partition_compaction(spark, store, monkeypatch):
    monkeypatch.setattr("reelmart.sources.store.MAX_PIECES", 3)
    fragment_counts = []
    for value in range(5):
        with store.load("test") as load:
            load.append(DAYS, days(spark, (value, MONDAY)))
        fragment_counts.append(len(store.release().folders["days"]))
    assert fragment_counts == [1, 2, 3, 1, 2]
    assert collect_tuples(store.read(DAYS)) == {(value, MONDAY) for value in range(5)}


def test_unused_paths_match_superseded_paths(spark, store):
    with store.load("test", "a") as load:
        load.replace(DAYS, days(spark, (1, MONDAY), (2, TUESDAY)))
        load.replace(NOTES, days(spark, (1, None)))
    with store.load("test", "b") as load:
        load.replace(DAYS, days(spark, (3, TUESDAY)), [TUESDAY])
        load.replace(NOTES, days(spark, (2, None)))
    with store.load("test", "under-way") as load:
        load.replace(NOTES, days(spark, (3, None)))
        assert store.unused_paths() == [
            store.root / "_releases/000000001.json",
            store.root / f"days/load=000000001-test-a/day={TUESDAY}",
            store.root / "notes/load=000000001-test-a",
        ]


def test_rejects_path_traversal_in_run_id(store):
    with pytest.raises(ValueError), store.load("test", "../elsewhere"):
        pass


def test_intermediate_tables_are_materialized_in_shared_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        scratch.get_shared_dir(spark).removeprefix("file:") in file for file in files
    )


def test_shared_dir_falls_back_to_sql_warehouse_dir(spark, tmp_path):
    checkpoint_dirs = []
    context = SimpleNamespace(
        _jvm=spark._jvm,
        _jsc=spark._jsc,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: checkpoint_dirs[0] if checkpoint_dirs else None,
    )
    session = SimpleNamespace(
        conf={"spark.sql.warehouse.dir": str(tmp_path)}, sparkContext=context
    )
    assert scratch.get_shared_dir(session).startswith(f"file:{tmp_path}/scratch-")
    assert scratch.get_shared_dir(session) == checkpoint_dirs[0]


def test_partial_sums_merge_on_read_without_rewriting_large_fragment(
    spark, store, monkeypatch
):
    monkeypatch.setattr("reelmart.sources.store.MAX_PIECES", 3)
    sum_expr = F.sum("n").alias("n")
    totals = Table(
        "totals", "key long, n long", fold=lambda df: df.groupBy("key").agg(sum_expr)
    )
    with store.load("test") as load:
        load.append(
            totals, spark.range(0, 50_000, 1, 1).selectExpr("id AS key", "1L AS n")
        )
    (base_folder,) = store.release().folders["totals"]
    for _ in range(3):
        with store.load("test") as load:
            load.append(
                totals, spark.range(0, 2, 1, 1).selectExpr("id AS key", "1L AS n")
            )
    assert base_folder in store.release().folders["totals"]
    assert len(store.release().folders["totals"]) == 2
    assert collect_tuples(store.read(totals).filter("key < 3")) == {
        (0, 4),
        (1, 4),
        (2, 1),
    }


def test_latest_release_is_found_without_directory_listing(spark, store, monkeypatch):
    for value in range(3):
        with store.load("test") as load:
            load.replace(NOTES, days(spark, (value, None)))
    store.root.write_bytes("_releases/recent", b"")
    assert store.release().number == 3
    store.root.write_bytes("_releases/recent", b"1")
    monkeypatch.delattr("reelmart.sources.folders.Folder.glob")
    assert store.release().number == 3


def append_counts(store: TableStore, n_keys: int, day: date = MONDAY) -> None:
    counts_df = store.spark.range(0, n_keys, 1, 1).selectExpr(
        "nullif(id, 1) AS key", "1L AS n"
    )
    with store.load("test") as load:
        load.append(COUNTS, counts_df.withColumn("day", F.lit(day)))


def test_largest_fragment_is_not_shuffled_regardless_of_append_order(spark, store):
    for n_keys in (2, 20_000, 3):
        append_counts(store, n_keys)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert count_shuffled_rows(store.read(COUNTS)) < 20
    counts = dict(collect_tuples(store.read(COUNTS), "key", "n"))
    assert (len(counts), counts[0], counts[None], counts[2], counts[3]) == (
        20_000,
        3,
        3,
        2,
        1,
    )


def test_hash_collisions_with_changed_key_preserve_values(store, monkeypatch):
    monkeypatch.setattr("reelmart.operators.keyed.KEY_SLOTS", 4)
    for n_keys in (50, 1):
        append_counts(store, n_keys)
    assert collect_tuples(store.read(COUNTS).groupBy("n").count()) == {(1, 49), (2, 1)}


def test_few_unchanged_rows_are_shuffled_when_changed_keys_exceed_slots(
    spark, store, monkeypatch
):
    monkeypatch.setattr("reelmart.operators.keyed.KEY_SLOTS", 128)
    for n_keys in (50_000, 500):
        append_counts(store, n_keys)
    # Allow for each changed key in both fragments, the filter's slots, and 1% false positives.
    assert count_shuffled_rows(store.read(COUNTS)) < 2 * 500 + 128 + 500
    assert collect_tuples(store.read(COUNTS).groupBy("n").count()) == {
        (1, 49_500),
        (2, 500),
    }


def test_saturated_key_filter_does_not_affect_results(store, monkeypatch):
    monkeypatch.setattr("reelmart.operators.keyed.KEY_SLOTS", 1)
    for n_keys in (2_000, 200):
        append_counts(store, n_keys)
    assert collect_tuples(store.read(COUNTS).groupBy("n").count()) == {
        (1, 1_800),
        (2, 200),
    }


def test_load_compacts_large_deltas_without_rewriting_other_partitions(
    store, monkeypatch
):
    monkeypatch.setattr("reelmart.sources.store.MAX_DELTA_BYTES", 5_000)
    for n_keys, day in ((20_000, MONDAY), (20_000, TUESDAY), (2, TUESDAY)):
        append_counts(store, n_keys, day)
    before = store.release()
    append_counts(store, 10_000)

    assert store.release().changed_partitions(COUNTS, before) == {str(MONDAY)}
    assert count_shuffled_rows(store.read(COUNTS, [MONDAY])) == 0
    assert collect_tuples(store.read(COUNTS).groupBy("n").count()) == {
        (1, 29_998),
        (2, 10_002),
    }
    old, new, unchanged = (
        df.agg(F.sum("n")).first()[0] for df in store.compare(COUNTS, before)
    )
    assert (old, new, unchanged) == (20_000, 30_000, 20_002)
    assert len(store.old_versions()) == 2


def test_load_interrupted_during_compaction_does_not_double_count(
    store, tmp_path, monkeypatch
):
    monkeypatch.setattr("reelmart.sources.store.MAX_DELTA_BYTES", 0)
    append_counts(store, 1)
    with pytest.raises(InterruptedError), store.load("test", "night") as load:
        load.append(COUNTS, store.read(COUNTS))
        raise InterruptedError
    (marker,) = tmp_path.glob("*/counts/load=*.folded-*/_SUCCESS")
    marker.unlink()
    assert collect_tuples(store.read(COUNTS)) == {(0, 1, MONDAY)}

    with store.load("test", "night") as load:
        load.append(COUNTS, store.read(COUNTS))
    assert collect_tuples(store.read(COUNTS)) == {(0, 2, MONDAY)}


def test_inactive_partition_is_compacted_to_one_fragment(store, monkeypatch):
    monkeypatch.setattr("reelmart.sources.store.SETTLED_AFTER", 1)
    fragment_counts = []
    for day in (MONDAY, MONDAY, TUESDAY, TUESDAY):
        append_counts(store, 1, day)
        fragment_counts.append(len(store.release().folders_of(COUNTS, [MONDAY])))
    assert fragment_counts == [1, 2, 2, 1]
    assert collect_tuples(store.read(COUNTS)) == {(0, 2, MONDAY), (0, 2, TUESDAY)}


def test_expires_only_versions_written_by_same_run(spark, store):
    later_store = TableStore(spark, store.root.path)
    for run_id, writer in (
        ("earlier", store),
        ("own", later_store),
        ("current", later_store),
    ):
        with writer.load("test", run_id) as load:
            load.replace(NOTES, days(spark, (len(run_id), None)))
    later_store.expire_own_versions()
    assert later_store.old_versions() == ["notes/load=000000001-test-earlier"]
    assert collect_tuples(later_store.read(NOTES)) == {(7,)}


def test_temporary_table_is_deleted_on_context_exit(spark):
    with scratch.temporary(spark.range(3)) as temp_df:
        file = Path(temp_df.inputFiles()[0].removeprefix("file:"))
        assert temp_df.count() == 3 and file.exists()
    assert not file.parent.exists()
