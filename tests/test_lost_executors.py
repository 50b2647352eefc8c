"""Multi-step jobs must tolerate losing executor state between steps."""

from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from reelmart.plans import audience_reports, incremental, ingestion
from reelmart.specs import load_spec
from tests.support import assert_same_rows, query_duckdb, collect_rows
from tests.test_raw_sync import BEST_ASSET_FILE, FIRST_EVENTS_FILE, RawFolder


@pytest.fixture(autouse=True)
def lose_executors_around_each_write(spark, monkeypatch):
    """Simulate executor loss by dropping all shuffle output and cached blocks around Parquet writes."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    original_write = DataFrameWriter.parquet
    write_lock = Lock()

    def simulate_executor_loss() -> None:
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in spark._jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    def write_with_executor_loss(*args) -> None:
        with write_lock:
            simulate_executor_loss()
            original_write(*args)
            simulate_executor_loss()

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (audience_reports.visitor_households, "households"),
        (audience_reports.media_pagerank, "media_pagerank"),
    ],
)
def test_iterative_jobs_tolerate_executor_loss(spark, awkward_dir, job, statement):
    assert_same_rows(
        collect_rows(job(spark, awkward_dir)),
        query_duckdb(load_spec(statement), awkward_dir),
    )


def test_merge_tolerates_executor_loss(spark, awkward_dir, tmp_path):
    for upper_bound in ("all_events_2025-04-14", None):
        fact_df = incremental.merge_fact_increment(
            spark, awkward_dir, str(tmp_path), files_before=upper_bound
        )
    expected = query_duckdb(load_spec("fact_media_engagement"), awkward_dir)
    assert_same_rows(collect_rows(fact_df.drop("change")), expected)


def test_sync_with_replaced_files_tolerates_executor_loss(spark, tmp_path):
    raw_folder = RawFolder(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    incremental.sync_raw_zone(spark, raw_folder.path, output_dir)
    raw_folder.write({BEST_ASSET_FILE: None, FIRST_EVENTS_FILE: None})
    raw_folder.assert_gives(
        incremental.sync_raw_zone(spark, raw_folder.path, output_dir)
    )


def test_landing_into_populated_raw_zone_tolerates_executor_loss(
    spark, awkward_dir, tmp_path
):
    ingestion.land_media_snapshots(spark, awkward_dir, str(tmp_path))
    events_df = ingestion.land_event_batches(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        collect_rows(events_df), query_duckdb(load_spec("landed_events"), awkward_dir)
    )
