"""Test helpers for building input data, running SQL queries and comparing rows."""

import math
import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelmart.schemas import INPUT_TABLES


def get_sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def parse_utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_arrow_table(schema: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a DDL schema. Missing columns default to null."""
    return pa.Table.from_pylist(rows, to_arrow_schema(StructType.fromDDL(schema)))


def make_df(spark: SparkSession, schema: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame from ``rows``. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        make_arrow_table(INPUT_TABLES.get(schema, schema), rows)
    )


def add_input_file(data_dir: Path | str, table: str, rows: list[dict]) -> None:
    """Append ``rows`` to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    pq.write_table(
        make_arrow_table(INPUT_TABLES[table], rows),
        table_dir / f"part-{part_number:03d}.parquet",
    )


def write_tables(data_dir: Path | str, **tables: list[dict]) -> str:
    """Append a file to every input table (empty for omitted tables) and return ``data_dir``."""
    for table in INPUT_TABLES:
        add_input_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def spoil(*files: Path) -> None:
    """Corrupt files while preserving size and timestamps, so a job fails if it reads them."""
    assert files
    for file in files:
        original_stat = file.stat()
        file.write_bytes(b"?" * original_stat.st_size)
        os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


def make_view_event(
    source_file: str, received_at: str, visitor: str | None = "v", **overrides
) -> dict:
    """Build a synthetic ``view_events`` row."""
    event = {"media_id": "a", "visitor_key": visitor, "received_at": received_at}
    return {"source_file": source_file, **event, **overrides}


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def count_in_subtree(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_in_subtree(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_in_subtree(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        node_rows = metric.get().value() if node_type == "ShuffleExchangeExec" else 0
        return node_rows + sum(
            count_in_subtree(node.children().apply(n))
            for n in range(node.children().size())
        )

    df.collect()
    return count_in_subtree(df._jdf.queryExecution().executedPlan())


@contextmanager
def shuffle_traffic(spark: SparkSession) -> Iterator[dict[str, int]]:
    """Yield the block's shuffle write totals (``rows`` and ``bytes``), populated on exit."""
    sc = spark.sparkContext
    totals = {"rows": 0, "bytes": 0}
    jvm_sc = sc._jsc.sc()
    tracker = sc.statusTracker()
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield totals
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    jvm_sc.listenerBus().waitUntilEmpty()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        if tracker.getStageInfo(stage_id):
            stage_metrics = jvm_sc.statusStore().lastStageAttempt(stage_id)
            totals["rows"] += stage_metrics.shuffleWriteRecords()
            totals["bytes"] += stage_metrics.shuffleWriteBytes()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> set[tuple]:
    """Collect rows as a set of tuples, asserting that there are no duplicates."""
    rows = [
        tuple(row.values()) for row in collect_rows(df.select(*(columns or df.columns)))
    ]
    assert len(set(rows)) == len(rows), "the result repeats a row"
    return set(rows)


def query_duckdb(sql: str, data_dir: Path | str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in [*INPUT_TABLES, "documents", "benchmark"]:
            path = Path(data_dir) / f"{table}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(files)).create_view(table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, with a tolerance for floats. Column order must match."""
    if actual and expected:
        assert list(actual[0]) == list(expected[0])
    actual_rows, expected_rows = (
        sorted(map(_normalize_values, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def _normalize_values(row: dict) -> list:
    return [
        (
            value.astimezone(UTC).replace(tzinfo=None)
            if getattr(value, "tzinfo", None)
            else value
        )
        for value in row.values()
    ]


def _sort_key(values: list) -> tuple:
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        round(value, 6) for value in values if isinstance(value, float)
    ]


def _values_match(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-12)
    return type(one) is type(other) and one == other
