"""Test exact and line-level deduplication against reference SQL and on edge cases."""

import hashlib

import duckdb
import pytest
from pyspark.sql import functions as F

from reelmart.llm import exact_dedup, line_dedup, queries
from tests.llm.samples import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    with_invalid_ids,
)
from tests.support import assert_same_rows, collect_rows, get_sample_dir, collect_tuples


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.identical_documents, queries.IDENTICAL_DOCUMENTS_SQL),
        (queries.boilerplate_lines, queries.BOILERPLATE_LINES_SQL),
    ],
    ids=["identical_documents", "boilerplate_lines"],
)
def test_query_matches_reference_sql_without_python_udfs(spark, query, sql):
    data_dir = get_sample_dir("sf0.01")
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(sql).to_arrow_table().to_pylist()
    result = query(spark, data_dir)
    assert_same_rows(collect_rows(result), expected)
    assert "Python" not in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "digest", [exact_dedup.sha256, F.length], ids=["sha256", "colliding"]
)
def test_exact_dedup_keeps_longest_text_then_lowest_id(spark, digest):
    long_text = generate_text(1, 50_000)
    texts = [
        "a b",
        "ab",
        "a\tb",
        "a  b",
        "a b ",
        "cd",
        "a\xa0b",
        None,
        "",
        " ",
        long_text,
        f"{long_text}\n",
    ]
    rows = [{"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts)]
    result = exact_dedup.find_exact_duplicates(
        documents(spark, with_invalid_ids(rows)), digest=digest
    )
    keep_ids = [3, 3, 3, 3, 3, 5, 6, 9, 9, 9, 11, 11]
    assert collect_tuples(result, "doc_id", "keep_id", "group_size", "kept") == {
        (doc_id, keep_id, keep_ids.count(keep_id), doc_id == keep_id)
        for doc_id, keep_id in enumerate(keep_ids)
    }
    if digest is exact_dedup.sha256:
        assert (
            result.filter("doc_id = 7").first().digest
            == hashlib.sha256(b"").hexdigest()
        )


def test_removes_only_lines_meeting_min_sites_threshold(spark):
    long_text = generate_text(2, 30_000, "bcdfghjklmnp").replace(".\n", " 1.\n")
    rows = [
        {
            "doc_id": 1,
            "source": "a",
            "text": "Home\nown a\n\nOne site\nOne site\nTwo sites",
        },
        {"doc_id": 2, "source": "b", "text": "  Home\r\n\nTwo sites\nHome"},
        {"doc_id": 3, "source": None, "text": "Home"},
        {"doc_id": 4, "source": "a", "text": f"One site\n{long_text}\nHome\n"},
        {"doc_id": 5, "source": "c", "text": None},
        {"doc_id": 6, "source": "c", "text": ""},
        {"doc_id": 7, "source": "d", "text": "\n"},
    ]
    docs = documents(spark, with_invalid_ids(rows))
    cleaned = line_dedup.strip_boilerplate(docs, min_sites=3)
    expected_texts = [
        "own a\n\nOne site\nOne site\nTwo sites",
        "\nTwo sites",
        "",
        f"One site\n{long_text}\n",
    ]
    assert cleaned.columns == docs.columns
    assert collect_tuples(
        cleaned, "doc_id", "text", "n_chars", *CONFLICTING_COLUMNS
    ) == {
        (
            doc_id,
            text,
            None if text is None else len(text),
            *["extra"] * len(CONFLICTING_COLUMNS),
        )
        for doc_id, text in enumerate([*expected_texts, None, "", "\n"], start=1)
    }


def test_cross_site_lines_are_exact_with_low_precision_sketch(spark):
    line_ids = spark.range(400, 600).select(F.col("id").alias("line"))
    lines = line_ids.withColumn("site", F.explode(F.sequence(F.lit(1), "line")))
    lines = lines.withColumn("site", F.xxhash64("line", "site"))
    result = line_dedup.find_cross_site_lines(
        lines.union(lines), min_sites=500, sketch_bits=8
    )
    assert collect_tuples(result) == {(line,) for line in range(500, 600)}


def test_handles_edge_case_texts_and_empty_tables(spark, no_documents):
    docs = documents(spark, make_document_rows(EDGE_CASE_TEXTS))
    assert collect_tuples(
        line_dedup.strip_boilerplate(docs), "doc_id", "text"
    ) == collect_tuples(docs, "doc_id", "text")
    assert exact_dedup.find_exact_duplicates(no_documents).isEmpty()
    assert line_dedup.strip_boilerplate(no_documents).isEmpty()
