"""Test BM25 search against a reference implementation that sums per-term scores."""

import math
import re
from collections import Counter

import pytest

from reelmart.llm import queries
from reelmart.llm.lexical_search import (
    BM25Params,
    TilingConfig,
    max_exact_terms,
    search,
)
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    with_invalid_ids,
)
from tests.support import (
    assert_same_rows,
    query_duckdb,
    make_df,
    collect_rows,
    get_sample_dir,
    collect_tuples,
)


def count_terms(text: str | None) -> Counter:
    return Counter(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def reference_bm25_search(
    rows: list[dict], items: dict, top_k: int, k1: int = 20, b: int = 50
) -> set[tuple]:
    docs = {row["doc_id"]: terms for row in rows if (terms := count_terms(row["text"]))}
    doc_freqs = Counter(term for terms in docs.values() for term in terms)
    n_terms = sum(terms.total() for terms in docs.values())

    def score_document(query_terms: Counter, doc_terms: Counter) -> int:
        length_norm = 100 - b + b * doc_terms.total() * len(docs) // n_terms
        return sum(
            math.floor(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * doc_terms[term] // (1000 * doc_terms[term] + k1 * length_norm))
            for term in query_terms.keys() & doc_terms.keys()
        )

    hits = set()
    for item_id, text in items.items():
        query_terms = count_terms(text)
        ranked = sorted(
            (-score_document(query_terms, terms), doc_id)
            for doc_id, terms in docs.items()
        )[:top_k]
        hits |= {
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(ranked, 1)
            if neg_score
        }
    return hits


def make_items_df(spark, items: dict, *extra_rows: dict):
    rows = [
        {"item_id": item_id, "text": text, "score": "extra"}
        for item_id, text in items.items()
    ]
    return make_df(
        spark,
        "item_id long, text string, score string, block int",
        [*rows, *extra_rows],
    )


@pytest.mark.parametrize(
    ("top", "scoring", "tiling"),
    [
        (50, BM25Params(), TilingConfig()),
        (7, BM25Params(12, 75), TilingConfig(3, 11, 5, block_bytes=3000)),
    ],
    ids=["one tile", "many tiles and blocks"],
)
def test_ranking_matches_reference_bm25(spark, top, scoring, tiling):
    duplicate_text = generate_text(1, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(n, 10 + n) for n in range(90)),
        *[duplicate_text] * 70,
        generate_text(0, 60_000),
    ]
    rows = make_document_rows(texts)
    query_texts = [
        *EDGE_CASE_TEXTS,
        duplicate_text,
        "ONE one, two_words",
        "été",
        "new",
        generate_text(5, 12),
        generate_text(9, 300),
    ]
    items = dict(enumerate(query_texts, -2))
    items_df = make_items_df(
        spark, items, {"text": "no id"}, {"item_id": 1, "text": items[1]}
    )
    docs = documents(spark, with_invalid_ids(rows))
    hits = search(docs, items_df, top=top, scoring=scoring, tiling=tiling)
    assert collect_tuples(hits) == reference_bm25_search(
        rows, items, top, scoring.k1, scoring.b
    )


def test_ties_are_broken_by_lowest_id_across_tiles_and_partitions(spark):
    rows = [
        {"doc_id": n * 7919 % 1000, "text": "same" if n % 2 else "other"}
        for n in range(1000)
    ]
    items_df = make_items_df(spark, {0: "same"})
    hits = search(
        documents(spark, rows, 5), items_df, top=4, tiling=TilingConfig(documents=16)
    )
    assert collect_tuples(hits, "rank", "doc_id") == {(1, 1), (2, 3), (3, 5), (4, 7)}


def test_term_in_every_document_returns_no_hits(spark):
    docs = documents(spark, [{"doc_id": n, "text": f"the w{n}"} for n in range(600)])
    hits = search(docs, make_items_df(spark, {0: "the", 1: "the w5"}))
    assert collect_tuples(hits, "item_id", "doc_id") == {(1, 5)}


@pytest.mark.parametrize("weight", [0, 1, 693, 44_361])
def test_partial_sums_are_exact_in_double_precision(weight):
    assert (
        0 < max_exact_terms(weight) and max_exact_terms(weight) * weight * 10**6 < 2**53
    )


@pytest.mark.parametrize("constants", [{"k1": -1}, {"b": -1}, {"b": 101}])
def test_rejects_out_of_range_bm25_params(constants):
    with pytest.raises(ValueError):
        BM25Params(**constants)


def test_empty_tables_and_items_without_terms_return_no_hits(spark, no_documents):
    docs = documents(spark, make_document_rows(["one", "two"]))
    for corpus, items in (
        (no_documents, {0: "one"}),
        (docs, {}),
        (docs, {0: None, 1: "?!"}),
    ):
        hits = search(corpus, make_items_df(spark, items))
        assert hits.columns == ["item_id", "rank", "doc_id", "score"] and hits.isEmpty()


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_dir("sf0.01")
    expected = query_duckdb(queries.BENCHMARK_MATCHES_SQL, data_dir)
    assert expected
    assert_same_rows(collect_rows(queries.benchmark_matches(spark, data_dir)), expected)
