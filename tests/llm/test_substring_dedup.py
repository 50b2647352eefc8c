"""Test suffix arrays against naive sorting and substring deduplication against brute force."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from reelmart.llm import substring_dedup
from reelmart.llm.substring_dedup import remove_duplicate_substrings
from reelmart.llm.suffix_array import build_lcp_array, build_suffix_array
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    with_invalid_ids,
)
from tests.support import collect_rows


@settings(deadline=None)
@given(
    st.lists(st.sampled_from(b"\x01\x02ab\xff"), max_size=200).map(bytes),
    st.integers(1, 210),
)
def test_suffixes_are_sorted_to_requested_depth(text, depth):
    data = np.frombuffer(text, np.uint8)
    suffix_array = build_suffix_array(data, depth)
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert sorted(suffix_array) == list(range(len(text)))
    assert prefixes == sorted(prefixes)
    assert build_lcp_array(data, suffix_array, depth)[1:].tolist() == [
        len(os.path.commonprefix(pair)) for pair in zip(prefixes, prefixes[1:])
    ]


def reference_substring_dedup(rows: list[dict], length: int) -> list[dict]:
    seen, results = set(), []
    for row in rows:
        text = (row["text"] or "").encode()
        windows = [
            text[start : start + length] for start in range(len(text) - length + 1)
        ]
        duplicate_mask = np.zeros(len(text), bool)
        for start, window in enumerate(windows):
            if window in seen:
                duplicate_mask[start : start + length] = True
        seen.update(windows)
        span_bounds = np.flatnonzero(
            np.diff(duplicate_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        results.append(
            {
                "doc_id": row["doc_id"],
                "n_bytes": len(text),
                "spans": [
                    {"start": start, "end": end} for start, end in span_bounds.tolist()
                ],
                "kept": np.frombuffer(text, np.uint8)[~duplicate_mask].tobytes(),
            }
        )
    return results


def corpus() -> list[dict]:
    base = generate_text(1, 400)
    passage = generate_text(2, 14)
    texts = [
        base,
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        base,
        base[100:149],
        base[100:150],
        base[:300] + "X" + base[301:],
        generate_text(3, 40) * 3,
        *(
            (generate_text(seed, 5) + passage) * 4 + passage[:60] + "!"
            for seed in (300, 301, 300)
        ),
        "z" * 60 + generate_text(4, 60_000) + base[500:700],
        *(
            generate_text(seed, 9) + passage + generate_text(-seed - 1000, 9)
            for seed in range(10, 200)
        ),
    ]
    return make_document_rows(texts)


@pytest.mark.parametrize(
    ("length", "shard_bytes"), [(50, 2 << 20), (50, 1500), (7, 1 << 15)], ids=str
)
def test_dedup_matches_reference_regardless_of_shard_size(spark, length, shard_bytes):
    rows = corpus()
    docs_df = documents(spark, with_invalid_ids(rows))
    deduplicated_df = remove_duplicate_substrings(
        docs_df, min_bytes=length, shard_bytes=shard_bytes
    )
    assert collect_rows(deduplicated_df.orderBy("doc_id")) == reference_substring_dedup(
        rows, length
    )


def test_shard_input_size_does_not_grow_with_phrase_repetitions(spark, monkeypatch):
    original_search = substring_dedup._search_shards
    input_bytes = []

    def search_spy(sharded_df, min_bytes: int):
        input_bytes.append(sharded_df.selectExpr("sum(length(piece))").first()[0])
        return original_search(sharded_df, min_bytes)

    monkeypatch.setattr(substring_dedup, "_search_shards", search_spy)
    for repeats in (1_000, 10_000):
        rows = make_document_rows(
            [
                generate_text(seed, 9) + " again and over again," * repeats
                for seed in range(8)
            ]
        )
        deduplicated_df = remove_duplicate_substrings(
            documents(spark, rows).repartition(8, "doc_id")
        )
        assert collect_rows(
            deduplicated_df.orderBy("doc_id")
        ) == reference_substring_dedup(rows, 50)
    assert input_bytes[1] < 1.1 * input_bytes[0]


def test_empty_input_returns_no_rows(no_documents):
    assert remove_duplicate_substrings(no_documents).isEmpty()
