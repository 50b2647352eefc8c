"""Test tokenization, packing and the ORC store against full-text encoding with ``tokenizers``."""

from collections import defaultdict
from functools import cache
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import pyarrow.orc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from reelmart.llm import packing, queries, token_store
from reelmart.llm.corpus import resolve_vocabulary_path
from reelmart.llm.tokens import Encoder, read_tokenizer_definition
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import collect_rows

TOKENIZERS = [queries.PACKING_TOKENIZER, queries.STORE_TOKENIZER]
FRAGMENTS = [*" \n\t\r.,'sSa1<\xa0 　\x85\x1cé́Σ日", "  ", "ll", "<|endoftext|>"]


@cache
def encoder(name: str) -> Encoder:
    return Encoder(read_tokenizer_definition(resolve_vocabulary_path(name)))


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_vocabulary_path(name))


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, end_id]


def corpus() -> list[dict]:
    texts = [*EDGE_CASE_TEXTS, generate_text(1, 20_000), "no stop " * 900]
    rows = make_document_rows(
        texts + [generate_text(seed, 7 * seed) for seed in range(2, 60)]
    )
    return [{"doc_id": None, "text": "no id"}, rows[0], *rows]


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=6)
)
def test_per_word_encoding_matches_full_text_encoding(name, texts):
    ids, offsets = encoder(name).encode(pa.array(texts, pa.string()), 7)
    assert encoder(name)._by_word
    assert [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])] == [
        reference_token_ids(name, text, 7) for text in texts
    ]


@given(
    st.lists(st.tuples(st.integers(1, 6), st.integers(0, 9)), min_size=1, max_size=9)
)
def test_choose_split_points_minimizes_cost(segments):
    positions = [0, *accumulate(length for length, _ in segments)]
    split_costs = dict(zip(positions, [0, *(cost for _, cost in segments)]))

    def compute_cost(split_points: list[int]) -> float:
        lengths = np.diff(split_points)
        return (
            (8 - lengths).sum() + sum(map(split_costs.get, split_points))
            if lengths.max() <= 8
            else np.inf
        )

    candidates = positions[1:-1]
    subsets = [
        subset
        for n in range(len(candidates) + 1)
        for subset in combinations(candidates, n)
    ]
    min_cost = min(compute_cost([0, *subset, positions[-1]]) for subset in subsets)
    assert (
        compute_cost(
            packing.choose_split_points(positions, list(split_costs.values()), 8)
        )
        == min_cost
    )


def test_every_token_is_packed_once_in_order_with_low_padding(spark):
    rows, name = corpus(), queries.PACKING_TOKENIZER
    packed_df = packing.pack_documents(
        documents(spark, rows),
        resolve_vocabulary_path(name),
        end_id=1,
        window=512,
        shard_tokens=30_000,
    )
    pieces = collect_rows(packed_df.orderBy("sequence_id", "offset"))
    sequence_lengths = defaultdict(int)
    tokens_by_doc = defaultdict(list)
    for piece in pieces:
        ids = np.frombuffer(piece["ids"], "<u4").tolist()
        doc_token_ids = tokens_by_doc[
            piece["doc_id"], piece["doc_start"], piece["doc_tokens"]
        ]
        assert (piece["offset"], piece["start"]) == (
            sequence_lengths[piece["sequence_id"]],
            len(doc_token_ids),
        )
        assert piece["length"] == len(ids) > 0
        sequence_lengths[piece["sequence_id"]] += len(ids)
        doc_token_ids += ids

    expected = [reference_token_ids(name, row["text"], 1) for row in rows]
    starts = accumulate(map(len, expected), initial=0)
    assert list(tokens_by_doc.items()) == [
        ((row["doc_id"], start, len(ids)), ids)
        for row, start, ids in zip(rows, starts, expected)
    ]
    assert list(sequence_lengths) == list(range(len(sequence_lengths)))
    assert max(sequence_lengths.values()) <= 512
    assert sum(sequence_lengths.values()) > 0.93 * 512 * len(sequence_lengths)


def test_token_store_round_trip_preserves_ids_and_order(spark, tmp_path):
    rows = corpus()
    name = queries.STORE_TOKENIZER
    path = str(tmp_path)
    docs_df = documents(spark, rows)
    token_store.write_tokens(docs_df, path, resolve_vocabulary_path(name), end_id=2)
    expected = [reference_token_ids(name, row["text"], 2) for row in rows]
    starts = accumulate(map(len, expected), initial=0)
    assert collect_rows(token_store.read_tokens(spark, path).orderBy("start")) == [
        {"doc_id": row["doc_id"], "n_tokens": len(ids), "ids": ids, "start": start}
        for row, start, ids in zip(rows, starts, expected)
    ]
    with pytest.raises(AnalysisException):
        token_store.write_tokens(docs_df, path, resolve_vocabulary_path(name), end_id=2)


def test_orc_files_have_multiple_stripes_and_lookups_skip_row_groups(spark, tmp_path):
    docs_df = spark.range(0, 80_000, 2).selectExpr(
        "id AS doc_id", "sha1(string(id)) AS text"
    )
    layout = token_store.OrcLayout(stripe_bytes=1 << 16)
    tokenizer_path = resolve_vocabulary_path(queries.STORE_TOKENIZER)
    token_store.write_tokens(
        docs_df, str(tmp_path), tokenizer_path, end_id=2, layout=layout
    )
    files = [
        pyarrow.orc.ORCFile(path) for path in sorted(tmp_path.glob("tokens/*.orc"))
    ]
    assert sum(file.nstripes for file in files) > len(files)
    assert {(file.file_version, file.row_index_stride) for file in files} == {
        ("0.12", 1000)
    }
    doc_ids = [n for file in files for n in file.read(["doc_id"])["doc_id"].to_pylist()]
    assert doc_ids == list(range(0, 80_000, 2))

    def count_scanned_rows(doc_id: int) -> int:
        lookup_df = spark.read.orc(str(tmp_path / "tokens")).filter(
            f"doc_id = {doc_id}"
        )
        lookup_df.collect()
        scan = lookup_df._jdf.queryExecution().executedPlan().collectLeaves().head()
        return scan.metrics().apply("numOutputRows").value()

    # An odd ID falls within a row group's min/max range, so only the Bloom filter can rule it out.
    assert 0 < count_scanned_rows(41_000) <= 1000
    assert count_scanned_rows(41_001) == 0


def test_empty_input_returns_no_rows(spark, no_documents, tmp_path):
    assert queries.build_packed_pieces(no_documents).isEmpty()
    tokenizer_path = resolve_vocabulary_path(queries.STORE_TOKENIZER)
    token_store.write_tokens(no_documents, str(tmp_path), tokenizer_path, end_id=2)
    assert token_store.read_tokens(spark, str(tmp_path)).isEmpty()
