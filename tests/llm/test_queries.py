"""Test all query output columns against Python references on tables with nulls and duplicates."""

import re
import zlib
from collections import Counter, defaultdict
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelmart.llm import queries, steps
from reelmart.llm.corpus import WHITESPACE, WORD, read_corpus, resolve_vocabulary_path
from tests.llm.samples import reference_connected_components
from tests.llm.test_near_dedup import find_near_duplicate_pairs, reference_simhash
from tests.llm.test_substring_dedup import reference_substring_dedup
from tests.support import collect_rows, get_sample_dir, collect_tuples


@pytest.fixture(scope="module")
def corpus_dir():
    return get_sample_dir("odd" if Path(get_sample_dir("odd")).exists() else "sf0.01")


@pytest.fixture(scope="module")
def docs(spark, corpus_dir):
    return collect_rows(read_corpus(spark, corpus_dir).orderBy("doc_id"))


@pytest.fixture
def without_python(spark, corpus_dir, monkeypatch):
    """Return a query runner that fails if any step's physical plan uses Python workers."""

    def check_plan(df):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not re.search("Python|InArrow|InPandas|ExistingRDD", plan)
        return df

    original_materialize = steps.materialize
    monkeypatch.setattr(
        steps, "materialize", lambda df: original_materialize(check_plan(df))
    )
    return lambda query: check_plan(query(spark, corpus_dir))


def tokenize_documents(
    docs: list[dict], file_name: str, end_id: int
) -> dict[int, np.ndarray]:
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(file_name))
    encoded = tokenizer.encode_batch(
        [doc["text"] or "" for doc in docs], add_special_tokens=False
    )
    return {
        doc["doc_id"]: np.array([*e.ids, end_id], "<u4")
        for doc, e in zip(docs, encoded)
    }


def test_source_mix(docs, without_python):
    doc_sizes = {
        doc["doc_id"]: len(re.findall(WORD, doc["text"] or "")) for doc in docs
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for doc in docs:
        source_sizes[doc["source"]] += doc_sizes[doc["doc_id"]]
    source_names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[n % 3] for n, name in enumerate(source_names)}
    targets = {}
    while weights:
        scale = (source_sizes.total() - sum(targets.values())) / sum(weights.values())
        capped = [
            name
            for name, weight in weights.items()
            if weight * scale > 3 * source_sizes[name]
        ]
        for name in capped or list(weights):
            targets[name] = min(weights.pop(name) * scale, 3 * source_sizes[name])

    rows = collect_rows(without_python(queries.source_mix))
    assert (
        len(rows) == len(docs)
        and {row["doc_id"]: row["size"] for row in rows} == doc_sizes
    )
    for row in rows:
        assert (
            row["source_size"] == source_sizes[row["source"]]
            and 0 <= row["taken"] <= 3 * row["size"]
        )
        assert row["target"] == pytest.approx(targets[row["source"]])
        sampled_sizes[row["source"]] += row["taken"]
    assert dict(sampled_sizes) == pytest.approx(targets, abs=0.5)


def test_repeated_passages(spark, corpus_dir, docs):
    assert collect_tuples(queries.repeated_passages(spark, corpus_dir)) == {
        (
            doc_id,
            n_bytes,
            n_bytes - len(retained_bytes),
            len(spans),
            sha256(retained_bytes).hexdigest(),
        )
        for doc_id, n_bytes, spans, retained_bytes in map(
            dict.values, reference_substring_dedup(docs, 50)
        )
    }


def test_similar_embeddings(spark, corpus_dir):
    rows = collect_rows(read_corpus(spark, corpus_dir, "embeddings"))
    vectors = {row["vec_id"]: np.array(row["embedding"] or [], float) for row in rows}
    valid_ids = np.array(
        [n for n, vector in vectors.items() if np.isfinite(vector).all() & vector.any()]
    )
    unit_vectors = np.array(
        [vectors[n] / np.linalg.norm(vectors[n]) for n in valid_ids]
    )
    links = [
        (a, b)
        for a, b in valid_ids[
            np.argwhere(unit_vectors @ unit_vectors.T >= 0.9)
        ].tolist()
        if a != b
    ]
    degrees = Counter(a for a, _ in links)
    assert collect_tuples(queries.similar_embeddings(spark, corpus_dir)) == {
        (n, degrees[n], component_id, n == component_id)
        for n, component_id in reference_connected_components(
            list(vectors), links
        ).items()
    }


def test_packed_sequences(spark, corpus_dir, docs):
    tokens_by_doc = tokenize_documents(docs, queries.PACKING_TOKENIZER, 1)
    doc_offsets = Counter()
    sequence_lengths = Counter()
    pieces = collect_rows(
        queries.packed_sequences(spark, corpus_dir).orderBy("sequence_id", "offset")
    )
    for piece in pieces:
        token_ids, start, length = (
            tokens_by_doc[piece["doc_id"]],
            piece["start"],
            piece["length"],
        )
        assert (start, piece["offset"]) == (
            doc_offsets[piece["doc_id"]],
            sequence_lengths[piece["sequence_id"]],
        )
        assert piece["doc_tokens"] == len(token_ids)
        assert piece["ids_crc32"] == zlib.crc32(token_ids[start : start + length])
        doc_offsets[piece["doc_id"]] += length
        sequence_lengths[piece["sequence_id"]] += length
    assert list(doc_offsets.items()) == [
        (doc_id, len(token_ids)) for doc_id, token_ids in tokens_by_doc.items()
    ]
    assert (
        max(sequence_lengths.values())
        <= 2048
        < sequence_lengths.total() / len(sequence_lengths) / 0.98
    )


def test_similar_documents(spark, corpus_dir, docs):
    fingerprints = {doc["doc_id"]: reference_simhash(doc["text"]) for doc in docs}
    components = reference_connected_components(
        list(fingerprints), find_near_duplicate_pairs(fingerprints)
    )
    assert collect_tuples(queries.similar_documents(spark, corpus_dir)) == {
        (doc_id, f"{bits:016x}", components[doc_id])
        for doc_id, bits in fingerprints.items()
    }


def test_boilerplate_lines(docs, without_python):
    sources_by_line = defaultdict(set)
    expected = set()
    lines_by_doc = {
        doc["doc_id"]: [] if doc["text"] is None else doc["text"].split("\n")
        for doc in docs
    }
    for doc in docs:
        for line in lines_by_doc[doc["doc_id"]]:
            sources_by_line[line.strip(WHITESPACE)].add(doc["source"])
    sources_by_line[""].clear()
    for doc_id, lines in lines_by_doc.items():
        content_lines = [
            line for line in lines if len(sources_by_line[line.strip(WHITESPACE)]) < 10
        ]
        expected.add(
            (
                doc_id,
                len(lines),
                len(lines) - len(content_lines),
                "\n".join(content_lines) if lines else None,
            )
        )
    assert collect_tuples(without_python(queries.boilerplate_lines)) == expected


def test_identical_documents(docs, without_python):
    groups = defaultdict(list)
    for doc in docs:
        text = doc["text"] or ""
        groups["".join(re.findall(WORD, text))].append((-len(text), doc["doc_id"]))
    assert collect_tuples(without_python(queries.identical_documents)) == {
        (
            member[1],
            min(group)[1],
            len(group),
            member == min(group),
            sha256(text.encode()).hexdigest(),
        )
        for text, group in groups.items()
        for member in group
    }


def test_stored_tokens(spark, corpus_dir, docs):
    tokens_by_doc = tokenize_documents(docs, queries.STORE_TOKENIZER, 2)
    starts = np.cumsum([0, *map(len, tokens_by_doc.values())])
    assert collect_tuples(queries.stored_tokens(spark, corpus_dir)) == {
        (doc_id, start, len(token_ids), zlib.crc32(token_ids))
        for (doc_id, token_ids), start in zip(tokens_by_doc.items(), starts)
    }
