"""Test SimHash and embedding near-deduplication against brute-force pairwise comparison."""

import math
import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash

from reelmart.llm import simhash
from reelmart.llm.binary_codes import quantizer_for
from reelmart.llm.embedding_dedup import find_near_duplicate_vectors
from reelmart.llm.routing import Routing
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
    reference_connected_components,
    with_invalid_ids,
)
from tests.support import make_df, collect_rows, collect_tuples

EMBEDDINGS_SCHEMA = "vec_id long, embedding array<double>, node string, copies string"


def reference_simhash(text: str | None) -> int:
    lowercased = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(" ".join(shingle).encode(), seed=42).intdigest()
        for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_near_duplicate_pairs(fingerprints: dict[int, int]) -> list[tuple[int, int]]:
    pairs = combinations(fingerprints.items(), 2)
    return [
        (a, b)
        for (a, hash_a), (b, hash_b) in pairs
        if ((hash_a ^ hash_b) % 2**64).bit_count() <= 3
    ]


def test_fingerprint_matches_reference_across_slice_boundaries(monkeypatch):
    monkeypatch.setattr(simhash, "SLICE_BYTES", 5)
    for text in [generate_text(1, 500), "a" + " " * 40 + "b", *EDGE_CASE_TEXTS[1:]]:
        assert simhash.fingerprint(text.encode()) % 2**64 == reference_simhash(text)


def test_simhash_components_match_brute_force(spark):
    words = generate_text(1, 300).split()
    variants = [
        " ".join([*words[:i], "EDIT", *words[i + 1 :]]) for i in range(0, 300, 5)
    ]
    rows = make_document_rows(
        [
            *EDGE_CASE_TEXTS,
            *variants,
            *variants[:5],
            *(generate_text(seed, 80) for seed in range(2, 30)),
        ]
    )
    fingerprints = {row["doc_id"]: reference_simhash(row["text"]) for row in rows}
    components = reference_connected_components(
        list(fingerprints), find_near_duplicate_pairs(fingerprints)
    )

    result_df = simhash.find_near_duplicates(documents(spark, with_invalid_ids(rows)))
    assert {
        (doc_id, bits % 2**64, component_id)
        for doc_id, bits, component_id in collect_tuples(result_df)
    } == {(doc_id, bits, components[doc_id]) for doc_id, bits in fingerprints.items()}


def test_splitting_oversized_buckets_preserves_components(spark):
    rng = random.Random(1)
    nodes = list(
        {-sum(1 << 3 * bit for bit in rng.sample(range(21), 6)) - 1 for _ in range(300)}
    )
    nodes_df = make_df(spark, "node long", [{"node": node} for node in nodes])
    links = [
        tuple(row.values())
        for row in collect_rows(simhash.find_hamming_links(nodes_df, 3, max_bucket=60))
    ]
    expected = find_near_duplicate_pairs(dict(zip(nodes, nodes)))
    assert {frozenset(link) for link in links} and len(expected) > 50
    assert reference_connected_components(
        nodes, links
    ) == reference_connected_components(nodes, expected)


def make_vector_at_cosine(
    rng: np.random.Generator, vector: np.ndarray, cosine: float
) -> np.ndarray:
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.standard_normal(len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + math.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_cosine_estimates_are_unbiased_and_match_predicted_standard_error():
    rng = np.random.default_rng(1)
    quantizer = quantizer_for(48, 0)
    left = rng.standard_normal((4000, 48))
    left /= np.linalg.norm(left, axis=1, keepdims=True)
    right = np.array([make_vector_at_cosine(rng, vector, 0.9) for vector in left])
    (left_codes, left_factors), (right_codes, right_factors) = map(
        quantizer.encode, (left, right)
    )
    products = quantizer.decode(left_codes, left_factors, 0) * quantizer.decode(
        right_codes, right_factors, 1
    )
    predicted_error = quantizer.standard_errors(
        left_factors[:99, 0], right_factors[:99, 1], 0.9
    ).mean()
    assert products.sum(axis=1).mean() == pytest.approx(0.9, abs=0.005)
    assert products.sum(axis=1).std() == pytest.approx(predicted_error, rel=0.15)


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(2)
    vectors = list(rng.standard_normal((300, 32)))
    vectors += [
        make_vector_at_cosine(rng, vectors[n], 0.9001 if n % 2 else 0.8999)
        for n in range(100)
    ]
    vectors += [make_vector_at_cosine(rng, vectors[200], 0.95) for _ in range(150)]
    vectors += [vectors[1], vectors[1], vectors[299], 3 * vectors[298]]
    unit_vectors = np.array(vectors) / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(
        len(unit_vectors), dtype=bool
    )
    components = reference_connected_components(
        list(range(len(unit_vectors))), np.argwhere(adjacency).tolist()
    )
    expected = {
        (n, int(adjacency[n].sum()), component_id, n == component_id)
        for n, component_id in components.items()
    }

    invalid_vectors = [
        None,
        [],
        [0.0] * 32,
        [None] * 32,
        [math.nan] * 32,
        [math.inf] * 32,
    ] * 2
    rows = [
        {"vec_id": n, "embedding": vector.tolist()} for n, vector in enumerate(vectors)
    ]
    rows += [
        {"vec_id": -n, "embedding": vector}
        for n, vector in enumerate(invalid_vectors, start=1)
    ]
    expected |= {(-n, 0, -n, True) for n in range(1, len(invalid_vectors) + 1)}
    rows += [
        {"vec_id": 1000, "embedding": [1e300, 2e300]},
        {"vec_id": 1001, "embedding": [1e-300, 2e-300]},
        {"vec_id": None, "embedding": [1.0, 2.0]},
        rows[0],
    ]
    expected |= {(1000, 1, 1000, True), (1001, 1, 1000, False)}
    assert (
        collect_tuples(
            find_near_duplicate_vectors(
                make_df(spark, EMBEDDINGS_SCHEMA, rows), tile_size=64
            )
        )
        == expected
    )


def make_anisotropic_unit_vectors(
    rng: np.random.Generator, count: int, mean_cosine: float
) -> np.ndarray:
    """Generate unit vectors biased toward a common direction, like real model embeddings."""
    vectors = rng.standard_normal((count, 64)) * math.sqrt((1 - mean_cosine) / 64)
    vectors[:, 0] += math.sqrt(mean_cosine)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


@pytest.mark.parametrize("mean_cosine", [0, 0.5, 0.7])
def test_routing_prunes_most_pairs_with_high_recall(mean_cosine):
    rng = np.random.default_rng(3)
    sample, unit_vectors = np.split(
        make_anisotropic_unit_vectors(rng, 4096, mean_cosine), 2
    )
    routing = Routing.plan(50_000, sample, 0.9, 1e-4, 0)
    neighbors = np.array(
        [make_vector_at_cosine(rng, vector, 0.9) for vector in unit_vectors]
    )
    assert routing.pair_share(unit_vectors) < 0.25
    assert (routing.buckets(unit_vectors) == routing.buckets(neighbors)).any(
        axis=1
    ).mean() > 0.998


def test_anisotropic_vector_link_counts_match_brute_force(spark, monkeypatch):
    original_plan, plans = Routing.plan, []

    def plan_for_large_input(_, *args) -> Routing:
        plans.append(original_plan(50_000, *args))
        return plans[-1]

    monkeypatch.setattr(Routing, "plan", plan_for_large_input)
    rng = np.random.default_rng(4)
    unit_vectors = make_anisotropic_unit_vectors(rng, 500, 0.7)
    borderline_vectors = [
        make_vector_at_cosine(rng, unit_vectors[n], 0.9001 if n % 2 else 0.8999)
        for n in range(100)
    ]
    unit_vectors = np.concatenate([unit_vectors, borderline_vectors])
    rows = [
        {"vec_id": n, "embedding": vector.tolist()}
        for n, vector in enumerate(unit_vectors)
    ]
    link_counts = dict(
        collect_tuples(
            find_near_duplicate_vectors(make_df(spark, EMBEDDINGS_SCHEMA, rows)),
            "vec_id",
            "n_links",
        )
    )
    assert plans[0].centre is not None
    assert link_counts == dict(
        enumerate((unit_vectors @ unit_vectors.T >= 0.9).sum(axis=1) - 1)
    )


def test_empty_input_returns_no_rows(spark, no_documents):
    assert simhash.drop_near_duplicates(no_documents).isEmpty()
    assert find_near_duplicate_vectors(make_df(spark, EMBEDDINGS_SCHEMA, [])).isEmpty()
