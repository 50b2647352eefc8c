"""Test the language and toxicity classifiers against brute-force references and held-out data."""

import math
import random
from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from reelmart.llm import crf, language_id, queries, toxicity
from reelmart.llm.corpus import read_corpus, resolve_vocabulary_path
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    make_document_rows,
    generate_text,
)
from tests.support import make_df, collect_rows, get_sample_dir, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def test_forward_algorithm_sums_over_all_segmentations():
    pieces = sorted(
        {b" a", b"ab", b"ba", b"aba", b" ab", *(bytes([n]) for n in range(256))}
    )
    probabilities = np.random.default_rng(1).dirichlet(np.ones(len(pieces)), 2).T
    model = language_id.LanguageModel(
        language_id.Vocabulary(pieces), ["x", "y"], probabilities, np.zeros(2)
    )

    def sum_segmentations(suffix: bytes) -> np.ndarray:
        prefixes = [
            (n, piece) for n, piece in enumerate(pieces) if suffix.startswith(piece)
        ]
        return (
            sum(
                probabilities[n] * sum_segmentations(suffix[len(p) :])
                for n, p in prefixes
            )
            if suffix
            else 1
        )

    words = [b"a", b"abab", b"babaaba", "éab".encode()]
    expected = np.log([sum_segmentations(b" " + word) for word in words])
    assert model.word_log_likelihoods(pa.array(words)) == pytest.approx(expected)


def test_split_words_splits_on_non_letters_and_preserves_long_words():
    words, offsets = language_id.split_words(pa.array(["Ab, c1d", "", "x" * 65 + " É"]))
    assert words.to_pylist() == [b"ab", b"c", b"d", b"x" * 65, "é".encode()]
    assert offsets.tolist() == [0, 3, 3, 5]


def make_small_model(seed: int) -> tuple[list[bytes], language_id.LanguageModel]:
    multibyte_pieces = {
        b" a",
        b"ab",
        b"ba",
        b"aba",
        b"bb",
        "日本".encode(),
        "本日".encode(),
    }
    pieces = sorted({*multibyte_pieces, *(bytes([n]) for n in range(256))})
    # Use two nearly identical languages so that posteriors do not saturate on long texts.
    noise = (
        np.random.default_rng(seed)
        .normal(0, [1, 0.001], (len(pieces), 2))
        .cumsum(axis=1)
    )
    probabilities = np.exp(noise) / np.exp(noise).sum(axis=0)
    vocabulary = language_id.Vocabulary(pieces)
    log_priors = np.log([0.25, 0.75])
    return pieces, language_id.LanguageModel(
        vocabulary, ["x", "y"], probabilities, log_priors
    )


def reference_forward(
    word: bytes, log_probabilities: dict[bytes, np.ndarray]
) -> np.ndarray:
    text, log_alpha = b" " + word, [0]
    for end in range(1, len(text) + 1):
        starts = [
            s for s in range(max(end - 6, 0), end) if text[s:end] in log_probabilities
        ]
        path_scores = [
            log_alpha[start] + log_probabilities[text[start:end]] for start in starts
        ]
        log_alpha.append(np.logaddexp.reduce(path_scores))
    return log_alpha[-1]


def test_long_word_and_document_scores_match_reference_forward_pass():
    pieces, model = make_small_model(2)
    log_probs_by_piece = dict(zip(pieces, np.log(model.probabilities)))
    random_word = "".join(random.Random(1).choices("abc", k=5000))
    words = [
        "ab" * 2500,
        random_word,
        "日本" * 400,
        "a",
        *("b" * n for n in range(40, 120, 7)),
    ]
    expected = np.array(
        [reference_forward(word.encode(), log_probs_by_piece) for word in words]
    )
    assert model.word_log_likelihoods(pa.array(words)) == pytest.approx(
        expected, rel=1e-11
    )

    scores = expected.sum(axis=0) + model.log_priors
    (posteriors,) = model.posteriors(pa.array([", ".join(words).upper()]))
    assert posteriors == pytest.approx(np.exp(scores - np.logaddexp.reduce(scores)))


def test_expected_piece_counts_match_log_likelihood_gradient():
    pieces, model = make_small_model(3)
    words = [b"ab" * 200, b"cabbac", b"a"]
    log_probs = np.log(model.probabilities[:, 0])
    lattice, _ = model.vocabulary.lattice(pa.array(words))
    counts = np.bincount(lattice.pieces, lattice.posteriors(log_probs))

    def compute_log_likelihood(piece: bytes, delta: float) -> float:
        log_probs_by_piece = dict(zip(pieces, log_probs)) | {
            piece: log_probs[pieces.index(piece)] + delta
        }
        return sum(reference_forward(word, log_probs_by_piece) for word in words)

    for piece in (b" a", b"aba", b"b", b"bb", b"c"):
        gradient = (
            compute_log_likelihood(piece, 1e-4) - compute_log_likelihood(piece, -1e-4)
        ) / 2e-4
        assert counts[pieces.index(piece)] == pytest.approx(gradient, rel=1e-5)


def test_language_ties_are_broken_alphabetically(spark):
    _, model = make_small_model(4)
    tied_model = replace(
        model, probabilities=model.probabilities[:, [0, 0]], log_priors=np.zeros(2)
    )
    predictions = language_id.with_languages(
        documents(spark, make_document_rows(["abba"])), tied_model
    )
    assert collect_tuples(predictions, "lang_pred", "lang_score") == {("x", 0.5)}


def test_language_id_accuracy_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.01")
    predictions = queries.document_languages(spark, data_dir)
    held_out = predictions.filter("held_out").join(
        read_corpus(spark, data_dir), "doc_id"
    )
    assert (
        held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[
            0
        ]
        > 0.97
    )


def test_language_id_handles_edge_case_texts(spark, no_documents):
    vocabulary_path = resolve_vocabulary_path(queries.LANGUAGE_VOCABULARY)
    training_rows = [
        {"doc_id": 1, "lang": "vowels", "text": generate_text(1, 200, "aeiou")},
        {"doc_id": 2, "lang": "stops", "text": generate_text(2, 200, "ptkbdg")},
        {"doc_id": 3, "lang": None, "text": generate_text(3, 200, "ptkbdg")},
        {"doc_id": 4, "lang": "digits", "text": "123"},
    ]
    model = language_id.fit_language_model(
        documents(spark, training_rows * 2), vocabulary_path, iterations=1
    )
    mixed_language_text = (
        generate_text(4, 20_000, "aeiou") + " " + generate_text(5, 90_000, "ptkbdg")
    )
    texts = [*EDGE_CASE_TEXTS, "12 €, 3!", mixed_language_text]
    docs = documents(
        spark, [*make_document_rows(texts), {"text": "aeiou"}, {"text": "aeiou"}]
    )
    rows = collect_rows(language_id.with_languages(docs, model))
    predictions = {row["text"]: (row["lang_pred"], row["lang_score"]) for row in rows}
    assert len(rows) == len(texts) + 2
    assert {text for text, result in predictions.items() if result == ("und", 0)} == {
        *EDGE_CASE_TEXTS[:3],
        "12 €, 3!",
    }
    assert all(0 <= score <= 1 for _, score in predictions.values())
    assert (predictions[mixed_language_text][0], predictions["aeiou"][0]) == (
        "stops",
        "vowels",
    )

    assert language_id.with_languages(no_documents, model).isEmpty()
    empty_model = language_id.fit_language_model(no_documents, vocabulary_path)
    assert collect_tuples(
        language_id.with_languages(docs, empty_model).select("lang_pred").distinct()
    ) == {("und",)}


def test_forward_backward_matches_brute_force_enumeration():
    scores = np.random.default_rng(1).normal(0, 2, 9)
    transition_weight = 1.3
    starts = np.array([1, 0, 0, 0, 1, 1, 0, 0, 0], bool)
    tag_sequences = np.array(list(product([0, 1], repeat=9)))
    transition_counts = (
        tag_sequences[:, 1:] * tag_sequences[:, :-1] * ~starts[1:]
    ).sum(axis=1)
    weights = np.exp(tag_sequences @ scores + transition_weight * transition_counts)
    marginals, expected_transitions = crf.marginals(scores, starts, transition_weight)
    assert marginals == pytest.approx(weights @ tag_sequences / weights.sum())
    assert expected_transitions == pytest.approx(
        weights @ transition_counts / weights.sum()
    )


def test_toxicity_error_rates_on_held_out_documents(spark):
    data_dir = get_sample_dir("sf0.1")
    predictions = queries.toxic_documents(spark, data_dir).filter("held_out")
    labeled = predictions.join(read_corpus(spark, data_dir, "labels"), "doc_id")
    confusion_matrix = {
        (a, b): n for a, b, n in labeled.groupBy("toxic", "predicted").count().collect()
    }
    assert confusion_matrix.get((1, 0), 0) <= 0.07 * confusion_matrix[1, 1]
    assert confusion_matrix.get((0, 1), 0) <= 0.01 * confusion_matrix[0, 0]


def test_toxicity_detects_spans_and_handles_edge_case_texts(spark, no_documents):
    # "Grumblefizz" is a made-up insult.
    def generate_training_text(doc_id: int) -> str:
        words = generate_text(doc_id, 80).split()
        for _ in range(3 * (doc_id % 4 == 0)):
            words.insert(
                random.Random(doc_id + len(words)).randrange(80), "grumblefizz"
            )
        return " ".join(words)

    training_docs = documents(
        spark, [{"doc_id": n, "text": generate_training_text(n)} for n in range(160)]
    )
    label_rows = [{"doc_id": n, "toxic": int(n % 4 == 0)} for n in range(150)]
    labels = make_df(
        spark,
        LABELS_SCHEMA,
        [*label_rows, *label_rows[:9], {"doc_id": 155}, {"toxic": 1}],
    )
    model = toxicity.fit_toxicity(training_docs, labels)

    toxic_text = "é😀 “Grumblefizz”, rate grumblefizz GRUMBLEFIZZ."
    toxic_suffix_text = generate_text(1, 150_000) + " grumblefizz rate" * 300
    docs = documents(
        spark,
        [
            *make_document_rows([*EDGE_CASE_TEXTS, toxic_suffix_text]),
            {"text": toxic_text},
            {"text": toxic_text},
        ],
    )
    rows = collect_rows(toxicity.with_toxicity(docs, model))
    rows_by_text = {row["text"]: row for row in rows}
    assert len(rows) == len(EDGE_CASE_TEXTS) + 3
    assert all(math.isfinite(row["toxicity"]) for row in rows)
    assert {text for text, row in rows_by_text.items() if row["toxicity"] >= 0.5} == {
        toxic_text,
        toxic_suffix_text,
    }
    assert [
        toxic_text[span["start"] : span["end"]]
        for span in rows_by_text[toxic_text]["toxic_spans"]
    ] == [
        "Grumblefizz",
        "grumblefizz GRUMBLEFIZZ",
    ]

    assert toxicity.drop_toxic(no_documents, model).isEmpty()
    filtered_docs = toxicity.drop_toxic(
        docs, toxicity.fit_toxicity(no_documents, labels)
    )
    assert (filtered_docs.columns, filtered_docs.count()) == (docs.columns, len(rows))
