"""Language identification with one unigram model per language over a fixed subword vocabulary.

A word's probability is the sum over all its segmentations into subword pieces, computed with the
forward algorithm. The score therefore does not depend on a single tokenization designed for another
language. Piece probabilities are learned by expectation maximisation (EM), running the
forward-backward algorithm on the same lattices.
"""

import base64
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    to_binary_array,
    distinct_values,
    flatten_bytes,
    find_true_runs,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches,
    iter_text_slices,
)
from reelmart.llm.corpus import valid_utf8_text
from reelmart.llm.lattices import Lattice
from reelmart.llm.steps import checkpoint_step
from reelmart.operators.keyed import top_per_key
from reelmart.shipping import ship_library

UNDETERMINED = "und"

# Fraction of the probability mass distributed uniformly over all pieces.
_SMOOTHING = 1e-3
# Batch size limit for lattice computations: (words or bytes) times languages.
_LATTICE_CELLS = 1 << 18

# Matches letters of all scripts. Digits, ASCII punctuation and whitespace are word separators.
_IS_WORD_BYTE = np.array([chr(byte).isalpha() or byte >= 0x80 for byte in range(256)])

_Edges = list[tuple[int, int, np.ndarray, np.ndarray]]


class Vocabulary:
    """Byte-level subword pieces, stored as a trie for vectorized matching across many words."""

    def __init__(self, pieces: list[bytes]):
        pieces = sorted({*pieces, *(bytes([byte]) for byte in range(256))})
        self.size = len(pieces)
        prefixes = sorted(
            {piece[:end] for piece in pieces for end in range(len(piece) + 1)}
        )
        node_ids = {prefix: idx for idx, prefix in enumerate(prefixes)}
        branches = np.array(
            [node_ids[prefix[:-1]] << 8 | prefix[-1] for prefix in prefixes[1:]]
        )
        order = np.argsort(branches)
        self._branches = np.append(branches[order], 1 << 62)
        self._children = order + 1
        self._pieces = np.full(len(prefixes), -1)
        self._pieces[[node_ids[piece] for piece in pieces]] = np.arange(len(pieces))

    @classmethod
    def read(cls, path: str) -> "Vocabulary":
        """Load a vocabulary from a rank file, where each line starts with a base64-encoded piece."""
        lines = Path(path).read_bytes().splitlines()
        return cls([base64.b64decode(line.split()[0]) for line in lines if line])

    def edges(self, words: np.ndarray) -> _Edges:
        """Return ``(start, end, rows, pieces)`` for all matches in a word matrix, sorted by ``start``."""
        matches = []
        for start in range(words.shape[1]):
            rows = np.arange(len(words))
            nodes = np.zeros(len(words), np.int64)
            for end in range(start + 1, words.shape[1] + 1):
                has_child, nodes = self._descend(nodes, words[rows, end - 1])
                if not has_child.any():
                    break
                rows = rows[has_child]
                pieces = self._pieces[nodes]
                matches.append((start, end, rows[pieces >= 0], pieces[pieces >= 0]))
        return matches

    def lattice(self, words: pa.Array) -> tuple[Lattice, np.ndarray]:
        """Return the lattice of the concatenated, space-prefixed ``words`` and the word offsets."""
        data, offsets = flatten_bytes(words)
        data = np.insert(data, offsets[:-1], ord(" "))
        offsets = offsets + np.arange(len(offsets))
        word_ends = np.repeat(offsets[1:], np.diff(offsets))
        starts, nodes, matches = np.arange(len(data)), np.zeros(len(data), np.int64), []
        while len(starts):
            has_child, nodes = self._descend(nodes, data[starts + len(matches)])
            starts = starts[has_child]
            ends, pieces = starts + len(matches) + 1, self._pieces[nodes]
            matches.append([values[pieces >= 0] for values in (starts, ends, pieces)])
            can_extend = ends < word_ends[starts]
            starts, nodes = starts[can_extend], nodes[can_extend]
        return Lattice.of(*map(np.concatenate, zip(*matches))), offsets

    def _descend(
        self, nodes: np.ndarray, next_bytes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of the ``nodes`` that have a child for their next byte, and those children."""
        keys = nodes << 8 | next_bytes
        branch_indices = np.searchsorted(self._branches, keys)
        has_child = self._branches[branch_indices] == keys
        return has_child, self._children[branch_indices[has_child]]


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities of each piece (rows) in each language (columns), with the language priors."""

    vocabulary: Vocabulary
    languages: list[str]
    probabilities: np.ndarray
    log_priors: np.ndarray

    def word_log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return each word's log-likelihood per language, marginalized over all segmentations.

        Words too short to underflow float64 are computed in linear space, purely for speed.
        """
        n_languages = len(self.languages)
        float_info = np.finfo(np.float64)
        max_safe_bytes = np.log(float_info.tiny / float_info.eps) / np.log(
            self.probabilities.min()
        )
        is_short = np.diff(flatten_bytes(words)[1]) + 1 < max_safe_bytes
        short_indices = np.flatnonzero(is_short)
        long_indices = np.flatnonzero(~is_short)
        result = np.empty((len(words), n_languages))
        for indices, matrix in _batch_words_by_length(
            words.take(short_indices), n_languages
        ):
            edges = self.vocabulary.edges(matrix)
            result[short_indices[indices]] = np.log(
                _forward(edges, matrix.shape, self.probabilities)[-1]
            )
        for chunk in iter_text_slices(
            words.take(long_indices), _LATTICE_CELLS // n_languages
        ):
            lattice, offsets = self.vocabulary.lattice(words.take(long_indices[chunk]))
            result[long_indices[chunk]] = lattice.totals(
                np.log(self.probabilities), offsets
            )
        return result

    def posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the posterior probability of each language for each text."""
        words, offsets = split_words(texts)
        distinct_words, word_indices = distinct_values(words)
        text_indices = offsets_to_parent_indices(offsets)
        log_likelihoods = np.ascontiguousarray(
            self.word_log_likelihoods(distinct_words).T
        )
        sums = [
            np.bincount(text_indices, word_scores[word_indices], len(texts))
            for word_scores in log_likelihoods
        ]
        scores = np.column_stack(sums) + self.log_priors
        odds = np.exp(scores - scores.max(axis=1, keepdims=True))
        return odds / odds.sum(axis=1, keepdims=True)


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    *,
    docs_per_language: int = 1000,
    iterations: int = 3,
    max_languages: int = 256,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns of a bounded sample of ``docs``.

    The sample contains the full texts of the first ``docs_per_language`` ids of each language in
    hash order. Spark computes the word counts and each iteration's expected piece counts. Model size
    is vocabulary size times the number of languages, and exceeding ``max_languages`` raises
    ``ValueError``. Rows with a null id, a null language or no letters provide no training data.
    """
    spark = docs.sparkSession
    ship_library(spark)
    vocabulary = Vocabulary.read(vocabulary_path)
    labelled = docs.select("doc_id", "lang", valid_utf8_text().alias("text")).dropna()
    doc_counts = dict(
        labelled.groupBy("lang").count().limit(max_languages + 1).collect()
    )
    if len(doc_counts) > max_languages:
        raise ValueError(f"There are more than {max_languages} languages")

    sampled_ids = _sample_ids(labelled, doc_counts, docs_per_language)
    sample = labelled.join(F.broadcast(sampled_ids), ["doc_id", "lang"], "left_semi")
    word_counts = checkpoint_step(
        sample.mapInArrow(_count_words, "lang string, word binary, count long")
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    languages = sorted(
        row.lang for row in word_counts.select("lang").distinct().collect()
    )
    probabilities = np.full((vocabulary.size, len(languages)), 1 / vocabulary.size)
    log_priors = np.log([doc_counts[language] for language in languages])
    for _ in range(iterations if languages else 0):
        model = LanguageModel(vocabulary, languages, probabilities, log_priors)
        probabilities = _run_em_step(model, word_counts)
    return LanguageModel(vocabulary, languages, probabilities, log_priors)


def with_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language ``lang_pred`` and its probability ``lang_score``, using only ``text``.

    Requires no shuffle. Texts that are null or contain no letters get ``und`` with score 0, as do
    all texts if the model has no languages. Long texts are not truncated, and ties go to the
    language that sorts first. Every row is scored regardless of its id. Existing columns with the
    output names are overwritten, and empty input produces empty output.
    """
    if not model.languages:
        return docs.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "lang_score": F.lit(0.0)}
        )
    ship_library(docs.sparkSession)

    @F.arrow_udf("language string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        posteriors = np.concatenate(
            [model.posteriors(texts[rows]) for rows in iter_text_slices(texts)]
        )
        has_letter = pc.match_substring_regex(texts, r"\p{L}")
        language = pa.array(model.languages).take(posteriors.argmax(axis=1))
        columns = [
            pc.if_else(has_letter, language, UNDETERMINED),
            pc.if_else(has_letter, posteriors.max(axis=1), 0.0),
        ]
        return pa.StructArray.from_arrays(columns, ["language", "score"])

    prediction = predict(valid_utf8_text())
    return docs.withColumns(
        {"lang_pred": prediction["language"], "lang_score": prediction["score"]}
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of lowercased words and each text's offsets into it."""
    data, offsets = flatten_bytes(pc.utf8_lower(texts))
    in_word = _IS_WORD_BYTE[data]
    starts, ends = find_true_runs(in_word, offsets)
    return to_binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def _sample_ids(
    labelled: DataFrame, doc_counts: dict[str, int], docs_per_language: int
) -> DataFrame:
    """Return the first ``docs_per_language`` ids of each language in hash order.

    Hashes are uniform, so these ids fall below a cutoff estimated from the language's document
    count. Filtering on that cutoff before ranking avoids skew when one language dominates.
    """
    hash_fraction = F.xxhash64("doc_id") / 2.0**64 + 0.5
    entries = [F.lit(value) for entry in doc_counts.items() for value in entry]
    doc_count = F.create_map(*entries)[F.col("lang")] if entries else F.lit(0)
    candidates = labelled.select("doc_id", "lang").filter(
        hash_fraction * doc_count <= 1.25 * docs_per_language + 50
    )
    return top_per_key(
        candidates, ["lang"], [hash_fraction, F.col("doc_id")], docs_per_language
    )


def _batch_words_by_length(
    words: pa.Array, n_languages: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices and byte matrices of equal-length words, with a space as the word-start marker."""
    data, offsets = flatten_bytes(words)
    lengths = np.diff(offsets)
    for length in np.unique(lengths):
        indices = np.flatnonzero(lengths == length)
        for chunk in np.array_split(
            indices, len(indices) * n_languages // _LATTICE_CELLS + 1
        ):
            word_bytes = data[offsets[chunk, None] + np.arange(length)]
            yield chunk, np.insert(word_bytes, 0, ord(" "), axis=1)


def _forward(
    edges: _Edges, shape: tuple[int, int], probabilities: np.ndarray
) -> np.ndarray:
    """Compute forward probabilities over all segmentations, indexed by position, word and language."""
    n_words, length = shape
    alpha = np.zeros((length + 1, n_words, probabilities.shape[1]))
    alpha[0] = 1
    for start, end, rows, pieces in edges:
        alpha[end][rows] += alpha[start].take(rows, 0) * probabilities.take(pieces, 0)
    return alpha


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, offsets = split_words(batch["text"])
        rows = pa.table(
            {
                "lang": batch["lang"].take(offsets_to_parent_indices(offsets)),
                "word": words,
            }
        )
        counts = rows.group_by(["lang", "word"], use_threads=False).aggregate(
            [([], "count_all")]
        )
        yield from counts.rename_columns({"count_all": "count"}).to_batches()


def _run_em_step(model: LanguageModel, word_counts: DataFrame) -> np.ndarray:
    """Run one EM iteration: normalize and smooth the expected piece counts under ``model``."""
    expected = (
        word_counts.mapInArrow(
            lambda batches: _expected_counts(batches, model),
            "piece long, language long, n double",
        )
        .groupBy("piece", "language")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    counts = np.zeros_like(model.probabilities)
    counts[expected["piece"].to_numpy(), expected["language"].to_numpy()] = expected[
        "n"
    ].to_numpy()
    return (1 - _SMOOTHING) * counts / counts.sum(axis=0) + _SMOOTHING / len(counts)


def _expected_counts(
    batches: Iterator[pa.RecordBatch], model: LanguageModel
) -> Iterator[pa.RecordBatch]:
    counts = np.zeros_like(model.probabilities)
    for batch in batches:
        language_indices = pc.index_in(
            batch["lang"], pa.array(model.languages)
        ).to_numpy()
        for language in np.unique(language_indices):
            language_batch = batch.filter(language_indices == language)
            log_probabilities = np.log(model.probabilities[:, language])
            for word_counts in split_batches([language_batch], "word", _LATTICE_CELLS):
                lattice, offsets = model.vocabulary.lattice(word_counts["word"])
                occurrences = word_counts["count"].to_numpy()[
                    offsets_to_parent_indices(offsets)[lattice.starts]
                ]
                expected = lattice.posteriors(log_probabilities) * occurrences
                counts[:, language] += np.bincount(
                    lattice.pieces, expected, len(counts)
                )
    piece, language = np.nonzero(counts)
    yield pa.record_batch(
        {
            "piece": piece.copy(),
            "language": language.copy(),
            "n": counts[piece, language],
        }
    )
