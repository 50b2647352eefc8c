"""Toxic span detection and document scoring with a linear-chain conditional random field (CRF).

The CRF tags each token using its word, its prefixes and the neighbouring tags, and is trained on
token-level labels. When only documents are labelled, ``label_tokens`` infers the token labels: a
word in a toxic document is toxic if it, or its stem, is significantly overrepresented in toxic
documents. Forward-backward gives each token's marginal probability. The document score is computed
from the sum of these marginals, adjusted for text length.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm import crf
from reelmart.llm.batches import (
    to_binary_array,
    distinct_values,
    flatten_bytes,
    find_true_runs,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    to_span_list_array,
    iter_text_slices,
)
from reelmart.llm.corpus import valid_utf8_text
from reelmart.shipping import ship_library

THRESHOLD = 0.5

# Ignore marginals below this value; otherwise any sufficiently long text would score as toxic.
_FAINT = 0.01

_PREFIX_LENGTHS = range(3, 11)
_IS_WORD_BYTE = np.array([chr(byte).isalnum() or byte >= 0x80 for byte in range(256)])
# Non-ASCII punctuation in UTF-8: (lead byte, min second byte, max second byte, length in bytes).
_PUNCTUATION = [(0xC2, 0xA0, 0xBF, 2), (0xE2, 0x80, 0x81, 3), (0xE3, 0x80, 0x80, 3)]

# Criteria for selecting a feature as a toxicity marker: minimum document frequency, maximum words
# counted per document, and minimum lift in toxic documents.
_MIN_DOCUMENTS = 3
_MAX_WORDS_PER_DOCUMENT = 3
_MIN_LIFT = 12
_SEARCHES, _STEM_LETTERS = 3, 5
_NUM_MINHASHES = 3

_STEPS = 60
_TOKENS_PER_STEP = 1 << 16
_LEARNING_RATE = 0.7
_SCORING_BATCH_BYTES = 1 << 19


@dataclass(frozen=True)
class Tokens:
    """A batch of tokenised texts, stored as flat arrays."""

    #: The lowercase vocabulary, and each token's index into it.
    words: pa.Array
    word: np.ndarray
    #: The offsets of each text's tokens.
    offsets: np.ndarray
    #: Each token's start and exclusive end byte offsets in the concatenated texts.
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        data, offsets = flatten_bytes(texts)
        in_word = _IS_WORD_BYTE[data]
        for lead, low, high, length in _PUNCTUATION:
            matches = np.flatnonzero(data[:-1] == lead)
            matches = matches[(data[matches + 1] >= low) & (data[matches + 1] <= high)]
            in_word[matches[:, None] + np.arange(length)] = False
        starts, ends = find_true_runs(in_word, offsets)
        raw_vocab, raw_ids = distinct_values(
            to_binary_array(data[in_word], lengths_to_offsets(ends - starts))
        )
        vocab, word_ids = distinct_values(pc.utf8_lower(raw_vocab.cast(pa.string())))
        return cls(
            vocab, word_ids[raw_ids], np.searchsorted(starts, offsets), starts, ends
        )

    def is_first(self) -> np.ndarray:
        """Return a mask of the first token in each text."""
        mask = np.zeros(len(self.word) + 1, bool)
        mask[self.offsets] = True
        return mask[:-1]

    def features(self) -> pa.Array:
        """Return a flattened matrix with one row per feature type and one column per distinct word.

        The features are the word with a trailing space, and its prefixes (null if it is too short).
        """
        lengths = pc.utf8_length(self.words)
        missing = pa.scalar(None, pa.string())
        prefixes = [
            pc.if_else(
                pc.greater_equal(lengths, n),
                pc.utf8_slice_codeunits(self.words, 0, n),
                missing,
            )
            for n in _PREFIX_LENGTHS
        ]
        return pa.concat_arrays(
            [pc.binary_join_element_wise(self.words, "", " "), *prefixes]
        )

    def feature_numbers(self, feature_vocab: pa.Array) -> np.ndarray:
        """Return each feature's index in ``feature_vocab``, or ``len(feature_vocab)`` if absent."""
        indices = pc.index_in(
            self.features(), feature_vocab, skip_nulls=True
        ).fill_null(len(feature_vocab))
        return indices.to_numpy().reshape(1 + len(_PREFIX_LENGTHS), -1)


@dataclass(frozen=True)
class Tagger:
    """CRF parameters. The last entry of ``weights`` is 0 and is used for unknown features."""

    features: pa.Array
    weights: np.ndarray
    bias: float
    bond: float

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return the probability that each token is toxic."""
        scores = (
            self.weights[tokens.feature_numbers(self.features)].sum(axis=0) + self.bias
        )
        return crf.marginals(scores[tokens.word], tokens.is_first(), self.bond)[0]


@dataclass(frozen=True)
class ToxicityModel:
    """A tagger and the logistic regression weights that map its marginals to a document score."""

    tagger: Tagger
    calibration: np.ndarray

    def judge(self, texts: pa.Array) -> pa.Array:
        """Return the toxicity ``score`` and toxic ``spans`` of each text."""
        tokens = Tokens.of(texts)
        marginals = self.tagger.marginals(tokens)
        scores = _sigmoid(
            _document_features(marginals, tokens.offsets) @ self.calibration
        )

        run_starts, run_ends = find_true_runs(marginals >= THRESHOLD, tokens.offsets)
        span_offsets = np.searchsorted(run_starts, tokens.offsets)
        data, offsets = flatten_bytes(texts)
        continuations = np.flatnonzero(data & 0xC0 == 0x80)
        text_starts, starts, ends = (
            positions - np.searchsorted(continuations, positions)
            for positions in (
                offsets[offsets_to_parent_indices(span_offsets)],
                tokens.starts[run_starts],
                tokens.ends[run_ends - 1],
            )
        )
        columns = [
            pa.array(scores),
            to_span_list_array(starts - text_starts, ends - text_starts, span_offsets),
        ]
        return pa.StructArray.from_arrays(columns, ["score", "spans"])


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    *,
    docs_per_class: int = 2500,
    bytes_per_class: int = 6 << 20,
) -> ToxicityModel:
    """Train on a bounded sample of the ``docs`` that ``labels`` marks as ``toxic`` 1 or 0.

    Takes the first ``docs_per_class`` documents of each class in hash order, skipping any whose
    full text would exceed the ``bytes_per_class`` budget. Only this sample is collected to the
    driver. Scores are calibrated to the class proportions of all labelled documents.

    Null labels are ignored, and a document with several labels is toxic if any of them is.
    Near-duplicates count once. With no toxic examples, every score is near 0; with no clean
    examples, no word is tagged and every score is near 1.
    """
    doc_labels = (
        labels.filter(F.col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(F.col("toxic").cast("int") != 0).alias("toxic"))
    )
    texts = docs.select("doc_id", valid_utf8_text().alias("text"))
    labelled = doc_labels.join(texts.select("doc_id"), "doc_id", "left_semi")
    class_sizes = dict(labelled.groupBy("toxic").count().collect())
    hash_ordered = labelled.orderBy(F.xxhash64("doc_id"), "doc_id")
    classes = (False, True)
    candidates = [
        hash_ordered.filter(F.col("toxic") == toxic).limit(docs_per_class)
        for toxic in classes
    ]
    sample = _fetch_sample(texts, candidates[0].union(candidates[1]), bytes_per_class)
    is_toxic = sample["toxic"].to_numpy(zero_copy_only=False)
    return fit_from_examples(
        sample["text"], is_toxic, [class_sizes.get(toxic, 0) for toxic in classes]
    )


def fit_from_examples(
    texts: pa.Array, is_toxic: np.ndarray, class_sizes: list[int]
) -> ToxicityModel:
    """Train on texts sampled from a population of ``class_sizes`` clean and toxic documents."""
    unique_indices = _deduplicate_examples(Tokens.of(texts), is_toxic)
    texts, is_toxic = texts.take(unique_indices), is_toxic[unique_indices]
    tokens = Tokens.of(texts)
    tagger = fit_tagger(tokens, label_tokens(tokens, is_toxic))

    batches = (
        Tokens.of(texts[rows]) for rows in iter_text_slices(texts, _SCORING_BATCH_BYTES)
    )
    doc_features = [
        _document_features(tagger.marginals(batch), batch.offsets) for batch in batches
    ]
    weights = (class_sizes / np.bincount(is_toxic, minlength=2).clip(1))[
        is_toxic.astype(int)
    ]
    calibration = _calibrate(
        np.vstack([np.empty((0, 3)), *doc_features]), is_toxic, weights
    )
    return ToxicityModel(tagger, calibration)


def with_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``toxic_spans`` columns, computed from ``text`` alone.

    A span is the ``(start, end)`` of a run of toxic words, in zero-based code points. No shuffle is
    needed. Null and empty texts are scored as having no words, and long texts are not truncated.
    Every row is scored regardless of its id. Existing columns with either name are replaced, and
    empty input returns no rows.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("score double, spans array<struct<start: long, end: long>>")
    def score_texts(texts: pa.Array) -> pa.Array:
        slices = iter_text_slices(texts, _SCORING_BATCH_BYTES)
        return pa.concat_arrays([model.judge(texts[rows]) for rows in slices])

    prediction = score_texts(valid_utf8_text())
    return docs.withColumns(
        {"toxicity": prediction["score"], "toxic_spans": prediction["spans"]}
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    scored = with_toxicity(docs.select("text", F.struct("*").alias("row")), model)
    return scored.filter(F.col("toxicity") < threshold).select("row.*")


def label_tokens(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Infer token-level toxicity labels from document-level labels.

    Marker selection is repeated on the toxic documents not yet covered by a marker, which reveals
    rarer markers such as those of a low-resource language. A final pass tests words that share a
    stem with a marked word. There are few of these, so the significance threshold is lower.
    """
    token_docs = offsets_to_parent_indices(tokens.offsets)
    n_words = len(tokens.words)
    is_marked = np.zeros(n_words, bool)
    if is_toxic.all() or not is_toxic.any():
        return is_marked[tokens.word]
    feature_vocab = tokens.features().drop_null().unique()
    feature_ids = tokens.feature_numbers(feature_vocab)
    n_bins = len(feature_vocab) + 1
    doc_ids, word_ids = np.divmod(
        np.unique(token_docs * n_words + tokens.word), n_words
    )

    def count_features(doc_mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each feature's capped distinct-word count and document frequency in the subset."""
        selected = doc_mask[doc_ids]
        counts = np.zeros(n_bins)
        doc_freq = np.zeros(n_bins)
        for feature_row in feature_ids:
            pairs, n = np.unique(
                doc_ids[selected] * n_bins + feature_row[word_ids[selected]],
                return_counts=True,
            )
            counts += np.bincount(
                pairs % n_bins, n.clip(max=_MAX_WORDS_PER_DOCUMENT), n_bins
            )
            doc_freq += np.bincount(pairs % n_bins, minlength=n_bins)
        return counts[:-1], doc_freq[:-1]

    clean_counts, _ = count_features(~is_toxic)
    toxic_stats = count_features(is_toxic)
    # Exclude common words that merely share a prefix with a toxic word.
    is_common = (clean_counts >= 2) & (
        _lift(toxic_stats[0], clean_counts) < _MIN_LIFT / 4
    )

    def find_marked_words(
        toxic_counts: np.ndarray, doc_freq: np.ndarray, is_candidate: np.ndarray
    ) -> np.ndarray:
        is_marker = (doc_freq >= _MIN_DOCUMENTS) & (
            _lift(toxic_counts, clean_counts) >= _MIN_LIFT
        )
        is_marker &= _is_significant(toxic_counts, clean_counts, is_candidate)
        return (
            np.append(is_marker, False)[feature_ids].any(axis=0)
            & ~is_common[feature_ids[0]]
        )

    uncovered_stats = toxic_stats
    for _ in range(_SEARCHES):
        is_marked |= find_marked_words(
            *uncovered_stats, np.ones(len(feature_vocab), bool)
        )
        is_covered = np.bincount(doc_ids, is_marked[word_ids], len(is_toxic)) > 0
        uncovered_stats = count_features(is_toxic & ~is_covered)

    stems = feature_ids[1 + _PREFIX_LENGTHS.index(_STEM_LETTERS)]
    same_stem_ids = feature_ids[0][
        np.isin(stems, stems[is_marked]) & (stems < len(feature_vocab))
    ]
    is_marked |= find_marked_words(
        *toxic_stats, np.isin(np.arange(len(feature_vocab)), same_stem_ids)
    )
    return is_marked[tokens.word] & is_toxic[token_docs]


def fit_tagger(tokens: Tokens, is_toxic: np.ndarray) -> Tagger:
    """Maximise the likelihood of the token labels with AdaGrad on mini-batches of whole texts.

    Only features of words labelled toxic at least once get a weight.
    """
    has_toxic_label = (
        np.bincount(tokens.word[is_toxic], minlength=len(tokens.words)) > 0
    )
    feature_mask = np.tile(has_toxic_label, 1 + len(_PREFIX_LENGTHS))
    features = tokens.features().filter(feature_mask).drop_null().unique()
    feature_ids = tokens.feature_numbers(features)
    is_first = tokens.is_first()
    # Layout: feature weights, unknown-feature weight, bias, transition weight (``Tagger.bond``).
    weights = np.zeros(len(features) + 3)
    weights[-2] = np.log((is_toxic.sum() + 1e-3) / (len(is_toxic) + 1))
    squared_grad_sum = np.ones_like(weights)
    rng = np.random.default_rng(0)
    lengths = np.diff(tokens.offsets)
    for _ in range(_STEPS if is_toxic.any() else 0):
        shuffled = rng.permutation(len(lengths))
        batch_docs = shuffled[
            lengths_to_offsets(lengths[shuffled])[:-1] < _TOKENS_PER_STEP
        ]
        batch = ranges(tokens.offsets[batch_docs], lengths[batch_docs])
        batch_features, starts, labels = (
            feature_ids[:, tokens.word[batch]],
            is_first[batch],
            is_toxic[batch],
        )
        marginals, expected_transitions = crf.marginals(
            weights[batch_features].sum(axis=0) + weights[-2], starts, weights[-1]
        )
        error = labels - marginals
        gradient = sum(
            np.bincount(feature_row, error, len(weights))
            for feature_row in batch_features
        )
        observed_transitions = np.count_nonzero(labels[:-1] & labels[1:] & ~starts[1:])
        gradient[-3:] = 0, error.sum(), observed_transitions - expected_transitions
        squared_grad_sum += gradient**2
        weights += _LEARNING_RATE * gradient / np.sqrt(squared_grad_sum)
    return Tagger(features, weights[:-2], weights[-2], weights[-1])


def _lift(toxic_counts: np.ndarray, clean_counts: np.ndarray) -> np.ndarray:
    """Return the ratio of each feature's relative frequency in toxic versus clean texts."""
    return (
        toxic_counts
        / (toxic_counts.sum() + 1)
        / (clean_counts / (clean_counts.sum() + 1) + 1e-12)
    )


def _is_significant(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, is_candidate: np.ndarray
) -> np.ndarray:
    """Run a likelihood-ratio test on the candidate features, corrected for multiple comparisons."""
    total = toxic_counts + clean_counts
    toxic_rate = (toxic_counts.sum() + 1) / (total.sum() + 2)
    log_likelihood_ratio = sum(
        observed * np.log(observed.clip(min=1) / (total.clip(min=1) * expected_rate))
        for observed, expected_rate in (
            (toxic_counts, toxic_rate),
            (clean_counts, 1 - toxic_rate),
        )
    )
    return is_candidate & (
        log_likelihood_ratio
        >= np.log(1 + np.count_nonzero(is_candidate & (total >= _MIN_DOCUMENTS)))
    )


def _fetch_sample(
    texts: DataFrame, candidates: DataFrame, bytes_per_class: int
) -> pa.RecordBatch:
    """Collect ``text`` and ``toxic`` for a bounded set of ids, within each class's byte budget."""
    grouped = texts.join(F.broadcast(candidates), "doc_id").groupBy("doc_id", "toxic")
    sizes = grouped.agg(F.max(F.octet_length("text")).alias("size"))
    remaining_bytes = {False: bytes_per_class, True: bytes_per_class}
    selected = []
    for doc_id, toxic, size in sizes.orderBy(F.xxhash64("doc_id"), "doc_id").collect():
        if size <= remaining_bytes[toxic]:
            remaining_bytes[toxic] -= size
            selected.append((doc_id, toxic))
    selected_table = pa.table(
        {
            "doc_id": pa.array([doc_id for doc_id, _ in selected], pa.int64()),
            "toxic": pa.array([toxic for _, toxic in selected], pa.bool_()),
        }
    )
    rows = texts.join(
        F.broadcast(texts.sparkSession.createDataFrame(selected_table)), "doc_id"
    )
    sample = rows.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")).toArrow()
    sample = sample.sort_by("doc_id")
    return pa.record_batch(
        {name: sample[name].combine_chunks() for name in ("text", "toxic")}
    )


def _deduplicate_examples(tokens: Tokens, is_toxic: np.ndarray) -> np.ndarray:
    """Return indices of texts that share no bigram MinHash with an earlier text of the same class.

    Without deduplication, every rare word in a heavily copied toxic text would look like a marker.
    """
    is_unique = np.ones(len(is_toxic), bool)
    non_empty = np.flatnonzero(np.diff(tokens.offsets))
    rng = np.random.default_rng(0)
    for _ in range(_NUM_MINHASHES if len(non_empty) else 0):
        word_hashes, prev_hashes = rng.integers(1 << 62, size=(2, len(tokens.words)))
        bigram_hashes = word_hashes[tokens.word] ^ np.where(
            tokens.is_first(), 0, prev_hashes[np.roll(tokens.word, 1)]
        )
        signatures = (
            2 * np.minimum.reduceat(bigram_hashes, tokens.offsets[non_empty])
            + is_toxic[non_empty]
        )
        _, first_indices = np.unique(signatures, return_index=True)
        is_unique[np.delete(non_empty, first_indices)] = False
    return np.flatnonzero(is_unique)


def _document_features(marginals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return per-text features: intercept, log expected toxic token count and log token count."""
    lengths = np.diff(offsets)
    expected = np.bincount(
        offsets_to_parent_indices(offsets),
        marginals * (marginals >= _FAINT),
        len(lengths),
    )
    return np.column_stack(
        [np.ones(len(lengths)), np.log(expected + 0.25), np.log(lengths + 100)]
    )


def _calibrate(
    features: np.ndarray, is_toxic: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit a lightly regularised logistic regression using Newton's method."""
    if is_toxic.all() or not is_toxic.any():
        return np.array([10.0 if is_toxic.any() else -10.0, 0, 0])
    weights = weights / weights.mean()
    ridge = np.diag([1e-3, 0.1, 1.0])
    coefficients = np.zeros(3)
    for _ in range(30):
        probs = _sigmoid(features @ coefficients)
        gradient = features.T @ (weights * (is_toxic - probs)) - ridge @ coefficients
        hessian = (features.T * (weights * probs * (1 - probs))) @ features + ridge
        coefficients += np.linalg.solve(hessian, gradient)
    return coefficients


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
