"""Top-k document retrieval for a set of query items, using integer BM25 scores.

Scores are computed by tiled matrix multiplication. Each item tile has a small local vocabulary, and
multiplying its term weights by those terms' impacts in a document tile scores all pairs at once.
The multiplication uses float64, with the number of terms limited so that every sum is an integer
below 2^53 and therefore exact. Each task keeps only its top hits per item, and no text is shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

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
)
from reelmart.llm.corpus import deduplicate_by_key, text_or_empty
from reelmart.llm.steps import int_div, checkpoint_step, with_offsets
from reelmart.operators.frames import union_all
from reelmart.operators.keyed import top_per_key
from reelmart.shipping import ship_library

# Terms consist of ASCII letters, digits and any non-ASCII characters. This lookup table maps term
# bytes to their lowercased form and separator bytes to 0.
_TERM_BYTES = np.array(
    [b if b > 127 else ord(chr(b).lower()) * chr(b).isalnum() for b in range(256)],
    np.uint8,
)

_MAX_IMPACT = 10**6
_FLOAT64_EXACT_INT_LIMIT = 2**53

# Size of one retained hit in task memory.
_HIT_BYTES = 24
# Number of tasks whose hits are merged together before the final top-k per item.
_TASKS_PER_MERGE = 1024

_MATCHES_SCHEMA = "doc_id long, n_terms long, terms binary, counts binary"
_HITS_SCHEMA = "item_id long, doc_id long, score long"


@dataclass(frozen=True)
class BM25Params:
    """BM25 parameters as scaled integers: ``k1`` in tenths and ``b`` in hundredths."""

    k1: int = 20
    b: int = 50

    def __post_init__(self) -> None:
        # Outside these ranges an impact can exceed _MAX_IMPACT, which exact summation relies on.
        if self.k1 < 0 or not 0 <= self.b <= 100:
            raise ValueError(
                f"k1 must not be negative, and b must lie from 0 to 100: {self}"
            )


@dataclass(frozen=True)
class TilingConfig:
    """Tile and block sizes that limit memory usage. They do not affect the result."""

    items: int = 256
    documents: int = 512
    terms: int = 4096
    #: Size of a broadcast item block, exceeded by at most one item. Each block scans the corpus.
    block_bytes: int = 16 << 20


def search(
    docs: DataFrame,
    items: DataFrame,
    *,
    top: int = 50,
    scoring: BM25Params = BM25Params(),
    tiling: TilingConfig = TilingConfig(),
) -> DataFrame:
    """Return the ``top`` documents with a positive ``score`` per ``item_id``, ranked from 1.

    Text is split on ASCII control characters, spaces and punctuation, and A-Z is lowercased. Let
    ``N`` be the number of documents with terms, ``L`` their total term count, and ``df`` a term's
    document frequency. The term's weight is ``floor(1000 ln((2N + 2) / (2df + 1)))``. If it occurs
    ``tf`` times in a document of ``n`` terms, its impact is ``10^9 tf div (1000 tf + k1 m)``, where
    ``m = 100 - b + (b n N div L)``. The score is the sum of weight times impact over the item's
    distinct terms.

    Ties are broken by ascending ``doc_id``. Null and empty texts have no terms and never match.
    Long texts are not truncated. In both inputs, null and duplicate ids are handled by
    ``deduplicate_by_key``. Other columns are ignored. The result is empty if either input is empty.
    """
    if top < 1:
        raise ValueError(f"At least one document must be asked for, not {top}")
    spark = docs.sparkSession
    ship_library(spark)
    docs, items = _prepare_binary_texts(docs, "doc_id"), _prepare_binary_texts(
        items, "item_id"
    )
    positioned = with_offsets(
        items, "position", F.length("text") + top * _HIT_BYTES, ["item_id"]
    )
    blocks = checkpoint_step(
        positioned.withColumn("block", int_div("position", tiling.block_bytes))
    )
    block_hits = [
        _search_block(
            docs, blocks.filter(F.col("block") == block).toArrow(), top, scoring, tiling
        )
        for (block,) in blocks.select("block").distinct().collect()
    ]
    all_hits = union_all(block_hits or [spark.createDataFrame([], _HITS_SCHEMA)])
    return _select_top_hits(all_hits, ["item_id"], top).select(
        "item_id", "rank", "doc_id", "score"
    )


def split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Tokenize ``texts``, returning a flat array of terms and each text's offsets into it."""
    data, offsets = flatten_bytes(texts)
    lowercased = _TERM_BYTES[data]
    in_term = lowercased != 0
    starts, ends = find_true_runs(in_term, offsets)
    return to_binary_array(
        lowercased[in_term], lengths_to_offsets(ends - starts)
    ), np.searchsorted(starts, offsets)


def max_exact_terms(max_weight: int) -> int:
    """Return the maximum number of weight-impact products guaranteed to sum to less than 2^53."""
    return (_FLOAT64_EXACT_INT_LIMIT - 1) // (max(max_weight, 1) * _MAX_IMPACT)


class _CorpusStats(NamedTuple):
    n_documents: int
    n_terms: int
    #: IDF weight of each term in the block's vocabulary; 0 if no document contains it.
    weights: np.ndarray


class _WeightTile(NamedTuple):
    """A slice of an item tile's ``terms``, with the coordinates of its nonzero item-term cells."""

    terms: np.ndarray
    rows: np.ndarray
    columns: np.ndarray


class _ItemTile(NamedTuple):
    item_ids: np.ndarray
    parts: list[_WeightTile]


class _Hits(NamedTuple):
    rows: np.ndarray
    doc_ids: np.ndarray
    scores: np.ndarray


def _prepare_binary_texts(df: DataFrame, key: str) -> DataFrame:
    deduplicated = deduplicate_by_key(df.select(F.col(key).cast("long"), "text"), key)
    return deduplicated.select(key, text_or_empty().cast("binary").alias("text"))


def _select_top_hits(hits: DataFrame, keys: list[str], top: int) -> DataFrame:
    return top_per_key(hits, keys, [F.desc("score"), F.asc("doc_id")], top)


def _search_block(
    docs: DataFrame,
    items: pa.Table,
    top: int,
    scoring: BM25Params,
    tiling: TilingConfig,
) -> DataFrame:
    """Return candidate hits for one block of items, a superset of each item's ``top`` hits."""
    sc = docs.sparkSession.sparkContext
    terms, offsets = split_terms(items["text"].combine_chunks())
    vocabulary, term_ids = distinct_values(terms)
    vocabulary_bc = sc.broadcast(vocabulary)
    matches = checkpoint_step(
        docs.mapInArrow(
            lambda batches: _count_term_frequencies(batches, vocabulary_bc.value),
            _MATCHES_SCHEMA,
        )
    )
    stats = _compute_corpus_stats(matches, len(vocabulary))
    tiles = _build_item_tiles(
        items["item_id"].to_numpy(), term_ids, offsets, stats.weights, tiling
    )
    tiles_and_stats_bc = sc.broadcast((list(tiles), stats))
    hits = matches.mapInArrow(
        lambda batches: _rank_documents(
            batches, *tiles_and_stats_bc.value, top, scoring, tiling.documents
        ),
        _HITS_SCHEMA,
    )
    keyed_hits = hits.withColumn(
        "merge", int_div(F.spark_partition_id(), _TASKS_PER_MERGE)
    )
    merged = checkpoint_step(
        _select_top_hits(keyed_hits, ["item_id", "merge"], top).drop("merge", "rank")
    )
    vocabulary_bc.destroy()
    tiles_and_stats_bc.destroy()
    return merged


def _count_term_frequencies(
    batches: Iterator[pa.RecordBatch], vocabulary: pa.Array
) -> Iterator[pa.RecordBatch]:
    """Count vocabulary terms per document, skipping documents that have no terms at all."""
    for batch in split_batches(batches):
        terms, offsets = split_terms(batch["text"])
        term_ids = pc.index_in(terms, vocabulary).fill_null(-1).to_numpy()
        doc_term_keys = (offsets_to_parent_indices(offsets) << 32 | term_ids)[
            term_ids >= 0
        ]
        unique_keys, counts = np.unique(doc_term_keys, return_counts=True)
        doc_offsets = np.searchsorted(unique_keys >> 32, np.arange(len(batch) + 1))
        columns = {
            "doc_id": batch["doc_id"],
            "n_terms": np.diff(offsets),
            "terms": to_binary_array(unique_keys.astype("<u4"), doc_offsets),
            "counts": to_binary_array(counts.astype("<u4"), doc_offsets),
        }
        yield pa.record_batch(columns).filter(columns["n_terms"] > 0)


def _compute_corpus_stats(matches: DataFrame, vocabulary_size: int) -> _CorpusStats:
    """Compute corpus totals and IDF weights. Each task emits one row per term, however frequent."""

    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(vocabulary_size, np.int64)
        for batch in split_batches(batches, "terms"):
            doc_freqs += np.bincount(
                _unpack_uint32(batch["terms"])[0], minlength=vocabulary_size
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "df": doc_freqs[doc_freqs > 0]}
        )

    n_documents, n_terms = matches.agg(F.count("*"), F.sum("n_terms")).first()
    idf = F.floor(1000 * F.ln(F.lit(2 * n_documents + 2) / (2 * F.sum("df") + 1)))
    partial_counts = matches.select("terms").mapInArrow(
        count_doc_frequencies, "term long, df long"
    )
    idf_table = partial_counts.groupBy("term").agg(idf.alias("weight")).toArrow()
    weights = np.zeros(vocabulary_size)
    weights[idf_table["term"].to_numpy()] = idf_table["weight"].to_numpy()
    return _CorpusStats(n_documents, n_terms, weights)


def _build_item_tiles(
    item_ids: np.ndarray,
    term_ids: np.ndarray,
    offsets: np.ndarray,
    weights: np.ndarray,
    tiling: TilingConfig,
) -> Iterator[_ItemTile]:
    """Yield item tiles, splitting their positive-weight terms into parts that sum exactly."""
    width = min(tiling.terms, max_exact_terms(int(weights.max(initial=0))))
    for tile_start in range(0, len(item_ids), tiling.items):
        tile_offsets = offsets[tile_start : tile_start + tiling.items + 1]
        tile_terms = term_ids[tile_offsets[0] : tile_offsets[-1]]
        has_weight = weights[tile_terms] > 0
        rows = offsets_to_parent_indices(tile_offsets)[has_weight].astype(np.int32)
        unique_terms, columns = np.unique(tile_terms[has_weight], return_inverse=True)
        part_ids, columns = np.divmod(columns.astype(np.int32), width)
        parts = [
            _WeightTile(
                unique_terms[start : start + width],
                rows[part_ids == i],
                columns[part_ids == i],
            )
            for i, start in enumerate(range(0, len(unique_terms), width))
        ]
        yield _ItemTile(item_ids[tile_start : tile_start + tiling.items], parts)


def _rank_documents(
    batches: Iterator[pa.RecordBatch],
    item_tiles: list[_ItemTile],
    stats: _CorpusStats,
    top: int,
    scoring: BM25Params,
    docs_per_tile: int,
) -> Iterator[pa.RecordBatch]:
    """Yield the ``top`` documents for each item within one partition."""
    top_hits = [_Hits(*np.empty((3, 0), np.int64)) for _ in item_tiles]
    for batch in split_batches(batches, "terms"):
        for start in range(0, len(batch), docs_per_tile):
            doc_tile = _DocumentTile(batch.slice(start, docs_per_tile), stats, scoring)
            for i, item_tile in enumerate(item_tiles):
                top_hits[i] = _merge_top_hits(
                    top_hits[i], doc_tile.scores(item_tile), doc_tile.ids, top
                )
    for item_tile, (rows, doc_ids, scores) in zip(item_tiles, top_hits):
        yield pa.record_batch(
            {"item_id": item_tile.item_ids[rows], "doc_id": doc_ids, "score": scores}
        )


class _DocumentTile:
    """BM25 impacts of the vocabulary terms for a batch of documents."""

    def __init__(
        self, matches: pa.RecordBatch, stats: _CorpusStats, scoring: BM25Params
    ):
        self.ids = matches["doc_id"].to_numpy()
        self._weights = stats.weights
        self._terms, offsets = _unpack_uint32(matches["terms"])
        self._docs = offsets_to_parent_indices(offsets)
        # Use Python integers because this product can overflow int64 on a large corpus.
        scaled_lengths = (
            matches["n_terms"].to_numpy().astype(object) * scoring.b * stats.n_documents
        )
        length_norms = (
            100 - scoring.b + (scaled_lengths // stats.n_terms).astype(np.int64)
        )
        scaled_tf = 1000 * _unpack_uint32(matches["counts"])[0]
        self._impacts = (
            _MAX_IMPACT
            * scaled_tf
            // (scaled_tf + scoring.k1 * length_norms[self._docs])
        )
        self._places = np.full(len(self._weights), -1, np.int32)

    def scores(self, tile: _ItemTile) -> np.ndarray:
        """Return the item-by-document score matrix for an item tile."""
        scores = np.zeros((len(tile.item_ids), len(self.ids)), np.int64)
        for term_ids, rows, columns in tile.parts:
            weights = np.zeros((len(tile.item_ids), len(term_ids)))
            weights[rows, columns] = self._weights[term_ids[columns]]
            scores += (weights @ self._dense(term_ids)).astype(np.int64)
        return scores

    def _dense(self, term_ids: np.ndarray) -> np.ndarray:
        """Return the dense term-by-document impact matrix for ``term_ids``."""
        self._places[term_ids] = np.arange(len(term_ids))
        # All other terms map to index -1, an extra column that is dropped below.
        impacts = np.zeros((len(self.ids), len(term_ids) + 1))
        impacts[self._docs, self._places[self._terms]] = self._impacts
        self._places[term_ids] = -1
        return impacts[:, :-1].T


def _merge_top_hits(
    top_hits: _Hits, scores: np.ndarray, doc_ids: np.ndarray, top: int
) -> _Hits:
    """Merge a tile of ``scores`` into the running ``top`` hits for each row.

    All scores tied at the cutoff remain candidates, so ties are broken only by document id.
    """
    cutoffs = np.ones(len(scores), np.int64)
    hit_counts = np.bincount(top_hits.rows, minlength=len(scores))
    cutoffs[hit_counts == top] = top_hits.scores[
        np.cumsum(hit_counts)[hit_counts == top] - 1
    ]
    if len(doc_ids) > top:
        cutoffs = np.maximum(cutoffs, np.partition(scores, -top, axis=1)[:, -top])
    rows, columns = np.nonzero(scores >= cutoffs[:, None])
    new_hits = (rows, doc_ids[columns], scores[rows, columns])
    merged = _Hits(*map(np.concatenate, zip(top_hits, new_hits)))
    order = np.lexsort((merged.doc_ids, -merged.scores, merged.rows))
    ranks = np.arange(len(order)) - np.searchsorted(
        merged.rows[order], merged.rows[order]
    )
    return _Hits(*(column[order[ranks < top]] for column in merged))


def _unpack_uint32(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(values)
    return data.view("<u4").astype(np.int64), offsets // 4
