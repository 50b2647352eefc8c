"""Near-duplicate detection for embeddings, using LSH and binary quantization.

1. Identical vectors are deduplicated, and each distinct vector is quantized (``binary_codes``).
2. Each code is assigned to one bucket per *band* (``routing``). Band width grows with the number of
   vectors to keep buckets small, and the number of bands is chosen to meet the target recall.
3. Within a bucket, the codes give an estimate and a confidence bound for each pair's cosine
   similarity. Full vectors are fetched only for candidate pairs whose bound meets the threshold.
4. Candidates are verified in double precision. A pair is counted only in its first matching band.

Oversized buckets are split into tiles, and each pair of tiles forms an independent *cell*. Cells
emit a link count and one edge per vector instead of every matching pair.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
)
from reelmart.llm.binary_codes import quantizer_for
from reelmart.llm.components import merge_roots, assign_component_ids
from reelmart.llm.corpus import deduplicate_by_key
from reelmart.llm.routing import MAX_BAND_BITS, Routing
from reelmart.llm.steps import ceil_div, checkpoint_step
from reelmart.operators.keyed import join_lookup
from reelmart.shipping import ship_library

# Shuffle this many bands' bucket ids with each code, to skip most pairs seen in an earlier band.
_CARRIED_BANDS = 4
# Prune a pair if its estimated similarity is this many standard errors below the threshold.
_STANDARD_ERRORS = 4.5

_CELL_KEYS = ["band", "bucket", "left_tile", "right_tile"]
_ENCODED_SCHEMA = "node long, code binary, factors array<float>, buckets array<long>"


@dataclass(frozen=True)
class SearchConfig:
    """Similarity threshold, LSH routing plan and random seed for a search."""

    threshold: float
    routing: Routing
    seed: int


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    *,
    threshold: float = 0.9,
    miss_rate: float = 1e-4,
    tile_size: int = 1024,
    sample_size: int = 2048,
    seed: int = 0,
) -> DataFrame:
    """Link vectors whose cosine similarity is at least ``threshold``, which must be in (0, 1].

    Returns ``vec_id``, ``n_links`` (the number of directly linked vectors), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (whether the row has that id). Pairs below
    the threshold are never linked. The false negative rate is ``miss_rate`` at the threshold and far
    lower for more similar pairs. Routing is planned on a sample of ``sample_size`` vectors and
    covers all vectors. ``tile_size`` bounds memory per task and does not affect the result.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links.
    Vectors of different dimensions never link, and identical ones always do. Null and duplicate ids
    are handled by ``deduplicate_by_key``. Other columns are ignored, and empty input produces
    empty output.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1:
        raise ValueError("threshold and miss_rate must lie between 0 and 1")
    ship_library(embeddings.sparkSession)
    vectors = deduplicate_by_key(
        embeddings.select(F.col("vec_id").cast("long"), "embedding"),
        "vec_id",
        "embedding",
    )
    # Use a 128-bit hash as the key for joining results back, to avoid shuffling the embeddings.
    digest = F.array(*(F.xxhash64(F.lit(salt), "embedding") for salt in range(2)))
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = is_finite & F.exists("embedding", lambda x: x != 0)
    distinct_vectors = checkpoint_step(
        vectors.filter(is_valid)
        .groupBy(digest.alias("digest"), "embedding")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    sample = _sample_unit_vectors(distinct_vectors, sample_size)
    routing = Routing.plan(distinct_vectors.count(), sample, threshold, miss_rate, seed)
    links = checkpoint_step(
        _find_links_per_cell(
            distinct_vectors.drop("digest"),
            SearchConfig(threshold, routing, seed),
            tile_size,
        )
    )

    link_counts = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    components = assign_component_ids(
        distinct_vectors.withColumn("first_id", F.col("node")), links
    )
    node_stats = distinct_vectors.join(
        link_counts.join(components, "node"), "node", "left"
    )
    component_id = F.coalesce("component_id", "node", "vec_id")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce(
        F.col("copies") - 1, F.lit(0)
    )
    vector_digests = vectors.select("vec_id", F.when(is_valid, digest).alias("digest"))
    return join_lookup(vector_digests, node_stats, ["digest"]).select(
        "vec_id",
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        (component_id == F.col("vec_id")).alias("kept"),
    )


def _sample_unit_vectors(distinct_vectors: DataFrame, size: int) -> np.ndarray:
    """Sample ``size`` vectors by hash and return those of the most common dimension, normalized."""
    sample = (
        distinct_vectors.orderBy("digest")
        .limit(size)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    if not len(sample):
        return np.empty((0, 1))
    dimensions = np.diff(flatten_lists(sample)[1])
    return _to_unit_vectors(
        sample.filter(dimensions == np.bincount(dimensions).argmax())
    )


def _find_links_per_cell(
    distinct_vectors: DataFrame, config: SearchConfig, tile_size: int
) -> DataFrame:
    """Return ``n_links`` and a reachable ``neighbour`` for each linked ``node`` in each cell."""
    encoded = checkpoint_step(
        distinct_vectors.select("node", "embedding").mapInArrow(
            lambda batches: _encode(batches, config), _ENCODED_SCHEMA
        )
    )
    members = _assign_cells(encoded, tile_size)
    candidates = _group_by_cell(members).mapInArrow(
        lambda batches: _filter_candidates(batches, config), members.schema
    )
    full_vectors = distinct_vectors.join(encoded.select("node", "buckets"), "node")
    return _group_by_cell(
        candidates.drop("buckets").join(full_vectors, "node")
    ).mapInArrow(
        lambda batches: _verify_candidates(batches, config),
        "node long, neighbour long, n_links long",
    )


def _assign_cells(encoded: DataFrame, tile_size: int) -> DataFrame:
    """Explode each code into one row per cell: one cell per band, unless the bucket is oversized."""
    banded = encoded.select("*", F.posexplode("buckets").alias("band", "bucket"))
    oversized_buckets = checkpoint_step(
        banded.groupBy("band", "bucket")
        .agg(ceil_div(F.count("*"), tile_size).alias("n_tiles"))
        .filter(F.col("n_tiles") > 1)
    )
    n_tiles = F.coalesce("n_tiles", F.lit(1))
    return (
        join_lookup(banded, oversized_buckets, ["band", "bucket"])
        .withColumn("tile", F.pmod(F.xxhash64("node"), n_tiles))
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), n_tiles - 1)))
        .select(
            "band",
            "bucket",
            F.least("tile", "other_tile").alias("left_tile"),
            F.greatest("tile", "other_tile").alias("right_tile"),
            "tile",
            "node",
            "code",
            "factors",
            F.slice("buckets", 1, _CARRIED_BANDS).alias("buckets"),
        )
    )


def _group_by_cell(members: DataFrame) -> DataFrame:
    member = F.struct(*(name for name in members.columns if name not in _CELL_KEYS))
    cells = (
        members.repartition(*_CELL_KEYS)
        .groupBy(*_CELL_KEYS)
        .agg(F.collect_list(member).alias("members"))
    )
    return cells.filter(F.size("members") > 1)


def _to_scaled_matrix(embeddings: pa.Array) -> np.ndarray:
    """Stack equal-length vectors as float64 rows, each scaled by a power of two to magnitude ~1."""
    matrix = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(embeddings: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(embeddings)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _encode(
    batches: Iterator[pa.RecordBatch], config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = np.diff(flatten_lists(batch["embedding"])[1])
        for dimension in np.unique(dimensions).tolist():
            rows = batch.filter(dimensions == dimension)
            unit_vectors = _to_unit_vectors(rows["embedding"])
            row_offsets = np.arange(len(rows) + 1)
            codes, factors = quantizer_for(dimension, config.seed).encode(unit_vectors)
            buckets = dimension << MAX_BAND_BITS | config.routing.buckets(unit_vectors)
            yield pa.record_batch(
                {
                    "node": rows["node"],
                    "code": to_binary_array(codes.ravel(), row_offsets * codes[0].size),
                    "factors": to_list_array(factors.ravel(), row_offsets * 2),
                    "buckets": to_list_array(
                        buckets.ravel(), row_offsets * buckets.shape[1]
                    ),
                }
            )


class _CellBatch:
    """A batch of cells with their members flattened into a single array."""

    def __init__(self, batch: pa.RecordBatch, config: SearchConfig):
        self.members, self.offsets = flatten_lists(batch["members"])
        self._search = config
        self._keys = list(zip(*(batch[name].to_pylist() for name in _CELL_KEYS)))
        self._tiles = self.members.field("tile").to_numpy()
        self._codes, self._code_offsets = flatten_bytes(self.members.field("code"))
        self._factors = (
            self.members.field("factors").flatten().to_numpy().reshape(-1, 2)
        )
        self._buckets = self.members.field("buckets")

    def candidates(self) -> Iterator[tuple[int, slice, np.ndarray, np.ndarray]]:
        """Yield each cell's index, member slice and the pairs left after pruning by binary code."""
        for cell_idx, (band, bucket, left_tile, right_tile) in enumerate(self._keys):
            start, end = self.offsets[cell_idx : cell_idx + 2].tolist()
            codes = self._codes[self._code_offsets[start] : self._code_offsets[end]]
            codes = codes.reshape(end - start, 2, -1)
            factors = self._factors[start:end]
            tile_members = [
                np.flatnonzero(self._tiles[start:end] == t)
                for t in (left_tile, right_tile)
            ]
            left, right = self._within_reach(bucket, codes, factors, tile_members)
            if left_tile == right_tile:
                # Orient pairs by node id so the code used for each vector is independent of member order.
                nodes = self.members.field("node")[start:end].to_numpy()
                left, right = (
                    left[is_ordered := nodes[left] < nodes[right]],
                    right[is_ordered],
                )
            if len(left) and band:
                buckets = (
                    self._buckets[start:end]
                    .flatten()
                    .to_numpy()
                    .reshape(end - start, -1)
                )
                for keys in buckets.T[:band]:
                    left, right = (
                        left[is_new := keys[left] != keys[right]],
                        right[is_new],
                    )
            if len(left):
                yield cell_idx, slice(start, end), left, right

    def _within_reach(
        self,
        bucket: int,
        codes: np.ndarray,
        factors: np.ndarray,
        tile_members: list[np.ndarray],
    ) -> tuple[np.ndarray, np.ndarray]:
        (left, right), threshold = tile_members, self._search.threshold
        quantizer = quantizer_for(bucket >> MAX_BAND_BITS, self._search.seed)
        left_decoded = quantizer.decode(codes[left], factors[left], 0)
        right_decoded = quantizer.decode(codes[right], factors[right], 1)
        errors = quantizer.standard_errors(
            factors[left, 0], factors[right, 1], threshold
        )
        rows, columns = np.nonzero(
            left_decoded @ right_decoded.T + _STANDARD_ERRORS * errors >= threshold
        )
        return left[rows], right[columns]


def _filter_candidates(
    batches: Iterator[pa.RecordBatch], config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    """Keep only the members of each cell that appear in a candidate pair."""
    for batch in batches:
        cells = _CellBatch(batch, config)
        cell_indices = np.full(len(cells.members), -1)
        for cell_idx, member_slice, left, right in cells.candidates():
            cell_indices[member_slice][left] = cell_indices[member_slice][right] = (
                cell_idx
            )
        candidates = np.flatnonzero(cell_indices >= 0)
        keys, members = batch.select(_CELL_KEYS).take(
            cell_indices[candidates]
        ), cells.members.take(candidates)
        names = [*_CELL_KEYS, *(field.name for field in members.type)]
        yield pa.RecordBatch.from_arrays([*keys.columns, *members.flatten()], names)


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], config: SearchConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        cells = _CellBatch(batch, config)
        nodes, copies = (
            cells.members.field(name).to_numpy() for name in ("node", "copies")
        )
        neighbours = nodes.copy()
        n_links = np.zeros(len(nodes), np.int64)
        for _, member_slice, left, right in cells.candidates():
            matrix = _to_scaled_matrix(cells.members.field("embedding")[member_slice])
            norms = np.linalg.norm(matrix, axis=1)
            similarities = (matrix @ matrix.T)[left, right] / (
                norms[left] * norms[right]
            )
            left, right = (
                left[is_link := similarities >= config.threshold],
                right[is_link],
            )
            np.add.at(n_links[member_slice], left, copies[member_slice][right])
            np.add.at(n_links[member_slice], right, copies[member_slice][left])
            neighbours[member_slice] = nodes[member_slice][
                merge_roots(np.arange(len(matrix)), left, right)
            ]
        has_links = n_links > 0
        yield pa.record_batch(
            {
                "node": nodes[has_links],
                "neighbour": neighbours[has_links],
                "n_links": n_links[has_links],
            }
        )
