"""Near-duplicate detection with 64-bit SimHash fingerprints.

Fingerprints within Hamming distance ``d`` are linked. When split into ``d + 3`` blocks, two linked
fingerprints match on at least three blocks. Every combination of three blocks is therefore used as
a join key (Manku, Jain and Das Sarma, 2007), and only fingerprints that share a key are compared.
"""

import re
from collections.abc import Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import SLICE_BYTES, flatten_lists, offsets_to_parent_indices
from reelmart.llm.components import merge_roots, assign_component_ids
from reelmart.llm.corpus import deduplicate_by_key, text_or_empty
from reelmart.llm.steps import checkpoint_step
from reelmart.operators.frames import union_all, with_column_no_pushdown
from reelmart.operators.keyed import join_lookup
from reelmart.shipping import ship_library

_BITS = 64
_BLOCKS_PER_KEY = 3
_HASH_SEED = 42
_WHITESPACE_PATTERN = re.compile(rb"\s")


def find_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = 3,
    max_distance: int = 3,
    max_bucket: int = 1024,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` (a signed long) and ``component_id``.

    Documents within Hamming distance ``max_distance`` are linked, and ``component_id`` is the
    smallest id in the connected component. No link is missed. ``max_bucket`` limits the size of the
    buckets that are compared pairwise in a single task and does not affect the result.

    Null and blank texts have fingerprint 0 and are linked as usual. A text with fewer than
    ``shingle_words`` words is a single shingle, and long texts are not truncated. Fingerprints are
    deduplicated before comparison. Null and duplicate ids are handled as in
    ``deduplicate_by_key``. Other columns are ignored, and empty input produces no rows.
    """
    ship_library(docs.sparkSession)

    @F.arrow_udf("long")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64()
        )

    texts = deduplicate_by_key(
        docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    )
    fingerprints = checkpoint_step(
        texts.select("doc_id", fingerprint_udf("text").alias("node"))
    )
    nodes = checkpoint_step(
        fingerprints.groupBy("node").agg(F.min("doc_id").alias("first_id"))
    )
    links = find_hamming_links(nodes.select("node"), max_distance, max_bucket)
    components = nodes.join(assign_component_ids(nodes, links), "node", "left").select(
        "node", F.coalesce("component_id", "first_id").alias("component_id")
    )
    return join_lookup(fingerprints, components, ["node"]).select(
        "doc_id", F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the document with the smallest id in each ``find_near_duplicates`` component."""
    docs = deduplicate_by_key(docs)
    representatives = find_near_duplicates(docs, **options).filter(
        F.col("doc_id") == F.col("component_id")
    )
    return docs.join(representatives.select("doc_id"), "doc_id", "left_semi").select(
        *docs.columns
    )


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the SimHash of ``text``: the bits set in more than half of its XXH64 shingle hashes.

    ASCII letters are lowercased, words are split on ASCII whitespace, and every occurrence of a
    repeated shingle is counted.
    """
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    for shingles in _iter_shingles(text, shingle_words):
        hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(0, dtype=np.int32)
        )
        n_shingles += len(hashes)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def find_hamming_links(
    nodes: DataFrame, max_distance: int, max_bucket: int = 1024
) -> DataFrame:
    """Return ``(node, neighbour)`` links connecting distinct fingerprints within ``max_distance``.

    Large clusters of near-duplicates cause bucket skew. Oversized buckets are split repeatedly by
    applying the same pigeonhole principle to the bits that vary within the bucket, until every
    bucket is within the size limit.
    """
    ship_library(nodes.sparkSession)
    node = F.col("node")
    keys = [
        F.xxhash64(F.lit(mask), node.bitwiseAND(mask))
        for mask in _key_masks(max_distance)
    ]
    bucketed = nodes.select("node", F.explode(F.array(*keys)).alias("bucket"))
    link_dfs = []
    # Buckets above this size have at least one varying bit per block, so each split makes progress.
    is_oversized = F.col("size") > max(max_bucket, 2**max_distance)
    while True:
        bucket_stats = bucketed.groupBy("bucket").agg(
            F.count("*").alias("size"),
            F.bit_or("node").bitwiseXOR(F.bit_and("node")).alias("varying"),
        )
        candidates = checkpoint_step(
            join_lookup(
                bucketed, bucket_stats.filter(F.col("size") > 1), ["bucket"], "inner"
            )
        )
        link_dfs.append(
            candidates.filter(~is_oversized)
            .groupBy("bucket")
            .agg(F.collect_list("node").alias("nodes"))
            .select("nodes")
            .mapInArrow(
                lambda batches: _verify_candidate_pairs(batches, max_distance),
                "node long, neighbour long",
            )
        )
        oversized = candidates.filter(is_oversized)
        if oversized.isEmpty():
            return checkpoint_step(union_all(link_dfs))
        bucketed = _split_buckets(oversized, max_distance)


def _iter_shingles(text: bytes, shingle_words: int) -> Iterator[Iterator[bytes]]:
    """Yield an iterator of shingles for each slice of ``text``."""
    words: list[bytes] = []
    start, is_short = 0, True
    while start < len(text):
        separator = _WHITESPACE_PATTERN.search(text, start + SLICE_BYTES)
        end = separator.end() if separator else len(text)
        words += text[start:end].lower().split()
        if len(words) >= shingle_words:
            yield map(
                b" ".join, zip(*(words[shift:] for shift in range(shingle_words)))
            )
            words, is_short = words[len(words) - shingle_words + 1 :], False
        start = end
    if is_short and words:
        yield iter([b" ".join(words)])


def _key_masks(max_distance: int) -> list[int]:
    """Return the bitmask for each combination of blocks, as a signed long."""
    n_blocks = max_distance + _BLOCKS_PER_KEY
    blocks = [
        sum(1 << bit for bit in range(start, _BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, _BLOCKS_PER_KEY)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _split_buckets(oversized: DataFrame, max_distance: int) -> DataFrame:
    """Split each bucket's varying bits into ``max_distance + 1`` blocks and rebucket by each."""
    n_blocks = max_distance + 1
    bit_masks = F.lit(
        (np.uint64(1) << np.arange(_BITS, dtype=np.uint64)).view(np.int64).tolist()
    )
    varying_bits = F.filter(
        bit_masks, lambda bit: F.col("varying").bitwiseAND(bit) != 0
    )

    def build_block_mask(block_index: int) -> Column:
        block_bits = F.filter(
            "bits", lambda _, position: position % n_blocks == block_index
        )
        return F.aggregate(
            block_bits, F.lit(0).cast("long"), lambda mask, bit: mask.bitwiseOR(bit)
        )

    masks = F.array(*map(build_block_mask, range(n_blocks)))
    return (
        with_column_no_pushdown(oversized, "bits", varying_bits)
        .withColumn("mask", F.explode(masks))
        .select(
            "node",
            F.xxhash64("bucket", "mask", F.col("node").bitwiseAND(F.col("mask"))).alias(
                "bucket"
            ),
        )
    )


def _verify_candidate_pairs(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare all fingerprint pairs in each bucket and link matches to their component root."""
    for batch in batches:
        values, offsets = flatten_lists(batch["nodes"])
        nodes = values.to_numpy()
        bits = nodes.view(np.uint64)
        bucket_ends = offsets[1:][offsets_to_parent_indices(offsets)]
        roots = np.arange(len(nodes))
        left = np.arange(len(nodes))
        gap = 1
        while len(left := left[left + gap < bucket_ends[left]]):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + gap]) <= max_distance
            ]
            roots = merge_roots(roots, matches, matches + gap)
            gap = gap + 1
        linked = np.flatnonzero(roots != np.arange(len(nodes)))
        yield pa.record_batch(
            {"node": nodes[linked], "neighbour": nodes[roots[linked]]}
        )
