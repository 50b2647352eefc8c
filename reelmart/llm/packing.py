"""Order-preserving packing of tokenized documents into training sequences with little padding.

Dynamic programming chooses the sequence boundaries that minimize padding plus split penalties.
Splitting between documents is free, splitting between sentences has a small penalty, and splitting
within a long sentence has a large one. Shards are planned in parallel using only boundary
positions. The token ids are shuffled once, when they are joined to the plan.
"""

import re
from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from reelmart.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    split_batches,
)
from reelmart.llm.corpus import valid_utf8_text
from reelmart.llm.steps import int_div, checkpoint_step, with_offsets
from reelmart.llm.tokens import encoder_for, read_tokenizer_definition
from reelmart.shipping import ship_library

_SENTENCE_END = re.compile(r"[.!?。！？][\"')\]]*\s*$|\n")
# Long sentences get a candidate split point at intervals of this many tokens.
_STRETCH = 64

_ENCODED_SCHEMA = (
    "place array<long>, doc_id long, doc_tokens long, ids binary, sentence_ends binary"
)
_PLAN_SCHEMA = "row long, shard long, sequence long, offset long, splits array<long>, doc_start long"
_PIECES_SCHEMA = (
    "doc_id long, doc_start long, doc_tokens long, start long, length long, "
    "sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class SplitPenalties:
    """Penalties for splitting a document, measured in padding tokens."""

    between_sentences: int = 16
    within_sentence: int = 128


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    end_id: int,
    window: int = 2048,
    penalties: SplitPenalties = SplitPenalties(),
    shard_tokens: int = 1 << 22,
    order: Sequence[Column] = (),
) -> DataFrame:
    """Pack ``docs`` into sequences of at most ``window`` tokens, returning one row per piece.

    Each document is encoded as its token ids followed by ``end_id``. Documents are sorted by the
    integer columns in ``order``, then by ``doc_id``. Cost ties are broken in favour of later
    splits. A piece contains ``length`` ids from position ``start`` of its document and is placed at
    ``offset`` in sequence ``sequence_id``. Sequences are numbered from 0 in corpus order. ``ids``
    holds little-endian unsigned 32-bit integers, ``doc_tokens`` is the document length, and
    ``doc_start`` is the total length of all preceding documents. Packing is optimal within each
    shard of about ``shard_tokens`` tokens.

    A null or empty text is encoded as just ``end_id``. Long texts span multiple sequences without
    truncation. Every row is packed: rows with duplicate ids are separate documents, distinguished
    by ``doc_start``, and null ids sort first. Other columns are ignored, and empty input produces
    no pieces.
    """
    ship_library(docs.sparkSession)
    definition = read_tokenizer_definition(tokenizer_path)
    id_dtype = _smallest_id_dtype(definition, end_id)
    sort_key = F.array(*order).cast("array<long>").alias("place")
    encoded = checkpoint_step(
        docs.select(
            sort_key, F.col("doc_id").cast("long"), valid_utf8_text().alias("text")
        )
        .mapInArrow(
            lambda batches: _encode(batches, definition, end_id, id_dtype),
            _ENCODED_SCHEMA,
        )
        .withColumns(
            {"row": F.monotonically_increasing_id(), "checksum": F.crc32("ids")}
        )
    )
    sort_cols = ["place", "doc_id", "doc_tokens", "checksum", "row"]
    plan = checkpoint_step(
        with_offsets(encoded.drop("ids"), "doc_start", F.col("doc_tokens"), sort_cols)
        .withColumn("shard", int_div("doc_start", shard_tokens))
        .groupBy("shard")
        .applyInArrow(lambda shard: _plan_shard(shard, window, penalties), _PLAN_SCHEMA)
    )
    shards = plan.groupBy("shard").agg(
        F.max(F.col("sequence") + F.size("splits") + 1).alias("n")
    )
    shard_offsets = with_offsets(shards, "first_sequence", F.col("n"), ["shard"])
    return (
        plan.join(shard_offsets, "shard")
        .withColumn("sequence", F.col("first_sequence") + F.col("sequence"))
        .join(encoded, "row")
        .select("doc_id", "doc_start", "sequence", "offset", "splits", "ids")
        .mapInArrow(
            lambda batches: _split_into_pieces(batches, id_dtype), _PIECES_SCHEMA
        )
    )


def choose_split_points(
    positions: list[int], costs: list[int], window: int
) -> list[int]:
    """Return the minimum-cost ascending subset of ``positions`` with gaps of at most ``window``.

    The first and last positions are always included. A split at ``i`` following one at ``j`` costs
    ``window - (positions[i] - positions[j]) + costs[i]``, so the best ``j`` within the window
    minimizes ``total[j] + positions[j]``, which does not depend on ``i``. A monotonic queue finds
    this sliding-window minimum in amortized constant time.
    """
    predecessors = [0] * len(positions)
    queue = deque([(positions[0], positions[0], 0)])
    for i in range(1, len(positions)):
        position = positions[i]
        while queue[0][1] < position - window:
            queue.popleft()
        min_value, _, predecessors[i] = queue[0]
        value = min_value + window + costs[i]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, position, i))
    path = [len(positions) - 1]
    while path[-1]:
        path.append(predecessors[path[-1]])
    return [positions[i] for i in reversed(path)]


def _smallest_id_dtype(definition: str, end_id: int) -> str:
    max_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    return "<u2" if max_id < 1 << 16 else "<u4"


@lru_cache(maxsize=1)
def _sentence_end_ids(definition: str) -> np.ndarray:
    tokenizer = encoder_for(definition).tokenizer
    ids = list(tokenizer.get_vocab().values())
    tokens = tokenizer.decode_batch([[token_id] for token_id in ids])
    return np.array(
        [i for i, token in zip(ids, tokens) if _SENTENCE_END.search(token)], np.uint32
    )


def _encode(
    batches: Iterator[pa.RecordBatch], definition: str, end_id: int, id_dtype: str
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        ids, offsets = encoder_for(definition).encode(batch["text"], end_id)
        is_sentence_end = np.isin(ids, _sentence_end_ids(definition), kind="table")
        # Keep end_id attached to the last sentence; the end of the document is already a boundary.
        is_sentence_end[offsets[1:] - 1] = is_sentence_end[
            np.maximum(offsets[1:] - 2, 0)
        ] = False
        end_indices = np.flatnonzero(is_sentence_end)
        sentence_offsets = np.searchsorted(end_indices, offsets)
        sentence_ends = (
            end_indices + 1 - offsets[offsets_to_parent_indices(sentence_offsets)]
        )
        yield pa.record_batch(
            {
                "place": batch["place"],
                "doc_id": batch["doc_id"],
                "doc_tokens": np.diff(offsets),
                "ids": to_binary_array(ids.astype(id_dtype), offsets),
                "sentence_ends": to_binary_array(
                    sentence_ends.astype("<u4"), sentence_offsets
                ),
            }
        )


def _plan_shard(shard: pa.Table, window: int, penalties: SplitPenalties) -> pa.Table:
    """Compute each document's starting ``sequence`` and ``offset``, and its internal ``splits``."""
    docs = shard.sort_by("doc_start").combine_chunks().to_batches()[0]
    doc_bounds = lengths_to_offsets(docs["doc_tokens"].to_numpy())
    end_bytes, end_offsets = flatten_bytes(docs["sentence_ends"])
    sentence_ends = (
        end_bytes.view("<u4") + doc_bounds[offsets_to_parent_indices(end_offsets // 4)]
    )

    natural_bounds = np.sort(np.concatenate([doc_bounds, sentence_ends]))
    stride = min(_STRETCH, window)
    n_fallback = (np.diff(natural_bounds) - 1) // stride
    fallback_bounds = np.repeat(natural_bounds[:-1], n_fallback) + stride * ranges(
        np.ones_like(n_fallback), n_fallback
    )
    positions = np.concatenate([doc_bounds, sentence_ends, fallback_bounds])
    costs = np.repeat(
        [0, penalties.between_sentences, penalties.within_sentence],
        [len(doc_bounds), len(sentence_ends), len(fallback_bounds)],
    )
    order = np.argsort(positions)
    sequence_bounds = np.array(
        choose_split_points(positions[order].tolist(), costs[order].tolist(), window)
    )

    sequence = np.searchsorted(sequence_bounds, doc_bounds[:-1], "right") - 1
    splits = np.setdiff1d(sequence_bounds, doc_bounds)
    split_offsets = np.searchsorted(splits, doc_bounds)
    return pa.table(
        {
            "row": docs["row"],
            "shard": docs["shard"],
            "sequence": sequence,
            "offset": doc_bounds[:-1] - sequence_bounds[sequence],
            "splits": to_list_array(
                splits - doc_bounds[offsets_to_parent_indices(split_offsets)],
                split_offsets,
            ),
            "doc_start": docs["doc_start"],
        }
    )


def _split_into_pieces(
    batches: Iterator[pa.RecordBatch], id_dtype: str
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, "ids"):
        id_bytes, byte_offsets = flatten_bytes(batch["ids"])
        ids = id_bytes.view(id_dtype)
        doc_bounds = byte_offsets // np.dtype(id_dtype).itemsize
        splits, split_offsets = flatten_lists(batch["splits"])
        piece_bounds = np.sort(
            np.concatenate(
                [
                    doc_bounds,
                    splits.to_numpy()
                    + doc_bounds[offsets_to_parent_indices(split_offsets)],
                ]
            )
        )
        n_pieces = np.diff(split_offsets) + 1
        doc_indices = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
        start = piece_bounds[:-1] - doc_bounds[doc_indices]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "doc_start": batch["doc_start"].take(doc_indices),
                "doc_tokens": np.diff(doc_bounds)[doc_indices],
                "start": start,
                "length": np.diff(piece_bounds),
                "sequence_id": ranges(batch["sequence"].to_numpy(), n_pieces),
                "offset": np.where(
                    start == 0, batch["offset"].to_numpy()[doc_indices], 0
                ),
                "ids": to_binary_array(ids.astype("<u4"), piece_bounds),
            }
        )
