"""Exact substring deduplication across documents, using suffix arrays.

A *window* is a substring of ``min_bytes`` bytes. A suffix array over the whole corpus would not fit
in memory, so the corpus is partitioned such that identical windows always land in the same shard:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter substrings. Adjacent
   windows usually have the same anchor, and such a run of windows is a *piece*.
2. The anchors are shuffled first, without the text. Pieces whose anchor occurs in only one document
   need no further processing.
3. The remaining pieces are sharded by anchor. In each shard, a suffix array and its LCP array group
   identical windows, and all occurrences outside the earliest document are removed.
4. A piece repeated within a document is sent to its shard once. Its other occurrences become
   *back-references* that inherit its result at the end, so repetitive text does not cause skew.

Hashes are used only for partitioning. Matching compares bytes, so the result is exact.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.batches import (
    to_binary_array,
    distinct_values,
    flatten_bytes,
    flatten_lists,
    find_true_runs,
    lengths_to_offsets,
    offsets_to_parent_indices,
    ranges,
    find_run_starts,
    split_batches,
    to_span_list_array,
)
from reelmart.llm.corpus import deduplicate_by_key, text_or_empty
from reelmart.llm.steps import checkpoint_step
from reelmart.llm.suffix_array import (
    build_lcp_array,
    build_suffix_array,
    read_64bit_words,
)
from reelmart.operators.frames import union_all
from reelmart.operators.keyed import join_lookup
from reelmart.shipping import ship_library

_MAX_ANCHOR_BYTES = 24
_MAX_PIECE_WINDOWS = 256
_HASH_CHUNK_SIZE = 1 << 15
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# A shard larger than this multiple of the target size is repartitioned by individual window.
_OVERSIZE_FACTOR = 3

_OCCURRENCE_DTYPE = np.dtype([("anchor", "<u8"), ("doc_id", "<i8"), ("start", "<u4")])
# A span covers the windows starting in ``[start, end)``. They are marked for removal, unless the
# span is a back-reference to the windows starting at ``source``.
_SPANS_SCHEMA = "doc_id long, start long, end long, source long"
_PIECES_SCHEMA = f"{_SPANS_SCHEMA}, route long, piece binary, n_bytes long"
_CLEANED_SCHEMA = "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"


class _PieceRuns(NamedTuple):
    """The pieces of a batch, each with its ``row`` index and byte ``position`` in the batch."""

    row: np.ndarray
    position: np.ndarray
    n_windows: np.ndarray
    anchor: np.ndarray


def remove_duplicate_substrings(
    docs: DataFrame, *, min_bytes: int = 50, shard_bytes: int = 2 << 20
) -> DataFrame:
    """Remove every window that also occurs in a document with a smaller ``doc_id``.

    Texts are compared as UTF-8 bytes, before any removal. Returns ``doc_id``, ``n_bytes``, the
    maximal removed ``spans`` as ``(start, end)`` byte offsets, and the ``kept`` bytes, which may
    contain partial characters. ``shard_bytes`` controls task size and does not affect the result.

    Null text is treated as empty. Texts shorter than a window and repeats confined to one document
    are kept, and long texts are not truncated. Among identical texts, the first is kept. Null and
    duplicate ids are handled by ``deduplicate_by_key``. Other columns are ignored, and empty input
    returns no rows.
    """
    ship_library(docs.sparkSession)
    texts = deduplicate_by_key(
        docs.select(
            F.col("doc_id").cast("long"), text_or_empty().cast("binary").alias("text")
        )
    )
    shared_starts = checkpoint_step(
        _find_shared_piece_starts(texts, min_bytes, shard_bytes)
    )
    pieces = checkpoint_step(
        texts.join(shared_starts, "doc_id").mapInArrow(
            lambda batches: _extract_pieces(batches, min_bytes), _PIECES_SCHEMA
        )
    )
    spans = checkpoint_step(
        _find_duplicate_spans(pieces, min_bytes, shard_bytes)
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("start", "end", "source")).alias("spans"))
    )
    with_spans = texts.join(spans, "doc_id", "left")
    return with_spans.mapInArrow(
        lambda batches: _remove_spans(batches, min_bytes), _CLEANED_SCHEMA
    )


def _find_shared_piece_starts(
    texts: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return, per ``doc_id``, the ``starts`` of pieces whose anchor occurs in another document."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    n_buckets = total_bytes // shard_bytes + 1
    return (
        texts.mapInArrow(
            lambda batches: _emit_anchor_occurrences(batches, min_bytes, n_buckets),
            "bucket long, packet binary",
        )
        .groupBy("bucket")
        .applyInArrow(_filter_shared_occurrences, "doc_id long, start long")
        .groupBy("doc_id")
        .agg(F.collect_list("start").alias("starts"))
    )


def _find_duplicate_spans(
    pieces: DataFrame, min_bytes: int, shard_bytes: int
) -> DataFrame:
    """Return the window spans to remove and the back-references, in no particular order.

    A passage that occurs in many documents with different surrounding text skews its anchor's
    shard. Pieces in an oversized shard are exploded into windows and repartitioned by content hash.
    """
    resolved_spans, sharded = _assign_shards(pieces, shard_bytes)
    oversized_shards = checkpoint_step(
        sharded.groupBy("shard")
        .agg(F.sum("n_bytes").alias("size"))
        .filter(F.col("size") > _OVERSIZE_FACTOR * shard_bytes)
        .select("shard")
    )
    if oversized_shards.isEmpty():
        return resolved_spans.union(_search_shards(sharded, min_bytes))

    window_offsets = F.sequence(F.lit(0), F.length("piece") - min_bytes)
    window = F.substring("piece", F.col("shift") + 1, min_bytes)
    windows = checkpoint_step(
        join_lookup(sharded, oversized_shards, ["shard"], "left_semi")
        .withColumn("shift", F.explode(window_offsets))
        .select(
            "doc_id",
            (F.col("start") + F.col("shift")).alias("start"),
            F.xxhash64(window).alias("route"),
            window.alias("piece"),
        )
        .mapInArrow(
            lambda batches: (_combine_duplicate_pieces(b, min_bytes) for b in batches),
            _PIECES_SCHEMA,
        )
    )
    resolved_windows, sharded_windows = _assign_shards(windows, shard_bytes)
    regular_pieces = join_lookup(sharded, oversized_shards, ["shard"], "left_anti")
    search_results = [
        _search_shards(df, min_bytes) for df in (regular_pieces, sharded_windows)
    ]
    return union_all([resolved_spans, resolved_windows, *search_results])


def _assign_shards(pieces: DataFrame, shard_bytes: int) -> tuple[DataFrame, DataFrame]:
    """Return the spans that need no search, and the remaining pieces with a ``shard`` column."""
    n_shards = (pieces.agg(F.sum("n_bytes")).first()[0] or 0) // shard_bytes + 1
    is_resolved = F.col("route").isNull()
    return (
        pieces.filter(is_resolved).select("doc_id", "start", "end", "source"),
        pieces.filter(~is_resolved).withColumn(
            "shard", F.pmod(F.xxhash64("route"), F.lit(n_shards))
        ),
    )


def _search_shards(sharded: DataFrame, min_bytes: int) -> DataFrame:
    """Find the duplicate spans in each shard.

    Shards are similar in size, so they are assigned to tasks round-robin. Hash partitioning would
    distribute them unevenly.
    """
    n_partitions = int(sharded.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        sharded.select(F.col("shard").cast("int"), "doc_id", "start", "piece")
        .repartitionById(n_partitions, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _search_shard(shard, min_bytes), _SPANS_SCHEMA)
    )


def _compute_window_anchors(data: np.ndarray, min_bytes: int) -> np.ndarray:
    """Compute the anchor (minimizer hash) of the window starting at each position."""
    anchor_bytes = min((min_bytes + 1) // 2, _MAX_ANCHOR_BYTES)
    n_candidates = min_bytes - anchor_bytes + 1
    words = read_64bit_words(data, min_bytes, "<u8")
    anchors = np.empty(len(data), np.uint64)
    for start in range(0, len(data), _HASH_CHUNK_SIZE):
        n_hashes = min(_HASH_CHUNK_SIZE, len(data) - start) + n_candidates - 1
        hashes = np.zeros(n_hashes, np.uint64)
        for offset in range(0, anchor_bytes, 8):
            unused_bits = np.uint64(8 * max(0, offset + 8 - anchor_bytes))
            hashes += words[start + offset : start + offset + n_hashes] << unused_bits
            hashes *= _HASH_MULTIPLIER
            hashes ^= hashes >> np.uint64(32)
        n_covered = 1
        while n_covered < n_candidates:
            step = min(n_covered, n_candidates - n_covered)
            hashes = np.minimum(hashes[:-step], hashes[step:])
            n_covered = n_covered + step
        anchors[start : start + len(hashes)] = hashes
    return anchors


def _window_start_mask(offsets: np.ndarray, min_bytes: int) -> np.ndarray:
    """Return a mask of the start positions at which a full window fits within a single value."""
    lengths = np.diff(offsets)
    n_windows = np.maximum(lengths - min_bytes + 1, 0)
    run_lengths = np.column_stack([n_windows, lengths - n_windows]).ravel()
    return np.repeat(np.tile([True, False], len(lengths)), run_lengths)


def _find_piece_runs(
    data: np.ndarray, offsets: np.ndarray, min_bytes: int
) -> _PieceRuns:
    anchors = _compute_window_anchors(data, min_bytes)
    boundaries = np.concatenate([offsets, find_run_starts(anchors)])
    starts, ends = find_true_runs(_window_start_mask(offsets, min_bytes), boundaries)
    n_pieces = (ends - starts - 1) // _MAX_PIECE_WINDOWS + 1
    run_idx = offsets_to_parent_indices(lengths_to_offsets(n_pieces))
    positions = starts[run_idx] + _MAX_PIECE_WINDOWS * ranges(
        np.zeros_like(n_pieces), n_pieces
    )
    n_windows = np.minimum(ends[run_idx] - positions, _MAX_PIECE_WINDOWS)
    return _PieceRuns(
        offsets_to_parent_indices(np.searchsorted(positions, offsets)),
        positions,
        n_windows,
        anchors[positions],
    )


def _flag_shared_anchors(
    occurrences: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sort occurrences by anchor and flag those whose anchor appears in multiple documents.

    Returns the sorted occurrences, the mask, and the indices of two representatives per shared
    anchor: one occurrence from its smallest ``doc_id`` and one from its largest.
    """
    occurrences = occurrences[np.argsort(occurrences["anchor"])]
    doc_ids = occurrences["doc_id"]
    group_starts = find_run_starts(occurrences["anchor"])
    anchor_idx = offsets_to_parent_indices(np.append(group_starts, len(occurrences)))
    id_bounds = [
        op.reduceat(doc_ids, group_starts)[anchor_idx]
        for op in (np.minimum, np.maximum)
    ]
    is_shared = id_bounds[0] != id_bounds[1]
    candidates = [np.flatnonzero(is_shared & (doc_ids == bound)) for bound in id_bounds]
    representatives = np.concatenate(
        [idx[find_run_starts(anchor_idx[idx])] for idx in candidates]
    )
    return occurrences, is_shared, representatives


def _emit_anchor_occurrences(
    batches: Iterator[pa.RecordBatch], min_bytes: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's anchor occurrences, packed into one binary value per bucket.

    An anchor found in two documents of a batch is already known to be shared. To avoid hot buckets,
    its occurrences go to a bucket chosen per batch, and only two representatives go to the anchor's
    hash bucket.
    """
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        runs = _find_piece_runs(data, offsets, min_bytes)
        if not len(runs.row):
            continue
        occurrences = np.empty(len(runs.row), _OCCURRENCE_DTYPE)
        occurrences["anchor"], occurrences["start"] = (
            runs.anchor,
            runs.position - offsets[runs.row],
        )
        occurrences["doc_id"] = batch["doc_id"].to_numpy()[runs.row]
        batch_bucket = hash((batch["doc_id"][0].as_py(),)) % n_buckets

        occurrences, is_shared, representatives = _flag_shared_anchors(occurrences)
        buckets = (occurrences["anchor"] % np.uint64(n_buckets)).astype(np.int64)
        is_shared[representatives] = False
        # Representatives are needed in both the anchor's bucket and the batch's bucket.
        occurrences = np.concatenate([occurrences, occurrences[representatives]])
        buckets = np.append(
            np.where(is_shared, batch_bucket, buckets),
            [batch_bucket] * len(representatives),
        )
        order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
        bucket_starts = find_run_starts(buckets[order])
        packets = to_binary_array(
            occurrences[order], np.append(bucket_starts, len(order))
        )
        bucket_ids = buckets[order[bucket_starts]].astype(np.int64)
        yield pa.record_batch({"bucket": bucket_ids, "packet": packets})


def _filter_shared_occurrences(bucket: pa.Table) -> pa.Table:
    packed, _ = flatten_bytes(bucket["packet"].combine_chunks())
    occurrences, is_shared, _ = _flag_shared_anchors(packed.view(_OCCURRENCE_DTYPE))
    shared = occurrences[is_shared]
    return pa.table(
        {"doc_id": shared["doc_id"].copy(), "start": shared["start"].astype(np.int64)}
    )


def _extract_pieces(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Extract the pieces that begin at each document's ``starts`` offsets."""
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        starts, list_offsets = flatten_lists(batch["starts"])
        is_selected = np.zeros(len(data), bool)
        is_selected[
            starts.to_numpy() + offsets[offsets_to_parent_indices(list_offsets)]
        ] = True
        runs = _find_piece_runs(data, offsets, min_bytes)
        runs = _PieceRuns(*(column[is_selected[runs.position]] for column in runs))
        pieces = {
            "doc_id": batch["doc_id"].take(runs.row),
            "start": runs.position - offsets[runs.row],
            "route": runs.anchor.view(np.int64),
            "piece": _extract_byte_ranges(
                data, runs.position, runs.n_windows + min_bytes - 1
            ),
        }
        yield _combine_duplicate_pieces(pa.record_batch(pieces), min_bytes)


def _extract_byte_ranges(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Return possibly overlapping byte ranges of ``data`` as a binary array."""
    raw_bytes = data.tobytes()
    slices = map(slice, starts.tolist(), (starts + lengths).tolist())
    return pa.array(list(map(raw_bytes.__getitem__, slices)), pa.binary())


def _combine_duplicate_pieces(pieces: pa.RecordBatch, min_bytes: int) -> pa.RecordBatch:
    """Combine identical pieces before the shuffle so that only one copy of each is searched.

    The representative comes from the earliest document. Other copies in that document become
    back-references, and copies in later documents are marked for removal. Only representatives keep
    their ``route`` and bytes.
    """
    doc_ids = pieces["doc_id"].to_numpy()
    starts = pieces["start"].to_numpy()
    unique_pieces, content_ids = distinct_values(pieces["piece"])
    lengths = np.diff(flatten_bytes(unique_pieces)[1])
    spans = np.array([doc_ids, starts, starts + lengths[content_ids] - min_bytes + 1])
    in_later_doc = (
        doc_ids > _min_per_group(doc_ids, content_ids, len(unique_pieces))[content_ids]
    )
    earliest_idx = np.flatnonzero(~in_later_doc)
    representatives = earliest_idx[
        np.unique(content_ids[earliest_idx], return_index=True)[1]
    ]
    backrefs = earliest_idx[earliest_idx != representatives[content_ids[earliest_idx]]]

    def build_span_table(columns: Iterable[np.ndarray], **extra_columns) -> pa.Table:
        return pa.table(dict(zip(["doc_id", "start", "end"], columns)) | extra_columns)

    routes = pieces["route"].take(representatives)
    parts = [
        build_span_table(
            spans[:, backrefs], source=starts[representatives[content_ids[backrefs]]]
        ),
        build_span_table(
            spans[:, representatives],
            route=routes,
            piece=unique_pieces,
            n_bytes=lengths,
        ),
        build_span_table(_merge_spans(*spans[:, in_later_doc])),
    ]
    table = pa.concat_tables(parts, promote_options="default")
    return pa.record_batch(
        [column.combine_chunks() for column in table], table.column_names
    )


def _search_shard(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Return the spans of all windows in a shard that also occur under a smaller ``doc_id``."""
    doc_ids = shard["doc_id"].to_numpy()
    starts = shard["start"].to_numpy()
    unique_pieces, content_ids = distinct_values(shard["piece"].combine_chunks())
    text, offsets = flatten_bytes(unique_pieces)
    suffix_array = build_suffix_array(text, min_bytes)
    suffix_array = suffix_array[_window_start_mask(offsets, min_bytes)[suffix_array]]
    group_starts = np.flatnonzero(
        build_lcp_array(text, suffix_array, min_bytes) < min_bytes
    )

    min_doc_ids = np.repeat(
        _min_per_group(doc_ids, content_ids, len(unique_pieces)), np.diff(offsets)
    )
    group_min_ids = np.minimum.reduceat(min_doc_ids[suffix_array], group_starts)
    min_doc_ids[suffix_array] = np.repeat(
        group_min_ids, np.diff(group_starts, append=len(suffix_array))
    )

    n_windows = np.diff(offsets)[content_ids] - min_bytes + 1
    window_offsets = lengths_to_offsets(n_windows)
    is_duplicate = (
        np.repeat(doc_ids, n_windows)
        > min_doc_ids[ranges(offsets[content_ids], n_windows)]
    )
    run_starts, run_ends = find_true_runs(is_duplicate, window_offsets)
    piece_idx = np.searchsorted(window_offsets, run_starts, "right") - 1
    shift = starts[piece_idx] - window_offsets[piece_idx]
    spans = pa.table(
        {
            "doc_id": doc_ids[piece_idx],
            "start": run_starts + shift,
            "end": run_ends + shift,
        }
    )
    return spans.append_column("source", pa.nulls(len(spans), pa.int64()))


def _min_per_group(
    values: np.ndarray, group_ids: np.ndarray, n_groups: int
) -> np.ndarray:
    min_values = np.full(n_groups, np.iinfo(np.int64).max)
    np.minimum.at(min_values, group_ids, values)
    return min_values


def _merge_spans(
    keys: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent spans per key, and return them sorted by key and start."""
    unique_keys, key_idx = np.unique(keys, return_inverse=True)
    key_offsets = key_idx * (ends.max(initial=0) + 1)
    order = np.argsort(key_offsets + starts)
    key_idx = key_idx[order]
    key_offsets = key_offsets[order]
    starts = starts[order]
    running_max_end = np.maximum.accumulate(key_offsets + ends[order])
    is_first = np.ones(len(order), bool)
    is_first[1:] = (key_offsets + starts)[1:] > running_max_end[:-1]
    is_last = np.roll(is_first, -1)
    return (
        unique_keys[key_idx[is_first]],
        starts[is_first],
        (running_max_end - key_offsets)[is_last],
    )


def _resolve_removal_spans(
    span_lists: pa.Array, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Resolve back-references and return the row, start and end of each window span to remove."""
    spans, list_offsets = flatten_lists(span_lists)
    starts, ends, sources = (
        column.fill_null(-1).to_numpy() for column in spans.flatten()
    )
    row_idx, is_backref = offsets_to_parent_indices(list_offsets), sources >= 0
    if not is_backref.any():
        return row_idx, starts, ends

    def expand_spans(span_starts: np.ndarray, mask: np.ndarray) -> np.ndarray:
        return ranges((offsets[row_idx] + span_starts)[mask], (ends - starts)[mask])

    is_removed = np.zeros(offsets[-1], bool)
    is_removed[expand_spans(starts, ~is_backref)] = True
    backref_idx = expand_spans(starts, is_backref)
    source_idx = expand_spans(sources, is_backref)
    # Two passes: if a piece was repartitioned by window, a source can itself be a back-reference.
    for _ in range(2):
        is_removed[backref_idx] |= is_removed[source_idx]
    starts, ends = find_true_runs(is_removed, offsets)
    row_idx = offsets_to_parent_indices(np.searchsorted(starts, offsets))
    return row_idx, starts - offsets[row_idx], ends - offsets[row_idx]


def _remove_spans(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        data, offsets = flatten_bytes(batch["text"])
        row_idx, starts, ends = _resolve_removal_spans(batch["spans"], offsets)
        row_idx, starts, ends = _merge_spans(row_idx, starts, ends + min_bytes - 1)
        list_offsets = np.searchsorted(row_idx, np.arange(len(offsets)))
        boundaries = np.column_stack(
            [starts + offsets[row_idx], ends + offsets[row_idx]]
        ).ravel()
        run_lengths = np.diff(boundaries, prepend=0, append=len(data))
        keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": np.diff(offsets),
                "spans": to_span_list_array(starts, ends, list_offsets),
                "kept": to_binary_array(
                    data[keep_mask],
                    offsets - lengths_to_offsets(ends - starts)[list_offsets],
                ),
            }
        )
