"""Suffix array construction for a single shard, using two-stage sorting (Itoh and Tanaka, 1999).

Only S-type suffixes (those smaller than their successor) are sorted by comparing bytes. Each L-type
suffix is a byte followed by a smaller suffix, so its rank is induced in one scan over the buckets.
"""

import numpy as np

from reelmart.llm.batches import lengths_to_offsets, ranges

_BYTE_VALUES = 256
_BYTE_WEIGHTS = np.uint64(1) << np.arange(0, 64, 8, dtype=np.uint64)


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Return the start offsets of all suffixes, sorted by their first ``depth`` bytes."""
    if not len(text):
        return np.empty(0, np.int64)
    is_s_type = _s_type_mask(text)
    s_suffixes = _sort_by_prefix(text, np.flatnonzero(is_s_type), depth)

    # Suffixes are bucketed by first byte, with S-type suffixes at the end of each bucket.
    bucket_offsets = lengths_to_offsets(np.bincount(text, minlength=_BYTE_VALUES))
    s_counts = np.bincount(text[s_suffixes], minlength=_BYTE_VALUES)
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[ranges(bucket_offsets[1:] - s_counts, s_counts)] = s_suffixes
    bucket_heads = bucket_offsets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        starts = successors[successors > 0] - 1
        starts = starts[~is_s_type[starts]]
        first_bytes = text[starts]
        counts = np.bincount(first_bytes, minlength=_BYTE_VALUES)
        suffix_array[ranges(bucket_heads, counts)] = starts[
            np.argsort(first_bytes, kind="stable")
        ]
        bucket_heads[:] += counts

    induce(np.array([len(text)]))
    for byte in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[byte]
        # A repeated byte induces suffixes into its own bucket, so scan until no more are added.
        while cursor < bucket_heads[byte]:
            pending = suffix_array[cursor : bucket_heads[byte]]
            cursor = bucket_heads[byte]
            induce(pending)
        induce(suffix_array[cursor : bucket_offsets[byte + 1]])
    return suffix_array


def build_lcp_array(
    text: np.ndarray, suffix_array: np.ndarray, depth: int
) -> np.ndarray:
    """Return each suffix's longest common prefix length with its predecessor, up to ``depth``."""
    words = read_64bit_words(text, depth, ">u8")
    lcp = np.zeros(len(suffix_array), np.int64)
    tied_idx = np.arange(1, len(suffix_array))
    for offset in range(0, depth, 8):
        diff = (
            words[suffix_array[tied_idx - 1] + offset]
            ^ words[suffix_array[tied_idx] + offset]
        )
        lcp[tied_idx] += 8 - np.searchsorted(_BYTE_WEIGHTS, diff, "right")
        tied_idx = tied_idx[diff == 0]
    min_suffix_lengths = len(text) - np.maximum(suffix_array, np.roll(suffix_array, 1))
    return np.minimum(np.minimum(lcp, min_suffix_lengths), depth)


def read_64bit_words(text: np.ndarray, padding: int, dtype: str) -> np.ndarray:
    """Return the 64-bit word at each byte offset, zero-padded for ``padding`` extra offsets."""
    padded = np.concatenate([text, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(text) + padding, dtype, padded, strides=(1,))


def _s_type_mask(text: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes, whose first byte is less than the next differing byte."""
    run_ends = np.flatnonzero(text[:-1] != text[1:])
    is_s_run = np.append(text[run_ends] < text[run_ends + 1], False)
    return np.repeat(is_s_run, np.diff(run_ends, prepend=-1, append=len(text) - 1))


def _sort_by_prefix(text: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    """Sort ``starts`` in place by leading bytes, breaking ties on later bytes up to ``depth``."""
    words = read_64bit_words(text, depth, ">u8")
    tied_idx = np.arange(len(starts))
    group_ids = np.zeros(len(starts), np.uint64)
    offset = 0
    while len(tied_idx) and offset < depth:
        width = min((64 - int(group_ids[-1]).bit_length()) // 8, depth - offset)
        tied_starts = starts[tied_idx]
        next_bytes = words[tied_starts + offset] >> np.uint64(64 - 8 * width)
        keys = (group_ids << np.uint64(8 * width)) | next_bytes
        order = np.argsort(keys)
        starts[tied_idx], keys = tied_starts[order], keys[order]
        is_boundary = np.concatenate([[True], keys[1:] != keys[:-1], [True]])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        group_ids = np.cumsum(is_boundary[:-1][still_tied], dtype=np.uint64)
        tied_idx = tied_idx[still_tied]
        offset = offset + width
    return starts
