"""Tokenization with the ``tokenizers`` library, caching the token ids of each distinct word.

Most tokenizers never merge across word boundaries, so a text's ids are the concatenation of its
words' ids. Words repeat heavily in a corpus, and a cache lookup is many times faster than encoding
them again.
"""

import os
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from reelmart.llm.batches import (
    to_binary_array,
    distinct_values,
    flatten_bytes,
    lengths_to_offsets,
)

# A full cache evicts its newest entries, since the words seen first tend to be the most frequent.
_MAX_CACHED_WORDS, _KEPT_WORDS = 640_000, 560_000
_MAX_CACHED_BYTES = 64
_WORDS_PER_CALL = 200

# Synthetic text covering every kind of word boundary. If encoding it word by word changes the
# result, the encoder falls back to encoding whole texts.
_PROBE_TEXT = "It's  one, Two.\n\n three...\tΣΑΣ. été  4,5 a.  b ́c e.g., d,\nend. "


def _byte_class(*byte_ranges: tuple[int, int]) -> np.ndarray:
    mask = np.zeros(256, bool)
    for first, last in byte_ranges:
        mask[first : last + 1] = True
    return mask


_VISIBLE_ASCII = _byte_class((0x21, 0x7E))
_ASCII_LETTER = _byte_class((0x41, 0x5A), (0x61, 0x7A))
# UTF-8 lead bytes of characters that cannot be whitespace in any script.
_VISIBLE_LEAD_BYTE = _byte_class((0x21, 0x7E), (0xC3, 0xE0), (0xE4, 0xF4))


class Encoder:
    """Encodes batches of texts, exactly as ``Tokenizer.encode`` does without special tokens."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self._cache: dict[bytes, bytes] = {}
        self._by_word = True
        suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None) or ""
        vocabulary = self.tokenizer.get_vocab()
        self._letters = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, token_id in vocabulary.items():
            self._letters[token_id] = len(
                token.removesuffix(suffix).encode("ascii", "ignore")
            )
        expected_ids = self.tokenizer.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self._by_word = (
            self.encode(pa.array([_PROBE_TEXT]), 0)[0][:-1].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flattened token ids and per-text offsets, appending ``end_id`` to each text.

        Null text is treated as empty.
        """
        data, offsets = flatten_bytes(texts)
        is_boundary = (
            _word_start_mask(data) if self._by_word else np.zeros(len(data) + 1, bool)
        )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words, word_idx = distinct_values(to_binary_array(data, boundaries))
        id_bytes, word_offsets = flatten_bytes(self._encode_words(words).take(word_idx))
        text_offsets = word_offsets[np.searchsorted(boundaries, offsets)] // 4
        ids = np.insert(id_bytes.view("<u4"), text_offsets[1:], end_id)
        return ids, text_offsets + np.arange(len(offsets))

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes, calling the tokenizer only on cache misses."""
        keys = _to_numpy(words)
        encoded = np.array(list(map(self._cache.get, keys.tolist())), object)
        miss_idx = np.flatnonzero(np.equal(encoded, None))
        texts = words.take(miss_idx).cast(pa.string())
        is_plain = (
            _to_numpy(pc.match_substring_regex(texts, r"^ [A-Za-z]+\z")) & self._by_word
        )
        for mask, encode in (
            (is_plain, self._encode_plain),
            (~is_plain, self._encode_each),
        ):
            ids = encode(_to_numpy(texts.filter(mask)).tolist())
            encoded[miss_idx[mask]] = _to_numpy(ids)

        if len(self._cache) > _MAX_CACHED_WORDS:
            for _ in range(len(self._cache) - _KEPT_WORDS):
                self._cache.popitem()
        cacheable_idx = miss_idx[
            _to_numpy(pc.binary_length(texts)) <= _MAX_CACHED_BYTES
        ]
        self._cache.update(
            zip(keys[cacheable_idx].tolist(), encoded[cacheable_idx].tolist())
        )
        return pa.array(encoded, pa.large_binary())

    def _encode_each(self, texts: list[str]) -> pa.Array:
        return to_binary_array(*self._ids_of(texts))

    def _encode_plain(self, words: list[str]) -> pa.Array:
        """Encode ASCII-letter words in concatenated batches, then split the ids by letter count."""
        starts = range(0, len(words), _WORDS_PER_CALL)
        ids, _ = self._ids_of(
            ["".join(words[start : start + _WORDS_PER_CALL]) for start in starts]
        )
        token_char_offsets = lengths_to_offsets(self._letters[ids])
        word_char_offsets = lengths_to_offsets(
            np.fromiter(map(len, words), np.int64) - 1
        )
        offsets = np.searchsorted(token_char_offsets, word_char_offsets)
        if offsets[-1] == len(ids) and np.array_equal(
            token_char_offsets[offsets], word_char_offsets
        ):
            return to_binary_array(ids, offsets)
        return self._encode_each(words)

    def _ids_of(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        id_lists = []
        for start in range(0, len(texts), _WORDS_PER_CALL):
            batch = texts[start : start + _WORDS_PER_CALL]
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            id_lists += [encoding.ids for encoding in encodings]
        ids = np.fromiter(chain.from_iterable(id_lists), "<u4")
        return ids, lengths_to_offsets(np.fromiter(map(len, id_lists), np.int64))


def read_tokenizer_definition(tokenizer_path: str) -> str:
    """Read a tokenizer file. Its contents are sent to tasks, so executors need no local copy."""
    return Path(tokenizer_path).read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker process's encoder, whose word cache is reused across tasks."""
    # Default to single-threaded tokenization, since Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


def _to_numpy(values: pa.Array) -> np.ndarray:
    return values.to_numpy(zero_copy_only=False)


def _word_start_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed token starts, for offsets 0 through ``len(data)``."""
    is_start = np.zeros(len(data) + 1, bool)
    interior = data[1:-1]
    spaces = np.flatnonzero(interior == ord(" ")) + 1
    is_start[spaces] = (
        _VISIBLE_ASCII[data[spaces - 1]] | _VISIBLE_LEAD_BYTE[data[spaces + 1]]
    )
    newlines = np.flatnonzero(interior == ord("\n")) + 1
    is_start[newlines] = _VISIBLE_ASCII[data[newlines - 1]]
    punctuation = np.flatnonzero((interior == ord(".")) | (interior == ord(","))) + 1
    is_start[punctuation] = _ASCII_LETTER[data[punctuation - 1]]
    return is_start
