"""Batch tokenization with a per-process cache of token ids for each distinct word.

Most of a corpus consists of a few hundred thousand repeated words. If a tokenizer is guaranteed not to cross word
boundaries, a text's ids are the concatenation of its words' ids, so only cache misses need to be tokenized. Other
tokenizers receive whole texts. Both paths produce the same ids as the tokenizer library.
"""

from __future__ import annotations

import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ripeness.llm.arrays import lengths_to_offsets, mix64, concat_ranges
from ripeness.llm.text import Spans, Texts, is_space, read_uint64_prefixes
from ripeness.llm.vocabularies import TokenizerDefinition, load_vocabulary

# A slot holds a word of up to 23 bytes and up to 12 ids, so the cache uses about 100 MB per worker.
_SLOT_BITS = 21
_KEY_LIMBS = 3
_IDS_PER_SLOT = 12
_TEXTS_PER_CALL = 4096


@lru_cache(maxsize=1)
def encoder_for(definition: TokenizerDefinition) -> Encoder:
    """Return the per-process encoder, so that later tasks reuse its word cache."""
    # A task has one core. By default the library starts one thread per machine core, each with its own heap.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)


class Encoder:
    """Encodes whole texts without truncation, padding or added special tokens."""

    def __init__(self, definition: TokenizerDefinition):
        self.vocabulary = load_vocabulary(definition)
        self.id_type = np.dtype(
            "<u2" if self.vocabulary.largest_id < 1 << 16 else "<u4"
        )
        self._memory = (
            _WordCache(self.id_type) if self.vocabulary.stays_within_words else None
        )

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and the offsets of each text in it."""
        if self._memory is None:
            return self._ask_library(texts.to_arrow())
        words, ids, starts, counts = self._encode_words(texts)
        return (
            ids[concat_ranges(starts, counts)],
            lengths_to_offsets(counts)[words.bounds],
        )

    def count(self, texts: Texts) -> np.ndarray:
        if self._memory is None:
            return np.diff(self.encode(texts)[1])
        words, _, _, counts = self._encode_words(texts)
        return np.diff(lengths_to_offsets(counts)[words.bounds])

    def _encode_words(
        self, texts: Texts
    ) -> tuple[Spans, np.ndarray, np.ndarray, np.ndarray]:
        """Return the word spans, a token id buffer, and each word's start offset and token count in that buffer."""
        words = _split_before_whitespace(texts)
        dict_encoded = pc.dictionary_encode(words.to_arrow())
        keys, slots = self._memory.address(Texts.of(dict_encoded.dictionary))
        is_cached, cached_ids, counts = self._memory.recall(keys, slots)

        misses = np.flatnonzero(~is_cached)
        new_ids, new_offsets = self._ask_library(
            dict_encoded.dictionary.take(misses).cast(pa.large_string())
        )
        self._memory.remember(keys[misses], slots[misses], new_ids, new_offsets)

        starts = _IDS_PER_SLOT * np.arange(len(slots))
        starts[misses], counts[misses] = len(cached_ids) + new_offsets[:-1], np.diff(
            new_offsets
        )
        word_indices = dict_encoded.indices.to_numpy()
        id_buffer = np.concatenate([cached_ids, new_ids.astype(cached_ids.dtype)])
        return words, id_buffer, starts[word_indices], counts[word_indices]

    def _ask_library(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, counts = [np.zeros(0, np.uint32)], []
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            batch = (
                texts[start : start + _TEXTS_PER_CALL]
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            batch_ids = self.vocabulary.encode(batch)
            ids.append(np.fromiter(chain.from_iterable(batch_ids), np.uint32))
            counts.extend(map(len, batch_ids))
        return np.concatenate(ids), lengths_to_offsets(np.array(counts, np.int64))


class _WordCache:
    """A direct-mapped cache keyed by a word's bytes and length, so hash collisions never cause false hits."""

    def __init__(self, id_type: np.dtype):
        slot_dtype = [
            ("key", np.uint64, _KEY_LIMBS),
            ("ids", id_type, _IDS_PER_SLOT),
            ("count", np.uint8),
        ]
        self._slots = np.zeros(1 << _SLOT_BITS, slot_dtype)

    @staticmethod
    def address(words: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's key and slot. A key's last byte is the length, used to detect words too long to cache."""
        starts = words.bounds[:-1, None]
        lengths = np.diff(words.bounds)[:, None]
        limb_offsets = 8 * np.arange(_KEY_LIMBS)
        keys = read_uint64_prefixes(
            words.data,
            starts + limb_offsets,
            np.minimum(lengths, 8 * _KEY_LIMBS - 1) - limb_offsets,
        )
        keys[:, -1] |= np.minimum(lengths[:, 0], 0xFF).astype(np.uint64) << 56
        hashes = np.zeros(len(words), np.uint64)
        for limb in keys.T:
            hashes = mix64(hashes + limb)
        return keys, (hashes >> 64 - _SLOT_BITS).view(np.int64)

    def recall(
        self, keys: np.ndarray, slots: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        entries = self._slots.take(slots)
        return (
            (entries["key"] == keys).all(axis=1),
            entries["ids"].ravel(),
            entries["count"].astype(np.int64),
        )

    def remember(
        self, keys: np.ndarray, slots: np.ndarray, ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        counts = np.diff(offsets)
        is_cacheable = (keys[:, -1] >> 56 < 8 * _KEY_LIMBS) & (counts <= _IDS_PER_SLOT)
        entries = np.zeros(np.count_nonzero(is_cacheable), self._slots.dtype)
        entries["key"], entries["count"] = keys[is_cacheable], counts[is_cacheable]
        entries["ids"] = np.pad(ids, (0, _IDS_PER_SLOT))[
            offsets[:-1][is_cacheable, None] + np.arange(_IDS_PER_SLOT)
        ]
        self._slots.put(slots[is_cacheable], entries)


def _split_before_whitespace(texts: Texts) -> Spans:
    """Split wherever ASCII whitespace follows a character that is guaranteed not to be whitespace.

    In UTF-8, all non-ASCII whitespace is either two bytes starting with C2 or three starting with E1, E2 or E3.
    """
    data = texts.data
    is_boundary = is_space(data[1:]) & (data[:-1] > 0x20)
    is_boundary[1:] &= data[:-2] != 0xC2
    is_boundary[2:] &= (data[:-3] < 0xE1) | (data[:-3] > 0xE3)
    return texts.cut(is_boundary)
