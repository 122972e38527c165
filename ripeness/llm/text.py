"""Vectorized text processing using one UTF-8 byte buffer and offsets, avoiding per-text and per-word Python objects."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ripeness.llm.arrays import (
    GOLDEN_RATIO_64,
    blocks,
    lengths_to_offsets,
    mix64,
    concat_ranges,
    sum_segments,
)

# Words are delimited by the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Intermediate arrays are several times larger than the input text; this size keeps them cache-friendly.
SLICE_BYTES = 1 << 20

_FIRST_BYTES_MASK = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def is_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_char_start(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def iter_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most `max_bytes` bytes. An oversized row gets its own slice."""
    return blocks(
        lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy()), max_bytes
    )


@dataclass(frozen=True)
class Texts:
    """A batch of texts in a contiguous byte buffer, where text `i` is `data[bounds[i]:bounds[i + 1]]`."""

    data: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Texts:
        """Create a view of an Arrow string column, treating nulls as empty strings."""
        binary = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = binary.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(binary) + 1, 8 * binary.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.bounds), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_string(), len(self), buffers).cast(
            pa.string()
        )

    def cut(self, split_after: np.ndarray) -> Spans:
        """Split into non-empty spans at text boundaries and after each byte `i` where `split_after[i]` is true."""
        is_boundary = np.zeros(len(self.data) + 1, bool)
        is_boundary[1:-1] = split_after
        is_boundary[self.bounds] = True
        boundaries = np.flatnonzero(is_boundary)
        return Spans(self, boundaries[:-1], boundaries[1:])

    def runs(self, byte_classes: np.ndarray) -> Spans:
        """Return the maximal runs of bytes with the same class, excluding class zero."""
        spans = self.cut(byte_classes[1:] != byte_classes[:-1])
        return spans[byte_classes[spans.starts] != 0]

    def words(self) -> Spans:
        return self.runs(~is_space(self.data))


@dataclass(frozen=True)
class Spans:
    """Disjoint, non-empty byte ranges within a batch of texts, in ascending order."""

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    def __getitem__(self, index: np.ndarray | slice) -> Spans:
        return Spans(self.texts, self.starts[index], self.ends[index])

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    @property
    def bounds(self) -> np.ndarray:
        """Per-text span offsets: text `i` contains spans `bounds[i]:bounds[i + 1]`."""
        return np.searchsorted(self.starts, self.texts.bounds)

    def to_arrow(self) -> pa.Array:
        """Return the bytes of each span as an Arrow binary array."""
        if not len(self):
            return pa.array([], pa.large_binary())
        offsets = np.column_stack([self.starts, self.ends]).ravel()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.texts.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)
        return with_gaps.take(np.arange(0, len(offsets), 2))

    def hashes(self) -> np.ndarray:
        """Compute a platform-independent 64-bit hash of each span's bytes."""
        limb_counts = (self.lengths + 7) >> 3
        limb_indices = concat_ranges(np.zeros(len(self), np.int64), limb_counts)
        starts = np.repeat(self.starts, limb_counts) + 8 * limb_indices
        remaining = np.repeat(self.ends, limb_counts) - starts
        limbs = read_uint64_prefixes(self.texts.data, starts, remaining)
        return sum_segments(
            mix64(limbs + remaining.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(limb_counts),
            np.uint64,
        )


def read_uint64_prefixes(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> np.ndarray:
    """Read the first eight bytes of each range as a little-endian uint64, zero-padding shorter ranges."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    sliding_view = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    return (
        sliding_view[np.minimum(starts, len(data))]
        & _FIRST_BYTES_MASK[np.clip(lengths, 0, 8)]
    )


def factorize(values: pa.Array | np.ndarray) -> np.ndarray:
    """Dictionary-encode values as zero-based integer codes, assigned in order of first appearance."""
    return pc.dictionary_encode(values).indices.to_numpy().astype(np.int64)
