"""Index benchmark items and search batches of texts for approximate matches.

The search has three steps. First, a word n-gram count filter prunes windows that cannot be within the maximum edit
distance; this removes nearly all windows with no false negatives. Next, the remaining windows are embedded and looked
up by their locality-sensitive hash (LSH) keys. Finally, candidates are verified by exact word-level edit distance.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ripeness.llm.arrays import (
    GOLDEN_RATIO_64,
    lengths_to_offsets,
    mix64,
    offsets_to_segment_ids,
    concat_ranges,
)
from ripeness.llm.cgk import PADDING, WalkHasher, calibrated_hasher
from ripeness.llm.text import Spans, Texts, is_char_start

_MAX_NGRAM_WORDS = 3
_SYMBOLS_PER_BATCH = 1 << 21
# An index entry is a hash with a value (a passage id or length) packed into its low bits.
_NUMBER_MASK = np.uint64((1 << 24) - 1)
_IS_WORD_BYTE = np.array([byte >= 0x80 or chr(byte).isalnum() for byte in range(256)])


@dataclass(frozen=True)
class MatchRules:
    """Thresholds for matching texts against benchmark items.

    A text leaks an item if one of its spans is within `max_edit_ratio` word edits per item word, rounded down.
    Items shorter than `min_item_words` are ignored as insufficient evidence. Items longer than `max_window_words` are
    split into equal passages, and a match on any of them counts as a leak. `target_recall` applies to matches at the
    maximum edit distance; exact matches are always found.
    """

    max_edit_ratio: float = 0.2
    target_recall: float = 0.95
    min_item_words: int = 5
    max_window_words: int = 96
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 <= self.max_edit_ratio <= 0.34 and 0 < self.target_recall < 1):
            raise ValueError(
                "the edit ratio must be at most a third, and the recall between 0 and 1"
            )
        if not 1 <= self.min_item_words <= self.max_window_words // 2:
            raise ValueError(
                "a window must hold at least twice the words of the shortest item"
            )

    def max_edits(self, length: int) -> int:
        return int(length * Fraction(str(self.max_edit_ratio)))


def tokenize_words(column: pa.Array) -> Spans:
    """Lowercase and tokenize texts into alphanumeric runs and individual Chinese or Japanese characters."""
    texts = Texts.of(pc.utf8_lower(column))
    data = texts.data
    byte_classes = _IS_WORD_BYTE[texts.data].view(np.uint8)
    # In UTF-8, Latin-1 symbols are two bytes starting with C2; general and CJK punctuation are three (E2 or E3 80).
    leads = np.flatnonzero((data == 0xC2) | (data >= 0xE2) & (data <= 0xE9))
    is_punct = (data[leads] <= 0xE2) | (data[leads] == 0xE3) & (data[leads + 1] == 0x80)
    widths = 2 + (data[leads] != 0xC2)
    byte_classes[concat_ranges(leads, widths)] = np.repeat(
        np.where(is_punct, 0, 2 + np.arange(len(leads)) % 2), widths
    )
    return texts.runs(byte_classes)


@dataclass(frozen=True)
class _InvertedIndex:
    """Multimap from hashes to integers. A bitmap prefilter avoids the binary search for most lookups."""

    entries: np.ndarray
    occupied: np.ndarray

    @classmethod
    def of(cls, entries: list[np.ndarray]) -> _InvertedIndex:
        sorted_entries = np.sort(np.concatenate(entries))
        sorted_entries = sorted_entries[
            np.diff(sorted_entries, prepend=~sorted_entries[:1]) != 0
        ]
        index = cls(
            sorted_entries,
            np.zeros(1 << min(len(sorted_entries).bit_length() + 3, 22), bool),
        )
        index.occupied[index._slots(sorted_entries)] = True
        return index

    @staticmethod
    def entry(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
        return hashes & ~_NUMBER_MASK | np.asarray(values).astype(np.uint64)

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the position in `hashes` and the stored value for every match, ordered by position."""
        candidates = np.flatnonzero(self.occupied[self._slots(hashes)])
        starts = np.searchsorted(self.entries, hashes[candidates] & ~_NUMBER_MASK)
        counts = (
            np.searchsorted(self.entries, hashes[candidates] | _NUMBER_MASK, "right")
            - starts
        )
        return np.repeat(candidates, counts), (
            self.entries[concat_ranges(starts, counts)] & _NUMBER_MASK
        ).view(np.int64)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 65 - len(self.occupied).bit_length()).view(np.int64)


class BenchmarkIndex:
    """Search index of passages (whole items or parts of long ones). Passages of equal length share hash tables."""

    def __init__(self, item_ids: pa.Array, texts: pa.Array, rules: MatchRules):
        words = tokenize_words(texts)
        n_words = np.diff(words.bounds)
        n_parts = np.where(
            n_words < rules.min_item_words, 0, -(-n_words // rules.max_window_words)
        )
        items = offsets_to_segment_ids(lengths_to_offsets(n_parts))
        parts = concat_ranges(np.zeros_like(n_parts), n_parts)
        if len(items) > _NUMBER_MASK:
            raise ValueError("too many items for one index; use smaller blocks")
        self._rules = rules
        self._words = words.to_arrow()
        self._item_ids = item_ids.take(items)
        self._starts, self._stops = (
            words.bounds[items] + n_words[items] * part // n_parts[items]
            for part in (parts, parts + 1)
        )

        symbols = words.hashes()
        lengths = self._stops - self._starts
        ngrams: dict[int, list[np.ndarray]] = {}
        self._tables: dict[int, tuple[WalkHasher, _InvertedIndex]] = {}
        for length in np.unique(lengths).tolist():
            passage_ids, width = np.flatnonzero(lengths == length), self._gram_words(
                length
            )
            sequences = symbols[self._starts[passage_ids, None] + np.arange(length)]
            ngrams.setdefault(width, []).append(
                _InvertedIndex.entry(_hash_ngrams(sequences, width).ravel(), length)
            )
            hasher, entries = (
                calibrated_hasher(
                    length, rules.max_edits(length), rules.target_recall, rules.seed
                ),
                [],
            )
            for batch in _iter_batch_slices(len(passage_ids), hasher):
                keys = hasher.keys(sequences[batch])
                entries.append(
                    _InvertedIndex.entry(keys, passage_ids[batch])[keys != 0]
                )
            self._tables[length] = hasher, _InvertedIndex.of(entries)
        self._lengths_by_gram = {
            width: _InvertedIndex.of(entries) for width, entries in ngrams.items()
        }

    def search(
        self, column: pa.Array
    ) -> Iterator[tuple[int, int | None, int, int, int]]:
        """Yield `(row, item_id, start, end, edit_distance)` for each match. Offsets are in code points."""
        words = tokenize_words(column)
        symbols = words.hashes()
        offsets = words.bounds
        char_starts = {}
        for length, starts in self._possible_windows(symbols, offsets):
            for passage_id, row, lo, hi in self._colliding_regions(
                symbols, offsets, length, starts
            ):
                passage = self._words[
                    self._starts[passage_id] : self._stops[passage_id]
                ]
                region = words[lo:hi]
                matches = find_approximate_matches(
                    passage.to_pylist(),
                    region.to_arrow().to_pylist(),
                    self._rules.max_edits(length),
                )
                for start, end, distance in matches:
                    if row not in char_starts:
                        row_start, row_end = words.texts.bounds[row : row + 2]
                        char_starts[row] = row_start + np.flatnonzero(
                            is_char_start(words.texts.data[row_start:row_end])
                        )
                    span = np.searchsorted(
                        char_starts[row], [region.starts[start], region.ends[end - 1]]
                    )
                    yield row, self._item_ids[
                        passage_id
                    ].as_py(), *span.tolist(), distance

    def _gram_words(self, length: int) -> int:
        """Return the largest n, up to `_MAX_NGRAM_WORDS`, for which the allowed edits always leave an n-gram intact."""
        return min(_MAX_NGRAM_WORDS, length // (self._rules.max_edits(length) + 1))

    def _possible_windows(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each passage length with the start positions of windows that pass the n-gram count filter.

        The filter relies on each edit changing at most `width` of a passage's n-grams.
        """
        for width, lengths_by_ngram in self._lengths_by_gram.items():
            all_hits, lengths = lengths_by_ngram.find(_hash_ngrams(symbols, width))
            for length in np.unique(lengths).tolist():
                hits = all_hits[lengths == length]
                max_edits = self._rules.max_edits(length)
                last_hits = hits[length - width - max_edits * width :]
                first_hits = hits[: len(last_hits)]
                text_starts = offsets[np.searchsorted(offsets, last_hits, "right") - 1]
                min_starts = np.maximum(
                    last_hits + width - length - max_edits, text_starts
                )
                min_starts[1:] = np.maximum(min_starts[1:], first_hits[:-1] + 1)
                if len(
                    starts := concat_ranges(
                        min_starts, np.maximum(first_hits + 1 - min_starts, 0)
                    )
                ):
                    yield length, starts

    def _colliding_regions(
        self, symbols: np.ndarray, offsets: np.ndarray, length: int, starts: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Return merged `(passage_id, row, start, stop)` word ranges around windows that share a passage's LSH key."""
        hasher, passages_by_key = self._tables[length]
        rows, collisions = np.searchsorted(offsets, starts, "right") - 1, []
        for batch in _iter_batch_slices(len(starts), hasher):
            indices = starts[batch, None] + np.arange(length)
            windows = np.where(
                indices < offsets[rows[batch, None] + 1],
                symbols.take(indices, mode="clip"),
                PADDING,
            )
            positions, passage_ids = passages_by_key.find(hasher.keys(windows).ravel())
            collisions.append(
                np.unique(
                    passage_ids * len(starts) + batch.start + positions % len(windows)
                )
            )
        passage_ids, windows = np.divmod(
            np.sort(np.concatenate(collisions)), len(starts)
        )

        rows, margin = rows[windows], length + self._rules.max_edits(length)
        lo = np.maximum(starts[windows] - margin, offsets[rows])
        hi = np.minimum(starts[windows] + length + margin, offsets[rows + 1])
        is_boundary = np.ones(len(passage_ids) + 1, bool)
        is_boundary[1:-1] = (passage_ids[1:] != passage_ids[:-1]) | (lo[1:] >= hi[:-1])
        is_start = is_boundary[:-1]
        is_end = is_boundary[1:]
        return zip(
            *(
                column.tolist()
                for column in (
                    passage_ids[is_start],
                    rows[is_start],
                    lo[is_start],
                    hi[is_end],
                )
            )
        )


def find_approximate_matches(
    passage: list[bytes], region: list[bytes], max_edits: int
) -> Iterator[tuple[int, int, int]]:
    """Yield `(start, end, distance)` for disjoint spans of `region` within `max_edits` of `passage`, closest first."""
    word_ids = {word: word_id for word_id, word in enumerate(passage)}
    tokens = np.array([word_ids.get(word, -1) for word in region])
    if np.count_nonzero(tokens >= 0) < len(passage) - max_edits:
        return
    # Each DP cell encodes `edits * edit_cost + start` for the best alignment ending there. Any start has zero cost.
    edit_cost = len(tokens) + 1
    dp = np.arange(edit_cost)
    insertion_costs = dp * edit_cost
    for word in passage:
        substitution_costs = dp[:-1] + edit_cost * (tokens != word_ids[word])
        dp = dp + edit_cost
        np.minimum(dp[1:], substitution_costs, out=dp[1:])
        dp = np.minimum.accumulate(dp - insertion_costs) + insertion_costs

    distances, starts = np.divmod(dp, edit_cost)
    ends = np.flatnonzero(distances <= max_edits)
    is_matched = np.zeros(len(tokens), bool)
    for end in ends[np.argsort(distances[ends], kind="stable")].tolist():
        if not is_matched[starts[end] : end].any():
            is_matched[starts[end] : end] = True
            yield int(starts[end]), end, int(distances[end])


def _hash_ngrams(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash each n-gram of `width` symbols along the last axis."""
    count = max(symbols.shape[-1] - width + 1, 0)
    hashes = symbols[..., :count]
    for shift in range(1, width):
        hashes = hashes * GOLDEN_RATIO_64 + symbols[..., shift : shift + count]
    return mix64(hashes)


def _iter_batch_slices(count: int, hasher: WalkHasher) -> Iterator[slice]:
    batch_size = max(1, _SYMBOLS_PER_BATCH // hasher.multipliers.size)
    return (slice(start, start + batch_size) for start in range(0, count, batch_size))
