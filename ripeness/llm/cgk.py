"""Locality-sensitive hashing (LSH) for edit distance, using the CGK embedding and coordinate sampling.

The embedding (Chakraborty, Goldenberg and Koucký 2016) is a random walk over a sequence. Each step emits the current
symbol, then advances or stays according to a random function of the step and symbol. After an edit, the walks over two
sequences drift randomly until they resynchronize, so a small edit distance gives a small Hamming distance. Each key
hashes a few sampled coordinates of one walk; similar sequences are likely to share at least one of many keys
(Zhang and Zhang 2017, "EmbedJoin").
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np

from ripeness.llm.arrays import GOLDEN_RATIO_64, mix64

PADDING = 0

_KEYS_PER_WALK = 8
_COORDINATES_PER_KEY = 3
# A walk advances every second step on average, so few walks reach the padding within this many steps per symbol.
_STEPS_PER_SYMBOL = 1.6
_MAX_WALKS = 1024
_NUM_TRIALS = 400


@dataclass(frozen=True)
class WalkHasher:
    """Computes LSH keys from CGK random walks.

    `multipliers[step, walk]` determines when a walk advances, and `coordinates[walk, key]` lists a key's sampled steps.
    """

    multipliers: np.ndarray
    coordinates: np.ndarray

    @property
    def n_walks(self) -> int:
        return self.multipliers.shape[1]

    def embed(self, sequences: np.ndarray) -> np.ndarray:
        """Embed each row of a uint64 symbol matrix, returning symbols indexed by `[step, walk, sequence]`."""
        symbols = np.pad(sequences, ((0, 0), (0, 1)), constant_values=PADDING)
        positions = np.tile(
            np.arange(len(symbols)) * symbols.shape[1], (self.n_walks, 1)
        )
        embedded = np.empty((len(self.multipliers), *positions.shape), np.uint64)
        for current, multiplier in zip(embedded, self.multipliers):
            symbols.take(positions, out=current, mode="clip")
            positions += (current * multiplier[:, None] >> 63).view(np.int64)
        return embedded

    def keys(self, sequences: np.ndarray) -> np.ndarray:
        """Return LSH keys indexed by `[table, sequence]`, salted per table. An all-padding sample hashes to zero."""
        embedded = self.embed(sequences)
        walks = np.arange(self.n_walks)[:, None]
        hashes = np.zeros((self.n_walks, _KEYS_PER_WALK, len(sequences)), np.uint64)
        for steps in np.moveaxis(self.coordinates, -1, 0):
            hashes = hashes * GOLDEN_RATIO_64 + embedded[steps, walks]
        n_tables = self.n_walks * _KEYS_PER_WALK
        return hashes.reshape(n_tables, -1) * (
            mix64(np.arange(1, n_tables + 1, dtype=np.uint64))[:, None] | 1
        )

    def first(self, n_walks: int) -> WalkHasher:
        return WalkHasher(
            self.multipliers[:, :n_walks].copy(), self.coordinates[:n_walks].copy()
        )


@cache
def calibrated_hasher(
    length: int, max_edits: int, target_recall: float, seed: int
) -> WalkHasher:
    """Build a hasher with enough walks to reach `target_recall` on copies with `max_edits` random edits.

    Recall is measured on simulated copies, using only the window aligned with the start of each copy. Fewer edits
    and neighbouring windows only increase recall. Exact copies are always found.
    """
    rng = np.random.default_rng([seed, length])
    n_steps = max(_COORDINATES_PER_KEY, round(_STEPS_PER_SYMBOL * length))
    draws = rng.random((_MAX_WALKS, _KEYS_PER_WALK, n_steps), np.float32)
    sampled_steps = draws.argpartition(_COORDINATES_PER_KEY - 1)
    # The first step is never padding, so every sequence has at least one key.
    sampled_steps[0, 0, 0] = 0
    full_hasher = WalkHasher(
        _random_symbols(rng, (n_steps, _MAX_WALKS)) | 1,
        sampled_steps[..., :_COORDINATES_PER_KEY],
    )

    originals = _random_symbols(rng, (_NUM_TRIALS, length))
    copies = _apply_random_edits(originals, max_edits, rng)
    n_walks = 1
    while n_walks <= _MAX_WALKS:
        hasher = full_hasher.first(n_walks)
        original_keys = hasher.keys(originals)
        is_missed = ~(
            (original_keys == hasher.keys(copies)) & (original_keys != 0)
        ).any(axis=0)
        originals = originals[is_missed]
        copies = copies[is_missed]
        if len(originals) <= (1 - target_recall) * _NUM_TRIALS:
            return hasher
        n_walks += (n_walks + 1) // 2
    raise ValueError(
        f"a recall of {target_recall} at {max_edits} edits in {length} words takes too many repetitions"
    )


def _random_symbols(rng: np.random.Generator, shape: tuple[int, ...]) -> np.ndarray:
    return rng.integers(1, 1 << 64, shape, np.uint64)


def _apply_random_edits(
    originals: np.ndarray, n_edits: int, rng: np.random.Generator
) -> np.ndarray:
    """Apply `n_edits` substitutions, deletions or insertions per row, then pad or truncate to the original length."""
    n_rows, length = originals.shape
    ops = np.zeros(originals.shape, np.int64)
    ops[:, :n_edits] = rng.integers(1, 4, (n_rows, n_edits))
    ops = rng.permuted(ops, axis=1)
    noise = _random_symbols(rng, (2, n_rows, length))
    # Put a noise slot before each symbol for insertions and substitutions, and append noise as padding.
    slots = np.hstack([np.dstack([noise[0], originals]).reshape(n_rows, -1), noise[1]])
    is_used = np.hstack(
        [
            np.dstack([ops % 2 == 1, ops < 2]).reshape(n_rows, -1),
            np.ones((n_rows, length), bool),
        ]
    )
    return np.take_along_axis(
        slots, np.argsort(~is_used, axis=1, kind="stable")[:, :length], axis=1
    )
