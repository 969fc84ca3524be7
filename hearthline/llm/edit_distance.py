"""Edit distance between symbol sequences: locality-sensitive hashing (LSH) and exact alignment."""

from collections.abc import Sequence

import numpy as np

from hearthline.llm.arrays import mix64

SAMPLES_PER_WALK = 8
COORDINATES_PER_SAMPLE = 5
MAX_WALKS = 1024

_CALIBRATION_TRIALS = 400


def hash_to_symbols(ids: np.ndarray) -> np.ndarray:
    """Hash ``ids`` to the pseudorandom, non-zero 32-bit symbols that :class:`WalkHasher` expects."""
    return mix64(ids).astype(np.uint32) | np.uint32(1)


class WalkHasher:
    """Computes LSH keys for windows of ``length`` symbols (Chakraborty, Goldenberg and Koucký, 2016).

    At each step, a random walk emits the symbol at its cursor, then advances if a random bit determined only by the
    step and that symbol is set. Two walks misaligned by an edit drift until they realign and then stay aligned, so a
    small edit distance maps to a small Hamming distance. Each key hashes a few sampled coordinates of one walk.
    """

    def __init__(self, length: int, n_walks: int, seed: int = 0) -> None:
        rng = np.random.default_rng([seed, length, n_walks])
        self.length = length
        self.keys_per_window = n_walks * SAMPLES_PER_WALK
        # On average, a walk takes 2 * length steps to reach the end of its window.
        self._coins = rng.integers(
            1 << 32, size=(2 * length, n_walks, 1), dtype=np.uint32
        ) | np.uint32(1)
        sort_keys = rng.random((n_walks, SAMPLES_PER_WALK, 2 * length))
        # No walk ends in its first half, so drawing the first sample there gives every window an informative key.
        sort_keys[0, 0, length:] += 1
        self._steps = np.argsort(sort_keys)[..., :COORDINATES_PER_SAMPLE]
        self._factors = rng.integers(
            1 << 64, size=self._steps.shape, dtype=np.uint64
        ) | np.uint64(1)

    def keys(self, windows: np.ndarray) -> np.ndarray:
        """Return one column of LSH keys for each row of ``windows``."""
        keys = np.einsum("wscn,wsc->wsn", self._samples(windows), self._factors)
        return keys.reshape(self.keys_per_window, len(windows))

    def is_telling(self, windows: np.ndarray) -> np.ndarray:
        """Return a mask of the informative :meth:`keys`: those based on symbols rather than end-of-walk padding."""
        symbol_counts = np.count_nonzero(self._samples(windows), axis=2)
        return symbol_counts.reshape(self.keys_per_window, len(windows)) >= min(
            COORDINATES_PER_SAMPLE - 1, self.length
        )

    def embed(self, windows: np.ndarray) -> np.ndarray:
        """Return the emitted symbols with shape (steps, walks, windows), zero-padded after each walk ends."""
        padded = np.pad(windows, ((0, 0), (0, 1))).ravel()
        cursors = np.tile(
            np.arange(len(windows)) * (self.length + 1), (self._coins.shape[1], 1)
        )
        embedded = np.empty((len(self._coins), *cursors.shape), np.uint32)
        for emitted, multipliers in zip(embedded, self._coins, strict=True):
            padded.take(cursors, out=emitted, mode="clip")
            cursors += (emitted * multipliers) >> np.uint32(31)
        return embedded

    def _samples(self, windows: np.ndarray) -> np.ndarray:
        return self.embed(windows)[
            self._steps, np.arange(len(self._steps))[:, None, None]
        ]


def calibrate_hasher(length: int, n_edits: int, recall: float) -> WalkHasher:
    """Return a hasher with enough walks that windows ``n_edits`` random edits apart collide with probability ``recall``.

    Recall is estimated on simulated pairs. It is higher in a real search, as slightly offset windows can also collide.
    """
    rng = np.random.default_rng([length, n_edits])
    originals = hash_to_symbols(
        rng.integers(1 << 62, size=(_CALIBRATION_TRIALS, length + n_edits))
    )
    edited = np.array(
        [_apply_random_edits(row.tolist(), n_edits, rng)[:length] for row in originals],
        np.uint32,
    )
    originals, n_walks = originals[:, :length], 1
    while n_walks <= MAX_WALKS:
        hasher = WalkHasher(length, n_walks)
        collisions = (
            hasher.keys(originals) == hasher.keys(edited)
        ) & hasher.is_telling(originals)
        if collisions.any(axis=0).mean() >= recall:
            return hasher
        n_walks += (n_walks + 1) // 2
    raise ValueError(
        f"{MAX_WALKS} walks do not find {n_edits} edits in {length} words with a recall of {recall}."
    )


def find_best_alignment(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int, int]:
    """Return ``(distance, start, end)`` for the first span of ``text`` with minimum edit distance to ``pattern``."""
    distance, end = _find_best_match_end(pattern, text)
    return (
        distance,
        end
        - _find_best_match_end(
            pattern[::-1], text[max(end - 2 * len(pattern), 0) : end][::-1]
        )[1],
        end,
    )


def _find_best_match_end(
    pattern: Sequence[int], text: Sequence[int]
) -> tuple[int, int]:
    """Run Myers' bit-vector search (1999). The bits encode the +1 and -1 deltas in a column of the distance matrix."""
    symbol_masks: dict[int, int] = {}
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] = symbol_masks.get(symbol, 0) | 1 << position
    full_mask = (1 << len(pattern)) - 1
    high_bit = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = (distance, 0)
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & high_bit) - bool(horiz_neg & high_bit)
        vert_pos = (horiz_neg << 1 | ~(diag_zero | horiz_pos << 1)) & full_mask
        vert_neg = horiz_pos << 1 & diag_zero & full_mask
        if distance < best[0]:
            best = (distance, end)
    return best


def _apply_random_edits(
    symbols: list[int], n_edits: int, rng: np.random.Generator
) -> list[int]:
    """Apply random substitutions, insertions and deletions in place, leaving the last ``n_edits`` symbols intact."""
    for position in np.sort(rng.choice(len(symbols) - n_edits, n_edits, replace=False))[
        ::-1
    ]:
        n_removed, n_added = ((1, 1), (0, 1), (1, 0))[rng.integers(3)]
        symbols[position : position + n_removed] = [
            int(rng.integers(1 << 32)) | 1
        ] * n_added
    return symbols
