"""A keyed permutation of an integer range. It needs no lookup table, so each task can evaluate it independently."""

import hashlib
from collections.abc import Callable

import numpy as np

from hearthline.llm.arrays import mix64


class FeistelPermutation:
    """Permutes ``range(size)`` using an eight-round Feistel network with cycle walking (Black and Rogaway, 2002).

    The network's domain is ``size`` rounded up to a power of four. Out-of-range outputs are fed back through the
    network until they are in range, which takes fewer than four iterations on average.
    """

    def __init__(self, size: int, key: str) -> None:
        self.size = size
        self._half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
        self._half_mask = (np.uint64(1) << self._half_bits) - np.uint64(1)
        self._layer_keys = np.frombuffer(hashlib.sha512(key.encode()).digest(), "<u8")

    def slots(self, indices: np.ndarray) -> np.ndarray:
        """Map ``indices`` to their permuted positions."""
        return self._walk(
            indices, lambda values: self._network(values, self._layer_keys)
        )

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map permuted ``positions`` back to their original indices. This is the inverse of :meth:`slots`."""
        return self._walk(
            positions, lambda values: self._network(values, self._layer_keys[::-1])
        )

    def _network(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        left = values >> self._half_bits
        right = values & self._half_mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & self._half_mask)
        # Swap the halves back so that running the same rounds in reverse order inverts the network.
        return right << self._half_bits | left

    def _walk(
        self, values: np.ndarray, permute: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        values = np.array(values).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(
                f"Only the integers from 0 to {self.size - 1} are permuted."
            )
        pending = np.arange(len(values))
        while len(pending):
            values[pending] = permute(values[pending])
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
