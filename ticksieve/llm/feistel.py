"""A pseudo-random permutation of an arbitrary integer range, computed element-wise."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from ticksieve.llm.words import mix64

_ROUNDS = 8


@dataclass(frozen=True)
class Permutation:
    """A seeded permutation of ``range(size)`` that needs neither a lookup table nor Spark.

    A Feistel network permutes all integers of an even bit width. Outputs of ``size`` or more are
    re-encrypted until they fall in range (cycle walking; Black and Rogaway, 2002), which takes
    fewer than four iterations on average.
    """

    size: int
    seed: int = 0

    def __call__(self, indices: np.ndarray) -> np.ndarray:
        """Return the permuted position of each of ``indices``."""
        return self._walk(indices, self._encipher)

    def inverse(self, positions: np.ndarray) -> np.ndarray:
        """Return the original index for each of the permuted ``positions``."""
        return self._walk(positions, self._decipher)

    def _walk(
        self, values: np.ndarray, cipher: Callable[[np.ndarray], np.ndarray]
    ) -> np.ndarray:
        result = np.array(values, np.int64, ndmin=1).view(np.uint64)
        if (result >= self.size).any():
            raise ValueError(f"a number is not in range({self.size})")
        pending = np.arange(len(result))
        while len(pending):
            result[pending] = cipher(result[pending])
            pending = pending[result[pending] >= self.size]
        return result.view(np.int64)

    def _encipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys:
            left, right = right, left ^ (mix64(right ^ key) % self._half)
        return left * self._half + right

    def _decipher(self, values: np.ndarray) -> np.ndarray:
        left, right = np.divmod(values, self._half)
        for key in self._keys[::-1]:
            left, right = right ^ (mix64(left ^ key) % self._half), left
        return left * self._half + right

    @property
    def _half(self) -> np.uint64:
        """The number of possible values for each half of a Feistel block."""
        return np.uint64(2 ** (((self.size - 1).bit_length() + 1) // 2))

    @property
    def _keys(self) -> np.ndarray:
        seed_hash = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed_hash + np.arange(1, _ROUNDS + 1, dtype=np.uint64))
