"""Work arrays that are used again from batch to batch, and that start on a cache line.

NumPy aligns new arrays to 16 bytes, so most 64-byte vector loads and stores straddle two lines,
which can double the time of a small product.
"""

import math

import numpy as np

CACHE_LINE_BYTES = 64


class Scratch:
    """Arrays by name. Asking for a name again overwrites what it held."""

    def __init__(self, dtype: np.dtype):
        self._dtype = np.dtype(dtype)
        self._memory: dict[str, np.ndarray] = {}
        self._arrays: dict[str, np.ndarray] = {}
        self._parts: dict[int, Scratch] = {}

    def __reduce__(self) -> tuple:
        """The contents don't travel with a task."""
        return Scratch, (self._dtype,)

    def part(self, number: int) -> "Scratch":
        """A further set of names."""
        if number not in self._parts:
            self._parts[number] = Scratch(self._dtype)
        return self._parts[number]

    def empty(self, name: str, shape: tuple[int, ...]) -> np.ndarray:
        array = self._arrays.get(name)
        if array is None or array.shape != shape:
            n_bytes = math.prod(shape) * self._dtype.itemsize
            if array is None or len(self._memory[name]) < n_bytes:
                memory = np.empty(n_bytes + CACHE_LINE_BYTES, np.uint8)
                self._memory[name] = memory[-memory.ctypes.data % CACHE_LINE_BYTES :]
            array = self._arrays[name] = np.ndarray(
                shape, self._dtype, self._memory[name]
            )
        return array

    def copy(self, name: str, array: np.ndarray) -> np.ndarray:
        result = self.empty(name, array.shape)
        result[...] = array
        return result

    def product(self, name: str, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Of two matrices, or of two equally long stacks of them."""
        return np.matmul(
            left, right, self.empty(name, left.shape[:-1] + right.shape[-1:])
        )

    def rows_at(self, name: str, matrix: np.ndarray, places: np.ndarray) -> np.ndarray:
        """The rows at these places, which aren't checked."""
        return matrix.take(
            places, 0, self.empty(name, places.shape + matrix.shape[1:]), "clip"
        )
