"""Ragged arrays: variable-length lists in one flat array, for vectorised batch text processing."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array: list ``i`` is ``values[offsets[i] : offsets[i + 1]]``. Offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Split ``values`` into lists of the given lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def from_arrow(cls, lists: pa.ListArray) -> "Ragged":
        """Build from an Arrow list array, which must not contain nulls."""
        return cls.from_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def from_strings(cls, strings: pa.Array) -> "Ragged":
        """Build from the UTF-8 bytes of an Arrow string array, which must not contain nulls."""
        strings = strings.cast(pa.large_string())
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
        return cls(
            np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def ranges(cls, lengths: np.ndarray) -> "Ragged":
        """Build the list ``0, 1, ..., n - 1`` for each ``n`` in ``lengths``."""
        lists = cls.from_lengths(np.arange(lengths.sum()), lengths)
        return lists.holding(lists.values - np.repeat(lists.offsets[:-1], lengths))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the list that contains each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the same offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter each list to the values where ``mask`` is true."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the values in each list where ``mask`` is true."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def reduce(self, ufunc: np.ufunc) -> np.ndarray:
        """Reduce each list to one value with ``ufunc``. Empty lists reduce to 0."""
        results = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths > 0
        results[non_empty] = ufunc.reduceat(self.values, self.offsets[:-1][non_empty])
        return results

    def shifted(self, steps: int) -> np.ndarray:
        """Lag the values by ``steps`` within each list (lead, if negative), padding with 0."""
        values = np.roll(self.values, steps)
        for step in range(abs(steps)):
            pad_indices = (
                self.offsets[:-1] + step if steps > 0 else self.offsets[1:] - 1 - step
            )
            values[pad_indices[self.lengths > step]] = 0
        return values

    def distinct(self) -> "Ragged":
        """Return each list deduplicated and sorted in ascending order."""
        sorted_lists = self.holding(self.values.copy())
        for values in sorted_lists:
            values.sort()
        is_first = sorted_lists.values != np.roll(sorted_lists.values, 1)
        is_first[self.offsets[:-1][self.lengths > 0]] = True
        return sorted_lists.where(is_first)

    def to_arrow(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_strings(self) -> pa.LargeStringArray:
        """Convert lists of UTF-8 bytes to an Arrow string array."""
        buffers = pa.py_buffer(self.offsets), pa.py_buffer(self.values)
        return pa.LargeStringArray.from_buffers(len(self), *buffers)
