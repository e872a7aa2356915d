"""Utilities for ragged arrays, stored as a flat values array plus offsets."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive batches of about ``target_size`` in total, exceeding it by at most one item."""
    offsets = counts_to_offsets(sizes)
    boundaries = sorted(
        {
            0,
            *np.searchsorted(
                offsets, np.arange(target_size, offsets[-1], target_size)
            ).tolist(),
            len(sizes),
        }
    )
    return map(slice, boundaries, boundaries[1:])


def ragged_range(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + count - 1`` for each start and count."""
    return np.repeat(starts - counts_to_offsets(counts)[:-1], counts) + np.arange(
        counts.sum()
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def to_binary_array(values: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes of ``values``, split into rows at ``byte_offsets``."""
    buffers = [None, pa.py_buffer(byte_offsets.astype(np.int64)), pa.py_buffer(values)]
    return pa.Array.from_buffers(
        pa.large_binary(), len(byte_offsets) - 1, buffers
    ).cast(pa.binary())


def get_data_buffer(column: pa.Array) -> pa.Buffer:
    """Return a zero-copy view of the concatenated bytes of all rows in a binary column."""
    column = column.cast(pa.large_binary())
    _, offsets, values = column.buffers()
    start, end = np.frombuffer(offsets, np.int64)[
        [column.offset, column.offset + len(column)]
    ]
    return values[start:end]


class ListBuffer:
    """A growable ragged array whose first list is empty. Decrease ``count`` to truncate it.

    Space for ``capacity`` values is preallocated and only uses physical memory as it is filled. This avoids the heap
    fragmentation caused by repeatedly copying into larger arrays.
    """

    def __init__(self, kind: np.dtype, capacity: int) -> None:
        self.values = np.zeros(capacity, kind)
        self._bounds = np.zeros(capacity, np.int32)
        self.count = 1

    @property
    def bounds(self) -> np.ndarray:
        """The start offset of each list in ``values``, followed by the end offset of the last list."""
        return self._bounds[: self.count + 1]

    def extend(self, values: np.ndarray, offsets: np.ndarray) -> None:
        """Append lists given as flat ``values`` and their ``offsets``."""
        start = self.bounds[-1]
        end = self.bounds[-1] + len(values)
        num_lists = len(offsets) - 1
        if (
            extra_capacity := max(end, self.count + num_lists + 1) - len(self.values)
        ) > 0:
            self.values, self._bounds = np.pad(
                self.values, (0, extra_capacity)
            ), np.pad(self._bounds, (0, extra_capacity))
        self.values[start:end] = values
        self._bounds[self.count : self.count + num_lists + 1] = start + offsets
        self.count += num_lists
