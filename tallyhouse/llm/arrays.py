"""NumPy views of Arrow columns, and array utilities shared by several operators."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LIMB_BYTES = 8
_LIMB_MASKS = np.array(
    [(1 << 8 * size) - 1 for size in range(_LIMB_BYTES + 1)], np.uint64
)


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows: row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        offsets = np.zeros(len(lengths) + 1, np.int64)
        offsets[1:] = np.cumsum(lengths)
        return cls(values, offsets)

    @classmethod
    def of_texts(cls, texts: pa.Array) -> RaggedArray:
        """Build one row of UTF-8 bytes per text; nulls become empty rows."""
        binary_array = texts.cast(pa.large_binary()).fill_null(b"")
        _, offset_buffer, data = binary_array.buffers()
        offsets = np.frombuffer(
            offset_buffer, np.int64, len(binary_array) + 1, 8 * binary_array.offset
        )
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> RaggedArray:
        """Build from a numeric Arrow list column, which must not contain nulls."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:stop] for start, stop in pairwise(self.offsets.tolist())
        )

    @property
    def starts(self) -> np.ndarray:
        return self.offsets[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def cut(self, starts: np.ndarray, lengths: np.ndarray) -> RaggedArray:
        """Return a new array whose rows are the given slices of ``values``."""
        return RaggedArray.of_lengths(
            self.values[concat_ranges(starts, lengths)], lengths
        )

    def take(self, rows: np.ndarray) -> RaggedArray:
        """Select rows by index array or boolean mask."""
        starts = self.starts[rows]
        return self.cut(starts, self.offsets[1:][rows] - starts)

    def where(self, mask: np.ndarray) -> RaggedArray:
        """Filter the values by a boolean mask, preserving the number of rows."""
        return RaggedArray.of_lengths(
            self.values[mask], RaggedArray(mask, self.offsets).sums()
        )

    def sums(self) -> np.ndarray:
        """Return the integer sum of each row."""
        prefix_sums = np.concatenate([[0], np.cumsum(self.values, dtype=np.int64)])
        return np.diff(prefix_sums[self.offsets])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)

    def to_binary(self) -> pa.Array:
        """Return an Arrow binary array containing the raw bytes of each row."""
        buffers = pa.py_buffer(self.offsets * self.values.itemsize), pa.py_buffer(
            self.values
        )
        return pa.Array.from_buffers(pa.large_binary(), len(self), [None, *buffers])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    indices = np.repeat(starts - (np.cumsum(lengths) - lengths), lengths)
    indices += np.arange(len(indices))
    return indices


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    mixed = values ^ (values >> np.uint64(30))
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> np.uint64(27)
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> np.uint64(31)
    return mixed


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty byte span, reading one 8-byte *limb* at a time."""
    limb_counts = (sizes + _LIMB_BYTES - 1) // _LIMB_BYTES
    limb_offsets = _LIMB_BYTES * concat_ranges(0, limb_counts)
    remaining_bytes = np.repeat(sizes, limb_counts) - limb_offsets
    padded = np.concatenate([data, np.zeros(_LIMB_BYTES, np.uint8)])
    unaligned_view = np.ndarray(len(data), "<u8", padded, strides=1)
    limbs = unaligned_view[np.repeat(starts, limb_counts) + limb_offsets]
    limbs &= _LIMB_MASKS[np.minimum(remaining_bytes, _LIMB_BYTES)]
    prefix_sums = np.cumsum(
        mix64(mix64(limbs) + remaining_bytes.view(np.uint64) * GOLDEN_GAMMA)
    )
    return np.diff(prefix_sums[np.cumsum(limb_counts) - 1], prepend=np.uint64(0)).view(
        np.int64
    )


def label_components(num_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Label each node with the smallest id in its connected component, given undirected edges."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        src, dst = roots[src], roots[dst]
        is_unmerged = src != dst
        src, dst = src[is_unmerged], dst[is_unmerged]
    return roots


def build_spanning_forest(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to its root, preserving the connected components."""
    nodes, endpoints = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    roots = nodes[label_components(len(nodes), *np.split(endpoints, 2))]
    return nodes[nodes != roots], roots[nodes != roots]
