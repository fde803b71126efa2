"""Utilities for ragged arrays, represented within a task as flat values plus row offsets."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
ROW_OVERHEAD = 64


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the sum of each row of integers."""
    return np.diff(lengths_to_offsets(values)[offsets])


def row_maxima(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the maximum of each row, or 0 for an empty row."""
    non_empty = np.diff(offsets) > 0
    maxima = np.zeros(len(non_empty), values.dtype)
    maxima[non_empty] = np.maximum.reduceat(values, offsets[:-1][non_empty])
    return maxima


def sorted_unique_per_row(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's sorted distinct values and the new offsets. Sorts `values` in place."""
    for start, end in pairwise(offsets.tolist()):
        values[start:end].sort()
    is_new = _run_boundaries(values, offsets)[:-1]
    return values[is_new], lengths_to_offsets(is_new)[offsets]


def spans_to_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` that is true inside any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_runs(values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of equal non-zero values. Runs never cross rows."""
    boundaries = np.flatnonzero(_run_boundaries(values, offsets))
    is_nonzero = values[boundaries[:-1]] != 0
    return boundaries[:-1][is_nonzero], boundaries[1:][is_nonzero]


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mix so that any subset of the bits is evenly distributed."""
    hashes = (hashes ^ (hashes >> 32)) * HASH_MULTIPLIER
    return hashes ^ (hashes >> 29)


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def to_list_array(values, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and row offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_list_array(lists: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flat values and offsets of an Arrow list array. Null lists become empty rows."""
    return lists.flatten(), lengths_to_offsets(
        pc.list_value_length(lists).fill_null(0).to_numpy()
    )


def spans_to_list_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    """Group sorted spans of the flat array into one list per row, with row-relative bounds."""
    span_offsets = np.searchsorted(starts, offsets)
    row_starts = offsets[offsets_to_row_indices(span_offsets)]
    bounds = [pa.array(bound - row_starts, pa.int32()) for bound in (starts, ends)]
    return to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]), span_offsets
    )


def iter_block_slices(column: pa.Array, size: int) -> Iterator[slice]:
    """Split a column into slices of whole rows, each of about `size` bytes or list elements.

    A struct column is sized by its first field.
    """
    if pa.types.is_struct(column.type):
        return iter_block_slices(column.field(0), size)
    length_fn = (
        pc.list_value_length if pa.types.is_nested(column.type) else pc.binary_length
    )
    ends = np.cumsum(
        length_fn(column).fill_null(0).to_numpy() + ROW_OVERHEAD, dtype=np.int64
    )
    splits = np.flatnonzero(np.diff(ends // size)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *splits.tolist(), len(column)])
    )


def _run_boundaries(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a mask of row starts, value changes and the position past the last element."""
    is_boundary = np.zeros(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[offsets] = True
    return is_boundary
