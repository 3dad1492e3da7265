"""Array helpers for tasks that process Arrow batches."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa


def column_to_numpy(batch: pa.RecordBatch, name: str) -> np.ndarray:
    """Convert a column to a NumPy array. The column must not contain nulls."""
    return batch.column(name).to_numpy(zero_copy_only=False)


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offsets of consecutive segments, followed by the end offset of the last."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where any column differs from the previous row, including index 0."""
    changed = np.zeros(len(columns[0]), bool)
    changed[:1] = True
    for column in columns:
        changed[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(changed)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[find_run_starts(sorted_values)]


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    lengths = ends - starts
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - lengths_to_offsets(lengths)[:-1])[range_ids],
    )


def find(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in a sorted array, or -1 if it is not found."""
    if not len(sorted_values):
        return np.full(len(values), -1)
    indices = np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)
    return np.where(sorted_values[indices] == values, indices, -1)


class HashIndex:
    """Index of sorted, uniformly distributed 64-bit hashes, bucketed by their high bits."""

    def __init__(self, sorted_hashes: np.ndarray):
        bits = len(sorted_hashes).bit_length() + 1
        self._shift = np.uint64(64 - bits)
        self._hashes = np.append(sorted_hashes, ~np.uint64(0))
        buckets = (sorted_hashes >> self._shift).view(np.int64)
        self._starts = lengths_to_offsets(
            np.bincount(buckets, minlength=1 << bits)
        ).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Return the index of each hash, or -1 if it is not found."""
        indices = self._starts[(hashes >> self._shift).view(np.int64)].astype(np.int64)
        probed = self._hashes[indices]
        pending = np.flatnonzero(probed < hashes)
        while len(pending):
            indices[pending] += 1
            probed[pending] = self._hashes[indices[pending]]
            pending = pending[probed[pending] < hashes[pending]]
        return np.where(
            (probed == hashes) & (indices < len(self._hashes) - 1), indices, -1
        )


def slice_by_budget(costs: np.ndarray, budget: int) -> Iterator[slice]:
    """Split a sequence into slices that exceed `budget` by at most the cost of their last item."""
    starts = find_run_starts(lengths_to_offsets(costs)[:-1] // budget).tolist()
    return map(slice, starts, [*starts[1:], len(costs)])


def build_list_array(
    row_indices: np.ndarray, values: np.ndarray | pa.Array, num_rows: int
) -> pa.ListArray:
    """Group `values` into `num_rows` lists by `row_indices`, which must be sorted."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by `keys` so no group is split, yielding (batch, group offsets)."""
    buffered = None
    for batch in filter(len, batches):
        buffered = batch if buffered is None else pa.concat_batches([buffered, batch])
        starts = find_run_starts(*(column_to_numpy(buffered, key) for key in keys))
        if len(starts) > 1:
            yield buffered.slice(0, starts[-1]), starts
            buffered = buffered.slice(starts[-1])
    if buffered is not None:
        yield buffered, np.array([0, len(buffered)])
