"""Ragged arrays stored as flat values plus ``offsets``: list i is ``offsets[i]:offsets[i + 1]``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert list lengths to offsets into the flat array."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def parent_indices(lengths) -> np.ndarray:
    """Return the index of the parent list for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def parent_indices_to_offsets(sorted_parents: np.ndarray, num_lists: int) -> np.ndarray:
    """Convert sorted parent indices to offsets for ``num_lists`` lists."""
    return np.searchsorted(sorted_parents, np.arange(num_lists + 1))


def concat_ranges(starts, lengths) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def batch_slices_by_length(lengths, limit: int) -> Iterator[slice]:
    """Yield slices of lists with a total length up to ``limit``. Longer lists are batched alone."""
    offsets, start = lengths_to_offsets(lengths), 0
    while start < len(lengths):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def to_list_array(
    offsets: np.ndarray, values, is_null: np.ndarray | None = None
) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    mask = None if is_null is None else pa.array(is_null)
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values, mask=mask)


def to_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from columns of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))
