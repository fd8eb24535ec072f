"""Conversion of list columns between Arrow and NumPy without materializing Python objects."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

ArrowColumn = pa.Array | pa.ChunkedArray


def flatten(lists: ArrowColumn) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values and the list offsets, including the final end offset."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.chunk(0) if lists.num_chunks == 1 else lists.combine_chunks()
    offsets = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
    return lists.flatten().to_numpy(), offsets


def to_matrix(vectors: ArrowColumn) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    values, offsets = flatten(vectors)
    lengths = np.diff(offsets)
    if (lengths != lengths[:1]).any():
        raise ValueError("vectors differ in length")
    return values.reshape(len(lengths), lengths.max(initial=0))


def to_list_column(rows: np.ndarray | Sequence[np.ndarray]) -> pa.ListArray:
    """Convert a matrix, or a non-empty sequence of variable-length arrays, to a list column."""
    if isinstance(rows, np.ndarray):
        return pa.ListArray.from_arrays(
            np.arange(len(rows) + 1) * rows.shape[1], rows.ravel()
        )
    return pa.ListArray.from_arrays(
        np.cumsum([0, *map(len, rows)]), np.concatenate(rows)
    )


def with_columns(table: pa.Table, columns: dict) -> pa.Table:
    """Return the table with ``columns`` added or replaced."""
    return pa.table(dict(zip(table.column_names, table.columns)) | columns)


def split_last_axis(array: np.ndarray, widths: Sequence[int]) -> list[np.ndarray]:
    """Split an array along its last axis into views of the given widths."""
    return np.split(array, np.cumsum(widths)[:-1], axis=-1)


def iter_slices(n_rows: int, batch_size: int) -> Iterator[slice]:
    return (slice(start, start + batch_size) for start in range(0, n_rows, batch_size))


def positions(ids: np.ndarray, lookup_ids: np.ndarray) -> np.ndarray:
    """Return the index of each lookup id in ``ids``, or -1 if absent. ``ids`` must be unique."""
    if not len(ids):
        return np.full(len(lookup_ids), -1)
    order = np.argsort(ids)
    indices = order[np.searchsorted(ids[order], lookup_ids).clip(max=len(ids) - 1)]
    return np.where(ids[indices] == lookup_ids, indices, -1)


def row_norms(vectors: np.ndarray) -> np.ndarray:
    """Compute the L2 norm of each row in double precision."""
    return np.sqrt(np.vecdot(vectors, vectors, dtype="float64"))


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit norm in double precision. Zero rows stay zero."""
    norms = row_norms(vectors)
    return vectors / np.where(norms > 0, norms, 1)[:, None]
