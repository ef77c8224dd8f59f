"""Moving between Arrow columns and flat NumPy arrays inside tasks."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The text that a task works on at once. Its temporary arrays take some thirty times as much.
SLICE_BYTES = 2 * 2**20

_ROWS_PER_BATCH = 1024


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Where runs of these sizes start when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """The ranges from each start, of the matching size, laid end to end."""
    bounds = sizes_to_offsets(sizes)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], sizes)


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The sum of each run of integers; 0 for an empty run. Unsigned sums wrap around."""
    running = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, dtype=running.dtype, out=running[1:])
    return np.diff(running[bounds])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """The bounds of the runs of equal neighbours."""
    changes = np.ones(len(values) + 1, bool)
    changes[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """One value for each run of the bytes."""
    offsets = pa.array(bounds, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(data)]
    )


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text or binary column without nulls, and the bounds of its values."""
    column = combine_chunks(column).cast(pa.binary())
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(
        offsets, np.int32, len(column) + 1, 4 * column.offset
    ).astype(np.int64)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def flatten_lists(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """The elements of all lists of a column."""
    return combine_chunks(pc.list_flatten(column)).to_numpy(zero_copy_only=False)


def to_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """A column of equally long lists, one to a row."""
    return flatten_lists(column).reshape(len(column), -1 if len(column) else 0)


def matrix_to_list_array(rows: np.ndarray) -> pa.ListArray:
    return to_list_array(rows.ravel(), np.arange(len(rows) + 1) * rows.shape[1])


def iter_text_slices(
    texts: pa.Array | pa.ChunkedArray, size: int = SLICE_BYTES
) -> Iterator[slice]:
    """Runs of whole rows with about ``size`` bytes of text each."""
    starts = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    bounds = find_run_offsets(starts // size).tolist()
    return map(slice, bounds, bounds[1:])


def iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """The rows of the batches as tuples, converted a few at a time."""
    for batch in batches:
        for first in range(0, len(batch), _ROWS_PER_BATCH):
            yield from zip(
                *(
                    column.to_pylist()
                    for column in batch.slice(first, _ROWS_PER_BATCH).columns
                )
            )


def iter_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """The tuples as batches, each closed once it has many rows or much text."""
    pending, chars = [], 0
    for row in rows:
        pending.append(row)
        chars += sum(len(value) for value in row if isinstance(value, str))
        if chars >= SLICE_BYTES or len(pending) >= _ROWS_PER_BATCH:
            yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)
            pending, chars = [], 0
    if pending:
        yield pa.record_batch(list(map(list, zip(*pending))), schema=schema)
