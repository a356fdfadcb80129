"""Conversions between Arrow columns and NumPy matrices that have one row per record."""

from collections.abc import Collection, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MISSING = -1

Columns = Mapping[str, pa.Array | pa.ChunkedArray | np.ndarray | list]
Batches = Iterable[pa.RecordBatch]


def to_contiguous(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by selecting and casting `columns` to match `schema`. NaN becomes null."""
    arrays = []
    for field in schema:
        values = columns[field.name]
        if not isinstance(values, pa.Array | pa.ChunkedArray):
            values = pa.array(values, from_pandas=True)
        arrays.append(to_contiguous(values).cast(field.type))
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def iter_rows(batches: Batches, *names: str) -> Iterator[tuple]:
    """Yield a tuple of the named columns for each row."""
    for batch in batches:
        yield from zip(*(batch[name].to_pylist() for name in names))


def get_bytes_and_offsets(
    column: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return a view of a string or binary column's data buffer, and the offsets of its values."""
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int32)
    values = to_contiguous(column).cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a binary column from consecutive slices of `data` with the given `lengths`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data.reshape(-1))]
    return pa.Array.from_buffers(pa.binary(), len(lengths), buffers)


def to_binary_array(matrix: np.ndarray) -> pa.Array:
    """Convert a byte matrix to a binary column with one value per row."""
    return from_bytes(
        np.ascontiguousarray(matrix), np.full(len(matrix), matrix.shape[1])
    )


def to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Build a list column from consecutive slices of `values` with the given `lengths`."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def pack_2bit(values: np.ndarray) -> pa.Array:
    """Pack rows of 0, 1, 2 and `MISSING` into two bits per value, the encoding used for shuffles."""
    (n_rows, width), codes = values.shape, np.ascontiguousarray(values + 1).view(
        np.uint8
    )
    n_bytes = -(-width // 8)
    bit_planes = np.zeros((n_rows, 2, 8 * n_bytes), np.uint8)
    bit_planes[:, 0, :width], bit_planes[:, 1, :width] = codes & 1, codes & 2
    return to_binary_array(np.packbits(bit_planes).reshape(n_rows, 2 * n_bytes))


def unpack_2bit(
    column: pa.Array | pa.ChunkedArray, width: int | None = None
) -> np.ndarray:
    """Invert `pack_2bit`. Nulls decode as all `MISSING`; without `width`, rows keep their `MISSING` padding."""
    if column.null_count:
        column = column.fill_null(bytes(pc.max(pc.binary_length(column)).as_py() or 0))
    data, offsets = get_bytes_and_offsets(column)
    rows = data.reshape(len(column), offsets[-1] // max(len(column), 1))
    low, high = np.hsplit(np.unpackbits(rows, axis=1).view(np.int8), 2)
    return (low + high + high - 1)[:, :width]


def nonzero_indices(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices where `mask` is true; several times faster than `np.nonzero`."""
    return np.divmod(np.flatnonzero(mask), mask.shape[1])


def safe_divide(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    """Divide element-wise, returning 0 where the denominator is 0."""
    shape = np.broadcast_shapes(np.shape(numerator), np.shape(denominator))
    quotient = np.zeros(shape, np.result_type(numerator, denominator, np.float32))
    return np.divide(numerator, denominator, out=quotient, where=denominator != 0)


def membership(groups: Collection[np.ndarray], n_samples: int) -> np.ndarray:
    """Build a samples-by-groups indicator matrix, for computing per-group sums as a matrix product."""
    matrix = np.zeros((n_samples, len(groups)), np.float32)
    for column, members in enumerate(groups):
        matrix[members, column] = 1
    return matrix


def centre_rows(dosages: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean-centred rows, with `MISSING` values set to 0, and the means as a column vector."""
    known = dosages != MISSING
    values = (dosages * known).astype(np.float32)
    mean = safe_divide(
        values.sum(axis=1, keepdims=True),
        known.sum(axis=1, keepdims=True, dtype=np.float32),
    )
    return (values - mean) * known, mean


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return safe_divide(matrix, np.linalg.norm(matrix, axis=1, keepdims=True))
