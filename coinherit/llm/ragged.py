"""NumPy helpers for ragged arrays: variable-length sequences concatenated into one flat array."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_SIZE = 2**18
SLICE_ROWS = 2**12


def iter_slices(
    column: pa.Array, max_size: int = SLICE_SIZE, max_rows: int = SLICE_ROWS
) -> Iterator[slice]:
    """Yield row slices of at most `max_size` text bytes or list items. An oversized row gets its own slice."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(column.type) else pc.binary_length
    )
    offsets = lengths_to_offsets(length_fn(column).fill_null(0).to_numpy())
    start = 0
    while start < len(column):
        max_end = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        end = min(max(max_end, start + 1), start + max_rows)
        yield slice(start, end)
        start = end


def iter_text_blocks(
    batches: Iterable[pa.RecordBatch], max_size: int = SLICE_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split each batch into blocks by applying `iter_slices` to its `text` column."""
    return (
        batch[rows]
        for batch in batches
        for rows in iter_slices(batch["text"], max_size)
    )


def release_memory() -> None:
    """Return unused Arrow memory to the OS, since the worker stays alive while its executor does other work."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each sequence, followed by the end offset of the last one."""
    return np.cumulative_sum(lengths, dtype=np.int64, include_initial=True)


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the index of the sequence that each element belongs to."""
    return np.repeat(np.arange(len(lengths)), lengths)


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenation of `arange(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices and lengths of the runs over which all `columns` are constant."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    starts = np.flatnonzero(is_run_start)
    return starts, np.diff(starts, append=len(is_run_start))
