"""Embeddings quantized to integer vectors, whose inner products are exact at any magnitude."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import Batches, to_contiguous
from coinherit.llm.frames import deduplicate_by_id
from coinherit.llm.ragged import lengths_to_segment_ids, ranges

# Scores that do not fit in 64 bits are clamped to plus or minus this value.
OVERFLOW_SENTINEL = 2**63 - 1

# An inner product is exact in double precision while the product of the two norms is below this limit.
_EXACT_DOUBLE_LIMIT = 2.0**52


def quantise(
    embeddings: DataFrame, scale: float = 64, *passthrough_cols: str
) -> DataFrame:
    """Quantize each `embedding` to a `vector` of floor(`scale` * component).

    Returns `vec_id`, `vector` and `passthrough_cols`. The integers are stored as doubles to avoid overflow.
    Rows are dropped if the id is null, or if the vector is null or has a null or non-finite component.
    Duplicate ids keep the greatest vector. Other columns are ignored.
    """

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(
            F.abs(scaled) < _EXACT_DOUBLE_LIMIT, F.floor(scaled).cast("double")
        ).otherwise(scaled)

    valid_df = embeddings.where(
        F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    )
    values = F.struct(
        F.transform("embedding", quantize_component).alias("vector"), *passthrough_cols
    ).alias("values")
    return deduplicate_by_id(
        valid_df.select(F.col("vec_id").cast("long"), values)
    ).select("vec_id", "values.*")


def vector_bytes() -> Column:
    return 8 * F.size("vector").cast("long")


def checked(score_col: str) -> Column:
    """Return `score_col` as an expression that raises an error if the score has overflowed."""
    message = "a score in the result does not fit in 64 bits"
    return F.expr(
        f"if(abs({score_col}) < {OVERFLOW_SENTINEL}, {score_col}, raise_error('{message}')) AS {score_col}"
    )


def iter_bounded_batches(
    batches: Batches, max_rows: int, max_cells: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to at most `max_rows` rows and `max_cells` cells, counting padding to the widest vector.

    A row that exceeds the limits by itself is yielded as its own batch.
    """
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        while True:
            max_widths = np.maximum.accumulate(
                pc.list_value_length(buffer["vector"][: max_rows + 1]).to_numpy()
            )
            batch_size = np.count_nonzero(
                max_widths * np.arange(1, len(max_widths) + 1) <= max_cells
            )
            if (batch_size := max(min(batch_size, max_rows), 1)) >= len(buffer):
                break
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if buffer is not None:
        yield buffer


@dataclass(frozen=True)
class Vectors:
    """Vectors stored as zero-padded rows of the `cells` matrix, with their `ids` and L2 norms (`lengths`)."""

    ids: np.ndarray
    cells: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch) -> "Vectors":
        vectors = to_contiguous(rows["vector"])
        widths = pc.list_value_length(vectors).to_numpy()
        cells = np.zeros((len(widths), widths.max(initial=0)))
        cells[lengths_to_segment_ids(widths), ranges(0, widths)] = vectors.flatten()
        return cls.from_cells(rows["vec_id"].to_numpy(), cells)

    @classmethod
    def from_cells(cls, ids: np.ndarray, cells: np.ndarray) -> "Vectors":
        return cls(ids, cells, np.sqrt(np.vecdot(cells, cells)))

    def fitted_to(self, other: "Vectors") -> "Vectors":
        """Truncate or zero-pad the vectors to the width of `other`, preserving inner products with it."""
        width = other.cells.shape[1]
        padding = max(width - self.cells.shape[1], 0)
        return self.from_cells(
            self.ids, np.pad(self.cells[:, :width], [(0, 0), (0, padding)])
        )

    def scores(
        self, indices: np.ndarray, vector: np.ndarray, norm: float
    ) -> np.ndarray:
        """Return the exact inner products of the rows at `indices` with `vector`, whose L2 norm is `norm`.

        Results are clamped to plus or minus `OVERFLOW_SENTINEL`.
        """
        needs_bigint = self.lengths[indices] * norm >= _EXACT_DOUBLE_LIMIT
        scores = np.where(
            needs_bigint, 0, self.cells.take(indices, axis=0) @ vector
        ).astype(np.int64)
        for i in np.flatnonzero(needs_bigint):
            exact_score = sum(
                int(a) * int(b)
                for a, b in zip(self.cells[indices[i]].tolist(), vector.tolist())
            )
            scores[i] = max(-OVERFLOW_SENTINEL, min(exact_score, OVERFLOW_SENTINEL))
        return scores
