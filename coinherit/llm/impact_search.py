"""Exact top-k inner-product search over an impact-ordered index, using score-at-a-time evaluation.

A shard quantises each component's magnitude to an *impact*. Vectors with the same impact and sign
in a dimension form a posting *segment*, and segments are stored by descending impact. A search adds
them to its accumulators in that order, for a batch of queries at a time. An accumulator's remaining
contribution is at most the query norm times the norm of the vector's residual (its unread part), so
vectors can be pruned safely. The search stops when few candidates remain, and rescores those exactly.

Shards are built within the input partitions and are never shuffled. Queries are broadcast in bounded
blocks and carry their k-th best score from shard to shard, so larger indexes are pruned earlier.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coinherit.functions.arrays import Batches, Columns, nonzero_indices, to_list_array
from coinherit.llm.frames import materialize
from coinherit.llm.ragged import lengths_to_offsets, find_runs
from coinherit.llm.ranking import (
    NO_SCORE,
    TopKLists,
    top_k_per_group,
    coalesce_to_parallelism,
    search_in_blocks,
    broadcast_block,
)
from coinherit.llm.vectors import Vectors, iter_bounded_batches, checked, vector_bytes
from coinherit.parallel.batches import map_partitions

MAX_IMPACT = 15

# A pruning check costs more than reading one impact level, so it only runs after these levels.
PROOF_IMPACTS = (4, 2, 1)

# Shard size limits. The cell limit reduces the number of vectors per shard if they are high-dimensional.
SHARD_VECTORS = 2**13
SHARD_CELLS = 2**21

# A query terminates early once a shard has at most this multiple of k candidates left.
RESCORED_PER_RESULT = 16

# A larger norm would overflow the accumulators. Such a vector has no postings, so all of it is residual.
_MAX_POSTED_LENGTH = 2.0**100

_QUERIES_AT_ONCE = 128
_SHARDS = (
    "step double, vec_ids array<bigint>, cells array<double>, impacts array<int>, "
    "dimensions array<int>, sizes array<int>, postings array<int>"
)


@dataclass(frozen=True)
class ImpactIndex:
    """An index over the output of `vectors.quantise`. Vectors with fewer dimensions are treated as zero-padded."""

    shards: DataFrame

    @classmethod
    def build(cls, vectors: DataFrame) -> "ImpactIndex":
        limits = SHARD_VECTORS, SHARD_CELLS

        def build_shards(batches: Batches) -> Iterator[Columns]:
            return map(_build_shard, iter_bounded_batches(batches, *limits))

        return cls(
            materialize(
                map_partitions(
                    vectors.select("vec_id", "vector"), build_shards, _SHARDS
                )
            )
        )

    def search(self, queries: DataFrame, k: int) -> DataFrame:
        """Return the top `k` vectors for each query as `query_id`, `rank` (1-based), `vec_id` and `score`.

        Ties are broken by the smaller id, and the vector with the query's own id is excluded. If there
        are fewer than `k` candidates, all are returned; an empty index or query table returns no rows.
        Vectors may have any magnitude, but a result score that overflows 64 bits raises an error.
        """
        if k < 1:
            raise ValueError("k is at least 1")
        queries = queries.select("vec_id", "vector")
        results_df = search_in_blocks(
            queries, vector_bytes(), ["vec_id"], partial(self._search, k)
        )
        return results_df.select("query_id", "rank", "vec_id", checked("score"))

    def _search(self, k: int, queries: pa.Table) -> DataFrame:
        get_query_block = broadcast_block(self.shards.sparkSession, Vectors.of(queries))

        def search_partition(batches: Batches) -> Iterator[Columns]:
            query_block = get_query_block()
            top_k = TopKLists(len(query_block.ids), k)
            for batch in batches:
                for row in range(len(batch)):
                    _IndexShard(batch.slice(row, 1)).search(query_block, top_k)
            query_idx, vec_id, score = top_k.entries()
            yield {
                "query_id": query_block.ids[query_idx],
                "vec_id": vec_id,
                "score": score,
            }

        schema = "query_id bigint, vec_id bigint, score bigint"
        candidates_df = map_partitions(
            coalesce_to_parallelism(self.shards), search_partition, schema
        )
        return top_k_per_group(candidates_df, ["query_id"], k, "score", "vec_id")


def _build_shard(rows: pa.RecordBatch) -> Columns:
    vectors = Vectors.of(rows)
    indexed_cells = np.where(
        vectors.lengths[:, None] < _MAX_POSTED_LENGTH, vectors.cells, 0
    )
    step = float(math.ceil(np.abs(indexed_cells).max(initial=1) / MAX_IMPACT))
    quantised = np.rint(indexed_cells / step).astype(np.int32)
    vector_idx, dimension = nonzero_indices(quantised != 0)
    impact = quantised[vector_idx, dimension]
    order = np.lexsort((dimension, impact, -np.abs(impact)))
    starts, sizes = find_runs(impact[order], dimension[order])
    list_columns = {
        "vec_ids": vectors.ids,
        "cells": vectors.cells.ravel(),
        "impacts": impact[order[starts]],
        "dimensions": dimension[order[starts]],
        "sizes": sizes,
        "postings": vector_idx[order],
    }
    return {"step": [step]} | {
        name: to_list_array(values, [len(values)])
        for name, values in list_columns.items()
    }


class _IndexShard:
    """One index row, decoded for searching. `n_read` counts the postings read across all queries."""

    def __init__(self, row: pa.RecordBatch):
        ids, cells, impacts, dimensions, sizes, postings = (
            row[name][0].values.to_numpy()
            for name in (
                "vec_ids",
                "cells",
                "impacts",
                "dimensions",
                "sizes",
                "postings",
            )
        )
        self.vectors = Vectors.from_cells(ids, cells.reshape(len(ids), -1))
        self.n_read = 0
        dimensions = np.repeat(dimensions, sizes)
        weights = np.repeat(impacts * row["step"][0].as_py(), sizes)
        ends = lengths_to_offsets(sizes)[
            np.searchsorted(-np.abs(impacts), np.negative(PROOF_IMPACTS), "right")
        ]

        # The accumulators are single precision, so the bounds include their worst-case rounding error.
        residuals = self.vectors.cells.copy()
        self.levels = []
        rounding_error = (residuals.shape[1] + 16) * 2.0**-21 * self.vectors.lengths
        for level in map(slice, [0, *ends], ends):
            segments = np.zeros(residuals.T.shape)
            segments[dimensions[level], postings[level]] = weights[level]
            residuals -= segments.T
            residual_bounds = (
                np.sqrt(np.vecdot(residuals, residuals)) + rounding_error
            ).astype(np.float32)
            self.levels.append(
                (len(postings[level]), segments.astype(np.float32), residual_bounds)
            )

    def search(self, queries: Vectors, top_k: TopKLists) -> None:
        """Update `top_k` with every vector in this shard that could rank in a query's top k."""
        queries = queries.fitted_to(self.vectors)
        for start in range(0, len(queries.ids), _QUERIES_AT_ONCE):
            self._search(
                queries,
                np.arange(len(queries.ids))[start : start + _QUERIES_AT_ONCE],
                top_k,
            )

    def _search(self, queries: Vectors, active: np.ndarray, top_k: TopKLists) -> None:
        """Search the `active` queries, normalised to unit length so that the same residual bounds apply to all."""
        scales = np.maximum(queries.lengths, 1)
        is_self_match = queries.ids[active, None] == self.vectors.ids
        accumulators = np.where(is_self_match, np.float32(-np.inf), np.float32(0))
        for impact, (n_postings, segments, residual_bounds) in zip(
            PROOF_IMPACTS, self.levels
        ):
            self.n_read += n_postings * len(active)
            accumulators += (queries.cells[active] / scales[active, None]).astype(
                np.float32
            ) @ segments
            thresholds = (
                self._bars(queries, active, accumulators, top_k) / scales[active]
            ).astype(np.float32)
            is_candidate = (accumulators + residual_bounds >= thresholds[:, None]) & (
                accumulators > -np.inf
            )
            is_done = (
                np.count_nonzero(is_candidate, axis=1) <= RESCORED_PER_RESULT * top_k.k
            ) | (impact == 1)
            candidates = [*map(np.flatnonzero, is_candidate[is_done])]
            if candidates:
                scores = np.concatenate(
                    [*map(partial(self._scores, queries), active[is_done], candidates)]
                )
                query_indices = np.repeat(active[is_done], [*map(len, candidates)])
                top_k.offer(
                    query_indices, self.vectors.ids[np.concatenate(candidates)], scores
                )
            if is_done.all():
                return
            active = active[~is_done]
            accumulators = accumulators[~is_done]

    def _scores(
        self, queries: Vectors, query_idx: int, candidates: np.ndarray
    ) -> np.ndarray:
        return self.vectors.scores(
            candidates, queries.cells[query_idx], queries.lengths[query_idx]
        )

    def _bars(
        self, queries: Vectors, active: np.ndarray, totals: np.ndarray, top_k: TopKLists
    ) -> np.ndarray:
        """Return each query's pruning threshold, which is its k-th best score so far.

        A query that has none yet uses the lowest exact score among its top k accumulators in this shard.
        """
        thresholds = np.where(
            top_k.bars[active] == NO_SCORE, -np.inf, top_k.bars[active]
        )
        k = top_k.k
        if len(self.vectors.ids) > k:
            for row in np.flatnonzero(thresholds == -np.inf):
                thresholds[row] = self._scores(
                    queries, active[row], np.argpartition(totals[row], -k)[-k:]
                ).min()
        return thresholds
