"""Shared helpers for exact search: queries are broadcast in bounded blocks, and each task keeps its top k."""

import math
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinherit.llm.ragged import ranges, find_runs
from coinherit.parallel.batches import parallelism
from coinherit.parallel.scratch import create_scratch_folder, write_table

# Approximate limits per block. Large queries hit the byte limit first, so fewer fit in a block.
BLOCK_QUERIES = 2**12
BLOCK_BYTES = 2**22

# Keep tasks large: the more data a task sees, the higher its score threshold for pruning the rest.
TASKS_PER_CORE = 4

NO_SCORE = np.iinfo(np.int64).min


def search_in_blocks(
    queries: DataFrame,
    n_bytes: Column,
    order: Sequence[str],
    search_fn: Callable[[pa.Table], DataFrame],
) -> DataFrame:
    """Range-partition `queries` by `order`, run `search_fn` on each block, and return the combined results.

    Blocks are sized using the `n_bytes` of each query, so that each is small enough to broadcast.
    With multiple blocks, each block's results are written out before the next block is collected.
    """
    block_fraction = F.least(
        F.greatest(n_bytes / BLOCK_BYTES, F.lit(1 / BLOCK_QUERIES)), F.lit(1)
    )
    n_blocks = math.ceil(queries.agg(F.sum(block_fraction)).first()[0] or 0)
    if n_blocks <= 1:
        return search_fn(queries.toArrow())
    folder = create_scratch_folder(queries.sparkSession, "search")
    partitioned = queries.repartitionByRange(n_blocks, *order).withColumn(
        "block", F.spark_partition_id()
    )
    blocks = write_table(partitioned, f"{folder}/queries", "block")
    for block in range(n_blocks):
        results = search_fn(
            blocks.where(F.col("block") == block).drop("block").toArrow()
        )
        results.write.parquet(f"{folder}/found/{block}")
    return queries.sparkSession.read.schema(results.schema).parquet(
        f"{folder}/found", recursiveFileLookup=True
    )


def broadcast_block[Block](spark: SparkSession, block: Block) -> Callable[[], Block]:
    """Broadcast a preprocessed query block and return a function that loads it inside a task.

    Its class definitions are pickled with it, as executors may not have this package installed.
    """
    broadcast = spark.sparkContext.broadcast(cloudpickle.dumps(block))
    return lambda: cloudpickle.loads(broadcast.value)


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    return df.coalesce(TASKS_PER_CORE * parallelism(df.sparkSession))


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], k: int, score: str, tiebreaker: str
) -> DataFrame:
    """Return each group's top `k` rows by `score`, then smallest `tiebreaker`, with a 1-based `rank`."""
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(F.desc(score), tiebreaker)
    )
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


class TopKLists:
    """A batch of running top-`k` lists, each ordered by descending score and then ascending id."""

    def __init__(self, n_lists: int, k: int):
        self.k = k
        self.ids = np.zeros((n_lists, k), np.int64)
        self.scores = np.full((n_lists, k), NO_SCORE)

    @property
    def bars(self) -> np.ndarray:
        """The score threshold of each list: the minimum a candidate needs to enter it."""
        return self.scores[:, -1]

    def offer(self, list_ids: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        eligible = np.flatnonzero(scores >= self.bars[list_ids])
        if not len(eligible):
            return
        affected = np.unique(list_ids[eligible])
        list_ids = np.concatenate([np.repeat(affected, self.k), list_ids[eligible]])
        ids = np.concatenate([self.ids[affected].ravel(), ids[eligible]])
        scores = np.concatenate([self.scores[affected].ravel(), scores[eligible]])
        order = np.lexsort((ids, ~scores, list_ids))
        top_k = order[
            ranges(find_runs(list_ids[order])[0], np.full(len(affected), self.k))
        ].reshape(-1, self.k)
        self.ids[affected], self.scores[affected] = ids[top_k], scores[top_k]

    def entries(self) -> Iterator[np.ndarray]:
        """Yield three arrays: the list indices, ids and scores of all filled slots."""
        is_filled = self.scores != NO_SCORE
        yield from (
            np.nonzero(is_filled)[0],
            self.ids[is_filled],
            self.scores[is_filled],
        )
