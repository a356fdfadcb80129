"""Arrow adapters for task functions that yield plain mappings of column names to arrays."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from coinherit.functions.arrays import Columns, get_bytes_and_offsets, to_batch

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]]

_CELLS_PER_PIECE = 2**14


def parallelism(spark: SparkSession) -> int:
    """Return the target number of concurrent tasks, even if the executors have not started yet."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )


def get_ddl_fields(frame: DataFrame, names: Iterable[str]) -> list[str]:
    """Return DDL field definitions, such as `pos bigint`, for the named columns of `frame`."""
    dtypes = dict(frame.dtypes)
    return [f"{name} {dtypes[name]}" for name in names]


def create_local_dataframe(spark: SparkSession, schema: str, **columns) -> DataFrame:
    """Create a small DataFrame from local columns, so that Spark knows its size when planning joins."""
    batch = to_batch(columns, to_arrow_schema(StructType.fromDDL(schema)))
    return spark.createDataFrame(pa.Table.from_batches([batch]))


def _for_arrow(function: BatchFunction, schema: str) -> tuple[Callable, StructType]:
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in function(batch for batch in batches if batch.num_rows):
            if len(columns[arrow_schema.names[0]]):
                yield to_batch(columns, arrow_schema)

    return wrapper, spark_schema


def map_partitions(frame: DataFrame, function: BatchFunction, schema: str) -> DataFrame:
    """Apply `function` to the batches of each partition."""
    return frame.mapInArrow(*_for_arrow(function, schema))


def map_groups(
    frame: DataFrame,
    keys: Sequence[str],
    function: BatchFunction,
    schema: str,
    order: Sequence[Column | str] = (),
) -> DataFrame:
    """Apply `function` to the batches of each group, with rows sorted by `order`."""
    if order:
        frame = frame.repartition(*keys).sortWithinPartitions(*keys, *order)
    return frame.groupBy(*keys).applyInArrow(*_for_arrow(function, schema))


def sum_matrices(
    frame: DataFrame,
    terms: Callable[[pa.RecordBatch], Iterable[np.ndarray]],
    shape: Sequence[int],
) -> np.ndarray:
    """Sum the matrices that `terms` yields for the batches of `frame`.

    Each task computes a partial sum and splits it into chunks, which are reduced in parallel. Only
    the final matrix, whose shape is independent of the row count, is collected to the driver.
    """

    def sum_partition(batches):
        total = np.zeros(shape)
        for batch in batches:
            for term in terms(batch):
                total += term
        starts = range(0, total.size, _CELLS_PER_PIECE)
        chunks = [
            total.ravel()[start : start + _CELLS_PER_PIECE].tobytes()
            for start in starts
        ]
        yield {"start": list(starts), "cells": chunks}

    def sum_chunks(batches):
        total = 0
        for batch in batches:
            total += (
                get_bytes_and_offsets(batch["cells"])[0]
                .view(np.float64)
                .reshape(len(batch), -1)
                .sum(0)
            )
        yield {"start": batch["start"][:1], "cells": [total.tobytes()]}

    schema = "start bigint, cells binary"
    partial_sums = map_partitions(
        frame.coalesce(4 * parallelism(frame.sparkSession)), sum_partition, schema
    )
    result = np.zeros(shape)
    for start, cells in map_groups(
        partial_sums, ["start"], sum_chunks, schema
    ).collect():
        result.ravel()[start : start + _CELLS_PER_PIECE] = np.frombuffer(cells)
    return result
