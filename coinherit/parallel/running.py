"""Cumulative aggregates over a file or chromosome that avoid processing all of it in one task.

Rows are split into ordered slices. One window aggregates within each slice, a second aggregates
the per-slice totals, and the two results are combined.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinherit.functions.genome import position_bin
from coinherit.parallel.scratch import materialize

SLICE_WIDTH = 2**14


class Ordered:
    """Rows ordered by `order` within each group of `keys`, split into ranges by the ascending `_slice` column."""

    def __init__(self, df: DataFrame, keys: Sequence[str], order: Sequence[str]):
        self._rows = df
        self._keys = keys
        self._order = order

    @classmethod
    def by_number(
        cls, df: DataFrame, keys: Sequence[str], order_column: str
    ) -> "Ordered":
        """Order by an integer column that is unique within each key. `df` is read twice."""
        return cls(
            df.withColumn("_slice", position_bin(order_column, SLICE_WIDTH)),
            keys,
            [order_column],
        )

    @classmethod
    def by_columns(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Ordered":
        """Order by arbitrary columns. Slices are sampled range partitions, checkpointed to keep them stable."""
        partitioned_df = df.repartitionByRange(*keys, *order)
        return cls(
            materialize(partitioned_df.withColumn("_slice", F.spark_partition_id())),
            keys,
            order,
        )

    def max_before(self, value: Column, name: str) -> DataFrame:
        """Add column `name` with the maximum `value` over each key's preceding rows, or null for its first row."""
        return self._before(value, name, F.max, F.greatest)

    def sum_before(self, value: Column, name: str) -> DataFrame:
        """Add column `name` with the sum of `value` over each key's preceding rows."""
        return self._before(
            value, name, F.sum, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
        )

    def _before(
        self, value: Column, name: str, aggregate: Callable, combine: Callable
    ) -> DataFrame:
        slice_keys = [*self._keys, "_slice"]
        preceding = (Window.unboundedPreceding, -1)
        slice_window = (
            Window.partitionBy(*self._keys).orderBy("_slice").rowsBetween(*preceding)
        )
        row_window = (
            Window.partitionBy(*slice_keys)
            .orderBy(*self._order)
            .rowsBetween(*preceding)
        )
        totals_df = self._rows.groupBy(*slice_keys).agg(
            aggregate(value).alias("_total")
        )
        prefix_totals_df = totals_df.select(
            *slice_keys, aggregate("_total").over(slice_window).alias(name)
        )
        return (
            self._rows.withColumn("_within", aggregate(value).over(row_window))
            .join(prefix_totals_df, slice_keys)
            .withColumn(name, combine(name, "_within"))
            .drop("_slice", "_within")
        )
