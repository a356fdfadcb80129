"""Merging and overlap joins for genomic intervals, from `start` to `stop` inclusive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinherit.functions.genome import position_bin
from coinherit.parallel.joins import attach
from coinherit.parallel.running import Ordered
from coinherit.parallel.scratch import materialize

# Bin width for overlap joins, in base pairs.
BIN_BP = 2**17


def merged(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping intervals into materialized regions, `region_start` to `region_stop`.

    `stop_before` is the end of the key's previous region on the chromosome, or null if there is none.
    """
    group_keys = [*keys, "chrom"]
    order = ["start", "stop"]
    distinct = materialize(intervals.select(*group_keys, *order).distinct())
    with_max_stop = Ordered.by_columns(distinct, group_keys, order).max_before(
        F.col("stop"), "stop_before"
    )
    new_region = F.expr(
        "if(start <= stop_before, NULL, struct(start AS region_start, stop_before))"
    )
    with_region = Ordered.by_columns(
        materialize(with_max_stop), group_keys, order
    ).max_before(new_region, "opened")
    grouped = with_region.groupBy(
        *group_keys, F.coalesce(new_region, "opened").alias("region")
    )
    regions = grouped.agg(F.max("stop").alias("region_stop"))
    return materialize(regions.select(*group_keys, "region.*", "region_stop"))


def join_overlapping_regions(
    intervals: DataFrame, regions: DataFrame, spread_by: str
) -> DataFrame:
    """Join each interval to every region from `merged` that it overlaps.

    Both sides are exploded into bins. To avoid duplicates, a pair is kept only in the bin where its
    overlap starts.
    """

    def explode_bins(start: str, stop: str) -> Column:
        return F.explode(
            F.sequence(position_bin(start, BIN_BP), position_bin(stop, BIN_BP))
        )

    binned = regions.withColumn("_bin", explode_bins("region_start", "region_stop"))
    pairs = attach(
        intervals.withColumn("_bin", explode_bins("start", "stop")),
        binned,
        ["chrom", "_bin"],
        spread_by,
    )
    is_first_bin = F.col("_bin") == position_bin(
        "greatest(start, region_start)", BIN_BP
    )
    return (
        pairs.where("start <= region_stop AND region_start <= stop")
        .where(is_first_bin)
        .drop("_bin")
    )
