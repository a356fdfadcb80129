"""Preserve the row order of input files without a global sort.

Rows with a `record_id` are divided into sections of about one input split each, identified by the
`section` column. A section's rows are contiguous within any file. A task that holds a whole section
can write it as one part file, and concatenating the parts in section order produces the full file.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from enum import Enum, auto

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinherit.parallel.sessions import compute_split_bytes

# Number of rows to sample per section when section boundaries have to be recomputed.
SAMPLES_PER_SECTION = 16


class Placement(Enum):
    """How a section's rows are distributed: across partitions, in one partition, or sorted in one partition."""

    SCATTERED = auto()
    GATHERED = auto()
    IN_ORDER = auto()


@dataclass(frozen=True)
class Sections:
    """Section ids in row order (`order`) and how their rows are partitioned (`placement`)."""

    order: Sequence[int]
    placement: Placement

    def placed(self, placement: Placement) -> "Sections":
        return replace(self, placement=placement)

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition `df` so that each section has its own partition."""
        return df.repartitionById(max(self.order, default=0) + 1, "section")


def assign_sections_by_partition(
    df: DataFrame, file_key: str
) -> tuple[DataFrame, Sections] | None:
    """Use each partition as a section, or return None if partitions' record ids interleave in any file.

    `df` must be a scan with fixed splits. Only the `record_id` and `file_key` columns are read.
    """
    df = df.withColumn("section", F.spark_partition_id())
    id_bounds = F.min("record_id").alias("first"), F.max("record_id").alias("last")
    file_window = Window.partitionBy(file_key).orderBy("start")
    section_stats = (
        df.groupBy("section", file_key)
        .agg(*id_bounds)
        .withColumn("start", F.min("first").over(Window.partitionBy("section")))
        .select(
            "section",
            "start",
            (F.col("first") <= F.lag("last").over(file_window)).alias("interleaves"),
        )
        .distinct()
        .toArrow()
        .sort_by("start")
    )
    if any(section_stats["interleaves"].to_pylist()):
        return None
    return df, Sections(
        section_stats["section"].unique().to_pylist(), Placement.GATHERED
    )


def assign_sections_by_size(
    df: DataFrame, row_bytes: Column
) -> tuple[DataFrame, Sections]:
    """Bucket unordered rows into `record_id` ranges of about one split each, without shuffling them.

    Rows are sampled with probability proportional to their size, so wider rows give sections with fewer rows.
    """
    stride = max(compute_split_bytes(df.sparkSession) // SAMPLES_PER_SECTION, 1)
    sizes_df = df.select("record_id", row_bytes.alias("n_bytes"))
    sample = (
        sizes_df.where(f"pmod(xxhash64(record_id), {stride}) < n_bytes")
        .toArrow()
        .sort_by("record_id")
    )
    bucket_ids = np.cumsum(np.maximum(sample["n_bytes"].to_numpy(), stride)) // (
        stride * SAMPLES_PER_SECTION
    )
    boundaries = np.unique(
        sample["record_id"].to_numpy()[1:][np.diff(bucket_ids) > 0].astype(float)
    ).tolist()
    sections = Sections(range(len(boundaries) + 1), Placement.SCATTERED)
    if not boundaries:
        return df.withColumn("section", F.lit(0)), sections
    bucketizer = Bucketizer(
        splits=[-np.inf, *boundaries, np.inf], inputCol="record_id", outputCol="section"
    )
    return (
        bucketizer.transform(df.drop("section")).withColumn(
            "section", F.expr("int(section)")
        ),
        sections,
    )
