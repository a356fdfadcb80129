"""Merge the pivots of a near-duplicate cluster, so the same candidate pairs are not generated for each pivot."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.llm.frames import SizeBound, materialize

# Rounds of minimum-pivot propagation through shared documents. All pivots of a cluster are within this distance.
HOPS = 2


def merge_pivots(members: DataFrame) -> DataFrame:
    """Merge overlapping pivots in the materialized `members` (`pivot`, `doc_id`, `size`) where it saves work.

    Documents that shared a pivot still share one, so no candidate pair is lost. Pivots are merged only if their
    union has no more pairs than the sum of their individual pair counts, which prevents a long chain of small
    pivots from being merged.
    """
    size_bound = SizeBound.of(members)
    labelled = members.withColumn("crowd", F.col("pivot"))
    for _ in range(HOPS):
        min_labels = labelled.groupBy("doc_id").agg(F.min("crowd").alias("crowd"))
        stats = (
            size_bound.join(members, min_labels, "doc_id")
            .groupBy("pivot")
            .agg(F.min("crowd"), F.count("*"))
        )
        pivots = materialize(
            size_bound.gathered(stats.toDF("pivot", "crowd", "n").where("n > 1"))
        )
        labelled = size_bound.spread_join(
            members, pivots.drop("n"), ["pivot"], "doc_id"
        )
    merged_cost = labelled.groupBy("crowd").agg(
        F.expr("pow(count(DISTINCT doc_id), 2) AS together")
    )
    unmerged_cost = pivots.groupBy("crowd").agg(
        F.expr("sum(pow(n, 2)) AS apart"), F.min("pivot").alias("first")
    )
    mergeable = (
        unmerged_cost.join(merged_cost, "crowd")
        .where("together <= apart")
        .select("crowd", "first")
    )
    pivot_mapping = size_bound.spread_join(
        pivots, mergeable, ["crowd"], "pivot", "left"
    )
    remapped = size_bound.spread_join(
        members, pivot_mapping.select("pivot", "first"), ["pivot"], "doc_id"
    )
    remapped = remapped.selectExpr(
        "coalesce(first, pivot) AS pivot", "doc_id", "size"
    ).distinct()
    return materialize(size_bound.gathered(remapped))
