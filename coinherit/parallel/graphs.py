"""Greedy algorithms and connected components for graphs whose nodes have genomic positions.

The algorithms are sequential, but their dependencies are local. Each pass partitions the remaining
edges into bounded slices of neighbouring nodes. A slice resolves every node that does not depend on
another slice and defers the few others to the next pass. The result matches the sequential algorithm.

An edge table has the columns `chrom`, `node`, `other` and `pos` (the position of `node`).
"""

import heapq
import math
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import Batches, Columns
from coinherit.parallel.batches import map_partitions
from coinherit.parallel.scratch import materialize

ROWS_PER_SLICE = 500_000

# Inputs that fit in this many slices are partitioned by chromosome only, so they need just one pass.
UNCUT_SLICES = 4

_DROPPED, _WAITING, _KEPT = range(3)


def cut(df: DataFrame, *order: str) -> tuple[DataFrame, bool]:
    """Repartition `df` into bounded slices; also return whether it was partitioned by chromosome only."""
    n_slices = math.ceil(df.count() / ROWS_PER_SLICE)
    if n_slices <= UNCUT_SLICES:
        return df.repartition("chrom"), True
    return df.repartitionByRange(n_slices, "chrom", *order), False


def greedy_independent_set(edges: DataFrame, rank_columns: Sequence[str]) -> DataFrame:
    """Return the `node`s kept by visiting them in rank order and keeping those with no kept neighbour.

    `edges` has a self-loop for each node, an edge to each `other` neighbour ranked before it, and the
    node's `rank_columns`. Ties go to the lower node ID. `edges` is read several times.
    """
    pending = edges.withColumn("beaten", F.lit(False))
    kept = []
    while True:
        sliced, by_chrom = cut(pending, "pos", "node")
        sorted_edges = sliced.sortWithinPartitions(*rank_columns, "node").select(
            "node", "other", "beaten"
        )
        states = materialize(
            map_partitions(
                sorted_edges, _solve_independent_set_slice, "node bigint, kept boolean"
            )
        )
        kept.append(states.where("kept").select("node"))
        if by_chrom:
            return reduce(DataFrame.union, kept)
        pending = materialize(
            pending.join(states.where("kept IS NULL"), "node", "left_semi")
            .join(states.toDF("other", "other_kept"), "other")
            .where("other_kept IS NOT FALSE")
            .withColumn("beaten", F.expr("other_kept IS TRUE"))
            .drop("other_kept")
        )


def _solve_independent_set_slice(batches: Batches) -> Iterator[Columns]:
    """Yield `kept` for each node in a slice: true, false, or null if deferred to the next pass."""
    if not (batches := list(batches)):
        return
    node, other, other_kept = map(np.asarray, pa.concat_batches(batches).columns)
    starts = np.flatnonzero(np.r_[True, node[1:] != node[:-1]])
    # Append one sentinel per state to represent neighbours that are not resolved in this slice.
    states = np.r_[np.full(len(starts), _WAITING), _DROPPED, _WAITING, _KEPT]
    neighbours = pc.index_in(other, pa.array(node[starts])).fill_null(
        len(starts) + _WAITING
    )
    neighbours = np.select(
        [other == node, other_kept],
        [len(starts) + _DROPPED, len(starts) + _KEPT],
        neighbours,
    )
    for i, node_neighbours in enumerate(np.split(neighbours, starts[1:])):
        states[i] = _KEPT - states[node_neighbours].max()
    states = states[: len(starts)]
    yield {
        "node": node[starts],
        "kept": pa.array(states == _KEPT, mask=states == _WAITING),
    }


def greedy_cover(edges: DataFrame) -> DataFrame:
    """Assign every `node` to a `tag`; `covered` is the total weight assigned to that tag.

    Repeatedly selects the unassigned node whose unassigned neighbours have the highest total weight
    (ties go to the lowest ID) as a tag and assigns them to it. `edges` has both directions of every
    edge, a self-loop for every node and the `weight` of `other`. It is read several times.
    """
    assigned = []
    while True:
        sliced, by_chrom = cut(edges, "pos", "node")
        resolved = map_partitions(
            sliced, _solve_cover_slice, "node bigint, tag bigint, covered bigint"
        )
        if by_chrom:
            return reduce(DataFrame.union, [*assigned, resolved])
        assigned.append(materialize(resolved))
        edges = _drop_assigned_nodes(edges, assigned[-1])
        # This step guarantees progress even when a dense subgraph is too large for a single slice.
        assigned.append(materialize(_assign_uncontested_tags(edges)))
        edges = _drop_assigned_nodes(edges, assigned[-1])


def _solve_cover_slice(batches: Batches) -> Iterator[Columns]:
    """Yield the tag assignments that do not depend on another slice."""
    if not (batches := list(batches)):
        return
    edges = pa.concat_batches(batches).sort_by("node")
    ids, inverse = np.unique(
        np.concatenate([edges["node"], edges["other"]]), return_inverse=True
    )
    node, other = np.split(inverse, 2)
    degrees = np.bincount(node, minlength=len(ids))
    weights = np.zeros(len(ids), np.int64)
    neighbours, weights[other] = np.split(other, np.cumsum(degrees)), edges["weight"]
    # Nodes that could still be assigned by another slice or by a deferred candidate.
    deferred = np.bincount(node, degrees[other] == 0, len(ids)) > 0
    heap = [
        (-gain, candidate)
        for candidate, gain in enumerate(np.bincount(node, weights[other]).tolist())
        if gain
    ]
    heapq.heapify(heap)
    tags = np.full(len(ids), -1)
    covered = np.zeros(len(ids), np.int64)
    while heap:
        neg_gain, candidate = heapq.heappop(heap)
        if tags[candidate] >= 0:
            continue
        unassigned = neighbours[candidate][tags[neighbours[candidate]] < 0]
        gain = int(weights[unassigned].sum())
        if gain != -neg_gain:
            heapq.heappush(heap, (-gain, candidate))
        elif deferred[unassigned].any():
            deferred[unassigned] = True
        else:
            tags[unassigned], covered[candidate] = candidate, gain
    assigned = np.flatnonzero(tags >= 0)
    yield {
        "node": ids[assigned],
        "tag": ids[tags[assigned]],
        "covered": covered[tags[assigned]],
    }


def _assign_uncontested_tags(edges: DataFrame) -> DataFrame:
    """Return the assignments to tags that outrank, by gain, every node they share a neighbour with."""
    gains = edges.groupBy("node").agg(F.sum("weight").alias("covered"))
    best_tags = (
        edges.join(gains, "node")
        .groupBy("other")
        .agg(F.expr("min(struct(-covered, node, covered, weight)) AS best"))
        .selectExpr("other AS node", "best.node AS tag", "best.covered", "best.weight")
    )
    tag_weights = best_tags.groupBy("tag").agg(F.sum("weight").alias("covered"))
    return best_tags.join(tag_weights, ["tag", "covered"], "left_semi").select(
        "node", "tag", "covered"
    )


def _drop_assigned_nodes(edges: DataFrame, assigned: DataFrame) -> DataFrame:
    nodes = assigned.select("node")
    return materialize(
        edges.join(nodes, "node", "left_anti").join(
            nodes.toDF("other"), "other", "left_anti"
        )
    )


def label_connected_components(
    n_nodes: int, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Label nodes 0 to `n_nodes` - 1 with the lowest node in their component, given edges from `a` to `b`."""
    labels = np.arange(n_nodes)
    while (labels[a] != labels[b]).any():
        np.minimum.at(
            labels, np.maximum(labels[a], labels[b]), np.minimum(labels[a], labels[b])
        )
        while (labels[labels] != labels).any():
            labels = labels[labels]
    return labels


def components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `root`, the lowest node in its connected component. Reads `edges` twice."""
    sliced, by_chrom = cut(edges, "pos", "node")
    star_edges = map_partitions(
        sliced, _build_star_edges, "chrom string, pos bigint, node bigint, other bigint"
    )
    if by_chrom:
        return star_edges.selectExpr("node", "other AS root")
    star_edges = materialize(star_edges)
    roots = materialize(star_edges.groupBy("node").agg(F.min("other").alias("root")))
    # A node that appears in several slices connects its local roots from those slices.
    cross_slice_edges = (
        star_edges.join(roots, "node")
        .where("other != root")
        .groupBy("chrom", F.col("root").alias("node"), "other")
        .agg(F.min("pos").alias("pos"))
    )
    merged_roots = components(materialize(cross_slice_edges)).toDF("root", "merged")
    return roots.join(merged_roots, "root", "left").selectExpr(
        "node", "coalesce(merged, root) AS root"
    )


def _build_star_edges(batches: Batches) -> Iterator[Columns]:
    """Yield an edge from each node to the lowest node in its component within the slice."""
    if batches := list(batches):
        edges = pa.concat_batches(batches)
        endpoints = np.concatenate(
            [edges["node"].to_numpy(), edges["other"].to_numpy()]
        )
        nodes, first_index, inverse = np.unique(
            endpoints, return_index=True, return_inverse=True
        )
        incident_edges = edges.take(first_index % len(edges))
        roots = nodes[label_connected_components(len(nodes), *np.split(inverse, 2))]
        yield {
            "chrom": incident_edges["chrom"],
            "pos": incident_edges["pos"],
            "node": nodes,
            "other": roots,
        }
