"""Hard-negative mining, pruned by score bounds propagated along a spanning tree of the anchors.

For two anchors at distance d, the scores of a candidate with norm n differ by at most d * n. Each task
traverses a minimum spanning tree of the anchors and propagates an interval for each candidate's score from
parent to child. A candidate is rescored only if its interval overlaps one of the child's score windows,
which collapses the interval to the exact score. A window narrows as its top-k list fills, since a new
candidate must reach the lowest score in the list. The closer the anchors are, the more candidates are pruned.

Candidates are not shuffled. Anchors are broadcast in bounded blocks, once for the positives and once for
the negatives, so no label or duplicate group is ever collected into a single task.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from coinherit.functions.arrays import Batches, Columns, nonzero_indices
from coinherit.llm.ragged import lengths_to_offsets
from coinherit.llm.ranking import (
    TopKLists,
    top_k_per_group,
    coalesce_to_parallelism,
    search_in_blocks,
    broadcast_block,
)
from coinherit.llm.vectors import (
    OVERFLOW_SENTINEL,
    Vectors,
    iter_bounded_batches,
    checked,
    vector_bytes,
)
from coinherit.parallel.batches import map_partitions

# Limits on the candidate batch for each tree traversal. High-dimensional vectors get smaller batches.
GROUP_VECTORS = 2**12
GROUP_CELLS = 2**20

_TRIPLET = (
    "anchor_id",
    "positive_id",
    "rank",
    "negative_id",
    "positive_score",
    "negative_score",
)

# Intervals are doubles, so widen them by this relative tolerance to keep rounding from pruning a valid candidate.
_SLACK = 2.0**-30


def mine_hard_negatives(
    candidates: DataFrame,
    anchors: DataFrame,
    n_positives: int = 5,
    n_negatives: int = 10,
    window: tuple[float, float] = (0.3, 0.9),
) -> DataFrame:
    """For each anchor-positive pair, find the top-scoring negatives that are not too similar to the anchor.

    Both tables must come from `quantise` and have an integer `label`; shorter vectors are treated as
    zero-padded. Scores are inner products with the anchor, and ties are broken by the smaller `vec_id`. An
    anchor's positives are the top `n_positives` candidates with its label, excluding itself. A positive's
    negatives are the top `n_negatives` candidates with a different label whose score falls within `window`,
    an inclusive range given as fractions of the positive's score.

    Returns `anchor_id`, `positive_id`, `rank` (1-based), `negative_id`, `positive_score` and `negative_score`.
    Rows with a null label and extra columns are ignored. If fewer candidates qualify than requested, all are
    used, so no rows are returned for an anchor with no other candidate of its label, for a positive that
    scores below 0, or for empty tables. Raises an error if a positive's score overflows 64 bits.
    """
    low, high = (Fraction(str(ratio)) for ratio in window)
    if min(n_positives, n_negatives) < 1 or not 0 <= low < high <= 1:
        raise ValueError(
            "at least one positive and one negative are needed, and a window within 0 and 1"
        )
    candidates, anchors = (
        df.selectExpr("vec_id", "vector", "bigint(label) AS label").where(
            "label IS NOT NULL"
        )
        for df in (candidates, anchors)
    )

    def mine_block(block: pa.Table) -> DataFrame:
        tree = AnchorTree.of(block)
        max_scores = np.full(len(block), OVERFLOW_SENTINEL)
        unbounded_windows = ScoreWindows(np.arange(len(block)), -max_scores, max_scores)
        matches = _search(
            candidates, tree, unbounded_windows, {}, n_positives, same_label=True
        )
        positives_df = matches.where("score >= 0").select(
            "window", "vec_id", checked("score")
        )
        positives = positives_df.toArrow().sort_by("window")
        scores = positives["score"].to_pylist()
        bounds = [math.ceil(low * score) for score in scores], [
            math.floor(high * score) for score in scores
        ]
        windows = ScoreWindows(
            positives["window"].to_numpy(),
            *(np.array(bound, np.int64) for bound in bounds),
        )
        metadata = {
            "anchor_id": tree.vectors.ids[windows.anchors],
            "positive_id": positives["vec_id"].to_numpy(),
            "positive_score": positives["score"].to_numpy(),
        }
        matches = _search(
            candidates, tree, windows, metadata, n_negatives, same_label=False
        )
        triplets = matches.withColumnsRenamed(
            {"vec_id": "negative_id", "score": "negative_score"}
        )
        return triplets.select(*_TRIPLET)

    return search_in_blocks(anchors, vector_bytes(), ["label", "vec_id"], mine_block)


@dataclass(frozen=True)
class AnchorTree:
    """A minimum spanning tree rooted at anchor 0, with each anchor's `children` and the `distances` to parents."""

    vectors: Vectors
    labels: np.ndarray
    children: list[list[int]]
    distances: np.ndarray

    @classmethod
    def of(cls, anchors: pa.Table) -> "AnchorTree":
        """Build the tree using Prim's algorithm."""
        vectors = Vectors.of(anchors)
        n_anchors = len(anchors)
        parents = np.zeros(n_anchors, np.int64)
        visit_order = [0][:n_anchors]
        unvisited = np.arange(n_anchors) > 0
        min_sq_dists = np.full(n_anchors, np.inf)
        for _ in range(n_anchors - 1):
            current = visit_order[-1]
            dot_products = vectors.cells @ vectors.cells[visit_order[-1]]
            sq_dists = (
                vectors.lengths**2 + vectors.lengths[current] ** 2 - 2 * dot_products
            )
            is_closer = unvisited & (sq_dists < min_sq_dists)
            parents[is_closer], min_sq_dists[is_closer] = current, sq_dists[is_closer]
            visit_order.append(
                int(np.flatnonzero(unvisited)[min_sq_dists[unvisited].argmin()])
            )
            unvisited[visit_order[-1]] = False
        subtree_sizes = np.ones(n_anchors, np.int64)
        children = [[] for _ in range(n_anchors)]
        for anchor in visit_order[:0:-1]:
            subtree_sizes[parents[anchor]] += subtree_sizes[anchor]
        # Order children so the largest subtree is traversed last, which keeps few anchors' intervals in memory.
        for anchor in sorted(
            visit_order[1:], key=lambda anchor: -subtree_sizes[anchor]
        ):
            children[parents[anchor]].append(anchor)
        distances = np.linalg.norm(vectors.cells - vectors.cells[parents], axis=1)
        return cls(vectors, anchors["label"].to_numpy(), children, distances)


@dataclass(frozen=True)
class ScoreWindows:
    """Inclusive score ranges from `floors` to `ceilings`, sorted by their anchor index in `anchors`."""

    anchors: np.ndarray
    floors: np.ndarray
    ceilings: np.ndarray


class TreeSearch:
    """Per-task search for the top `k` candidates in each window, with either the anchor's label or a different one."""

    def __init__(
        self, tree: AnchorTree, windows: ScoreWindows, k: int, same_label: bool
    ):
        self.tree = tree
        self.windows = windows
        self.same_label = same_label
        self.offsets = lengths_to_offsets(
            np.bincount(windows.anchors, minlength=len(tree.labels))
        )
        self.leaders = TopKLists(len(windows.anchors), k)
        self.n_rescored = 0

    def take_in(self, batch: pa.RecordBatch) -> None:
        candidates = Vectors.of(batch)
        labels = batch["label"].to_numpy()
        anchors = self.tree.vectors.fitted_to(candidates)
        stack = [(0, np.zeros(len(batch)), np.full(len(batch), np.inf))][
            : len(anchors.ids)
        ]
        while stack:
            anchor, centres, radii = stack.pop()
            distance_bound = (
                self.tree.distances[anchor] * (1 + _SLACK)
                + anchors.lengths[anchor] * _SLACK
            )
            centres, radii = centres.copy(), radii + distance_bound * candidates.lengths
            window_slice = slice(*self.offsets[anchor : anchor + 2])
            floors = np.maximum(
                self.windows.floors[window_slice], self.leaders.bars[window_slice]
            )[:, None]
            ceilings = self.windows.ceilings[window_slice, None]
            pruned = ((centres + radii < floors) | (centres - radii > ceilings)).all(
                axis=0
            )
            label_mask = (labels == self.tree.labels[anchor]) == self.same_label
            eligible = np.flatnonzero(
                label_mask & ~pruned & (candidates.ids != anchors.ids[anchor])
            )

            scores = candidates.scores(
                eligible, anchors.cells[anchor], anchors.lengths[anchor]
            )
            window, match_idx = nonzero_indices(
                (floors <= scores) & (scores <= ceilings)
            )
            self.leaders.offer(
                window_slice.start + window,
                candidates.ids[eligible[match_idx]],
                scores[match_idx],
            )
            centres[eligible], radii[eligible] = scores, np.where(
                np.abs(scores) < OVERFLOW_SENTINEL, 0, np.inf
            )
            self.n_rescored += len(eligible)
            stack += [(child, centres, radii) for child in self.tree.children[anchor]]


def _search(
    candidates: DataFrame,
    tree: AnchorTree,
    windows: ScoreWindows,
    metadata: Columns,
    k: int,
    same_label: bool,
) -> DataFrame:
    """Return the top `k` candidates per `window` as `rank`, `vec_id` and `score`, plus its integer `metadata`."""
    get_broadcast = broadcast_block(candidates.sparkSession, (tree, windows, metadata))
    batch_limits = GROUP_VECTORS, GROUP_CELLS

    def search_partition(batches: Batches) -> Iterator[Columns]:
        *search_args, window_metadata = get_broadcast()
        search = TreeSearch(*search_args, k, same_label)
        for batch in iter_bounded_batches(batches, *batch_limits):
            search.take_in(batch)
        window, vec_id, score = search.leaders.entries()
        matches = {"window": window, "vec_id": vec_id, "score": score}
        yield matches | {
            name: window_metadata[name][window] for name in window_metadata
        }

    schema = ", ".join(
        f"{name} bigint" for name in ("window", "vec_id", "score", *metadata)
    )
    partition_top_k = map_partitions(
        coalesce_to_parallelism(candidates), search_partition, schema
    )
    return top_k_per_group(partition_top_k, ["window"], k, "score", "vec_id")
