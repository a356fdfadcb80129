import math

import numpy as np
import pyarrow as pa
import pytest

from coinherit.llm.hard_negatives import (
    AnchorTree,
    TreeSearch,
    ScoreWindows,
    mine_hard_negatives,
)
from coinherit.llm.vectors import quantise
from tests.llm import brute_force, made_up


def collect_hard_negatives(
    spark, rows, anchor_filter: str = "true", *counts: int
) -> list[tuple]:
    df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>, label int"
    ).coalesce(2)
    df = df.withColumns(dict.fromkeys(["vector", "score", "rank"], df.label))
    vectors_df = made_up.with_colliding_columns(quantise(df, 256, "label"))
    return sorted(
        mine_hard_negatives(
            vectors_df, vectors_df.where(anchor_filter), *counts
        ).collect()
    )


def test_hard_negatives_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(1)
    centres = rng.normal(0, 0.3, (5, 8))
    clustered = centres[np.arange(300) % 5] + rng.normal(0, 0.03, (300, 8))
    vectors = [
        row.tolist()
        for row in [*clustered, *rng.normal(0, 0.3, (60, 8)), *[centres[0]] * 150]
    ]
    vectors += [
        [0.0] * 8,
        [],
        [1.0, -2.0],
        [0.1] * 30,
        [0.0] * 9 + [3e4, 1.0],
        [0.0] * 9 + [3e9, 0.7],
    ]
    vectors += [[0.0] * 9 + [2e9, 0.3], [0.0] * 40 + [1e30]]
    labels = [*rng.choice([0, 0, 1, 2], 510).tolist(), 0, 1, 2, 9, 5, 5, 6, 7]
    rows = [*zip(range(len(labels)), vectors, labels)]
    invalid_vectors = [None, [0.1, None], [math.nan] * 8, [-math.inf]]
    extra_rows = [
        (vec_id, vector, 0) for vec_id, vector in enumerate(invalid_vectors, 1000)
    ]
    extra_rows += [
        (1100, vectors[0], None),
        (None, vectors[0], 1),
        rows[11],
        (22, None, 0),
    ]
    quantised = {
        vec_id: ([math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
    }
    expected = brute_force.hard_negatives(
        quantised,
        [vec_id for vec_id in quantised if vec_id % 11 == 0 or vec_id >= 510],
        3,
        4,
    )
    assert (
        collect_hard_negatives(
            spark, rows + extra_rows, "vec_id % 11 = 0 OR vec_id >= 510", 3, 4
        )
        == expected
    )
    assert any(row[-1] > 2**61 for row in expected) and any(
        row[-2:] == (0, 0) for row in expected
    )


def test_score_window_is_inclusive_and_empty_for_positive_scoring_below_zero(spark):
    values = [(1, 0), (100, 0), (-100, 0), (29, 1), (30, 1), (90, 1), (91, 1), (-50, 1)]
    rows = [
        (vec_id, [value / 256], label) for vec_id, (value, label) in enumerate(values)
    ]
    assert collect_hard_negatives(spark, rows, "vec_id = 0") == [
        (0, 1, 1, 5, 100, 90),
        (0, 1, 2, 4, 100, 30),
    ]


def test_returns_no_rows_without_positives_and_raises_on_overflow(spark):
    assert (
        collect_hard_negatives(spark, [])
        == collect_hard_negatives(spark, [(1, [1.0], 0), (2, [0.5], 1)])
        == []
    )
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        collect_hard_negatives(spark, [(1, [1e9], 0), (2, [1e9], 0)])


def test_tree_search_prunes_most_candidates_for_clustered_anchors():
    rng = np.random.default_rng(2)
    anchors = rng.integers(-60, 60, (3, 16))[np.arange(90) % 3] + rng.integers(
        -1, 2, (90, 16)
    )
    candidates = rng.integers(-60, 60, (3000, 16))

    def make_batch(vectors: np.ndarray, label: int) -> pa.RecordBatch:
        labels = [label] * len(vectors)
        return pa.record_batch(
            {"vec_id": range(len(vectors)), "vector": [*vectors * 1.0], "label": labels}
        )

    tree = AnchorTree.of(make_batch(anchors, 0))
    assert np.count_nonzero(tree.distances > 10) == 2
    windows = ScoreWindows(np.arange(90), np.full(90, 5000), np.full(90, 9000))
    search = TreeSearch(tree, windows, 5, same_label=False)
    for start in range(0, 3000, 500):
        search.take_in(make_batch(candidates, 1)[start : start + 500])
    scores = anchors @ candidates.T
    assert (
        search.leaders.scores == -np.sort(-np.where(scores <= 9000, scores, 0))[:, :5]
    ).all()
    assert search.n_rescored < 0.25 * scores.size
