import math

import numpy as np
import pyarrow as pa
import pytest

from coinherit.llm import impact_search
from coinherit.llm.impact_search import ImpactIndex
from coinherit.llm.ranking import TopKLists
from coinherit.llm.vectors import Vectors, quantise
from tests.llm import brute_force, made_up


def search(spark, rows, k: int, query_filter: str = "true") -> list[tuple]:
    df = spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    ).coalesce(2)
    vectors_df = quantise(made_up.with_colliding_columns(df))
    return sorted(
        ImpactIndex.build(vectors_df)
        .search(vectors_df.where(query_filter), k)
        .collect()
    )


def test_search_results_match_brute_force(spark, any_limits):
    rng = np.random.default_rng(1)
    centre = rng.normal(0, 0.2, 16)
    rows = [
        *rng.normal(0, 0.2, (250, 16)),
        *(centre + rng.normal(0, 0.01, (60, 16))),
        *[centre] * 60,
    ]
    edge_cases = [[0.0] * 16, [], [1.0, -2.0], [0.1] * 40, [9e5] * 16]
    rows = dict(enumerate([row.tolist() for row in rows] + edge_cases))
    invalid_vectors = [None, [0.1, None], [math.nan] * 16, [math.inf]]
    extra_rows = [
        *enumerate(invalid_vectors, 1000),
        (None, rows[0]),
        (3, rows[3]),
        (4, None),
    ]
    vectors = {
        vec_id: [math.floor(64 * x) for x in row] for vec_id, row in rows.items()
    }
    expected = brute_force.top_k(
        vectors, [vec_id for vec_id in vectors if vec_id % 10 == 0 or vec_id > 369], 7
    )
    assert (
        search(
            spark, [*rows.items(), *extra_rows], 7, "vec_id % 10 = 0 OR vec_id > 369"
        )
        == expected
    )


def test_search_with_fewer_than_k_candidates(spark):
    assert search(spark, [(1, [0.5]), (2, [-0.01])], 20) == [
        (1, 1, 2, -32),
        (2, 1, 1, -32),
    ]
    assert search(spark, [(1, [])], 20) == search(spark, [], 20) == []


def test_search_handles_large_magnitudes_and_raises_only_on_score_overflow(spark):
    rows = {
        1: [1.0, 0.0],
        2: [2e7, 0.0],
        3: [3e7 + 1 / 64, 1.0],
        4: [0.5, 0.5],
        5: [0.5, 0.0, -1e38],
    }
    vectors = {
        vec_id: [math.floor(64 * x) for x in row] for vec_id, row in rows.items()
    }
    assert search(spark, rows.items(), 3) == brute_force.top_k(vectors, vectors, 3)
    with pytest.raises(Exception, match="does not fit in 64 bits"):
        search(spark, [(1, [1e9]), (2, [1e9])], 1)


def test_search_terminates_early_and_reuses_top_k_across_shards():
    vectors = np.random.default_rng(2).integers(-20, 21, (4000, 16)).astype(float)
    vectors[:6, 0] = [150, 149, 148, 147, 146, 145]
    batch = pa.record_batch({"vec_id": np.arange(4000), "vector": list(vectors)})
    top_k = TopKLists(1, 5)
    for start in (0, 2000):
        shard = impact_search._IndexShard(
            pa.record_batch(impact_search._build_shard(batch.slice(start, 2000)))
        )
        shard.search(Vectors.of(batch[:1]), top_k)
        assert shard.n_read == shard.levels[0][0]
    assert sorted(top_k.ids[0]) == [1, 2, 3, 4, 5]
    assert (top_k.scores[0] == vectors[top_k.ids[0]] @ vectors[0]).all()
