import random

import numpy as np
import pyarrow as pa

from coinherit.llm import max_sketches
from coinherit.llm.max_sketches import Bm25, SketchIndex, SketchSearch
from coinherit.llm.terms import Terms
from tests.llm import brute_force, made_up


def search(spark, texts, queries, k: int) -> list[tuple]:
    queries_df = spark.createDataFrame(
        list(queries), "query_id string, text string"
    ).coalesce(2)
    index = SketchIndex.build(made_up.make_documents_df(spark, texts))
    return sorted(index.search(made_up.with_colliding_columns(queries_df), k).collect())


def test_rankings_match_brute_force(spark, any_limits):
    rng = random.Random(4)
    texts = [f"The {made_up.random_text(rng, rng.randint(1, 120))}" for _ in range(200)]
    texts += (
        [texts[0]] * 100
        + made_up.EDGE_CASE_TEXTS
        + [made_up.random_text(rng, 60_000), "ta " * 5000]
    )
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    queries = [
        made_up.random_text(rng, rng.randint(1, 30)) for _ in range(20)
    ] + made_up.EDGE_CASE_TEXTS
    queries += [
        next(iter(texts.values())),
        "THE the, the",
        "absent",
        "ta_ti",
        made_up.random_text(rng, 3000),
    ]
    queries = {f"q{i}": text for i, text in enumerate(queries)}
    docs = [*texts.items(), (None, "ta"), next(iter(texts.items()))]
    actual = search(
        spark, docs, [*queries.items(), (None, "ta"), ("q0", queries["q0"])], 7
    )
    assert actual == brute_force.bm25_ranking(texts, queries, 7)


def test_term_in_every_document_has_zero_weight_in_large_corpus(spark):
    texts = {doc_id: "all" + " one" * (doc_id == 5) for doc_id in range(600)}
    actual = search(spark, texts.items(), [("a", "all"), ("b", "all one")], 3)
    assert [row[:3] for row in actual] == [("b", 1, 5)]


def test_empty_corpus_or_queries_return_no_rows(spark):
    assert search(spark, [], [("q", "a")], 3) == search(spark, [(1, "a")], [], 3) == []
    assert search(spark, [(1, None), (2, "?")], [("q", None)], 3) == []


def test_score_upper_bounds_hold_and_prune_most_documents():
    rng = random.Random(5)
    texts = pa.array(
        [made_up.random_text(rng, rng.randint(20, 400)) for _ in range(1000)]
    )
    model = Bm25(1000, 210_000, 8, 90)
    docs = pa.record_batch({"doc_id": range(1000), "text": texts})
    index_rows = pa.concat_batches(
        [*map(pa.record_batch, max_sketches._build_index_rows(model, 8, [docs]))]
    )
    query_bags = max_sketches._count_terms(
        Terms(pa.array([made_up.random_text(rng, 30) for _ in range(10)]))
    )
    vocabulary, term_ids = np.unique(query_bags.features, return_inverse=True)
    weights = model.weights(
        sum(max_sketches._document_frequencies(vocabulary, index_rows))
    )
    sketch_search = SketchSearch(
        vocabulary,
        query_bags._replace(features=term_ids, values=weights[term_ids]),
        k=5,
    )
    sketch_search.take_in(index_rows)
    assert sketch_search.n_rescored < 0.2 * 10 * 1000
    scores = sketch_search._rescore(index_rows, *np.divmod(np.arange(10_000), 1000))
    assert (sketch_search.bounds(index_rows["sketch"]).ravel() >= scores).all()
