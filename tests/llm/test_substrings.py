import random

import pytest

from coinherit.llm import substrings
from tests.llm import brute_force, made_up


def check(spark, texts: dict, window: int, extra_rows=()) -> dict:
    rows = substrings.remove_duplicate_substrings(
        made_up.make_documents_df(spark, [*texts.items(), *extra_rows]), window
    ).collect()
    actual = {}
    for row in rows:
        removed = {pos for span in row.removed for pos in range(span.start, span.end)}
        assert row.n_removed == len(removed)
        assert all(a.end < b.start for a, b in zip(row.removed, row.removed[1:]))
        actual[row.doc_id] = row.n_words, removed, row.text
    assert len(rows) == len(texts) and actual == brute_force.remove_repeated_spans(
        texts, window
    )
    return actual


def test_matches_brute_force_on_duplicates_shared_passages_and_edge_cases(
    spark, any_limits
):
    rng = random.Random(4)
    base = made_up.random_text(rng, 150)
    passage = made_up.random_text(rng, 55)
    window_text = made_up.random_text(rng, 20)
    texts = [base] * 12 + [made_up.apply_random_edits(rng, base, 3) for _ in range(20)]
    texts += [
        f"{made_up.random_text(rng, n)}\n{passage}\t{made_up.random_text(rng, 9 - n)}"
        for n in range(10)
    ]
    texts += [
        window_text,
        f" {window_text} ",
        window_text.upper(),
        window_text.rpartition(" ")[0],
        "la " * 300,
        "a b c " * 50,
    ]
    texts += [
        f"{passage} {made_up.random_text(rng, 30_000)} {passage}",
        *made_up.EDGE_CASE_TEXTS,
    ]
    ids = rng.sample([-(2**63), 2**63 - 1, *range(len(texts) - 2)], len(texts))
    check(
        spark,
        dict(zip(ids, texts)),
        20,
        [(None, base), (ids[0], texts[0]), (ids[1], None)],
    )


@pytest.mark.parametrize("window", [1, 4])
def test_matches_brute_force_on_highly_branching_graph(spark, window):
    rng = random.Random(window)
    check(
        spark,
        {
            doc_id: " ".join(rng.choices("abcd", k=rng.randrange(40)))
            for doc_id in range(30)
        },
        window,
    )


def test_keeps_first_occurrence_when_windows_overlap(spark):
    actual = check(spark, {2: "x a b c y", 1: "a b c", 3: "k k k k"}, 3)
    assert [actual[doc_id][2] for doc_id in (1, 2, 3)] == ["a b c", "x y", "k"]


def test_hash_collisions_do_not_remove_distinct_windows(spark, monkeypatch):
    monkeypatch.setattr(substrings, "EDGE_BITS", 13)
    rng = random.Random(9)
    texts = [made_up.random_text(rng, 200) for _ in range(20)]
    check(
        spark,
        dict(
            enumerate(
                texts + [made_up.apply_random_edits(rng, text, 2) for text in texts]
            )
        ),
        20,
    )


def test_no_documents(spark):
    assert check(spark, {}, 20) == {}
