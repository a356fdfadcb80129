import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from coinherit.llm import winnowing
from coinherit.llm.terms import Terms
from coinherit.llm.winnowing import find_contamination, winnow
from coinherit.parallel import joins
from tests.llm import brute_force, made_up


def check(
    spark,
    texts: dict,
    items: list[tuple],
    window: int = 10,
    extra_docs=(),
    extra_items=(),
) -> list:
    benchmark_df = spark.createDataFrame(
        [*items, *extra_items], "item_id string, text string"
    ).coalesce(2)
    docs_df = made_up.make_documents_df(spark, [*texts.items(), *extra_docs])
    rows = find_contamination(
        docs_df, made_up.with_colliding_columns(benchmark_df), window
    ).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        n_words, hit_positions, item_ids = brute_force.contamination(
            texts[row.doc_id], items, window
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            sorted(item_ids),
        )
        assert [pos for span in row.spans for pos in range(*span)] == sorted(
            hit_positions
        )
        assert all(a.end < b.start for a, b in pairwise(row.spans))
    return rows


@given(st.lists(st.none() | st.text(st.sampled_from("aZ9 _-@[`{\x00\x7fÉİ\xa0😀"))))
def test_terms_match_reference_tokenizer(texts):
    terms = Terms(pa.array(texts, pa.string()))
    assert terms.counts.tolist() == [len(brute_force.terms(text)) for text in texts]
    assert terms.spelled(np.arange(terms.counts.sum())).to_pylist() == sum(
        map(brute_force.terms, texts), []
    )


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=90), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_each_window_has_one_fingerprint_determined_by_its_content(sequences, width):
    hashes = np.array(sum(sequences, []), np.uint64)
    counts = np.array([*map(len, sequences)])
    fingerprint_by_window, covered = {}, []
    for fingerprint, seq_idx, start, n_windows in zip(*winnow(hashes, counts, width)):
        for pos in range(start, start + n_windows):
            assert (
                fingerprint_by_window.setdefault(
                    tuple(sequences[seq_idx][pos : pos + width]), fingerprint
                )
                == fingerprint
            )
            covered.append((seq_idx, pos))
    assert covered == [
        (seq_idx, pos)
        for seq_idx, count in enumerate(counts)
        for pos in range(count - width + 1)
    ]


def test_fingerprint_density_is_about_one_third():
    hashes = np.random.default_rng(0).integers(0, 2**63, 30_000).astype(np.uint64)
    assert (
        0.3 < len(winnow(hashes, np.array([len(hashes)]), 10)[0]) / len(hashes) < 0.37
    )


def test_hits_match_brute_force(spark, any_limits, monkeypatch):
    if winnowing.MAX_SIEVE_CELLS == 1:
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    rng = random.Random(3)
    words = made_up.random_words(rng, 40)
    short_texts = [made_up.random_text(rng, count, "bb") for count in (1, 2, 5, 9, 10)]
    items = [
        *zip("abcde", short_texts),
        ("f", " ".join(words)),
        ("g", " ".join(words[20:35])),
        ("f", "la " * 12),
    ]
    items += [("10", short_texts[1])] * 2 + [
        (f"odd{i}", text) for i, text in enumerate(made_up.EDGE_CASE_TEXTS)
    ]
    injected = [
        " ".join(words[start : start + count])
        for start in (0, 7, 29)
        for count in (9, 10, 11, 30)
    ] + short_texts * 2
    injected += [
        ", ".join(words).upper(),
        " ".join(words[:10] + words[25:]),
        "la " * 9,
        "la " * 500,
    ]
    injected += [" ".join(words)] * 30
    texts = [
        f"{made_up.random_text(rng, i % 4)} {text}\n{made_up.random_text(rng, i % 3)}"
        for i, text in enumerate(injected)
    ]
    texts += [
        *made_up.EDGE_CASE_TEXTS,
        f"{made_up.random_text(rng, 20_000)} {short_texts[4]}",
        made_up.random_text(rng, 50),
    ]
    extra_rows = {
        "extra_docs": [(None, short_texts[0]), (3, texts[3]), (4, None)],
        "extra_items": [(None, texts[-1])],
    }
    rows = check(spark, dict(enumerate(texts)), items, **extra_rows)
    assert 5 < sum(row.n_hit == 0 for row in rows) < 15


def test_hash_collisions_cause_no_false_positives(spark, monkeypatch):
    def one_bit_hash(values):
        return values & np.uint64(1)

    monkeypatch.setattr(winnowing, "mix", one_bit_hash)
    check(
        spark,
        {1: "a b c d e f", 2: "b a d c f e"},
        [("x", "z b c d z"), ("y", "c f")],
        window=3,
    )


def test_empty_tables(spark):
    check(spark, {1: "a b", 2: None}, [])
    check(spark, {}, [("x", "a b")])
