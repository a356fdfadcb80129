import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from coinherit.llm.hashing import Bags, Words, code_points, hash_ngrams, window_hashes
from coinherit.llm.ragged import iter_slices
from tests.llm import brute_force

TEXTS = st.lists(
    st.none() | st.text("ab \t\r\x00\x1c\xa0é𝒳", max_size=40), min_size=1, max_size=6
)


def assert_one_to_one(items: list, hashes: np.ndarray) -> None:
    assert len(items) == len(hashes)
    assert len(set(items)) == len(set(hashes)) == len(set(zip(items, hashes)))


@given(TEXTS, st.integers(1, 4))
def test_word_and_window_hashes_are_one_to_one(texts, width):
    words = Words(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [*map(brute_force.words, texts)]
    assert words.joined().to_pylist() == [*map(" ".join, expected)]
    assert_one_to_one(sum(expected, []), words.hashes())
    windows = [
        tuple(tokens[i : i + width])
        for tokens in expected
        for i in range(len(tokens) - width + 1)
    ]
    assert_one_to_one(windows, window_hashes(words.hashes(), words.counts, width)[0])


def test_long_word_hash_depends_on_every_byte():
    variants = ["x" * i + "y" + "x" * (40 - i) for i in range(41)]
    assert_one_to_one(variants, Words(pa.array(variants)).hashes())


def test_ngrams_do_not_cross_text_boundaries():
    bags = Bags.count(
        hash_ngrams(*code_points(pa.array(["abab", "", "é", "ab"])), range(2, 4), 18),
        4,
        18,
    )
    assert [sorted(counts) for _, counts in bags.rows()] == [[1, 1, 1, 2], [], [], [1]]


def test_slices_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["ab", None, "cd", "x" * 9, "", "", "", ""])
    assert [
        (row_slice.start, row_slice.stop) for row_slice in iter_slices(texts, 4, 3)
    ] == [(0, 3), (3, 4), (4, 7), (7, 8)]
