import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coinherit.llm.packing import best_two_fit, pack_pieces, assemble_sequences
from coinherit.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tests.llm import brute_force, made_up


def get_planned_bins(lengths: list[int], capacity: int) -> list[list[int]]:
    bin_patterns = best_two_fit(
        np.bincount(np.array(lengths, int), minlength=capacity + 1)
    )
    return [
        sorted(pattern.elements())
        for pattern, n_bins in bin_patterns
        for _ in range(n_bins)
    ]


def test_shortest_piece_is_replaced_by_better_fitting_pair():
    assert get_planned_bins([5, 4, 4, 3, 2, 2], 10) == [[2, 3, 5], [2, 4, 4]]


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 14), max_size=7))
def test_batched_bin_planning_matches_sequential_packing(counts):
    lengths = [length for length, count in counts.items() for _ in range(count)]
    assert get_planned_bins(lengths, 24) == brute_force.best_two_fit(lengths, 24)


def test_packing_plan_is_compact_and_near_optimal_for_large_corpus():
    counts = np.random.default_rng(0).integers(0, 10**10, 2049) // np.arange(1, 2050)
    counts[0] = 0
    bins_per_pattern = [n_bins for _, n_bins in best_two_fit(counts)]
    assert (
        len(bins_per_pattern) < 8000
        and sum(bins_per_pattern) < 1.0001 * (counts @ np.arange(2049)) / 2048
    )


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_sequences_contain_every_token_exactly_once(
    spark, any_limits, tokenizer_dir, name
):
    rng = random.Random(1)
    path = resolve_tokenizer_path(name, tokenizer_dir)
    texts = [
        made_up.random_text(rng, rng.randrange(25), lang)
        for lang in made_up.SYLLABLES
        for _ in range(40)
    ]
    texts += [
        "a " * 62 + "a",
        "a " * 63 + "a",
        "It's <|endoftext|> ΟΔΟΣ é ́",
        made_up.random_text(rng, 4000),
    ]
    texts = dict(enumerate(texts + [texts[1]] * 60 + made_up.EDGE_CASE_TEXTS))
    docs_df = made_up.make_documents_df(
        spark, [*texts.items(), (0, texts[0]), (None, "x")]
    )
    packed_df = pack_pieces(
        made_up.with_colliding_columns(tokenize_and_chunk(docs_df, path, 64, end_id=7)),
        64,
    )
    sequences = {
        seq_id: np.frombuffer(ids, "<u4").tolist()
        for seq_id, ids, *_ in assemble_sequences(packed_df).collect()
    }

    restored = {doc_id: [] for doc_id in texts}
    rows = sorted(packed_df.collect())
    for row in rows:
        assert (
            row.start == 64 * row.piece == len(restored[row.doc_id])
            and row.rank == "rank"
        )
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]
    encode = Tokenizer.from_file(path).encode
    for doc_id, text in texts.items():
        assert restored[doc_id] == encode(text or "", add_special_tokens=False).ids + [
            7
        ]
    expected = get_planned_bins([row.length for row in rows], 64)
    assert [len(sequences[seq_id]) for seq_id in range(len(sequences))] == [
        *map(sum, expected)
    ]


def test_pack_pieces_handles_duplicates_and_empty_input_and_rejects_invalid_lengths(
    spark,
):
    def make_pieces_df(*rows):
        return spark.createDataFrame(
            list(rows), "doc_id bigint, piece int, length bigint"
        )

    placements_df = pack_pieces(make_pieces_df(*[(None, 0, 4)] * 3), 10).select(
        "sequence_id", "offset"
    )
    assert (
        sorted(placements_df.collect()) == [(0, 0), (0, 4), (1, 0)]
        and pack_pieces(make_pieces_df(), 10).isEmpty()
    )
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(make_pieces_df((1, 0, 11), (2, 0, 0), (3, 0, None), (4, 0, 10)), 10)
