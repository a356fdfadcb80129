import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from coinherit.llm import sentence_pieces
from coinherit.llm.hashing import GOLDEN_RATIO_64, mix
from coinherit.llm.sentence_pieces import SentencePieceCodec
from coinherit.llm.tokens import resolve_tokenizer_path
from tests.llm import brute_force, made_up

FRAGMENTS = st.sampled_from(
    [" ", "   ", "the", "ing", "aaaa", "tion", "\n", "==", "é", "漢", "<s>", "<0x41>"]
)
TEXTS = st.lists(
    st.lists(FRAGMENTS | st.text(max_size=3), max_size=20).map("".join),
    min_size=1,
    max_size=4,
)


@pytest.fixture(scope="module")
def model_path(tokenizer_dir):
    return resolve_tokenizer_path("piece_bpe_32k.model", tokenizer_dir)


@pytest.fixture(scope="module")
def codec(model_path):
    return SentencePieceCodec(model_path)


@pytest.fixture(scope="module")
def library(model_path):
    return SentencePieceProcessor(model_file=model_path)


def encode(codec: SentencePieceCodec, texts: list[str], dropout: float) -> pa.Array:
    return codec._encode(
        dropout, pa.array(texts), pa.array([i * 10**9 for i in range(len(texts))])
    )


@settings(deadline=None)
@given(TEXTS)
def test_token_ids_match_sentencepiece_without_dropout(codec, library, texts):
    texts = [text.replace("▁", "_") for text in texts]
    assert encode(codec, texts, 0).to_pylist() == library.encode(texts, num_threads=1)


@settings(deadline=None)
@given(TEXTS, st.sampled_from([0, 0.1, 0.5, 1]))
def test_encoding_round_trips_and_matches_heap_implementation(codec, texts, dropout):
    ids = encode(codec, texts, dropout)
    assert codec._decode(ids) == texts
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(sentence_pieces, "SIDE_BY_SIDE_CHARACTERS", 0)
        assert encode(codec, texts, dropout) == ids


@pytest.mark.parametrize("dropout", [0.1, 0.4])
def test_bpe_dropout_matches_sequential_merging(codec, library, dropout):
    def is_skipped(position: int, piece: str) -> bool:
        hash_input = (
            position + library.piece_to_id(piece) * int(GOLDEN_RATIO_64)
        ) % 2**64
        return int(mix(np.array([hash_input], np.uint64))[0]) >> 32 < int(
            dropout * 2**32
        )

    text = f"unbelievably  interesting notation {made_up.random_text(random.Random(1), 25)}"
    scores = {
        library.id_to_piece(piece_id): library.get_score(piece_id)
        for piece_id in range(len(library))
    }
    pieces = brute_force.merge_with_dropout(
        f" {text}".replace(" ", "▁"), scores, is_skipped
    )
    assert (
        encode(codec, [text], dropout)[0].as_py()
        == library.piece_to_id(pieces)
        != library.encode(text)
    )


def test_merges_are_skipped_at_dropout_rate(codec):
    lengths = [
        len(encode(codec, [" ".join("a" * 20_000)], dropout)[0])
        for dropout in (0, 0.1, 1)
    ]
    assert lengths == [20_000, pytest.approx(22_000, abs=150), 40_000]


def test_encoding_depends_on_seed_and_key_but_not_partitioning(spark, codec):
    rng = random.Random(1)
    texts = [made_up.random_text(rng, 200)] * 2 + [
        made_up.random_text(rng, 60_000),
        "ab" * 3000,
        " ▁ ▁▁x ",
    ]
    texts += made_up.EDGE_CASE_TEXTS
    docs_df = made_up.make_documents_df(
        spark, [*enumerate(texts), (0, texts[0]), (None, "no id")]
    )

    def encode_and_collect(df, seed: int) -> list:
        encoded_df = df.select(
            "doc_id", "text", codec.encode("text", "doc_id", 0.1, seed).alias("ids")
        )
        rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
        assert all(row.decoded == row.text for row in rows)
        return [
            row.ids
            for row in sorted(rows, key=lambda row: (row.doc_id is None, row.doc_id))
        ]

    ids = encode_and_collect(docs_df, 0)
    assert (
        ids == encode_and_collect(docs_df.repartition(5), 0)
        and ids[0] == ids[1] != ids[2]
    )
    assert ids[0] != encode_and_collect(docs_df, 1)[0] and ids[6:8] == [None, []]
    assert encode_and_collect(docs_df.where(F.lit(False)), 0) == []


def test_decode_handles_special_and_invalid_token_ids(codec, library):
    ids = [
        library.bos_id(),
        *library.encode("a"),
        None,
        -5,
        10**6,
        library.piece_to_id("<0xFF>"),
    ]
    assert codec._decode(pa.array([ids])) == ["a����"]
