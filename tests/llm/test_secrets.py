"""Tests for secret scanning. All credentials and card numbers are synthetic and grant no access."""

import hashlib
import string
import zlib

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from coinherit.llm.secrets import BASE_RULES, SecretScanner
from tests.llm import brute_force, made_up

BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
FRAGMENTS = [
    *(
        "password",
        "PASSWD",
        "Secret",
        "token",
        "api_key",
        "ApiKey",
        "ſecret",
        "secre",
        "AKIA",
        "akia",
    ),
    *(
        "=",
        ":",
        " ",
        "  ",
        '"',
        "'",
        "\n",
        "é",
        "😀",
        "deadbeef",
        "0123456",
        "ABCDEFG",
        "x-y_z.+/",
        "f",
    ),
]


def encode_fixed_width(number: int, alphabet: str, width: int) -> str:
    return "".join(
        alphabet[number // len(alphabet) ** place % len(alphabet)]
        for place in range(width)
    )[::-1]


def make_npm_token() -> str:
    body = "MadeUpForTheTest" + "x" * 14
    return f"npm_{body}{encode_fixed_width(zlib.crc32(body.encode()), BASE_62, 6)}"


def make_wallet_key() -> str:
    data = bytes.fromhex("0488ade4") + bytes(74)
    data += hashlib.sha256(hashlib.sha256(data).digest()).digest()[:4]
    return encode_fixed_width(
        int.from_bytes(data),
        "".join(digit for digit in BASE_62 if digit not in "0IOl"),
        111,
    )


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_prefilter_has_no_false_negatives(text):
    assert SecretScanner(BASE_RULES)._find(pa.array([text])) == [
        brute_force.base_secrets(text)
    ]


@pytest.mark.parametrize(
    ("kind", "secret"),
    [
        ("token", make_npm_token()),
        ("wallet", make_wallet_key()),
        ("card", "4000 0000 0000 0002"),
    ],
)
def test_match_requires_valid_checksum(kind, secret):
    valid_matches, invalid_matches = SecretScanner()._find(
        pa.array([f"😀 {secret}.", f"😀 {secret[:6]}7{secret[7:]}."])
    )
    assert valid_matches == [(kind, 2, 2 + len(secret))] and invalid_matches == []


def test_finds_and_redacts_secrets(spark):
    texts = [
        'é token = "0123456789abcdef" and AKIAMADEUPMADEUP00',
        "token: secret: abcdefghijklmn, passwd=elevenchars AKIAMADEUPMADEUP0 0123456789abcde",
        "4000000000000002",
        "x " * 200_000 + "f" * 100_000,
        *made_up.EDGE_CASE_TEXTS,
    ]
    scanner = SecretScanner()
    docs_df = made_up.make_documents_df(spark, enumerate(texts))
    rows = docs_df.select(
        "doc_id", scanner.find("text"), scanner.redact("text")
    ).collect()
    _, matches, redacted = zip(*sorted(rows))
    assert matches[:4] == (
        [("assign", 2, 27), ("hex", 11, 27), ("access", 33, 51)],
        [],
        [("hex", 0, 16), ("card", 0, 16)],
        [("hex", 400_000, 500_000)],
    )
    assert redacted[:3] == (
        'é token = "[REDACTED]" and [REDACTED]',
        texts[1],
        "[REDACTED]",
    )
    assert not any(matches[4:]) and list(redacted[4:]) == made_up.EDGE_CASE_TEXTS
    assert made_up.make_documents_df(spark, []).select(scanner.find("text")).isEmpty()
