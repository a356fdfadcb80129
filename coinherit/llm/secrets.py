"""Detect and redact credentials in text.

A single Aho-Corasick pass finds the keywords of all rules. A rule's regular expression runs only where
one of its keywords starts, anchored at that position. Each match must then pass the rule's validator:
the checksum embedded in the secret's format, or a minimum length for formats without one.
"""

import hashlib
import re
import string
import zlib
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column

from coinherit.llm.frames import make_arrow_udf

# The Base62 and Base58 alphabets, ordered by digit value.
_BASE_62 = string.digits + string.ascii_uppercase + string.ascii_lowercase
_BASE_58 = "".join(digit for digit in _BASE_62 if digit not in "0IOl")

# Keywords are matched against normalised text: lowercased, with every hexadecimal digit mapped to "0".
# A run of digits can then serve as the keyword of a secret that has no fixed prefix.
_NORMALIZATION_TABLE = (
    bytes(range(256)).lower().translate(bytes.maketrans(b"123456789abcdef", b"0" * 15))
)


class SecretRule(NamedTuple):
    """A detection rule. Every match of `pattern` must start with one of the `keywords`, after normalisation.

    If the pattern has a group named `value`, only that part is redacted.
    """

    kind: str
    keywords: Sequence[str]
    pattern: str
    accepts: Callable[[re.Match], bool]


def _decode_base_n(digits: str, alphabet: str) -> int:
    return reduce(
        lambda acc, digit: acc * len(alphabet) + alphabet.index(digit), digits, 0
    )


def _has_valid_crc32(match: re.Match) -> bool:
    return zlib.crc32(match["body"].encode()) == _decode_base_n(
        match["checksum"], _BASE_62
    )


def _has_valid_base58check(match: re.Match) -> bool:
    data = _decode_base_n(match[0], _BASE_58).to_bytes(82)
    return hashlib.sha256(hashlib.sha256(data[:-4]).digest()).digest()[:4] == data[-4:]


def _passes_luhn_check(match: re.Match) -> bool:
    digits = [int(digit) for digit in reversed(match[0]) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10 == 0


# Assignments to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        ("password", "passwd", "secret", "token", "api_key", "apikey"),
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?(?P<value>[A-Za-z0-9+/_.=-]+)""",
        lambda match: len(match["value"]) >= 12,
    ),
    SecretRule(
        "access", ("AKIA",), r"AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18
    ),
    SecretRule("hex", ("0" * 16,), r"[0-9a-f]+", lambda match: len(match[0]) >= 16),
)

# GitHub and npm access tokens, BIP 32 extended private keys, and payment card numbers.
CHECKSUM_RULES = (
    SecretRule(
        "token",
        ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
        r"\b(gh[pousr]|npm)_(?P<body>[A-Za-z0-9]{30})(?P<checksum>[A-Za-z0-9]{6})(?![A-Za-z0-9])",
        _has_valid_crc32,
    ),
    SecretRule(
        "wallet",
        ("xprv", "yprv", "zprv"),
        rf"\b[xyz]prv[{_BASE_58}]{{107}}\b",
        _has_valid_base58check,
    ),
    SecretRule(
        "card",
        ("0" * 15, "0000 0000 0000 0000", "0000-0000-0000-0000"),
        r"(?<![\w.])(3[47]\d{13}|[2-6]\d{3}(?P<gap>[ -]?)\d{4}(?P=gap)\d{4}(?P=gap)\d{4})\b",
        _passes_luhn_check,
    ),
)


def _normalize_text(text: str) -> str:
    """Normalise `text` for keyword matching, preserving character offsets."""
    return text.encode("ascii", "replace").translate(_NORMALIZATION_TABLE).decode()


class SecretScanner:
    """Scans whole texts of any length for the secrets defined by `rules`.

    Each rule matches left to right without overlaps, and a match that fails validation still
    consumes its text. Matches of different rules may overlap.
    """

    def __init__(self, rules: Sequence[SecretRule] = BASE_RULES + CHECKSUM_RULES):
        self._rules = rules
        self._patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
        self._automaton = ahocorasick.Automaton()
        for rule_id, rule in enumerate(rules):
            for keyword in map(_normalize_text, rule.keywords):
                _, rule_ids = self._automaton.get(keyword, (0, ()))
                self._automaton.add_word(keyword, (len(keyword), (*rule_ids, rule_id)))
        self._automaton.make_automaton()

    def find(self, text: Column | str) -> Column:
        """Return an array with each secret's `kind` and its `start` and exclusive `end` in code points.

        The array is sorted by start, then by rule order. Null or empty text yields an empty array.
        Rows are processed independently: duplicate rows get identical results, other columns are ignored,
        and an empty DataFrame stays empty.
        """
        return make_arrow_udf(
            self._find, "array<struct<kind string, start int, end int>>"
        )(text)

    def redact(self, text: Column | str, placeholder: str = "[REDACTED]") -> Column:
        """Replace each secret, or group of overlapping secrets, with `placeholder`. Nulls are preserved."""

        def redact_batch(texts: pa.Array) -> list[str | None]:
            return [
                text and placeholder.join(self._between_secrets(text))
                for text in texts.to_pylist()
            ]

        return make_arrow_udf(redact_batch, "string")(text)

    def _matches(self, text: str) -> Iterator[tuple[int, re.Match]]:
        next_start = [0] * len(self._rules)
        for last_index, (length, rule_ids) in self._automaton.iter(
            _normalize_text(text)
        ):
            start = last_index + 1 - length
            for rule_id in rule_ids:
                if start >= next_start[rule_id] and (
                    match := self._patterns[rule_id].match(text, start)
                ):
                    next_start[rule_id] = match.end()
                    if self._rules[rule_id].accepts(match):
                        yield rule_id, match

    def _find(self, texts: pa.Array) -> list[list[tuple[str, int, int]]]:
        results = []
        for text in texts.to_pylist():
            spans = sorted(
                (match.start(), rule_id, match.end())
                for rule_id, match in self._matches(text or "")
            )
            results.append(
                [
                    (self._rules[rule_id].kind, start, end)
                    for start, rule_id, end in spans
                ]
            )
        return results

    def _between_secrets(self, text: str) -> Iterator[str]:
        spans = (
            match.span(match.re.groupindex.get("value", 0))
            for _, match in self._matches(text)
        )
        cursor = 0
        for start, end in sorted(spans):
            if start >= cursor:
                yield text[cursor:start]
            cursor = max(cursor, end)
        yield text[cursor:]
