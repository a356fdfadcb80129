"""Synthetic test texts generated from syllables."""

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = {
    "aa": "ta ti to ka ki ko na ni no ra mi su".split(),
    "bb": "sch ung ber ein ach keit ver ü ß ten lich der".split(),
    "cc": "eau ment é oi que tion elle ç aux ier ou le".split(),
    "dd": "да ни ко ст ло ви ра же мы то ен ая".split(),
}

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "_rank _salt _slice bucket component_id count digest found ids keep_id kept label length n_shingles "
    "offset page piece pivot rank redacted representative row score sequence_id shard site size spans "
    "start tile vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "1234 ?!",
    "a\xa0b c\x00d \x1c e",
    "É é İ ß 𝒳 😀 漢字",
]


def random_words(rng: random.Random, n_words: int, language: str = "aa") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 6)))
        for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int, language: str = "aa") -> str:
    return " ".join(random_words(rng, n_words, language))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with random word substitutions, deletions and insertions."""
    words = text.split()
    for _ in range(n_edits):
        position = rng.randrange(len(words) + 1)
        words[position : position + rng.randint(0, 1)] = random_words(
            rng, rng.randint(0, 2)
        )
    return " ".join(words)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit(name) for name in COLLIDING_COLUMN_NAMES if name not in df.columns}
    )


def make_documents_df(spark, rows) -> DataFrame:
    """Build a DataFrame of `(doc_id, text)` rows in up to three partitions, plus the colliding columns."""
    return with_colliding_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    )
