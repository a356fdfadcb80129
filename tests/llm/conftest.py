import os

import pytest

from coinherit.llm import (
    digest_index,
    hard_negatives,
    impact_search,
    max_sketches,
    near_duplicates,
    ranking,
    recurrence,
    substrings,
    tokens,
    winnowing,
)

_TINY_LIMITS = [
    (recurrence, "BLOCK_BYTES", 3000),
    (recurrence, "KEYS_PER_BUCKET", 10**9),
    (recurrence, "FAN_OUT", 3),
    (substrings, "STRETCH_EDGES", 7),
    (near_duplicates, "BLOCK_SHINGLES", 400),
    (near_duplicates, "BLOCK_DOCUMENTS", 6),
    (near_duplicates, "SIGNATURE_BITS", 12),
    (digest_index, "KEYS_PER_SHARD", 40),
    (impact_search, "SHARD_VECTORS", 90),
    (impact_search, "RESCORED_PER_RESULT", 2),
    (tokens, "BLOCK_BYTES", 2000),
    (tokens, "REMEMBERED_BYTES", 9000),
    (ranking, "BLOCK_QUERIES", 20),
    (hard_negatives, "GROUP_VECTORS", 50),
    (max_sketches, "CELLS_PER_TERM", 0.3),
    (max_sketches, "_LOOKUPS", 5000),
    (winnowing, "MAX_SIEVE_CELLS", 1),
]


@pytest.fixture(params=[False, True], ids=["usual_limits", "tiny_limits"])
def any_limits(request, monkeypatch):
    """Run with the default limits and with tiny limits that partition a small corpus like a very large one."""
    for setting in _TINY_LIMITS if request.param else []:
        monkeypatch.setattr(*setting)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ.get("TOKENIZER_DIR") or pytest.skip("TOKENIZER_DIR is not set")
