import hashlib
import random

import numpy as np
from pyspark.sql import functions as F

from coinherit.llm import digest_index
from coinherit.llm.cuckoo import DIGEST_DTYPE, CuckooFilter
from coinherit.llm.digest_index import DigestIndex, find_exact_duplicates
from tests.llm import made_up


def random_digests(count: int, seed: int = 0) -> np.ndarray:
    return np.frombuffer(random.Random(seed).randbytes(32 * count), DIGEST_DTYPE)


def expected_groups(texts: dict) -> list[tuple]:
    duplicate_ids = {
        doc_id: [
            other_id
            for other_id in texts
            if (texts[other_id] or "") == (texts[doc_id] or "")
        ]
        for doc_id in texts
    }
    return sorted((doc_id, max(ids), len(ids)) for doc_id, ids in duplicate_ids.items())


def listed(groups_df) -> list[tuple]:
    return sorted(groups_df.select("doc_id", "keep_id", "group_size").collect())


def test_cuckoo_filter_lookup_and_removal():
    digests = random_digests(30_000)
    cuckoo = CuckooFilter.holding(digests)
    assert cuckoo.slots.size == 2**15 and cuckoo.contains(digests).all()
    assert cuckoo.contains(random_digests(100_000, seed=1)).sum() < 30
    cuckoo.remove(digests[::2])
    assert (
        cuckoo.contains(digests[1::2]).all() and cuckoo.contains(digests[::2]).sum() < 8
    )
    assert np.count_nonzero(cuckoo.slots) == 15_000 and not cuckoo.add(
        random_digests(20_000, seed=2)
    )


def test_digests_with_colliding_fingerprints_are_removed_individually():
    colliding_digests = np.array(
        [bytes(31) + bytes([last_byte]) for last_byte in range(6)], DIGEST_DTYPE
    )
    cuckoo = CuckooFilter.holding(colliding_digests)
    cuckoo.remove(colliding_digests[:5])
    assert cuckoo.contains(colliding_digests[5:]).all()
    cuckoo.remove(colliding_digests[5:])
    assert not cuckoo.slots.any()


def test_find_exact_duplicates_groups_identical_texts(spark, any_limits):
    rng = random.Random(5)
    long_text = made_up.random_text(rng, 40_000)
    texts = (
        ["hot"] * 300
        + [f"text {rng.randrange(900)}" for _ in range(900)]
        + made_up.EDGE_CASE_TEXTS * 2
    )
    texts = dict(
        enumerate(texts + ["Hot", "hot ", long_text, long_text, f"{long_text}."], -5)
    )
    groups_df = find_exact_duplicates(
        made_up.make_documents_df(spark, [*texts.items(), (0, "hot"), (None, "hot")])
    )
    assert listed(groups_df) == expected_groups(texts)
    for row in groups_df.collect():
        assert row.digest == hashlib.sha256((texts[row.doc_id] or "").encode()).digest()


def test_reloaded_index_supports_insert_delete_and_lookup(spark, tmp_path):
    def get_filter_size_bytes(index: DigestIndex) -> int:
        return index.shards.agg(F.sum(F.length("slots"))).first()[0]

    first_batch = {1: "a", 2: "a", 3: "b", 4: "c"}
    second_batch = {4: "a", 5: "d"} | {doc_id: str(doc_id) for doc_id in range(10, 900)}
    initial_index = DigestIndex.empty(spark).insert(
        made_up.make_documents_df(spark, first_batch.items())
    )
    initial_index.save(f"{tmp_path}/index")
    updated_index = DigestIndex.load(spark, f"{tmp_path}/index").insert(
        made_up.make_documents_df(spark, second_batch.items())
    )
    assert get_filter_size_bytes(updated_index) > 2 * get_filter_size_bytes(
        initial_index
    )
    index = updated_index.delete(
        spark.createDataFrame([[3], [2], [2], [7]], "doc_id bigint")
    )
    assert listed(index.groups()) == expected_groups({1: "a"} | second_batch)
    queries_df = made_up.make_documents_df(
        spark, enumerate(["a", "b", "c", "d", "e", None])
    )
    assert listed(index.lookup(queries_df)) == [(0, 4, 2), (3, 5, 1)]
    assert index.shards.agg(F.sum(F.size("keys"))).first()[0] == len(second_batch)


def test_update_rewrites_only_affected_shard_without_extra_joins(spark):
    def count_joins(df) -> int:
        return df._jdf.queryExecution().analyzed().toString().count("Join ")

    texts = {doc_id: str(doc_id) for doc_id in range(200)}
    initial_index = DigestIndex.empty(spark).insert(
        made_up.make_documents_df(spark, texts.items())
    )
    index = initial_index.delete(spark.range(3, 5).toDF("doc_id")).insert(
        made_up.make_documents_df(spark, [(3, "7")])
    )
    assert index._shards.newest.count() == 1 and index.shards.count() == index.n_shards
    assert [*map(count_joins, (index.shards, index.members, index.content))] == [
        1,
        1,
        1,
    ]
    del texts[4]
    assert listed(index.groups()) == expected_groups(texts | {3: "7"})


def test_hash_collisions_are_resolved_by_comparing_text(spark, monkeypatch):
    def hash_first_char(text, bits, sha2=F.sha2):
        return sha2(F.substring(text, 1, 1), bits)

    monkeypatch.setattr(digest_index.F, "sha2", hash_first_char)
    texts = dict(enumerate(["ab", "ac", "ab", "b"]))
    assert listed(
        find_exact_duplicates(made_up.make_documents_df(spark, texts.items()))
    ) == expected_groups(texts)


def test_empty_corpus_returns_no_rows(spark):
    assert find_exact_duplicates(made_up.make_documents_df(spark, [])).isEmpty()
    assert (
        DigestIndex.empty(spark)
        .lookup(made_up.make_documents_df(spark, [(1, "a")]))
        .isEmpty()
    )
