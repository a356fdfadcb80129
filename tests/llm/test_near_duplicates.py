import random
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest

from coinherit.llm import frames, near_duplicates
from coinherit.llm.crowds import merge_pivots
from coinherit.llm.near_duplicates import JaccardJoin
from coinherit.llm.partenum import SignatureScheme
from coinherit.llm.recurrence import DuplicateOccurrences
from coinherit.llm.set_blocks import SetBlock
from coinherit.parallel import joins
from tests.llm import brute_force, made_up
from tests.running import executed_plans


def make_near_duplicate_groups(rng: random.Random, sizes) -> list[str]:
    """Generate texts plus edited and truncated copies above and below typical similarity thresholds."""
    texts = []
    for size in sizes:
        base = made_up.random_text(rng, size)
        texts += [
            base,
            *(
                made_up.apply_random_edits(rng, base, rng.randint(1, 1 + size // 30))
                for _ in range(3)
            ),
        ]
        texts += [
            " ".join(base.split()[: round(size * rng.uniform(0.75, 0.9))])
            for _ in range(2)
        ]
    return texts


def get_pivots(scheme: SignatureScheme, texts: list[str]) -> dict[int, set]:
    signatures = scheme.signatures(
        pa.record_batch({"doc_id": np.arange(len(texts)), "text": texts})
    )
    counts = Counter(signatures.hashes)
    first_seen = {}
    duplicates = []
    for doc_id, position, key in sorted(
        zip(signatures.doc_id, signatures.position, signatures.hashes)
    ):
        if counts[key] > 1:
            duplicates.append(
                (
                    doc_id,
                    position,
                    counts[key],
                    *first_seen.setdefault(key, (doc_id, position)),
                )
            )
    candidates = scheme.candidates(DuplicateOccurrences(*np.array(duplicates).T))
    pivots = defaultdict(set)
    for doc_id, pivot in zip(candidates["doc_id"], candidates["pivot"]):
        pivots[doc_id].add(pivot)
    return pivots


@pytest.mark.parametrize("threshold", ["1/2", "4/5", "9/10", "1"])
@pytest.mark.parametrize("width", [1, 5])
def test_every_similar_pair_shares_a_pivot(threshold, width):
    scheme = SignatureScheme(width, Fraction(threshold))
    texts = make_near_duplicate_groups(random.Random(width), [*range(1, 60), 200, 400])
    shingle_sets = {
        doc_id: brute_force.shingles(text, width) for doc_id, text in enumerate(texts)
    }
    pairs = brute_force.find_similar_pairs(shingle_sets, scheme.threshold)
    pivots = get_pivots(scheme, texts)
    assert pairs and all(pivots[a] & pivots[b] for a, b in pairs)


def test_shared_boilerplate_produces_no_candidates():
    rng = random.Random(2)
    boilerplate = made_up.random_text(rng, 50)
    texts = [f"{boilerplate} {made_up.random_text(rng, 100)}" for _ in range(300)]
    assert not get_pivots(SignatureScheme(5, Fraction(4, 5)), texts)


def test_links_and_components_match_brute_force(spark, any_limits):
    rng = random.Random(3)
    base_text = made_up.random_text(rng, 120)
    chain_words = made_up.random_words(rng, 200)
    texts = (
        make_near_duplicate_groups(rng, [3, 5, 9, 30, 100, 5000])
        + [base_text] * 30
        + [base_text.upper(), base_text.replace(" ", "\n")]
    )
    texts += [
        made_up.apply_random_edits(rng, base_text, rng.randint(1, 4)) for _ in range(30)
    ]
    texts += [
        " ".join(chain_words[start : start + 100]) for start in range(0, 100, 10)
    ] + made_up.EDGE_CASE_TEXTS * 2
    texts = dict(zip(rng.sample(range(-500, 500), len(texts)), texts))
    shingle_sets = {
        doc_id: brute_force.shingles(text, 5) for doc_id, text in texts.items()
    }
    pairs = brute_force.find_similar_pairs(shingle_sets, Fraction(4, 5))
    component_ids = brute_force.label_connected_components(shingle_sets, pairs)

    join = JaccardJoin(
        made_up.make_documents_df(
            spark, [*texts.items(), *list(texts.items())[:3], (None, base_text)]
        )
    )
    assert sorted(join.components().collect()) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]
    representatives = {
        row.doc_id: row.representative for row in join.membership().collect()
    }
    assert all(
        shingle_sets[doc_id] == shingle_sets[representatives[doc_id]]
        for doc_id in shingle_sets
    )
    expected_links = [
        (*pair, float(pairs[pair]))
        for pair in pairs
        if set(pair) <= set(representatives.values())
    ]
    assert sorted(join.links().collect()) == sorted(expected_links)


def make_templated_texts(unique_word_counts: list[int]) -> dict[int, str]:
    """Generate texts from a shared 100-shingle template, each followed by the given number of unique words."""
    template = [f"form{i}" for i in range(104)]
    return {
        doc_id: " ".join(template + [f"own{doc_id}.{k}" for k in range(n)])
        for doc_id, n in enumerate(unique_word_counts)
    }


@pytest.fixture
def compared_again(monkeypatch) -> list[int]:
    """Force small blocks and record the `doc_id` of each row in the blocks built after the random tiling pass."""
    doc_ids = []
    make_blocks = near_duplicates._in_blocks

    def spy_in_blocks(members_df):
        blocks_df = make_blocks(members_df)
        doc_ids.extend(row.doc_id for row in blocks_df.collect())
        return blocks_df

    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 6)
    monkeypatch.setattr(near_duplicates, "_in_blocks", spy_in_blocks)
    return doc_ids


def test_templated_texts_cluster_via_blank_template_without_all_pairs_comparison(
    spark, compared_again
):
    # Jaccard similarity to the blank template is exactly 0.8 with 25 unique words, and just below with 26.
    texts = make_templated_texts([25] * 60 + [26] * 60 + [0])
    actual = (
        JaccardJoin(made_up.make_documents_df(spark, texts.items()))
        .components()
        .sort("doc_id")
        .collect()
    )
    assert [row.component_id for row in actual] == [0] * 60 + [*range(60, 120)] + [0]
    assert compared_again and set(compared_again).isdisjoint(range(60, 120))


def test_large_group_just_below_threshold_skips_all_pairs_comparison(
    spark, compared_again
):
    components_df = JaccardJoin(
        made_up.make_documents_df(spark, make_templated_texts([13] * 120).items())
    ).components()
    assert (
        components_df.where("doc_id != component_id").isEmpty() and not compared_again
    )


def make_edited_copies(count: int) -> dict[int, str]:
    """Generate copies of a 200-word text, each with four random words replaced by unique ones."""
    rng = random.Random(4)
    edits = (set(rng.sample(range(200), 4)) for _ in range(count))
    return {
        doc_id: " ".join(
            f"own{doc_id}.{i}" if i in edited_positions else f"word{i}"
            for i in range(200)
        )
        for doc_id, edited_positions in enumerate(edits)
    }


def test_shuffle_bytes_scale_linearly_with_edited_copies(spark, monkeypatch):
    def spy_map_groups(df, *args, map_groups=near_duplicates.map_groups):
        payload_col = "text" if "text" in df.columns else "sets"
        count, n_bytes = df.selectExpr(
            "count(*)", f"sum(octet_length({payload_col}))"
        ).first()
        shuffle_stats[-1].update({payload_col: count, "bytes": n_bytes})
        return map_groups(df, *args)

    shuffle_stats = []
    monkeypatch.setattr(near_duplicates, "map_groups", spy_map_groups)
    for count in (2000, 4000):
        shuffle_stats.append(Counter())
        texts = make_edited_copies(count)
        actual = (
            JaccardJoin(made_up.make_documents_df(spark, texts.items()))
            .components()
            .collect()
        )
        assert shuffle_stats[-1]["sets"] and shuffle_stats[-1]["text"] <= 3.2 * count
    print(shuffle_stats)
    assert shuffle_stats[1]["bytes"] < 2.2 * shuffle_stats[0]["bytes"]

    # Every set has 196 shingles and only the base text's can overlap, so a link needs at least 175 in common.
    base_shingles = sorted(
        brute_force.shingles(" ".join(f"word{i}" for i in range(200)), 5)
    )
    shingle_sets = (brute_force.shingles(text, 5) for text in texts.values())
    incidence_matrix = np.array(
        [
            [shingle in doc_shingles for shingle in base_shingles]
            for doc_shingles in shingle_sets
        ],
        np.float32,
    )
    pairs = [
        tuple(pair)
        for pair in np.argwhere(
            np.triu(incidence_matrix @ incidence_matrix.T >= 175, 1)
        ).tolist()
    ]
    component_ids = brute_force.label_connected_components(texts, pairs)
    assert pairs and sorted(actual) == [
        (doc_id, 196, component_ids[doc_id]) for doc_id in texts
    ]


def test_skewed_group_is_salted_only_when_lookups_exceed_broadcast_limit(
    spark, monkeypatch
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "8")
    monkeypatch.setattr(near_duplicates, "BLOCK_DOCUMENTS", 6)
    templated_texts = make_templated_texts([25] * 20 + [26] * 20 + [0])
    texts = templated_texts | {
        41: templated_texts[0],
        42: templated_texts[20],
        43: "alone",
        44: "",
        45: "",
    }
    component_ids = [0] * 20 + [*range(20, 40)] + [0, 0, 20, 43, 44, 45]
    expected = [
        (doc_id, len(brute_force.shingles(text, 5)), component_ids[doc_id])
        for doc_id, text in texts.items()
    ]

    for broadcast_limit, expect_salting in (joins.BROADCAST_BYTES, False), (0, True):
        monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_limit)
        with executed_plans(session) as plans:
            actual = (
                JaccardJoin(made_up.make_documents_df(session, texts.items()))
                .components()
                .collect()
            )
        assert sorted(actual) == expected
        assert any("_salt" in plan for plan in plans) == expect_salting


def test_small_tables_do_not_write_one_file_per_shuffle_partition(spark, monkeypatch):
    def spy_stored_in(folder, df, store=frames._stored_in):
        stored_df = store(folder, df)
        file_counts.append(len(stored_df.inputFiles()))
        return stored_df

    file_counts, session = [], spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "24")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    monkeypatch.setattr(frames, "_stored_in", spy_stored_in)
    texts = make_near_duplicate_groups(random.Random(6), [100] * 20)
    components_df = JaccardJoin(
        made_up.make_documents_df(session, enumerate(texts * 2)).coalesce(2)
    ).components()
    assert components_df.where("doc_id != component_id").count() > len(texts)
    assert file_counts and max(file_counts) <= 4


def test_links_and_components_match_brute_force_without_broadcasts(
    spark, any_limits, monkeypatch
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    texts = make_edited_copies(40) | dict(
        enumerate(make_near_duplicate_groups(random.Random(5), [3, 30, 100]), 40)
    )
    shingle_sets = {
        doc_id: brute_force.shingles(text, 5) for doc_id, text in texts.items()
    }
    pairs = brute_force.find_similar_pairs(shingle_sets, Fraction(4, 5))
    component_ids = brute_force.label_connected_components(shingle_sets, pairs)

    join = JaccardJoin(made_up.make_documents_df(spark, texts.items()))
    assert sorted(join.components().collect()) == [
        (doc_id, len(shingle_sets[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingle_sets)
    ]
    representatives = {row.representative for row in join.membership().collect()}
    expected_links = [
        (*pair, float(pairs[pair])) for pair in pairs if set(pair) <= representatives
    ]
    assert expected_links and sorted(join.links().collect()) == sorted(expected_links)


def test_merge_pivots_merges_heavily_overlapping_groups_but_not_chains(spark):
    overlapping_groups = {pivot: set(range(10)) - {pivot} for pivot in range(4)}
    chained_groups = {
        pivot: set(range(pivot, pivot + 6)) for pivot in range(100, 160, 5)
    }
    rows = [
        (pivot, doc_id, 9)
        for pivot, ids in (overlapping_groups | chained_groups | {500: {500}}).items()
        for doc_id in ids
    ]
    merged_df = merge_pivots(
        spark.createDataFrame(rows, "pivot bigint, doc_id bigint, size bigint")
    )
    expected = {0: range(10)} | chained_groups
    assert sorted(merged_df.collect()) == sorted(
        (pivot, doc_id, 9) for pivot in expected for doc_id in expected[pivot]
    )


def test_set_block_serialisation_round_trips_with_and_without_shared_shingles():
    ids = np.array([-(2**63), 7, 2**63 - 1])
    sizes = np.array([2, 9, 2])
    shingles = np.array([5, 2**64 - 1, 5, 2**64 - 1], np.uint64)
    doc_indices = np.array([0, 0, 2, 2])
    with_shingles, without_shingles = (
        SetBlock.from_bytes(
            SetBlock.of(ids, sizes, shingles[:n], doc_indices[:n]).to_bytes()
        )
        for n in (4, 0)
    )
    assert with_shingles.ids.tolist() == without_shingles.ids.tolist() == ids.tolist()
    assert [
        array.tolist() for array in with_shingles.links(with_shingles, Fraction(4, 5))
    ] == [[0], [2], [1]]
    assert not len(with_shingles.links(without_shingles, Fraction(1, 100))[0])


def test_threshold_is_inclusive_and_only_ascii_is_lowercased(spark):
    texts = [
        "a b c d e f g h i",
        "A B C D E F G H",
        "k l m n o p q r",
        "k l m n o p q",
        "É",
        "é",
    ]
    components_df = JaccardJoin(
        made_up.make_documents_df(spark, enumerate(texts))
    ).components()
    assert sorted(components_df.collect()) == [
        (0, 5, 0),
        (1, 4, 0),
        (2, 4, 2),
        (3, 3, 3),
        (4, 1, 4),
        (5, 1, 5),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert JaccardJoin(made_up.make_documents_df(spark, [])).components().isEmpty()
