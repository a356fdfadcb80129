"""Tests for the physical plan properties that determine whether the jobs scale."""

import re
from operator import itemgetter

import pytest

from coinherit.operators.cohorts import select_chromosomes
from coinherit.operators.genotypes import CohortCalls, subset_samples
from coinherit.operators.identifiers import _advance_chains, resolve_merges
from coinherit.operators.ld import listed_ld
from coinherit.parallel import joins, tiles
from coinherit.queries import identifiers, quality
from coinherit.queries.catalog import get_analyses
from coinherit.queries.defaults import EUROPEANS
from coinherit.sources.store import Store, Table
from coinherit.study import Study
from tests.compare import assert_same_rows
from tests.made_up import make_line_rows, write_study


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return explain


def test_sample_subsetting_and_short_list_ld_avoid_shuffle(spark, study, plan_of):
    source = Study(spark, study)
    assert "Exchange" not in plan_of(
        subset_samples(source.callset, EUROPEANS.select(source.panel)).records
    )
    assert "Exchange" not in plan_of(listed_ld(source.calls(EUROPEANS), source.listed))


def test_long_list_ld_across_chromosomes_avoids_cross_join(
    spark, study, tiny_limits, plan_of
):
    source = Study(spark, study)
    plan = plan_of(
        listed_ld(source.calls(EUROPEANS), source.listed, across_chromosomes=True)
    )
    assert "FlatMapGroupsInArrow" in plan and not re.search(
        "Cartesian|NestedLoop", plan
    )


def test_calls_column_is_pruned_when_unused(spark, study, plan_of):
    for analysis in (quality.shard_summary, identifiers.rsid_collisions):
        assert not re.search("ReadSchema.*calls", plan_of(analysis(spark, study)))


def test_select_chromosomes_prunes_partitions(spark, study, tmp_path, plan_of):
    store = Store(spark, tmp_path, records=Table("chrom string, pos bigint", "chrom"))
    with store.change():
        store.append("records", Study(spark, study).callset.records)
    plan = plan_of(select_chromosomes(store.read("records"), [21, 23]))
    assert re.search(r"PartitionFilters: .*IN \(21,X\)", plan)


@pytest.fixture
def one_snp_study(tables, tmp_path) -> str:
    """Write a study whose only listed SNP is one record in the middle of chromosome 21."""
    target_variant = sorted(
        (row for row in tables["variants"] if row["chrom"] == "21"),
        key=itemgetter("pos"),
    )[15]
    variants = [
        row | {"snp_id": "rs0"} if row is target_variant else row
        for row in tables["variants"]
    ]
    snp_lists = make_line_rows("list_name", "a", ["rs0"])
    return write_study(
        tmp_path, tables | {"variants": variants, "snp_lists": snp_lists}
    )


@pytest.fixture
def decoded(monkeypatch) -> list[tuple]:
    """Capture the input records and output schema of each `CohortCalls.map` invocation."""
    invocations = []

    def spy_map(self, function, schema, carry=(), original_map=CohortCalls.map):
        invocations.append((self.records.select("chrom", "pos").collect(), schema))
        return original_map(self, function, schema, carry)

    monkeypatch.setattr(CohortCalls, "map", spy_map)
    return invocations


@pytest.mark.parametrize("name", ["ld_by_superpopulation"])
def test_decodes_only_chromosomes_with_listed_snps(spark, one_snp_study, decoded, name):
    get_analyses()[name](spark, one_snp_study)
    assert {row.chrom for rows, _ in decoded for row in rows} == {"21"}


def test_ld_table_lookup_prunes_partitions_and_pushes_down_position_filter(
    spark, one_snp_study, plan_of
):
    plan = plan_of(get_analyses()["ld_table_lookup"](spark, one_snp_study))
    assert re.search(r"PartitionFilters: .*chrom#\d+ = 21", plan)
    assert re.search(r"PushedFilters: .*\(bp_a,", plan)


def test_skewed_merge_target_is_salted(spark, plan_of, tiny_limits):
    merges_df = spark.range(1, 200).selectExpr(
        "'rs' || id AS old_rsid", "if(id = 1, 'rs0', 'rs1') AS new_rsid"
    )
    chains_df = merges_df.selectExpr(
        "old_rsid", "new_rsid AS reached", "1L AS hops", "false AS ended"
    )
    assert "_salt" in plan_of(_advance_chains(chains_df, chains_df))
    assert {row[2:] for row in resolve_merges(merges_df).collect()} == {
        ("rs0", 1),
        ("rs0", 2),
    }


@pytest.mark.parametrize(
    ("limit", "method"), [(10**6, "Broadcast"), (10**4, "Broadcast"), (0, "_salt")]
)
def test_lookup_join_uses_full_or_partial_broadcast_or_salts_hot_keys(
    spark, monkeypatch, plan_of, limit, method
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", 10)
    join_key_expr = "CASE WHEN id < 100 THEN 0 WHEN id < 200 THEN -1 WHEN id < 295 THEN id END AS key"
    skewed_df = spark.range(300).selectExpr("id", join_key_expr)
    lookup_df = spark.range(5000).selectExpr("id div 2 * 3 AS key", "id AS value")
    joined_df = joins.attach(skewed_df, lookup_df, ["key"], "id", "left")
    assert method in plan_of(joined_df) and ("_salt" in plan_of(joined_df)) == (
        limit == 0
    )
    assert_same_rows(
        joined_df.toArrow(), skewed_df.join(lookup_df, "key", "left").toArrow()
    )


@pytest.mark.parametrize(
    ("n_rows", "fits"), [(0, True), (1000, True), (1001, False), (5000, False)]
)
def test_broadcast_size_check_collects_one_row(spark, monkeypatch, n_rows, fits):
    lookup_df = spark.range(n_rows).selectExpr(
        "if(id % 2 = 0, 'rs123456', NULL) AS key"
    )
    row_counts = []
    for action_name in ("collect", "toArrow"):

        def spy_action(self, original_action=getattr(type(lookup_df), action_name)):
            row_counts.append(len(rows := original_action(self)))
            return rows

        monkeypatch.setattr(type(lookup_df), action_name, spy_action)
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 20_000)
    assert joins.fits_broadcast(lookup_df) == fits and row_counts == [1]


def test_first_per_key_reduces_hot_key_before_shuffle(spark, study, plan_of):
    records_df = Study(spark, study).callset.records
    assert re.search(
        "row_number.*Partial",
        plan_of(joins.first_per_key(records_df, ["chrom"], "pos")),
    )


def test_skewed_position_is_split_into_bounded_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PART_ROWS", 100)
    records_df = spark.range(1000).selectExpr(
        "id AS record_id", "'1' AS chrom", "200000L AS pos"
    )

    def get_tile_size(tile):
        return {"n_pairs": [tile.paired.sum()], "n_records": [len(tile.b)]}

    sizes = tiles.map_nearby_tiles(
        records_df, 100_000, get_tile_size, "n_pairs bigint, n_records bigint"
    ).toPandas()
    assert sizes.n_pairs.sum() == 1000 * 1001 // 2 and sizes.n_records.max() < 150
