"""Test regions, shared haplotypes and unrelated cohorts against brute-force reference implementations."""

import random
import time
from collections import defaultdict
from fractions import Fraction
from functools import cache
from itertools import combinations, groupby, pairwise

import numpy as np
import pytest

from coinherit.functions.independent_sets import maximum_independent_set
from coinherit.operators.regions import partition_into_regions
from coinherit.operators.segments import find_shared_segments
from coinherit.queries import genome_wide
from coinherit.queries.defaults import EUROPEANS
from coinherit.study import Study
from tests import brute_force


@pytest.fixture(scope="module")
def chromosomes(tables) -> list[list[brute_force.Record]]:
    common_records = [
        record
        for record in brute_force.decode(tables, EUROPEANS)
        if record.autosomal and record.common
    ]
    return [
        list(records)
        for _, records in groupby(common_records, lambda record: record.chrom)
    ]


@pytest.mark.parametrize("most", [3, 50])
def test_regions_minimize_cross_region_ld(spark, study, chromosomes, any_limits, most):
    rows = (
        partition_into_regions(Study(spark, study).calls(EUROPEANS), most)
        .select("record_id", "region_no")
        .collect()
    )
    region_by_record = dict(rows)
    assert len(rows) == sum(map(len, chromosomes))
    for records in chromosomes:
        region_numbers = [region_by_record[record.id] for record in records]
        sizes = np.bincount(region_numbers)[1:]
        assert (
            region_numbers == sorted(region_numbers)
            and 0 < sizes.min()
            and sizes.max() <= most
        )
        assert (sizes[1:] + sizes[:-1] > most).all()
        weights = np.zeros((len(records), len(records)))
        for (i, a), (j, b) in combinations(enumerate(records), 2):
            weights[i, j] = a.r2(b) if a.is_near(b) and a.reaches(b, "0.1") else 0
        min_costs = [0]
        for end in range(1, len(records) + 1):
            cuts = range(max(end - most, 0), end)
            min_costs.append(
                min(min_costs[cut] + weights[:cut, cut:end].sum() for cut in cuts)
            )
        assert weights[
            np.not_equal.outer(region_numbers, region_numbers)
        ].sum() == pytest.approx(min_costs[-1], abs=1e-6)


def test_reference_panel_stores_records_and_matrix_per_region(
    spark, study, chromosomes, tmp_path
):
    records_by_id = {record.id: record for records in chromosomes for record in records}
    panel_df = genome_wide.ld_reference_panel(spark, study, output=str(tmp_path))
    r2_sums = dict(panel_df.select("record_id", "region_r2").collect())
    for region in spark.read.parquet(f"{tmp_path}/matrices").collect():
        region_records = [records_by_id[record_id] for record_id in region.record_ids]
        r2 = np.array(
            [[a.r2(b) for b in region_records] for a in region_records], float
        )
        np.testing.assert_allclose(np.array(region.r, float) ** 2, r2)
        np.testing.assert_allclose(
            [r2_sums.pop(record.id) for record in region_records], np.nansum(r2, axis=1)
        )
    stored_rows = spark.read.parquet(f"{tmp_path}/records").collect()
    assert all(
        row.frequency == pytest.approx(np.mean(records_by_id[row.record_id].known) / 2)
        for row in stored_rows
    )
    assert not r2_sums


def known_haplotypes(record: brute_force.Record) -> list[float]:
    genotypes = zip(record.alleles, record.phased, record.dosages)
    return [
        (
            alleles[haplotype] > 0
            if len(alleles) == 2 and dosage is not None and (phased or dosage != 1)
            else np.nan
        )
        for alleles, phased, dosage in genotypes
        for haplotype in (0, 1)
    ]


def test_selection_scan_lengths_and_scores_match_brute_force(
    spark, study, chromosomes, any_limits
):
    expected, frequency_bins = {}, defaultdict(list)
    for records in chromosomes:
        haplotypes = np.array([*map(known_haplotypes, records)], float)
        first, second = (
            haplotypes[:, indices]
            for indices in np.triu_indices(haplotypes.shape[1], 1)
        )
        matches = first + second != 1
        for i, record in enumerate(records):
            low, *_, high = [
                j for j, other in enumerate(records) if record.is_near(other)
            ] * 2
            flanks = matches[low : i + 1][::-1], matches[i : high + 1]
            run_lengths = sum(flank.cumprod(axis=0).sum(axis=0) for flank in flanks) - 1
            carrier_masks = (
                (first[i] == allele) & (second[i] == allele) for allele in (0, 1)
            )
            ref_length, alt_length = (
                run_lengths[mask].mean() if mask.any() else np.nan
                for mask in carrier_masks
            )
            expected[record.id] = [
                np.mean(record.known) / 2,
                ref_length,
                alt_length,
                np.log(ref_length / alt_length),
            ]
            frequency_bins[
                int(Fraction(10 * sum(record.known), len(record.known)))
            ].append(expected[record.id])
    for rows in frequency_bins.values():
        scores = [row[3] for row in rows if not np.isnan(row[3])]
        for row in rows:
            row.append(
                (row[3] - np.mean(scores)) / np.std(scores)
                if len(set(scores)) > 1
                else np.nan
            )
    actual = np.array(sorted(genome_wide.selection_scan(spark, study).collect()), float)
    expected_rows = [[key, *expected[key]] for key in sorted(expected)]
    np.testing.assert_allclose(actual, expected_rows, rtol=1e-9, atol=1e-12)


def test_maximum_independent_set_breaks_ties_lexicographically():
    rng = random.Random(1)
    for density in (0.1, 0.25, 0.5, 0.9) * 15:
        edges = {pair for pair in combinations(range(11), 2) if rng.random() < density}
        neighbours = {
            a: {b for b in range(11) if (min(a, b), max(a, b)) in edges}
            for a in range(11)
        }
        candidates = (
            subset
            for size in range(11, 0, -1)
            for subset in combinations(range(11), size)
        )
        expected = next(
            subset for subset in candidates if edges.isdisjoint(combinations(subset, 2))
        )
        assert maximum_independent_set(neighbours) == set(expected)
    assert maximum_independent_set({a: set(range(200)) - {a} for a in range(200)}) == {
        0
    }


def build_adjacency_sets(edges) -> dict[int, set[int]]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a] |= {b} - {a}
        neighbours[b] |= {a} - {b}
    return dict(neighbours)


@pytest.mark.parametrize("n_links", [1, 2, 3, 5])
def test_tie_breaking_on_random_graphs_matches_recursive_reference(n_links):
    @cache
    def solve(nodes: frozenset) -> tuple:
        if not nodes:
            return ()
        first = min(nodes)
        return max(
            (first, *solve(nodes - graph[first] - {first})),
            solve(nodes - {first}),
            key=len,
        )

    for seed in range(40):
        rng = random.Random(seed)
        graph = build_adjacency_sets(
            (node, rng.randrange(26)) for node in range(26) for _ in range(n_links)
        )
        solve.cache_clear()
        assert maximum_independent_set(graph) == set(solve(frozenset(graph)))


def test_large_graphs_are_solved_within_time_limit():
    rng = random.Random(1)
    start_time = time.process_time()
    assert maximum_independent_set(build_adjacency_sets(pairwise(range(5000)))) == set(
        range(0, 5000, 2)
    )
    assert (
        len(
            maximum_independent_set(
                build_adjacency_sets(pairwise(rng.sample(range(5001), 5001)))
            )
        )
        == 2501
    )
    assert maximum_independent_set(
        build_adjacency_sets(combinations(range(400), 2))
    ) == {0}
    random_graph = build_adjacency_sets(
        (node, rng.randrange(120)) for node in range(120) for _ in range(2)
    )
    for graph in (
        random_graph,
        build_adjacency_sets((node, rng.randrange(node)) for node in range(1, 5000)),
    ):
        independent_set = maximum_independent_set(graph)
        assert all(
            bool(graph[node] & independent_set) != (node in independent_set)
            for node in graph
        )
    assert time.process_time() - start_time < 20


@pytest.mark.parametrize(("min_records", "min_bp"), [(3, 5000), (33, 0)])
def test_shared_segments_match_pairwise_scan(
    spark, study, chromosomes, any_limits, min_records, min_bp
):
    calls = Study(spark, study).calls(EUROPEANS)
    expected = []
    haplotype_ids = [
        (name, number) for name in calls.names.to_pylist() for number in (1, 2)
    ]
    for records in chromosomes:
        haplotypes = sorted(
            zip(
                haplotype_ids,
                np.array([*map(known_haplotypes, records)], float).T.tolist(),
            )
        )
        for (a, left), (b, right) in combinations(haplotypes, 2):
            called_sites = [
                (x == y, record.pos)
                for x, y, record in zip(left, right, records)
                if x + y >= 0
            ]
            for is_match, run in groupby(called_sites, lambda site: site[0]):
                run = [pos for _, pos in run]
                if is_match and len(run) >= min_records and run[-1] - run[0] >= min_bp:
                    expected.append(
                        (*a, *b, records[0].chrom, run[0], run[-1], len(run))
                    )
    assert expected and sorted(
        find_shared_segments(calls, min_records, min_bp).collect()
    ) == sorted(expected)
