"""Test that estimates stay within their stated error bounds and that models predict held-out data."""

from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from coinherit.operators import genome_wide as genome_wide_operators
from coinherit.operators.cohorts import SUPERPOPULATIONS, Selector
from coinherit.queries import genome_wide, genotypes, reports, sql, structure
from coinherit.queries.defaults import EUROPEANS
from coinherit.study import Study
from tests import brute_force
from tests.compare import run_sql
from tests.made_up import write_study
from tests.running import limits


@pytest.fixture(scope="module")
def wide_study(data_dir) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="module")
def wide_tables(data_dir):
    return brute_force.read_tables(data_dir / "sf0.01")


def get_common_autosomal_records(tables, cohort=None) -> list[brute_force.Record]:
    return [
        record
        for record in brute_force.decode(tables, cohort)
        if record.autosomal and record.common
    ]


def pivot_to_matrix(df, tables, pivot_column: str, value_column: str) -> np.ndarray:
    sample_names = [sample["sample_name"] for sample in brute_force.samples(tables)]
    return (
        df.toPandas()
        .pivot(index="sample_name", columns=pivot_column, values=value_column)
        .loc[sample_names]
        .to_numpy()
    )


@pytest.mark.parametrize(("deviations", "error"), [(1000, 1e-9), (0.5, 0.05)])
def test_background_ld_is_within_tolerance(
    spark, study, tables, monkeypatch, deviations, error
):
    monkeypatch.setattr(genome_wide_operators, "BACKGROUND_GROUP", 100)
    calls = Study(spark, study).calls()
    groups = calls.groups("super_pop", SUPERPOPULATIONS)
    actual = genome_wide_operators.estimate_background_ld(
        calls, groups, deviations=deviations
    ).collect()
    assert sorted(row.cohort for row in actual) == list(SUPERPOPULATIONS)
    for label, n_records, n_pairs, mean_r2 in actual:
        records = get_common_autosomal_records(tables, Selector("super_pop", (label,)))
        r2_values = [a.r2(b) for a, b in combinations(records, 2) if a.chrom != b.chrom]
        assert (n_records, n_pairs) == (len(records), len(r2_values))
        assert mean_r2 == pytest.approx(
            np.nanmean(np.array(r2_values, float)), rel=error
        )


def test_long_range_search_has_high_recall_and_no_false_positives(
    spark, wide_study, wide_tables, monkeypatch
):
    monkeypatch.setattr(genome_wide_operators, "BUCKET_RECORDS", 32)
    common_records = get_common_autosomal_records(wide_tables, EUROPEANS)
    eligible = [
        record
        for record in common_records
        if len(record.known) >= 0.95 * len(record.dosages)
    ]
    approx_corr = np.ma.corrcoef(
        np.ma.masked_invalid(np.array([record.dosages for record in eligible], float))
    )
    pairs = [
        (eligible[i], eligible[j]) for i, j in zip(*np.nonzero(approx_corr**2 > 0.5))
    ]
    expected = {
        (a.id, b.id, a.chrom, b.chrom, float(a.r2(b)))
        for a, b in pairs
        if a.id < b.id and not a.is_near(b) and a.reaches(b, "0.9")
    }
    actual = [
        *map(tuple, genome_wide.ld_long_range_search(spark, wide_study).collect())
    ]
    assert set(actual) <= expected
    assert len(set(actual)) == len(actual) >= 0.9 * len(expected) > 0


def test_tagged_variant_counts_match_reference(spark, study):
    tagged = defaultdict(list)
    for pair in run_sql(
        f"WITH {sql.REPORT_PAIRS_CTE} FROM report_pairs WHERE r2 IS NOT NULL", study
    ).to_pylist():
        for percent in (50, 80, 100):
            if pair["r2"] >= percent / 100 and (pair["chr_a"], pair["bp_a"]) != (
                pair["chr_b"],
                pair["bp_b"],
            ):
                tagged[pair["study"], percent].append((pair["chr_b"], pair["bp_b"]))
    actual = {
        row[:2]: row[2:]
        for row in reports.tagged_variant_counts(spark, study).collect()
    }
    assert actual == {
        key: (len(positions), len(set(positions))) for key, positions in tagged.items()
    }


def test_principal_components_are_eigenvectors(spark, study, tables, any_limits):
    dosages = np.array(
        [record.dosages for record in get_common_autosomal_records(tables)], float
    )
    p = np.nanmean(dosages, axis=1, keepdims=True) / 2
    scaled = np.nan_to_num((dosages - 2 * p) / np.sqrt(2 * p * (1 - p)))
    covariance = scaled.T @ scaled / len(scaled)
    pca_df = structure.sample_pca(spark, study)
    eigenvalues, eigenvectors = (
        pivot_to_matrix(pca_df, tables, "component", name)
        for name in ("eigenvalue", "coordinate")
    )
    np.testing.assert_allclose(
        eigenvalues[0], np.linalg.eigvalsh(covariance)[::-1][:4], rtol=1e-3
    )
    np.testing.assert_allclose(eigenvectors.T @ eigenvectors, np.eye(4), atol=1e-9)
    assert (
        np.linalg.norm(covariance @ eigenvectors - eigenvalues * eigenvectors, axis=0)
        <= 0.01 * eigenvalues[0]
    ).all()


def test_ancestry_proportions_fit_as_well_as_a_long_em_run(spark, study, tables):
    dosages = np.array(
        [record.dosages for record in get_common_autosomal_records(tables)], float
    )
    alt = np.nan_to_num(dosages)
    ref = np.nan_to_num(2 - dosages)
    labels = [row["super_pop"] for row in brute_force.samples(tables)]
    membership = np.array(
        [[label == super_pop for super_pop in SUPERPOPULATIONS] for label in labels]
    )
    allele_freqs = (alt @ membership + 1) / ((alt + ref) @ membership + 2)

    def mean_log_likelihood(proportions):
        p = allele_freqs @ proportions.T
        return (
            (alt * np.log(p) + ref * np.log(1 - p)).sum(axis=0)
            / (alt + ref).sum(axis=0)
            * 2
        )

    em_proportions = np.full(membership.shape, 0.2)
    for _ in range(3000):
        p = allele_freqs @ em_proportions.T
        em_proportions *= (alt / p).T @ allele_freqs + (ref / (1 - p)).T @ (
            1 - allele_freqs
        )
        em_proportions /= em_proportions.sum(axis=1, keepdims=True)
    actual = pivot_to_matrix(
        structure.ancestry_proportions(spark, study), tables, "ancestry", "proportion"
    )
    np.testing.assert_allclose(actual.sum(axis=1), 1, atol=1e-9)
    assert (actual >= 0).all() and (
        mean_log_likelihood(actual) >= mean_log_likelihood(em_proportions) - 3e-4
    ).all()


def test_superpopulation_accuracy_on_held_out_samples(spark, wide_study):
    held_out_rows = (
        structure.superpopulation_assign(spark, wide_study)
        .where("sample_role = 'test'")
        .collect()
    )
    assert len(held_out_rows) > 100
    assert np.mean([row.predicted == row.super_pop for row in held_out_rows]) >= 0.85


def test_held_out_labels_do_not_leak_into_predictions(spark, study, tables, tmp_path):
    relabelled = [
        row | {"super_pop": "AFR"} if row["line_no"] % 5 == 0 else row
        for row in tables["panel"]
    ]
    before, after = (
        dict(
            structure.superpopulation_assign(spark, study_dir)
            .select("sample_name", "predicted")
            .collect()
        )
        for study_dir in (study, write_study(tmp_path, tables | {"panel": relabelled}))
    )
    assert before == after


def cells(tables):
    """Yield each European sample's genotype at each common autosomal record."""
    samples = brute_force.samples(tables, EUROPEANS)
    for record in get_common_autosomal_records(tables, EUROPEANS):
        for genotype in zip(samples, record.dosages, record.alleles, record.phased):
            yield record, *genotype


def test_imputed_dosages_outperform_mean_baseline(spark, wide_study, wide_tables):
    actual = {
        row[:2]: row[2:]
        for row in genotypes.genotype_impute(spark, wide_study).collect()
    }
    errors, baseline_errors = [], []
    for record, sample, dosage, _, _ in cells(wide_tables):
        if dosage is None or (record.pos + sample["line_no"]) % 50 == 0:
            is_masked, imputed = actual.pop((record.id, sample["sample_name"]))
            assert is_masked == (dosage is not None) and 0 <= imputed <= 2
            if is_masked:
                errors.append((imputed - dosage) ** 2)
                baseline_errors.append((np.mean(record.known) - dosage) ** 2)
    assert not actual and len(errors) > 1000
    assert sum(errors) <= 0.5 * sum(baseline_errors)


def test_masked_phase_is_recovered(spark, wide_study, wide_tables):
    actual = {
        row[:2]: row[2:]
        for row in genotypes.genotype_phase(spark, wide_study).collect()
    }
    correct = []
    for record, sample, dosage, alleles, phased in cells(wide_tables):
        if dosage == 1 and (not phased or record.pos % 20 == 0):
            is_masked, alt_haplotype = actual.pop((record.id, sample["sample_name"]))
            assert is_masked == phased
            correct += [alleles[alt_haplotype - 1] > 0] * is_masked
    assert not actual and len(correct) > 1000
    assert np.mean(correct) >= 0.85


@pytest.mark.parametrize(
    "analysis", [genotypes.genotype_impute, genotypes.genotype_phase]
)
def test_predictions_are_independent_of_partitioning(spark, wide_study, analysis):
    expected = sorted(analysis(spark, wide_study).collect())
    with limits(tiny=True):
        session = spark.newSession()
        session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
        assert sorted(analysis(session, wide_study).collect()) == expected


def edit_calls(tables, transform) -> dict:
    """Return the tables with `transform` applied to each call in chr1.vcf, whose samples are in panel order."""
    samples = brute_force.samples(tables)
    variants = [
        (
            row
            | {
                "calls": [
                    transform(row, *sample_call)
                    for sample_call in zip(samples, row["calls"])
                ]
            }
            if row["file_name"] == "chr1.vcf" and row["calls"]
            else row
        )
        for row in tables["variants"]
    ]
    return tables | {"variants": variants}


def test_masked_dosages_do_not_leak_into_predictions(
    spark, study, tables, tmp_path, any_limits
):
    common_records = get_common_autosomal_records(tables, EUROPEANS)
    high_maf_ids = {
        record.id for record in common_records if 0.5 < np.mean(record.known) < 1.5
    }

    def perturb_masked_call(row, sample, call):
        is_masked = (row["pos"] + sample["line_no"]) % 50 == 0 and row[
            "record_id"
        ] in high_maf_ids
        return (
            "1|1"
            if is_masked and call == "0|0" and "," not in (row["alt_alleles"] or "")
            else call
        )

    perturbed_study = write_study(tmp_path, edit_calls(tables, perturb_masked_call))
    before, after = (
        sorted(genotypes.genotype_impute(spark, study_dir).collect())
        for study_dir in (study, perturbed_study)
    )
    assert before == after
    assert len(before) == sum(
        dosage is None or (record.pos + sample["line_no"]) % 50 == 0
        for record, sample, dosage, _, _ in cells(tables)
    )


def test_masked_phase_does_not_leak_into_predictions(spark, study, tables, tmp_path):
    def flip_masked_phase(row, sample, call):
        return call[::-1] if row["pos"] % 20 == 0 and call in ("0|1", "1|0") else call

    flipped_study = write_study(tmp_path, edit_calls(tables, flip_masked_phase))
    before, after = (
        sorted(genotypes.genotype_phase(spark, study_dir).collect())
        for study_dir in (study, flipped_study)
    )
    assert before == after
