"""Tests that the file-to-file jobs avoid redundant scans of their data."""

import gzip
import re
from pathlib import Path

import pytest

from coinherit.callset import RECORD_SCHEMA, CallSet
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.identifiers import matching_merges
from coinherit.plans import genome
from coinherit.plans.fetch import index_vcf
from coinherit.plans.inputs import open_for_scoring
from coinherit.sources import vcf
from coinherit.sources.panel import read_panel
from coinherit.study import SCHEMAS
from tests.eight_samples import (
    DPRIME_REPORT,
    REPORT_HEADER,
    VCF_COLUMN_HEADER,
    run_cli,
    to_tsv,
)
from tests.running import executed_plans

INPUT_ARGS = "-s EUR @panel.tsv @merges.tsv @snps.txt"
OUTPUT_ARGS_TEMPLATE = "@out/{name}.filtered.vcf @out/{name}.updated.vcf @out/eur"


def count_file_scans(plans: list[str], path_pattern: str) -> int:
    """Count the plans that scan a file whose path contains a match for `path_pattern`."""
    return sum(bool(re.search(rf"Location: .*{path_pattern}", plan)) for plan in plans)


def make_vcf_text(*sites: str) -> str:
    """Build VCF text with one chromosome 21 record per "POS ID" string, all with identical calls."""
    records = (f"21 {site} A G . . . GT 0 1 0 1" for site in sites)
    return to_tsv("\n".join([f"{VCF_COLUMN_HEADER} N1 N2 N4 N6", *records]))


@pytest.fixture
def odd_ids(work) -> tuple[str, str]:
    """Write VCFs in `odd` and merges with missing and duplicate IDs; return the expected updated VCF and report."""
    (work / "odd").mkdir()
    (work / "odd/a [1].vcf").write_text(
        make_vcf_text("1 rs9", "2 .", "3 rs3", "3 rs3") + "\n21\tcut\n"
    )
    (work / "odd/none.vcf").write_text(make_vcf_text())
    (work / "merges.tsv").write_text(
        to_tsv("rs9 rs1\nrs9 rs1\nrs9 rs8\n. rs1\nrs3\nrs77 rs1")
    )
    updated_sites = ["1 rs1", "1 rs1", "1 rs8", "2 .", "3 rs3", "3 rs3"]
    pairs = sorted(f"21 1 rs1 21 {site} 1.0" for site in updated_sites * 2)
    return make_vcf_text(*updated_sites), to_tsv("\n".join([REPORT_HEADER, *pairs]))


def read_texts(directory: Path, *names: str) -> tuple[str, ...]:
    return tuple((directory / name).read_text() for name in names)


def collect_genome_counts(
    spark, work: Path, vcf_path: str, *chromosomes: int
) -> list[tuple]:
    paths = [
        f"{work}/{name}"
        for name in ("panel.tsv", "merges.tsv", "snps.txt", vcf_path, "out")
    ]
    summary_df = genome.run_genome(
        spark, *paths, superpopulations="EUR", chromosomes=chromosomes
    )
    return sorted(summary_df.drop("r2_sum").collect())


def test_cohort_report_scans_merge_table_once(spark, work):
    with executed_plans(spark) as plans:
        run_cli(
            work, f"cohort-report --dprime {INPUT_ARGS} @vcf {OUTPUT_ARGS_TEMPLATE}"
        )
    assert (work / "out/eur.ld").read_text() == to_tsv(DPRIME_REPORT)
    assert count_file_scans(plans, "merges.tsv") == 1


def test_cohort_report_preserves_missing_and_duplicate_ids(work, odd_ids, any_limits):
    run_cli(work, f"cohort-report {INPUT_ARGS} @odd {OUTPUT_ARGS_TEMPLATE}")
    assert read_texts(work / "out", "a %5B1%5D.vcf.updated.vcf", "eur.ld") == odd_ids


def test_cohort_report_writes_only_header_for_empty_input(work):
    (work / "nothing").mkdir()
    run_cli(work, f"cohort-report {INPUT_ARGS} @nothing {OUTPUT_ARGS_TEMPLATE}")
    assert (work / "out/eur.ld").read_text() == to_tsv(REPORT_HEADER)


def test_matching_merges_preserves_duplicates_and_reduces_hot_key_before_shuffle(spark):
    records_df = spark.range(900).selectExpr(
        "CASE WHEN id < 500 THEN 'rs1' WHEN id < 501 THEN 'rs2' END snp_id"
    )
    expected = [("rs1", "rs5"), ("rs1", "rs5"), ("rs2", None)]
    merges_df = spark.createDataFrame(
        [*expected, (None, "rs6"), ("rs3", "rs7")], ["old_rsid", "new_rsid"]
    )
    with executed_plans(spark) as plans:
        assert sorted(matching_merges(merges_df, records_df).collect()) == expected
    assert re.search("row_number.*Partial", plans[0]) and "Broadcast" not in plans[0]


def test_on_listed_chromosomes_also_filters_id_table(spark, work):
    calls = CohortCalls.bind(
        open_for_scoring(spark, work / "vcf"), read_panel(spark, work / "panel.tsv")
    )
    filtered_calls = calls.on_listed_chromosomes(
        spark.createDataFrame([("rs22",), ("rs22",), (None,)], ["snp_id"])
    )
    assert [row.snp_id for row in filtered_calls.ids.collect()] == ["rs22"]


def test_genome_run_scans_merge_table_and_filtered_ids_once(spark, work):
    with executed_plans(spark) as plans:
        assert collect_genome_counts(spark, work, "vcf", 21, 22) == [
            ("21", 9, 9, 1, 7),
            ("22", 1, 1, 0, 0),
        ]
    assert count_file_scans(plans, "merges.tsv") == 1
    # One scan extracts the IDs, one writes the updated files, and one decodes the calls.
    assert count_file_scans(plans, "filtered/chr") == 3


def test_genome_run_counts_missing_and_duplicate_ids_consistently_on_rerun(
    spark, work, odd_ids, any_limits
):
    for _ in range(2):
        assert collect_genome_counts(spark, work, "odd", 1, 21) == [
            ("1", 0, 0, 0, 0),
            ("21", 4, 6, 2, 12),
        ]
    assert read_texts(work / "out", "updated/chr21.vcf", "ld/chr21.ld") == odd_ids


def test_per_chromosome_retry_does_not_double_count(spark, work, monkeypatch):
    def fail_once(self, stage, callset, original_write=genome._RunOutput.write):
        if stage == genome.UPDATED and pending_errors:
            raise pending_errors.pop()
        original_write(self, stage, callset)

    pending_errors = [InterruptedError()]
    monkeypatch.setattr(genome._RunOutput, "write", fail_once)
    assert collect_genome_counts(spark, work, "vcf", 21, 22) == [
        ("21", 9, 9, 1, 7),
        ("22", 1, 1, 0, 0),
    ]
    assert not pending_errors


@pytest.mark.parametrize("is_sound", [True, False])
def test_genome_run_computes_line_numbers_only_for_malformed_input(
    spark, work, many_tasks, is_sound
):
    # In the malformed case, the last line is deliberately truncated.
    vcf_text = make_vcf_text(*(f"{pos} ." for pos in range(1, 61)))
    (work / "long.vcf").write_text(vcf_text + "\n" + ("" if is_sound else "21\tcut\n"))
    with executed_plans(spark) as plans:
        assert collect_genome_counts(spark, work, "long.vcf", 21) == [
            ("21", 60, 60, 0, 0)
        ]
    dropped_lines = [
        path.read_text().splitlines()[1:]
        for path in work.glob("out/filtered/_findings/*.tsv")
    ]
    assert dropped_lines == (
        [] if is_sound else [["long.vcf\t63\tfield_count\t21\tcut"]]
    )
    assert any("_n_before" in plan for plan in plans) != is_sound


def test_indexing_scans_calls_column_once(spark, work):
    with executed_plans(spark) as plans:
        index_vcf(spark, work / "vcf", work / "out")
    assert (
        sum(bool(re.search("ReadSchema: .*calls:string", plan)) for plan in plans) == 1
    )


@pytest.mark.parametrize("headed", [["a.vcf", "empty.vcf"], ["empty.vcf"], []])
def test_indexing_preserves_null_fields_duplicates_and_empty_files(
    spark, tmp_path, headed
):
    # Synthetic records: one is duplicated, and two belong to no file with a column header.
    sites = [
        ("a.vcf", 7, "0|1"),
        ("a.vcf", 7, "0|1"),
        ("a.vcf", 3, None),
        ("b.vcf", 1, "1"),
        (None, 2, "0"),
    ]
    rows = [
        (pos, name, "1", pos, None, "A", *[None] * 5, calls)
        for name, pos, calls in sites
    ]
    header = to_tsv(f"{VCF_COLUMN_HEADER} N1 N2")
    records_df = spark.createDataFrame(rows, f"record_id bigint, {RECORD_SCHEMA}")
    headers_df = spark.createDataFrame(
        [(name, 1, header.strip()) for name in headed], SCHEMAS["vcf_headers"]
    )
    index_vcf(spark, CallSet(records_df, headers_df), tmp_path)

    expected_bodies = {
        "a.vcf": to_tsv("1 3 . A . . . . . . .") + to_tsv("1 7 . A . . . . . 0|1 .") * 2
    }
    actual = {
        path.stem: gzip.decompress(path.read_bytes()).decode()
        for path in tmp_path.glob("*.gz")
    }
    assert actual == {name: header + expected_bodies.get(name, "") for name in headed}
    dropped_lines = (
        (tmp_path / "_findings/dropped_lines.tsv").read_text().splitlines()[1:]
    )
    assert len(dropped_lines) == sum(name not in headed for name, *_ in sites)


@pytest.fixture
def outlines(monkeypatch) -> list:
    """Capture the tables of input lines materialized by `vcf.write_table`."""

    def spy_write_table(lines_df, path, original_write=vcf.write_table):
        written_tables.append(original_write(lines_df, path))
        return written_tables[-1]

    written_tables = []
    monkeypatch.setattr(vcf, "write_table", spy_write_table)
    return written_tables


def test_cohort_report_materializes_only_malformed_input_lines(work, odd_ids, outlines):
    run_cli(work, f"cohort-report {INPUT_ARGS} @odd {OUTPUT_ARGS_TEMPLATE}")
    assert read_texts(work / "out", "a %5B1%5D.vcf.updated.vcf", "eur.ld") == odd_ids
    assert [row.line_text for lines_df in outlines for row in lines_df.collect()] == [
        "21\tcut"
    ]


def test_dropped_line_numbers_match_for_split_and_unsplit_files(
    spark, tmp_path, many_tasks
):
    # Append a blank line followed by two identical, deliberately truncated lines.
    vcf_text = (
        make_vcf_text(*(f"{pos} ." for pos in range(1, 61))) + "\n" + "21\tcut\n" * 2
    )
    (tmp_path / "divided.vcf").write_text(vcf_text)
    (tmp_path / "whole.vcf.gz").write_bytes(gzip.compress(vcf_text.encode()))
    (tmp_path / "empty.vcf").touch()
    dropped_lines = sorted(vcf.read_vcf(spark, tmp_path).dropped().collect())
    names = ("divided.vcf", "whole.vcf")
    assert dropped_lines == [
        (name, line_no, "field_count", "21\tcut")
        for name in names
        for line_no in (63, 64)
    ]
