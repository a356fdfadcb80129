"""End-to-end tests of the file-to-file jobs on eight synthetic samples with hand-computed LD statistics."""

import gzip

import pytest

from coinherit.cli import main
from coinherit.filesystem import FileSystem
from coinherit.operators.cohorts import Selector
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import listed_ld
from coinherit.plans import findings, genome, ingest, ld_reports
from coinherit.queries import populations
from coinherit.sources.outputs import MANIFEST_FILE
from coinherit.sources.panel import read_panel
from coinherit.sources.snp_lists import read_snp_ids
from coinherit.sources.store import Store
from coinherit.sources.vcf import read_vcf
from tests.eight_samples import (
    DPRIME_REPORT,
    EUROPEAN_REPORT,
    FILES,
    REPORT_HEADER,
    VCF_COLUMN_HEADER,
    contents,
    run_cli,
    to_tsv,
)
from tests.running import executed_plans


def test_pipeline_stages_run_as_separate_jobs(work):
    run_cli(work, "merge-table @archive.gz @out/merges.tsv")
    run_cli(work, "filter-samples -s EUR -p YRI @panel.tsv @vcf @out/filtered")
    run_cli(work, "update-ids @out/merges.tsv @out/filtered @out/updated")
    run_cli(work, "calculate-ld @snps.txt @out/updated @out/ld")
    assert (work / "out/merges.tsv").read_text() == to_tsv(FILES["merges.tsv"])
    assert (work / "out/updated/chrY.vcf").read_text() == to_tsv(
        f"{VCF_COLUMN_HEADER} N1 N2 N4 N6\nY 10 rs24 A G 100 PASS . GT 0 . 1 ."
    )
    assert (work / "out/updated/chr22.vcf").read_text() == to_tsv(
        f"{VCF_COLUMN_HEADER} N1 N2 N4 N6\n22 050 rs22 A G 100 PASS . GT 0|0 0|1 0|1 1|1"
    )
    assert (work / "out/ld/chr21.ld").read_text() == to_tsv(EUROPEAN_REPORT)
    assert (work / "out/ld/chr22.ld").read_text() == to_tsv(REPORT_HEADER)


def test_population_ld_from_store_overwrites_existing_reports(work):
    run_cli(work, "ingest @vcf @store")
    run_cli(work, "population-ld -p CHB,CHS @panel.tsv @snps.txt @store @ld")
    snp_b_column = [
        line.split("\t")[5] for line in (work / "ld/chr21.ld").read_text().splitlines()
    ]
    assert snp_b_column == ["SNP_B", "rs1", "rs3", "rs70", "rs8"]
    run_cli(
        work,
        "population-ld -s EUR --merges @merges.tsv @panel.tsv @snps.txt @store @ld",
    )
    assert (work / "ld/chr21.ld").read_text() == to_tsv(EUROPEAN_REPORT)


def test_pairs_across_chromosomes_match_samples_by_name(work):
    run_cli(work, "calculate-ld --across-chromosomes --min-r2 1 @snps.txt @vcf @ld")
    assert to_tsv("21 100 rs1 22 50 rs22 1.0") in (work / "ld/genome.ld").read_text()


def test_listed_ld_computes_d_and_dprime(spark, work):
    europeans = Selector.parse(superpopulations="EUR").select(
        read_panel(spark, work / "panel.tsv")
    )
    calls = CohortCalls.bind(read_vcf(spark, work / "vcf"), europeans)
    pairs_df = listed_ld(
        calls, read_snp_ids(spark, work / "snps.txt"), min_r2=None, dprime=True
    )
    assert pairs_df.sort("bp_b").select("n", "r2", "d", "dprime").collect() == [
        (4, 1, 1 / 4, 1),
        (4, 1, 1 / 4, 1),
        (4, 1, -1 / 4, 1),
        (4, 1 / 2, 1 / 8, 1),
        (4, 0, 0, 0),
        (4, None, 0, None),
        (3, 1, 1 / 4, 1),
        (3, 1, 1 / 4, 1),
        (4, 8 / 11, None, None),
    ]


def test_single_file_pipeline_writes_dprime_report(work):
    run_cli(work, "filter-samples -s EUR @panel.tsv @vcf/chr21.vcf @chr21-filtered.vcf")
    run_cli(work, "update-ids @merges.tsv @chr21-filtered.vcf @chr21-updated.vcf.gz")
    run_cli(work, "calculate-ld --dprime @snps.txt @chr21-updated.vcf.gz @chr21.ld")
    assert (work / "chr21-filtered.vcf").read_text().count("\n") == 11
    assert (work / "chr21.ld").read_text() == to_tsv(DPRIME_REPORT)


def test_dprime_below_one(work):
    # Of 16 haplotypes, 7 carry rs1, 6 carry rs5 and 4 carry both: D' = (16 * 4 - 42) / (9 * 6).
    edited_vcf = FILES["vcf/chr21.vcf"].replace(
        "0|1   0|0   0|0   1|1", "0|0   0|1   0|0   1|1"
    )
    (work / "vcf/chr21.vcf").write_text(to_tsv(edited_vcf))
    run_cli(work, "calculate-ld --dprime --min-r2 0 @snps.txt @vcf/chr21.vcf @all.ld")
    (line,) = (
        line for line in (work / "all.ld").read_text().splitlines() if "rs5" in line
    )
    assert float(line.split("\t")[-1]) == 22 / 54


@pytest.mark.parametrize("source", ["vcf", "store"])
def test_cohort_report_combines_all_inputs_from_vcf_or_store(work, source):
    with (work / "vcf/chrY.vcf").open("a") as file:
        file.write(to_tsv("Y 11 cut"))
    run_cli(work, "ingest @vcf @store")
    output_args = "@out/{stem}-eur.vcf @out/{stem}-new.vcf @out/eur"
    run_cli(
        work,
        f"cohort-report -s EUR --dprime @panel.tsv @merges.tsv @snps.txt @{source} {output_args}",
    )
    assert (work / "out/eur.ld").read_text() == to_tsv(DPRIME_REPORT)
    assert "rs20\t" in (work / "out/chr21-eur.vcf").read_text()
    assert "rs2\t" in (work / "out/chr21-new.vcf").read_text()
    assert (
        to_tsv("3 field_count Y 11 cut")
        in (work / "out/_findings/eur.ld.dropped_lines.tsv").read_text()
    )

    run_cli(
        work,
        f"cohort-report -s EUR @panel.tsv @merges.tsv @snps.txt @vcf/chr21.vcf {output_args}",
    )
    assert {path.name for path in work.glob("out/[!_]*")} == {
        "eur.ld",
        "chr21-eur.vcf",
        "chr21-new.vcf",
    }
    assert (work / "out/eur.ld").read_text() == to_tsv(EUROPEAN_REPORT)


@pytest.mark.parametrize("job", ["filter-samples -p GBR,FIN,CHB,CHS,YRI", "export"])
def test_keeps_short_records_unless_strict_and_reports_dropped_lines(work, job):
    # Inject malformed records: one missing two calls, one with an invalid position, and one truncated.
    with (work / "vcf/chrY.vcf").open("a") as file:
        file.write(to_tsv("Y 20 . A G . . . GT 1 0\nY ? . A G . . . GT 0 0 0 0\nY 30"))
    run_cli(work, f"{job} @panel.tsv @vcf/chrY.vcf @out")
    assert (
        (work / "out/chrY.vcf")
        .read_text()
        .endswith(to_tsv("Y 20 . A G . . . GT 1 . . 0 . . . ."))
    )
    assert (work / "out" / findings.DROPPED_LINES_PATH).read_text() == to_tsv(
        """file_name line_no reason line_text
        chrY.vcf 4 bad_pos Y ? . A G . . . GT 0 0 0 0
        chrY.vcf 5 field_count Y 30"""
    )
    run_cli(work, f"{job} --strict @panel.tsv @vcf/chrY.vcf @out")
    assert "\t20\t" not in (work / "out/chrY.vcf").read_text()
    assert (
        "chrY.vcf\t3\tfield_count"
        in (work / "out" / findings.DROPPED_LINES_PATH).read_text()
    )


def test_analysis_runs_on_ingested_store(spark, work):
    run_cli(work, "ingest @vcf @store")
    input_args = "--panel @panel.tsv --snp-lists @snps.txt --archive @archive.gz @store"
    run_cli(work, f"analyse population_ld_resolved {input_args} @out")
    proxies = {
        row.snp_b for row in spark.read.parquet(f"{work}/out/result-1").collect()
    }
    assert proxies == {"rs1", "rs2", "rs3", "rs4", "rs7", "rs8", "."}


def test_positional_binding_ignores_names_and_rejects_sample_count_mismatch(work):
    run_cli(work, "filter-samples --by-position -p GBR @panel.tsv @vcf @out")
    assert (work / "out/chr22.vcf").read_text().endswith("GT\t0|0\t0|1\n")
    assert (work / "out" / findings.REJECTED_FILES_PATH).read_text() == to_tsv(
        "file_name n_samples\nchrY.vcf 4"
    )
    assert not (work / "out/chrY.vcf").exists()


@pytest.mark.parametrize(
    ("command", "message"),
    [
        ("filter-samples @panel.tsv @vcf @out", "no selector"),
        ("population-ld -p ZZZ @panel.tsv @snps.txt @vcf @out", "selects nobody"),
        (
            "genome-run -s eur @panel.tsv @merges.tsv @snps.txt @vcf @out",
            "selects nobody",
        ),
        (
            "genome-run -s EUR @panel.tsv @absent.tsv @snps.txt @vcf @out",
            "no such input",
        ),
        ("calculate-ld @snps.txt @vcf", "required"),
        ("filter-samples -s EUR @panel.tsv @vcf @out/one.vcf", "several inputs"),
        ("analyse ld_r2 --panel @panel.tsv @vcf @out", "needs snp_lists"),
    ],
)
def test_invalid_arguments_fail_before_writing_output(work, capsys, command, message):
    with pytest.raises(SystemExit):
        run_cli(work, command)
    assert message in capsys.readouterr().err and not (work / "out").exists()


def test_missing_argument_error_includes_argument_name(spark, work):
    with pytest.raises(ValueError, match="missing argument: snp_lists"):
        ld_reports.calculate_ld(spark, None, f"{work}/vcf", f"{work}/out")


def test_interrupted_genome_run_resumes_without_rewriting_completed_files(
    spark, work, monkeypatch
):
    def run_job(**options):
        paths = [
            f"{work}/{name}"
            for name in ("panel.tsv", "merges.tsv", "snps.txt", "vcf", "out")
        ]
        return genome.run_genome(spark, *paths, **options)

    def failing_move(self, source, target, original_move=FileSystem.move):
        if target.endswith(("updated/chr22.vcf", f"ld/{MANIFEST_FILE}")):
            raise InterruptedError
        original_move(self, source, target)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(FileSystem, "move", failing_move)
        run_job(superpopulations="EUR", chromosomes=[1, 21, 22])
    mtimes = {path: path.stat().st_mtime_ns for path in (work / "out").glob("*/*.vcf")}
    with executed_plans(spark) as plans:
        summary = (
            run_job(superpopulations="EUR", chromosomes=[1, 21, 22, 24])
            .sort("chrom")
            .collect()
        )
    assert len(mtimes) == 5 and mtimes == {
        path: path.stat().st_mtime_ns for path in mtimes
    }
    assert {name for name in FILES if "vcf/" in name and name in "".join(plans)} == {
        "vcf/chrY.vcf"
    }
    assert summary == [
        ("1", 0, 0, 0, 0, 0),
        ("21", 9, 9, 1, 7, pytest.approx(5.5 + 8 / 11)),
        ("22", 1, 1, 0, 0, 0),
        ("Y", 1, 1, 0, 0, 0),
    ]
    assert (work / "out/ld/chr21.ld").read_text() == to_tsv(EUROPEAN_REPORT)
    header = to_tsv(f"##fileformat=VCFv4.1\n{VCF_COLUMN_HEADER} N1 N2 N4 N6")
    assert (work / "out/updated/chr21.vcf").read_text().startswith(header)
    with pytest.raises(ValueError, match="other settings"):
        run_job(populations="CHB")


def test_ingest_is_idempotent_across_failures_and_reruns(spark, work, monkeypatch):
    def run_ingest(pattern: str):
        return sorted(
            ingest.ingest_vcf(spark, f"{work}/vcf/{pattern}", f"{work}/store").collect()
        )

    def failing_append(self, name, rows, original_append=Store.append, **options):
        if name == "files":
            raise InterruptedError
        return original_append(self, name, rows, **options)

    # Simulate two corrupt downloads: an empty file and a truncated file with no header.
    truncated_text = "Y 10 rs24 A G 100 PASS . GT 0\nY 20 rs"
    (work / "vcf/empty.vcf").write_text("")
    (work / "vcf/cut [1].vcf").write_text(to_tsv(truncated_text))
    assert run_ingest("chr21*") == [("chr21.vcf", "loaded", 8, 9, 0)]
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "append", failing_append)
        run_ingest("*")
    assert ingest.read_ingested(spark, f"{work}/store").records.count() == 9
    assert run_ingest("*") == [
        ("chr21.vcf", "skipped", 8, 9, 0),
        ("chr22.vcf", "loaded", 8, 1, 0),
        ("chrY.vcf", "loaded", 4, 1, 0),
        ("cut [1].vcf", "rejected", 0, 0, 2),
        ("empty.vcf", "rejected", 0, 0, 0),
    ]
    store_snapshot = contents(work / "store")
    assert [row.status for row in run_ingest("*")] == ["skipped"] * 3 + ["rejected"] * 2
    assert contents(work / "store") == store_snapshot
    (work / "vcf/cut [1].vcf").write_text(
        to_tsv(f"{VCF_COLUMN_HEADER} N1\n{truncated_text}")
    )
    assert run_ingest("cut*") == [("cut [1].vcf", "loaded", 1, 1, 1)]
    records_df = ingest.read_ingested(spark, f"{work}/store").records
    assert records_df.count() == records_df.select("record_id").distinct().count() == 12


def test_validation_and_export(work):
    # Inject bad records: one out of order, one with an invalid call, and one truncated.
    with (work / "vcf/chrY.vcf").open("a") as file:
        file.write(
            to_tsv("Y 5 . A G . . . GT 0 0 0 1\nY 6 . A G . . . GT 2 0 0 0\nY 7")
        )
    run_cli(work, "validate @vcf @checked")
    assert (
        (work / "checked/quarantine.tsv")
        .read_text()
        .endswith(to_tsv("chrY.vcf 5 field_count true Y 7"))
    )
    assert (
        (work / "checked/warnings.tsv")
        .read_text()
        .endswith(to_tsv("chrY.vcf 3 unsorted false\nchrY.vcf 4 bad_call false"))
    )
    run_cli(work, "export --compress @panel.tsv @vcf @sorted")
    exported = gzip.decompress((work / "sorted/chrY.vcf.gz").read_bytes()).decode()
    assert exported.splitlines(keepends=True)[1] == to_tsv(
        "Y 5 . A G . . . GT 0 . . 0 0 . . 1"
    )


def test_ld_by_request_writes_report_or_error_per_request(spark, study, tmp_path):
    pair_counts_df = (
        populations.ld_by_request(spark, study, str(tmp_path))
        .groupBy("request_id")
        .count()
    )
    report_row_counts = {
        path.name: len(path.read_text().splitlines()) - 1
        for path in tmp_path.glob("*.ld")
    }
    assert report_row_counts == {
        f"request{request_id}.ld": count
        for request_id, count in pair_counts_df.collect()
    }
    assert (tmp_path / findings.REQUEST_ERRORS_PATH).read_text() == to_tsv(
        "request_id error\n8 no_selector\n13 no_samples\n18 no_selector"
    )


def test_normalize_reports_is_idempotent(spark, work):
    # Synthetic report with inconsistent whitespace and a deliberately truncated line.
    raw = f"  {REPORT_HEADER} \n\t23  7 rs1 24 9 rs2  nan \r\n\n1 5 a 1 6 b 1e-05\n1 5 cut\n"
    (work / "raw.ld").write_text(raw)
    run_cli(work, "normalize-reports @raw.ld @once")
    run_cli(work, "normalize-reports @once @twice")
    expected = to_tsv(f"{REPORT_HEADER}\nX 7 rs1 Y 9 rs2 nan\n1 5 a 1 6 b 1.0E-5")
    assert (
        (work / "once/raw.ld").read_text()
        == (work / "twice/raw.ld").read_text()
        == expected
    )
    assert (
        (work / "once" / findings.MALFORMED_LINES_PATH)
        .read_text()
        .endswith("raw.ld\t5\t1 5 cut\n")
    )


def test_analysis_accepts_cohort_override(spark, study, tmp_path):
    main(["analyse", "genotype_dosage", "-p", "YRI", study, str(tmp_path)])
    assert {
        len(row.dosages) for row in spark.read.parquet(f"{tmp_path}/result-1").collect()
    } == {6}
