"""Completed chromosomes and files survive an interruption, and a rerun opens only the files it needs."""

import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from coinherit.filesystem import FileSystem
from coinherit.parallel import waves
from coinherit.plans import catch_up, genome, ingest
from coinherit.sources import vcf
from coinherit.sources.splits import Splits
from coinherit.sources.store import Store
from tests.eight_samples import EUROPEAN_REPORT, FILES, REPORT_HEADER, run_cli, to_tsv


@pytest.fixture
def opened(monkeypatch) -> set[str]:
    """Track the names of files in a `vcf` folder whose headers or records are read."""

    def track_reads(files) -> None:
        names.update(file.name for file in files if "/vcf/" in file.parts[0].path)

    names = set()
    scan = Splits.scan
    read_comments = vcf.opening_comments
    monkeypatch.setattr(
        Splits, "scan", lambda self, *args: track_reads(self.files) or scan(self, *args)
    )
    monkeypatch.setattr(
        vcf,
        "opening_comments",
        lambda spark, files: track_reads(files) or read_comments(spark, files),
    )
    return names


def get_modification_times(folder: Path, pattern: str) -> dict[str, int]:
    return {
        str(path.relative_to(folder)): path.stat().st_mtime_ns
        for path in folder.glob(pattern)
    }


def start(job, spark, work: Path, **options):
    inputs = [
        f"{work}/{name}"
        for name in ("panel.tsv", "merges.tsv", "snps.txt", "vcf", "out")
    ]
    summary = job(spark, *inputs, **{"superpopulations": "EUR"} | options)
    return {row.chrom: row[1:] for row in summary.collect()}


def test_waves_respect_limits_and_isolate_failures(spark):
    sizes = dict(zip("abcdefg", [4, 5, 30, 1, 1, 1, 1]))
    completed = []
    assert waves.split_into_waves(sizes, 10, 3) == [
        ["a", "b"],
        ["c"],
        ["d", "e", "f"],
        ["g"],
    ]
    failures = waves.run_with_failure_isolation(
        spark, sizes, lambda wave: completed.extend(wave * (1 // ("b" not in wave)))
    )
    assert [*failures] == ["b"] and sorted(completed) == [*"acdefg"]


def test_interrupted_stage_affects_only_its_chromosome(
    spark, work, monkeypatch, opened
):
    def failing_write(self, stage, callset, write=genome._RunOutput.write):
        if (stage, callset.headers.first().file_name) in failure_points:
            raise InterruptedError
        write(self, stage, callset)

    failure_points = {("filtered", "chr22.vcf"), ("updated", "chrY.vcf")}
    monkeypatch.setattr(waves, "SHARED_BYTES", 1)
    monkeypatch.setattr(genome._RunOutput, "write", failing_write)
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda self, folder: False)
    with pytest.raises(InterruptedError, match="unfinished chromosomes: 22, Y"):
        start(genome.run_genome, spark, work, chromosomes=[21, 22, 24])
    mtimes_before = get_modification_times(work / "out", "*/chr*")
    expected = (
        "filtered/chr21.vcf filtered/chrY.vcf ld/chr21.ld ld/chrY.ld updated/chr21.vcf"
    )
    assert sorted(mtimes_before) == expected.split()
    assert (work / "out/ld/chr21.ld").read_text() == to_tsv(EUROPEAN_REPORT)

    failure_points.clear()
    opened.clear()
    summary = start(
        genome.run_genome, spark, work, chromosomes=[21, 22, 24], in_parts=True
    )
    assert (
        opened == {"chr22.vcf"}
        and mtimes_before.items()
        <= get_modification_times(work / "out", "*/chr*").items()
    )
    assert summary["22"] == summary["Y"] == (1, 1, 0, 0, 0)


@pytest.mark.parametrize(
    ("job", "options"),
    [(genome.run_genome, {"chromosomes": [1, 21, 22]}), (catch_up.catch_up, {})],
)
def test_each_wave_broadcasts_only_its_own_merges(
    spark, work, monkeypatch, job, options
):
    def run_job(output: Path) -> tuple[list, dict[str, str]]:
        inputs = [
            f"{work}/{name}" for name in ("panel.tsv", "merges.tsv", "snps.txt", "vcf")
        ]
        summary = sorted(
            job(
                spark, *inputs, str(output), superpopulations="EUR", **options
            ).collect()
        )
        paths = [*output.glob("chr*"), *output.glob("[!_]*/chr*")]
        return summary, {
            str(path.relative_to(output)): path.read_text() for path in paths
        }

    def spy_broadcast(df, broadcast=F.broadcast):
        broadcast_row_counts.append(df.count())
        return broadcast(df)

    extra_merges = [
        "rs22 rs404",
        "rs22 rs404",
        "rs22 rs23",
        ". rs1",
        *(f"rs{i} rs1" for i in range(1000, 1500)),
    ]
    (work / "merges.tsv").write_text(
        to_tsv("\n".join([FILES["merges.tsv"], *extra_merges]))
    )
    summary, files = run_job(work / "together")
    assert "22\t50\trs404\t22\t50\trs23\t1.0\n" * 2 in "".join(files.values())

    broadcast_row_counts = []
    monkeypatch.setattr(waves, "SHARED_BYTES", 1)
    monkeypatch.setattr(F, "broadcast", spy_broadcast)
    assert run_job(work / "apart") == (summary, files)
    assert 0 < max(broadcast_row_counts) <= 3


def test_genome_run_from_store_combines_files_per_chromosome(spark, work):
    (work / "vcf/more.vcf").write_text(
        "##source=later\n" + to_tsv(FILES["vcf/chr21.vcf"])
    )
    run_cli(work, "ingest @vcf @store")
    for source in ("vcf", "store"):
        inputs = f"@panel.tsv @merges.tsv @snps.txt @{source}"
        run_cli(work, f"genome-run -s EUR --chromosomes 21 {inputs} @{source}-out")
    combined = (work / "vcf-out/updated/chr21.vcf").read_text()
    assert combined == (work / "store-out/updated/chr21.vcf").read_text()
    assert (
        combined.startswith("##fileformat=VCFv4.1\n##source=later\n#CHROM")
        and combined.count("\n") == 21
    )


def test_resumed_ingest_skips_files_from_completed_waves(
    spark, work, monkeypatch, opened
):
    def failing_append(self, name, df, append=Store.append, **options):
        if self.version == 2 and name == "files":
            raise InterruptedError
        return append(self, name, df, **options)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "append", failing_append)
        run_cli(work, "ingest --wave-bytes 1 @vcf @store")
    opened.clear()
    assert sorted(ingest.ingest_vcf(spark, work / "vcf", work / "store").collect()) == [
        ("chr21.vcf", "skipped", 8, 9, 0),
        ("chr22.vcf", "skipped", 8, 1, 0),
        ("chrY.vcf", "loaded", 4, 1, 0),
    ]
    ids = [
        row.record_id
        for row in ingest.read_ingested(spark, work / "store").records.collect()
    ]
    assert opened == {"chrY.vcf"} and len(ids) == len(set(ids)) == 11


def test_cached_chromosome_map_prunes_unrelated_files(spark, work, opened):
    assert sorted(
        ingest.map_chromosomes(spark, work / "vcf", f"{work}/map.json").collect()
    ) == [
        ("chr21.vcf", "21", 9, 100, 900),
        ("chr22.vcf", "22", 1, 50, 50),
        ("chrY.vcf", "Y", 1, 10, 10),
    ]
    opened.clear()
    run_cli(
        work,
        "filter-samples -s EUR --chromosomes 24 --chromosome-map @map.json @panel.tsv @vcf @out",
    )
    assert opened == {path.name for path in work.glob("out/*.vcf")} == {"chrY.vcf"}

    with (work / "vcf/chr21.vcf").open("a") as file:
        file.write(to_tsv("Y 7 . A G . . . GT 1\nMT 8 . A G . . . GT 1"))
    run_cli(
        work,
        "update-ids --chromosomes Y --chromosome-map @map.json @merges.tsv @vcf @out",
    )
    assert opened == {"chrY.vcf", "chr21.vcf"}
    assert (work / "out/chr21.vcf").read_text().splitlines(True)[2:] == [
        to_tsv("Y 7 . A G . . . GT 1")
    ]
    assert (
        ingest.map_chromosomes(spark, work / "vcf", f"{work}/map.json", ["MT"]).count()
        == 1
    )


def test_ld_on_text_decodes_only_files_with_candidate_pairs(work, monkeypatch):
    def spy_callset(self, *args, callset=vcf.VcfFiles.callset):
        decoded_files.extend(file.name for file in self.files)
        return callset(self, *args)

    decoded_files = []
    monkeypatch.setattr(vcf.VcfFiles, "callset", spy_callset)
    run_cli(
        work,
        "population-ld -s EUR --chromosomes 21,22 --merges @merges.tsv @panel.tsv @snps.txt @vcf @ld",
    )
    assert decoded_files == ["chr21.vcf"]
    assert {path.name: path.read_text() for path in work.glob("ld/*.ld")} == {
        "chr21.ld": to_tsv(EUROPEAN_REPORT),
        "chr22.ld": to_tsv(REPORT_HEADER),
    }


def test_catch_up_processes_each_chromosome_independently(
    spark, work, monkeypatch, opened
):
    monkeypatch.setattr(FileSystem, "can_concatenate", lambda self, folder: False)
    first_run = start(catch_up.catch_up, spark, work)
    assert first_run["21"] == (1, "built", 7, pytest.approx(5.5 + 8 / 11))
    assert (first_run["22"], first_run["1"], len(first_run)) == (
        (1, "built", 0, 0),
        (0, "absent", None, None),
        24,
    )
    assert (work / "out/chr21-ld.ld").read_text() == to_tsv(EUROPEAN_REPORT)
    before = get_modification_times(work / "out", "*.ld")

    # Synthetic input files: one with no header, one with a truncated gzip stream, and one that is valid.
    (work / "vcf/b_chr21.vcf").write_text(to_tsv("21 5 . A G . . . GT 0"))
    (work / "vcf/b_chrX.vcf.gz").write_bytes(
        gzip.compress(to_tsv(FILES["vcf/chr21.vcf"]).encode())[:-40]
    )
    (work / "vcf/b_chr22.vcf").write_text(
        to_tsv(FILES["vcf/chr22.vcf.gz"].replace("rs22", "rs1"))
    )
    opened.clear()
    spark.sparkContext.setLogLevel("OFF")
    second_run = start(catch_up.catch_up, spark, work)
    spark.sparkContext.setLogLevel("ERROR")
    assert second_run["21"] == (2, "failed", *first_run["21"][2:]) and second_run[
        "X"
    ] == (1, "failed", None, None)
    assert (second_run["22"], second_run["Y"]) == (
        (2, "built", 2, 2),
        (1, "kept", 0, 0),
    ) and "chrY.vcf" not in opened
    assert {
        name
        for name, _ in get_modification_times(work / "out", "*.ld").items()
        - before.items()
    } == {"chr22-ld.ld"}
    assert (work / "out" / catch_up.FAILED_CHROMOSOMES_PATH).read_text() == to_tsv(
        "chrom file_name reason\n21 b_chr21.vcf no_header\nX b_chrX.vcf unreadable"
    )


def test_catch_up_resumes_after_interruption_and_rebuilds_on_cohort_change(
    spark, work, monkeypatch
):
    def failing_publish(self, pairs, chroms, publish=catch_up._ReportCache.publish):
        if "22" in chroms:
            raise InterruptedError
        publish(self, pairs, chroms)

    def run_and_get_statuses(**options) -> list[str]:
        summary = start(catch_up.catch_up, spark, work, **options)
        return [summary[chrom][1] for chrom in ("21", "22", "Y")]

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(waves, "SHARED_BYTES", 1)
        patch.setattr(catch_up._ReportCache, "publish", failing_publish)
        run_and_get_statuses()
    assert run_and_get_statuses() == ["kept", "built", "kept"]
    assert run_and_get_statuses(superpopulations="EAS") == ["built"] * 3
