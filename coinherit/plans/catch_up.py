"""Incrementally refresh one LD report per chromosome as VCF files arrive."""

import hashlib
import json
from collections import defaultdict

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.filesystem import FileSystem, escape_glob
from coinherit.functions.genome import CHROMOSOMES
from coinherit.operators.cohorts import Selector
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.identifiers import matching_merges
from coinherit.operators.ld import MIN_R2, updated_ld
from coinherit.parallel.batches import create_local_dataframe
from coinherit.parallel.waves import run_with_failure_isolation
from coinherit.plans.genome import read_cohort
from coinherit.plans.inputs import require_arguments
from coinherit.plans.ld_reports import write_pairs
from coinherit.sources.listing import Paths, TextFile, list_files
from coinherit.sources.merges import read_merge_table
from coinherit.sources.outputs import OutputFolder
from coinherit.sources.reports import parse_report_rows
from coinherit.sources.snp_lists import read_snp_ids
from coinherit.sources.text import scan_files
from coinherit.sources.vcf import VcfFiles

REPORT_NAME_PATTERN = "chr%s-ld.ld"
FAILED_CHROMOSOMES_PATH = "_findings/failed_chromosomes.tsv"

# File name suffix that identifies a chromosome's VCF files.
_CHROMOSOME_VCF_PATTERN = "chr%s.vcf"


class InvalidFilesError(ValueError):
    """Raised when some of a chromosome's files are unusable. `faults` maps each file name to the reason."""

    def __init__(self, faults: dict[str, str]):
        super().__init__(
            ", ".join(f"{name}: {reason}" for name, reason in faults.items())
        )
        self.faults = faults


def catch_up(
    spark: SparkSession,
    panel: str,
    merges: Paths,
    snp_lists: Paths,
    paths: Paths,
    output: str,
    populations: str | None = None,
    superpopulations: str | None = None,
    min_r2: float = MIN_R2,
) -> DataFrame:
    """Bring each chromosome's LD report up to date with the VCF files that have arrived for it.

    The inputs for chromosome N are the files whose names end in `chr<N>.vcf`, optionally gzipped. Its report
    is the single file `chr<N>-ld.ld` in `output`, computed from their valid records on that chromosome, for the
    selected samples and with IDs updated by one hop in the merge table. Chromosomes run concurrently and each
    report is published on completion, so an interrupted run resumes with the remaining ones. Returns one row
    per chromosome with `n_files`, the report's `n_pairs` and `r2_sum` (null without a report), and a `status`:

    - `absent`: the chromosome has no input files.
    - `failed`: a file has no column header line or is unreadable. It is listed in `FAILED_CHROMOSOMES_PATH`,
      and any existing report is preserved.
    - `kept`: the report was built from exactly these files and settings, and is left unchanged.
    - `built`: the report was created or rebuilt.

    Errors not caused by an input file are raised after the other chromosomes have finished.
    """
    selector = Selector.parse(populations, superpopulations)
    require_arguments(
        panel=panel, merges=merges, snp_lists=snp_lists, paths=paths, output=output
    )
    source = VcfFiles.open(spark, paths)
    chrom_files = defaultdict(list)
    for file in source.files:
        for chrom in filter(
            lambda chrom: file.name.endswith(_CHROMOSOME_VCF_PATTERN % chrom),
            CHROMOSOMES,
        ):
            chrom_files[chrom].append(file)
    input_versions = [
        _get_file_versions(list_files(spark, path))
        for path in (panel, merges, snp_lists)
    ]
    cache = _ReportCache(
        spark,
        str(output),
        chrom_files,
        [selector.level, sorted(selector.codes), min_r2, input_versions],
    )
    cohort, _ = read_cohort(spark, panel, selector)
    merges, snp_ids = read_merge_table(spark, merges), read_snp_ids(spark, snp_lists)
    failures = {}

    def build_reports(wave: list[str]) -> None:
        wave_source = source.only(
            [file.name for chrom in wave for file in chrom_files[chrom]]
        )
        headerless = set(wave_source.headless())
        for chrom in wave:
            if faults := {
                file.name: "no_header"
                for file in chrom_files[chrom]
                if file.name in headerless
            }:
                failures[chrom] = InvalidFilesError(faults)
        if chroms := [
            chrom
            for chrom in wave
            if chrom not in failures and not cache.is_current(chrom)
        ]:
            callset = wave_source.only(
                [file.name for chrom in chroms for file in chrom_files[chrom]]
            ).callset(chroms)
            matches_file_chrom = F.endswith(
                "file_name", F.format_string(_CHROMOSOME_VCF_PATTERN, "chrom")
            )
            calls = CohortCalls.bind(callset, cohort).where(matches_file_chrom)
            wave_merges = (
                merges
                if len(wave) == len(pending_sizes)
                else matching_merges(merges, calls.ids)
            )
            cache.publish(updated_ld(calls, snp_ids, wave_merges, min_r2), chroms)

    pending_sizes = {
        chrom: sum(file.size for file in chrom_files[chrom])
        for chrom in chrom_files
        if not cache.is_current(chrom)
    }
    for chrom, error in run_with_failure_isolation(
        spark, pending_sizes, build_reports
    ).items():
        unreadable = {
            file.name: "unreadable"
            for file in chrom_files[chrom]
            if not _can_read(source, file)
        }
        failures[chrom] = InvalidFilesError(unreadable) if unreadable else error
    cache.list_failures(failures)
    for error in failures.values():
        if not isinstance(error, InvalidFilesError):
            raise error
    status = dict.fromkeys(CHROMOSOMES, "absent") | dict.fromkeys(chrom_files, "kept")
    return cache.summary(
        status
        | dict.fromkeys(pending_sizes, "built")
        | dict.fromkeys(failures, "failed")
    )


def _get_file_versions(files: list[TextFile]) -> list[tuple[str, str]]:
    return sorted((file.name, file.version) for file in files)


def _can_read(source: VcfFiles, file: TextFile) -> bool:
    lines_df = source.splits.only([file.name]).scan()
    return not run_with_failure_isolation(
        source.spark, {file.name: file.size}, lambda _: lines_df.count()
    )


class _ReportCache:
    """A folder of cached reports, each with a sidecar digest of its file metadata, input versions and settings."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        chrom_files: dict[str, list[TextFile]],
        settings: list,
    ):
        self._spark = spark
        self._folder = folder
        self._owned = chrom_files
        self._settings = settings
        self._files = FileSystem(spark, folder)
        OutputFolder(self._files, folder).settle()

    def _report(self, chrom: str) -> str:
        return f"{self._folder}/{REPORT_NAME_PATTERN % chrom}"

    def _receipt(self, chrom: str) -> str:
        return f"{self._folder}/_receipts/{REPORT_NAME_PATTERN % chrom}.sha256"

    def _digest(self, chrom: str) -> str:
        report_metadata = [
            (entry.size, entry.modified)
            for entry in self._files.walk(self._report(chrom))
        ]
        payload = json.dumps(
            [self._settings, _get_file_versions(self._owned[chrom]), report_metadata]
        )
        return hashlib.sha256(payload.encode()).hexdigest()

    def is_current(self, chrom: str) -> bool:
        exists = self._files.exists(self._report(chrom)) and self._files.exists(
            self._receipt(chrom)
        )
        return exists and self._files.read(self._receipt(chrom)) == self._digest(chrom)

    def publish(self, pairs_df: DataFrame, chroms: list[str]) -> None:
        chroms_df = create_local_dataframe(self._spark, "chrom string", chrom=chroms)
        write_pairs(
            pairs_df, chroms_df, self._folder, REPORT_NAME_PATTERN, keep_others=True
        )
        for chrom in chroms:
            self._files.publish(self._receipt(chrom), self._digest(chrom))

    def list_failures(self, failures: dict[str, Exception]) -> None:
        rows = [("chrom", "file_name", "reason")]
        for chrom in filter(failures.__contains__, CHROMOSOMES):
            faults = getattr(
                failures[chrom], "faults", {"": type(failures[chrom]).__name__}
            )
            rows += [(chrom, *fault) for fault in faults.items()]
        text = "".join("\t".join(row) + "\n" for row in rows)
        self._files.publish(f"{self._folder}/{FAILED_CHROMOSOMES_PATH}", text)

    def summary(self, status: dict[str, str]) -> DataFrame:
        """Summarize each chromosome. Totals are collected eagerly because the next run may overwrite the reports."""
        reported_chroms = [
            chrom for chrom in status if self._files.exists(self._report(chrom))
        ]
        pairs_df = parse_report_rows(
            scan_files(
                self._spark,
                [escape_glob(self._report(chrom)) for chrom in reported_chroms],
            )
        )
        totals = dict.fromkeys(status, (None, None)) | dict.fromkeys(
            reported_chroms, (0, 0.0)
        )
        totals_df = pairs_df.groupBy("chr_a").agg(F.count("*"), F.sum("r2"))
        totals |= {chrom: metrics for chrom, *metrics in totals_df.collect()}
        return create_local_dataframe(
            self._spark,
            "chrom string, n_files bigint, status string, n_pairs bigint, r2_sum double",
            chrom=[*status],
            n_files=[len(self._owned.get(chrom, [])) for chrom in status],
            status=[*status.values()],
            n_pairs=[totals[chrom][0] for chrom in status],
            r2_sum=[totals[chrom][1] for chrom in status],
        )
