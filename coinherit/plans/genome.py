"""End-to-end file-based pipeline that persists the output of every stage."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinherit.callset import CallSet, column_lines, header_lines, with_column_lines
from coinherit.filesystem import FileSystem, escape_glob
from coinherit.functions.genome import CHROMOSOMES
from coinherit.operators.cohorts import Selector, collect_cohort
from coinherit.operators.genotypes import CohortCalls, subset_samples
from coinherit.operators.identifiers import flag_listed_ids, matching_merges
from coinherit.operators.ld import MIN_R2, updated_ld
from coinherit.operators.patches import patch_ids
from coinherit.parallel.batches import create_local_dataframe
from coinherit.parallel.scratch import run_concurrently, materialize
from coinherit.parallel.waves import run_with_failure_isolation
from coinherit.plans.findings import (
    DROPPED_LINES_PATH,
    REPORT_SUFFIX,
    get_named_findings_path,
    write_dropped_lines,
    run_and_report_dropped,
)
from coinherit.plans.inputs import (
    Choice,
    Loaded,
    open_source,
    open_for_rewrite,
    require_arguments,
)
from coinherit.plans.ld_reports import CHROMOSOME_REPORT_PATTERN, write_pairs
from coinherit.sources.chromosome_map import (
    find_chromosome_extents,
    restrict_to_extents,
)
from coinherit.sources.listing import Paths, list_files, stored_name
from coinherit.sources.merges import read_merge_table
from coinherit.sources.outputs import OutputFolder
from coinherit.sources.panel import read_panel
from coinherit.sources.reports import read_reports, parse_report_rows
from coinherit.sources.snp_lists import read_snp_ids
from coinherit.sources.splits import Splits
from coinherit.sources.text import scan_files
from coinherit.sources.vcf import VcfFiles, write_vcf

FILTERED = "filtered"
UPDATED = "updated"
REPORTS = "ld"

_CHROMOSOME_VCF_PATTERN = "chr%s.vcf"
_CALL_BYTES = len("0|0\t")


def run_genome(
    spark: SparkSession,
    panel: str,
    merges: Paths,
    snp_lists: Paths,
    variants: Paths,
    output: str,
    populations: str | None = None,
    superpopulations: str | None = None,
    chromosomes: Iterable[int | str] = CHROMOSOMES,
    min_r2: float = MIN_R2,
    chromosome_map: str | None = None,
    in_parts: bool = False,
) -> DataFrame:
    """Filter samples, update IDs and compute LD, writing one file per stage and chromosome.

    Writes `filtered/chr<N>.vcf`, `updated/chr<N>.vcf` and `ld/chr<N>.ld` under `output`. Chromosomes are
    processed concurrently, and each file is published as soon as it is complete. If a chromosome fails,
    the others finish before its error is raised. A rerun writes only the missing files and reads only
    the byte ranges of their chromosomes. Those ranges are cached in `chromosome_map`, which is stored in
    `output` by default. Invalid input lines are reported under `filtered/_findings`.

    With `in_parts`, each VCF is left as a folder of part files if the file system cannot concatenate them.

    Returns one row per chromosome, computed from the output files: `n_filtered`, `n_updated`, `n_index`,
    `n_pairs` and `r2_sum`.
    """
    selector = Selector.parse(populations, superpopulations)
    inputs = {
        "panel": panel,
        "merges": merges,
        "snp_lists": snp_lists,
        "variants": variants,
    }
    require_arguments(**inputs, output=output)
    source, merges, snp_ids, (cohort, sample_names) = run_concurrently(
        spark,
        lambda: open_source(spark, variants),
        lambda: read_merge_table(spark, inputs["merges"]),
        lambda: read_snp_ids(spark, snp_lists),
        lambda: read_cohort(spark, panel, selector),
    )
    selection = Choice.of(chromosomes, output, chromosome_map)
    run = _RunOutput(spark, output, selection.chroms, whole=not in_parts)
    run.claim(
        inputs
        | {"level": selector.level, "codes": sorted(selector.codes), "min_r2": min_r2}
    )
    chrom_sources = _ChromosomeSources(
        source,
        replace(selection, chroms=run.unfinished(FILTERED)),
        f"{output}/{FILTERED}",
    )
    ids_by_wave = {}

    def process_wave(wave: list[str]) -> None:
        """Run the pending stages for a batch of chromosomes.

        Later stages read the filtered files back, so a restart follows the same code path as a first run.
        """
        headers = None
        if to_filter := run.unfinished(FILTERED, wave):
            filtered = chrom_sources.filtered(to_filter, cohort, sample_names)
            run.write(FILTERED, filtered)
            headers = filtered.headers if to_filter == wave else None
        filtered_files = VcfFiles(
            Splits.of(spark, list_files(spark, run.patterns(FILTERED, wave))),
            True,
            headers,
        )
        variant_ids = _materialize_ids(spark, run.patterns(FILTERED, wave))
        matched_merges = matching_merges(merges, variant_ids)

        def write_updated_vcfs() -> None:
            if chroms := run.unfinished(UPDATED, wave):
                run.write(
                    UPDATED,
                    patch_ids(
                        filtered_files.only(_vcf_names(chroms)).callset(),
                        matched_merges,
                    ),
                )

        def write_ld_reports() -> None:
            if chroms := run.unfinished(REPORTS, wave):
                callset = replace(
                    filtered_files.only(_vcf_names(chroms)).callset(),
                    census=variant_ids,
                )
                chroms_df = create_local_dataframe(spark, "chrom string", chrom=chroms)
                pairs = updated_ld(
                    CohortCalls.bind(callset, cohort), snp_ids, matched_merges, min_r2
                )
                write_pairs(pairs, chroms_df, f"{output}/{REPORTS}", keep_others=True)

        run_concurrently(spark, write_updated_vcfs, write_ld_reports)
        ids_by_wave[tuple(wave)] = variant_ids

    pending = {
        chrom
        for stage in (FILTERED, UPDATED, REPORTS)
        for chrom in run.unfinished(stage)
    }
    sizes = (
        run.filtered_bytes(sorted(pending.difference(chrom_sources.sizes)))
        | chrom_sources.sizes
    )
    failures = run_with_failure_isolation(spark, sizes, process_wave)
    for error in failures.values():
        error.add_note(
            f"unfinished chromosomes: {', '.join(failures)}; all others are complete"
        )
        raise error
    return run.summary(snp_ids, ids_by_wave)


def read_cohort(
    spark: SparkSession, panel: str, selector: Selector
) -> tuple[DataFrame, list[str]]:
    """Return the selected panel rows and their ordered sample names. Raise `ValueError` if none match."""
    cohort = selector.select(read_panel(spark, panel))
    if not (sample_names := collect_cohort(cohort)["sample_name"].to_pylist()):
        raise ValueError(f"the selector {','.join(selector.codes)} selects nobody")
    return cohort, sample_names


def cohort_report(
    spark: SparkSession,
    panel: str,
    merges: Paths,
    snp_lists: Paths,
    variants: Paths,
    filtered: str,
    updated: str,
    report: str,
    populations: str | None = None,
    superpopulations: str | None = None,
    min_r2: float = MIN_R2,
    dprime: bool = False,
) -> DataFrame:
    """Filter samples, update IDs and write a single LD report, `report`.ld, covering all inputs.

    `variants` may be VCF files or a store ingested from them. Both give the same result: lines that do
    not match their column header are dropped and reported in `DROPPED_LINES_PATH`. `filtered` and
    `updated` are the output path patterns for each input's two VCFs, such as `out/{stem}-filtered.vcf`.
    Returns the rows read back from the report.
    """
    selector = Selector.parse(populations, superpopulations)
    report_path = f"{report}{REPORT_SUFFIX}"
    require_arguments(
        panel=panel, merges=merges, snp_lists=snp_lists, variants=variants
    )
    require_arguments(filtered=filtered, updated=updated, report=report)
    merges = read_merge_table(spark, merges)
    snp_ids = read_snp_ids(spark, snp_lists)
    cohort = selector.select(read_panel(spark, panel))
    subset = subset_samples(
        open_for_rewrite(spark, variants, strict=True).sectioned(), cohort
    )
    files = [
        replace(list_files(spark, escape_glob(path))[0], name=name)
        for name, path in write_vcf(subset, filtered).items()
    ]
    filtered_callset = VcfFiles(
        Splits.of(spark, files), True, materialize(subset.headers)
    ).callset()
    variant_ids = _materialize_ids(
        spark, [escape_glob(part.path) for file in files for part in file.parts]
    )
    matched_merges = matching_merges(merges, variant_ids)

    def write_ld_report() -> None:
        calls = CohortCalls.bind(replace(filtered_callset, census=variant_ids), cohort)
        write_pairs(
            updated_ld(calls, snp_ids, matched_merges, min_r2, dprime),
            filtered_callset.records,
            report_path,
        )

    def write_updated_vcfs() -> None:
        write_vcf(patch_ids(filtered_callset, matched_merges), updated)

    run_concurrently(
        spark,
        write_ld_report,
        lambda: run_and_report_dropped(subset, report_path, write_updated_vcfs),
    )
    return read_reports(spark, escape_glob(report_path), dprime)


def _scan_ids(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Read `chrom`, `pos` and `snp_id` from VCFs written by a job, whose lines need no validation."""
    return (
        scan_files(spark, patterns)
        .where("NOT startswith(line_text, '#')")
        .selectExpr(r"split(substring_index(line_text, '\t', 3), '\t') AS fields")
        .selectExpr(
            "fields[0] AS chrom", "get(fields, 1) AS pos", "get(fields, 2) AS snp_id"
        )
    )


def _materialize_ids(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Materialize `chrom` and `snp_id` so that steps that need no genotype calls avoid rescanning the VCFs."""
    return materialize(_scan_ids(spark, patterns).drop("pos"))


def _vcf_names(chroms: Iterable[str]) -> list[str]:
    return [_CHROMOSOME_VCF_PATTERN % chrom for chrom in chroms]


def _vcf_name_column() -> Column:
    return F.concat(F.lit("chr"), "chrom", F.lit(".vcf"))


class _ChromosomeSources:
    """Tracks the input files and estimated size in bytes (`sizes`) of each selected chromosome."""

    def __init__(self, source: VcfFiles | Loaded, selection: Choice, findings_dir: str):
        self._source = source
        self._holdings = []
        self._mapped = []
        if selection.chroms and isinstance(source, Loaded):
            self._holdings = self._count(
                source.on(selection.chroms).callset, findings_dir
            )
        elif selection.chroms:

            def report_dropped_lines(wave: VcfFiles) -> None:
                path = get_named_findings_path(
                    findings_dir, stored_name(wave.files[0].name), DROPPED_LINES_PATH
                )
                # Numbering invalid lines requires counting all lines, so skip it when the files are valid.
                is_valid = wave.outline.where("reason IS NOT NULL").isEmpty()
                write_dropped_lines(
                    wave.spark, None if is_valid else wave.dropped(), path
                )

            self._mapped = find_chromosome_extents(
                source, selection.map_path, selection.chroms, report_dropped_lines
            )
            self._holdings = [
                (extent.file_name, extent.chrom, extent.n_bytes)
                for extent in self._mapped
            ]
        self.sizes = dict.fromkeys(selection.chroms, 0)
        for _, chrom, n_bytes in self._holdings:
            self.sizes[chrom] += n_bytes

    @staticmethod
    def _count(callset: CallSet, findings_dir: str) -> list[tuple[str, str, int]]:
        counts = callset.records.groupBy("file_name", "chrom").count()
        estimated_sizes = counts.join(
            column_lines(callset.headers), "file_name", "left"
        ).selectExpr(
            "file_name", "chrom", f"count * coalesce(n_fields, 1) * {_CALL_BYTES}"
        )
        return run_and_report_dropped(callset, findings_dir, estimated_sizes.collect)

    def filtered(
        self, chroms: list[str], cohort: DataFrame, sample_names: list[str]
    ) -> CallSet:
        """Return the cohort's calls as one file per chromosome, with the merged meta lines of its inputs."""
        spark = cohort.sparkSession
        file_chroms = [row for row in self._holdings if row[1] in chroms]
        columns = {
            "file_name": [row[0] for row in file_chroms],
            "chrom": [row[1] for row in file_chroms],
        }
        if isinstance(self._source, Loaded):
            callset = self._source.on(chroms).to_write("chrom")
        else:
            pruned_source = restrict_to_extents(
                self._source,
                (extent for extent in self._mapped if extent.chrom in chroms),
            )
            callset = pruned_source.callset(chroms)

        def merge_headers() -> DataFrame:
            line_no = F.row_number().over(
                Window.partitionBy("chrom").orderBy("first_seen")
            )
            meta_lines = (
                header_lines(callset.headers)
                .where("is_meta")
                .join(
                    create_local_dataframe(
                        spark, "file_name string, chrom string", **columns
                    ),
                    "file_name",
                )
                .repartition("chrom")
                .groupBy("chrom", "line_text")
                .agg(F.expr("min(struct(file_name, line_no)) AS first_seen"))
                .select(
                    _vcf_name_column().alias("file_name"),
                    line_no.alias("line_no"),
                    "line_text",
                )
            )
            files = create_local_dataframe(
                spark, "file_name string", file_name=_vcf_names(chroms)
            ).coalesce(1)
            return materialize(with_column_lines(meta_lines, files, sample_names))

        subset, headers = run_concurrently(
            spark, lambda: subset_samples(callset.sectioned(), cohort), merge_headers
        )
        merged_records = subset.records.withColumn("file_name", _vcf_name_column())
        return subset.with_records(merged_records, in_place=True).with_headers(headers)


class _RunOutput:
    """Manages the output folder of a pipeline run."""

    def __init__(
        self, spark: SparkSession, folder: str, chroms: list[str], whole: bool
    ):
        self._spark = spark
        self._folder = folder
        self._chroms = chroms
        self._whole = whole
        self._files = FileSystem(spark, folder)

    def claim(self, settings: dict) -> None:
        """Save the run's settings, or verify that they match those of the run already in the folder."""
        path = f"{self._folder}/_settings.json"
        settings_json = json.dumps(settings, default=str, indent=1)
        if not self._files.exists(path):
            self._files.publish(path, settings_json)
        elif self._files.read(path) != settings_json:
            raise ValueError(
                f"{self._folder} holds a run with other settings; see {path}"
            )
        for stage in (FILTERED, UPDATED, REPORTS):
            OutputFolder(self._files, f"{self._folder}/{stage}").settle()

    def _paths(self, stage: str, chroms: Sequence[str]) -> list[str]:
        pattern = (
            CHROMOSOME_REPORT_PATTERN if stage == REPORTS else _CHROMOSOME_VCF_PATTERN
        )
        folder = OutputFolder(self._files, f"{self._folder}/{stage}")
        return [folder.locate(stored_name(pattern % chrom)) for chrom in chroms]

    def patterns(self, stage: str, chroms: Sequence[str]) -> list[str]:
        return [*map(escape_glob, self._paths(stage, chroms))]

    def unfinished(self, stage: str, chroms: Sequence[str] | None = None) -> list[str]:
        chroms = self._chroms if chroms is None else chroms
        chrom_paths = zip(chroms, self._paths(stage, chroms))
        return [chrom for chrom, path in chrom_paths if not self._files.exists(path)]

    def filtered_bytes(self, chroms: Sequence[str]) -> dict[str, int]:
        return dict(zip(chroms, map(self._files.size, self._paths(FILTERED, chroms))))

    def write(self, stage: str, callset: CallSet) -> None:
        write_vcf(
            callset, f"{self._folder}/{stage}", keep_others=True, whole=self._whole
        )

    def summary(
        self, snp_ids: DataFrame, ids_by_wave: Mapping[tuple[str, ...], DataFrame]
    ) -> DataFrame:
        """Compute per-chromosome counts from the output files.

        `ids_by_wave` holds the IDs already read from filtered files, so those files are not rescanned.
        """
        unscanned_chroms = [
            chrom
            for chrom in self._chroms
            if not any(chrom in wave for wave in ids_by_wave)
        ]
        remaining_ids = _scan_ids(
            self._spark, self.patterns(FILTERED, unscanned_chroms)
        ).drop("pos")
        filtered_ids = reduce(
            lambda acc, df: acc.union(df), ids_by_wave.values(), remaining_ids
        )
        updated_ids = _scan_ids(self._spark, self.patterns(UPDATED, self._chroms))
        flagged_ids = flag_listed_ids(updated_ids, snp_ids, "is_index", "pos")
        pairs = parse_report_rows(
            scan_files(self._spark, self.patterns(REPORTS, self._chroms))
        )
        agg_exprs = (
            f"count_if(stage = '{FILTERED}') AS n_filtered",
            f"count_if(stage = '{UPDATED}') AS n_updated",
            "count_if(is_index) AS n_index",
            "count(r2) AS n_pairs",
            "coalesce(sum(r2), 0) AS r2_sum",
        )
        return (
            create_local_dataframe(self._spark, "chrom string", chrom=self._chroms)
            .unionByName(
                filtered_ids.withColumn("stage", F.lit(FILTERED)),
                allowMissingColumns=True,
            )
            .unionByName(
                flagged_ids.withColumn("stage", F.lit(UPDATED)),
                allowMissingColumns=True,
            )
            .unionByName(
                pairs.selectExpr("chr_a AS chrom", "r2"), allowMissingColumns=True
            )
            .groupBy("chrom")
            .agg(*map(F.expr, agg_exprs))
        )
