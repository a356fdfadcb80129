"""Helpers for opening job inputs, which may be given as paths or as already loaded data."""

import os
from collections.abc import Iterable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import (
    REJECTED_LINE_COLUMNS,
    CallSet,
    column_lines,
    with_call_text,
    with_column_lines,
)
from coinherit.filesystem import FileSystem
from coinherit.functions.genome import parse_chromosome
from coinherit.operators.cohorts import select_chromosomes
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import materialize
from coinherit.parallel.sections import assign_sections_by_partition
from coinherit.parallel.sessions import (
    rebind_to_session,
    compute_split_bytes,
    with_fixed_splits,
)
from coinherit.plans.findings import get_output_folder
from coinherit.plans.ingest import is_ingested, read_ingested
from coinherit.sources.chromosome_map import (
    MAP_NAME,
    find_chromosome_extents,
    restrict_to_extents,
)
from coinherit.sources.listing import Paths
from coinherit.sources.merges import read_merge_table
from coinherit.sources.panel import read_panel
from coinherit.sources.snp_lists import read_snp_ids
from coinherit.sources.splits import COMPRESSION
from coinherit.sources.vcf import VcfFiles
from coinherit.sources.vcf_lines import format_record_line
from coinherit.study import Study

VariantSource = Paths | CallSet
TableSource = Paths | DataFrame


def require_arguments(**arguments) -> None:
    """Fail fast with a `ValueError` if any argument is missing or empty."""
    missing = [name for name, value in arguments.items() if value in (None, "", [])]
    if missing:
        raise ValueError(f"missing argument: {', '.join(missing)}")


@dataclass(frozen=True)
class Choice:
    """The chromosomes selected for a job, and the path of the chromosome map for its text files."""

    chroms: list[str]
    map_path: str

    @classmethod
    def of(
        cls, chromosomes: Iterable[int | str] | None, output: str, map_path: str | None
    ) -> "Choice | None":
        """Parse `chromosomes`, accepting 23 and 24 for X and Y. The map defaults to the output folder."""
        if chromosomes is None:
            return None
        chroms = list(dict.fromkeys(map(parse_chromosome, chromosomes)))
        return cls(chroms, map_path or f"{get_output_folder(output)}/{MAP_NAME}")


@dataclass(frozen=True)
class Loaded:
    """Variants from a source other than text files. `fixed_splits` is set if read directly from a table."""

    callset: CallSet
    fixed_splits: bool = False

    def on(self, chroms: list[str]) -> "Loaded":
        records = select_chromosomes(self.callset.records, chroms)
        return replace(self, callset=self.callset.with_records(records, in_place=True))

    def to_write(self, file_key: str = "file_name") -> CallSet:
        """Return the call set, using the table's splits as sections if that preserves order per `file_key`."""
        sectioned = self.fixed_splits and assign_sections_by_partition(
            self.callset.records, file_key
        )
        return (
            replace(self.callset, records=sectioned[0], sections=sectioned[1])
            if sectioned
            else self.callset
        )


def open_source(
    spark: SparkSession, source: VariantSource, strict: bool = False
) -> VcfFiles | Loaded:
    """Open VCF files, a store created by `ingest_vcf` or a study folder, without reading any records.

    With `strict`, a text line is a valid record only if its field count matches the column header.
    """
    if isinstance(source, CallSet):
        return Loaded(source)
    if isinstance(source, str | os.PathLike):
        fs = FileSystem(spark, source)
        ingested = is_ingested(spark, source)
        table_path = f"{source}/{'records' if ingested else 'variants.parquet'}"
        if fs.exists(table_path):
            split_bytes = (
                compute_split_bytes(spark, fs.size(table_path) * COMPRESSION)
                // COMPRESSION
                + 1
            )
            read_session = with_fixed_splits(spark, split_bytes)
            callset = (
                read_ingested(read_session, source)
                if ingested
                else Study(read_session, source).callset
            )
            records, headers = (
                rebind_to_session(df, spark)
                for df in (callset.records, callset.headers)
            )
            return Loaded(
                replace(callset, records=records, headers=headers), fixed_splits=True
            )
    return VcfFiles.open(spark, source, tolerant=not strict)


def _open_selected_chromosomes(
    spark: SparkSession, source: VariantSource, strict: bool, selection: Choice | None
) -> VcfFiles | Loaded:
    variants = open_source(spark, source, strict)
    if selection is None:
        return variants
    if isinstance(variants, Loaded):
        return variants.on(selection.chroms)
    return restrict_to_extents(
        variants,
        find_chromosome_extents(variants, selection.map_path, selection.chroms),
    )


def open_files_with_headers(
    spark: SparkSession, source: VariantSource, strict: bool = False
) -> CallSet:
    """Open the files that have a column header, for a job whose first pass reads all their records.

    Records from files without a column header are reported as dropped.
    """
    variants = open_source(spark, source, strict)
    if isinstance(variants, VcfFiles):
        callset = variants.only(
            {file.name for file in variants.files} - {*variants.headless()}
        ).callset(watch=True)
        get_headerless_lines = VcfFiles(
            variants.splits.only(variants.headless()), False, variants.headers
        ).dropped
    else:
        column_headers = materialize(column_lines(variants.callset.headers))
        records = variants.callset.records
        valid_records, headerless_records = (
            attach(
                records,
                column_headers.select("file_name"),
                ["file_name"],
                "record_id",
                how,
            )
            for how in ("left_semi", "left_anti")
        )
        callset, headerless_records = variants.callset.with_records(
            valid_records
        ), with_call_text(headerless_records)

        def get_headerless_lines() -> DataFrame:
            line_no = (
                "line_no" if "line_no" in headerless_records.columns else F.lit(None)
            )
            lines = headerless_records.select(
                "file_name",
                line_no,
                F.lit("no_header"),
                format_record_line(headerless_records),
            )
            return lines.toDF(*REJECTED_LINE_COLUMNS)

    def get_dropped_lines() -> DataFrame | None:
        dropped_dfs = [
            lines
            for getter in (get_headerless_lines, callset.dropped)
            if getter and (lines := getter()) is not None
        ]
        return (
            reduce(lambda acc, df: acc.union(df), dropped_dfs) if dropped_dfs else None
        )

    return replace(callset, dropped=get_dropped_lines)


def open_for_rewrite(
    spark: SparkSession,
    source: VariantSource,
    strict: bool = False,
    selection: Choice | None = None,
) -> CallSet:
    """Open `source` for a job whose first pass reads all records and writes them in order.

    A minimal column header is added to any file that has records but no column header.
    """
    variants = _open_selected_chromosomes(spark, source, strict, selection)
    chroms = selection and selection.chroms
    if isinstance(variants, Loaded):
        callset = variants.to_write()
        records_to_check = variants.callset.records
    else:
        callset = variants.callset(chroms, watch=True)
        if strict or not variants.headless():
            return callset
        records_to_check = variants.only(variants.headless()).callset(chroms).records
    return callset.with_headers(with_column_lines(callset.headers, records_to_check))


def open_for_scoring(
    spark: SparkSession,
    source: VariantSource,
    snp_ids: DataFrame | None = None,
    selection: Choice | None = None,
) -> CallSet:
    """Open `source` for a job that needs the IDs first. Text files are scanned once for IDs, skipping calls.

    With `snp_ids`, calls are read only from files that contain a chromosome with at least one listed SNP.
    """
    variants = _open_selected_chromosomes(spark, source, False, selection)
    chroms = selection and selection.chroms
    if isinstance(variants, Loaded):
        return variants.callset
    pruned_source = variants
    variant_ids = variants.census()
    variant_ids = (
        variant_ids if selection is None else select_chromosomes(variant_ids, chroms)
    )
    if snp_ids is not None:
        matched_chroms = (
            variant_ids.join(snp_ids.select("snp_id"), "snp_id", "left_semi")
            .select("chrom")
            .distinct()
        )
        matched_files = (
            variant_ids.select("file_name", "chrom")
            .distinct()
            .join(matched_chroms, "chrom", "left_semi")
        )
        pruned_source = variants.only(
            matched_files.select("file_name")
            .distinct()
            .toArrow()["file_name"]
            .to_pylist()
        )
    return replace(
        pruned_source.callset(chroms),
        headers=variants.headers,
        dropped=variants.dropped,
        census=variant_ids,
    )


def open_panel(spark: SparkSession, source: TableSource) -> DataFrame:
    return source if isinstance(source, DataFrame) else read_panel(spark, source)


def open_snp_ids(spark: SparkSession, source: TableSource) -> DataFrame:
    return source if isinstance(source, DataFrame) else read_snp_ids(spark, source)


def open_merges(spark: SparkSession, source: TableSource) -> DataFrame:
    return source if isinstance(source, DataFrame) else read_merge_table(spark, source)
