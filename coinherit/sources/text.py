"""Read and write named text files as DataFrames of lines."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.filesystem import FileSystem, escape_glob
from coinherit.parallel.scratch import materialize
from coinherit.sources.listing import (
    Paths,
    list_files,
    natural_order,
    resolve_paths,
    stored_name,
)
from coinherit.sources.outputs import OutputFolder
from coinherit.sources.parts import Arranged, stage_files
from coinherit.sources.splits import Splits


def scan_text(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read plain or compressed files, folders or glob patterns as unordered `line_text` rows."""
    return scan_files(
        spark, [escape_glob(path) for _, path in resolve_paths(spark, paths)]
    )


def scan_files(spark: SparkSession, patterns: list[str]) -> DataFrame:
    """Read lines like `scan_text`, from paths that are already resolved."""
    return spark.read.text(patterns, recursiveFileLookup=True).withColumnRenamed(
        "value", "line_text"
    )


def read_small_file(spark: SparkSession, path: str, max_lines: int) -> list[str]:
    """Collect the lines of a file or its numbered parts in order. Raise if there are more than `max_lines`."""
    position_exprs = (
        "_metadata.file_path",
        "_metadata.file_block_start",
        "monotonically_increasing_id()",
    )
    arrow_table = (
        scan_text(spark, path)
        .selectExpr(*position_exprs, "line_text")
        .limit(max_lines + 1)
        .toArrow()
    )
    if len(arrow_table) > max_lines:
        raise ValueError(f"{path} has more than {max_lines} lines")
    uris, *other_columns = (column.to_pylist() for column in arrow_table.columns)
    return [line for *_, line in sorted(zip(map(natural_order, uris), *other_columns))]


def read_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read `paths` as `file_name`, 1-based `line_no` and `line_text`, without copying the data."""
    splits = Splits.of(spark, list_files(spark, paths))
    return splits.number(splits.scan()).select("file_name", "line_no", "line_text")


def publish_files(
    arranged: Arranged,
    folder: str,
    compress: bool = False,
    series: str | None = "files",
    whole: bool = True,
    rename: Callable[[str], str] = str,
) -> dict[str, str]:
    """Write one file per `file_name` to `folder`, named by `rename`, and return the output paths.

    Atomically replaces the files that previous runs wrote there for the same `series`; see `OutputFolder`.
    If `whole` is false, part files are kept when the file system cannot concatenate them.
    """

    def get_output_name(name: str) -> str:
        return stored_name(rename(name)) + ".gz" * compress

    output = OutputFolder(FileSystem(arranged.lines.sparkSession, folder), str(folder))
    with output.new_run() as run_folder:
        staged_paths = stage_files(
            arranged, f"{folder}/{run_folder}", get_output_name, compress, whole
        )
        output.publish(
            {
                get_output_name(name): f"{run_folder}/{path}"
                for name, path in sorted(staged_paths.items())
            },
            series,
        )
    return {name: f"{folder}/{get_output_name(name)}" for name in sorted(staged_paths)}


def publish_file(arranged: Arranged, path: str) -> str:
    """Atomically write or replace the file at `path`, using gzip if it ends in .gz.

    The output is a single regular file on every file system.
    """
    path, fs = str(path), FileSystem(arranged.lines.sparkSession, path)
    unnamed = replace(arranged, lines=arranged.lines.withColumn("file_name", F.lit("")))
    staging_folder = fs.temporary_folder(path.rpartition("/")[0] or ".", "_run")
    try:
        for staged_path in stage_files(
            unnamed, staging_folder, stored_name, path.endswith(".gz")
        ).values():
            fs.move(f"{staging_folder}/{staged_path}", path)
    finally:
        fs.remove(staging_folder)
    return path


def write_text_files(
    lines: DataFrame,
    folder: str,
    sort_keys: Sequence[str],
    compress: bool = False,
    **options,
) -> list[str]:
    """Sort `lines` by `sort_keys` and write them with `publish_files`. Sorting scans the input twice."""
    return [
        *publish_files(
            Arranged.by_sorting(lines, sort_keys), folder, compress, **options
        ).values()
    ]


def write_text_file(lines: DataFrame, path: str, sort_keys: Sequence[str]) -> str:
    """Sort `lines` by `sort_keys` and write them with `publish_file`. Sorting scans the input twice."""
    return publish_file(
        Arranged.by_sorting(lines.withColumn("file_name", F.lit("")), sort_keys), path
    )


def write_tsv(df: DataFrame, path: str) -> str:
    """Write `df` as a single sorted TSV file with a header. Scans the input twice."""
    header = df.sparkSession.sql(
        "SELECT false AS is_row, ? AS line_text", ["\t".join(df.columns)]
    )
    fields_sql = ", ".join(f"coalesce(string({column}), '')" for column in df.columns)
    body = df.select(
        F.expr(rf"concat_ws('\t', {fields_sql})"), F.struct("*"), F.lit(True)
    )
    lines = header.unionByName(
        body.toDF("line_text", "row", "is_row"), allowMissingColumns=True
    )
    return write_text_file(lines, path, ["is_row", "row"])


def write_findings(findings: DataFrame, path: str) -> DataFrame:
    """Write findings about rejected or skipped input as TSV, warn if there are any, and return them."""
    findings = materialize(findings)
    output_path = write_tsv(findings, path)
    if count := findings.count():
        logging.getLogger(__name__).warning(
            "%d findings are listed in %s", count, output_path
        )
    return findings
