"""Read and write VCF files as call sets, avoiding copies and shuffles of the call data."""

import math
import re
from collections.abc import Collection, Mapping, Sequence
from functools import cached_property, partial

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import (
    REJECTED_LINE_COLUMNS,
    CallSet,
    column_lines,
    header_lines,
    with_call_text,
)
from coinherit.parallel.batches import create_local_dataframe
from coinherit.parallel.scratch import (
    run_concurrently,
    materialize,
    create_scratch_folder,
    write_table,
)
from coinherit.parallel.sections import Placement, Sections
from coinherit.parallel.sessions import compute_split_bytes
from coinherit.sources import vcf_lines
from coinherit.sources.headers import filter_streamable_files, opening_comments
from coinherit.sources.listing import Paths, TextFile, list_files
from coinherit.sources.parts import HEADER_SECTION, Arranged
from coinherit.sources.splits import Extent, Splits
from coinherit.sources.text import publish_file, publish_files

# Sidecar indexes of block-gzipped VCF files: the standard .tbi and .csi, plus this library's own.
_INDEX = re.compile(r"\.gz\.(tbi|csi|chunks|ids)$")

_EXPECTED = "file_name string, column_line_no bigint, n_fields int"


def is_index(file: TextFile) -> bool:
    return bool(_INDEX.search(file.name))


def list_vcf(spark: SparkSession, paths: Paths) -> list[TextFile]:
    """List the files at `paths`, excluding index files."""
    return [file for file in list_files(spark, paths) if not is_index(file)]


class VcfFiles:
    """A lazy reader for plain or compressed VCF files, each of which may have different samples.

    By default, a record must match its file's column header. With `tolerant`, eight fields and an
    integer position are enough, and missing trailing samples have no call.
    """

    def __init__(
        self, splits: Splits, tolerant: bool = False, headers: DataFrame | None = None
    ):
        """Pass `headers` to avoid rereading them from newly written files."""
        self.spark = splits.spark
        self.splits = splits
        self.tolerant = tolerant
        self._known_headers = headers

    @classmethod
    def open(
        cls, spark: SparkSession, paths: Paths, tolerant: bool = False
    ) -> "VcfFiles":
        return cls(Splits.of(spark, list_vcf(spark, paths)), tolerant)

    @property
    def files(self) -> list[TextFile]:
        return self.splits.files

    def only(self, names: Collection[str]) -> "VcfFiles":
        """Select the named files, preserving record IDs and reusing cached headers."""
        if set(names) >= {file.name for file in self.files}:
            return self
        headers = self._known_headers
        if headers is not None:
            selected_files = create_local_dataframe(
                self.spark, "file_name string", file_name=list(names)
            )
            headers = headers.join(selected_files, "file_name", "left_semi")
        return self._over(self.splits.only(names), headers)

    def within(self, extents: Mapping[str, Sequence[Extent]]) -> "VcfFiles":
        """Select the named files and limit the scan to approximately the given `extents`."""
        selected_files = self.only(extents)
        splits = self.splits.within(extents)
        return (
            selected_files._over(splits, selected_files._known_headers)
            if splits.is_partial
            else selected_files
        )

    def _whole(self) -> "VcfFiles":
        return (
            self._over(self.splits.whole(), self._known_headers)
            if self.splits.is_partial
            else self
        )

    def _over(self, splits: Splits, headers: DataFrame | None) -> "VcfFiles":
        reader = VcfFiles(splits, self.tolerant, headers)
        if "_expected" in vars(self):
            reader._expected = self._expected
        return reader

    @property
    def headers(self) -> DataFrame:
        """Each file's `#` lines, at least through its column header.

        Only the start of a file is read, unless the column header is not found there.
        """
        if self._known_headers is None:
            self._known_headers = materialize(
                opening_comments(self.spark, filter_streamable_files(self.files))
            )
            if headerless_files := self.headless():
                comments = (
                    self.splits.only(headerless_files)
                    .whole()
                    .scan()
                    .where("startswith(line_text, '#')")
                )
                complete_headers = self._known_headers.join(
                    column_lines(self._known_headers), "file_name", "left_semi"
                )
                self._known_headers = materialize(
                    complete_headers.union(comments.drop("section"))
                )
                del self._expected
        return self._known_headers

    @cached_property
    def _expected(self) -> dict[str, list]:
        """Column header metadata per file. Safe to collect, as it is smaller than the file listing."""
        return column_lines(self.headers).drop("sample_names").toArrow().to_pydict()

    def headless(self) -> list[str]:
        """Return the names of files without a column header."""
        files_with_header = set(self._expected["file_name"])
        return [file.name for file in self.files if file.name not in files_with_header]

    def _checked(self, chroms: Collection[str] | None = None) -> DataFrame:
        lines = self.splits.scan()
        if chroms is not None:
            lines = lines.where(
                F.substring_index("line_text", "\t", 1).isin(list(chroms))
            )
        split_df = vcf_lines.split_lines(lines)
        if self.tolerant:
            return vcf_lines.validate_tolerant(split_df)
        header_metadata = F.broadcast(
            create_local_dataframe(self.spark, _EXPECTED, **self._expected)
        )
        return vcf_lines.validate_strict(
            split_df.join(header_metadata, "file_name", "left"), "line_id"
        )

    @cached_property
    def outline(self) -> DataFrame:
        """A single-pass summary of each line, without calls: its site and ID, or its rejection reason."""
        return self._store(self._without_calls())

    @cached_property
    def _lines_to_number(self) -> DataFrame:
        """The rejected lines, plus all line IDs of files that need per-section line counts."""
        needs_count = F.col("file_name").isin(sorted(self.splits.divided()))
        lines = self._without_calls().where(needs_count | F.col("reason").isNotNull())
        return self._store(
            lines.select("file_name", "section", "line_id", "reason", "line_text")
        )

    def _without_calls(self) -> DataFrame:
        summary_cols = (
            "file_name",
            "section",
            "line_id",
            "chrom",
            "pos",
            "snp_id",
            "reason",
        )
        n_bytes = F.expr(
            "coalesce(octet_length(calls), 0) + octet_length(info) AS n_bytes"
        )
        return self._checked().select(
            *summary_cols, n_bytes, vcf_lines.rejected_text().alias("line_text")
        )

    def _store(self, lines: DataFrame) -> DataFrame:
        path = f"{create_scratch_folder(self.spark, 'outline')}/lines"
        return run_concurrently(
            self.spark, lambda: write_table(lines, path), lambda: self.headers
        )[0]

    def census(self) -> DataFrame:
        """Return the valid records in `outline`."""
        records = self.outline.where("chrom IS NOT NULL AND reason IS NULL")
        return records.withColumnRenamed("line_id", "record_id").drop(
            "reason", "line_text"
        )

    def dropped(self) -> DataFrame | None:
        """Return the rejected data lines with line numbers, or None if no file can contain any.

        A partially scanned file is rescanned in full only if the scanned part has a rejected line.
        """
        if not self.files:
            return None
        lines = self.outline if "outline" in vars(self) else self._lines_to_number
        if self.splits.is_partial:
            files_with_errors = (
                lines.where("reason IS NOT NULL")
                .select("file_name")
                .distinct()
                .toArrow()
            )
            return (
                self.only(files_with_errors["file_name"].to_pylist())._whole().dropped()
            )
        numbered = self.splits.number(lines.where("reason IS NOT NULL"), lines)
        return numbered.select(*REJECTED_LINE_COLUMNS)

    def callset(
        self, chroms: Collection[str] | None = None, watch: bool = False
    ) -> CallSet:
        """Return the call set, optionally filtered to `chroms`. Every pass over it rescans the files.

        Use `watch` when the job's first pass reads all records. That pass then observes which files
        have rejected lines, so only those files are rescanned to report them.
        """
        validated_df = self._checked(chroms)
        get_rejected = self.dropped
        if watch:
            observation = Observation()
            validated_df = validated_df.observe(
                observation,
                F.expr("collect_set(nvl2(reason, file_name, NULL)) AS files"),
            )
            get_rejected = partial(self._dropped_from, observation)
        records = vcf_lines.get_valid_records(validated_df).withColumnRenamed(
            "line_id", "record_id"
        )
        sections = Sections(self.splits.sections, Placement.IN_ORDER)
        return CallSet(
            records.drop("column_line_no"), self.headers, get_rejected, sections
        )

    def _dropped_from(self, observation: Observation) -> DataFrame | None:
        try:
            files_with_errors = observation.get["files"] if self.files else []
        except Py4JJavaError:
            # No metrics are observed if Spark optimizes away the file scan.
            return self.dropped()
        return self.only(files_with_errors)._whole().dropped()


def read_vcf(
    spark: SparkSession,
    paths: Paths,
    tolerant: bool = False,
    chroms: Collection[str] | None = None,
) -> CallSet:
    """Read the VCF files at `paths` as a call set, optionally filtered to `chroms`; see `VcfFiles`."""
    return VcfFiles.open(spark, paths, tolerant).callset(chroms)


def is_vcf_path(output: str) -> bool:
    """Return whether `output` is a VCF file path or path pattern rather than a folder."""
    return str(output).endswith((".vcf", ".vcf.gz"))


def write_vcf(
    callset: CallSet,
    output: str,
    order: Sequence[str] | None = None,
    compress: bool = False,
    keep_others: bool = False,
    whole: bool = False,
) -> dict[str, str]:
    """Write one VCF per `file_name`, encoding nulls as `.`, and return the output paths.

    `output` is a folder unless it ends in .vcf or .vcf.gz, in which case it is a single file path or a
    pattern with `{name}` (the file name) or `{stem}` (the name without .vcf). The previous run's output
    is replaced; with `keep_others`, only files of the same name are. A file path or pattern always yields
    regular files. Folder output does so only with `whole`, or if the file system can concatenate parts.

    By default, records are written in record ID order, without a shuffle if already partitioned by section.
    Passing SQL expressions as `order` sorts by those instead, and scans the records three times.
    """
    arranged = (
        arrange_in_file_order(callset)
        if order is None
        else arrange_by_sort_keys(callset, order)
    )
    if not is_vcf_path(output):
        return publish_files(
            arranged, output, compress, None if keep_others else "files", whole
        )

    folder, _, pattern = str(output).rpartition("/")

    def format_output_name(name: str) -> str:
        substitutions = {"{name}": name, "{stem}": name.removesuffix(".vcf")}
        return re.sub(
            r"\{(name|stem)\}",
            lambda match: substitutions[match[0]],
            pattern.removesuffix(".gz"),
        )

    names = (
        column_lines(callset.headers)
        .select("file_name")
        .toArrow()["file_name"]
        .to_pylist()
    )
    if len({*map(format_output_name, names)}) < len(names):
        raise ValueError(
            f"several inputs would be written to one {pattern}; put {{name}} in it"
        )
    if "{name}" not in pattern and "{stem}" not in pattern:
        return dict.fromkeys(names, publish_file(arranged, output))
    series = None if keep_others else pattern
    return publish_files(
        arranged,
        folder or ".",
        pattern.endswith(".gz"),
        series,
        rename=format_output_name,
    )


def arrange_in_file_order(callset: CallSet) -> Arranged:
    """Arrange lines in file order, one task per section. Shuffles once, only if sections span partitions."""
    callset = callset.sectioned()
    records = with_call_text(callset.records)
    sections = callset.sections
    # A merge table can map one record to several new IDs, so break ties on snp_id.
    order = () if sections.placement is Placement.IN_ORDER else ("record_id", "snp_id")
    body = records.select(
        "file_name",
        "section",
        *order,
        vcf_lines.format_record_line(records).alias("line_text"),
    )
    if sections.placement is Placement.SCATTERED:
        body = sections.gather(body)
    header_sql = r"array_join(sort_array(collect_list(struct(line_no, line_text))).line_text, '\n') AS line_text"
    headers = header_lines(callset.headers).groupBy("file_name").agg(F.expr(header_sql))
    lines = headers.withColumn("section", F.lit(HEADER_SECTION)).unionByName(
        body, allowMissingColumns=True
    )
    return Arranged(lines, order, sections.order)


def sum_text_bytes(records: DataFrame) -> Column:
    """Return the aggregate `n_bytes`: the total size of `records` as VCF lines, or 1 if there are none."""
    return F.coalesce(
        F.sum(F.octet_length(vcf_lines.format_record_line(records))), F.lit(1)
    ).alias("n_bytes")


def arrange_by_sort_keys(
    callset: CallSet, order: Sequence[str], n_bytes: int | None = None
) -> Arranged:
    """Range-partition lines into roughly split-sized parts, with the `order` values as `key_0`, `key_1`, etc.

    Pass `n_bytes` to avoid an extra scan when the result of `sum_text_bytes` is already known.
    """
    sort_keys = {f"key_{i}": F.expr(key) for i, key in enumerate(order)}
    records = with_call_text(callset.records)
    body = records.withColumns(
        sort_keys
        | {"is_record": F.lit(True), "line_text": vcf_lines.format_record_line(records)}
    )
    n_bytes = n_bytes or records.agg(sum_text_bytes(records)).first()[0]
    headers = header_lines(callset.headers).withColumn("is_record", F.lit(False))
    record_lines = body.select("file_name", "is_record", "line_text", *sort_keys)
    lines = headers.unionByName(record_lines, allowMissingColumns=True)
    n_parts = math.ceil(n_bytes / compute_split_bytes(records.sparkSession, n_bytes))
    return Arranged.by_sorting(lines, ["is_record", "line_no", *sort_keys], n_parts)
