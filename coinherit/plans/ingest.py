"""Jobs that validate VCF files and ingest them idempotently into a Parquet store."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import (
    REJECTED_LINE_COLUMNS,
    RECORD_SCHEMA,
    CallSet,
    column_lines,
    header_lines,
)
from coinherit.filesystem import FileSystem
from coinherit.functions.genome import CHROMOSOMES, parse_chromosome
from coinherit.functions.text import strip
from coinherit.operators.deliveries import leading_header, validate_lines
from coinherit.parallel import waves
from coinherit.parallel.batches import create_local_dataframe
from coinherit.parallel.joins import first_per_key
from coinherit.parallel.scratch import run_concurrently, materialize
from coinherit.sources.chromosome_map import (
    HOLDINGS,
    ChromosomeExtents,
    find_chromosome_extents,
)
from coinherit.sources.headers import filter_streamable_files, opening_comments
from coinherit.sources.listing import Paths, TextFile
from coinherit.sources.splits import Splits
from coinherit.sources.store import VERSIONS_FOLDER, Store, Table
from coinherit.sources.text import read_lines, write_findings, write_tsv
from coinherit.sources.vcf import VcfFiles, list_vcf

FILES_PER_WAVE = 10_000

# `file_no` is the number of a file's first section. The next file ingested starts at max(`next_no`).
TABLES = {
    "records": Table(f"record_id bigint, pos_text string, {RECORD_SCHEMA}", "chrom"),
    "headers": Table("file_name string, line_no bigint, line_text string"),
    "samples": Table("file_name string, sample_idx int, sample_name string"),
    "quarantine": Table(
        "file_name string, file_no bigint, line_no bigint, reason string, line_text string"
    ),
    "files": Table(
        "file_name string, file_no bigint, next_no bigint, loaded boolean,"
        " n_samples bigint, n_records bigint, n_bad bigint"
    ),
}


def open_store(spark: SparkSession, folder: str) -> Store:
    return Store(spark, folder, **TABLES)


def is_ingested(spark: SparkSession, folder: str) -> bool:
    return FileSystem(spark, folder).exists(f"{folder}/{VERSIONS_FOLDER}")


def read_ingested(spark: SparkSession, folder: str) -> CallSet:
    """Read the call set that `ingest_vcf` has loaded into the store at `folder`."""
    store = open_store(spark, folder)

    def read_dropped_lines() -> DataFrame:
        # A rejected and redelivered file also has quarantined lines from earlier attempts; keep only the latest.
        latest_attempts = (
            store.read("files")
            .groupBy("file_name")
            .agg(F.max("file_no").alias("file_no"))
        )
        lines = store.read("quarantine").join(
            latest_attempts, ["file_name", "file_no"], "left_semi"
        )
        return lines.select(*REJECTED_LINE_COLUMNS)

    return CallSet(store.read("records"), store.read("headers"), read_dropped_lines)


def read_headers(
    spark: SparkSession, paths: Paths, output: str | None = None
) -> DataFrame:
    """Read the leading `#` lines of each VCF file without reading the records that follow.

    Returns `file_name`, a 1-based `header_no` and the stripped `line_text`. If `output` is given, the
    rows are also written there as a TSV file.
    """
    files = list_vcf(spark, paths)
    streamable_files = filter_streamable_files(files)
    columns = (
        "file_name",
        F.col("line_no").alias("header_no"),
        strip("line_text").alias("line_text"),
    )
    headers = opening_comments(spark, streamable_files).select(*columns)
    if len(streamable_files) < len(files):
        remaining_splits = Splits.of(
            spark,
            sorted(set(files).difference(streamable_files), key=lambda file: file.name),
        )
        headers = headers.union(
            leading_header(
                remaining_splits.scan().withColumnRenamed("line_id", "line_no")
            )
        )
    if output:
        write_tsv(headers := materialize(headers), output)
    return headers


def map_chromosomes(
    spark: SparkSession,
    paths: Paths,
    chromosome_map: str,
    chromosomes: Iterable[int | str] = CHROMOSOMES,
) -> DataFrame:
    """Index the chromosomes in each VCF file, and cache the result for jobs that filter by chromosome.

    Only files that are new or have changed since `chromosome_map` was saved are read. Returns one row
    per file and chromosome with `n_records`, `first_pos` and `last_pos`.
    """
    source = VcfFiles.open(spark, paths, tolerant=True)
    extents = find_chromosome_extents(
        source, chromosome_map, [*map(parse_chromosome, chromosomes)]
    )
    columns = {
        name: [getattr(extent, name) for extent in extents]
        for name in ChromosomeExtents._fields
    }
    return create_local_dataframe(spark, HOLDINGS, **columns).drop("n_bytes")


def validate_vcf(
    spark: SparkSession, paths: Paths | DataFrame, output: str
) -> DataFrame:
    """Validate VCF files, or a DataFrame of their lines, without ingesting them.

    Writes `quarantine.tsv`, with the reason and text of each rejected line, and `warnings.tsv` to the
    `output` folder. Returns one row per line with an error or warning.
    """
    findings = validate_lines(
        paths if isinstance(paths, DataFrame) else read_lines(spark, paths)
    )
    rejected = findings.where("rejected")
    warnings = findings.where("NOT rejected").drop("line_text")
    results = run_concurrently(
        spark,
        lambda: write_findings(rejected, f"{output}/quarantine.tsv").drop("line_text"),
        lambda: write_findings(warnings, f"{output}/warnings.tsv"),
    )
    return results[0].union(results[1])


def ingest_vcf(
    spark: SparkSession, paths: Paths, folder: str, wave_bytes: int | None = None
) -> DataFrame:
    """Incrementally load the plain or gzipped VCF files at `paths` into the store at `folder`.

    Files that are already loaded are skipped. The rest are loaded in waves (batches) of at most
    `wave_bytes`, by default a few splits per core. Each wave's records, headers, sample names,
    quarantined lines and file list are committed atomically, so an interrupted run keeps its completed
    waves and the next run skips their files. A file without a column header is rejected, and is
    rechecked by every run that includes it.

    Returns one row per input file with its `status` (`loaded`, `skipped` or `rejected`) and its counts
    of samples, stored records and bad lines.
    """
    store = open_store(spark, folder)
    input_files = {file.name: file for file in list_vcf(spark, paths)}
    file_names = create_local_dataframe(
        spark, "file_name string", file_name=list(input_files)
    )
    was_loaded, first_file_no = {}, 0
    if store.version:
        known_files = store.read("files")
        load_status = (
            known_files.join(file_names, "file_name", "left_semi")
            .groupBy("file_name")
            .agg(F.max("loaded"))
        )
        was_loaded, first_file_no = run_concurrently(
            spark,
            lambda: dict(load_status.collect()),
            lambda: known_files.agg(F.max("next_no")).first()[0],
        )
    pending_sizes = {
        name: file.size
        for name, file in input_files.items()
        if not was_loaded.get(name)
    }
    next_file_no = first_file_no
    for wave in waves.split_into_waves(
        pending_sizes, wave_bytes or waves.get_target_wave_bytes(spark), FILES_PER_WAVE
    ):
        next_file_no = _load(
            spark,
            store,
            [input_files[name] for name in wave],
            set(was_loaded),
            next_file_no,
        )
    status_expr = (
        f"if(loaded, if(file_no < {first_file_no}, 'skipped', 'loaded'), 'rejected')"
    )
    files = store.read("files").join(file_names, "file_name", "left_semi")
    return first_per_key(files, ["file_name"], F.desc("file_no")).selectExpr(
        "file_name", f"{status_expr} AS status", "n_samples", "n_records", "n_bad"
    )


def _load(
    spark: SparkSession,
    store: Store,
    files: list[TextFile],
    previously_rejected: set,
    first_file_no: int,
) -> int:
    """Commit one wave, writing records directly from their splits to the store. Return the next `file_no`."""
    source = VcfFiles(Splits.of(spark, files, first_file_no))
    still_rejected = previously_rejected.intersection(source.headless())
    source = source.only(
        [file.name for file in files if file.name not in still_rejected]
    )
    if not source.files:
        return first_file_no
    file_numbers = source.splits.first_sections()
    next_file_no = source.splits.sections.stop
    file_columns = {"file_name": [*file_numbers], "file_no": [*file_numbers.values()]}
    files_df = create_local_dataframe(
        spark, "file_name string, file_no bigint", **file_columns
    )
    callset = source.callset(watch=True)
    column_headers = column_lines(source.headers)
    samples_expr = r"posexplode(split(sample_names, '\t')) AS (sample_idx, sample_name)"

    def append_lines_and_summary() -> None:
        stored_records = store.append("records", callset.records, rebalance=False)
        lines = stored_records.selectExpr("file_name", "false AS is_bad")
        if (dropped := callset.dropped()) is not None:
            quarantined = store.append(
                "quarantine", dropped.join(F.broadcast(files_df), "file_name")
            )
            lines = lines.union(quarantined.selectExpr("file_name", "true"))
        count_exprs = F.expr("count_if(NOT is_bad) AS n_records"), F.expr(
            "count_if(is_bad) AS n_bad"
        )
        summary = (
            files_df.join(column_headers, "file_name", "left")
            .join(lines.groupBy("file_name").agg(*count_exprs), "file_name", "left")
            .fillna(0, ["n_records", "n_bad"])
            .selectExpr(
                "*",
                "n_fields IS NOT NULL AS loaded",
                "greatest(n_fields - 9, 0L) AS n_samples",
            )
        )
        store.append(
            "files", summary.withColumn("next_no", F.lit(next_file_no).cast("bigint"))
        )

    with store.change():
        run_concurrently(
            spark,
            append_lines_and_summary,
            lambda: store.append("headers", header_lines(source.headers)),
            lambda: store.append(
                "samples", column_headers.selectExpr("file_name", samples_expr)
            ),
        )
    return next_file_no
