"""Indexed, block-gzipped VCF files that support region queries without full decompression.

A file is a sequence of chunks. Each chunk holds complete lines from one chromosome in a single compressed
block, unless a line exceeds the block size. `NAME.gz` has two tab-separated sidecar indexes: `NAME.gz.chunks`
stores the position range and byte range of each chunk, and `NAME.gz.ids` maps each ID to its position.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import CallSet, column_lines
from coinherit.filesystem import FileSystem
from coinherit.functions.arrays import Batches, Columns, iter_rows
from coinherit.parallel.batches import (
    create_local_dataframe,
    map_partitions,
    parallelism,
)
from coinherit.parallel.intervals import join_overlapping_regions
from coinherit.parallel.joins import attach
from coinherit.parallel.running import Ordered
from coinherit.parallel.scratch import run_concurrently, materialize
from coinherit.sources import bgzf
from coinherit.sources.bgzf import pack, compress_block, decompress_blocks
from coinherit.sources.direct import are_accessible_via_arrow, open_file
from coinherit.sources.listing import Paths, TextFile, list_files, stored_name
from coinherit.sources.outputs import OutputFolder
from coinherit.sources.parts import Arranged, stage_files
from coinherit.sources.ranges import iter_line_batches
from coinherit.sources.splits import Splits
from coinherit.sources.vcf import is_index, arrange_by_sort_keys

CHUNKS, IDS = ".gz.chunks", ".gz.ids"

_COLUMNS = {
    CHUNKS: {
        "chrom": "string",
        "start": "bigint",
        "stop": "bigint",
        "offset": "bigint",
        "n_bytes": "bigint",
    },
    IDS: {"snp_id": "string", "chrom": "string", "pos": "bigint"},
}

# One task fetches all chunks in a file window of this size. Adjacent chunks share a single request.
FETCH_BYTES = 4 * 2**20

# Inclusive end position of a record, which spans one position per REF base and at least one.
LAST_POS_EXPR = "pos + greatest(length(ref_allele), 1) - 1"


def write_indexed(callset: CallSet, folder: str, n_bytes: int | None = None) -> None:
    """Write each file of `callset` sorted by position, block-gzipped and indexed.

    Each task compresses its own range of lines. Files and indexes atomically replace those of the
    previous run. All records must have a column header line, and are scanned several times. See
    `arrange_by_sort_keys` for `n_bytes`.
    """
    spark, folder = callset.records.sparkSession, str(folder)
    chunks = materialize(
        _compress(
            arrange_by_sort_keys(
                callset, ("chrom", "pos", "record_id", LAST_POS_EXPR), n_bytes
            )
        )
    )
    ordered_chunks = Ordered.by_number(chunks.drop("data"), ["file_name"], "chunk_no")
    chunk_offsets = ordered_chunks.sum_before(F.col("n_bytes"), "offset")
    files = column_lines(callset.headers).select("file_name")
    # Every block ends in a zero byte. Strip it here and let Spark's writer restore it as the row separator.
    blocks = chunks.selectExpr(
        "file_name", "chunk_no", "string(substr(data, 1, n_bytes - 1)) AS line_text"
    )
    lines_by_suffix = {
        ".gz": Arranged(blocks, ["chunk_no"], separator="\0"),
        CHUNKS: _build_index_lines(
            chunk_offsets.where("chrom IS NOT NULL"), CHUNKS, files, ["offset"]
        ),
        IDS: _build_index_lines(
            callset.records.where("snp_id != '.'"), IDS, files, list(_COLUMNS[IDS])
        ),
    }
    output = OutputFolder(FileSystem(spark, folder), folder)
    with output.new_run() as run:

        def stage(ending: str) -> dict[str, str]:
            paths = stage_files(
                lines_by_suffix[ending],
                f"{folder}/{run}/all{ending}",
                partial(_build_stored_filename, ending),
            )
            return {
                _build_stored_filename(ending, name): f"{run}/all{ending}/{path}"
                for name, path in paths.items()
            }

        staged = run_concurrently(
            spark, *(partial(stage, ending) for ending in lines_by_suffix)
        )
        output.publish(
            {name: path for paths in staged for name, path in paths.items()}, "files"
        )


def _build_stored_filename(ending: str, name: str) -> str:
    return stored_name(name) + ending


def _build_index_lines(
    rows: DataFrame, index_type: str, files: DataFrame, sort_columns: list[str]
) -> Arranged:
    headers = files.withColumns(
        {
            "is_row": F.lit(False),
            "line_text": F.lit("#" + "\t".join(_COLUMNS[index_type])),
        }
    )
    body = rows.select(
        "file_name",
        *sort_columns,
        F.concat_ws("\t", *_COLUMNS[index_type]).alias("line_text"),
    )
    lines = headers.unionByName(
        body.withColumn("is_row", F.lit(True)), allowMissingColumns=True
    )
    return Arranged.by_sorting(lines, ["is_row", *sort_columns])


def _compress(arranged: Arranged) -> DataFrame:
    """Compress each partition into chunks, numbered in order. Header chunks and EOF markers have a null `chrom`."""
    block_bytes = bgzf.BLOCK_BYTES

    def build_chunk(
        name: str,
        chrom: str | None,
        data: bytes,
        start: int | None = None,
        stop: int | None = None,
    ):
        metadata = {
            "file_name": name,
            "chrom": chrom,
            "start": start,
            "stop": stop,
            "n_bytes": len(data),
        }
        return {
            column: [value] for column, value in (metadata | {"data": data}).items()
        }

    def compress_partition(batches: Batches) -> Iterator[Columns]:
        rows = iter_rows(batches, "file_name", "key_0", "key_1", "key_3", "line")
        for name, file_rows in groupby(rows, itemgetter(0)):
            for chrom, chrom_rows in groupby(file_rows, itemgetter(1)):
                for *_, starts, stops, lines in _group_rows_into_blocks(
                    chrom_rows, block_bytes
                ):
                    pos_range = (starts[0], max(stops)) if chrom is not None else ()
                    yield build_chunk(name, chrom, pack(b"".join(lines)), *pos_range)
            yield build_chunk(name, None, compress_block(b""))

    sorted_lines = arranged.lines.sortWithinPartitions("file_name", *arranged.order)
    lines = sorted_lines.selectExpr(
        "file_name", "key_0", "key_1", "key_3", r"binary(line_text || '\n') AS line"
    )
    schema = "file_name string, chrom string, start bigint, stop bigint, n_bytes bigint, data binary"
    return map_partitions(lines, compress_partition, schema).withColumn(
        "chunk_no", F.monotonically_increasing_id()
    )


def _group_rows_into_blocks(
    rows: Iterable[tuple], block_bytes: int
) -> Iterator[Iterable[tuple]]:
    """Group consecutive rows whose lines (the last field) fit in one block, and yield each group as columns."""
    buffer, remaining_bytes = [], block_bytes
    for row in rows:
        if buffer and len(row[-1]) > remaining_bytes:
            yield zip(*buffer)
            buffer, remaining_bytes = [], block_bytes
        buffer.append(row)
        remaining_bytes -= len(row[-1])
    yield zip(*buffer)


class IndexedFiles:
    """Reader for the files at `paths` that were written by `write_indexed`."""

    def __init__(self, spark: SparkSession, paths: Paths):
        files_by_name = {file.name: file for file in list_files(spark, paths)}
        self._spark = spark
        self.files = [file for file in files_by_name.values() if not is_index(file)]
        if unindexed := [
            file.name
            for file in self.files
            if {file.name + CHUNKS, file.name + IDS} - files_by_name.keys()
        ]:
            raise ValueError(f"{unindexed[0]} has no index beside it")
        self._indexes = {
            index_type: [
                TextFile(file.name, files_by_name[file.name + index_type].parts)
                for file in self.files
            ]
            for index_type in _COLUMNS
        }

    def index(self, index_type: str) -> DataFrame:
        """Read all `CHUNKS` or all `IDS` indexes, tagging each row with the `file_name` of its VCF."""

        def parse_field(position: int, name: str) -> Column:
            return (
                F.get("fields", position)
                .try_cast(_COLUMNS[index_type][name])
                .alias(name)
            )

        lines = Splits.of(self._spark, self._indexes[index_type]).scan()
        split_lines = lines.withColumn("fields", F.split("line_text", "\t"))
        return split_lines.select(
            "file_name",
            *(parse_field(*field) for field in enumerate(_COLUMNS[index_type])),
        ).dropna()

    def lines_near(self, regions: DataFrame) -> DataFrame:
        """Return `file_name` and `line_text` from the chunks that overlap the materialized `regions`.

        Each line is returned once. Falls back to returning all lines if tasks cannot seek in the files.
        """
        if not are_accessible_via_arrow(file.parts[0] for file in self.files):
            return (
                Splits.of(self._spark, self.files)
                .scan()
                .select("file_name", "line_text")
            )
        names = [file.name for file in self.files]
        paths = [file.parts[0].path for file in self.files]
        listing = create_local_dataframe(
            self._spark, "file_name string, path string", file_name=names, path=paths
        )
        offset_bucket = F.expr(f"offset div {FETCH_BYTES}")
        overlapping = join_overlapping_regions(
            self.index(CHUNKS), regions, "offset"
        ).select("file_name", "offset", "n_bytes")
        chunks_with_paths = attach(
            overlapping.distinct(), listing, ["file_name"], "offset"
        )
        partitioned = chunks_with_paths.repartition(
            parallelism(self._spark), "file_name", offset_bucket
        )
        sorted_chunks = partitioned.sortWithinPartitions("file_name", "offset")

        def fetch_chunks(batches: Batches) -> Iterator[Columns]:
            chunks = iter_rows(batches, "file_name", "path", "offset", "n_bytes")
            for (name, path), file_chunks in groupby(chunks, itemgetter(0, 1)):
                with open_file(path) as file:
                    texts = (
                        text
                        for span in _spans(file_chunks)
                        for _, text in decompress_blocks(file, *span)
                    )
                    for lines in iter_line_batches(texts):
                        yield {"file_name": pa.repeat(name, len(lines)), "line": lines}

        lines = map_partitions(
            sorted_chunks, fetch_chunks, "file_name string, line binary"
        )
        return lines.selectExpr("file_name", "string(line) AS line_text")


def _spans(chunks: Iterable[tuple]) -> Iterator[tuple[int, int]]:
    """Yield the byte ranges of chunks sorted by offset, merging adjacent ranges."""
    start = end = 0
    for *_, offset, n_bytes in chunks:
        if offset != end:
            yield start, end
            start = offset
        end = offset + n_bytes
    yield start, end
