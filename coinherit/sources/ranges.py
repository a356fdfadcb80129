"""Read lines from byte ranges of plain and block-gzipped files, using one task per range.

As with Spark's input splits, a range owns every line that follows a line ending within it. A range thus
yields the same lines with either reader, and the ranges of a file together yield each line exactly once.
"""

import codecs
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from coinherit.functions.arrays import Batches, Columns, iter_rows
from coinherit.parallel.batches import create_local_dataframe, map_partitions
from coinherit.sources import bgzf
from coinherit.sources.direct import open_file

_LINE_END = re.compile(rb"\r\n|\r|\n")

_PEEK_BYTES = 2**16
_BATCH_BYTES = 2**22


class ByteRange(NamedTuple):
    """The on-disk byte range [`start`, `end`) of one `section` of a named file."""

    file_name: str
    path: str
    section: int
    start: int
    end: int
    in_blocks: bool


_RANGES = "task int, file_name string, path string, section int, start bigint, end bigint, in_blocks boolean"


def _find_next_line(file: pa.NativeFile, start: int) -> int:
    """Return the offset just past the first line ending at or after `start`, or the file size if there is none."""
    for offset in range(start, file.size(), _PEEK_BYTES):
        match = _LINE_END.search(
            file.read_at(min(_PEEK_BYTES + 1, file.size() - offset), offset)
        )
        if match and match.start() < _PEEK_BYTES:
            return offset + match.end()
    return file.size()


def owned_text(file: pa.NativeFile, start: int, end: int) -> Iterator[bytes]:
    """Yield, in chunks, the text of the lines owned by a byte range of an uncompressed file."""
    aligned_start = start and _find_next_line(file, start)
    aligned_end = _find_next_line(file, end)
    for offset in range(aligned_start, aligned_end, _BATCH_BYTES):
        text = file.read_at(min(_BATCH_BYTES, aligned_end - offset), offset)
        yield text if offset else text.removeprefix(codecs.BOM_UTF8)


def iter_line_batches(chunks: Iterable[bytes]) -> Iterator[pa.Array]:
    """Split consecutive text chunks into lines without line endings, in batches of a few megabytes."""

    def split_lines(text: bytearray) -> pa.Array:
        if b"\r" in text:
            text = text.replace(b"\r\n", b"\n").replace(b"\r", b"\n")
        return pc.split_pattern(
            pa.array([text.removesuffix(b"\n")], pa.binary()), b"\n"
        ).flatten()

    buffer = bytearray()
    for chunk in chunks:
        buffer += chunk
        if len(buffer) >= _BATCH_BYTES and b"\n" in chunk:
            batch_end = buffer.rfind(b"\n") + 1
            yield split_lines(buffer[:batch_end])
            del buffer[:batch_end]
    if buffer:
        yield split_lines(buffer)


def scan_ranges(spark: SparkSession, ranges: list[ByteRange]) -> DataFrame:
    """Read `ranges` as `file_name`, `section`, `place` (0-based line index in the section) and `line_text`."""
    ranges_df = create_local_dataframe(
        spark,
        _RANGES,
        task=range(len(ranges)),
        **dict(zip(ByteRange._fields, zip(*ranges))),
    )
    schema = "file_name string, section int, place bigint, line binary"
    lines = map_partitions(
        ranges_df.repartitionById(len(ranges), "task"), _read_range_batches, schema
    )
    return lines.selectExpr(
        "file_name", "section", "place", "string(line) AS line_text"
    )


def _read_range_batches(batches: Batches) -> Iterator[Columns]:
    for name, path, section, start, end, is_bgzf in iter_rows(
        batches, *ByteRange._fields
    ):
        with open_file(path) as file:
            lines_read = 0
            for lines in iter_line_batches(
                (bgzf.owned_text if is_bgzf else owned_text)(file, start, end)
            ):
                line_indices = np.arange(
                    lines_read, lines_read := lines_read + len(lines)
                )
                names, sections = pa.repeat(name, len(lines)), np.full(
                    len(lines), section
                )
                yield {
                    "file_name": names,
                    "section": sections,
                    "place": line_indices,
                    "line": lines,
                }
