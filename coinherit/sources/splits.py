"""Scan text files in place, tracking each line's position in its file.

Each input split is a `section` read by its own task, and sections are numbered in file order. A `line_id`
holds the section in its high bits and the line's position within the section in its low bits. IDs are thus
unique, increasing within a file and stable across scans, without counting lines first. Consecutive line
numbers require an extra pass, so they are computed only on request.

An *extent* is a range of a file's on-disk bytes, with offsets running across all its parts. Unlike a
section, it does not depend on how the file is split, so it can be persisted between runs.
"""

import math
from bisect import bisect_right
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from coinherit.filesystem import FileStatus, escape_glob
from coinherit.parallel.batches import create_local_dataframe
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import materialize
from coinherit.parallel.sessions import (
    rebind_to_session,
    compute_split_bytes,
    with_fixed_splits,
)
from coinherit.sources import bgzf
from coinherit.sources.direct import are_accessible_via_arrow
from coinherit.sources.listing import TextFile, detect_codec
from coinherit.sources.ranges import ByteRange, scan_ranges

Extent = tuple[int, int]

# Number of bits that `monotonically_increasing_id` reserves for the row index within a partition.
PLACE_BITS = 33

# The part file listing is broadcast. This limit allows about a million parts.
MAX_LISTING_BYTES = 256 * 2**20

# Genotype text compresses about 30x, so block-gzipped files use proportionally smaller splits.
COMPRESSION = 32

# Spark's native scan is faster, so seeking only pays off when reading at most this fraction of a plain file.
MAX_SOUGHT_SHARE = 0.5

# Up to this many parts are listed on the driver, without launching a Spark job.
_LISTED_AT_ONCE = 500

_PLACE = f"(line_id & {2**PLACE_BITS - 1})"


class _Part(NamedTuple):
    """A part file that starts at `offset` in its logical file and is split into sections of `step` bytes."""

    file_name: str
    status: FileStatus
    offset: int
    step: int
    in_blocks: bool
    sections: range
    wanted: Sequence[int]

    @property
    def is_partial(self) -> bool:
        return len(self.wanted) < len(self.sections)

    def bytes_of(self, section: int) -> Extent:
        start = (section - self.sections.start) * self.step
        return start, min(start + self.step, self.status.size)

    def ranges(self) -> Iterator[ByteRange]:
        for section in self.wanted:
            yield ByteRange(
                self.file_name,
                self.status.path,
                section,
                *self.bytes_of(section),
                self.in_blocks,
            )

    def within(self, extents: Iterable[Extent]) -> "_Part":
        overlapping = set()
        for start, end in extents:
            start = max(start - self.offset, 0)
            end = min(end - self.offset, self.status.size)
            if start < end:
                overlapping.update(
                    self.sections[start // self.step : (end - 1) // self.step + 1]
                )
        prefer_seek = detect_codec(self.status) is None and len(
            overlapping
        ) <= MAX_SOUGHT_SHARE * len(self.sections)
        can_prune = (
            not overlapping
            or self.in_blocks
            or prefer_seek
            and are_accessible_via_arrow([self.status])
        )
        return self._replace(wanted=sorted(overlapping)) if can_prune else self


@dataclass(frozen=True)
class Splits:
    """A fixed partitioning of text `files` into numbered input splits (`sections`)."""

    spark: SparkSession
    files: list[TextFile]
    sections: range
    _parts: list[_Part]
    _size: int

    @classmethod
    def of(
        cls, spark: SparkSession, files: list[TextFile], first_section: int = 0
    ) -> "Splits":
        named_parts = [(file.name, part) for file in files for part in file.parts]
        if (
            sum(len(name) + len(part.path) + 64 for name, part in named_parts)
            > MAX_LISTING_BYTES
        ):
            raise ValueError(
                f"{len(named_parts)} files are too many to read at once; ingest them into a store"
            )
        uncompressed_bytes = sum(
            part.size * (COMPRESSION if detect_codec(part) else 1)
            for _, part in named_parts
        )
        split_bytes = compute_split_bytes(spark, uncompressed_bytes)
        parts = []
        next_section = first_section
        offsets = dict.fromkeys((file.name for file in files), 0)
        for name, part in named_parts:
            is_bgzf = (
                detect_codec(part) == "gz"
                and part.size > _estimate_compressed_size(split_bytes)
                and bgzf.is_block_gzipped(part)
            )
            step = (
                _estimate_compressed_size(split_bytes)
                if is_bgzf
                else (
                    split_bytes
                    if detect_codec(part) in (None, "bz2")
                    else part.size + 1
                )
            )
            sections = range(
                next_section,
                next_section := next_section + max(math.ceil(part.size / step), 1),
            )
            parts.append(
                _Part(name, part, offsets[name], step, is_bgzf, sections, sections)
            )
            offsets[name] += part.size
        return cls(spark, files, range(first_section, next_section), parts, split_bytes)

    def only(self, names: Collection[str]) -> "Splits":
        """Filter to the named files, preserving line IDs."""
        names = set(names)
        parts = [part for part in self._parts if part.file_name in names]
        return replace(
            self,
            files=[file for file in self.files if file.name in names],
            _parts=parts,
        )

    def extent(self, section: int) -> Extent:
        """Return the byte range that `section` covers in its file."""
        part = self._parts[
            bisect_right(self._parts, section, key=lambda part: part.sections.start) - 1
        ]
        start, end = part.bytes_of(section)
        return part.offset + start, part.offset + end

    def within(self, extents: Mapping[str, Sequence[Extent]]) -> "Splits":
        """Prune the scan to a superset of the lines in each named file's `extents`, preserving line IDs.

        Non-overlapping parts are not opened, and non-overlapping sections are skipped where tasks can seek.
        """
        selected = self.only(extents)
        return replace(
            selected,
            _parts=[part.within(extents[part.file_name]) for part in selected._parts],
        )

    @property
    def is_partial(self) -> bool:
        return any(part.is_partial for part in self._parts)

    def whole(self) -> "Splits":
        """Return the same files with no sections pruned."""
        return replace(
            self, _parts=[part._replace(wanted=part.sections) for part in self._parts]
        )

    def first_sections(self) -> dict[str, int]:
        return {part.file_name: part.sections.start for part in reversed(self._parts)}

    def divided(self) -> set[str]:
        """Return the names of the files that span multiple sections."""
        first_sections = self.first_sections()
        return {
            part.file_name
            for part in self._parts
            if part.sections[-1] > first_sections[part.file_name]
        }

    def scan(self, separator: str | None = None) -> DataFrame:
        """Read lines as `file_name`, `section`, `line_id` and `line_text`, in order within each section."""
        native_parts = [
            part for part in self._parts if not (part.in_blocks or part.is_partial)
        ]
        ranged_parts = [
            part for part in self._parts if part.in_blocks or part.is_partial
        ]
        lines = self._scan_with_spark(native_parts, separator)
        if ranges := [
            byte_range for part in ranged_parts for byte_range in part.ranges()
        ]:
            lines = lines.unionByName(scan_ranges(self.spark, ranges))
        line_id = f"shiftleft(bigint(section), {PLACE_BITS}) + place + 1 AS line_id"
        return lines.selectExpr("file_name", "section", line_id, "line_text")

    def _scan_with_spark(self, parts: list[_Part], separator: str | None) -> DataFrame:
        reader_session = with_fixed_splits(self.spark, self._size)
        reader_session.conf.set(
            "spark.sql.sources.parallelPartitionDiscovery.threshold", _LISTED_AT_ONCE
        )
        raw_lines = reader_session.read.text(
            [escape_glob(part.status.path) for part in parts], lineSep=separator
        )
        indexed_lines = raw_lines.selectExpr(
            "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
            f"_metadata.file_block_start div {self._size} AS split_no",
            f"monotonically_increasing_id() & {2**PLACE_BITS - 1} AS place",
            "value AS line_text",
        )
        listing = create_local_dataframe(
            self.spark,
            "path string, file_name string, first_section int",
            path=[part.status.path for part in parts],
            file_name=[part.file_name for part in parts],
            first_section=[part.sections.start for part in parts],
        )
        section_expr = "int(coalesce(first_section, raise_error('an unlisted file: ' || path)) + split_no)"
        joined = rebind_to_session(indexed_lines, self.spark).join(
            F.broadcast(listing), "path", "left"
        )
        return joined.selectExpr(
            "file_name", f"{section_expr} AS section", "place", "line_text"
        )

    def number(self, lines: DataFrame, all_lines: DataFrame | None = None) -> DataFrame:
        """Add a 1-based, per-file `line_no` to `lines`, which may be any subset of the scan.

        Per-section line counts come from `all_lines`, which must contain every line ID in the scan, or
        from rescanning the files if it is omitted. Single-section files need no counting.
        """
        if not (split_files := self.divided()):
            return lines.withColumn("line_no", F.expr(_PLACE))
        all_lines = (
            self.only(split_files).whole().scan() if all_lines is None else all_lines
        )
        file_window = Window.partitionBy("file_name").orderBy("section")
        preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
        counts = all_lines.groupBy("file_name", "section").agg(
            F.expr(f"max({_PLACE}) AS n_lines")
        )
        line_offsets = materialize(
            counts.select(
                "section", F.sum("n_lines").over(preceding_window).alias("_n_before")
            )
        )
        with_offsets = attach(lines, line_offsets, ["section"], "line_id", "left")
        return with_offsets.withColumn(
            "line_no", F.expr(f"coalesce(_n_before, 0) + {_PLACE}")
        ).drop("_n_before")


def _estimate_compressed_size(size: int) -> int:
    return math.ceil(size / COMPRESSION)
