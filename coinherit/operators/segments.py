"""Detection of long segments shared by two haplotypes, which suggest identity by descent (IBD).

Records are range-partitioned into slices, and haplotypes are split into blocks. Each task compares two blocks
over one slice, using bitmasks of up to 32 records. It emits the segments contained in the slice, plus each
pair's open runs at the two slice boundaries. These runs are then merged along the chromosome, so a segment can
be any length although no task reads more than one slice. Only pairs that share a segment are expanded to rows.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import Batches, Columns
from coinherit.functions.genome import is_autosomal
from coinherit.functions.measures import Measure
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.haplotype_pairs import HaplotypeBlocks
from coinherit.parallel.batches import map_groups
from coinherit.parallel.scratch import materialize, create_scratch_folder, write_table

RECORDS_PER_SLICE = 2**15

_WORD_BITS = 32
_FAR = 2**63 - 1
_GROUP = ["chrom", "block_a", "block_b"]

# A row in the `_FOUND` schema holds either a segment or a slice's serialized boundary runs (`ends`).
_SEGMENT = (
    "sample_a",
    "haplotype_a",
    "sample_b",
    "haplotype_b",
    "start_bp",
    "end_bp",
    "n_records",
)
_FOUND = (
    "chrom string, block_a int, block_b int, slice int, ends binary, sample_a string, haplotype_a int,"
    " sample_b string, haplotype_b int, start_bp bigint, end_bp bigint, n_records bigint"
)


def find_shared_segments(
    calls: CohortCalls, min_records: int = 50, min_bp: int = 100_000
) -> DataFrame:
    """Find maximal runs of common autosomal records at which two haplotypes match.

    A run must span at least `min_records` and `min_bp`. Records where either allele is unknown are skipped
    without breaking the run. Each row has `sample_a` and `haplotype_a` (1 or 2), which sort before `sample_b`
    and `haplotype_b`, then `chrom`, the first and last positions `start_bp` and `end_bp`, and `n_records`.
    """
    if min_records < 1:
        raise ValueError("a segment has at least one record")
    blocks = HaplotypeBlocks.of(len(calls.samples))
    finder = _SegmentFinder(calls.names, blocks, min_records, min_bp)
    known = Measure("binary", blocks.pack_known)
    decoded = calls.where(is_autosomal()).decode(
        "record_id", "chrom", "pos", "common", known=known
    )
    records = materialize(decoded.where("common").drop("common"))
    n_slices = math.ceil(records.count() / RECORDS_PER_SLICE) or 1
    partitioned = records.repartitionByRange(n_slices, "chrom", "pos", "record_id")
    block_pair_rows = blocks.deal(
        materialize(partitioned.withColumn("slice", F.spark_partition_id()))
    )

    scanned = map_groups(
        block_pair_rows, [*_GROUP, "slice"], finder.scan, _FOUND, ["pos", "record_id"]
    )
    scan_results = write_table(
        scanned, f"{create_scratch_folder(records.sparkSession, 'segments')}/found"
    )
    boundary_segments = map_groups(
        scan_results.where("ends IS NOT NULL"), _GROUP, finder.join, _FOUND, ["slice"]
    )
    a, b = (
        f"struct(sample_{side} AS sample, haplotype_{side} AS haplotype)"
        for side in "ab"
    )
    sides = {"a": f"least({a}, {b})", "b": f"greatest({a}, {b})"}
    pair_columns = (
        f"{sides[side]}.{name} AS {name}_{side}"
        for side in "ab"
        for name in ("sample", "haplotype")
    )
    segments = scan_results.union(boundary_segments).where("n_records IS NOT NULL")
    return segments.selectExpr(
        *pair_columns, "chrom", "start_bp", "end_bp", "n_records"
    )


class _Stretch(NamedTuple):
    """Per-pair summary of a record range: a mismatch flag and the matching prefix and suffix runs.

    Each run array has three rows: record count, first position and last position.
    """

    differs: np.ndarray
    opening: np.ndarray
    closing: np.ndarray

    def followed_by(self, other: "_Stretch") -> tuple["_Stretch", np.ndarray]:
        """Merge with the next range; return the result and the runs now closed by a mismatch on both sides."""
        (n, first, last), (next_n, next_first, next_last) = self.closing, other.opening
        middle = np.stack(
            [n + next_n, np.minimum(first, next_first), np.maximum(last, next_last)]
        )
        ends = np.where(self.differs, self.opening, middle), np.where(
            other.differs, other.closing, middle
        )
        middle[0] *= self.differs & other.differs
        return _Stretch(self.differs | other.differs, *ends), middle


def _compare(
    a: np.ndarray, b: np.ndarray, positions: np.ndarray, pairs: tuple[np.ndarray, ...]
) -> _Stretch:
    """Compare haplotype pairs over a few records, using bitmasks with one bit per record."""
    bits = np.uint64(1) << np.arange(len(positions), dtype=np.uint64)
    one = np.uint64(1)
    sides = zip((a, b), pairs)
    ref_a, alt_a, ref_b, alt_b = (
        (bits @ (side == allele))[idx] for side, idx in sides for allele in (0, 1)
    )
    matches = ref_a & ref_b | alt_a & alt_b
    mismatches = ref_a & alt_b | alt_a & ref_b
    first_positions = np.append(_FAR, positions)
    last_positions = np.append(-_FAR, positions)

    def bit_length(words: np.ndarray) -> np.ndarray:
        return np.frexp(words)[1]

    def summarize_run(words: np.ndarray) -> np.ndarray:
        lowest = bit_length(words & -words)
        highest = bit_length(words)
        return np.stack(
            [np.bitwise_count(words), first_positions[lowest], last_positions[highest]]
        )

    prefix_mask = (mismatches & -mismatches) - one
    suffix_mask = -(one << bit_length(mismatches).astype(np.uint64))
    return _Stretch(
        mismatches != 0,
        summarize_run(matches & prefix_mask),
        summarize_run(matches & suffix_mask),
    )


@dataclass(frozen=True)
class _SegmentFinder:
    """The scan and merge stages of segment detection for one block pair on one chromosome."""

    samples: pa.Array
    blocks: HaplotypeBlocks
    min_records: int
    min_bp: int

    def scan(self, batches: Batches) -> Iterator[Columns]:
        """Yield the segments inside a slice, then its boundary runs (`ends`).

        Words hold at most `min_records` records, so no segment fits between two mismatches in one word.
        """
        acc = None
        width = min(_WORD_BITS, self.min_records)
        for batch in batches:
            pairs = self._pairs(batch)
            for word in (
                batch.slice(start, width) for start in range(0, len(batch), width)
            ):
                summary = _compare(
                    *self.blocks.sides(word), word["pos"].to_numpy(), pairs
                )
                acc, *closed_runs = acc.followed_by(summary) if acc else [summary]
                yield from self._segments(batch, pairs, closed_runs)
        ends = pa.compress(np.vstack(acc), "zstd", asbytes=True)
        yield batch.slice(0, 1).to_pydict() | dict.fromkeys(_SEGMENT, [None]) | {
            "ends": [ends]
        }

    def join(self, batches: Batches) -> Iterator[Columns]:
        """Merge the runs of consecutive slices and yield the segments that touch a slice boundary."""
        acc = None
        for batch in batches:
            pairs = self._pairs(batch)
            for ends in batch["ends"]:
                rows = np.frombuffer(
                    pa.decompress(ends.as_buffer(), 7 * 8 * len(pairs[0]), "zstd"),
                    np.int64,
                )
                differs, *runs = np.split(rows.reshape(7, -1), [1, 4])
                summary = _Stretch(differs[0] != 0, *runs)
                acc, *closed_runs = acc.followed_by(summary) if acc else [summary]
                yield from self._segments(batch, pairs, closed_runs)
        yield from self._segments(
            batch, pairs, [acc.opening * acc.differs, acc.closing]
        )

    def _pairs(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        mask = np.ones((self.blocks.size, self.blocks.size), bool)
        return np.nonzero(
            np.triu(mask, 1) if batch["block_a"][0] == batch["block_b"][0] else mask
        )

    def _segments(
        self, batch: pa.RecordBatch, pairs: tuple, runs: Iterable[np.ndarray]
    ) -> Iterator[Columns]:
        for n, first, last in runs:
            selected = np.flatnonzero(
                (n >= self.min_records) & (last - first >= self.min_bp)
            )
            columns = {
                name: pa.repeat(batch[name][0], len(selected))
                for name in (*_GROUP, "slice")
            }
            for side, indices in zip("ab", pairs):
                block_offset = batch[f"block_{side}"][0].as_py() * self.blocks.size
                haplotype, sample = np.divmod(
                    block_offset + indices[selected], len(self.samples)
                )
                columns |= {
                    f"sample_{side}": self.samples.take(sample),
                    f"haplotype_{side}": haplotype + 1,
                }
            extent = {
                "start_bp": first[selected],
                "end_bp": last[selected],
                "n_records": n[selected],
            }
            yield columns | extent | {"ends": pa.nulls(len(selected))}
