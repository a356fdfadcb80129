"""Pairwise computation over records, split into tiles of bounded size.

LD is a many-to-many comparison, so a join would produce a row for every candidate pair.
Instead, Spark moves only the records. Each task processes a block of the pair matrix as a `Tile`,
scores it with matrix products and emits only the required pairs or partial sums.
"""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import Columns, unpack_2bit
from coinherit.functions.correlation import PairwiseCorrelation
from coinherit.functions.genome import position_bin
from coinherit.parallel.batches import map_groups, map_partitions
from coinherit.parallel.joins import attach, fits_broadcast, estimate_row_bytes
from coinherit.parallel.scratch import materialize

# Approximate size limits for each part of a shuffled group. A task holds two parts.
PART_ROWS = 4096
PART_BYTES = 32 * 2**20

# Rows per tile side, and a cap on the packed bytes per side for very wide cohorts.
TILE_ROWS = (128, 1024)
SIDE_BYTES = 2**20

# Width, in windows, of a position bin whose records are processed together.
WINDOWS_PER_STRETCH = 4


@dataclass(frozen=True)
class Tile:
    """A block of the pair matrix, `a` by `b`. `paired` masks the cells this tile is responsible for."""

    a: pa.RecordBatch
    b: pa.RecordBatch
    paired: np.ndarray

    def scores(self, column: str = "dosages") -> PairwiseCorrelation:
        return PairwiseCorrelation(
            unpack_2bit(self.a[column]), unpack_2bit(self.b[column])
        )

    def sides(self, column: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a numeric column from both sides, shaped for NumPy broadcasting over the tile."""
        return self.a[column].to_numpy()[:, None], self.b[column].to_numpy()[None, :]

    @property
    def others(self) -> np.ndarray:
        """The `paired` mask, excluding self-pairs."""
        return self.paired & np.not_equal(*self.sides("record_id"))


Kernel = Callable[[Tile], Columns]

# Given a sorted group, returns the half-open range [begin, end) of rows that each row pairs with.
PairRangeFunction = Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def map_index_tiles(
    index: DataFrame,
    partners: DataFrame,
    on: Sequence[str],
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run `kernel` over each index record (a) and every partner (b) that matches it on the join keys `on`.

    A small index is broadcast, so the partners are processed without a shuffle. Otherwise both
    sides are split into parts and shuffled into a grid of part pairs. `index` is read twice.
    """
    index, partners = (
        df.withColumn("_scope", F.concat_ws("\t", *on)) for df in (index, partners)
    )
    map_tiles = _map_broadcast_tiles if fits_broadcast(index) else _map_grid_tiles
    return map_tiles(index, partners, kernel, schema)


def _map_broadcast_tiles(
    index: DataFrame, partners: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    broadcast_index = index.sparkSession.sparkContext.broadcast(
        dict(_group_by_scope(index.toArrow()))
    )

    def score_partition(batches):
        for batch in batches:
            for scope, partner_rows in _group_by_scope(pa.Table.from_batches([batch])):
                if scope in broadcast_index.value:
                    yield from map(
                        kernel,
                        _iter_full_tiles(broadcast_index.value[scope], partner_rows),
                    )

    return map_partitions(partners, score_partition, schema)


def _group_by_scope(table: pa.Table) -> Iterator[tuple[str, pa.RecordBatch]]:
    indexed_scopes = pa.table({"scope": table["_scope"], "row": np.arange(len(table))})
    groups = indexed_scopes.group_by("scope", use_threads=False).aggregate(
        [("row", "list")]
    )
    for scope, row_indices in zip(groups["scope"], groups["row_list"]):
        yield scope.as_py(), pa.concat_batches(
            table.take(row_indices.values).to_batches()
        )


def _map_grid_tiles(
    index: DataFrame, partners: DataFrame, kernel: Kernel, schema: str
) -> DataFrame:
    sides = {"a": materialize(index), "b": materialize(partners)}
    part_counts = [
        _count_parts(df, ["_scope"], f"_parts_{side}") for side, df in sides.items()
    ]
    grid_df = materialize(part_counts[0].join(part_counts[1], "_scope"))

    def replicate_side(side: str, other_side: str) -> DataFrame:
        return attach(sides[side], grid_df, ["_scope"], "record_id").selectExpr(
            "*",
            f"'{side}' = 'a' AS _is_index",
            f"pmod(xxhash64(record_id), _parts_{side}) AS _part_{side}",
            f"explode(sequence(0L, _parts_{other_side} - 1)) AS _part_{other_side}",
        )

    def score_group(batches):
        group = pa.concat_batches(list(batches))
        is_index = group["_is_index"].to_numpy(zero_copy_only=False)
        yield from map(
            kernel, _iter_full_tiles(group.filter(is_index), group.filter(~is_index))
        )

    cells_df = replicate_side("a", "b").unionByName(
        replicate_side("b", "a"), allowMissingColumns=True
    )
    return map_groups(cells_df, ["_scope", "_part_a", "_part_b"], score_group, schema)


def _iter_full_tiles(a: pa.RecordBatch, b: pa.RecordBatch) -> Iterator[Tile]:
    height = _max_rows_per_side(a, 2 * TILE_ROWS[0])
    width = _max_rows_per_side(b, TILE_ROWS[1])
    for row_offset in range(0, len(a), height):
        for column_offset in range(0, len(b), width):
            a_slice = a.slice(row_offset, height)
            b_slice = b.slice(column_offset, width)
            yield Tile(a_slice, b_slice, np.ones((len(a_slice), len(b_slice)), bool))


def _max_rows_per_side(batch: pa.RecordBatch, max_rows: int) -> int:
    return max(8, min(max_rows, SIDE_BYTES * len(batch) // max(batch.nbytes, 1)))


def _count_parts(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    n_parts = F.greatest(
        F.count("*") / PART_ROWS, F.sum(estimate_row_bytes(df)) / PART_BYTES
    )
    return df.groupBy(*keys).agg(F.ceil(n_parts).alias(name))


def split_skewed_groups(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Salt oversized groups, adding each group's part count (`_parts`) and each row's part id (`_part`)."""
    skewed_df = _count_parts(df, keys, "_parts").where("_parts > 1")
    if skewed_df.isEmpty():
        return df.selectExpr("*", "1L AS _parts", "0L AS _part")
    return (
        attach(df, materialize(skewed_df), keys, "record_id", "left")
        .fillna(1, ["_parts"])
        .selectExpr("*", "pmod(xxhash64(record_id, _parts), _parts) AS _part")
    )


def map_group_tiles(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    reach: PairRangeFunction,
    kernel: Kernel,
    schema: str,
) -> DataFrame:
    """Run `kernel` over the pairs that `reach` selects within each group, sorted by `order`.

    Skewed groups are split into parts, and each pair of parts is processed separately. `df` is read twice.
    """
    part_pairs_df = (
        split_skewed_groups(df, keys)
        .selectExpr("*", "explode(sequence(0L, _parts - 1)) AS _other")
        .selectExpr(
            *df.columns,
            "least(_part, _other) * _parts + greatest(_part, _other) AS _meeting",
            "int(sign(_part - _other)) AS _side",
        )
    )

    def score_group(batches):
        group = pa.concat_batches(list(batches)).sort_by(
            [(name, "ascending") for name in order]
        )
        yield from map(kernel, _iter_banded_tiles(group, *reach(group)))

    return map_groups(part_pairs_df, [*keys, "_meeting"], score_group, schema)


def _iter_banded_tiles(
    group: pa.RecordBatch, begin: np.ndarray, end: np.ndarray
) -> Iterator[Tile]:
    """Yield tiles covering the band [begin, end). Sides -1 and 1 are two parts; side 0 pairs with itself."""
    sides = group["_side"].to_numpy()
    height, width = (_max_rows_per_side(group, max_rows) for max_rows in TILE_ROWS)
    for side in np.unique(sides):
        side_rows = np.flatnonzero((sides == side) & (begin < end))
        opposite_rows = np.flatnonzero(sides == -side)
        for row_offset in range(0, len(side_rows), height):
            a = side_rows[row_offset : row_offset + height]
            band = opposite_rows[
                slice(*np.searchsorted(opposite_rows, [begin[a].min(), end[a].max()]))
            ]
            for column_offset in range(0, len(band), width):
                b = band[column_offset : column_offset + width]
                yield Tile(
                    group.take(a),
                    group.take(b),
                    (begin[a, None] <= b) & (b < end[a, None]),
                )


def assign_position_bins(
    records: DataFrame, width: int, before: int = 0, after: int = 0
) -> DataFrame:
    """Assign records to bins (`_stretch`) of `width` bp, each extended by flanks of `before` and `after` bp.

    A record is marked `_owned` in the bin that contains it and replicated to bins whose flanks cover it.
    """
    bin_ids = F.sequence(
        position_bin(f"pos - {after}", width), position_bin(f"pos + {before}", width)
    )
    return records.withColumn("_stretch", F.explode(bin_ids)).withColumn(
        "_owned", position_bin("pos", width) == F.col("_stretch")
    )


def map_nearby_tiles(
    records: DataFrame,
    window_bp: int,
    kernel: Kernel,
    schema: str,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Run `kernel` over each record (a) paired with itself and the following records (b) within `window_bp`.

    Records are ordered by position, then record_id, and are paired only if they match on `group_by`.
    `records` is read twice.
    """

    def get_pair_ranges(group):
        pos = group["pos"].to_numpy()
        row_indices = np.arange(len(group))
        is_owned = group["_owned"].to_numpy(zero_copy_only=False)
        return row_indices, np.where(
            is_owned, np.searchsorted(pos, pos + window_bp, "right"), row_indices
        )

    binned_df = assign_position_bins(
        records, WINDOWS_PER_STRETCH * window_bp + 1, after=window_bp
    )
    keys = [*group_by, "chrom", "_stretch"]
    return map_group_tiles(
        binned_df, keys, ["pos", "record_id"], get_pair_ranges, kernel, schema
    )
