"""Select control variants matched to the listed SNPs, as the background for enrichment tests."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinherit.functions.arrays import Columns
from coinherit.functions.genome import is_autosomal
from coinherit.operators.copies import fold_copies, with_nodes
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.identifiers import flag_listed_ids
from coinherit.operators.ld import (
    MIN_R2,
    WINDOW_BP,
    prepare_dosages,
    pair_columns,
    pair_schema,
)
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import materialize
from coinherit.parallel.tiles import Tile, map_index_tiles, map_nearby_tiles

# Records with equal values in these columns are equivalent for matching, apart from their ids.
_MATCHING_COLUMNS = ("proxies", "minor_copies", "n_dosages")


def matched_controls(
    calls: CohortCalls,
    snp_ids: DataFrame,
    n_controls: int = 10,
    max_maf_gap: float = 0.05,
    min_r2: float = MIN_R2,
    window_bp: int = WINDOW_BP,
) -> DataFrame:
    """Return the top `n_controls` controls for each polymorphic autosomal index record (Pers et al. 2015).

    A control is neither an index record nor a proxy of one, and its minor allele frequency (MAF)
    differs by at most `max_maf_gap`. Controls are ranked by proxy count difference, then MAF
    difference, then lowest id. Only distinct combinations of `_MATCHING_COLUMNS` are compared, and
    only within the same or adjacent MAF bins.
    """
    max_gap = Fraction(str(max_maf_gap))
    passthrough_cols = ("record_id", *_MATCHING_COLUMNS)

    def select_top_matches(tile: Tile) -> Columns:
        (minor_a, minor_b), (n_a, n_b) = tile.sides("minor_copies"), tile.sides(
            "n_dosages"
        )
        gap_numerator = np.abs(minor_a * n_b - minor_b * n_a)
        gap_denominator = 2 * n_a * n_b
        exceeds_gap = (
            gap_numerator * max_gap.denominator > gap_denominator * max_gap.numerator
        )
        ids = tile.sides("record_id")[1]
        proxy_diff = np.abs(np.subtract(*tile.sides("proxies")))
        top_idx = np.lexsort(
            np.broadcast_arrays(
                ids, gap_numerator / gap_denominator, proxy_diff, exceeds_gap
            )
        )[:, :n_controls]
        match_mask = np.zeros_like(exceeds_gap)
        np.put_along_axis(match_mask, top_idx, True, axis=1)
        match_mask &= ~exceeds_gap
        return pair_columns(tile, match_mask, passthrough_cols) | {
            "maf_gap": (gap_numerator / gap_denominator)[match_mask]
        }

    records = _with_proxy_counts(calls, snp_ids, min_r2, window_bp)
    index_records = records.where("is_index")
    maf_bin = F.expr(
        f"minor_copies * {max_gap.denominator} div (2 * n_dosages * {max(max_gap.numerator, 1)})"
    )
    index_keys = index_records.groupBy(*_MATCHING_COLUMNS).agg(
        F.min("record_id").alias("record_id")
    )
    candidates = _top_k_per_group(
        records.where("NOT is_index AND NOT near_index"),
        n_controls,
        _MATCHING_COLUMNS,
        "record_id",
    )
    pairs = map_index_tiles(
        materialize(
            index_keys.withColumn(
                "band", F.explode(F.sequence(maf_bin - 1, maf_bin + 1))
            )
        ),
        candidates.select(*passthrough_cols, maf_bin.alias("band")),
        ["band"],
        select_top_matches,
        f"{pair_schema(records, passthrough_cols)}, maf_gap double",
    )
    top_matches = _top_k_per_group(
        pairs,
        n_controls,
        ["record_a"],
        "abs(proxies_a - proxies_b)",
        "maf_gap",
        "record_b",
    )
    matches_by_key = materialize(
        top_matches.withColumnsRenamed(
            {f"{name}_a": name for name in _MATCHING_COLUMNS}
        )
    )
    return attach(
        index_records, matches_by_key, _MATCHING_COLUMNS, "record_id"
    ).selectExpr(
        *(
            "record_id AS index_record",
            "rank AS control_rank",
            "record_b AS control_record",
        ),
        *(
            "minor_copies / (2 * n_dosages) AS index_maf",
            "minor_copies_b / (2 * n_dosages_b) AS control_maf",
        ),
        *("proxies AS index_proxies", "proxies_b AS control_proxies"),
    )


def _top_k_per_group(
    df: DataFrame, k: int, keys: tuple[str, ...] | list[str], *order_by: str
) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*map(F.expr, order_by))
    )
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def _with_proxy_counts(
    calls: CohortCalls, snp_ids: DataFrame, min_r2: float, window_bp: int
) -> DataFrame:
    """Return checkpointed polymorphic autosomal records with `_MATCHING_COLUMNS`, `is_index` and `near_index`."""

    def count_proxies(tile: Tile) -> Columns:
        linked_ab = tile.paired & tile.scores().reaches(min_r2)
        linked_ba = (linked_ab & tile.others).T
        sums = {
            output_col: np.concatenate(
                [
                    linked_ab @ np.asarray(tile.b[name]),
                    linked_ba @ np.asarray(tile.a[name]),
                ]
            )
            for output_col, name in (("linked", "copies"), ("near_index", "is_index"))
        }
        return {
            "node": pa.concat_arrays([tile.a["record_id"], tile.b["record_id"]])
        } | sums

    decoded = materialize(
        prepare_dosages(calls.where(is_autosomal()), ("minor_copies", "n_dosages"))
    )
    records = flag_listed_ids(decoded, snp_ids, "is_index")
    nodes = fold_copies(records, "is_index")
    # Subtract 1 because a record is linked to itself but is not its own proxy.
    proxy_counts = materialize(
        map_nearby_tiles(
            nodes,
            window_bp,
            count_proxies,
            "node bigint, linked bigint, near_index boolean",
        )
        .groupBy("node")
        .agg(
            F.expr("sum(linked) - 1 AS proxies"),
            F.max("near_index").alias("near_index"),
        )
    )
    return materialize(
        attach(
            with_nodes(records, nodes, "is_index"), proxy_counts, ["node"], "record_id"
        )
    )
