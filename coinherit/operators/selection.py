"""Selection of representative variants: pruning, clumping, tagging and grouping by LD."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import Columns, nonzero_indices
from coinherit.operators.copies import SAME, fold_copies, with_nodes
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import (
    LOCATION,
    MIN_R2,
    STRONG_R2,
    WINDOW_BP,
    index_and_partners,
    index_ld,
    nearby_ld,
)
from coinherit.parallel.graphs import (
    components,
    greedy_independent_set,
    greedy_cover,
    label_connected_components,
)
from coinherit.parallel.joins import attach, first_per_key
from coinherit.parallel.scratch import materialize
from coinherit.parallel.tiles import Tile, map_nearby_tiles


def _build_graph_nodes(
    calls: CohortCalls, only_common: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Return the nodes of the LD graph, and the records annotated with their `node`.

    Duplicate records are in LD with each other and have the same neighbours, so they share a node.
    A constant record has no edges, even to its duplicates, and is excluded from the graph.
    """
    records = calls.decode("record_id", *SAME, "common", "varies")
    records = materialize(records.where("common") if only_common else records)
    nodes = fold_copies(records.where("varies"))
    return nodes, with_nodes(records, nodes)


def prune(
    calls: CohortCalls, min_r2: float = MIN_R2, window_bp: int = WINDOW_BP
) -> DataFrame:
    """LD-prune common records: each is `kept` unless in LD with an earlier kept record within `window_bp`.

    `pruned_by` is the earliest such record.
    """
    nodes, members = _build_graph_nodes(calls)
    pairs = nearby_ld(nodes, ("record_id", "chrom", "pos"), min_r2, window_bp)
    edges = materialize(
        pairs.selectExpr(
            "chr_b AS chrom",
            "bp_b AS pos",
            "record_b AS node",
            "record_a AS other",
            "bp_a",
        )
    )
    representatives = (
        edges.join(greedy_independent_set(edges, ["pos"]).toDF("other"), "other")
        .groupBy("node")
        .agg(F.expr("min(struct(bp_a, other)).other AS keeper"))
    )
    return members.join(representatives, "node", "left").selectExpr(
        "record_id",
        "chrom",
        "pos",
        "coalesce(keeper = record_id, true) AS kept",
        "nullif(keeper, record_id) AS pruned_by",
    )


def select_tags(
    calls: CohortCalls, min_r2: float = STRONG_R2, window_bp: int = WINDOW_BP
) -> DataFrame:
    """Greedily select tag SNPs until every common record is a tag or in LD with one within `window_bp`.

    Implements the binning algorithm of Carlson et al. (2004).
    """
    nodes, members = _build_graph_nodes(calls)
    pairs = nearby_ld(nodes, ("record_id", "chrom", "pos", "copies"), min_r2, window_bp)
    both_directions = """stack(2, true, bp_a, record_a, record_b, copies_b,
        record_a != record_b, bp_b, record_b, record_a, copies_a) AS (new, pos, node, other, weight)"""
    edges = materialize(
        pairs.selectExpr("chr_a AS chrom", both_directions).where("new").drop("new")
    )
    return members.join(greedy_cover(edges), "node", "left").selectExpr(
        "record_id",
        "coalesce(tag, record_id) AS tag_record",
        "coalesce(tag = record_id, true) AS is_tag",
        "coalesce(covered, 1) AS bin_size",
    )


def find_ld_components(
    calls: CohortCalls, min_r2: float = STRONG_R2, window_bp: int = WINDOW_BP
) -> DataFrame:
    """Group all records into the connected components of the windowed LD graph."""

    def build_spanning_edges(tile: Tile) -> Columns:
        """Return at most one edge per record instead of one per LD pair, preserving connectivity."""
        records = pa.concat_batches([tile.a, tile.b])
        ids, first_row, inverse = np.unique(
            records["record_id"], return_index=True, return_inverse=True
        )
        a, b = nonzero_indices(tile.paired & tile.scores().reaches(min_r2))
        roots = ids[
            label_connected_components(len(ids), inverse[a], inverse[len(tile.a) + b])
        ]
        non_roots = records.take(first_row[roots != ids])
        return {
            "chrom": non_roots["chrom"],
            "pos": non_roots["pos"],
            "node": non_roots["record_id"],
            "other": roots[roots != ids],
        }

    nodes, members = _build_graph_nodes(calls, only_common=False)
    schema = "chrom string, pos bigint, node bigint, other bigint"
    edges = materialize(
        map_nearby_tiles(nodes, window_bp, build_spanning_edges, schema)
    )
    grouped = materialize(
        members.join(components(edges), "node", "left").selectExpr(
            "record_id", "pos", "coalesce(root, node) AS group_id"
        )
    )
    aggregates = (
        F.count("*").alias("group_size"),
        F.expr("max(pos) - min(pos) AS span_bp"),
    )
    groups = materialize(
        grouped.groupBy("group_id").agg(*aggregates).where("group_size > 1")
    )
    return (
        attach(grouped, groups, ["group_id"], "record_id", "left")
        .fillna({"group_size": 1, "span_bp": 0})
        .select("record_id", "group_id", "group_size", "span_bp")
    )


def clump(calls: CohortCalls, mentions: DataFrame, min_r2: float = MIN_R2) -> DataFrame:
    """Select lead variants from the index records and assign each record to the first lead in LD with it.

    Index records are processed in the order their IDs first appear in `mentions`; one that is not yet
    assigned to a lead becomes a lead. `r2` is the LD between a record and its lead.
    """
    priorities = mentions.groupBy("snp_id").agg(
        F.expr("min(struct(list_name, line_no, place)) AS turn")
    )
    decoded = calls.on_listed_chromosomes(mentions).decode(
        *LOCATION, "dosages", "varies"
    )
    index, partners = index_and_partners(decoded, mentions)
    # Deduplicate index records with identical dosages, since only the first can become a lead.
    candidates = materialize(
        first_per_key(
            index.where("varies").join(priorities, "snp_id"),
            ["chrom", "dosages"],
            "turn",
            "record_id",
        )
    )
    id_columns = ("record_id", "snp_id")
    pairs = materialize(
        index_ld(candidates.drop("turn"), partners.where("varies"), id_columns, min_r2)
    )
    ranks = candidates.selectExpr(
        "record_id", "struct(turn, record_id) AS turn", "chrom", "pos"
    )
    ranked_pairs = pairs.join(
        ranks.selectExpr("record_id AS record_a", "turn AS turn_a"), "record_a"
    )
    edges = materialize(
        ranked_pairs.join(ranks.withColumnRenamed("record_id", "record_b"), "record_b")
        .where("turn_a <= turn")
        .selectExpr("chrom", "pos", "record_b AS node", "record_a AS other", "turn")
    )
    lead_pairs = ranked_pairs.join(
        greedy_independent_set(edges, ["turn"]).toDF("record_a"), "record_a"
    )
    assigned = (
        first_per_key(lead_pairs, ["record_b"], "turn_a")
        .join(index.selectExpr("record_id AS record_b", "varies"), "record_b", "left")
        .selectExpr("record_b", "snp_b", "varies IS NOT NULL", "record_a", "r2")
    )
    constant_leads = index.where("NOT varies").selectExpr(
        "record_id", "snp_id", "true", "record_id", "NULL"
    )
    return assigned.union(constant_leads).toDF(
        "record_id", "snp_id", "is_index", "lead_record", "r2"
    )
