"""Update retired SNP identifiers from the catalogue's merge archive and audit the changes."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.genome import SITE_COLUMNS, format_rsid
from coinherit.parallel.batches import map_partitions
from coinherit.parallel.joins import attach, first_per_key
from coinherit.parallel.scratch import materialize

# Once at most this many chains are unresolved, a single task resolves them without further iterations.
LAST_WALKS = 200_000


def merge_table(archive: DataFrame) -> DataFrame:
    """Return `old_rsid` and `new_rsid` for archive rows that have both numbers, with no other cleaning."""
    complete_df = archive.where("old_num IS NOT NULL AND new_num IS NOT NULL")
    return complete_df.select(
        format_rsid("old_num").alias("old_rsid"),
        format_rsid("new_num").alias("new_rsid"),
    )


def matching_merges(merges: DataFrame, records: DataFrame) -> DataFrame:
    """Checkpoint and return the `merges` whose `old_rsid` is a `snp_id` in `records`, keeping duplicates.

    A single-hop update needs only these rows, so a job avoids reading and broadcasting the whole table
    for each step or wave. Neither side of the join is collected to the driver.
    """
    # The sort-merge join sorts the IDs anyway, so deduplicate in sort order and avoid a hash table.
    ids_df = first_per_key(
        records.selectExpr("snp_id AS old_rsid"), ["old_rsid"], "old_rsid"
    )
    return materialize(merges.join(ids_df.hint("merge"), "old_rsid", "left_semi"))


def _join_on_old_rsid(
    df: DataFrame,
    lookup_df: DataFrame,
    spread_by: str,
    id_column: str = "snp_id",
    census: DataFrame | None = None,
) -> DataFrame:
    """Left join `id_column` to `old_rsid` using `attach`. Rows with a null or `.` ID never match."""

    def add_join_key(source_df: DataFrame) -> DataFrame:
        return source_df.selectExpr("*", f"coalesce({id_column}, '.') AS old_rsid")

    valid_lookup_df = lookup_df.where("old_rsid != '.'")
    keyed_census = None if census is None else add_join_key(census)
    return attach(
        add_join_key(df), valid_lookup_df, ["old_rsid"], spread_by, "left", keyed_census
    ).drop("old_rsid")


def update_ids(
    records: DataFrame, merges: DataFrame, census: DataFrame | None = None
) -> DataFrame:
    """Update each `snp_id` by one hop through `merges`, keeping the previous value as `old_id`.

    IDs must match exactly. A record with several matching merges appears once per match. If
    `records` is expensive to compute, pass the upstream records it is derived from as `census`.
    """
    updates = {"old_id": F.col("snp_id"), "snp_id": F.coalesce("new_rsid", "snp_id")}
    return (
        _join_on_old_rsid(records, merges, "record_id", census=census)
        .withColumns(updates)
        .drop("new_rsid")
    )


def _successors(merges: DataFrame) -> DataFrame:
    """Return one row per `old_rsid`, with a null `new_rsid` where the merges conflict."""
    unique_successor = F.expr(
        "if(min(new_rsid) = max(new_rsid), min(new_rsid), NULL) AS new_rsid"
    )
    return merges.groupBy("old_rsid").agg(unique_successor)


def resolve_merges(merges: DataFrame) -> DataFrame:
    """Resolve the merge chain of each `old_rsid`, returning its `status`, `newest_rsid` and `hops`.

    The status is `conflict` if the chain reaches an ID with several successors, `cycle` if it never
    terminates, and `resolved` otherwise. Each iteration self-joins the links (pointer jumping), so
    the number of iterations is logarithmic in the length of the longest chain. Every unfinished
    acyclic chain has at least one more ID resolved per iteration, so once an iteration resolves
    nothing, only cycles remain.
    """
    links = materialize(
        _successors(merges).selectExpr(
            "old_rsid", "new_rsid AS reached", "1L AS hops", "new_rsid IS NULL AS ended"
        )
    )
    prev_n_unresolved, n_unresolved = None, math.inf
    while n_unresolved != prev_n_unresolved:
        links = materialize(
            links.where("ended").union(_advance_chains(links.where("NOT ended"), links))
        )
        prev_n_unresolved = n_unresolved
        n_unresolved = links.where("NOT ended").count()
        if n_unresolved <= LAST_WALKS:
            links = materialize(
                links.where("ended").union(_resolve_remaining_chains(links))
            )
            break
    return links.selectExpr(
        "old_rsid",
        "CASE WHEN NOT ended THEN 'cycle' WHEN reached IS NULL THEN 'conflict' ELSE 'resolved' END"
        " AS status",
        "if(ended, reached, NULL) AS newest_rsid",
        "if(ended AND reached IS NOT NULL, hops, NULL) AS hops",
    )


def _advance_chains(unresolved_df: DataFrame, links: DataFrame) -> DataFrame:
    next_links_df = links.toDF("reached", "next_reached", "next_hops", "next_ended")
    return attach(
        unresolved_df, next_links_df, ["reached"], "old_rsid", "left"
    ).selectExpr(
        "old_rsid",
        "if(next_hops IS NULL, reached, next_reached) AS reached",
        "hops + coalesce(next_hops, 0) AS hops",
        "coalesce(next_ended, true) AS ended",
    )


def _resolve_remaining_chains(links: DataFrame) -> DataFrame:
    """Resolve the unfinished chains in a single task, using the terminal links they point to."""
    unresolved_df = links.where("NOT ended")
    terminal_df = links.where("ended").join(
        unresolved_df.selectExpr("reached AS old_rsid"), "old_rsid", "left_semi"
    )

    def resolve_partition(batches):
        if not (batches := list(batches)):
            return
        rows = pa.concat_batches(batches)
        row_idx = np.arange(len(rows))
        next_idx = (
            pc.index_in(rows["reached"], rows["old_rsid"]).fill_null(-1).to_numpy()
        )
        is_last = next_idx < 0
        hops = rows["hops"].to_numpy()
        last_idx = np.where(is_last, row_idx, next_idx)
        hops_to_last = hops * ~is_last
        for _ in range(len(rows).bit_length()):
            last_idx, hops_to_last = (
                last_idx[last_idx],
                hops_to_last + hops_to_last[last_idx],
            )
        unresolved_idx = np.flatnonzero(pc.invert(rows["ended"]))
        yield {
            "old_rsid": rows["old_rsid"].take(unresolved_idx),
            "reached": rows["reached"].take(last_idx[unresolved_idx]),
            "hops": hops_to_last[unresolved_idx] + hops[last_idx[unresolved_idx]],
            "ended": is_last[last_idx[unresolved_idx]],
        }

    schema = "old_rsid string, reached string, hops bigint, ended boolean"
    return map_partitions(
        unresolved_df.union(terminal_df).repartition(1), resolve_partition, schema
    )


def update_to_newest(
    df: DataFrame,
    resolved_merges: DataFrame,
    census: DataFrame | None = None,
    spread_by: str = "record_id",
) -> DataFrame:
    """Update each `snp_id` to the newest ID found by `resolve_merges`, without duplicating rows.

    Adds `old_id` and `status`: `current`, `updated`, `conflict` or `cycle`.
    """
    updates = {
        "old_id": F.col("snp_id"),
        "snp_id": F.coalesce("newest_rsid", "snp_id"),
        "status": F.expr(
            "if(status = 'resolved', 'updated', coalesce(status, 'current'))"
        ),
    }
    joined_df = _join_on_old_rsid(
        df, resolved_merges.drop("hops"), spread_by, census=census
    )
    return joined_df.withColumns(updates).drop("newest_rsid")


def update_report_ids(pairs: DataFrame, merges: DataFrame) -> DataFrame:
    """Update `snp_a` and `snp_b` by one hop where the merges do not conflict, and add `n_changed`."""
    successors_df = materialize(_successors(merges))
    census = pairs
    pairs = pairs.withColumn("n_changed", F.lit(0))
    for side in "ab":
        new_id_expr = f"coalesce(new_rsid, snp_{side})"
        updates = {
            f"snp_{side}": F.expr(new_id_expr),
            "n_changed": F.expr(f"n_changed + int({new_id_expr} != snp_{side})"),
        }
        joined_df = _join_on_old_rsid(
            pairs, successors_df, "line_no", f"snp_{side}", census
        )
        pairs = joined_df.withColumns(updates).drop("new_rsid")
    return pairs


def flag_listed_ids(
    df: DataFrame, snp_ids: DataFrame, name: str, spread_by: str = "record_id"
) -> DataFrame:
    """Add a boolean column `name` indicating whether the row's `snp_id` is in `snp_ids`."""
    flags_df = snp_ids.selectExpr("snp_id AS old_rsid", f"true AS {name}").distinct()
    return _join_on_old_rsid(df, flags_df, spread_by).fillna(False, [name])


def _records_per_id(records: DataFrame) -> DataFrame:
    return (
        records.where("snp_id != '.'")
        .groupBy("snp_id")
        .agg(F.count("*").alias("n_records"))
    )


def audit_archive(archive: DataFrame, records: DataFrame) -> DataFrame:
    """Report retired rs numbers with multiple, incomplete or self-referencing archive rows.

    `extra_rows` is the number of records that `update_ids` would add because of them.
    """
    invalid_df = (
        archive.groupBy("old_num", "new_num")
        .count()
        .groupBy("old_num")
        .agg(
            F.expr("sum(count) AS n_rows"),
            F.expr("sum(if(new_num IS NULL, count, 0)) AS n_incomplete"),
            F.expr("count(new_num) AS n_targets"),
            F.expr("bool_or(new_num <=> old_num) AS self_merge"),
        )
        .where("n_rows > 1 OR n_incomplete > 0 OR self_merge")
    )
    return (
        invalid_df.join(
            _records_per_id(records), format_rsid("old_num") == F.col("snp_id"), "left"
        )
        .drop("snp_id")
        .fillna(0, ["n_records"])
        .selectExpr(
            "*", "n_records * greatest(n_rows - n_incomplete - 1, 0) AS extra_rows"
        )
    )


def _counts_before_and_after_update(counts: DataFrame, merges: DataFrame) -> DataFrame:
    """Return record counts under the original ID (`n_before`) and under each updated ID (`n_after`)."""
    joined_df = counts.join(
        merges.distinct().withColumnRenamed("old_rsid", "snp_id"), "snp_id", "left"
    )
    other_columns = [
        name for name in counts.columns if name not in ("snp_id", "n_records")
    ]
    return counts.selectExpr(
        "snp_id", *other_columns, "n_records AS n_before", "0L AS n_after"
    ).union(
        joined_df.selectExpr(
            "coalesce(new_rsid, snp_id)", *other_columns, "0L", "n_records"
        )
    )


def audit_lists(
    list_entries: DataFrame, records: DataFrame, merges: DataFrame
) -> DataFrame:
    """Count the matching records per list and ID before and after the update, and assign a `status`."""
    counts_df = (
        _counts_before_and_after_update(_records_per_id(records), merges)
        .join(list_entries, "snp_id", "left_semi")
        .groupBy("snp_id")
        .agg(F.expr("sum(n_before) AS n_before"), F.expr("sum(n_after) AS n_after"))
    )
    retired_df = merges.selectExpr("old_rsid AS snp_id", "true AS retired").distinct()
    status = """CASE WHEN n_before > 0 AND n_after > 0 THEN 'found' WHEN n_before > 0 THEN 'lost'
                     WHEN n_after > 0 THEN 'gained' ELSE 'absent' END AS status"""
    return (
        list_entries.groupBy("list_name", "snp_id")
        .agg(F.count("*").alias("n_mentions"))
        .join(counts_df, "snp_id", "left")
        .join(retired_df, "snp_id", "left")
        .fillna({"n_before": 0, "n_after": 0, "retired": False})
        .selectExpr(
            "list_name",
            "snp_id",
            "n_mentions",
            "n_before",
            "n_after",
            "retired",
            status,
        )
    )


def find_collisions(
    records: DataFrame, merges: DataFrame, snp_ids: DataFrame
) -> DataFrame:
    """Find IDs that map to multiple sites after the update, which makes reports ambiguous."""
    counts = (
        records.where("snp_id != '.'")
        .fillna(".", ["alt_alleles"])
        .groupBy("snp_id", *SITE_COLUMNS)
        .agg(F.count("*").alias("n_records"))
    )
    collisions_df = (
        _counts_before_and_after_update(counts, merges)
        .groupBy("snp_id", *SITE_COLUMNS)
        .agg(F.expr("sum(n_before) AS n_before"), F.expr("sum(n_after) AS n_after"))
        .groupBy("snp_id")
        .agg(
            F.expr("count_if(n_after > 0) AS n_sites"),
            F.expr("sum(n_after) AS n_records"),
            F.expr("count(DISTINCT if(n_after > 0, chrom, NULL)) AS n_chroms"),
            F.expr("count_if(n_before > 0) AS n_sites_before"),
        )
        .where("n_sites > 1")
    )
    return flag_listed_ids(collisions_df, snp_ids, "listed", spread_by="n_records")
