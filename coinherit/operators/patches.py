"""Update record IDs for ordered output without a shuffle join between the calls and the merge table."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coinherit.callset import CallSet, with_call_text
from coinherit.parallel.joins import attach, fits_broadcast
from coinherit.parallel.scratch import materialize
from coinherit.parallel.sections import Placement, Sections


def patch_ids(callset: CallSet, merges: DataFrame) -> CallSet:
    """Apply `update_ids` to a whole call set. Copies of a record are adjacent and ordered by new ID.

    A small merge table is broadcast. Otherwise only the IDs are joined to it, producing a patch of the
    changed records. A small patch is broadcast too, so the calls are not shuffled. A large patch takes
    one shuffle, which co-locates each section's calls and patch rows in the task that can write them.
    """
    callset = callset.with_records(with_call_text(callset.records), in_place=True)
    valid_merges = merges.where("old_rsid != '.'")
    id_mapping = valid_merges.selectExpr(
        "old_rsid AS snp_id", "coalesce(new_rsid, old_rsid) AS new_id"
    )
    if fits_broadcast(id_mapping):
        return callset.with_records(
            _apply_new_ids(
                _broadcast_join_new_ids(callset.records, id_mapping, "snp_id")
            ),
            in_place=True,
        )

    callset = callset.sectioned()
    ids = materialize(
        callset.records.where("snp_id != '.'").select("section", "record_id", "snp_id")
    )
    patch = materialize(attach(ids, id_mapping, ["snp_id"], "record_id").drop("snp_id"))
    if fits_broadcast(patch):
        return callset.with_records(
            _apply_new_ids(
                _broadcast_join_new_ids(callset.records, patch, "record_id")
            ),
            in_place=True,
        )
    patched = _apply_new_ids(
        _sort_merge_new_ids(callset.records, patch, callset.sections)
    )
    return replace(
        callset.with_records(patched),
        sections=callset.sections.placed(Placement.IN_ORDER),
    )


def _broadcast_join_new_ids(
    records: DataFrame, id_mapping: DataFrame, join_key: str
) -> DataFrame:
    """Add `new_id` from `id_mapping`, which the caller must have checked is small enough to broadcast."""
    new_ids = id_mapping.groupBy(join_key).agg(
        F.expr("sort_array(collect_list(new_id)) AS new_id")
    )
    return records.join(F.broadcast(new_ids), join_key, "left").withColumn(
        "new_id", F.explode_outer("new_id")
    )


def _sort_merge_new_ids(
    records: DataFrame, patch: DataFrame, sections: Sections
) -> DataFrame:
    """Add `new_id` by sorting patch rows after their record and forward-filling the record's columns.

    A join would shuffle on all of its keys and lose the partitioning by section.
    """
    combined = sections.gather(records.unionByName(patch, allowMissingColumns=True))
    window = Window.partitionBy("section", "record_id").orderBy("new_id")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    fill_exprs = {
        name: F.first(name).over(window)
        for name in records.columns
        if name not in patch.columns
    }
    filled = combined.withColumns(
        fill_exprs | {"_n_changes": F.count("new_id").over(window)}
    )
    return filled.where("new_id IS NOT NULL OR _n_changes = 0").drop("_n_changes")


def _apply_new_ids(records: DataFrame) -> DataFrame:
    id_columns = {"old_id": F.col("snp_id"), "snp_id": F.coalesce("new_id", "snp_id")}
    return records.withColumns(id_columns).drop("new_id")
