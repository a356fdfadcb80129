"""Compute a cohort's haplotype frequencies around listed SNPs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import Batches, Columns
from coinherit.functions.calls import Calls
from coinherit.functions.genome import n_alts
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.identifiers import flag_listed_ids
from coinherit.parallel.batches import map_partitions
from coinherit.parallel.joins import attach
from coinherit.parallel.running import Ordered
from coinherit.parallel.scratch import materialize


def haplotype_frequencies(
    calls: CohortCalls, snp_ids: DataFrame, flank: int = 2
) -> DataFrame:
    """Count the haplotypes spanning each index record and the `flank` nearest common records on each side.

    Only samples that are diploid and phased at all of those records are counted.
    """
    calls = calls.on_listed_chromosomes(snp_ids)
    # Build the windows from a narrow projection, then fetch calls only for the records in a window.
    narrow_df = materialize(
        calls.decode("record_id", "chrom", "pos", "snp_id", "common")
    )
    records = flag_listed_ids(narrow_df, snp_ids, "is_index").where(
        "common OR is_index"
    )
    ranked_df = materialize(
        Ordered.by_columns(records, ["chrom"], ["pos", "record_id"]).sum_before(
            F.expr("int(common)"), "rank"
        )
    )
    index_df = ranked_df.where("is_index").withColumnRenamed("record_id", "centre")
    rank_range = f"sequence(rank - {flank}, rank + {flank} - int(NOT common))"
    members_df = materialize(
        index_df.selectExpr("centre", "chrom", f"explode({rank_range}) AS rank")
        .join(
            ranked_df.where("common").select("chrom", "rank", "record_id"),
            ["chrom", "rank"],
        )
        .select("centre", "record_id")
        .union(index_df.where("NOT common").select("centre", "centre"))
    )
    member_calls_df = calls.with_ids(members_df).decode(
        "record_id", "pos", "alt_alleles", "calls"
    )
    member_struct = F.struct("pos", "record_id", n_alts().alias("n_alts"), "calls")
    windows_df = (
        attach(members_df, materialize(member_calls_df), ["record_id"], "centre")
        .groupBy("centre")
        .agg(F.sort_array(F.collect_list(member_struct)).alias("members"))
        .withColumnRenamed("centre", "record_id")
    )
    schema = "record_id bigint, haplotype string, n_copies bigint, frequency double"
    return map_partitions(windows_df, _count_haplotypes, schema)


def _count_haplotypes(batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for record_id, window in zip(batch["record_id"], batch["members"]):
            members = window.values
            genotypes = Calls(
                members.field("calls"), members.field("n_alts").to_numpy()
            ).genotypes
            is_fully_phased = genotypes.phased.all(axis=0)
            allele_matrix = np.hstack(
                [
                    genotypes.first[:, is_fully_phased],
                    genotypes.second[:, is_fully_phased],
                ]
            )
            haplotypes, n_copies = np.unique(
                allele_matrix.T, axis=0, return_counts=True
            )
            yield {
                "record_id": pa.repeat(record_id, len(haplotypes)),
                "haplotype": [
                    "-".join(map(str, alleles)) for alleles in haplotypes.tolist()
                ],
                "n_copies": n_copies,
                "frequency": n_copies / allele_matrix.shape[1],
            }
