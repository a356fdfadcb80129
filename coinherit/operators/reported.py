"""Analyses of variant pairs reported by other studies."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.text import null_to_dot
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import LOCATION, MIN_R2, pair_sums, suffixed_name
from coinherit.parallel.joins import attach, first_per_key
from coinherit.parallel.scratch import materialize


def filter_scored_pairs(pairs: DataFrame) -> DataFrame:
    """Keep pairs with a non-null `r2` and fill a null `study` with `unknown`."""
    return pairs.where("r2 IS NOT NULL").fillna("unknown", ["study"])


def check_replication(
    pairs: DataFrame, calls: CohortCalls, min_r2: float = MIN_R2
) -> DataFrame:
    """Recompute r2 in the cohort and label each pair `replicated`, `weaker`, `undefined` or `not_found`.

    Each side of a pair is joined to the first record with the same chromosome, position and ID.
    """
    decoded = calls.decode(*LOCATION, "dosages").withColumn(
        "snp_id", null_to_dot("snp_id")
    )
    records = materialize(
        first_per_key(decoded, ["chrom", "pos", "snp_id"], "record_id")
    )
    pairs = base_pairs = materialize(pairs.withColumnRenamed("r2", "reported_r2"))
    for side in "ab":
        suffixed = records.toDF(
            *(suffixed_name(name, side) for name in records.columns)
        )
        pairs = attach(
            pairs,
            suffixed,
            [f"chr_{side}", f"bp_{side}", f"snp_{side}"],
            "line_no",
            "left",
            base_pairs,
        )
    status = f"""CASE WHEN record_a IS NULL OR record_b IS NULL THEN 'not_found'
                      WHEN r2 IS NULL THEN 'undefined'
                      WHEN r2 >= {min_r2}D THEN 'replicated' ELSE 'weaker' END AS status"""
    return pairs.withColumn("r2", pair_sums("dosages_a", "dosages_b").r2).selectExpr(
        "report_name", "line_no", "record_a", "record_b", "reported_r2", "r2", status
    )


def estimate_tagged_positions(
    pairs: DataFrame, percents: Sequence[int] = (50, 80, 100)
) -> DataFrame:
    """Count pairs and estimate the number of distinct tagged positions per study and r2 threshold.

    The estimate comes from a HyperLogLog sketch with a standard error below 1%.
    """
    return (
        filter_scored_pairs(pairs)
        .where("chr_a != chr_b OR bp_a != bp_b")
        .withColumn("min_percent", F.explode(F.lit(list(percents))))
        .where("r2 >= min_percent / 100")
        .groupBy("study", "min_percent")
        .agg(
            F.count("*").alias("n_pairs"),
            F.expr(
                "hll_sketch_estimate(hll_sketch_agg(xxhash64(chr_b, bp_b), 14)) AS n_tagged"
            ),
        )
    )
