"""Multiallelic splitting and INFO allele statistics for a cohort's variant records."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import from_bytes
from coinherit.functions.calls import BAR, DOT, SLASH, TAB, ZERO, Genotypes
from coinherit.operators.genotypes import CohortCalls
from coinherit.parallel.batches import get_ddl_fields


def split_multiallelic(calls: CohortCalls) -> DataFrame:
    """Return one row per record and ALT, with `genotypes` encoding that ALT as 1 and other alleles as 0."""
    passthrough_cols = ("record_id", "chrom", "pos", "ref_allele")

    def split_chunks(chunks):
        for rows, chunk in chunks:
            genotypes = chunk.genotypes
            alts = rows["alts"].flatten()
            alt_offsets = np.cumsum(genotypes.n_alts) - genotypes.n_alts
            for alt in range(1, int(genotypes.n_alts.max()) + 1):
                rows_with_alt = np.flatnonzero(genotypes.n_alts >= alt)
                yield {
                    name: rows[name].take(rows_with_alt) for name in passthrough_cols
                } | {
                    "alt_no": np.full(len(rows_with_alt), alt),
                    "alt_allele": alts.take(alt_offsets[rows_with_alt] + alt - 1),
                    "genotypes": _format_biallelic(genotypes, rows_with_alt, alt),
                    "ac": genotypes.alt_counts[rows_with_alt, alt - 1],
                }

    alt_fields = "alt_no int, alt_allele string, genotypes string, ac bigint"
    records = calls.records.withColumn(
        "alts", F.expr("split(coalesce(alt_alleles, '.'), ',')")
    )
    return (
        calls.with_records(records)
        .map(
            split_chunks,
            ", ".join([*get_ddl_fields(records, passthrough_cols), alt_fields]),
            [*passthrough_cols, "alts"],
        )
        .select(
            "record_id",
            "alt_no",
            "chrom",
            "pos",
            "ref_allele",
            "alt_allele",
            "genotypes",
            "ac",
        )
    )


def _format_biallelic(genotypes: Genotypes, rows: np.ndarray, alt: int) -> pa.Array:
    """Format the genotypes of `rows` as tab-separated biallelic calls for `alt`.

    Reserves a tab and three characters per genotype, then drops the unused bytes.
    """
    diploid = genotypes.diploid[rows]
    buffer = np.zeros((*diploid.shape, 4), np.uint8)
    buffer[:, 1:, 0] = TAB
    buffer[..., 1] = (genotypes.first[rows] == alt) + np.uint8(ZERO)
    buffer[..., 1][~genotypes.called[rows]] = DOT
    buffer[..., 2] = (
        np.where(genotypes.phased[rows], np.uint8(BAR), np.uint8(SLASH)) * diploid
    )
    buffer[..., 3] = ((genotypes.second[rows] == alt) + np.uint8(ZERO)) * diploid
    is_used = buffer != 0
    return from_bytes(buffer[is_used], np.count_nonzero(is_used, axis=(1, 2)))


def refresh_info(calls: CohortCalls) -> DataFrame:
    """Recompute AC, AF and AN in each record's `info` for the cohort, preserving all other entries."""
    # Compute AF in ten-thousandths with integer arithmetic, so that exact ties round up.
    scaled_af = "((20000 * ac + an) div (2 * an))"
    af_expr = f"if(an = 0, '.', concat({scaled_af} div 10000, '.', lpad({scaled_af} % 10000, 4, '0')))"
    is_other_entry = "entry NOT IN ('', '.') AND substring_index(entry, '=', 1) NOT IN ('AC', 'AF', 'AN')"
    info_expr = f"""concat_ws(';',
        concat('AC=', array_join(alt_counts, ',')),
        concat('AF=', array_join(transform(alt_counts, ac -> {af_expr}), ',')),
        concat('AN=', an),
        filter(split(info, ';'), entry -> {is_other_entry}))"""
    allele_counts = calls.decode("record_id", "info", "an", "alt_counts")
    return allele_counts.selectExpr("record_id", "an", f"{info_expr} AS info")
