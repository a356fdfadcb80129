"""Relatedness between populations (Fst) and between samples (kinship)."""

import math
from collections import defaultdict
from collections.abc import Iterator
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import (
    MISSING,
    Batches,
    Columns,
    membership,
    pack_2bit,
    safe_divide,
    to_list_array,
    iter_rows,
    unpack_2bit,
)
from coinherit.functions.calls import mask_unknown
from coinherit.functions.genome import is_autosomal, n_alts
from coinherit.functions.independent_sets import maximum_independent_set
from coinherit.operators.genotypes import CohortCalls
from coinherit.parallel.batches import create_local_dataframe, map_groups, parallelism
from coinherit.parallel.graphs import components
from coinherit.parallel.scratch import materialize

# Samples are compared one pair of blocks at a time to bound the size of each task's matrices.
SAMPLES_PER_BLOCK = 1024

# Maximum hash buckets per block pair, capped because a single task sums the matrices of all its buckets.
MAX_PORTIONS = 128

# Exclusive lower bound on kinship for each degree of relationship (Manichaikul et al. 2010).
RELATIONS = {"duplicate": 0.354, "first": 0.177, "second": 0.0884}


def _filter_biallelic_autosomal(calls: CohortCalls) -> CohortCalls:
    return calls.where(is_autosomal() & (n_alts() == 1))


def compute_pairwise_fst(calls: CohortCalls) -> DataFrame:
    """Compute Hudson's Fst for each pair of populations as a ratio of sums (Bhatia et al. 2013)."""
    groups = calls.groups("pop")
    in_pop = membership(groups.values(), len(calls.samples))
    upper = np.triu_indices(len(groups), 1)
    pop_columns = {
        f"pop_{side}": pa.array(groups, pa.string()).take(idx)
        for side, idx in zip("ab", upper)
    }

    def to_columns(sums: np.ndarray) -> Columns:
        return pop_columns | dict(
            zip(("n_records", "within", "between"), (matrix[upper] for matrix in sums))
        )

    def compute_partial_sums(chunks):
        sums = np.zeros((3, len(groups), len(groups)))
        for _, chunk in chunks:
            an = (chunk.genotypes.ploidy @ in_pop).astype(np.float64)
            usable = (an >= 2).astype(np.float64)
            alt = usable * safe_divide(chunk.genotypes.copies(1) @ in_pop, an)
            ref = usable - alt
            # Half the probability that two alleles differ, within and between populations.
            within = safe_divide(alt * ref * an, an - 1).T @ usable
            between = alt.T @ ref
            sums += [usable.T @ usable, within + within.T, between + between.T]
        yield to_columns(sums)

    schema = (
        "pop_a string, pop_b string, n_records double, within double, between double"
    )
    zero_sums = pa.table(to_columns(np.zeros((3, len(groups), len(groups)))))
    return (
        _filter_biallelic_autosomal(calls)
        .map(compute_partial_sums, schema)
        .union(calls.records.sparkSession.createDataFrame(zero_sums))
        .groupBy("pop_a", "pop_b")
        .agg(
            F.expr("bigint(sum(n_records)) AS n_records"),
            F.expr("try_divide(sum(between - within), sum(between)) AS fst"),
        )
    )


def compute_kinship(
    calls: CohortCalls, level: str | None = "super_pop", above: float | None = None
) -> DataFrame:
    """Compute KING-robust kinship for sample pairs with the same `level` label, or all pairs if None.

    The 2-bit genotypes of each pair of sample blocks are hashed into buckets of records, and each
    bucket is reduced to count matrices. These are summed before being expanded to one row per sample
    pair. If `above` is set, only pairs whose kinship exceeds it are emitted.
    """
    samples = calls.names
    spark = calls.records.sparkSession
    block_pairs = [
        blocks
        for members in (
            calls.groups(level).values() if level else [np.arange(len(samples))]
        )
        if len(members)
        for blocks in combinations_with_replacement(
            np.split(
                members, range(SAMPLES_PER_BLOCK, len(members), SAMPLES_PER_BLOCK)
            ),
            2,
        )
    ]

    def pack_block_pairs(chunks):
        for rows, chunk in chunks:
            dosages = mask_unknown(chunk.genotypes.dosages, chunk.genotypes.diploid)
            for block_pair_id, blocks in enumerate(block_pairs):
                packed = to_list_array(
                    pack_2bit(dosages.take(np.union1d(*blocks), axis=1)), [len(rows)]
                )
                yield {
                    "meeting": [block_pair_id],
                    "portion": rows["record_id"][:1],
                    "dosages": packed,
                }

    def compute_partial_counts(batches):
        counts = 0
        for batch in batches:
            a, b = block_pairs[batch["meeting"][0].as_py()]
            indices = np.union1d(a, b)
            for packed in batch["dosages"]:
                dosages = unpack_2bit(packed.values, len(indices)).reshape(
                    -1, len(indices)
                )
                counts += _count_shared_genotypes(
                    *(dosages[:, np.searchsorted(indices, side)] for side in (a, b))
                )
        yield {"meeting": batch["meeting"][:1], "counts": [counts.tobytes()]}

    def merge_counts(batches):
        counts = 0
        for block_pair_id, buffer in iter_rows(batches, "meeting", "counts"):
            a, b = block_pairs[block_pair_id]
            counts += np.frombuffer(buffer, np.int64).reshape(
                len(count_columns), len(a), len(b)
            )
        pair_mask = a[:, None] < b
        if above is not None:
            _, both_het, opposite, het = counts
            pair_mask &= (het > 0) & (safe_divide(both_het - 2 * opposite, het) > above)
        rows, columns = np.nonzero(pair_mask)
        pairs = {
            "sample_a": samples.take(a[rows]),
            "sample_b": samples.take(b[columns]),
        }
        yield pairs | dict(zip(count_columns, counts[:, rows, columns]))

    count_columns = ("n_records", "n_both_het", "n_opposite", "n_het")
    n_buckets = min(
        math.ceil(2 * parallelism(spark) / max(len(block_pairs), 1)), MAX_PORTIONS
    )
    placeholders = spark.range(len(block_pairs), numPartitions=1).selectExpr(
        "id", "0", "array()"
    )
    bucketed = (
        _filter_biallelic_autosomal(calls)
        .map(
            pack_block_pairs,
            "meeting bigint, portion bigint, dosages array<binary>",
            ["record_id"],
        )
        .withColumn("portion", F.expr(f"pmod(xxhash64(portion), {n_buckets})"))
        .union(placeholders)
    )
    schema = ", ".join(
        [
            "sample_a string, sample_b string",
            *(f"{name} bigint" for name in count_columns),
        ]
    )
    cases = " ".join(
        f"WHEN kinship > {threshold}D THEN '{name}'"
        for name, threshold in RELATIONS.items()
    )
    matrices = map_groups(
        bucketed,
        ["meeting", "portion"],
        compute_partial_counts,
        "meeting bigint, counts binary",
    )
    sorted_pair = (
        "least(sample_a, sample_b) AS sample_a",
        "greatest(sample_a, sample_b) AS sample_b",
    )
    return (
        map_groups(matrices, ["meeting"], merge_counts, schema)
        .selectExpr(*sorted_pair, *count_columns)
        .selectExpr(
            "* EXCEPT (n_het)",
            "try_divide(n_both_het - 2 * n_opposite, n_het) AS kinship",
        )
        .selectExpr(
            "*",
            f"CASE {cases} WHEN kinship IS NOT NULL THEN 'unrelated' END AS relation",
        )
    )


def _count_shared_genotypes(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return `a`-by-`b` sample matrices counting jointly called records, shared hets, IBS0 and total hets."""
    (called_a, ref_a, het_a, alt_a), (called_b, ref_b, het_b, alt_b) = (
        np.stack([side != MISSING, side == 0, side == 1, side == 2], dtype=np.float32)
        for side in (a.T, b)
    )
    products = [
        called_a @ called_b,
        het_a @ het_b,
        ref_a @ alt_b + alt_a @ ref_b,
        het_a @ called_b + called_a @ het_b,
    ]
    return np.stack(products).astype(np.int64)


def select_unrelated_samples(
    calls: CohortCalls, max_kinship: float = RELATIONS["second"]
) -> tuple[DataFrame, DataFrame]:
    """Select a maximum set of samples in which no pairwise kinship exceeds `max_kinship`.

    Returns the panel rows of the kept samples, and each removed `sample_name` with its kept `relatives`.
    Ties go to the set containing the earliest differing sample. Each family is solved independently.
    """
    spark = calls.records.sparkSession
    node_ids = create_local_dataframe(
        spark,
        "name string, node bigint",
        name=calls.names,
        node=range(len(calls.names)),
    )
    edges = materialize(
        compute_kinship(calls, level=None, above=max_kinship)
        .join(node_ids.toDF("sample_a", "node"), "sample_a")
        .join(node_ids.toDF("sample_b", "other"), "sample_b")
        .selectExpr("'' AS chrom", "node AS pos", "node", "other")
    )
    families = edges.join(components(edges), "node")
    removed = materialize(
        map_groups(
            families, ["root"], _find_samples_to_remove, "node bigint, relative bigint"
        )
        .join(node_ids.toDF("sample_name", "node"), "node")
        .join(node_ids.toDF("name", "relative"), "relative")
        .groupBy("sample_name")
        .agg(F.expr("array_join(sort_array(collect_list(name)), ',') AS relatives"))
    )
    return (
        spark.createDataFrame(calls.samples).join(removed, "sample_name", "left_anti"),
        removed,
    )


def _find_samples_to_remove(batches: Batches) -> Iterator[Columns]:
    """Yield one row per pair of removed sample and kept relative within a family."""
    relatives = defaultdict(set)
    for node, other in iter_rows(batches, "node", "other"):
        relatives[node].add(other)
        relatives[other].add(node)
    kept = maximum_independent_set(relatives)
    pairs = [
        (node, relative) for node in relatives for relative in relatives[node] & kept
    ]
    yield dict(zip(("node", "relative"), zip(*pairs)))
