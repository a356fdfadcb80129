"""Validate newly delivered VCF lines and compare them with the stored variants."""

from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.callset import column_lines
from coinherit.functions.arrays import Columns, nonzero_indices
from coinherit.functions.calls import Calls
from coinherit.functions.genome import SITE_COLUMNS, n_alts, position_bin
from coinherit.functions.text import null_to_dot, strip
from coinherit.operators.genotypes import (
    CohortCalls,
    rechunk,
    sum_sample_counts,
    tally_per_sample,
    sample_counts_schema,
)
from coinherit.parallel.batches import map_groups, map_partitions
from coinherit.parallel.joins import attach, first_per_key
from coinherit.parallel.running import Ordered
from coinherit.parallel.scratch import materialize
from coinherit.sources.vcf_lines import check_lines, rejected_text, split_lines

# Task size for swap detection: the number of suspect samples compared with all stored samples,
# and the number of lines of one file they are compared on.
SUSPECTS_PER_TASK = 256
LINES_PER_PORTION = 2**14

_COUNTS = ("n_compared", "n_discordant")


def leading_header(lines: DataFrame) -> DataFrame:
    """Return the consecutive `#` lines at the start of each file, stripped and numbered from 1."""
    is_comment = "startswith(line_text, '#')"
    header_ends = (
        lines.where(f"NOT {is_comment}")
        .groupBy("file_name")
        .agg(F.min("line_no").alias("end_no"))
    )
    header = (
        lines.where(is_comment)
        .join(header_ends, "file_name", "left")
        .where("end_no IS NULL OR line_no < end_no")
        .select("file_name", "line_no", strip("line_text").alias("line_text"))
        .distinct()
    )
    return (
        Ordered.by_number(materialize(header), ["file_name"], "line_no")
        .sum_before(F.lit(1), "n_before")
        .selectExpr("file_name", "n_before + 1 AS header_no", "line_text")
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per failed line: its first `reason`, whether it is `rejected` and, if so, its text.

    Accepted records can still get a warning: `unsorted` if the position is lower than that of the
    previous record on the chromosome, or `bad_call` if a genotype is neither called nor marked missing.
    """

    @F.arrow_udf("boolean")
    def has_bad_call(calls: pa.Array, alt_counts: pa.Array) -> pa.Array:
        max_calls = (pc.max(pc.binary_length(calls)).as_py() or 0) // len("0|0\t")
        chunks = rechunk(
            [pa.record_batch({"calls": calls, "alts": alt_counts})], max_calls
        )
        flags = (
            Calls(chunk["calls"], chunk["alts"].to_numpy()).has_bad_call()
            for chunk in chunks
        )
        return pa.concat_arrays([*map(pa.array, flags)])

    # Deduplicate after projecting to narrow rows, so the calls column is never shuffled.
    checked = materialize(
        check_lines(split_lines(lines), materialize(column_lines(lines)))
        .withColumn(
            "bad_call",
            has_bad_call(F.expr("if(reason IS NULL, calls, NULL)"), n_alts()),
        )
        .withColumn("line_text", rejected_text())
        .select(
            "file_name", "line_no", "chrom", "pos", "reason", "bad_call", "line_text"
        )
        .distinct()
    )
    warning_expr = (
        "CASE WHEN pos < previous.pos THEN 'unsorted' WHEN bad_call THEN 'bad_call' END"
    )
    warnings = (
        Ordered.by_number(
            checked.where("reason IS NULL"), ["file_name", "chrom"], "line_no"
        )
        .max_before(F.struct("line_no", "pos"), "previous")
        .selectExpr(
            "file_name",
            "line_no",
            f"{warning_expr} AS reason",
            "false AS rejected",
            "line_text",
        )
    )
    rejected = checked.selectExpr(
        "file_name", "line_no", "reason", "true AS rejected", "line_text"
    )
    return rejected.union(warnings).where("reason IS NOT NULL")


def _with_site_key(records: DataFrame) -> DataFrame:
    return records.withColumn("alt_alleles", null_to_dot("alt_alleles"))


def first_per_site(records: DataFrame) -> DataFrame:
    """Deduplicate stored records by site, keeping the lowest record_id."""
    return first_per_key(_with_site_key(records), SITE_COLUMNS, "record_id")


def latest_per_site(records: DataFrame) -> DataFrame:
    """Deduplicate delivered records by site, keeping the most recently fetched."""
    return first_per_key(
        _with_site_key(records),
        SITE_COLUMNS,
        *map(F.desc, ("fetched_at", "file_name", "line_no")),
    )


def _with_stored_calls(stored: CohortCalls, delivered: CohortCalls) -> DataFrame:
    """Inner join delivered (`new`) calls to stored (`old`) calls on the site key."""
    new_df = materialize(
        delivered.decode("file_name", "line_no", *SITE_COLUMNS, "calls").distinct()
    )
    first_ids = (
        attach(
            _with_site_key(stored.records),
            new_df.select(*SITE_COLUMNS).distinct(),
            SITE_COLUMNS,
            "record_id",
            "left_semi",
        )
        .groupBy(*SITE_COLUMNS)
        .agg(F.min("record_id").alias("record_id"))
    )
    old_df = materialize(
        _with_site_key(stored.with_ids(first_ids).decode(*SITE_COLUMNS, "calls"))
    )
    pairs = attach(
        new_df,
        old_df.withColumnRenamed("calls", "old"),
        SITE_COLUMNS,
        "file_name, line_no",
    )
    return pairs.select(
        "file_name",
        "line_no",
        n_alts().alias("n_alts"),
        F.col("calls").alias("new"),
        "old",
    )


def _genotype_codes(chunk: pa.RecordBatch, calls_col: str) -> np.ndarray:
    """Encode genotypes as integers, ignoring allele order and phase but not ploidy; 0 means missing."""
    genotypes = Calls(chunk[calls_col], chunk["n_alts"].to_numpy()).genotypes
    low, high = (
        ufunc(genotypes.first, genotypes.second, dtype=np.int64)
        for ufunc in (np.minimum, np.maximum)
    )
    return (high * (high + 1) + 2 * low + genotypes.diploid + 1) * genotypes.called


def _compare(chunk: pa.RecordBatch) -> Columns:
    old, new = (_genotype_codes(chunk, calls_col) for calls_col in ("old", "new"))
    compared = (old > 0) & (new > 0)
    return {"n_compared": compared, "n_discordant": compared & (old != new)}


def genotype_concordance(stored: CohortCalls, delivered: CohortCalls) -> DataFrame:
    """Count, per sample, the delivered genotypes that differ from the stored genotype at the same site.

    Allele order and phase are ignored, but ploidy is not. Both inputs must use the same cohort.
    """
    sample_names = stored.names

    def count_partition(batches):
        yield tally_per_sample(sample_names, _COUNTS, map(_compare, rechunk(batches)))

    partial_counts = map_partitions(
        _with_stored_calls(stored, delivered),
        count_partition,
        sample_counts_schema(_COUNTS),
    )
    return sum_sample_counts(partial_counts, stored.samples, _COUNTS)


def detect_sample_swaps(
    stored: CohortCalls,
    delivered: CohortCalls,
    suspect_percent: int = 10,
    match_percent: int = 5,
) -> DataFrame:
    """Find the best-matching stored sample for each discordant sample in each delivered file.

    A sample is suspect in a file if more than `suspect_percent` of its genotypes differ from its
    stored ones. Only suspects are compared with all stored samples, and a candidate needs at least
    half as many compared genotypes as the suspect has with its own stored calls. The `status` is
    `swapped` if exactly one candidate's discordance is at most `match_percent`, `ambiguous` if
    several qualify, and `unmatched` otherwise.
    """
    sample_names = stored.names
    pairs = materialize(_with_stored_calls(stored, delivered))
    sum_exprs = [F.sum(name).alias(name) for name in _COUNTS]

    def compare_same_sample(batches):
        first_batch = next(batches)
        counts = tally_per_sample(
            sample_names, _COUNTS, map(_compare, rechunk(chain([first_batch], batches)))
        )
        yield {
            "file_name": pa.repeat(first_batch["file_name"][0], len(sample_names))
        } | counts

    def compare_all_samples(batches):
        first_batch = next(batches)
        suspect_idx = pc.index_in(
            first_batch["suspects"][0].as_py().split("\t"), sample_names
        ).to_numpy()
        counts = sum(
            _cross_sample_counts(chunk, suspect_idx)
            for chunk in rechunk(chain([first_batch], batches))
        )
        rows, columns = nonzero_indices(counts[0] > 0)
        yield {
            "file_name": pa.repeat(first_batch["file_name"][0], len(rows)),
            "sample_name": sample_names.take(suspect_idx[rows]),
            "candidate": sample_names.take(columns),
        } | dict(zip(_COUNTS, counts[:, rows, columns]))

    binned_pairs = pairs.withColumn(
        "portion", position_bin("line_no", LINES_PER_PORTION)
    )
    schema = f"file_name string, {sample_counts_schema(_COUNTS)}"
    sample_keys = ["file_name", "sample_name"]
    self_counts = (
        map_groups(binned_pairs, ["file_name", "portion"], compare_same_sample, schema)
        .groupBy(sample_keys)
        .agg(*sum_exprs)
    )
    self_counts = materialize(
        self_counts.where(f"100 * n_discordant > {suspect_percent} * n_compared")
    )

    batch_id = F.expr(
        f"row_number() OVER (PARTITION BY file_name ORDER BY sample_name) div {SUSPECTS_PER_TASK}"
    )
    suspects_tsv = F.concat_ws("\t", F.collect_list("sample_name")).alias("suspects")
    suspect_batches = materialize(
        self_counts.withColumn("turn", batch_id)
        .groupBy("file_name", "turn")
        .agg(suspects_tsv)
    )
    pairs_with_suspects = attach(
        binned_pairs, suspect_batches, ["file_name"], "line_no"
    )
    schema += ", candidate string"
    candidate_counts = map_groups(
        pairs_with_suspects,
        ["file_name", "portion", "turn"],
        compare_all_samples,
        schema,
    )
    best_match_expr = "min(struct(differing / compared AS discordance, -compared, candidate, compared)) AS best"
    return (
        candidate_counts.groupBy(*sample_keys, "candidate")
        .agg(
            F.sum("n_compared").alias("compared"),
            F.sum("n_discordant").alias("differing"),
        )
        .join(self_counts, sample_keys)
        .where("2 * compared >= n_compared")
        .groupBy(*sample_keys, *_COUNTS)
        .agg(
            F.expr(best_match_expr),
            F.expr(
                f"count_if(100 * differing <= {match_percent} * compared) AS n_matches"
            ),
        )
        .selectExpr(
            *(*sample_keys, "n_compared", "n_discordant / n_compared AS discordance"),
            "best.candidate AS best_match",
            *(
                "best.compared AS match_compared",
                "best.discordance AS match_discordance",
            ),
            "CASE n_matches WHEN 0 THEN 'unmatched' WHEN 1 THEN 'swapped' ELSE 'ambiguous' END AS status",
        )
    )


def _cross_sample_counts(chunk: pa.RecordBatch, suspect_idx: np.ndarray) -> np.ndarray:
    """Compute `_COUNTS` for each suspect's delivered genotypes against every sample's stored genotypes."""
    old = _genotype_codes(chunk, "old")
    new = _genotype_codes(chunk, "new")[:, suspect_idx]
    n_compared = np.matmul((new > 0).T, old > 0, dtype=np.float32)
    n_discordant = n_compared.copy()
    for code in np.unique(new[new > 0]):
        row_mask = (new == code).any(axis=1)
        n_discordant -= np.matmul(
            (new[row_mask] == code).T, old[row_mask] == code, dtype=np.float32
        )
    return np.stack([n_compared, n_discordant]).astype(np.int64)
