"""Match a call set's calls to a cohort's samples and decode their genotypes."""

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinherit.callset import CallSet, rename_samples
from coinherit.functions.arrays import Columns
from coinherit.functions.calls import Calls, Genotypes
from coinherit.functions.genome import n_alts, position_bin
from coinherit.functions.measures import MEASURES, Measure
from coinherit.operators.cohorts import (
    Selector,
    filter_to_chromosomes_of,
    collect_cohort,
)
from coinherit.operators.layouts import (
    BroadcastLayouts,
    Layouts,
    find_columns,
    read_layouts,
)
from coinherit.parallel.batches import get_ddl_fields, map_partitions
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import run_concurrently, materialize

# Approximate bytes of call text per chunk, chosen so that the decoded matrices fit in the CPU cache.
CHUNK_BYTES = 2**21
MIN_CHUNK_ROWS = 16

Chunks = Iterator[tuple[pa.RecordBatch, Calls]]


@dataclass(frozen=True)
class CohortCalls:
    """Records whose calls can be read in the order of a cohort's `samples`.

    Calls are matched to samples by name, using the column header of each record's source file. `ids`
    holds the chromosomes and IDs of a superset of these records, and may be cheaper to read.
    """

    records: DataFrame
    samples: pa.Table
    _layouts: Layouts
    ids: DataFrame

    @classmethod
    def bind(cls, callset: CallSet, cohort: DataFrame) -> "CohortCalls":
        """Create a view of `callset` for the samples in `cohort`, a DataFrame of panel rows."""
        samples, layouts = run_concurrently(
            cohort.sparkSession,
            lambda: collect_cohort(cohort),
            lambda: read_layouts(callset.headers),
        )
        return cls(callset.records, samples, layouts, callset.ids)

    @property
    def names(self) -> pa.Array:
        return self.samples["sample_name"].combine_chunks()

    @property
    def in_place(self) -> bool:
        """Whether reading the calls preserves the partitioning and order of the records."""
        return isinstance(self._layouts, BroadcastLayouts)

    def with_records(self, records: DataFrame) -> "CohortCalls":
        return replace(self, records=records, ids=records)

    def with_samples(self, cohort: DataFrame) -> "CohortCalls":
        return replace(self, samples=collect_cohort(cohort))

    def where(self, condition: Column | str) -> "CohortCalls":
        return self.with_records(self.records.where(condition))

    def listed(self, snp_ids: DataFrame) -> "CohortCalls":
        """Filter to the index records, whose `snp_id` exactly matches one in `snp_ids`."""
        keys_df = snp_ids.select("snp_id")
        return self.with_records(
            attach(self.records, keys_df, ["snp_id"], "record_id", "left_semi")
        )

    def on_listed_chromosomes(self, snp_ids: DataFrame) -> "CohortCalls":
        """Filter to the chromosomes that contain an index record, using only `ids` to find them."""
        index_df = self.ids.join(snp_ids.select("snp_id"), "snp_id", "left_semi")
        records = filter_to_chromosomes_of(
            self.records, index_df.where("snp_id != '.'")
        )
        if self.ids is self.records:
            return self.with_records(records)
        chroms_df = F.broadcast(index_df.select("chrom").distinct())
        return replace(
            self, records=records, ids=self.ids.join(chroms_df, "chrom", "left_semi")
        )

    def near(self, centres: DataFrame, radius_bp: int) -> "CohortCalls":
        """Filter to the records within `radius_bp` of any `chrom` and `pos` in `centres`.

        Matching is by position bin, so some records slightly outside the radius are also kept.
        """
        bin_width = radius_bp // 2 + 1
        bin_range = F.sequence(
            position_bin(f"pos - {radius_bp}", bin_width),
            position_bin(f"pos + {radius_bp}", bin_width),
        )
        bins_df = materialize(
            centres.select("chrom", F.explode(bin_range).alias("_near")).distinct()
        )
        records = filter_to_chromosomes_of(self.records, bins_df).withColumn(
            "_near", position_bin("pos", bin_width)
        )
        nearby_df = attach(records, bins_df, bins_df.columns, "record_id", "left_semi")
        return self.with_records(nearby_df.drop("_near"))

    def with_ids(self, record_ids: DataFrame) -> "CohortCalls":
        """Filter to the records whose `record_id` is in `record_ids`."""
        keys_df = materialize(record_ids.select("record_id"))
        return self.with_records(
            attach(self.records, keys_df, ["record_id"], "record_id", "left_semi")
        )

    def members(self, selector: Selector) -> np.ndarray:
        """Return the indices of the `samples` that match `selector`."""
        codes = pa.array(selector.codes, pa.string())
        return np.flatnonzero(pc.is_in(self.samples[selector.level], codes).to_numpy())

    def groups(
        self, level: str, labels: Iterable[str] | None = None
    ) -> dict[str, np.ndarray]:
        """Map each of `labels` to its sample indices. Defaults to all labels present at `level`."""
        labels = labels or sorted(set(self.samples[level].drop_null().to_pylist()))
        return {label: self.members(Selector(level, (label,))) for label in labels}

    def map(
        self,
        function: Callable[[Chunks], Iterable[Columns]],
        schema: str,
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Apply `function` to each partition's chunks, which pair the `carry` columns with their `Calls`."""
        samples = self.names
        records, get_layout_samples = self._layouts.attach(self.records, samples)
        input_df = records.withColumn("_n_alts", n_alts()).selectExpr(
            *carry, "_layout", "_calls", "_n_alts"
        )

        def iter_chunks(batches) -> Chunks:
            get_column_indices = lru_cache(
                lambda layout: find_columns(samples, get_layout_samples(layout))
            )
            for chunk in rechunk(batches, len(samples)):
                layouts = chunk["_layout"].dictionary_encode("encode")
                columns = np.stack(
                    [
                        get_column_indices(layout)
                        for layout in layouts.dictionary.to_pylist()
                    ]
                )
                if len(columns) > 1:
                    columns = columns[layouts.indices.to_numpy()]
                yield chunk, Calls(
                    chunk["_calls"], chunk["_n_alts"].to_numpy(), columns
                )

        return map_partitions(
            input_df, lambda batches: function(iter_chunks(batches)), schema
        )

    def decode(self, *columns: str, **custom_measures: Measure) -> DataFrame:
        """Decode the calls into one row per record, in a single pass without a shuffle.

        Each of `columns` is a key of `MEASURES`, `calls` for the cohort's raw call text, or a
        column of the records. `custom_measures` defines additional output columns.
        """
        carry, measures, schema = self._plan(columns, custom_measures)

        def decode_chunks(chunks):
            for batch, calls in chunks:
                output = {name: batch[name] for name in carry}
                if "calls" in columns:
                    output["calls"] = calls.text()
                yield output | {
                    name: compute(calls.genotypes) for name, compute in measures.items()
                }

        return self.map(decode_chunks, schema, carry).select(*columns, *custom_measures)

    def decode_groups(
        self,
        groups: Mapping[str, np.ndarray],
        *columns: str,
        only: str | None = None,
        chroms: Mapping[str, Collection[str]] | None = None,
    ) -> DataFrame:
        """Like `decode`, but return one row per record and `cohort` in `groups`, parsing calls only once.

        `only` names a measure that must be true for a row to be emitted, and `chroms` optionally
        restricts cohorts to specific chromosomes.
        """
        carry, measures, schema = self._plan(columns, {})
        predicate = MEASURES[only].of if only else None
        chroms = chroms or {}

        def decode_chunks(chunks):
            for batch, calls in chunks:
                for cohort, sample_indices in groups.items():
                    row_mask = np.ones(len(batch), bool)
                    if chroms.get(cohort):
                        row_mask &= np.asarray(
                            pc.is_in(batch["chrom"], pa.array(chroms[cohort]))
                        )
                    if not row_mask.any():
                        continue
                    genotypes = calls.genotypes.of_samples(sample_indices)
                    row_indices = np.flatnonzero(
                        row_mask & predicate(genotypes) if predicate else row_mask
                    )
                    output = {name: batch[name] for name in carry}
                    output |= {
                        name: compute(genotypes) for name, compute in measures.items()
                    }
                    output = {
                        name: values.take(row_indices)
                        for name, values in output.items()
                    }
                    yield output | {"cohort": pa.repeat(cohort, len(row_indices))}

        return self.map(decode_chunks, f"cohort string, {schema}", carry)

    def count_per_sample(
        self,
        compute_flags: Callable[[pa.RecordBatch, Genotypes], Columns],
        flag_names: Sequence[str],
        carry: Sequence[str] = (),
    ) -> DataFrame:
        """Count, per `sample_name`, the records at which each flag in `flag_names` is set."""
        samples = self.names

        def count_partition(chunks):
            flag_batches = (
                compute_flags(batch, calls.genotypes) for batch, calls in chunks
            )
            yield tally_per_sample(samples, flag_names, flag_batches)

        return sum_sample_counts(
            self.map(count_partition, sample_counts_schema(flag_names), carry),
            self.samples,
            flag_names,
        )

    def _plan(
        self, columns: Sequence[str], custom_measures: Mapping[str, Measure]
    ) -> tuple[list[str], dict, str]:
        """Return the passthrough columns, the measure functions and the output schema."""
        measures = {
            name: MEASURES[name] for name in columns if name in MEASURES
        } | custom_measures
        carry = [name for name in columns if name not in measures and name != "calls"]
        ddl_fields = [f"{name} {measure.kind}" for name, measure in measures.items()]
        ddl_fields += ["calls string"] if "calls" in columns else []
        functions = {name: measure.of for name, measure in measures.items()}
        return (
            carry,
            functions,
            ", ".join(get_ddl_fields(self.records, carry) + ddl_fields),
        )


def rechunk(
    batches: Iterable[pa.RecordBatch], n_samples: int = 0
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about `CHUNK_BYTES`, assuming at least `n_samples` calls per row."""
    for batch in batches:
        chunk_rows = max(
            MIN_CHUNK_ROWS,
            CHUNK_BYTES // max(batch.nbytes // len(batch), 4 * n_samples, 1),
        )
        yield from (
            batch.slice(start, chunk_rows) for start in range(0, len(batch), chunk_rows)
        )


def sample_counts_schema(flag_names: Sequence[str]) -> str:
    return ", ".join(["sample_name string", *(f"{name} bigint" for name in flag_names)])


def tally_per_sample(
    samples: pa.Array, flag_names: Sequence[str], flag_batches: Iterable[Columns]
) -> Columns:
    """Compute one task's per-sample counts from the named records-by-samples flag matrices."""
    totals = {name: np.zeros(len(samples), np.int64) for name in flag_names}
    for flags in flag_batches:
        for name in flag_names:
            totals[name] += flags[name].sum(axis=0, dtype=np.int32)
    return {"sample_name": samples} | totals


def sum_sample_counts(
    partial_counts: DataFrame, samples: pa.Table, flag_names: Sequence[str]
) -> DataFrame:
    """Sum the per-task counts and join them to `samples`, filling missing counts with 0."""
    totals_df = partial_counts.groupBy("sample_name").agg(
        *(F.sum(name).alias(name) for name in flag_names)
    )
    samples_df = partial_counts.sparkSession.createDataFrame(samples)
    return samples_df.join(totals_df, "sample_name", "left").fillna(0, list(flag_names))


def subset_samples(callset: CallSet, cohort: DataFrame) -> CallSet:
    """Keep only the cohort's calls, in panel order, with `.` for a sample that has no call.

    No records are dropped, and INFO is left unchanged.
    """
    calls = CohortCalls.bind(callset, cohort)
    headers = rename_samples(callset.headers, calls.names.to_pylist())
    return callset.with_records(
        calls.decode(*callset.records.columns), calls.in_place
    ).with_headers(headers)
