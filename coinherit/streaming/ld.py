"""Incremental LD reports from streams of records or SNP lists."""

from pyspark.sql import DataFrame, SparkSession

from coinherit.callset import CallSet
from coinherit.operators.cohorts import filter_to_chromosomes_of
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import (
    MIN_R2,
    prepare_dosages,
    index_ld,
    select_index_records,
)
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import run_concurrently, materialize
from coinherit.sources.snp_lists import extract_snp_mentions
from coinherit.sources.store import Store, Table
from coinherit.streaming.jobs import StoreJob

_PAIRS_SCHEMA = (
    "record_a bigint, chr_a string, bp_a bigint, snp_a string,"
    " record_b bigint, chr_b string, bp_b bigint, snp_b string, r2 double"
)
_DOSAGES_SCHEMA = (
    "record_id bigint, chrom string, pos bigint, snp_id string, dosages binary"
)


class IncrementalReportJob(StoreJob):
    """Appends each pair to the report in the micro-batch where its second record arrives.

    State is kept in the store: two-bit dosages of all records so far, plus a separate table for
    index records. Previous records are rescanned in full only on chromosomes with a new index record.
    """

    TABLES = {
        "records": Table(_DOSAGES_SCHEMA, "chrom"),
        "index": Table(_DOSAGES_SCHEMA),
        "pairs": Table(_PAIRS_SCHEMA),
    }

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        headers: DataFrame,
        cohort: DataFrame,
        snp_ids: DataFrame,
        min_r2: float = MIN_R2,
    ):
        super().__init__(spark, folder)
        self._headers = headers
        self._cohort = cohort
        self._snp_ids = snp_ids
        self._min_r2 = min_r2

    def read(self) -> DataFrame:
        return self.store().read("pairs")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return prepare_dosages(
            CohortCalls.bind(CallSet(stream, self._headers), self._cohort)
        )

    def _apply(self, batch: DataFrame, store: Store) -> None:
        previous_records = store.read("records")

        def append_pairs():
            new_index = store.append(
                "index", batch.join(self._snp_ids, "snp_id", "left_semi")
            )
            pairs = index_ld(store.read("index"), batch, min_r2=self._min_r2)
            if store.version:
                candidates = filter_to_chromosomes_of(previous_records, new_index)
                pairs = pairs.union(
                    index_ld(new_index, candidates, min_r2=self._min_r2)
                )
            store.append("pairs", pairs)

        run_concurrently(
            self.spark, append_pairs, lambda: store.append("records", batch)
        )


class ProxyLookupJob(StoreJob):
    """Looks up proxies for the IDs in a stream of SNP list lines, once per list and ID."""

    TABLES = {"answers": Table(f"list_name string, {_PAIRS_SCHEMA}")}

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        calls: CohortCalls,
        min_r2: float = MIN_R2,
    ):
        super().__init__(spark, folder)
        self._records = materialize(prepare_dosages(calls))
        self._min_r2 = min_r2

    def read(self) -> DataFrame:
        return self.store().read("answers")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return (
            extract_snp_mentions(stream).select("list_name", "snp_id").dropDuplicates()
        )

    def _apply(self, batch: DataFrame, store: Store) -> None:
        pairs = index_ld(
            select_index_records(self._records, batch),
            self._records,
            min_r2=self._min_r2,
        )
        listed_snps = batch.withColumnRenamed("snp_id", "snp_a")
        store.append("answers", attach(pairs, listed_snps, ["snp_a"], "record_b"))
