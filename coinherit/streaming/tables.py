"""Lookup tables updated incrementally from source rows that may arrive out of order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coinherit.functions.genome import format_rsid
from coinherit.operators.reported import filter_scored_pairs
from coinherit.sources.reports import parse_reports
from coinherit.sources.store import Store, Table, greatest_by
from coinherit.streaming.jobs import StoreJob


class LatestMergesJob(StoreJob):
    """Maintains the latest replacement for each retired ID in the merge archive, by build then update time."""

    TABLES = {
        "merges": Table(
            "old_num bigint, new_num bigint, build_no int, updated_at timestamp",
            key=["old_num"],
            combine=greatest_by("build_no", "updated_at", "~new_num"),
        )
    }

    def read(self) -> DataFrame:
        merges = self.store().read("merges")
        return merges.select(
            format_rsid("old_num").alias("old_rsid"),
            format_rsid("new_num").alias("new_rsid"),
            "build_no",
        )

    def _prepare(self, stream: DataFrame) -> DataFrame:
        return stream.where("old_num != new_num")

    def _apply(self, batch: DataFrame, store: Store) -> None:
        store.upsert("merges", batch)


def _aggregate_best_and_count(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    best_proxy = F.expr(
        "min(struct(-r2, -unix_micros(written_at), snp_b, report_name, r2, written_at)) AS best"
    )
    return (
        rows.groupBy(*key)
        .agg(F.sum("n_pairs").alias("n_pairs"), best_proxy)
        .select("*", "best.*")
    )


class BestProxiesJob(StoreJob):
    """Maintains the best proxy and pair count per study and SNP from a stream of LD report lines."""

    TABLES = {
        "proxies": Table(
            "study string, snp_a string, n_pairs bigint, snp_b string, r2 double,"
            " report_name string, written_at timestamp",
            key=["study", "snp_a"],
            combine=_aggregate_best_and_count,
        )
    }

    def read(self) -> DataFrame:
        return self.store().read("proxies").drop("written_at")

    def _prepare(self, stream: DataFrame) -> DataFrame:
        pairs = filter_scored_pairs(
            parse_reports(stream.dropDuplicates(["report_name", "line_no"]))
        )
        return pairs.where("snp_a != snp_b AND '.' NOT IN (snp_a, snp_b)").withColumn(
            "n_pairs", F.lit(1)
        )

    def _apply(self, batch: DataFrame, store: Store) -> None:
        store.upsert("proxies", batch)
