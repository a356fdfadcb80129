"""Persistent tables that new deliveries are upserted into. Every merge is atomic and idempotent."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.callset import FIELDS, RECORD_SCHEMA
from coinherit.functions.genome import SITE_COLUMNS
from coinherit.functions.text import null_to_dot
from coinherit.operators.deliveries import first_per_site, latest_per_site
from coinherit.operators.genotypes import CohortCalls
from coinherit.operators.ld import MIN_R2, index_ld, select_index_records
from coinherit.operators.reported import filter_scored_pairs
from coinherit.parallel.joins import attach
from coinherit.parallel.scratch import run_concurrently, materialize
from coinherit.sources.store import Store, Table, greatest_by


class ScoreStore:
    """Stores the latest reported score for each study and SNP pair."""

    KEY = ("study", "chr_a", "bp_a", "snp_a", "chr_b", "bp_b", "snp_b")
    _TABLE = Table(
        "study string, chr_a string, bp_a bigint, snp_a string, chr_b string, bp_b bigint,"
        " snp_b string, r2 double, report_name string, line_no bigint, written_at timestamp",
        partition="chr_a",
        key=KEY,
        combine=greatest_by("written_at", "report_name", "line_no"),
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder, scores=self._TABLE)

    def read(self) -> DataFrame:
        return self._store.read("scores")

    def merge(self, pairs: DataFrame) -> None:
        """Upsert report pairs. An older score never overwrites a newer one."""
        with self._store.change():
            self._store.upsert("scores", filter_scored_pairs(pairs))


class SiteStore:
    """Stores one record per site, with calls in the sample order of a fixed cohort."""

    _TABLE = Table(
        f"{RECORD_SCHEMA}, n_called bigint, record_id bigint, fetched_at timestamp, line_no bigint",
        partition="chrom",
        key=SITE_COLUMNS,
        combine=greatest_by(
            "fetched_at", "nvl2(fetched_at, file_name, NULL)", "line_no", "~record_id"
        ),
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._store = Store(spark, folder, sites=self._TABLE)

    def read(self) -> DataFrame:
        return self._store.read("sites")

    def load(self, calls: CohortCalls) -> None:
        """Load the first record of each site, without overwriting delivered records."""
        records = calls.decode("file_name", *FIELDS, "calls", "n_called", "record_id")
        self._merge(
            records.selectExpr(
                "*", "timestamp(NULL) AS fetched_at", "bigint(NULL) AS line_no"
            )
        )

    def merge(self, delivery: CohortCalls) -> DataFrame:
        """Upsert the latest delivered record for each site.

        Returns all stored sites with an `outcome` column: `kept`, `inserted` or `updated`.
        """
        columns = ("file_name", *FIELDS, "calls", "n_called", "fetched_at", "line_no")
        records = materialize(
            delivery.decode(*columns).withColumn(
                "alt_alleles", null_to_dot("alt_alleles")
            )
        )
        existing = self.read().selectExpr(*SITE_COLUMNS, "'updated' AS outcome")
        delivered = materialize(records.select(*SITE_COLUMNS).distinct())
        outcomes = delivered.join(
            attach(existing, delivered, SITE_COLUMNS, "pos", "semi"),
            list(SITE_COLUMNS),
            "left",
        )
        self._merge(records.selectExpr("*", "bigint(NULL) AS record_id"))
        sites = self.read()
        merged = attach(
            sites,
            materialize(outcomes.fillna("inserted", ["outcome"])),
            SITE_COLUMNS,
            "pos",
            "left",
        )
        return merged.selectExpr(*sites.columns, "coalesce(outcome, 'kept') AS outcome")

    def _merge(self, records: DataFrame) -> None:
        with self._store.change():
            self._store.upsert("sites", records.fillna(".", ["alt_alleles"]))


class ReportStore:
    """Stores the site-level LD report for a SNP list and updates it incrementally with each delivery.

    A refresh appends the changed sites and pairs under a new `version`; a null score is a tombstone.
    """

    KEY = ("chrom", "bp_a", "ref_a", "alt_a", "bp_b", "ref_b", "alt_b")
    _TABLES = {
        "sites": Table(
            "chrom string, pos bigint, ref_allele string, alt_alleles string, snp_id string,"
            " dosages binary, version bigint",
            partition="chrom",
            key=SITE_COLUMNS,
            combine=greatest_by("version"),
        ),
        "pairs": Table(
            "chrom string, bp_a bigint, ref_a string, alt_a string,"
            " bp_b bigint, ref_b string, alt_b string, r2 double, version bigint",
            partition="chrom",
            key=KEY,
            combine=greatest_by("version", "r2"),
        ),
    }
    _COLUMNS = (*SITE_COLUMNS, "snp_id", "dosages")

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        snp_ids: DataFrame,
        min_r2: float = MIN_R2,
    ):
        self._spark, self._store = spark, Store(spark, folder, **self._TABLES)
        self._snp_ids, self._min_r2 = snp_ids, min_r2

    def read(self) -> DataFrame:
        return self._store.read("pairs").where("r2 IS NOT NULL").drop("version")

    def load(self, calls: CohortCalls) -> None:
        """Compute and store the report from the first record of each site."""
        self._replace_sites(first_per_site(calls.decode(*self._COLUMNS, "record_id")))

    def refresh(self, delivery: CohortCalls) -> DataFrame:
        """Recompute only the pairs that involve a delivered site, using the stored two-bit dosages.

        Returns the full outer join of the old and new reports, with both scores and an `outcome`
        column: `gained`, `lost` or `kept`.
        """
        before = self.read().withColumnRenamed("r2", "r2_before")
        order_columns = ("fetched_at", "file_name", "line_no")
        self._replace_sites(
            latest_per_site(delivery.decode(*self._COLUMNS, *order_columns))
        )
        after = self.read().withColumnRenamed("r2", "r2_after")
        outcome = (
            "if(r2_before IS NULL, 'gained', if(r2_after IS NULL, 'lost', 'kept'))"
        )
        return before.join(after, list(self.KEY), "full").withColumn(
            "outcome", F.expr(outcome)
        )

    def _replace_sites(self, changed: DataFrame) -> None:
        changed = materialize(changed.select(*self._COLUMNS))
        sites = self._store.read("sites").drop("version")
        pairs = self.read()
        unchanged = attach(
            sites, changed.select(*SITE_COLUMNS), SITE_COLUMNS, "pos", "anti"
        )
        pair_updates = self._score(changed, changed.unionByName(unchanged))
        if self._store.version:
            pair_updates = pair_updates.union(self._score(unchanged, changed))
            for side, other_side in ("ab", "ba"):
                join_keys = ["chrom", f"bp_{side}", f"ref_{side}", f"alt_{side}"]
                stale_pairs = attach(
                    pairs,
                    changed.select(*SITE_COLUMNS).toDF(*join_keys),
                    join_keys,
                    f"bp_{other_side}",
                    "semi",
                )
                pair_updates = pair_updates.unionByName(
                    stale_pairs.drop("r2"), allowMissingColumns=True
                )
        version = F.lit(self._store.version).cast("bigint")
        with self._store.change():
            run_concurrently(
                self._spark,
                lambda: self._store.upsert(
                    "sites", changed.withColumn("version", version)
                ),
                lambda: self._store.upsert(
                    "pairs", pair_updates.withColumn("version", version)
                ),
            )

    def _score(self, candidates: DataFrame, partners: DataFrame) -> DataFrame:
        """Compute LD between listed SNPs in `candidates` and `partners`, using a site hash as record_id."""
        index_records = select_index_records(candidates, self._snp_ids)
        inputs = (
            df.withColumn("record_id", F.xxhash64(*SITE_COLUMNS))
            for df in (index_records, partners)
        )
        pairs = index_ld(*inputs, carry=SITE_COLUMNS, min_r2=self._min_r2)
        return pairs.withColumnRenamed("chr_a", "chrom").select(*self.KEY, "r2")
