import pyarrow.parquet as pq
import pytest

from coinherit.cli import main
from coinherit.operators.genotypes import CohortCalls
from coinherit.plans.upserts import ScoreStore, SiteStore
from coinherit.queries import genome_wide
from coinherit.sources.store import Store, Table, greatest_by
from coinherit.study import Study
from tests.compare import assert_same_rows, run_sql

TABLE = Table(
    "chrom string, pos bigint, version bigint",
    "chrom",
    ["chrom", "pos"],
    greatest_by("-version"),
)


def upsert(spark, store: Store, *rows: tuple) -> None:
    df = spark.createDataFrame(list(rows), TABLE.schema)
    store.upsert("sites", df)


def read_stored_sites(spark, folder) -> list[tuple]:
    return sorted(Store(spark, folder, sites=TABLE).read("sites").collect())


def test_upsert_deduplicates_by_key_and_preserves_earlier_snapshots(spark, tmp_path):
    store = Store(spark, tmp_path, sites=TABLE)
    with store.change():
        upsert(spark, store, ("01", 1, 5), ("", 1, 5), ("a/b=%", 1, 5), ("a/b=%", 2, 5))
    snapshot_df = store.read("sites")
    with store.change():
        upsert(spark, store, ("", 1, 4), ("a/b=%", 1, 9), ("a/b=%", 3, 5))
    assert read_stored_sites(spark, tmp_path) == [
        ("", 1, 4),
        ("01", 1, 5),
        *(("a/b=%", pos, 5) for pos in (1, 2, 3)),
    ]
    assert len([*tmp_path.glob("sites/*/chrom=01")]) == 1
    assert not store.unused_folders("sites") and snapshot_df.count() == 4


def test_small_batches_do_not_rewrite_a_large_store(spark, tmp_path):
    store = Store(spark, tmp_path, sites=TABLE)
    with store.change():
        store.upsert(
            "sites",
            spark.range(50_000).selectExpr(
                "'1' AS chrom", "id AS pos", "99L AS version"
            ),
        )
    for batch in range(12):
        with store.change():
            upsert(
                spark,
                store,
                *(("1", pos, 50 - batch) for pos in range(5 * batch, 5 * batch + 10)),
            )
    rows_written = sum(
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    )
    assert rows_written - 50_000 <= 4 * 120 and store.unused_folders("sites")
    assert len(store.read("sites").inputFiles()) <= 12
    expected_versions = [50 - min(pos // 5, 11) for pos in range(65)] + [99] * (
        50_000 - 65
    )
    assert [
        row.version for row in read_stored_sites(spark, tmp_path)
    ] == expected_versions


def test_interrupted_transaction_is_not_visible_to_readers(spark, tmp_path):
    store = Store(spark, tmp_path, sites=TABLE)
    with store.change():
        upsert(spark, store, ("1", 1, 5))
    with pytest.raises(InterruptedError), store.change():
        upsert(spark, store, ("1", 1, 4), ("2", 1, 4))
        raise InterruptedError
    assert (
        read_stored_sites(spark, tmp_path)
        == store.read("sites").collect()
        == [("1", 1, 5)]
    )
    with store.change():
        store.compact("sites")
    assert read_stored_sites(spark, tmp_path) == [("1", 1, 5)]


def test_second_concurrent_commit_fails(spark, tmp_path):
    slow_writer, fast_writer = (Store(spark, tmp_path, sites=TABLE) for _ in range(2))
    with pytest.raises(
        RuntimeError, match="another job"
    ), slow_writer.change(), fast_writer.change():
        upsert(spark, slow_writer, ("1", 1, 1))
        upsert(spark, fast_writer, ("2", 2, 2))
    assert read_stored_sites(spark, tmp_path) == [("2", 2, 2)]


def test_lookup_in_stored_pair_table_matches_sql(spark, study, tmp_path):
    genome_wide.ld_window_pairs(spark, study, output=str(tmp_path))
    main(
        [
            "analyse",
            "ld_table_lookup",
            "--table",
            f"{tmp_path}/pairs",
            study,
            f"{tmp_path}/answers",
        ]
    )
    result_df = spark.read.parquet(f"{tmp_path}/answers/result-1")
    assert (tmp_path / "pairs/chrom=21").is_dir()
    assert_same_rows(
        result_df.toArrow(), run_sql(genome_wide.LD_TABLE_LOOKUP_SQL, study)
    )


def test_report_merge_is_idempotent(spark, study, tmp_path):
    store = ScoreStore(spark, tmp_path)
    pairs = Study(spark, study).report_pairs
    store.merge(pairs)
    after_first_merge = store.read().toArrow()
    store.merge(pairs.where("report_name = 'run 0.ld'"))
    assert_same_rows(store.read().toArrow(), after_first_merge)


def test_delivery_merge_is_idempotent(spark, study, tmp_path):
    source = Study(spark, study)
    store = SiteStore(spark, tmp_path)
    delivery = CohortCalls.bind(source.delivery, source.panel)
    store.load(source.calls())
    after_first_merge = store.merge(delivery).drop("outcome").toArrow()
    assert store.merge(delivery).where("outcome = 'inserted'").isEmpty()
    assert_same_rows(store.read().toArrow(), after_first_merge)
