import random
from contextlib import ExitStack
from pathlib import Path
from urllib.parse import urlparse

from pyspark.sql import functions as F

from coinherit.llm import frames
from coinherit.llm.components import connected_components
from tests.llm import brute_force, made_up


def test_documents_are_deduplicated_by_id_and_null_ids_are_dropped(spark):
    docs_df = made_up.make_documents_df(
        spark, [(1, "a"), (1, "b"), (1, "b"), (2, None), (None, "c"), (3, "d")]
    )
    assert sorted(frames.documents(docs_df).collect()) == [(1, "b"), (2, ""), (3, "d")]
    remaining_df = frames.drop_documents(docs_df, spark.range(3, 5).toDF("doc_id"))
    assert remaining_df.columns == docs_df.columns and sorted(
        row[:2] for row in remaining_df.collect()
    ) == [(1, "b"), (2, None)]


def test_overlapping_shuffle_cleanup_contexts_restore_session_config(spark):
    with ExitStack() as stack:
        with frames.freeing_shuffles(spark):
            stack.enter_context(frames.freeing_shuffles(spark))
        assert spark.conf.get(frames._FREE_SHUFFLES) == "true"
    assert spark.conf.get(frames._FREE_SHUFFLES) == "false"


def test_apply_stages_preserves_input_and_deletes_intermediate_results(spark, tmp_path):
    def check_files_exist() -> list[bool]:
        return [Path(urlparse(file).path).exists() for file in input_files]

    def double_ids(df):
        input_files.append(df.inputFiles()[0])
        exists_by_stage.append(check_files_exist())
        return df.selectExpr("2 * id AS id")

    input_files, exists_by_stage = [], []
    spark.range(3).write.parquet(f"{tmp_path}/input")
    input_df = spark.read.parquet(f"{tmp_path}/input")
    assert sorted(frames.apply_stages(input_df, [double_ids] * 3).collect()) == [
        (0,),
        (8,),
        (16,),
    ]
    assert exists_by_stage == [
        [True],
        [True, True],
        [True, False, True],
    ] and check_files_exist() == [True, False, False]
    assert (
        frames.apply_stages(input_df, []) is input_df
        and frames.apply_stages(input_df.limit(0), [lambda df: df]).isEmpty()
    )


def test_spread_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = spark.range(4000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id > 9 THEN id END AS key"
    )
    lookup_df = spark.range(3000).selectExpr("id div 2 * 3 AS key", "id AS value")
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for how in ("inner", "left"):
        joined_df = frames.spread_join(skewed_df, lookup_df, ["key"], "id", how)
        assert sorted(joined_df.collect(), key=str) == sorted(
            skewed_df.join(lookup_df, "key", how).collect(), key=str
        )
    hot_key_df = (
        session.range(4000).selectExpr("id", "id div 4000 AS key").hint("merge")
    )
    joined_df = frames.spread_join(
        hot_key_df, session.range(1).toDF("key"), ["key"], "id"
    )
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 2400
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(1)
    shuffled_path = rng.sample(range(100, 140), 40)
    edges = [
        *zip(range(30), range(1, 31)),
        *zip(shuffled_path, shuffled_path[1:]),
        *((299, leaf) for leaf in range(200, 299)),
    ]
    edges += [tuple(rng.sample(range(400, 500), 2)) for _ in range(60)]
    edges_df = spark.createDataFrame(
        [(max(edge), min(edge)) for edge in edges], "node bigint, other bigint"
    )
    expected = brute_force.label_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert sorted(connected_components(edges_df).collect()) == sorted(
        (a, b) for a, b in expected.items() if a != b
    )
