"""Integration tests for the queries and the pipeline on a full corpus."""

import hashlib
import html
import re
import zlib
from collections import Counter
from fractions import Fraction
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark import TaskContext
from tokenizers import Tokenizer

import corpus_pipeline
from coinherit.llm import queries
from coinherit.llm.frames import materialize
from coinherit.llm.site_templates import extract_main_text
from coinherit.llm.tokens import resolve_tokenizer_path
from coinherit.parallel import batches
from tests.compare import assert_same_rows
from tests.llm import brute_force, made_up

QUERIES_WITH_SQL = [
    name
    for name in dir(queries)
    if name.islower() and hasattr(queries, f"{name.upper()}_SQL")
]


@pytest.fixture(scope="module")
def corpus(data_dir) -> str:
    return str(data_dir / "sf0.01")


def read_column(corpus: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{corpus}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


def run_sql(query: str, corpus: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{Path(corpus, name)}.parquet'"
            )
        return pa.table(connection.sql(query))


@pytest.fixture
def first_attempts_fail(spark, monkeypatch):
    def flaky_for_arrow(function, schema, original=batches._for_arrow):
        def yield_then_fail(rows):
            yield from function(rows)
            if (
                TaskContext.get().attemptNumber() == 0
                and TaskContext.get().partitionId() == 0
            ):
                raise InterruptedError("lost on purpose")

        return original(yield_then_fail, schema)

    monkeypatch.setattr(batches, "_for_arrow", flaky_for_arrow)
    spark.sparkContext.setLogLevel("OFF")
    yield
    spark.sparkContext.setLogLevel("ERROR")


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_queries_match_reference_sql_after_task_retries(
    spark, corpus, first_attempts_fail, name
):
    expected = run_sql(getattr(queries, f"{name.upper()}_SQL"), corpus)
    assert_same_rows(getattr(queries, name)(spark, corpus).toArrow(), expected)


def articles(corpus: str) -> dict:
    expected = {}
    for page_id, page in read_column(corpus, "pages", "html").items():
        blocks = re.split(
            "</?(?:p|h1)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        blocks = (html.unescape(re.sub("<[^>]*>", " ", block)) for block in blocks)
        blocks = (" ".join(brute_force.words(block)) for block in blocks)
        expected[page_id] = "\n\n".join(filter(None, blocks))
    return expected


def test_page_texts_match_article_content(spark, corpus):
    rows = queries.page_texts(spark, corpus).collect()
    assert {row.page_id: row.text for row in rows} == articles(corpus)
    assert all(row.n_chars == len(row.text) for row in rows) and any(
        row.n_template_blocks for row in rows
    )


def test_template_removal_alone_extracts_articles_for_large_hosts(spark, data_dir):
    corpus = str(data_dir / "sf0.1")
    hosts = {
        page_id: url.split("/")[2].lower()
        for page_id, url in read_column(corpus, "pages", "url").items()
    }
    pages_per_host = Counter(hosts.values())
    expected = articles(corpus)
    rows = extract_main_text(
        queries.read_table(spark, corpus, "pages"), use_markup=False
    ).collect()
    large_host_rows = [row for row in rows if pages_per_host[hosts[row.page_id]] >= 40]
    assert len(large_host_rows) > 1000 and all(
        row.text == expected[row.page_id] for row in large_host_rows
    )


def test_near_duplicates_match_brute_force(spark, corpus):
    shingles = {
        doc_id: brute_force.shingles(text, 5)
        for doc_id, text in read_column(corpus, "documents", "text").items()
    }
    component_ids = brute_force.label_connected_components(
        shingles, brute_force.find_similar_pairs(shingles, Fraction(4, 5))
    )
    expected = [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id])
        for doc_id in sorted(shingles)
    ]
    assert sorted(queries.near_copies(spark, corpus).collect()) == expected


def test_predicts_language_for_every_document_without_label_leakage(spark, tmp_path):
    held_out_ids, train_ids = (
        [i for i in range(40) if (zlib.crc32(b"%d" % i) % 4 == 2) == held_out]
        for held_out in (1, 0)
    )
    cases = [
        (train_ids[0], "abab", "aa", "aa"),
        (train_ids[1], "xyxy", "bb", "bb"),
        (train_ids[2], "abab ab", None, "aa"),
        (train_ids[3], None, "aa", "und"),
        (held_out_ids[0], "xyxy xy", "cc", "bb"),
        (held_out_ids[1], "12 ?", "aa", "und"),
    ]
    docs = pa.table(dict(zip(("doc_id", "text", "lang"), zip(*cases))))
    pq.write_table(docs, tmp_path / "documents.parquet")
    rows = sorted(queries.document_languages(spark, str(tmp_path)).collect())
    assert [row[:3] for row in rows] == sorted(
        (doc_id, doc_id in held_out_ids, lang) for doc_id, *_, lang in cases
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0 < row.score <= 1 for row in rows
    )


def test_language_accuracy_on_held_out_documents(spark, corpus):
    labels = read_column(corpus, "documents", "lang")
    rows = queries.document_languages(spark, corpus).collect()
    assert sorted(row[:2] for row in rows) == [
        (i, zlib.crc32(b"%d" % i) % 4 == 2) for i in sorted(labels)
    ]
    assert (
        np.mean([row.lang_pred == labels[row.doc_id] for row in rows if row.held_out])
        >= 0.99
    )
    assert np.mean([row.rejected for row in rows]) <= 0.02


def test_predicts_held_out_quality_without_label_leakage(spark, corpus, tmp_path):
    labels = read_column(corpus, "labels", "quality")
    rows = sorted(queries.document_quality(spark, corpus).collect())
    test_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        len(test_rows) > 50
        and np.mean([row.predicted == labels[row.doc_id] for row in test_rows]) >= 0.96
    )

    flipped_labels = labels | {row.doc_id: 1 - labels[row.doc_id] for row in test_rows}
    flipped_table = pa.table(
        {"doc_id": list(flipped_labels), "quality": list(flipped_labels.values())}
    )
    pq.write_table(flipped_table, tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{corpus}/documents.parquet")
    assert sorted(queries.document_quality(spark, str(tmp_path)).collect()) == rows


def test_secret_spans_match_brute_force(spark, corpus):
    texts = read_column(corpus, "documents", "text")
    rows = queries.document_secrets(spark, corpus).collect()
    assert len(rows) == len(texts) and any(row.n_assign for row in rows)
    for row in rows:
        expected_spans = [
            ":".join(map(str, span))
            for span in brute_force.base_secrets(texts[row.doc_id])
        ]
        assert re.findall(r"(?:assign|access|hex):\d+:\d+", row.spans) == expected_spans
        assert row.n_assign + row.n_access + row.n_hex == len(expected_spans)
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )


def test_packed_pieces_match_tokenizer_ids_with_little_padding(
    spark, corpus, tokenizer_dir
):
    texts = read_column(corpus, "documents", "text")
    rows = queries.packed_pieces(spark, corpus).collect()
    encode = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    ).encode
    for row in rows[::10]:
        token_ids = (encode(texts[row.doc_id], add_special_tokens=False).ids + [0])[
            row.start :
        ][:2048]
        assert (row.length, row.ids_crc32) == (
            len(token_ids),
            zlib.crc32(np.array(token_ids, "<u4")),
        )
    assert (
        len({row.sequence_id for row in rows})
        <= 2 + sum(row.length for row in rows) / 2048
    )


def test_sampled_pieces_are_lossless(spark, corpus, tokenizer_dir):
    assert queries.sampled_pieces(spark, corpus).select(
        "lossless"
    ).distinct().collect() == [(True,)]


def test_each_stage_processes_previous_stage_output(spark, corpus, tokenizer_dir):
    source_df = queries.read_table(spark, corpus, "documents")
    high_quality_id = next(
        doc_id
        for doc_id, quality in read_column(corpus, "labels", "quality").items()
        if quality
    )
    duplicate = source_df.where(source_df.doc_id == high_quality_id).first()
    edge_cases = [
        duplicate,
        (None, *duplicate[1:]),
        (-1, *[None] * 4),
        (-2, duplicate.text * 40, *[None] * 3),
    ]
    docs = made_up.with_colliding_columns(
        source_df.union(spark.createDataFrame(edge_cases, source_df.schema))
    )
    stage_outputs = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result_df = materialize(stage(spark, docs, corpus))
        assert (
            result_df.dtypes == docs.dtypes
            and result_df.where("score != 'score' OR row != 'row'").isEmpty()
        )
        docs = result_df
        stage_outputs.append(docs.select("doc_id", "text").collect())
    quality_filtered, exact_deduped, near_deduped, redacted = map(dict, stage_outputs)

    labels = read_column(corpus, "labels", "quality")
    assert (
        np.mean(
            [
                (doc_id in quality_filtered) == quality
                for doc_id, quality in labels.items()
            ]
        )
        >= 0.98
    )
    max_id_by_text = {
        quality_filtered[doc_id]: doc_id
        for doc_id in sorted(quality_filtered.keys() - {None})
    }
    assert sorted(row.doc_id for row in stage_outputs[1]) == sorted(
        max_id_by_text.values()
    )
    shingles = {
        doc_id: brute_force.shingles(text, 5) for doc_id, text in exact_deduped.items()
    }
    component_ids = brute_force.label_connected_components(
        shingles, brute_force.find_similar_pairs(shingles, Fraction(4, 5))
    )
    assert (
        near_deduped.keys()
        == redacted.keys()
        == set(component_ids.values())
        != exact_deduped.keys()
    )
    changed_ids = {
        doc_id for doc_id in near_deduped if near_deduped[doc_id] != redacted[doc_id]
    }
    assert (
        changed_ids
        == {
            doc_id
            for doc_id, text in near_deduped.items()
            if brute_force.base_secrets(text)
        }
        != set()
    )
    assert not any(map(brute_force.base_secrets, redacted.values()))
    assert docs.where("n_chars != length(text)").isEmpty()
    packed_df = corpus_pipeline.pack_sequences(spark, docs, corpus)
    assert {row.doc_id for row in packed_df.collect()} == redacted.keys()


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("exact_dedup", [2, 4, 5]),
        ("ngram_jaccard_join", [1, 2, 3]),
        ("secret_scan", [1, 2, 3, 4, 4, 5, None]),
        ("best_fit_packing", [1, 2, 3, 4, 5]),
    ],
)
def test_each_stage_handles_edge_cases_in_isolation(
    spark, corpus, tokenizer_dir, name, kept
):
    long_text = " ".join(f"w{i}" for i in range(30_000))
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, long_text),
        (4, long_text),
        (5, f"{long_text} more"),
        (None, "x"),
    ]
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, made_up.make_documents_df(spark, rows), corpus
    )
    per_doc_df = (
        result_df.where("piece = 0") if name == "best_fit_packing" else result_df
    )
    assert (
        sorted((row.doc_id for row in per_doc_df.select("doc_id").collect()), key=str)
        == kept
    )


def test_pipeline_handles_empty_corpus(spark, corpus, tokenizer_dir, tmp_path):
    for name in ("documents.parquet", "labels.parquet"):
        pq.write_table(pq.read_table(f"{corpus}/{name}")[:0], tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
