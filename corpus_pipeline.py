"""Turn raw documents into packed training sequences: `python corpus_pipeline.py CORPUS OUTPUT`.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus directory. All stages but the last
preserve the schema of `docs`, so extra columns pass through regardless of their names or null values.
Texts are never truncated, null text is treated as empty, and empty input produces empty output.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.llm.digest_index import find_exact_duplicates
from coinherit.llm.frames import drop_documents, apply_stages
from coinherit.llm.near_duplicates import JaccardJoin
from coinherit.llm.packing import pack_pieces
from coinherit.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    quality_score,
    read_table,
    token_pieces,
)
from coinherit.llm.secrets import SecretScanner
from coinherit.session import build_session


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality rows, scored on text alone by a classifier trained on the corpus's labels."""
    scored_df = docs.select(
        F.struct("*").alias("row"), quality_score(spark, sf_dir).alias("score")
    )
    return scored_df.where(F.col("score") >= MIN_QUALITY).select("row.*")


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate identical texts, keeping the largest ID. Output IDs are unique and non-null."""
    return drop_documents(docs, find_exact_duplicates(docs).where("doc_id != keep_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest ID per connected component of near-duplicates. Output IDs are unique and non-null."""
    components_df = JaccardJoin(docs, threshold=0.8, width=5).components()
    return drop_documents(docs, components_df.where("doc_id != component_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder, keeping all rows and updating `n_chars` where the text changes."""
    scanned_df = docs.select(
        F.struct("*").alias("row"), SecretScanner().redact("text").alias("redacted")
    )
    row = F.col("row").withField("text", F.col("redacted"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars", F.expr("if(redacted != row.text, length(redacted), row.n_chars)")
        )
    return scanned_df.select(row.alias("row")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token `ids` and its position in a training sequence.

    Each document ID is packed once, and rows with a null ID are dropped.
    """
    return pack_pieces(token_pieces(docs), SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", drop_low_quality),
    ("exact_dedup", drop_exact_copies),
    ("ngram_jaccard_join", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the corpus's documents, materializing each result as Parquet."""
    stages = (partial(stage, spark, sf_dir=sf_dir) for _, stage in STAGES)
    return apply_stages(read_table(spark, sf_dir, "documents"), stages)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, redact and pack a corpus."
    )
    parser.add_argument(
        "corpus", help="the folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.corpus).write.parquet(arguments.output)
