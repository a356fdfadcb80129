"""Corpus operators with their production settings, exposed as functions of `(spark, folder)`.

The folder holds the Parquet tables `documents` (doc_id, text, lang, ...), `labels` (doc_id, quality),
`pages` (page_id, url, html), `embeddings` (vec_id, embedding, label) and `benchmark` (item_id, text).
Where a DuckDB statement follows a query, it is a brute-force reference implementation for the tests.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from coinherit.filesystem import FileSystem
from coinherit.llm.digest_index import find_exact_duplicates
from coinherit.llm.hard_negatives import mine_hard_negatives
from coinherit.llm.impact_search import ImpactIndex
from coinherit.llm.language import LanguageModel
from coinherit.llm.max_sketches import SketchIndex
from coinherit.llm.near_duplicates import JaccardJoin
from coinherit.llm.packing import pack_pieces
from coinherit.llm.quality import SubwordClassifier
from coinherit.llm.secrets import BASE_RULES, SecretScanner
from coinherit.llm.sentence_pieces import SentencePieceCodec
from coinherit.llm.site_templates import extract_main_text
from coinherit.llm.substrings import remove_duplicate_substrings
from coinherit.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from coinherit.llm.vectors import quantise
from coinherit.llm.winnowing import find_contamination

MIN_QUALITY = 0.3
SEQUENCE_TOKENS = 2048
ROW_GROUP_BYTES = 128 * 2**20

_WORD_SQL = r"'[^\x20\x09-\x0D]+'"
_TERMS_SQL = (
    f"regexp_extract_all(translate(coalesce(text, ''), '{ascii_uppercase}', '{ascii_lowercase}'), "
    r"'[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a corpus table. A single small file is repartitioned, as it would otherwise use only one task."""
    path = f"{folder}/{name}.parquet"
    df = spark.read.parquet(path)
    fs = FileSystem(spark, path)
    is_splittable = fs.is_folder(path) or fs.size(path) > ROW_GROUP_BYTES
    return (
        df if is_splittable else df.repartition(spark.sparkContext.defaultParallelism)
    )


def _read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/benchmark.parquet")


def _is_held_out(fold: int, n_folds: int) -> Column:
    """Return whether a document is held out from training. Documents with a null id always are."""
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == fold, F.lit(True)
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 20 nearest neighbours of every 20th embedding, by integer inner product."""
    vectors = quantise(read_table(spark, folder, "embeddings"), scale=64)
    return ImpactIndex.build(vectors).search(vectors.where("vec_id % 20 = 0"), k=20)


NEAREST_VECTORS_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.vector, v.vector)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id, score
FROM scores QUALIFY rank <= 20
"""


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of each page, removing site template boilerplate."""
    texts = extract_main_text(read_table(spark, folder, "pages"))
    n_chars = "bigint(length(text)) AS n_chars"
    return texts.selectExpr(
        "page_id", "url", "text", n_chars, "n_template_blocks", "n_markup_blocks"
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, training on a 75% split. `rejected` flags low confidence."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_held_out(2, 4)
    model = LanguageModel.fit(docs.where(~held_out))
    predictions = docs.select(
        "doc_id", held_out.alias("held_out"), model.identify("text").alias("found")
    )
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "found.nearest AS lang_pred",
        "found.score",
        "found.rejected",
    )


def quality_score(spark: SparkSession, folder: str) -> Column:
    """Train a classifier on 80% of the labels and return the probability that `text` is high quality."""
    labels = read_table(spark, folder, "labels").where(~_is_held_out(0, 5))
    labels = labels.selectExpr("doc_id", "quality AS label")
    return SubwordClassifier.fit(
        read_table(spark, folder, "documents"), labels
    ).probabilities("text")[1]


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality `score` and whether it meets the `MIN_QUALITY` threshold."""
    score = quality_score(spark, folder).alias("score")
    scored = read_table(spark, folder, "documents").select(
        "doc_id", _is_held_out(0, 5).alias("held_out"), score
    )
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Remove 20-word spans seen earlier in the corpus; return word counts and the remaining text's hash."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, folder, "documents"), window=20
    )
    return cleaned.selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(text, 256) AS kept_sha256"
    )


REPEATED_PASSAGES_SQL = f"""
WITH texts AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), {_WORD_SQL}) AS words FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place, len(words) AS n_words FROM texts
), windows AS (
    SELECT *, string_agg(word, ' ') OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING) AS passage
    FROM placed
), judged AS (
    SELECT *, place + 20 <= n_words
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS removed
    FROM judged
), kept AS (
    SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
    FROM covered WHERE NOT removed GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
    sha256(coalesce(text, '')) AS kept_sha256
FROM texts LEFT JOIN kept USING (doc_id)
"""


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Group documents by identical text, marking the one with the largest id in each group as kept."""
    return find_exact_duplicates(read_table(spark, folder, "documents")).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id = keep_id AS kept",
        "lower(hex(digest)) AS text_sha256",
    )


EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
    doc_id = max(doc_id) OVER copies AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW copies AS (PARTITION BY coalesce(text, ''))
"""


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's secrets as `spans`, plus counts and a digest of the `BASE_RULES` matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    kinds = [rule.kind for rule in BASE_RULES]
    scanned = read_table(spark, folder, "documents").select(
        "doc_id", SecretScanner().find("text").alias("found")
    )
    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ),
        F.sha2(format_spans(filter_by_kind(*kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster near-duplicate documents, using five-word shingles and a Jaccard similarity of at least 0.8."""
    return JaccardJoin(
        read_table(spark, folder, "documents"), threshold=0.8, width=5
    ).components()


def token_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize `docs` into chunks that fit a training sequence, each with its `ids` and their checksum."""
    chunks = tokenize_and_chunk(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), SEQUENCE_TOKENS, end_id=0
    )
    return chunks.withColumn("ids_crc32", F.crc32("ids"))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Pack document chunks into training sequences and return the position of each chunk."""
    return pack_pieces(
        token_pieces(read_table(spark, folder, "documents")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Encode each document to SentencePiece `ids` with 10% BPE dropout, and check the round trip."""
    codec = SentencePieceCodec(resolve_tokenizer_path("piece_bpe_32k.model"))
    docs = read_table(spark, folder, "documents").selectExpr(
        "doc_id", "coalesce(text, '') AS text"
    )
    return docs.withColumn(
        "ids", codec.encode("text", "doc_id", dropout=0.1, seed=0)
    ).select(
        "doc_id",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (codec.decode("ids") == F.col("text")).alias("lossless"),
    )


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine the top 10 hard negatives for each of the top 5 positives of every 100th embedding.

    A negative must score between 30% and 90% of its positive's score. To simulate label noise, every
    seventh row is reassigned to the next of the ten labels.
    """
    noisy_label = F.expr("if(vec_id % 7 = 0, (label + 1L) % 10, label)")
    embeddings = read_table(spark, folder, "embeddings").withColumn(
        "label", noisy_label
    )
    vectors = quantise(embeddings, 256, "label")
    return mine_hard_negatives(
        vectors, vectors.where("vec_id % 100 = 0"), 5, 10, window=(0.3, 0.9)
    )


HARD_NEGATIVES_SQL = """
WITH vectors AS (
    SELECT vec_id, [floor(256 * x::DOUBLE) FOR x IN embedding] AS vector,
        if(vec_id % 7 = 0, (label + 1) % 10, label) AS label
    FROM embeddings WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT a.vec_id AS anchor_id, v.vec_id, a.label = v.label AS alike,
        list_inner_product(a.vector, v.vector)::BIGINT AS score
    FROM vectors a JOIN vectors v ON a.vec_id != v.vec_id WHERE a.vec_id % 100 = 0
), positives AS (
    SELECT anchor_id, vec_id AS positive_id, score AS positive_score FROM scores WHERE alike
    QUALIFY row_number() OVER (PARTITION BY anchor_id ORDER BY score DESC, vec_id) <= 5
)
SELECT anchor_id, positive_id,
    row_number() OVER (PARTITION BY anchor_id, positive_id ORDER BY score DESC, vec_id)::INT AS rank,
    vec_id AS negative_id, positive_score, score AS negative_score
FROM positives JOIN scores USING (anchor_id)
WHERE NOT alike AND 100 * score BETWEEN 30 * positive_score AND 90 * positive_score QUALIFY rank <= 10
"""


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching items."""
    overlaps = find_contamination(
        read_table(spark, folder, "documents"),
        _read_benchmark(spark, folder),
        window=10,
    )
    return overlaps.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(CAST(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


BENCHMARK_CONTAMINATION_SQL = f"""
WITH texts AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_TERMS_SQL} AS words, least(len(words), 10) AS width FROM benchmark),
passages AS (
    SELECT item_id, unnest([words[i + 1:i + width] FOR i IN range(len(words) - width + 1)]) AS passage
    FROM items WHERE width > 0
), placed AS (
    SELECT doc_id, place, list(word) OVER (
        PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM (SELECT doc_id, unnest(words) AS word, unnest(range(len(words))) AS place FROM texts)
), hits AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(place, place + width)) AS hit
    FROM (SELECT *, ahead[:width] AS passage FROM placed, (SELECT DISTINCT width FROM items))
    JOIN passages USING (passage) WHERE len(passage) = width
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT hit) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (doc_id) GROUP BY doc_id
"""


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 documents by BM25 score for each benchmark item."""
    index = SketchIndex.build(read_table(spark, folder, "documents"), k1=0.8, b=0.9)
    queries = _read_benchmark(spark, folder).selectExpr("item_id AS query_id", "text")
    return index.search(queries, k=10).withColumnRenamed("query_id", "item_id")


RANKED_DOCUMENTS_SQL = f"""
WITH counts AS (
    SELECT doc_id, term, count(*) AS tf, sum(count(*)) OVER (PARTITION BY doc_id) AS length
    FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY doc_id, term
), corpus AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM counts),
gains AS (
    SELECT doc_id, term,
        floor(1000 * ln((2 * n_documents + 2) / (2 * count(*) OVER (PARTITION BY term) + 1)))::BIGINT
        * ((1000000000 * tf) // (1000 * tf + 8 * (10 + (90 * length * n_documents) // n_terms))) AS gain
    FROM counts, corpus
), scores AS (
    SELECT item_id, doc_id, sum(gain)::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark) JOIN gains USING (term)
    GROUP BY item_id, doc_id HAVING score > 0
)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 10
"""
