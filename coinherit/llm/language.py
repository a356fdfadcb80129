"""Nearest-centroid language identification, with several centroids per language.

Each text is represented by the L2-normalised TF-IDF vector of its hashed letter n-grams. Spherical
k-means fits a few centroids per language to cover different registers and short texts. A text is assigned
to the centroid with the highest cosine similarity, and is rejected if that similarity is unusually low.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coinherit.functions.arrays import Batches, Columns, to_list_array, normalize_rows
from coinherit.llm.frames import make_arrow_udf, hash_bucket, materialize
from coinherit.llm.hashing import Bags, code_points, hash_ngrams
from coinherit.llm.ragged import (
    lengths_to_offsets,
    lengths_to_segment_ids,
    ranges,
    iter_text_blocks,
)
from coinherit.parallel.batches import map_groups, parallelism, sum_matrices
from coinherit.parallel.joins import attach

UNDETERMINED = "und"

ORDERS = range(1, 5)
FEATURE_BITS = 16

# Cap on weights across all centroids, since every task holds a copy. Each centroid keeps its top-weighted n-grams.
MAX_WEIGHTS = 2**23

_KMEANS_PASSES = 8
_MIN_CALIBRATION_TEXTS = 10
_VERDICT = "struct<lang string, nearest string, score double, rejected boolean, n_features int>"


@dataclass(frozen=True)
class Centroids:
    """`count` sparse centroids, stored as an inverted index from n-gram to centroid ids and weights."""

    count: int
    by_feature: Bags

    @classmethod
    def of(cls, features: pa.Array, weights: pa.Array) -> "Centroids":
        """Build the index from per-centroid lists of features and weights."""
        flat_features = features.flatten().to_numpy()
        order = np.argsort(flat_features, kind="stable")
        offsets = lengths_to_offsets(
            np.bincount(flat_features, minlength=2**FEATURE_BITS)
        )
        centroid_ids = features.value_parent_indices().to_numpy().astype(np.int32)
        return cls(
            len(features),
            Bags(offsets, centroid_ids[order], weights.flatten().to_numpy()[order]),
        )

    def cosines(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        if self._table is not None:
            return weights @ self._table.take(features, axis=0)
        offsets, centroid_ids, values = self.by_feature
        sizes = offsets[features + 1] - offsets[features]
        indices = ranges(offsets[features], sizes)
        return np.bincount(
            centroid_ids[indices],
            values[indices] * np.repeat(weights, sizes),
            self.count,
        )

    @cached_property
    def _table(self) -> np.ndarray | None:
        """The weights as a dense matrix for faster lookups, or None if it would exceed `MAX_WEIGHTS`."""
        if self.count * 2**FEATURE_BITS > MAX_WEIGHTS:
            return None
        offsets, centroid_ids, values = self.by_feature
        dense = np.zeros((2**FEATURE_BITS, self.count), np.float32)
        dense[lengths_to_segment_ids(np.diff(offsets)), centroid_ids] = values
        return dense


@dataclass(frozen=True)
class LanguageModel:
    """A nearest-centroid language classifier in which centroid i belongs to `languages[i]`.

    Short texts are further from every centroid than long ones, so the rejection threshold depends on
    length: `floors` holds the cosine thresholds for texts with 2 ** `floor_sizes` distinct n-grams.
    """

    idf: np.ndarray
    languages: tuple[str, ...]
    centroids: Centroids
    floor_sizes: tuple[float, ...] = (0.0,)
    floors: tuple[float, ...] = (0.0,)

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        centroids_per_language: int = 4,
        sample_per_language: int = 2000,
        max_deviations: float = 4.0,
    ) -> "LanguageModel":
        """Fit a model on the rows of `examples` where `text` and `lang` are both non-null.

        Document frequencies and rejection thresholds (`max_deviations` standard deviations below
        the mean score) use all of these rows. Only the centroids are fitted on a sample: at most
        `sample_per_language` distinct texts per language, selected by hash regardless of how often
        each is duplicated. Any number of languages is supported. Other columns are ignored.
        """
        examples = examples.select("text", "lang").dropna()
        n_examples, n_languages = examples.agg(
            F.count("*"), F.count_distinct("lang")
        ).first()
        doc_freqs = sum_matrices(
            examples.select("text"), _document_frequencies, [2**FEATURE_BITS]
        )
        idf = (np.log((1 + n_examples) / (1 + doc_freqs)) + 1).astype(np.float32)

        n_kept = max(MAX_WEIGHTS // max(n_languages * centroids_per_language, 1), 1)
        fit_group = partial(_fit_centroids, idf, centroids_per_language, n_kept)
        schema = "lang string, features array<int>, weights array<float>"
        fitted = map_groups(
            _sample_per_language(examples, sample_per_language),
            ["lang"],
            fit_group,
            schema,
        ).toArrow()
        languages, *list_columns = (
            column.combine_chunks() for column in fitted.sort_by("lang").columns
        )
        model = cls(idf, tuple(languages.to_pylist()), Centroids.of(*list_columns))
        return model._calibrated(examples, max_deviations)

    def identify(self, text: Column | str) -> Column:
        """Return a struct column of `lang`, `nearest`, `score` (cosine similarity), `rejected` and `n_features`.

        `lang` is the nearest language, or "und" if the text is rejected. If the text is null or has no
        letters, or the model was fitted without examples, `nearest` is "und" and `score` is 0. Texts
        are not truncated. Ties go to the language that sorts first.
        """
        # A bound method would pickle this class into the tasks and, through `fit`, the session's locks.
        predict = partial(
            _identify_languages,
            self.idf,
            self.languages,
            self.centroids,
            self.floor_sizes,
            self.floors,
        )
        return make_arrow_udf(predict, _VERDICT)(text)

    def _calibrated(
        self, examples: DataFrame, max_deviations: float
    ) -> "LanguageModel":
        log_size = F.log2("verdict.n_features")
        # Set a lower bound so that many duplicates of one text cannot shrink the standard deviation to zero.
        stddev = F.greatest(
            F.stddev_pop("verdict.score"), 0.05 * F.avg("verdict.score")
        )
        bucket_stats = (
            examples.select("lang", self.identify("text").alias("verdict"))
            .where("verdict.nearest = lang AND verdict.n_features > 0")
            .groupBy(F.floor(2 * log_size).alias("size_class"))
            .agg(
                F.count("*"),
                F.avg(log_size),
                F.avg("verdict.score") - max_deviations * stddev,
            )
            .drop("size_class")
            .collect()
        )
        floors = sorted(
            (size, max(floor, 0.0))
            for n, size, floor in bucket_stats
            if n >= _MIN_CALIBRATION_TEXTS
        )
        sizes, floors = zip((0.0, 0.0), *floors)
        return replace(self, floor_sizes=sizes, floors=floors)


def _identify_languages(
    idf: np.ndarray,
    languages: Sequence[str],
    centroids: Centroids,
    floor_sizes: Sequence[float],
    floors: Sequence[float],
    texts: pa.Array,
) -> list[tuple]:
    predictions = []
    for features, weights in _tfidf_vectors(idf, texts):
        nearest, score, rejected = UNDETERMINED, 0.0, True
        if len(features) and languages:
            cosines = centroids.cosines(features, weights)
            nearest = languages[cosines.argmax()]
            score = min(float(cosines.max()), 1.0)
            rejected = bool(
                score <= _rejection_threshold(floor_sizes, floors, len(features))
            )
        predictions.append(
            (
                UNDETERMINED if rejected else nearest,
                nearest,
                score,
                rejected,
                len(features),
            )
        )
    return predictions


def _rejection_threshold(
    floor_sizes: Sequence[float], floors: Sequence[float], n_features: int
) -> float:
    """Interpolate the cosine threshold for a text with `n_features` distinct n-grams.

    Beyond the longest training examples, it decays as a cosine would if the extra n-grams matched no centroid.
    """
    log_size = np.log2(n_features)
    excess = max(log_size - floor_sizes[-1], 0)
    return np.interp(log_size, floor_sizes, floors) / 2 ** (excess / 2)


def _ngram_counts(texts: pa.Array) -> Bags:
    """Count character n-grams after lowercasing and collapsing each run of non-letters to one space."""
    padded = pc.binary_join_element_wise("", texts.fill_null(""), "", " ")
    chars, lengths = code_points(pc.utf8_lower(padded))
    is_letter = np.strings.isalpha(chars.view("<U1"))
    starts = lengths_to_offsets(lengths)[:-1]
    keep_mask = is_letter | np.roll(is_letter, 1)
    keep_mask[starts] = np.logical_or.reduceat(is_letter, starts)
    symbols = np.where(is_letter, chars, np.uint32(ord(" ")))[keep_mask]
    ngram_keys = hash_ngrams(
        symbols,
        np.add.reduceat(keep_mask, starts, dtype=np.int64),
        ORDERS,
        FEATURE_BITS,
    )
    return Bags.count(ngram_keys, len(texts), FEATURE_BITS)


def _tfidf_vectors(
    idf: np.ndarray, texts: pa.Array
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    counts = _ngram_counts(texts)
    tfidf = counts._replace(values=(1 + np.log(counts.values)) * idf[counts.features])
    for features, weights in tfidf.rows():
        yield features, weights / np.sqrt(weights @ weights)


def _document_frequencies(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for block in iter_text_blocks([batch]):
        yield np.bincount(
            _ngram_counts(block["text"]).features, minlength=2**FEATURE_BITS
        )


def _sample_per_language(examples: DataFrame, sample_size: int) -> DataFrame:
    """Sample the `sample_size` distinct texts with the smallest hashes per language, shuffling only hashes to rank."""

    def take_smallest(hashes_df: DataFrame, *partition_keys: str) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_keys).orderBy("number")
        )
        return hashes_df.withColumn("place", rank).where(F.col("place") <= sample_size)

    hashed_df = examples.withColumn("number", F.xxhash64("text"))
    salted_df = hashed_df.select(
        "lang",
        "number",
        hash_bucket(parallelism(examples.sparkSession), "number").alias("salt"),
    )
    sampled_df = take_smallest(
        take_smallest(salted_df.distinct(), "lang", "salt"), "lang"
    )
    cutoffs_df = materialize(
        sampled_df.groupBy("lang").agg(F.max("number").alias("last"))
    )
    return (
        attach(hashed_df, cutoffs_df, ["lang"], "number")
        .where("number <= last")
        .distinct()
    )


def _fit_centroids(
    idf: np.ndarray, k: int, n_kept: int, batches: Batches
) -> Iterator[Columns]:
    """Run spherical k-means on one language's sample, keeping at most `n_kept` n-grams per centroid."""
    vectors_by_hash = {}
    for batch in iter_text_blocks(batches):
        vectors_by_hash.update(
            zip(batch["number"].to_pylist(), _tfidf_vectors(idf, batch["text"]))
        )
    vectors = [
        vectors_by_hash[key]
        for key in sorted(vectors_by_hash)
        if len(vectors_by_hash[key][0])
    ]
    assignments = np.arange(len(vectors)) % k
    for _ in range(_KMEANS_PASSES):
        centroids = np.zeros((k, len(idf)), np.float32)
        for cluster, (features, weights) in zip(assignments, vectors):
            centroids[cluster, features] += weights
        centroids = normalize_rows(centroids[centroids.any(axis=1)])
        centroids_t = centroids.T.copy()
        assignments = [
            (weights @ centroids_t.take(features, axis=0)).argmax()
            for features, weights in vectors
        ]
    for centroid in centroids:
        top_features = np.argsort(-centroid, kind="stable")[
            : min(n_kept, np.count_nonzero(centroid))
        ]
        columns = {
            "features": top_features,
            "weights": centroid[top_features] / np.linalg.norm(centroid[top_features]),
        }
        yield {"lang": batch["lang"][:1]} | {
            name: to_list_array(columns[name], [len(top_features)]) for name in columns
        }
