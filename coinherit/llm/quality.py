"""A text classifier using supervised subword embeddings (Joulin, Grave, Bojanowski and Mikolov, 2017).

Words, word bigrams and character n-grams are hashed to rows of an embedding table. A text is represented
by the average of its rows, which a softmax layer maps to class probabilities. Both are trained by
parallel stochastic gradient descent: tasks start from the same weights, each trains on its partition of
the examples, and their weights are averaged (Zinkevich, Weimer, Smola and Li, 2010).
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from coinherit.functions.arrays import Batches, Columns
from coinherit.llm.frames import make_arrow_udf
from coinherit.llm.hashing import Bags, Words, code_points, mix, hash_ngrams
from coinherit.llm.ragged import lengths_to_segment_ids, iter_text_blocks
from coinherit.parallel.batches import create_local_dataframe, map_groups

CHARACTER_ORDERS = range(2, 5)
FEATURE_BITS = 17

# A text has far fewer words than character n-grams, so words and bigrams are upweighted in its average.
WORD_WEIGHT = 12

EXAMPLES_PER_TASK = 1500

# Each task returns a full embedding table, so the number of tasks is capped.
MAX_EXAMPLES = 32 * EXAMPLES_PER_TASK


@dataclass(frozen=True)
class TrainingConfig:
    """SGD hyperparameters. Small samples are trained for extra epochs to reach `min_steps`."""

    n_classes: int = 2
    dimensions: int = 8
    epochs: int = 6
    min_steps: int = 3000
    learning_rate: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class SubwordClassifier:
    """A trained model. `embeddings` has one row per hashed feature, and `output` one column per class."""

    embeddings: np.ndarray
    output: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = 12_000,
        training: TrainingConfig = TrainingConfig(),
    ) -> "SubwordClassifier":
        """Train on `docs` joined by `doc_id` to `labels`, whose `label` is a zero-based class index.

        At most `max_examples` labeled documents are used, sampled by a hash of their ids. Labels that
        are null, out of range or have no matching document are ignored. If an id has multiple labels or
        texts, the maximum is used. With no examples, all classes are equally likely. Other columns
        are ignored.
        """
        if max_examples > MAX_EXAMPLES:
            raise ValueError(f"at most {MAX_EXAMPLES} examples can be used")
        valid_labels = labels.where(F.col("label").between(0, training.n_classes - 1))
        valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
        hash_ordered = valid_labels.join(
            docs.select("doc_id"), "doc_id", "left_semi"
        ).sort(F.xxhash64("doc_id"), "doc_id")
        sample = hash_ordered.limit(max_examples).sort("label", "doc_id").toArrow()
        # Round-robin assignment in label order gives every task the same class distribution.
        n_tasks = math.ceil(len(sample) / EXAMPLES_PER_TASK) or 1
        columns = sample.to_pydict() | {"task": np.arange(len(sample)) % n_tasks}
        assignments = create_local_dataframe(
            docs.sparkSession, "doc_id bigint, label int, task int", **columns
        )
        examples = docs.select("doc_id", "text").join(
            F.broadcast(assignments), "doc_id"
        )
        examples = examples.groupBy(assignments.columns).agg(
            F.max("text").alias("text")
        )

        partitioned = examples.repartitionById(n_tasks, "task")
        trained = map_groups(
            partitioned,
            ["task"],
            partial(_run_gradient_descent, training),
            "task int, weights binary",
        )
        task_weights = [
            np.frombuffer(row.weights, np.float32) for row in sorted(trained.collect())
        ]
        weights = (
            sum(task_weights) / len(task_weights)
            if task_weights
            else _initial_weights(training)
        )
        return cls(*_split_weights(weights, training))

    def probabilities(self, text: Column | str) -> Column:
        """Return an array column of class probabilities. Texts are not truncated, and null is treated as empty."""
        # The output layer is linear, so it can be applied to the table once instead of to each text.
        return make_arrow_udf(
            partial(_predict_probabilities, self.embeddings @ self.output),
            "array<double>",
        )(text)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's feature ids and their weighted frequencies, normalized to sum to 1."""
    words = Words(texts)
    hashes = words.hashes()
    row_prefix = lengths_to_segment_ids(words.counts).astype(np.uint32) << FEATURE_BITS
    # Bigrams are hashed from the difference of their word hashes, so all repeated words map to one feature.
    bigrams = mix(hashes[1:] - hashes[:-1] + np.uint64(1))
    same_text = row_prefix[1:] == row_prefix[:-1]
    characters = code_points(
        pc.binary_join_element_wise("", texts.fill_null(""), "", " ")
    )
    # Word features have odd ids and character features even ids. Every text also has feature 0 once,
    # which carries more weight in shorter texts.
    feature_keys = [
        row_prefix | (hashes >> (64 - FEATURE_BITS)).astype(np.uint32) | 1,
        (row_prefix[1:] | (bigrams >> (64 - FEATURE_BITS)).astype(np.uint32) | 1)[
            same_text
        ],
        *(
            ngram_keys >> 1 << 1
            for ngram_keys in hash_ngrams(*characters, CHARACTER_ORDERS, FEATURE_BITS)
        ),
        np.arange(len(texts), dtype=np.uint32) << FEATURE_BITS,
    ]
    counts = Bags.count(feature_keys, len(texts), FEATURE_BITS)
    counts.values[counts.features & 1 == 1] *= WORD_WEIGHT
    for features, weights in counts.rows():
        yield features, weights / weights.sum()


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _predict_probabilities(logits: np.ndarray, texts: pa.Array) -> list[list[float]]:
    mean_logits = [
        freqs @ logits.take(features, axis=0)
        for features, freqs in _extract_features(texts)
    ]
    return _softmax(np.array(mean_logits, np.float64)).tolist()


def _split_weights(
    weights: np.ndarray, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Split the flat `weights` into views of the embedding table and the output layer."""
    embeddings, output = np.split(weights, [2**FEATURE_BITS * training.dimensions])
    return embeddings.reshape(-1, training.dimensions), output.reshape(
        training.dimensions, -1
    )


def _initial_weights(training: TrainingConfig) -> np.ndarray:
    output = np.random.default_rng(training.seed).normal(
        size=training.dimensions * training.n_classes
    )
    embeddings = np.zeros(2**FEATURE_BITS * training.dimensions)
    return np.concatenate([embeddings, output / math.sqrt(training.dimensions)]).astype(
        np.float32
    )


def _run_gradient_descent(
    training: TrainingConfig, batches: Batches
) -> Iterator[Columns]:
    examples_by_id = {}
    for batch in iter_text_blocks(batches):
        ids = batch["doc_id"].to_pylist()
        labels = batch["label"].to_pylist()
        for doc_id, label, (features, freqs) in zip(
            ids, labels, _extract_features(batch["text"])
        ):
            examples_by_id[doc_id] = label, features.astype(np.int32), freqs
    examples = [examples_by_id[doc_id] for doc_id in sorted(examples_by_id)]
    rng = np.random.default_rng(training.seed)
    epochs = max(training.epochs, math.ceil(training.min_steps / len(examples)))
    example_order = np.concatenate(
        [rng.permutation(len(examples)) for _ in range(epochs)]
    )

    weights = _initial_weights(training)
    embeddings, output = _split_weights(weights, training)
    row_view = embeddings.view(f"V{embeddings[0].nbytes}")
    learning_rates = np.linspace(
        training.learning_rate, 0, len(example_order), dtype=np.float32
    )
    for example_idx, lr in zip(example_order, learning_rates):
        label, features, freqs = examples[example_idx]
        rows = embeddings.take(features, axis=0)
        hidden = freqs @ rows
        error = _softmax(hidden @ output)
        error[label] -= 1
        # Normalize each update by its input's squared norm, so that long and short texts contribute equally.
        rows -= np.dot(
            (freqs / (freqs @ freqs))[:, None], (lr * output @ error)[None, :]
        )
        output -= np.outer(
            hidden / (1 + hidden @ hidden), lr / training.dimensions * error
        )
        row_view.put(features, rows.view(row_view.dtype))
    yield {"task": batch["task"][:1], "weights": [weights.tobytes()]}
