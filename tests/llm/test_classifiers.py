"""Tests for language identification and the quality classifier, evaluated on held-out texts."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from coinherit.llm import frames, language, quality
from coinherit.llm.language import LanguageModel
from coinherit.llm.quality import SubwordClassifier, TrainingConfig
from tests.llm import brute_force, made_up

KNOWN_LANGUAGES = ("aa", "bb", "cc")


def apply_to_texts(spark, column_fn, texts: list) -> list:
    rows = (
        made_up.make_documents_df(spark, enumerate(texts))
        .select("doc_id", column_fn("text"))
        .collect()
    )
    return [value for _, value in sorted(rows)]


def make_examples_df(spark, rows):
    return made_up.with_colliding_columns(
        spark.createDataFrame(rows, "text string, lang string").coalesce(3)
    )


@pytest.fixture(scope="module")
def training_rows():
    rng = random.Random(1)
    rows = [
        (made_up.random_text(rng, rng.randint(1, 150), lang), lang)
        for lang in KNOWN_LANGUAGES
        for _ in range(200)
    ]
    return (
        rows
        + [rows[0]] * 300
        + [(None, "aa"), ("", "aa"), ("12", "digits"), (rows[1][0], None)]
    )


@pytest.fixture(scope="module")
def languages(spark, training_rows):
    return LanguageModel.fit(
        make_examples_df(spark, training_rows), sample_per_language=60
    )


def test_identifies_language_of_unseen_texts(spark, languages):
    rng = random.Random(2)
    labels = [lang for lang in KNOWN_LANGUAGES for _ in range(40)]
    texts = [made_up.random_text(rng, rng.randint(4, 150), lang) for lang in labels]
    texts.append(made_up.random_text(rng, 50_000, "cc"))
    predictions = apply_to_texts(spark, languages.identify, [*texts, texts[0].upper()])
    assert [pred.lang for pred in predictions] == [*labels, "cc", "aa"] and predictions[
        0
    ] == predictions[-1]
    assert all(0 < pred.score <= 1 for pred in predictions)
    assert set(languages.languages) == set(KNOWN_LANGUAGES) and len(
        languages.languages
    ) > 2 * len(KNOWN_LANGUAGES)
    np.testing.assert_allclose(
        np.linalg.norm(languages.centroids._table, axis=0), 1, rtol=1e-4
    )


def test_unknown_language_and_texts_without_letters_are_undetermined(spark, languages):
    texts = [made_up.random_text(random.Random(3), 80, "dd"), None, "", "1234 ?! 😀"]
    unknown_pred, *no_letter_preds = apply_to_texts(spark, languages.identify, texts)
    assert (
        unknown_pred.rejected
        and unknown_pred.lang == "und"
        and unknown_pred.nearest in KNOWN_LANGUAGES
    )
    assert no_letter_preds == [("und", "und", 0.0, True, 0)] * 3


def test_scores_match_reference_tf_idf_cosine_similarity(spark):
    rng = random.Random(4)
    corpus, texts = (
        [made_up.random_text(rng, 8, lang) for lang in KNOWN_LANGUAGES]
        for _ in range(2)
    )
    model = LanguageModel.fit(make_examples_df(spark, [*zip(corpus, KNOWN_LANGUAGES)]))
    for text, pred in zip(texts, apply_to_texts(spark, model.identify, texts)):
        vector, centroids = brute_force.tf_idf(text, corpus), [
            brute_force.tf_idf(x, corpus) for x in corpus
        ]
        cosines = [
            sum(vector[ngram] * centroid.get(ngram, 0) for ngram in vector)
            for centroid in centroids
        ]
        assert pred.nearest == KNOWN_LANGUAGES[np.argmax(cosines)]
        assert pred.score == pytest.approx(max(cosines), abs=0.02)


def test_learns_language_from_duplicates_of_single_text(spark):
    rows = [
        (made_up.random_text(random.Random(5), 6, lang), lang)
        for lang in made_up.SYLLABLES
    ]
    duplicates_df = make_examples_df(spark, rows).withColumn(
        "copy", F.expr("explode(sequence(1, 20000))")
    )
    predictions = apply_to_texts(
        spark, LanguageModel.fit(duplicates_df).identify, [text for text, _ in rows]
    )
    assert [pred.lang for pred in predictions] == [*made_up.SYLLABLES]


def test_model_size_is_bounded_with_200_languages(spark, monkeypatch):
    def make_text(lang: int) -> str:
        return "".join(
            rng.choices([" ", *(chr(0x4E00 + 3 * lang + i) for i in range(6))], k=150)
        )

    rng = random.Random(6)
    monkeypatch.setattr(language, "MAX_WEIGHTS", 80_000)
    model = LanguageModel.fit(
        make_examples_df(spark, [(make_text(i), str(i)) for i in [*range(200)] * 8])
    )
    assert len(model.centroids.by_feature.values) <= 80_000
    predictions = apply_to_texts(spark, model.identify, [*map(make_text, range(200))])
    assert [pred.nearest for pred in predictions] == [*map(str, range(200))]


def test_language_model_is_independent_of_row_order(spark, languages, training_rows):
    reversed_model = LanguageModel.fit(
        make_examples_df(spark, training_rows[::-1]), sample_per_language=60
    )
    assert np.array_equal(reversed_model.centroids._table, languages.centroids._table)


def test_language_model_handles_ties_and_empty_training_set(spark):
    tied_df = make_examples_df(spark, [("same", "zz"), ("same", "yy")])
    assert (
        apply_to_texts(spark, LanguageModel.fit(tied_df).identify, ["same"])[0].lang
        == "yy"
    )
    assert (
        apply_to_texts(
            spark, LanguageModel.fit(make_examples_df(spark, [])).identify, ["text"]
        )[0].nearest
        == "und"
    )


def test_model_is_available_to_tasks_with_shuffle_cleanup_enabled(spark):
    with frames.freeing_shuffles(spark):
        model = LanguageModel.fit(
            make_examples_df(spark, [("abab", "aa"), ("xyxy", "bb")])
        )
        assert [
            pred.nearest for pred in apply_to_texts(spark, model.identify, ["xy", "ab"])
        ] == ["bb", "aa"]


def make_labeled_texts(seed: int, n_texts: int) -> list[tuple[str, int]]:
    """Generate clean text (label 1) and text corrupted with symbols (0) or repeated words (2)."""
    rng = random.Random(seed)
    transforms = [
        lambda word: f"{word}{rng.choice('#$%') * 3}",
        str,
        lambda word: f"{word} {word}",
    ]
    word_lists = [
        made_up.random_words(rng, rng.randint(20, 60)) for _ in range(n_texts)
    ]
    return [
        (" ".join(map(transforms[i % 3], words)), i % 3)
        for i, words in enumerate(word_lists)
    ]


def fit(spark, texts: list, labels: list[tuple], **options) -> SubwordClassifier:
    labels_df = made_up.with_colliding_columns(
        spark.createDataFrame(labels, "doc_id bigint, label int")
    )
    return SubwordClassifier.fit(
        made_up.make_documents_df(spark, texts), labels_df, **options
    )


def test_classifies_unseen_texts_with_weights_averaged_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(quality, "EXAMPLES_PER_TASK", 300)
    texts, labels = (
        [*enumerate(column)] for column in zip(*make_labeled_texts(1, 900))
    )
    texts += [texts[0], (None, "x"), (900, None), (901, "y")]
    labels += [labels[0], (None, 1), (900, 0), (901, None), (901, 7), (999, 1)]
    options = {"max_examples": 800, "training": TrainingConfig(n_classes=3)}
    model = fit(spark, texts, labels, **options)
    held_out = make_labeled_texts(2, 150)
    probs = np.array(
        apply_to_texts(spark, model.probabilities, [text for text, _ in held_out])
    )
    assert np.mean(probs.argmax(axis=1) == [label for _, label in held_out]) >= 0.97

    edge_case_probs = apply_to_texts(
        spark,
        model.probabilities,
        [*made_up.EDGE_CASE_TEXTS, made_up.random_text(random.Random(3), 50_000)],
    )
    np.testing.assert_allclose(np.sum(edge_case_probs, axis=1), 1)
    assert (
        edge_case_probs[0] == edge_case_probs[1] and np.argmax(edge_case_probs[-1]) == 1
    )
    assert np.array_equal(
        fit(spark, texts[::-1], labels[::-1], **options).embeddings, model.embeddings
    )


def test_classifier_handles_single_class_and_empty_input(spark):
    assert apply_to_texts(spark, fit(spark, [], []).probabilities, ["text"]) == [
        [0.5, 0.5]
    ]
    model = fit(spark, [(1, "good text")], [(1, 1)])
    assert apply_to_texts(spark, model.probabilities, ["other text"])[0][1] > 0.5
    assert (
        made_up.make_documents_df(spark, [])
        .where(model.probabilities(F.col("text"))[1] > 0)
        .isEmpty()
    )


def test_training_step_matches_numerical_gradient_of_reference_forward_pass():
    text = "tako mi mi"
    config = TrainingConfig(epochs=1, min_steps=1)
    batch = pa.record_batch({"doc_id": [1], "label": [1], "task": [0], "text": [text]})
    (result,) = quality._run_gradient_descent(config, [batch])
    input_weights, output_weights = quality._split_weights(
        np.frombuffer(result["weights"][0], np.float32), config
    )
    features = dict(
        zip(
            *(
                array.tolist()
                for array in next(quality._extract_features(pa.array([text])))
            )
        )
    )

    def forward(embeddings: np.ndarray) -> list[float]:
        rows = {feature_id: embeddings[feature_id].tolist() for feature_id in features}
        return brute_force.class_probabilities(rows, output_weights.tolist(), features)

    assert quality._predict_probabilities(
        input_weights @ output_weights, pa.array([text])
    )[0] == pytest.approx(forward(input_weights))
    step_size = config.learning_rate / sum(np.square([*features.values()]))
    perturbed = np.zeros(input_weights.shape)
    for idx in (
        (feature_id, feature_id % config.dimensions) for feature_id in features
    ):
        perturbed[idx] = 1e-4
        assert input_weights[idx] == pytest.approx(
            step_size * np.log(2 * forward(perturbed)[1]) / 1e-4, rel=1e-3
        )
        perturbed[idx] = 0
