"""Tests for language identification, checked against exact kernel ridge regression and held-out documents."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shopwarden.llm.language import NgramHasher, fit_language_model, identify_languages
from shopwarden.llm.queries import document_languages
from tests.llm.support import documents, generate_random_words, with_clashing_columns
from tests.support import columns, tuples

# Synthetic languages, distinguishable by their alphabets.
ALPHABETS = {"aa": "abcdef", "bb": "defghé", "cc": "абвгде"}


def generate_sentences(seed: int, count: int) -> tuple[list[str], list[str]]:
    rng = random.Random(seed)
    languages = list(ALPHABETS) * count
    return languages, [
        " ".join(generate_random_words(rng, 12, ALPHABETS[language]))
        for language in languages
    ]


def cosine_kernel(left_texts: list[str], right_texts: list[str]) -> np.ndarray:
    def extract_ngrams(text: str) -> set[str]:
        return {
            f" {text} "[i : i + n] for n in (1, 2, 3) for i in range(len(text) + 3 - n)
        }

    left_ngrams = list(map(extract_ngrams, left_texts))
    right_ngrams = list(map(extract_ngrams, right_texts))
    return np.array(
        [
            [len(a & b) / np.sqrt(len(a) * len(b)) for b in right_ngrams]
            for a in left_ngrams
        ]
    )


def test_matches_exact_kernel_ridge_regression_when_all_examples_are_landmarks(spark):
    (languages, train_texts), (_, test_texts) = generate_sentences(
        0, 8
    ), generate_sentences(1, 5)
    model = fit_language_model(
        columns(spark, lang=languages, text=train_texts),
        spectrum=NgramHasher(3, 20),
        ridge=0.5,
    )
    targets = np.array(languages)[:, None] == np.array(model.languages)
    expected = cosine_kernel(test_texts, train_texts) @ np.linalg.solve(
        cosine_kernel(train_texts, train_texts) + 0.5 * np.eye(len(train_texts)),
        targets,
    )
    predictions = model.predict(pa.array(test_texts))
    assert predictions.field("language").to_pylist() == [
        model.languages[index] for index in expected.argmax(axis=1)
    ]
    assert predictions.field("score").to_pylist() == pytest.approx(
        expected.max(axis=1), abs=0.02
    )


def test_held_out_accuracy(spark, medium_data):
    ground_truth_df = spark.read.parquet(f"{medium_data}/documents.parquet")
    held_out_df = (
        document_languages(spark, medium_data)
        .filter("held_out")
        .join(ground_truth_df, "doc_id")
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))
        ).first()[0]
        > 0.97
    )


def test_handles_edge_case_documents(spark):
    languages, texts = generate_sentences(0, 30)
    labelled_df = columns(
        spark,
        lang=[*languages, None, "dd", "dd", "aa"],
        text=[*texts, "abc", None, "123", texts[0]],
    )
    model = fit_language_model(
        with_clashing_columns(labelled_df), examples_per_language=20, landmarks=12
    )
    assert model.languages == list(ALPHABETS)
    rows = [
        (1, None),
        (2, ""),
        (3, "12 + 3 😀"),
        (4, "1 " * 1_500_000 + texts[2]),
        (5, "Д"),
        *[(None, texts[0])] * 2,
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    predictions = tuples(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert [language for _, language, _ in predictions] == [
        "und",
        "und",
        "und",
        "cc",
        "cc",
        "aa",
        "aa",
    ]
    assert all(
        score == 0 if language == "und" else 0 < score <= 1
        for _, language, score in predictions
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_model(labelled_df, max_languages=2)


def test_handles_empty_training_set(spark):
    model = fit_language_model(documents(spark, []))
    assert tuples(
        identify_languages(documents(spark, [(1, "words")]), model),
        "lang_pred",
        "score",
    ) == [("und", 0.0)]
    assert tuples(identify_languages(documents(spark, []), model)) == []
