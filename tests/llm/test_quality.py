"""Test the additive model on known functions and the quality classifier on held-out data."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pairsignal.llm import quality, queries
from pairsignal.llm.common.examples import sample_labelled_examples
from pairsignal.llm.quality.additive import fit_additive
from pairsignal.llm.quality.features import FEATURES, quality_features
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"


def corrupt_text(rng: random.Random, text: str) -> str:
    """Return a low-quality variant of the text: menu separators, all caps, symbol noise or one repeated word."""
    words = text.split()
    return rng.choice(
        [
            " | ".join(words),
            "!! ".join(words).upper(),
            "### ".join(words),
            f"{words[0]} " * len(words),
        ]
    )


@pytest.fixture(scope="module")
def sample():
    rng = random.Random(1)
    labels = [int(rng.random() < 0.7) for _ in range(600)]
    texts = [generate_text(rng, rng.randrange(20, 300)) for _ in labels]
    return [
        text if label else corrupt_text(rng, text) for text, label in zip(texts, labels)
    ], labels


def test_learning_interaction_requires_pairwise_term():
    features = np.random.default_rng(1).random((6000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(int)
    pairwise_model, main_effects_model = (
        fit_additive(features[:4000], labels[:4000], n_pairs=n_pairs)
        for n_pairs in (1, 0)
    )
    assert list(pairwise_model.tables) == [(0,), (1,), (2,), (3,), (1, 3)]
    assert (
        np.mean(pairwise_model.probability(features[4000:]).round() == labels[4000:])
        > 0.97
    )
    assert (
        np.mean(
            main_effects_model.probability(features[4000:]).round() == labels[4000:]
        )
        < 0.6
    )


def test_additive_model_fits_nonlinear_function():
    rng = np.random.default_rng(2)
    features = rng.random((30_000, 2))
    true_probabilities = 1 / (1 + np.exp(-2 * np.sin(9 * features[:, 0])))
    model = fit_additive(
        features, (rng.random(len(true_probabilities)) < true_probabilities).astype(int)
    )
    assert np.abs(model.probability(features) - true_probabilities).mean() < 0.03


def test_features_match_hand_computed_values():
    text_features, empty_features = (
        dict(zip(FEATURES, row))
        for row in quality_features(pa.array(["The cat.\n\nThe cat.\nA|", ""]))
    )
    expected = {
        "stop_word_share": 3 / 5,
        "distinct_word_share": 3 / 5,
        "top_word_share": 2 / 5,
        "distinct_bigram_share": 3 / 4,
        "distinct_line_share": 2 / 3,
        "sentence_line_share": 2 / 3,
        "capital_share": 3 / 21,
        "separator_share": 1 / 21,
    }
    assert {name: text_features[name] for name in expected} == pytest.approx(expected)
    assert set(empty_features.values()) == {0, 1}


def test_held_out_labels_are_predicted_without_leakage(spark, tmp_path, sample):
    texts, labels = sample
    is_held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in range(len(texts))
    ]
    with_conflicting_columns(make_documents_df(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    runs = []
    for input_labels in (
        labels,
        [label ^ flip for label, flip in zip(labels, is_held_out)],
    ):
        spark.createDataFrame(
            list(enumerate(input_labels)), LABEL_SCHEMA
        ).write.parquet(f"{tmp_path}/labels.parquet", "overwrite")
        runs.append(sorted(queries.quality_scores(spark, str(tmp_path)).collect()))
    assert runs[0] == runs[1] and [row.held_out for row in runs[0]] == is_held_out
    assert (
        np.mean(
            [row.predicted == labels[row.doc_id] for row in runs[0] if row.held_out]
        )
        > 0.97
    )


def test_held_out_accuracy_on_sample_tables(spark, large_corpus_dir):
    scores = queries.quality_scores(spark, large_corpus_dir).filter("held_out")
    labelled_scores = scores.join(
        queries.table(spark, large_corpus_dir, "labels"), "doc_id"
    )
    assert labelled_scores.selectExpr("avg(int(predicted = quality))").first()[0] > 0.98


def test_edge_case_rows_are_scored_and_filtered_without_shuffle(spark, sample):
    texts, labels = sample
    labels_df = spark.createDataFrame(
        [*enumerate(labels), *enumerate(labels), (None, 1), (600, None)], LABEL_SCHEMA
    )
    model = quality.fit_quality_model(
        make_documents_df(spark, [*texts, None]), labels_df
    )
    clean_text = generate_text(random.Random(3), 200)
    docs = with_conflicting_columns(
        make_documents_df(
            spark, [None, "", clean_text, clean_text, "spam " * 400_000], [None] * 5
        )
    ).checkpoint()
    scores = dict(docs.select("text", quality.quality_score("text", model)).collect())
    assert scores[None] == scores[""] and all(
        0 <= score <= 1 for score in scores.values()
    )
    filtered_df = quality.drop_low_quality(docs, model)
    assert [row.text for row in filtered_df.collect() if row.text] == [
        clean_text,
        clean_text,
    ] and "Exchange" not in get_physical_plan(filtered_df)
    assert_conflicting_columns_preserved(filtered_df)
    assert quality.model_table(spark, model).count() == 1 + sum(
        table.size for table in model.tables.values()
    )


def test_score_is_one_half_without_training_examples(spark):
    model = quality.fit_quality_model(
        make_documents_df(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
    )
    assert (
        make_documents_df(spark, ["text"])
        .select(quality.quality_score("text", model))
        .first()[0]
        == 0.5
    )
    assert quality.drop_low_quality(make_documents_df(spark, []), model).count() == 0


def test_labelled_sample_respects_size_limit(spark, sample):
    texts, labels = sample
    labels_df = spark.createDataFrame(list(enumerate(labels)), LABEL_SCHEMA)
    assert (
        sample_labelled_examples(
            make_documents_df(spark, texts), labels_df, "quality", 50, "doc_id", "text"
        ).count()
        == 50
    )
