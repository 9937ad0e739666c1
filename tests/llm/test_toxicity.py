"""Test toxicity features against hand-computed values, and held-out accuracy and calibration. Insults are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from pairsignal.llm import queries, toxicity
from pairsignal.llm.common.words import hash_words
from pairsignal.llm.toxicity.features import FEATURES, toxicity_features
from pairsignal.llm.toxicity.lexicon import N_FOLDS, Lexicon
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grobnik", "snarfwit", "dolthead", "plonkoid"]


def make_text(rng: random.Random, is_toxic: bool) -> str:
    words = generate_text(rng, rng.randrange(20, 120)).split(" ")
    for insult in rng.choices(INSULTS, k=rng.randrange(1, 4) * is_toxic):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def sample():
    rng = random.Random(1)
    labels = [int(rng.random() < 0.2) for _ in range(900)]
    return [make_text(rng, label) for label in labels], labels


@pytest.fixture(scope="module")
def model(spark, sample):
    texts, labels = sample
    near_duplicates = [f"{texts[labels.index(1)]} marmalade {i}" for i in range(400)]
    label_rows = [
        *enumerate(labels + [1] * len(near_duplicates)),
        (None, 1),
        (0, None),
        (0, labels[0]),
    ]
    return toxicity.fit_toxicity_model(
        make_documents_df(spark, texts + near_duplicates),
        spark.createDataFrame(label_rows, LABEL_SCHEMA),
    )


def test_features_match_hand_computed_values():
    lexicon = Lexicon(hash_words(["grobnik"]), np.full((1, N_FOLDS + 1), 0.9))
    texts = ["YOU are a gr0bnik!!", "grobnik", "you sooo b a d", ""]
    shouted, single_word, spaced, empty = (
        dict(zip(FEATURES, row))
        for row in toxicity_features(pa.array(texts), lexicon, np.zeros(4, int))
    )
    expected = {
        "top_weight": 0.9,
        "severe_density": 1 / 4,
        "second_person_proximity": 0.9 / 3,
        "capital_rate": 3 / 19,
        "punctuation_run_rate": 1 / 19,
        "masked_letter_rate": 1 / 19,
    }
    assert {name: shouted[name] for name in expected} == pytest.approx(expected)
    assert (single_word["second_person_proximity"], single_word["severe_density"]) == (
        0,
        1,
    )
    assert (spaced["spaced_letter_rate"], spaced["stretched_letter_rate"]) == (
        1 / 5,
        1 / 14,
    )
    assert set(empty.values()) == {0}


def test_detects_insults_in_unseen_and_obfuscated_text_without_overfitting_to_near_duplicates(
    spark, model
):
    rng = random.Random(2)
    toxic_texts = [make_text(rng, True) for _ in range(50)] + [
        generate_text(rng, 50) + " gr0bn1k and $narfwit"
    ]
    clean_texts = [make_text(rng, False) for _ in range(50)] + [
        generate_text(rng, 50) + " marmalade"
    ]
    scores = dict(
        toxicity.with_toxicity(
            make_documents_df(spark, toxic_texts + clean_texts), model
        )
        .select("text", "score")
        .collect()
    )
    assert min(map(scores.get, toxic_texts)) >= 0.7 > max(map(scores.get, clean_texts))


def test_scores_edge_case_rows(spark, model):
    texts = [
        None,
        "",
        "same",
        "same",
        generate_text(random.Random(3), 200_000) + " dolthead",
    ]
    scored_df = toxicity.with_toxicity(
        with_conflicting_columns(make_documents_df(spark, texts, [None] * 5)), model
    )
    rows = scored_df.select("text", "score").collect()
    assert (
        len(rows) == 5
        and dict(rows)[None] == dict(rows)[""]
        and all(0 <= row.score <= 1 for row in rows)
    )
    assert_conflicting_columns_preserved(scored_df, but=["score"])
    assert toxicity.with_toxicity(make_documents_df(spark, []), model).count() == 0


@pytest.mark.parametrize("labels, rate", [([], 1 / 2), ([(0, 0), (1, 0)], 1 / 4)])
def test_score_falls_back_to_base_rate_when_a_class_is_missing(spark, labels, rate):
    docs_df = make_documents_df(spark, ["one", None])
    model = toxicity.fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA)
    )
    assert [row.score for row in toxicity.with_toxicity(docs_df, model).collect()] == [
        rate,
        rate,
    ]


def test_scores_are_calibrated_on_noisy_labels_without_held_out_leakage(
    spark, tmp_path
):
    rng = random.Random(4)
    is_toxic = [rng.random() < 0.3 for _ in range(6000)]
    is_held_out = [zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in range(6000)]
    # Held-out labels are inverted, so leaking them into training would pull both means toward 0.5.
    positive_rates = {True: 0.85, False: 0.05}
    labels = [
        int(not toxic if held_out else rng.random() < positive_rates[toxic])
        for toxic, held_out in zip(is_toxic, is_held_out)
    ]
    make_documents_df(
        spark, [make_text(rng, toxic) for toxic in is_toxic]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(labels)), LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    rows = sorted(queries.toxicity_scores(spark, str(tmp_path)).collect())
    assert [row.held_out for row in rows] == is_held_out
    for true_class, rate in positive_rates.items():
        scores = [
            row.score
            for row in rows
            if row.held_out and is_toxic[row.doc_id] == true_class
        ]
        assert np.mean(scores) == pytest.approx(rate, abs=0.06)


def test_held_out_precision_and_recall_on_sample_tables(spark, large_corpus_dir):
    scores_df = queries.toxicity_scores(spark, large_corpus_dir).filter("held_out")
    # Exclude low-quality documents: they are often still labelled toxic even though no toxic words remain.
    labelled_df = scores_df.join(
        queries.table(spark, large_corpus_dir, "labels"), "doc_id"
    ).filter("quality = 1")
    metrics_df = labelled_df.selectExpr(
        "avg(toxic) FILTER (WHERE predicted = 1)",
        "avg(predicted) FILTER (WHERE toxic = 1)",
    )
    assert min(metrics_df.first()) > 0.95


def test_model_save_load_round_trip_preserves_scores(spark, sample, model, tmp_path):
    docs_df = make_documents_df(spark, [*sample[0][:100], None])
    toxicity.save_toxicity_model(spark, model, f"{tmp_path}/trees")
    loaded_model = toxicity.load_toxicity_model(spark, f"{tmp_path}/trees")
    before, after = (
        sorted(toxicity.with_toxicity(docs_df, scoring_model).collect())
        for scoring_model in (model, loaded_model)
    )
    assert before == after

    toxicity.save_toxicity_model(
        spark, toxicity.ToxicityModel(0.25), f"{tmp_path}/constant"
    )
    assert toxicity.load_toxicity_model(
        spark, f"{tmp_path}/constant"
    ) == toxicity.ToxicityModel(0.25)
