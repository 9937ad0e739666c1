"""Test randomised SVD against dense SVD, weighted LCS against its recurrence, and retrieval against brute force."""

import random
from functools import cache
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from pairsignal.llm import decontamination, queries
from pairsignal.llm.decontamination.latent import randomised_svd
from pairsignal.llm.decontamination.passages import (
    Passages,
    compute_corpus_statistics,
    build_passage_table,
)
from pairsignal.llm.decontamination.verification import weighted_lcs
from tests.llm.corpus import (
    WORDS,
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)

ITEM_SCHEMA = "item_id long, text string"


def collect_doc_item_pairs(leaks_df) -> set[tuple]:
    return {(row.doc_id, row.item_id) for row in leaks_df.collect()}


def replace_every_nth_word(rng: random.Random, text: str, n: int) -> str:
    return " ".join(
        rng.choice(WORDS) if i % n == n - 1 else word
        for i, word in enumerate(text.split())
    )


def test_randomised_svd_matches_dense_svd(spark):
    rng = random.Random(1)
    topics = [rng.sample(WORDS, 20) for _ in range(4)]
    texts = [
        " ".join(rng.choices(topics[int(rng.random() ** 2 * 4)], k=70))
        for _ in range(150)
    ]
    docs = make_documents_df(spark, texts).select("text")
    idf, n_passages = compute_corpus_statistics(docs)
    terms = Passages(pa.array(texts)).terms()
    vocabulary = np.unique(terms[terms > 0])
    matrix = (terms[:, :, None] == vocabulary).sum(axis=1) * idf[vocabulary]
    _, expected_values, expected_vectors = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )
    weighted_df = build_passage_table(docs).selectExpr("terms", "1d AS weight")
    space, singular_values = randomised_svd(
        weighted_df, idf, vocabulary, rank=4, n_passes=3
    )
    assert n_passages == len(terms) and singular_values == pytest.approx(
        expected_values[:4], rel=1e-2
    )
    assert np.linalg.norm(
        expected_vectors[:4] @ space.basis[1:], axis=1
    ) == pytest.approx(1, abs=1e-2)


@pytest.mark.parametrize(
    "job", [decontamination.find_leaks, decontamination.drop_contaminated]
)
def test_latent_space_is_fitted_on_all_corpus_passages(spark, job):
    rng = random.Random(8)
    module = decontamination.leaks
    item = generate_text(rng, 40)
    texts = [generate_text(rng, 1700) for _ in range(200)] + ["", "alone"]
    docs = make_documents_df(spark, texts)
    benchmark = spark.createDataFrame([(0, item)], ITEM_SCHEMA)
    with mock.patch.object(module, "_fit_space", wraps=module._fit_space) as fit_spy:
        job(docs, benchmark)
    space = module._fit_space(*fit_spy.call_args.args)
    n_passages = len(Passages(pa.array(texts)))
    benchmark_passages = build_passage_table(benchmark).selectExpr(
        "terms", "1d AS weight"
    )
    matrix = benchmark_passages.union(
        build_passage_table(docs).selectExpr(
            "terms", f"{benchmark_passages.count() / n_passages}d AS weight"
        )
    )
    expected, _ = randomised_svd(
        matrix, space.idf, np.flatnonzero(space.row_of), space.basis.shape[1]
    )
    assert n_passages > 20_000
    assert np.linalg.norm(expected.basis.T @ space.basis, axis=1) == pytest.approx(
        1, abs=1e-3
    )


def test_weighted_lcs_matches_recursive_definition():
    rng = np.random.default_rng(2)
    item_terms, weights, doc_terms = (
        rng.integers(5, size=(60, width)) for width in (9, 9, 14)
    )

    @cache
    def reference_lcs(row: int, i: int, j: int) -> int:
        if i == 9 or j == 14:
            return 0
        match_score = reference_lcs(row, i + 1, j + 1) + weights[row, i] * (
            item_terms[row, i] == doc_terms[row, j]
        )
        return max(
            match_score, reference_lcs(row, i + 1, j), reference_lcs(row, i, j + 1)
        )

    assert weighted_lcs(item_terms, weights, doc_terms).tolist() == [
        reference_lcs(row, 0, 0) for row in range(60)
    ]


def test_copy_and_paraphrase_detection_matches_brute_force(spark):
    rng = random.Random(3)
    items = [generate_text(rng, rng.randrange(15, 70)) for _ in range(120)]
    injected_leaks = [
        (item, item.upper(), replace_every_nth_word(rng, item, 7))[i % 3]
        for i, item in enumerate(items)
    ]
    injected_leaks += [items[0]] * 150
    texts = [
        f"{generate_text(rng, rng.randrange(40))} {leak} {generate_text(rng, 30)}"
        for leak in injected_leaks
    ]
    texts += [
        f"{generate_text(rng, 40)} {' '.join(item.split()[:5])} {generate_text(rng, 40)}"
        for item in items
    ]
    docs = make_documents_df(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    expected = {
        (doc_id, doc_id if doc_id < 120 else 0) for doc_id in range(len(injected_leaks))
    }
    brute_force_thresholds = decontamination.Thresholds(min_cosine=-100)
    assert (
        collect_doc_item_pairs(
            decontamination.find_leaks(docs, benchmark, brute_force_thresholds)
        )
        == expected
    )
    assert (
        collect_doc_item_pairs(decontamination.find_leaks(docs, benchmark)) == expected
    )
    assert (
        collect_doc_item_pairs(
            decontamination.find_leaks(
                docs, benchmark, block_chars=12_000, sample_passages=100
            )
        )
        == expected
    )


def test_loose_paraphrase_is_flagged_only_with_nearby_answer(spark):
    rng = random.Random(4)
    question = " ".join(rng.sample(WORDS[300:], 30))
    paraphrase = replace_every_nth_word(rng, question, 3)
    texts = [
        f"{paraphrase} It is Blue Whale!",
        f"{paraphrase} Nobody knows.",
        f"{paraphrase} {generate_text(rng, 500)} blue whale",
    ]
    texts.append("Blue whale")
    benchmark = spark.createDataFrame(
        [("q", question, "blue whale")], "item_id string, text string, gold string"
    )
    docs = make_documents_df(spark, texts + [generate_text(rng, 50) for _ in range(50)])
    (leak,) = decontamination.find_leaks(docs, benchmark, answer_col="gold").collect()
    assert (leak.doc_id, leak.item_id, leak.has_answer) == (
        0,
        "q",
        True,
    ) and 0.45 <= leak.overlap < 0.7


def test_excerpt_of_long_item_is_flagged(spark):
    rng = random.Random(6)
    items = [generate_text(rng, 90) for _ in range(60)]
    quotes = (" ".join(item.split()[i : i + 18]) for i, item in enumerate(items))
    texts = [
        f"{generate_text(rng, rng.randrange(40, 80))} {quote} {generate_text(rng, 40)}"
        for quote in quotes
    ]
    docs = make_documents_df(spark, texts)
    benchmark = spark.createDataFrame(list(enumerate(items)), ITEM_SCHEMA)
    brute_force_pairs = collect_doc_item_pairs(
        decontamination.find_leaks(
            docs, benchmark, decontamination.Thresholds(min_cosine=-100)
        )
    )
    detected_pairs = collect_doc_item_pairs(decontamination.find_leaks(docs, benchmark))
    assert detected_pairs <= brute_force_pairs == {(i, i) for i in range(60)} and len(
        detected_pairs
    ) >= 0.9 * len(brute_force_pairs)


def test_short_item_requires_exact_match_and_very_short_item_requires_answer(spark):
    rng = random.Random(7)
    # Synthetic benchmark items that can match ordinary prose by chance.
    items = [
        (0, "Who is the king of it?", None),
        (1, "Yes", None),
        (2, "Largest animal?", "blue whale"),
    ]
    clean_texts = [
        "Who knows? It is said that the old king was tired of it.",
        "Yes, it is.",
        "The largest animal here.",
    ]
    contaminated_texts = [
        "They asked: who is the king of it",
        "Largest animal: the blue whale.",
    ]
    docs = make_documents_df(
        spark,
        contaminated_texts + clean_texts + [generate_text(rng, 50) for _ in range(50)],
    )
    benchmark = spark.createDataFrame(items, f"{ITEM_SCHEMA}, answer string")
    assert collect_doc_item_pairs(
        decontamination.find_leaks(docs, benchmark, answer_col="answer")
    ) == {(0, 0), (1, 2)}


def test_drop_contaminated_handles_edge_case_rows_and_leaks_at_end_of_long_texts(spark):
    rng = random.Random(5)
    short_item = generate_text(rng, 25)
    long_item = generate_text(rng, 3000)
    excerpt = " ".join(long_item.split()[-70:])
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (4, "fine"),
        (4, "fine"),
        (None, "nameless"),
        (5, "same id"),
    ]
    contaminated_rows = [
        (5, short_item),
        (None, short_item),
        (6, f"{generate_text(rng, 100_000)} {short_item}"),
        (7, excerpt),
        (7, excerpt),
    ]
    ids, texts = zip(*clean_rows, *contaminated_rows)
    benchmark = spark.createDataFrame(
        [(0, short_item), (0, short_item), (None, long_item), (2, None), (3, "?")],
        ITEM_SCHEMA,
    )
    clean_df = decontamination.drop_contaminated(
        with_conflicting_columns(make_documents_df(spark, texts, ids)),
        with_conflicting_columns(benchmark),
    )
    assert sorted(
        map(str, map(tuple, clean_df.select("doc_id", "text").collect()))
    ) == sorted(map(str, clean_rows))
    assert_conflicting_columns_preserved(clean_df)


@pytest.mark.parametrize(
    "texts, items",
    [([], [(0, "an item")]), (["a text"], []), (["a text"], [(0, None)])],
)
def test_empty_tables_have_no_leaks(spark, texts, items):
    assert (
        decontamination.find_leaks(
            make_documents_df(spark, texts), spark.createDataFrame(items, ITEM_SCHEMA)
        ).count()
        == 0
    )


def test_detects_quoted_items_in_sample_tables(spark, corpus_dir):
    docs, items = (
        queries.table(spark, corpus_dir, name).collect()
        for name in ("documents", "benchmark")
    )
    quoted_pairs = {
        (doc.doc_id, item.item_id)
        for doc in docs
        for item in items
        if item.text in doc.text
    }
    detected_pairs = collect_doc_item_pairs(queries.benchmark_leaks(spark, corpus_dir))
    assert (
        quoted_pairs
        and quoted_pairs <= detected_pairs
        and len(detected_pairs) <= 1.1 * len(quoted_pairs)
    )
