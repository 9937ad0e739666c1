"""Test token IDs against the reference tokenizer, bin packing invariants, and sequence round trips."""

import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from pairsignal.llm import packing, queries
from pairsignal.llm.packing.configurations import optimise_configurations
from pairsignal.llm.packing.planning import (
    best_fit_decreasing,
    linear_groups,
    plan_bins,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)


def tokenizer_file(name: str = queries.TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def expected_chunks(rows, tokenizer_name: str, max_tokens: int) -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    chunks = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4"
        )
        ends = list(range(len(ids), 0, -max_tokens))[::-1]
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            chunks.append(
                (doc_id, chunk_index, start, end - start, ids[start:end].tobytes())
            )
    return chunks


def assert_packed_without_gaps(rows, max_tokens: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for spans in sequences.values():
        offsets, lengths = zip(*sorted(spans))
        assert (
            list(offsets) == [0, *accumulate(lengths[:-1])]
            and sum(lengths) <= max_tokens
        )
    return len(sequences)


def n_bins(runs) -> int:
    return sum(run.n_bins for run in runs)


@pytest.mark.parametrize("name", [queries.TOKENIZER, "word_bpe_49k.json"])
def test_chunk_token_ids_match_reference_tokenizer(spark, name):
    rng = random.Random(1)
    parts = [
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\xa0",
        "\u2003",
        "\u3000",
        "\x85",
        "\x1c",
        "<|endoftext|>",
        "<",
    ]
    parts += [
        "a",
        "word",
        "B",
        "'",
        "'s",
        "'ll",
        ".",
        ",",
        "!",
        "12",
        "é",
        "中",
        "😀",
        "—",
    ]
    texts = [None, "", " ", "x" * 5000, generate_text(rng, 120_000)]
    texts += ["".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(3000)]
    chunks_df = packing.token_pieces(
        with_conflicting_columns(make_documents_df(spark, texts)),
        tokenizer_file(name),
        2,
        max_tokens=32,
    )
    assert sorted(map(tuple, chunks_df.collect())) == expected_chunks(
        enumerate(texts), name, 32
    )


def test_linear_groups_balance_chunk_counts_and_round_lengths_up():
    groups = linear_groups({90: 1, 80: 3, 70: 6, 60: 1, 50: 1}, n_groups=4)
    expected = {
        90: [(90, 1), (80, 2)],
        80: [(80, 1), (70, 2)],
        70: [(70, 4), (60, 1), (50, 1)],
    }
    assert {size: list(members) for size, members in groups.items()} == expected


def test_configuration_lp_reaches_known_optimum():
    sizes = np.array([45, 36, 31, 14])
    demands = np.array([97, 610, 395, 211]) * 1000
    configurations, bin_counts = optimise_configurations(sizes, demands, 100)
    assert bin_counts.sum() == pytest.approx(
        452_250
    ) and bin_counts @ configurations == pytest.approx(demands)
    assert (configurations @ sizes <= 100).all()


def test_plan_uses_fewer_bins_than_best_fit_worst_case():
    counts = {510: 6 * 10**9, 270: 6 * 10**9, 260: 6 * 10**9, 230: 12 * 10**9}
    assert n_bins(best_fit_decreasing([], counts, 1000)) == 11 * 10**9
    assert n_bins(plan_bins(counts, 1000, small_share=0.2)) <= 9 * 10**9 + 2


@settings(deadline=None, max_examples=150)
@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 9) | st.integers(1, 10**11)),
    st.integers(1, 30),
)
def test_plan_assigns_each_chunk_once_within_bin_capacity(counts, n_groups):
    assigned_counts = Counter()
    for run in plan_bins(counts, 60, n_groups):
        assert (
            run.n_bins > 0
            and 0
            < sum(length * repeats for length, repeats in run.contents)
            == 60 - run.room
            <= 60
        )
        for length, repeats in run.contents:
            assigned_counts[length] += run.n_bins * repeats
    assert assigned_counts == counts


def test_sequences_round_trip_documents_including_edge_case_rows(spark):
    rng = random.Random(2)
    rows = [(doc_id, generate_text(rng, rng.randrange(60))) for doc_id in range(200)]
    rows += [
        rows[0],
        (None, "nameless"),
        (None, None),
        *((doc_id, "") for doc_id in range(200, 350)),
    ]
    ids, texts = zip(*rows)
    chunks_df = packing.token_pieces(
        make_documents_df(spark, texts, ids), tokenizer_file(), 2, max_tokens=64
    )
    packed_df = packing.pack_pieces(
        with_conflicting_columns(chunks_df), max_tokens=64, n_groups=8
    )
    assert_packed_without_gaps(packed_df.collect(), 64)
    assert_conflicting_columns_preserved(packed_df, but=["offset"])
    actual = Counter(
        (doc_id, sequence.ids[4 * (end - length) : 4 * end])
        for sequence in packing.assemble_sequences(packed_df).collect()
        for doc_id, length, end in zip(
            sequence.doc_ids, sequence.lengths, accumulate(sequence.lengths)
        )
    )
    assert actual == Counter(
        (chunk[0], chunk[-1]) for chunk in expected_chunks(rows, queries.TOKENIZER, 64)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_tables_without_text_are_packed(spark, texts):
    packed_rows = packing.pack_pieces(
        packing.token_pieces(make_documents_df(spark, texts), tokenizer_file(), 2)
    ).collect()
    assert sorted((row.sequence_id, row.offset) for row in packed_rows) == [
        (0, offset) for offset in range(len(texts))
    ]


def test_sample_documents_are_packed_near_optimally(spark, corpus_dir):
    docs = sorted(
        queries.table(spark, corpus_dir, "documents").select("doc_id", "text").collect()
    )
    packed_rows = queries.packed_pieces(spark, corpus_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in expected_chunks(docs, queries.TOKENIZER, 1024)
    ]
    assert sorted(row[:5] for row in packed_rows) == expected
    assert (
        assert_packed_without_gaps(packed_rows, 1024)
        <= 1.005 * sum(row.length for row in packed_rows) / 1024 + 1
    )
