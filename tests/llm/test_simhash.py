"""Test SimHash fingerprints, near-duplicate pairs and connected components against brute force."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from pairsignal.llm import queries, simhash
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def fingerprint(text: str | None) -> int:
    lowered = "".join(
        char.lower() if "A" <= char <= "Z" else char for char in text or ""
    )
    words = [
        word
        for word in lowered.translate(dict.fromkeys(range(9, 14), " ")).split(" ")
        if word
    ]
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_connected_components(fingerprints: list[int]) -> list[int]:
    component_ids = list(range(len(fingerprints)))
    for i, j in combinations(range(len(fingerprints)), 2):
        if (fingerprints[i] ^ fingerprints[j]).bit_count() <= 2:
            low, high = sorted((component_ids[i], component_ids[j]))
            component_ids = [
                low if component_id == high else component_id
                for component_id in component_ids
            ]
    return component_ids


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(1)
    words = generate_text(rng, 400).split(" ")
    revisions = []
    for _ in range(40):
        words[rng.randrange(len(words))] = "edit"
        revisions.append(" ".join(words))
    edge_cases = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "One",
        "ONE",
        "É",
        "é",
        "a b",
        "a b\x1fc",
        "a b c d",
        generate_text(rng, 30_000),
    ]
    return (
        revisions
        + edge_cases
        + [generate_text(rng, 60) for _ in range(30)]
        + [generate_text(rng, 50)] * 40
    )


def test_components_match_brute_force(spark, tmp_path, texts, join_method):
    with_conflicting_columns(make_documents_df(spark, texts)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    fingerprints = list(map(fingerprint, texts))
    component_ids = find_connected_components(fingerprints)
    assert any(
        (fingerprints[doc_id] ^ fingerprints[component_id]).bit_count() > 2
        for doc_id, component_id in enumerate(component_ids)
    )
    expected = [
        {
            "doc_id": doc_id,
            "fingerprint": f"{fingerprints[doc_id]:016x}",
            "component_id": component_id,
            "component_size": component_ids.count(component_id),
        }
        for doc_id, component_id in enumerate(component_ids)
    ]
    assert_same_rows(queries.simhash_components(spark, str(tmp_path)), expected)


@pytest.mark.parametrize(
    "max_distance, subtree_size", [(2, 40), (3, 200), (1, None), (0, 40)]
)
def test_trie_finds_each_pair_once_with_skewed_prefix(
    spark, max_distance, subtree_size
):
    rng = random.Random(2)
    centres = [0, (1 << 64) - 1, *(rng.getrandbits(64) for _ in range(100))]
    values = {
        centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(4)))
        for centre in centres * 8
    }
    values |= {centres[5] >> 12 << 12 | rng.getrandbits(12) for _ in range(400)}
    signed = np.sort(np.array(list(values), np.uint64).view(np.int64))
    is_close = (
        np.bitwise_count((signed[:, None] ^ signed).view(np.uint64)) <= max_distance
    )
    expected = [
        (signed[low], signed[high]) for low, high in np.argwhere(np.triu(is_close, 1))
    ]
    pairs_df = simhash.hamming_links(
        spark.createDataFrame(pa.table({"fingerprint": signed})),
        max_distance,
        subtree_size,
    )
    assert sorted(map(tuple, pairs_df.collect())) == expected


def test_deduplication_keeps_one_row_per_group_with_null_and_duplicate_ids(spark):
    rows = [
        (5, "a b c"),
        (5, "a b c"),
        (6, "A B C"),
        (6, "other words here"),
        (None, "nameless"),
        (8, None),
        (9, ""),
    ]
    ids, texts = zip(*rows)
    deduplicated_df = simhash.drop_near_duplicates(
        with_conflicting_columns(make_documents_df(spark, texts, ids))
    )
    actual = [
        tuple(row)
        for row in deduplicated_df.orderBy("doc_id").select("doc_id", "text").collect()
    ]
    assert actual == [
        (None, "nameless"),
        (5, "a b c"),
        (6, "other words here"),
        (8, None),
    ]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_groups_include_null_ids_and_duplicate_rows(spark):
    groups = simhash.near_duplicate_groups(
        make_documents_df(spark, ["same"] * 3, [None, 4, 4])
    )
    assert [(row.component_id, row.component_size) for row in groups.collect()] == [
        (4, 3)
    ] * 3


def test_empty_table_has_no_groups(spark):
    assert simhash.near_duplicate_groups(make_documents_df(spark, [])).count() == 0
