"""Test multi-index hashing against brute-force nearest neighbour search."""

import random

import numpy as np
import pytest

from pairsignal.llm import queries, search
from pairsignal.llm.search.multi_index import MultiIndex
from tests.llm.corpus import with_conflicting_columns

CODE_SCHEMA = "vec_id long, code binary"


def brute_force_knn(query_codes, codes, k: int) -> list[tuple]:
    query_codes, codes = (
        {
            (vec_id, int.from_bytes(code, "little"))
            for vec_id, code in rows
            if vec_id is not None and code
        }
        for rows in (query_codes, codes)
    )
    return sorted(
        (query_id, rank, vec_id, distance)
        for query_id, query in query_codes
        for rank, (distance, vec_id) in enumerate(
            sorted(((query ^ code).bit_count(), code_id) for code_id, code in codes)[
                :k
            ],
            1,
        )
    )


@pytest.mark.parametrize(
    "n_bytes, shard_bytes", [(8, 1 << 20), (8, 900), (1, 300), (19, 4000)]
)
def test_neighbours_match_brute_force_with_duplicates_ties_and_edge_case_rows(
    spark, n_bytes, shard_bytes
):
    rng = random.Random(n_bytes)
    hot_code = rng.randbytes(n_bytes)
    codes = [rng.randbytes(n_bytes) for _ in range(500)] + [hot_code] * 400
    codes += [hot_code[:-1] + rng.randbytes(1) for _ in range(200)]
    rows = [
        *enumerate(rng.sample(codes, len(codes))),
        (-1, None),
        (-2, b""),
        (None, hot_code),
        (-3, b"\x80"),
    ]
    rows += rows[:50]
    query_rows = rows[::7] + rows[-60:]
    tables = (
        with_conflicting_columns(spark.createDataFrame(table, CODE_SCHEMA))
        for table in (query_rows, rows)
    )
    neighbours_df = search.nearest_codes(*tables, k=5, shard_bytes=shard_bytes)
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_knn(
        query_rows, rows, 5
    )


@pytest.mark.parametrize("n_asked, n_codes", [(2, 2), (0, 2), (2, 0)])
def test_search_handles_fewer_than_k_codes_and_empty_tables(spark, n_asked, n_codes):
    rows = [(1, b"\x00\x00"), (2, b"\xff\xff")]
    neighbours_df = search.nearest_codes(
        *(
            spark.createDataFrame(rows[:count], CODE_SCHEMA)
            for count in (n_asked, n_codes)
        )
    )
    assert sorted(map(tuple, neighbours_df.collect())) == brute_force_knn(
        rows[:n_asked], rows[:n_codes], 10
    )


def test_search_stops_early_once_nearest_neighbours_are_confirmed():
    codes = np.random.default_rng(1).integers(256, size=(60_000, 8), dtype=np.uint8)
    codes[1:4] = codes[0] ^ np.eye(3, 8, dtype=np.uint8) * 7
    index = MultiIndex(codes)
    rows, distances, n_verified = index.nearest(
        codes[0], index.segment_values(codes[:1])[:, 0], 4
    )
    assert (rows.tolist(), distances.tolist()) == (
        [0, 1, 2, 3],
        [0, 3, 3, 3],
    ) and n_verified < 30


def test_sign_codes(spark):
    vectors = [
        [1.0, -1.0, 0.0, None, float("nan"), float("inf"), -0.0, 1e-30, 2.0],
        [],
        None,
    ]
    vectors_df = spark.createDataFrame(
        [(vector,) for vector in vectors], "vector array<float>"
    )
    assert [
        row[0] for row in vectors_df.select(search.sign_code("vector")).collect()
    ] == [b"\x85\x80", None, None]


def test_neighbours_match_brute_force_on_sample_embeddings(spark, large_corpus_dir):
    vectors = queries.table(spark, large_corpus_dir, "embeddings").collect()
    rows = [
        (row.vec_id, np.packbits(np.array(row.embedding) > 0).tobytes())
        for row in vectors
    ]
    expected = brute_force_knn([row for row in rows if row[0] % 100 == 0], rows, 10)
    assert (
        sorted(
            map(tuple, queries.hamming_neighbours(spark, large_corpus_dir).collect())
        )
        == expected
    )
