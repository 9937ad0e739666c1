"""Test row numbering, quantiles, joins and connected components against brute-force results across many partitions."""

import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairsignal.operators.components import connected_components
from pairsignal.operators.joins import (
    BROADCAST_LIMIT_SETTING,
    skew_safe_join,
    salt_count,
)
from pairsignal.operators.ordering import with_file_row_number, with_global_row_number
from pairsignal.operators.quantiles import (
    compute_exact_quantiles,
    compute_running_quantiles,
)
from tests.support import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_global_row_number_handles_skewed_sort_key(spark):
    df = spark.range(3000).selectExpr(
        "id", "if(id % 3 = 0, 7, pmod(hash(id), 50)) AS score"
    )
    numbered_rows = with_global_row_number(
        df, [F.desc("score"), "id"], "place", total="n"
    ).collect()
    sorted_rows = sorted(numbered_rows, key=lambda row: (-row.score, row.id))
    assert [(row.place, row.n) for row in sorted_rows] == [
        (row_number, 3000) for row_number in range(1, 3001)
    ]


def test_file_row_number_is_sequential_across_files_and_splits(
    spark, settings, tmp_path
):
    for name, numbers in {
        "a.txt": range(1, 4),
        "b.txt": range(4, 900),
        "c.txt": range(900, 950),
    }.items():
        (tmp_path / name).write_text("".join(f"{number}\n" for number in numbers))
    settings({"spark.sql.files.maxPartitionBytes": "500"})
    numbered_rows = with_file_row_number(
        spark.read.text(str(tmp_path)), "place"
    ).collect()
    assert sorted((row.place, int(row.value)) for row in numbered_rows) == [
        (number, number) for number in range(1, 950)
    ]


@pytest.mark.parametrize(
    "values",
    [
        [1.0, 2.0, 3.0, 10.0],
        [5.0],
        [0.0] * 600 + list(np.random.default_rng(1).normal(0, 100, 400)),
        list(1 + np.random.default_rng(2).random(5000) ** 9 * 1e-6),
    ],
    ids=["few", "one", "mostly zero", "crowded"],
)
def test_exact_quantiles_match_numpy(spark, values):
    probabilities = [0, 0.1, 0.5, 0.75, 1]
    count, quantiles = compute_exact_quantiles(
        spark.createDataFrame(pa.table({"x": [*values, None]})), "x", probabilities
    )
    assert count == len(values)
    assert quantiles == pytest.approx(
        np.quantile(values, probabilities), rel=1e-15, abs=0
    )


def test_running_quantiles_forward_fill_empty_steps(spark):
    rng = np.random.default_rng(3)
    steps = rng.choice([0, 1, 4, 9], 900)
    values = rng.integers(0, 200, 900) * rng.integers(0, 2, 900) / 3
    df = spark.createDataFrame(pa.table({"day": steps, "x": values}))
    expected = [
        {
            "step": step,
            "n_rows": len(window_values),
            "mid": np.quantile(window_values, 0.5),
            "high": np.quantile(window_values, 0.9),
        }
        for step in range(6)
        for window_values in [values[steps <= step]]
    ]
    assert_same_rows(
        compute_running_quantiles(
            df, "x", F.expr("int(day)"), 6, {"mid": 0.5, "high": 0.9}
        ),
        expected,
    )


def test_join_salts_hot_key_when_lookup_exceeds_broadcast_limit(spark, settings):
    skewed_df = spark.range(0, 4000, numPartitions=16).selectExpr(
        "if(id % 2 = 0, 1, id % 7) AS code"
    )
    lookup_df = spark.range(4).selectExpr("id AS code", "id * 10 AS looked_up")
    expected = skewed_df.join(lookup_df, "code", "left").toArrow()
    settings({BROADCAST_LIMIT_SETTING: "0"})
    joined_df = skew_safe_join(skewed_df, lookup_df, "code", "left")
    assert_same_rows(joined_df, expected)
    hot_key_df = joined_df.withColumn("task", F.spark_partition_id()).filter("code = 1")
    assert hot_key_df.groupBy("task").count().agg(F.max("count")).first()[0] < 1000


def test_salt_count_scales_with_default_parallelism():
    mock_sessions = (
        SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=cores))
        for cores in (8, 300, 6000)
    )
    assert list(map(salt_count, mock_sessions)) == [16, 100, 2000]


def test_connected_components_on_single_graph_larger_than_chunk(spark):
    edges_df = (
        spark.range(40)
        .filter("id <> 19")
        .selectExpr("id AS low", "id + 1 AS high")
        .repartition(4)
    )
    components_df = connected_components(edges_df, links_per_chunk=8)
    assert dict(components_df.collect()) == {
        node: 0 if node < 20 else 20 for node in range(41)
    }


@pytest.mark.parametrize("links_per_chunk", [3, 1000])
def test_connected_components_on_path_star_and_random_graphs(spark, links_per_chunk):
    rng = random.Random(5)
    nodes = rng.sample([f"N{i:02d}" for i in range(18)] + ["Ａ", "𝐀"], 20)
    graphs = {
        1: list(zip(nodes, nodes[1:])),
        2: [("N09", node) for node in nodes if node != "N09"],
        3: [rng.sample(nodes, 2) for _ in range(12)] * 2,
        4: [("Ａ", "𝐀")],
    }
    expected = []
    for graph_id, edges in graphs.items():
        components = {node: node for edge in edges for node in edge}
        for src, dst in edges * len(edges):
            components[src] = components[dst] = min(components[src], components[dst])
        expected += [
            {"graph": graph_id, "node": node, "component": component_id}
            for node, component_id in components.items()
        ]
    edge_rows = [
        {"graph": graph_id, "low": min(edge), "high": max(edge)}
        for graph_id, edges in graphs.items()
        for edge in edges
    ]
    components_df = connected_components(
        spark.createDataFrame(pa.Table.from_pylist(edge_rows)), "graph", links_per_chunk
    )
    assert_same_rows(components_df, expected)
