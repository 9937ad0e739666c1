"""Tests for how many times training computes, materializes and shuffles the full pair-day table."""

from collections import Counter
from unittest import mock

import pytest

from pairsignal.designs import CURRENT_SPEC
from pairsignal.operators.encoding import build_training_matrix
from pairsignal.sources import scratch


@pytest.fixture
def stored_features():
    """Yield a callable that lists the feature DataFrames written to scratch storage, with their original plans."""
    with mock.patch.object(
        scratch, "write_table", wraps=scratch.write_table
    ) as write_spy:
        yield lambda: [
            call.args[0]
            for call in write_spy.call_args_list
            if "tone_std_7d" in call.args[0].columns
        ]


def test_training_matrix_from_materialized_table_has_same_rows_without_shuffle(spark):
    features_df = spark.range(60).selectExpr(
        "DATE '2024-01-01' + int(id % 5) AS event_date",
        "array('A-B', 'A-C', 'B-C', NULL)[id % 4] AS pair_id",
        *(f"id % 2 AS {name}" for name in CURRENT_SPEC.table_features),
        "if(id % 4 = 2 OR id > 50, NULL, int(id % 7 < 2)) AS label",
    )
    matrix_df = build_training_matrix(scratch.materialize(features_df), is_stored=True)
    assert Counter(matrix_df.collect()) == Counter(
        build_training_matrix(features_df).collect()
    )
    assert (
        "hashpartitioning"
        not in matrix_df._jdf.queryExecution().executedPlan().toString()
    )
