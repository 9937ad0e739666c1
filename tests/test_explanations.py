"""Compare model scores and Shapley values with a brute-force tree traversal over all feature subsets."""

import random
from collections import defaultdict
from datetime import date
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings, strategies

from pairsignal import MissingInputError
from pairsignal.jobs.publish import explain_pairs
from pairsignal.model.forest import Forest
from pairsignal.model.shapley import ShapleyExplainer
from pairsignal.plans import evaluation
from tests import brute_force, sample_data
from tests.support import assert_same_rows, run_named_sql

LAST_DAY = date(2024, 6, 29)
WEEK_BEFORE = date(2024, 6, 22)

TABLES = sample_data.make_model_tables()
FEATURES = TABLES["model_bundles"][0]["feature_names"]
MODEL = brute_force.Model(
    -0.75, [node for node in TABLES["model_nodes"] if node["model_name"] == "current"]
)
BASE_VALUE = MODEL.value([], known=())

shapley = cache(MODEL.shapley)


@pytest.fixture(scope="module")
def inputs(awkward_dir):
    """Return the current model's feature vectors, keyed by (event_date, pair_id)."""
    rows = run_named_sql(awkward_dir, "model_inputs").to_pylist()
    return {
        (row["event_date"], row["pair_id"]): tuple(row["inputs"])
        for row in rows
        if row["model_name"] == "current"
    }


@pytest.fixture(scope="module")
def ranks(awkward_dir):
    return {
        row["pair_id"]: row["risk_rank"]
        for row in run_named_sql(awkward_dir, "threat_tiers").to_pylist()
    }


def expected_waterfall(
    pair_id: str, rank: int, values: tuple, model=MODEL, feature_names=FEATURES
) -> list[dict]:
    base_value = model.value([], known=())
    attributions = sorted(
        zip(feature_names, values, model.shapley(values)),
        key=lambda item: -round(abs(item[2]), 9),
    )
    attributions[9:] = [("other", None, sum(shap for _, _, shap in attributions[9:]))]
    margins = base_value + np.cumsum([shap for _, _, shap in attributions])
    base_row = {"pair_id": pair_id, "risk_rank": rank, "base_value": base_value}
    return [
        {
            **base_row,
            "step": step,
            "feature": name,
            "feature_value": value,
            "contribution": shap,
            "running_margin": margin,
        }
        for step, ((name, value, shap), margin) in enumerate(
            zip(attributions, margins), 1
        )
    ]


def test_single_tree_matches_hand_computed_values():
    columns = (
        "node_id",
        "node_depth",
        "feature_no",
        "left_id",
        "right_id",
        "leaf_value",
        "cover",
    )
    splits = [(1, 0, 0, 2, 3, 0.0, 100), (3, 1, 1, 4, 5, 0.0, 40)]
    leaves = [
        (2, 1, -1, 2, 2, -1.0, 60),
        (4, 2, -1, 4, 4, 0.5, 30),
        (5, 2, -1, 5, 5, 2.0, 10),
    ]
    nodes = [
        {"tree_no": 1, "threshold": 0.5, **dict(zip(columns, node))}
        for node in splits + leaves
    ]
    forest = Forest.from_nodes(["a", "b", "unused"], 0.0, nodes)
    explainer = ShapleyExplainer(forest)
    assert explainer.base_value == pytest.approx(-0.25)
    assert explainer.contributions(np.ones((3, 1)))[0] == pytest.approx(
        [1.4625, 0.7875, 0]
    )
    assert forest.margins(np.array([[0.5, 1, 1], [1, 0.5, 1], [0, 0, 0]])).tolist() == [
        -1,
        0.5,
        2,
    ]


@settings(max_examples=40, deadline=None, database=None)
@given(
    seed=strategies.integers(0, 10**6),
    depth=strategies.integers(1, 8),
    n_features=strategies.integers(1, 5),
)
def test_generated_forests_match_brute_force(seed, depth, n_features):
    rng = random.Random(seed)
    nodes = sample_data.random_tree_nodes(
        rng, dict.fromkeys(range(n_features), (0, 1)), n_trees=3, depth=depth
    )
    values = [
        *(node["threshold"] for node in nodes[:9]),
        rng.random(),
        np.inf,
        -np.inf,
        np.nan,
    ]
    rows = np.array([rng.choices(values, k=n_features) for _ in range(6)])
    model = brute_force.Model(0.3, nodes)
    original = Forest.from_nodes("abcde"[:n_features], 0.3, nodes)
    forest = Forest.from_nodes(original.feature_names, 0.3, original.to_nodes())
    explainer = ShapleyExplainer(forest)
    assert forest.margins(rows.T) == pytest.approx(
        [model.margin(row) for row in rows], abs=1e-12
    )
    assert explainer.base_value == pytest.approx(model.value([], known=()), abs=1e-12)
    assert explainer.contributions(rows.T) == pytest.approx(
        np.array([model.shapley(row) for row in rows]), abs=1e-12
    )


def test_snapshot_attributions(spark, awkward_dir, inputs):
    expected = [
        {
            "pair_id": pair_id,
            "feature": name,
            "feature_value": value,
            "contribution": shap,
        }
        | {"base_value": BASE_VALUE, "margin": MODEL.margin(values)}
        for (day, pair_id), values in inputs.items()
        if day == LAST_DAY
        for name, value, shap in zip(FEATURES, values, shapley(values))
    ]
    assert_same_rows(evaluation.snapshot_attributions(spark, awkward_dir), expected)


def test_waterfalls_for_top_ten_pairs(spark, awkward_dir, inputs, ranks):
    top_ranks = {pair_id: rank for pair_id, rank in ranks.items() if rank <= 10}
    expected = [
        row
        for pair_id, rank in top_ranks.items()
        for row in expected_waterfall(pair_id, rank, inputs[LAST_DAY, pair_id])
    ]
    assert_same_rows(evaluation.explain_top_pairs(spark, awkward_dir), expected)


def test_waterfalls_for_earlier_model(spark, awkward_dir):
    model = brute_force.Model(
        -0.75,
        [node for node in TABLES["model_nodes"] if node["model_name"] == "earlier"],
    )
    names = TABLES["model_bundles"][1]["feature_names"]
    rows = run_named_sql(awkward_dir, "model_inputs").to_pylist()
    model_rows = (row for row in rows if row["model_name"] == "earlier")
    latest_inputs = {
        row["pair_id"]: row["inputs"]
        for row in model_rows
        if row["event_date"] == LAST_DAY
    }
    expected = [
        step
        for row in run_named_sql(awkward_dir, "publish_earlier_watchlist").to_pylist()
        if row["risk_rank"] <= 10
        for step in expected_waterfall(
            row["pair_id"],
            row["risk_rank"],
            latest_inputs[row["pair_id"]],
            model,
            names,
        )
    ]
    assert len(expected) == 100
    assert_same_rows(evaluation.explain_earlier_top_pairs(spark, awkward_dir), expected)


def test_waterfall_for_requested_pair(spark, awkward_dir, inputs, ranks):
    features_df = spark.createDataFrame(
        run_named_sql(awkward_dir, "build_feature_table")
    )
    lowest_risk_pair = max(ranks, key=ranks.get)
    expected = expected_waterfall(
        lowest_risk_pair, len(ranks), inputs[LAST_DAY, lowest_risk_pair]
    )
    assert_same_rows(
        explain_pairs(spark, features_df, awkward_dir, lowest_risk_pair).table, expected
    )
    with pytest.raises(MissingInputError, match="no pair"):
        explain_pairs(spark, features_df, awkward_dir, "CCC-AAA")


def test_feature_importance_by_volume_regime(spark, awkward_dir, inputs):
    thresholds = run_named_sql(awkward_dir, "label_thresholds").to_pylist()[0]
    shap_by_regime = defaultdict(list)
    for values in inputs.values():
        baseline = values[FEATURES.index("baseline")]
        is_saturated = baseline >= thresholds["v_critical"] - 1e-9
        is_quiet = baseline <= thresholds["alpha"] + 1e-9
        for regime in (
            "all",
            "saturated" if is_saturated else "quiet" if is_quiet else "middle",
        ):
            shap_by_regime[regime].append(shapley(values))
    expected = []
    for regime, rows in shap_by_regime.items():
        means = zip(FEATURES, np.mean(rows, axis=0), np.mean(np.abs(rows), axis=0))
        for rank, (name, mean, mean_abs) in enumerate(
            sorted(means, key=lambda item: -round(item[2], 9)), 1
        ):
            metrics = {
                "mean_contribution": mean,
                "mean_abs_contribution": mean_abs,
                "importance_rank": rank,
            }
            expected.append(
                {"regime": regime, "feature": name, "n_rows": len(rows), **metrics}
            )
    assert len(shap_by_regime) == 4
    assert_same_rows(evaluation.drivers_by_volume(spark, awkward_dir), expected)


def test_risk_change_drivers_explain_tier_increases(spark, awkward_dir, inputs, ranks):
    def get_tier(values: tuple) -> int:
        return 1 + int(
            np.searchsorted([0.15, 0.35, 0.65], 1 / (1 + np.exp(-MODEL.margin(values))))
        )

    columns = (
        "feature",
        "value_before",
        "value_now",
        "contribution_before",
        "contribution_now",
    )
    expected = []
    for pair_id in ranks:
        previous = inputs[WEEK_BEFORE, pair_id]
        current = inputs[LAST_DAY, pair_id]
        if get_tier(current) > get_tier(previous):
            base_row = {
                "pair_id": pair_id,
                "tier_before": get_tier(previous),
                "tier_now": get_tier(current),
            }
            attributions = zip(
                FEATURES, previous, current, shapley(previous), shapley(current)
            )
            expected += [
                {**base_row, **dict(zip(columns, attribution))}
                for attribution in attributions
            ]
    assert expected
    assert_same_rows(evaluation.risk_change_drivers(spark, awkward_dir), expected)
