"""Tests for model training, validation, tuning, persistence and calibration. Most models use few trees for speed."""

import math
from dataclasses import replace
from datetime import date

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from pairsignal import MissingInputError
from pairsignal.jobs.end_to_end import run_all_stages
from pairsignal.model import calibration
from pairsignal.model.bundle import load_bundle, read_bundle_tables, save_bundle
from pairsignal.plans import evaluation
from tests import brute_force
from tests.support import run_named_sql


def run_named_sql_to_pandas(data_dir: str, query_name: str) -> pd.DataFrame:
    return run_named_sql(data_dir, query_name).to_pandas()


def assert_aucs_match_risk_scores(scored_pdf: pd.DataFrame) -> None:
    auc_by_fold = {
        fold: brute_force.auc(fold_pdf.risk, fold_pdf.label)
        for fold, fold_pdf in scored_pdf.groupby("fold")
    }
    assert np.allclose(
        scored_pdf.fold_auc,
        scored_pdf.fold.map(auc_by_fold).astype(float),
        equal_nan=True,
    )
    assert np.allclose(
        scored_pdf.mean_auc,
        np.mean([auc for auc in auc_by_fold.values() if auc is not None]),
    )


def test_bundle_save_is_atomic_and_incomplete_bundle_fails_to_load(
    spark, awkward_dir, tmp_path
):
    folder = str(tmp_path)
    bundle = load_bundle(spark, awkward_dir)
    with pytest.raises(MissingInputError, match="feature names"):
        load_bundle(spark, folder)
    save_bundle(bundle, folder)
    save_bundle(replace(bundle, forest=bundle.forest.first_trees(2)), folder)

    failing_stats_df = bundle.pair_stats.withColumn(
        "pair_rate", F.raise_error("stopped").cast("double")
    )
    for name in (bundle.name, "other"):
        with pytest.raises(Exception, match="stopped"):
            save_bundle(replace(bundle, name=name, pair_stats=failing_stats_df), folder)
    with pytest.raises(MissingInputError, match="no finished model"):
        load_bundle(spark, folder, "other")
    nodes = list(bundle.forest.first_trees(2).to_nodes())
    assert list(load_bundle(spark, folder).forest.to_nodes()) == nodes
    assert read_bundle_tables(spark, folder)[1].where(
        F.col("model_name") == bundle.name
    ).count() == len(nodes)


def test_recalibration_minimizes_log_loss(spark, awkward_dir):
    latest_pdf = evaluation.recalibrate_risk(spark, awkward_dir).toPandas()
    history_pdf = run_named_sql_to_pandas(awkward_dir, "score_history").dropna()

    def calibrate(margin):
        return 1 / (
            1 + np.exp(-(latest_pdf.slope[0] * margin + latest_pdf.intercept[0]))
        )

    residuals = calibrate(history_pdf.margin) - history_pdf.label
    assert [residuals.mean(), (residuals * history_pdf.margin).mean()] == pytest.approx(
        [0, 0], abs=1e-12
    )
    assert np.allclose(
        latest_pdf.calibrated_risk,
        calibrate(np.log(latest_pdf.risk / (1 - latest_pdf.risk))),
    )
    assert len(latest_pdf) == history_pdf.pair_id.nunique()


def test_platt_scaling_converges_on_nearly_separable_classes(spark):
    margins = np.r_[np.linspace(40, 60, 400), 50.2]
    labels = np.r_[np.zeros(200), np.ones(200), 0].astype(int)
    scaling = calibration.fit_platt_scaling(
        spark.createDataFrame(pa.table({"margin": margins, "label": labels}))
    )
    residuals = (
        1 / (1 + np.exp(-(scaling.slope * margins + scaling.intercept))) - labels
    )
    assert [residuals.mean(), (residuals * margins).mean()] == pytest.approx(
        [0, 0], abs=1e-10
    )


@pytest.mark.parametrize(
    "labels",
    [[1, 1, 1, 1], [0, 0, 1, 1], [1, 0, 1, 0]],
    ids=["one class", "rising", "falling"],
)
def test_platt_scaling_is_undefined_for_separable_classes(spark, labels):
    scored_df = spark.createDataFrame(
        pa.table({"margin": [-1.0, 0.0, 0.0, 2.0], "label": labels})
    )
    assert calibration.fit_platt_scaling(scored_df) == calibration.PlattScaling(
        None, None
    )
