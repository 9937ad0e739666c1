"""Score feature rows with a saved model."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.designs import CURRENT_SPEC, PAIR_FEATURES, FeatureSpec
from pairsignal.functions.risk import probability
from pairsignal.model import kernels
from pairsignal.model.bundle import ModelBundle
from pairsignal.model.forest import Forest
from pairsignal.operators.encoding import with_pair_statistics
from pairsignal.settings import TOLERANCE


def model_inputs(
    feature_names: Sequence[str], spec: FeatureSpec = CURRENT_SPEC
) -> list[Column]:
    """Return the input columns in model order, cast to double. Features missing from ``spec`` default to 0."""
    return [
        F.expr(f"double({name if name in spec.model_features else 0})")
        for name in feature_names
    ]


def with_risk(
    df: DataFrame, forest: Forest, spec: FeatureSpec = CURRENT_SPEC
) -> DataFrame:
    """Add ``margin`` (log-odds) and ``risk`` (probability) to rows that already have their pair statistics."""
    margin = kernels.margin(forest, model_inputs(forest.feature_names, spec))
    return df.withColumn("margin", margin).withColumn(
        "risk", probability(F.col("margin"))
    )


def score(
    features: DataFrame, bundle: ModelBundle, spec: FeatureSpec = CURRENT_SPEC
) -> DataFrame:
    """Add the bundle's pair statistics, ``margin`` and ``risk`` to feature rows."""
    return with_risk(
        with_pair_statistics(features, bundle.pair_stats), bundle.forest, spec
    )


def compute_staged_log_loss(
    features: DataFrame, bundle: ModelBundle, spec: FeatureSpec = CURRENT_SPEC
) -> DataFrame:
    """Compute log loss and mean risk on labelled rows after each tree, and flag the best early-stopping iteration."""
    labelled = with_pair_statistics(
        features.filter("label IS NOT NULL"), bundle.pair_stats
    )
    stage_metrics = (
        kernels.compute_staged_sums(
            labelled, bundle.forest, model_inputs(bundle.forest.feature_names, spec)
        )
        .groupBy("last_tree")
        .agg(
            F.expr("sum(n_rows) AS n_rows"),
            F.expr("sum(loss_sum) / sum(n_rows) AS log_loss"),
            F.expr("sum(risk_sum) / sum(n_rows) AS mean_risk"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per tree.
    return stage_metrics.selectExpr(
        "*", f"log_loss <= min(log_loss) OVER () + {TOLERANCE} AS is_lowest"
    ).selectExpr(
        *stage_metrics.columns,
        "last_tree = min(if(is_lowest, last_tree, NULL)) OVER () AS is_best",
    )


def trace_inputs(
    snapshot: DataFrame, metadata: DataFrame, pair_stats: DataFrame
) -> DataFrame:
    """Return each saved model's input values and their ``origin`` for every pair in a single-day snapshot.

    ``unseen_pair`` and ``absent_column`` mark inputs that scoring fills with zero.
    """
    # One entry per saved model.
    models = metadata.agg(
        F.expr("collect_list(struct(model_name, feature_names))")
    ).scalar()
    map_entries_sql = ", ".join(
        f"'{name}', double({name})" for name in CURRENT_SPEC.model_features
    )
    inputs = (
        snapshot.withColumn("models", models)
        .selectExpr("*", "inline_outer(models)")
        .join(pair_stats, ["pair_id", "model_name"], "left")
        .selectExpr(
            "model_name", "pair_id", "feature_names", f"map({map_entries_sql}) AS known"
        )
        .selectExpr("*", "posexplode(feature_names) AS (feature_no, feature)")
    )
    feature = F.col("feature")
    origin = (
        F.when(feature.isin(*CURRENT_SPEC.table_features), "table")
        .when(~feature.isin(*PAIR_FEATURES), "absent_column")
        .when(F.expr("known[feature] IS NULL"), "unseen_pair")
        .otherwise("pair_stats")
    )
    feature_value = F.expr("coalesce(known[feature], 0) AS feature_value")
    return inputs.select(
        "model_name",
        "pair_id",
        "feature_no",
        "feature",
        feature_value,
        origin.alias("origin"),
    )
