"""Model explainability: per-feature Shapley values in log-odds, and the reports derived from them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.designs import CURRENT_SPEC, FeatureSpec
from pairsignal.functions.frames import UNBOUNDED_WINDOW
from pairsignal.functions.risk import risk_tier
from pairsignal.model import kernels
from pairsignal.model.forest import Forest
from pairsignal.model.scoring import model_inputs
from pairsignal.model.shapley import ShapleyExplainer
from pairsignal.operators.labels import Thresholds
from pairsignal.settings import TOLERANCE

# Number of features listed individually in a waterfall. The rest are summed into one "other" step.
WATERFALL_TOP_FEATURES = 9

# Contributions are rounded to this many decimals for ranking. Ties are broken by the model's feature order.
_RANKING_DECIMALS = 9


def compute_attributions(
    scored: DataFrame,
    forest: Forest,
    passthrough_cols: Sequence[str],
    spec: FeatureSpec = CURRENT_SPEC,
) -> DataFrame:
    """Return one row per scored row and model feature, retaining ``passthrough_cols``.

    Adds ``feature_no``, ``feature``, ``feature_value``, ``contribution`` (the exact Shapley value) and
    ``base_value``. The base value and a row's contributions sum to its margin.
    """
    explainer = ShapleyExplainer(forest)
    inputs = model_inputs(forest.feature_names, spec)
    attributions = scored.select(
        *passthrough_cols,
        F.array(*inputs).alias("inputs"),
        kernels.contributions(explainer, inputs).alias("shares"),
    )
    # With plain posexplode, Spark would infer a non-empty array filter that evaluates the UDF a second time.
    return attributions.selectExpr(
        "*", "posexplode_outer(shares) AS (feature_no, contribution)"
    ).select(
        *passthrough_cols,
        "feature_no",
        F.get(F.lit(list(forest.feature_names)), "feature_no").alias("feature"),
        F.expr("inputs[feature_no] AS feature_value"),
        "contribution",
        F.lit(explainer.base_value).alias("base_value"),
    )


def build_waterfall(
    ranked: DataFrame, forest: Forest, spec: FeatureSpec = CURRENT_SPEC
) -> DataFrame:
    """Build the waterfall steps from base value to margin for each pair in a ranked snapshot, largest first."""
    rank_window = f"PARTITION BY pair_id ORDER BY round(abs(contribution), {_RANKING_DECIMALS}) DESC, feature_no"
    steps = (
        compute_attributions(ranked, forest, ["pair_id", "risk_rank"], spec)
        .withColumn(
            "step",
            F.expr(
                f"least(row_number() OVER ({rank_window}), {WATERFALL_TOP_FEATURES + 1})"
            ),
        )
        .groupBy(
            "pair_id",
            "risk_rank",
            "step",
            F.expr(
                f"if(step <= {WATERFALL_TOP_FEATURES}, feature, 'other') AS feature"
            ),
            F.expr(
                f"if(step <= {WATERFALL_TOP_FEATURES}, feature_value, NULL) AS feature_value"
            ),
        )
        .agg(
            F.expr("sum(contribution) AS contribution"),
            F.expr("max(base_value) AS base_value"),
        )
    )
    running_margin = (
        "base_value + sum(contribution) OVER (PARTITION BY pair_id ORDER BY step)"
    )
    return steps.withColumn("running_margin", F.expr(running_margin))


def compute_importance_by_regime(
    scored: DataFrame, forest: Forest, thresholds: Thresholds
) -> DataFrame:
    """Compute each feature's mean contribution and importance rank per regime (quiet, middle, saturated) and overall."""
    baseline = F.col("baseline")
    threshold_cols = thresholds.as_columns()
    regime = (
        F.when(baseline >= threshold_cols["v_critical"] - TOLERANCE, "saturated")
        .when(baseline <= threshold_cols["alpha"] + TOLERANCE, "quiet")
        .otherwise("middle")
    )
    contributions = kernels.contributions(
        ShapleyExplainer(forest), model_inputs(forest.feature_names)
    )
    totals_sql = ", ".join(
        f"struct(sum(shares[{i}]) AS net, sum(abs(shares[{i}])) AS size)"
        for i in range(len(forest.feature_names))
    )
    sums = (
        scored.select(regime.alias("regime"), contributions.alias("shares"))
        .groupBy("regime")
        .agg(F.expr("count(*) AS n"), F.expr(f"array({totals_sql}) AS totals"))
        .selectExpr("regime", "n", "posexplode(totals) AS (feature_no, total)")
        .select(
            "*",
            "total.*",
            F.get(F.lit(list(forest.feature_names)), "feature_no").alias("feature"),
        )
    )
    means = (
        sums.withColumn("regime", F.expr("explode(array(regime, 'all'))"))
        .groupBy("regime", "feature_no", "feature")
        .agg(
            F.expr("sum(n) AS n_rows"),
            F.expr("sum(net) / sum(n) AS mean_contribution"),
            F.expr("sum(size) / sum(n) AS mean_abs_contribution"),
        )
    )
    rank_window = f"PARTITION BY regime ORDER BY round(mean_abs_contribution, {_RANKING_DECIMALS}) DESC, feature_no"
    return means.withColumn(
        "importance_rank", F.expr(f"row_number() OVER ({rank_window})")
    ).drop("feature_no")


def explain_tier_increases(
    scored: DataFrame, forest: Forest, start_date: date, end_date: date
) -> DataFrame:
    """Return feature values and contributions on both dates for pairs whose risk tier increased between them."""
    date_filters = {
        "before": f"event_date = DATE '{start_date}'",
        "now": f"event_date = DATE '{end_date}'",
    }
    tier_increases = (
        scored.filter(" OR ".join(date_filters.values()))
        .withColumn("tier", risk_tier(F.col("risk")))
        .selectExpr(
            "*",
            *[
                f"max(if({predicate}, tier, NULL)) {UNBOUNDED_WINDOW} AS tier_{suffix}"
                for suffix, predicate in date_filters.items()
            ],
        )
        .filter("tier_now > tier_before")
    )
    pivot_exprs = [
        F.expr(f"max({column}) FILTER (WHERE {predicate}) AS {prefix}_{suffix}")
        for prefix, column in (
            ("value", "feature_value"),
            ("contribution", "contribution"),
        )
        for suffix, predicate in date_filters.items()
    ]
    attributions = compute_attributions(
        tier_increases, forest, ["pair_id", "event_date", "tier_before", "tier_now"]
    )
    return attributions.groupBy("pair_id", "feature", "tier_before", "tier_now").agg(
        *pivot_exprs
    )
