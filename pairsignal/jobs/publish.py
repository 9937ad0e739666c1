"""Stage 4: from the feature table and a saved model to scores, the watchlist and its explanations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairsignal.designs import CURRENT_SPEC, KEY, FeatureSpec
from pairsignal.errors import MissingInputError
from pairsignal.jobs.outcome import JobResult, finish_job, log
from pairsignal.model.bundle import ModelBundle, load_bundle
from pairsignal.model.explanation import build_waterfall
from pairsignal.model.scoring import score
from pairsignal.operators.watchlist import (
    build_kpi_aggregates,
    with_risk_rank,
    get_top_risk_pairs,
    format_watchlist,
)
from pairsignal.sources.feature_tables import read_feature_day, read_features
from pairsignal.sources.parquet import Source, write_measured, write_table
from pairsignal.sources.scratch import materialize_measured, short_lived_scratch

DEFAULT_EXPLAIN_COUNT = 10

RANKING_SCHEMA = """pair_id string, as_of date, n_events bigint, tone_mean_7d double, baseline double,
    pair_days bigint, pair_rate double, risk double, risk_rank bigint"""


def score_history(
    spark: SparkSession,
    features: Source,
    bundle_folder: str,
    output: str,
    design: FeatureSpec = CURRENT_SPEC,
) -> JobResult:
    """Overwrite ``output`` with the margin and risk score of every pair on every day."""
    features_df = read_features(spark, features, design)
    bundle = load_bundle(spark, bundle_folder, design.name)
    scores_df = score(features_df, bundle, design).select(
        *KEY, "margin", "risk", "label"
    )
    stored_df, metrics = write_measured(
        scores_df, output, n_rows=F.count("*"), mean_risk=F.avg("risk")
    )
    return finish_job("score", stored_df, **metrics)


@short_lived_scratch()
def publish_watchlist(
    spark: SparkSession,
    features: Source,
    bundle_folder: str,
    output: str,
    design: FeatureSpec = CURRENT_SPEC,
    as_of: date | None = None,
) -> JobResult:
    """Score ``as_of`` (default: the latest day), overwrite ``output`` with the watchlist and report its KPIs.

    If there are no rows to score, log a warning and leave the previous watchlist in place.
    """
    scored_df, _ = _score_day(spark, features, bundle_folder, design, as_of)
    snapshot_df, kpis = materialize_measured(
        scored_df, *build_kpi_aggregates(design.alert_risk)
    )
    watchlist_df = format_watchlist(snapshot_df, design)
    if kpis["n_pairs"]:
        watchlist_df = write_table(watchlist_df, output)
    else:
        watchlist_df = watchlist_df.limit(0)
        log.warning(
            "The feature table has no rows on the day to score; no watchlist was published."
        )
    return finish_job("watchlist", watchlist_df, **kpis)


@short_lived_scratch()
def publish_ranking(
    spark: SparkSession, features: Source, bundle_folder: str, output: str
) -> JobResult:
    """Overwrite ``output`` with all pairs for the latest day, ranked by risk."""
    scored_df, _ = _score_day(spark, features, bundle_folder, CURRENT_SPEC)
    snapshot_df = scored_df.selectExpr(
        "pair_id",
        "event_date AS as_of",
        "n_events",
        "tone_mean_7d",
        "baseline",
        "pair_days",
        "pair_rate",
        "risk",
    )
    stored_df, metrics = write_measured(
        with_risk_rank(snapshot_df), output, n_pairs=F.count("*")
    )
    return finish_job("rank", stored_df, **metrics)


def explain_pairs(
    spark: SparkSession,
    features: Source,
    bundle_folder: str,
    pair: str | None = None,
    count: int = DEFAULT_EXPLAIN_COUNT,
    design: FeatureSpec = CURRENT_SPEC,
    as_of: date | None = None,
) -> JobResult:
    """Build waterfall explanations for ``pair`` or the top ``count`` pairs by risk, on ``as_of`` or the latest day."""
    snapshot_df, bundle = _score_day(spark, features, bundle_folder, design, as_of)
    if pair is None:
        selected_df = get_top_risk_pairs(snapshot_df, count)
    else:
        selected_df = with_risk_rank(snapshot_df).filter(F.col("pair_id") == pair)
        if selected_df.isEmpty():
            raise MissingInputError(
                f"The day to explain has no pair {pair!r}. The smaller code comes first."
            )
    return finish_job(
        "explain",
        build_waterfall(selected_df, bundle.forest, design),
        pairs=pair or f"top {count}",
    )


def _score_day(
    spark: SparkSession,
    features: Source,
    bundle_folder: str,
    design: FeatureSpec,
    as_of: date | None = None,
) -> tuple[DataFrame, ModelBundle]:
    features_df = read_feature_day(spark, features, design, as_of)
    bundle = load_bundle(spark, bundle_folder, design.name)
    return score(features_df, bundle, design), bundle
