"""Reports on a daily snapshot of scores: the risk ranking, the formatted watchlist and its KPIs."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pairsignal.designs import CURRENT_SPEC, LEGACY_SPEC, FeatureSpec
from pairsignal.functions.formatting import format_one_decimal, round_half_even
from pairsignal.functions.risk import (
    ALERT_THRESHOLD,
    top_risk_aggregates,
    risk_tier,
    tier_name,
)
from pairsignal.operators.ordering import with_global_row_number, get_top_n
from pairsignal.sources.scratch import materialize

WATCHLIST_SIZE = 20

# Display names for the watchlist columns.
HEADINGS = {
    "risk_rank": "Rank",
    "as_of": "As of",
    "pair_id": "Pair",
    "baseline": "Usual conflict events",
    "risk": "Risk next week",
    "tone_mean_7d": "Tone this week",
    "n_events": "Events that day",
    "avg_tone": "Tone that day",
    "impact_mean_3d": "Impact over 3 days",
    "is_alert": "Alert",
}


def get_snapshot(df: DataFrame, as_of: date | None = None) -> DataFrame:
    """Return the rows dated ``as_of``, which defaults to the latest date across all pairs."""
    return df.filter(
        F.col("event_date") == (as_of or df.agg(F.max("event_date")).scalar())
    )


def get_top_risk_pairs(snapshot: DataFrame, n: int) -> DataFrame:
    """Return the ``n`` highest-risk pairs with their ``risk_rank``."""
    return get_top_n(snapshot, _risk_sort_order(), n, "risk_rank")


def with_risk_rank(snapshot: DataFrame) -> DataFrame:
    """Add ``risk_rank`` to every pair."""
    return with_global_row_number(
        materialize(snapshot), _risk_sort_order(), "risk_rank"
    )


def threat_tiers(snapshot: DataFrame) -> DataFrame:
    """Return every pair with its risk, rank and threat tier."""
    ranked = with_risk_rank(
        snapshot.selectExpr("pair_id", "event_date AS as_of", "risk")
    )
    return ranked.withColumn("tier", risk_tier(F.col("risk"))).withColumn(
        "tier_name", tier_name(F.col("tier"))
    )


def format_watchlist(
    snapshot: DataFrame, spec: FeatureSpec = CURRENT_SPEC, size: int = WATCHLIST_SIZE
) -> DataFrame:
    """Format the highest-risk pairs for display. Ranking uses the unrounded values."""
    if spec == LEGACY_SPEC:
        baseline = format_one_decimal(F.col("conflict_mean_30d"), " /day")
        detail_cols = [
            "avg_tone",
            "impact_mean_3d",
            (F.col("risk") > spec.alert_risk).alias("is_alert"),
        ]
    else:
        baseline = format_one_decimal(F.col("baseline"), " /week")
        detail_cols = [
            round_half_even(F.col("tone_mean_7d"), 2).alias("tone_mean_7d"),
            "n_events",
        ]
    return get_top_risk_pairs(snapshot, size).select(
        "risk_rank",
        F.expr("event_date AS as_of"),
        "pair_id",
        baseline.alias("baseline"),
        format_one_decimal(F.col("risk") * 100, "%").alias("risk"),
        *detail_cols,
    )


def build_kpi_aggregates(alert_threshold: float = ALERT_THRESHOLD) -> list[Column]:
    """Build the aggregates for a snapshot's date, pair count, alert count and highest-risk pair."""
    n_alerts = F.count_if(F.col("risk") > alert_threshold).alias("n_alerts")
    return [
        F.expr("max(event_date) AS as_of"),
        F.expr("count(*) AS n_pairs"),
        n_alerts,
        *top_risk_aggregates(),
    ]


def actor_exposure(snapshot: DataFrame, pair_actors: DataFrame) -> DataFrame:
    """Aggregate pair risks by actor. Each pair counts once for each distinct actor mapped to its ``pair_id``."""
    actor_lookup = pair_actors.selectExpr(
        "pair_id", "explode(array(actor1, actor2)) AS actor"
    ).distinct()
    return (
        snapshot.join(actor_lookup, "pair_id")
        .groupBy("actor")
        .agg(
            F.expr("count(*) AS n_pairs"),
            F.count_if(F.col("risk") > ALERT_THRESHOLD).alias("n_alerts"),
            F.expr("sum(risk) AS expected_escalations"),
            *top_risk_aggregates(),
        )
    )


def _risk_sort_order() -> list[Column]:
    return [F.desc("risk"), F.asc("pair_id")]
