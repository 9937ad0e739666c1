"""Alert reports. A score history has one row per pair and day, with no gaps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pairsignal.designs import KEY
from pairsignal.functions.frames import ORDERED_WINDOW, expanding_window
from pairsignal.functions.risk import (
    ALERT_THRESHOLD,
    BREAKOUT_FROM,
    TIER_NAMES,
    top_risk_aggregates,
    risk_tier,
)
from pairsignal.operators.components import connected_components
from pairsignal.operators.grids import build_parameter_grid
from pairsignal.operators.joins import skew_safe_join
from pairsignal.operators.label_studies import aggregate_episodes
from pairsignal.operators.ordering import rank_within_group
from pairsignal.operators.watchlist import WATCHLIST_SIZE
from pairsignal.settings import HORIZON_DAYS
from pairsignal.sources.scratch import materialize


def daily_kpis(scored: DataFrame) -> DataFrame:
    """Return daily counts of pairs and of active, raised and cleared alerts, plus the highest-risk pair."""
    by_date = _with_alert_flags(scored).groupBy("event_date")
    return by_date.agg(
        F.expr("count(*) AS n_pairs"),
        F.expr("count_if(is_alert) AS n_alerts"),
        F.expr("count_if(is_alert AND NOT was_alert) AS n_raised"),
        F.expr("count_if(was_alert AND NOT is_alert) AS n_cleared"),
        *top_risk_aggregates(),
    )


def tier_transitions(scored: DataFrame, days: int = HORIZON_DAYS) -> DataFrame:
    """Count the transitions and distinct pairs from each risk tier to each tier ``days`` later."""
    tiers = range(1, len(TIER_NAMES) + 1)
    transitions = (
        scored.withColumn("from_tier", risk_tier(F.col("risk")))
        .withColumn("to_tier", F.expr(f"lead(from_tier, {days}) {ORDERED_WINDOW}"))
        .groupBy("pair_id", "from_tier", "to_tier")
        .count()
        .groupBy("from_tier", "to_tier")
        .agg(F.expr("sum(count) AS n_moves"), F.expr("count(*) AS n_pairs"))
    )
    return (
        build_parameter_grid(scored.sparkSession, from_tier=tiers, to_tier=tiers)
        .join(transitions, ["from_tier", "to_tier"], "left")
        .fillna(0)
        .withColumn(
            "share",
            F.expr("try_divide(n_moves, sum(n_moves) OVER (PARTITION BY from_tier))"),
        )
    )


def watchlist_history(scored: DataFrame, size: int = WATCHLIST_SIZE) -> DataFrame:
    """Return the daily watchlists, with each entry's previous rank, consecutive days listed and actual label."""
    # Spark also applies the rank limit before the shuffle, so no single task receives all of a day's rows.
    rank = F.expr(
        "row_number() OVER (PARTITION BY event_date ORDER BY risk DESC, pair_id)"
    )
    watchlist = scored.withColumn("risk_rank", rank).filter(f"risk_rank <= {size}")
    previous_rank = f"if(lag(event_date) {ORDERED_WINDOW} = event_date - 1, lag(risk_rank) {ORDERED_WINDOW}, NULL)"
    entry_date = (
        f"max(if(previous_rank IS NULL, event_date, NULL)) {expanding_window()}"
    )
    return watchlist.withColumn("previous_rank", F.expr(previous_rank)).selectExpr(
        *KEY,
        "risk_rank",
        "risk",
        "previous_rank",
        f"datediff(event_date, {entry_date}) + 1 AS days_listed",
        "label",
    )


def alert_lead_times(scored: DataFrame) -> DataFrame:
    """Report whether an alert was active during each escalation episode, and its lead time in days."""
    raised_date = (
        f"max(if(is_alert AND NOT was_alert, event_date, NULL)) {expanding_window()}"
    )
    flagged = _with_alert_flags(scored).withColumn(
        "alert_since", F.expr(f"if(is_alert, {raised_date}, NULL)")
    )
    episodes = aggregate_episodes(
        flagged,
        F.expr("min(alert_since) AS alert_since"),
        F.expr("max(risk) AS peak_risk"),
    )
    return episodes.withColumn(
        "lead_days", F.datediff("start_date", "alert_since")
    ).selectExpr(
        "pair_id",
        "start_date",
        "end_date",
        "alert_since",
        "lead_days",
        """CASE WHEN lead_days > 0 THEN 'early' WHEN lead_days = 0 THEN 'on_time'
                WHEN lead_days < 0 THEN 'late' ELSE 'missed' END AS outcome""",
        "peak_risk",
    )


def alert_clusters(
    scored: DataFrame, pair_actors: DataFrame, min_risk: float = BREAKOUT_FROM
) -> DataFrame:
    """Cluster the actors connected by each day's high-risk pairs, using the smallest actor as the cluster ID."""
    # Use explode instead of a filter, which would make Spark score the rows a second time.
    risks = scored.select(
        *KEY,
        F.explode(F.when(F.col("risk") >= min_risk, F.array("risk"))).alias("risk"),
    )
    edges = materialize(
        risks.join(pair_actors, "pair_id").selectExpr(
            "event_date", "actor1 AS low", "actor2 AS high", "risk"
        )
    )
    members = connected_components(edges, "event_date")
    # Pre-aggregate edges by their larger actor so the join is one-to-one, even for high-degree nodes.
    edge_stats = edges.groupBy("event_date", F.expr("high AS node")).agg(
        F.expr("count(*) AS n_links"), F.expr("max(risk) AS top_risk")
    )
    # Materialize so Spark can broadcast the clusters if there are few, or else split a skewed join partition.
    clusters = materialize(
        members.join(edge_stats, ["event_date", "node"], "left")
        .groupBy("event_date", "component")
        .agg(
            F.expr("count(*) AS n_actors"),
            F.expr("sum(n_links) AS n_links"),
            F.expr("max(top_risk) AS top_risk"),
        )
    )
    return members.join(clusters, ["event_date", "component"]).selectExpr(
        "event_date",
        "node AS actor",
        "component AS cluster_id",
        "n_actors",
        "n_links",
        "top_risk",
    )


def alert_evidence(snapshot: DataFrame, events: DataFrame) -> DataFrame:
    """Rank the cleaned conflict events of each pair with an active alert by their mentions.

    Events are deduplicated to their latest version. ``n_rows`` is how many times the features count the event.
    """
    alerted_pairs = materialize(snapshot.select("pair_id", "risk")).filter(
        F.col("risk") > ALERT_THRESHOLD
    )
    value_cols = ("event_date", "actor1", "actor2", "mentions", "tone", "source_url")
    versions = skew_safe_join(
        events.filter("is_conflict = 1"), alerted_pairs, "pair_id", "inner"
    )
    latest = versions.groupBy("pair_id", "risk", "event_id").agg(
        F.max_by(F.struct(*value_cols), "published_at").alias("latest"),
        F.expr("count(*) AS n_rows"),
    )
    deduplicated = materialize(latest.select("*", "latest.*").drop("latest"))
    ranked = rank_within_group(
        deduplicated, "pair_id", [F.desc("mentions"), "event_id"], "evidence_rank"
    )
    return ranked.select(
        "pair_id", "risk", "evidence_rank", "event_id", *value_cols, "n_rows"
    )


def _with_alert_flags(scored: DataFrame) -> DataFrame:
    flagged = scored.withColumn("is_alert", F.col("risk") > ALERT_THRESHOLD)
    return flagged.withColumn(
        "was_alert", F.expr(f"lag(is_alert, 1, false) {ORDERED_WINDOW}")
    )
