"""Probabilities, alerts and risk tiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A pair triggers an alert when its risk score is strictly above this threshold.
ALERT_THRESHOLD = 0.25

# Names of risk tiers 1 to 4, and the lower bounds of tiers 2, 3 and 4.
TIER_NAMES = ("background", "simmering", "breakout", "saturated")
SIMMERING_FROM = 0.15
BREAKOUT_FROM = 0.35
SATURATED_ABOVE = 0.65


def probability(margin: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-margin))


def risk_tier(risk: Column) -> Column:
    """Map a risk score to a tier from 1 to 4."""
    return (
        F.when(risk < SIMMERING_FROM, 1)
        .when(risk < BREAKOUT_FROM, 2)
        .when(risk <= SATURATED_ABOVE, 3)
        .otherwise(4)
    )


def tier_name(tier: Column) -> Column:
    """Return the name of a risk tier."""
    return F.element_at(F.lit(list(TIER_NAMES)), tier)


def top_risk_aggregates() -> list[Column]:
    """Return the ``top_pair`` and ``top_risk`` aggregates, breaking ties by the smallest ``pair_id``."""
    return [
        F.expr("min_by(pair_id, struct(-risk, pair_id)) AS top_pair"),
        F.expr("max(risk) AS top_risk"),
    ]
