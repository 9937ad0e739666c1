"""The two designs of the feature table and its model."""

from dataclasses import dataclass

from pairsignal.functions.risk import ALERT_THRESHOLD

KEY = ("event_date", "pair_id")
DAILY_MEASURES = ("n_events", "n_conflict", "avg_impact", "avg_tone", "n_mentions")
PAIR_FEATURES = ("pair_days", "pair_rate")
LOOKAHEAD_COLUMNS = ("future_volume", "future_tone")

_COUNT_COLUMNS = {
    "n_events",
    "n_conflict",
    "n_mentions",
    "events_3d",
    "events_7d",
    "events_14d",
    "future_volume",
}


@dataclass(frozen=True)
class FeatureSpec:
    """Specification of the feature table's columns, the model's inputs and the alert threshold.

    ``withheld`` columns are stored for inspection but excluded from the model's inputs.
    """

    name: str
    windowed: tuple[str, ...]
    withheld: tuple[str, ...]
    alert_risk: float

    @property
    def table_features(self) -> tuple[str, ...]:
        """The feature columns stored in the table."""
        return (*DAILY_MEASURES, *self.windowed)

    @property
    def model_features(self) -> tuple[str, ...]:
        """The model's input columns, in order."""
        return (*self.table_features, *PAIR_FEATURES)

    @property
    def columns(self) -> tuple[str, ...]:
        """The feature table's columns, in order."""
        return (*KEY, *self.table_features, *self.withheld, "label")

    @property
    def schema(self) -> str:
        """The feature table's schema as a DDL string."""
        types = {
            "event_date": "date",
            "pair_id": "string",
            "label": "int",
            **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
        }
        return ", ".join(f"{name} {types.get(name, 'double')}" for name in self.columns)


CURRENT_SPEC = FeatureSpec(
    name="current",
    windowed=(
        "events_3d",
        "events_7d",
        "events_14d",
        "tone_mean_7d",
        "impact_mean_7d",
        "impact_delta",
        "tone_std_7d",
        "baseline",
    ),
    withheld=(),
    alert_risk=ALERT_THRESHOLD,
)

LEGACY_SPEC = FeatureSpec(
    name="earlier",
    windowed=(
        *(
            f"{measure}_{days}d"
            for days in (3, 7, 14)
            for measure in ("events", "impact_mean", "tone_mean")
        ),
        "impact_delta",
        "tone_std_7d",
    ),
    withheld=(*LOOKAHEAD_COLUMNS, "conflict_mean_30d", "tone_mean_30d"),
    alert_risk=0.20,
)

FEATURE_SPECS = {spec.name: spec for spec in (CURRENT_SPEC, LEGACY_SPEC)}
