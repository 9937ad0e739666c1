"""Access to the input tables that the named queries read."""

from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pairsignal.model.bundle import ModelBundle, load_bundle
from pairsignal.model.scoring import score
from pairsignal.operators.cleaning import clean_events
from pairsignal.operators.features import (
    compute_feature_table,
    build_latest_features,
    build_unlabelled_features,
)
from pairsignal.operators.panel import Panel, build_panel, build_recent_panel
from pairsignal.operators.windows import BASELINE_DAYS
from pairsignal.settings import Lookback
from pairsignal.sources.archives import ARCHIVE_SCHEMA
from pairsignal.sources.events import NEWS_EVENT_SCHEMA
from pairsignal.sources.manifest import MANIFEST_SCHEMA, select_archives
from pairsignal.sources.parquet import read_table
from pairsignal.streaming.runner import read_stream

# Default lookback period for the named queries.
DEFAULT_LOOKBACK = Lookback(run_date=date(2024, 6, 29))

SCHEMAS = {
    "news_events": NEWS_EVENT_SCHEMA,
    "watched_actors": "actor string",
    "feed_manifest": MANIFEST_SCHEMA,
    "feed_archives": ARCHIVE_SCHEMA,
}


@dataclass(frozen=True)
class Dataset:
    """A directory containing each table in ``SCHEMAS`` as ``NAME.parquet``, plus the model bundle tables."""

    spark: SparkSession
    folder: str
    lookback: Lookback = DEFAULT_LOOKBACK

    def table(self, name: str) -> DataFrame:
        """Read the named table as a batch DataFrame."""
        return read_table(
            self.spark,
            f"{self.folder}/{name}.parquet",
            SCHEMAS[name],
            f"the table {name}",
        )

    def stream(self, name: str) -> DataFrame:
        """Read the named table as a streaming DataFrame."""
        return read_stream(self.spark, f"{self.folder}/{name}.parquet", SCHEMAS[name])

    @cached_property
    def raw_events(self) -> DataFrame:
        """All raw events, before type casting."""
        return self.table("news_events")

    @cached_property
    def watched(self) -> DataFrame:
        """The watched actors."""
        return self.table("watched_actors")

    @cached_property
    def manifest(self) -> DataFrame:
        """The feed's file manifest."""
        return self.table("feed_manifest")

    @cached_property
    def archives(self) -> DataFrame:
        """The recorded HTTP response for each archive."""
        return self.table("feed_archives")

    @cached_property
    def panel(self) -> Panel:
        """The cleaned events, aggregated by pair and day."""
        return build_panel(self.raw_events, self.watched, self.lookback)

    @cached_property
    def recent_panel(self) -> Panel:
        """The panel limited to the trailing window needed for the latest day's features."""
        return build_recent_panel(
            self.raw_events, self.watched, self.lookback, BASELINE_DAYS
        )

    @cached_property
    def bundle(self) -> ModelBundle:
        """The saved model bundle for the current feature spec."""
        return load_bundle(self.spark, self.folder)

    def selected(self) -> DataFrame:
        """Return the manifest entries for archives in the lookback period."""
        return select_archives(self.manifest, self.lookback)

    def events(self) -> DataFrame:
        """Return the cleaned events."""
        return clean_events(self.raw_events, self.watched, self.lookback)

    def event_stream(self) -> DataFrame:
        """Return the cleaned events as a streaming DataFrame."""
        return clean_events(self.stream("news_events"), self.watched, self.lookback)

    def scores(self) -> DataFrame:
        """Return the features and risk score for each pair and day."""
        return score(build_unlabelled_features(self.panel), self.bundle)

    def labelled_scores(self) -> DataFrame:
        """Return ``scores`` with labels. Computing the label thresholds takes an extra pass over the panel."""
        return score(compute_feature_table(self.panel), self.bundle)

    def latest_scores(self) -> DataFrame:
        """Return the features and risk score for each pair on the latest day."""
        return score(build_latest_features(self.recent_panel), self.bundle)
