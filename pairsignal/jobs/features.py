"""Stage 2: build the table of daily features and labels from raw events."""

from dataclasses import asdict, astuple, replace
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pairsignal.designs import CURRENT_SPEC, LEGACY_SPEC, KEY, FeatureSpec
from pairsignal.functions.checksums import DELIVERY_KEY, checksum
from pairsignal.functions.clock import week_start, utc_day, utc_midnight
from pairsignal.jobs.outcome import JobResult, finish_job
from pairsignal.operators.features import (
    compute_earlier_feature_table,
    compute_feature_table,
)
from pairsignal.operators.labels import Thresholds, learn_thresholds
from pairsignal.operators.ordering import with_file_row_number
from pairsignal.operators.panel import (
    ROLLUP_SCHEMA,
    Panel,
    build_panel,
    merge_rollups,
    build_partial_rollup,
    clamp_mentions_to_bigint,
)
from pairsignal.settings import TOLERANCE, Lookback
from pairsignal.sources.editions import resolve_output_path
from pairsignal.sources.events import (
    ActorSource,
    read_events,
    read_watched,
    compute_watched_checksum,
)
from pairsignal.sources.feature_tables import (
    read_features,
    read_features_csv,
    write_features,
    write_features_csv,
)
from pairsignal.sources.parquet import Source, read_table, write_measured, write_table
from pairsignal.sources.scratch import create_scratch_path, short_lived_scratch
from pairsignal.sources.versioned import VersionedTable

THRESHOLDS_SCHEMA = "alpha double, v_critical double, n_rows bigint"
CHANGE_KINDS = ("inserted", "features", "label", "none")


def read_panel(
    spark: SparkSession, events: Source, watched: ActorSource, lookback: Lookback
) -> Panel:
    """Read and clean raw events, then aggregate them into a panel."""
    return build_panel(
        read_events(spark, events), read_watched(spark, watched), lookback
    )


@short_lived_scratch()
def build_feature_table(
    spark: SparkSession,
    events: Source,
    watched: ActorSource,
    lookback: Lookback,
    output: str,
    design: FeatureSpec = CURRENT_SPEC,
    thresholds: Thresholds | None = None,
) -> JobResult:
    """Replace ``output`` with the feature table, and report its size, base rate and thresholds.

    The current design learns its label's thresholds from the events, unless frozen ones are given.
    """
    if thresholds and not thresholds.n_rows:
        raise ValueError("The frozen thresholds were learned from no rows.")
    panel = read_panel(spark, events, watched, lookback)
    if design == LEGACY_SPEC:
        features_df = compute_earlier_feature_table(panel)
        threshold_metrics = {}
    else:
        thresholds = thresholds or learn_thresholds(panel)
        features_df = compute_feature_table(panel, thresholds)
        threshold_metrics = {
            "alpha": thresholds.alpha,
            "v_critical": thresholds.v_critical,
        }
    observation = Observation()
    metric_exprs = map(
        F.expr,
        (
            "count(*) AS n_rows",
            "count(label) AS n_labelled",
            "avg(label) * 100 AS base_rate_pct",
        ),
    )
    last_day = panel.calendar.last if panel.calendar.n_days else None
    stored_df = write_features(
        features_df.observe(observation, *metric_exprs), output, last_day
    )
    return finish_job("features", stored_df, **threshold_metrics, **observation.get)


def export_features(
    spark: SparkSession,
    features: Source,
    output: str,
    design: FeatureSpec = CURRENT_SPEC,
) -> JobResult:
    """Export a feature table as CSV sorted by date, then read it back with rows numbered in file order."""
    write_features_csv(
        read_features(spark, features, design).select(*design.columns), output
    )
    numbered_df = with_file_row_number(
        read_features_csv(spark, output, design), "row_no"
    )
    return finish_job(
        "export",
        numbered_df.select("row_no", *design.columns),
        folder=resolve_output_path(spark, output),
    )


def freeze_thresholds(panel: Panel, through: date, output: str) -> JobResult:
    """Learn label thresholds from the days up to ``through`` and save them to keep historical labels stable."""
    thresholds = learn_thresholds(panel, through)
    thresholds_struct = F.struct(*map(F.lit, astuple(thresholds))).cast(
        f"struct<{THRESHOLDS_SCHEMA}>"
    )
    thresholds_df = (
        panel.active_days.sparkSession.range(1, numPartitions=1)
        .select(thresholds_struct.alias("row"))
        .select("row.*")
    )
    return finish_job(
        "freeze", write_table(thresholds_df, output), **asdict(thresholds)
    )


def load_thresholds(spark: SparkSession, path: str) -> Thresholds:
    """Load the thresholds saved by ``freeze_thresholds``."""
    return Thresholds(
        *read_table(spark, path, THRESHOLDS_SCHEMA, "the frozen thresholds").first()
    )


def refresh_feature_table(
    spark: SparkSession,
    events: Source,
    watched: ActorSource,
    lookback: Lookback,
    store: str,
) -> JobResult:
    """Incrementally refresh a stored feature table and return it with each row's ``change_kind``.

    ``events`` must contain the full history. The store keeps a rollup partitioned by publication date, and only
    days whose checksum changed are read in full, so late-arriving rows are always included. The result matches a
    full rebuild for the period: days before the cutoff expire, and all labels are recomputed because the
    thresholds change. Only weeks that changed are rewritten. The first refresh builds the table.
    """
    week = week_start(F.col("event_date")).cast("string")
    table = VersionedTable(spark, store, CURRENT_SPEC.schema, week)
    result_path = create_scratch_path(spark, "changes")
    stored_df = table.read()
    rollup_table = _refresh_rollup(
        read_events(spark, events),
        read_watched(spark, watched),
        lookback,
        f"{store}/rollup",
    )
    fingerprint = [rollup_table.version, lookback.cutoff_text, lookback.end_text]
    if table.notes.get("made_from") == fingerprint:
        return finish_job(
            "refresh",
            stored_df.withColumn("change_kind", F.lit("none")),
            weeks_written=0,
        )

    period_df = rollup_table.read().filter(
        F.col("event_date").between(lookback.cutoff, lookback.end)
    )
    with short_lived_scratch():
        panel = Panel.stored(clamp_mentions_to_bigint(merge_rollups(period_df)))
        features_df = compute_feature_table(panel)
        if not table.partitions:
            return _insert_all(table, features_df, fingerprint)
        diff_df, metrics = write_measured(
            _with_change_kind(features_df, stored_df),
            result_path,
            weeks=F.collect_set(F.when(F.expr("change_kind <> 'none'"), week)),
            **{
                kind: F.expr(f"count_if(change_kind = '{kind}')")
                for kind in (*CHANGE_KINDS, "expired")
            },
        )
    changed_weeks = metrics.pop("weeks")
    current_df = diff_df.filter("change_kind <> 'expired'")
    table.commit(
        current_df.filter(week.isin(changed_weeks)),
        drop=changed_weeks,
        made_from=fingerprint,
    )
    return finish_job(
        "refresh", current_df, weeks_written=len(changed_weeks), **metrics
    )


def _insert_all(
    table: VersionedTable, features: DataFrame, made_from: list
) -> JobResult:
    """Run the initial load into an empty table, skipping change detection since there are no rows to compare."""
    observation = Observation()
    observed_df = table.gather(features).observe(
        observation, F.expr("count(*) AS inserted")
    )
    table.commit(observed_df, is_gathered=True, made_from=made_from)
    inserted_df = table.read().withColumn("change_kind", F.lit("inserted"))
    change_counts = dict.fromkeys((*CHANGE_KINDS, "expired"), 0) | observation.get
    return finish_job(
        "refresh", inserted_df, weeks_written=len(table.partitions), **change_counts
    )


def _refresh_rollup(
    raw_df: DataFrame, watched: DataFrame, lookback: Lookback, store: str
) -> VersionedTable:
    """Sync new, changed and removed publication days. An earlier cutoff or different watched actors rebuild all days."""
    table = VersionedTable(
        raw_df.sparkSession,
        store,
        f"{ROLLUP_SCHEMA}, published_on date",
        F.col("published_on"),
    )
    publication_day = utc_day("published_at")
    source_checksums = dict(
        raw_df.groupBy(publication_day).agg(checksum(*DELIVERY_KEY)).collect()
    )
    metadata = {
        "checksums": {
            str(published_on): digest
            for published_on, digest in source_checksums.items()
        },
        "watched": compute_watched_checksum(watched),
        "cutoff": lookback.cutoff_text,
    }
    stored_metadata = table.notes
    is_reusable = (
        stored_metadata
        and stored_metadata["watched"] == metadata["watched"]
        and stored_metadata["cutoff"] <= metadata["cutoff"]
    )
    stored_checksums = stored_metadata["checksums"] if is_reusable else {}
    unchanged_days = {
        day
        for day, digest in metadata["checksums"].items()
        if stored_checksums.get(day) == digest
    }
    changed_days = sorted(metadata["checksums"].keys() - unchanged_days)
    dropped_partitions = set(table.partitions) - unchanged_days
    if changed_days or dropped_partitions:
        first_changed_day = (
            date.fromisoformat(changed_days[0]) if changed_days else date.max
        )
        changed_df = raw_df.filter(
            (F.col("published_at") >= utc_midnight(first_changed_day))
            & publication_day.cast("string").isin(changed_days)
        )
        rollup_df = build_partial_rollup(
            changed_df,
            watched,
            replace(lookback, days_ahead=None),
            published_on=publication_day,
        )
        table.commit(rollup_df, drop=dropped_partitions, **metadata)
    return table


def _with_change_kind(new_df: DataFrame, old_df: DataFrame) -> DataFrame:
    features_changed = " OR ".join(
        f"({name} <> old.{name} AND coalesce(abs(double(try_subtract({name}, old.{name}))) > {TOLERANCE}, true))"
        for name in CURRENT_SPEC.table_features
    )
    return new_df.join(
        old_df.selectExpr(*KEY, "struct(*) AS old"), list(KEY), "full"
    ).selectExpr(
        *CURRENT_SPEC.columns,
        f"""CASE WHEN n_events IS NULL THEN 'expired' WHEN old IS NULL THEN 'inserted' WHEN {features_changed} THEN 'features'
                 WHEN label <=> old.label THEN 'none' ELSE 'label' END AS change_kind""",
    )
