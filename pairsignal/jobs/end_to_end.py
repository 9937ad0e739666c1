"""Run all four pipeline stages in order, from the feed archives to the latest risk ranking."""

from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from pairsignal.functions.checksums import checksum
from pairsignal.jobs.collect import collect_events
from pairsignal.jobs.features import build_feature_table
from pairsignal.jobs.outcome import JobResult, finish_job, log
from pairsignal.jobs.publish import RANKING_SCHEMA, publish_ranking
from pairsignal.jobs.train import fit_final_model
from pairsignal.model.training import Boosting
from pairsignal.settings import Lookback
from pairsignal.sources import files, journal
from pairsignal.sources.archives import FIELD_POSITIONS, FieldPositions, read_archives
from pairsignal.sources.events import (
    ActorSource,
    read_watched,
    compute_watched_checksum,
)
from pairsignal.sources.manifest import is_recent_file, read_manifest, select_archives
from pairsignal.sources.parquet import Source, read_table

Report = dict[str, Any]


def run_all_stages(
    spark: SparkSession,
    manifest: Source,
    archives: Source,
    watched: ActorSource,
    lookback: Lookback,
    work_dir: str,
    boosting: Boosting = Boosting(),
    positions: FieldPositions = FIELD_POSITIONS,
) -> JobResult:
    """Collect events, build features, train the model and rank pairs. The ranking is empty if no day is labelled yet.

    Each stage writes its output to a directory named after the lookback period, where the next stage reads it.
    A completed stage records a fingerprint of its inputs. A rerun skips the stage only if the fingerprint is
    unchanged; otherwise the stage and all downstream stages run again.
    """
    run_dir = f"{work_dir}/{lookback.cutoff}_{lookback.run_date}"
    events_path, features_path, model_path, ranking_path = (
        f"{run_dir}/{name}" for name in ("events", "features", "model", "ranking")
    )
    reports, upstream_versions = {}, []

    def run_stage(
        name: str, output: str, stage_fn: Callable[[], Report], *inputs: Any
    ) -> Report:
        entry = _run_stage_if_needed(
            spark,
            f"{run_dir}/finished/{name}",
            repr((upstream_versions, inputs)),
            output,
            stage_fn,
        )
        upstream_versions.append(entry["version"])
        reports[name] = entry["report"]
        return reports[name]

    def run_collection() -> Report:
        status_path = f"{run_dir}/archive_status"
        return collect_events(
            spark,
            manifest,
            archives,
            watched,
            lookback,
            events_path,
            positions,
            status_path,
        ).report

    def build_features() -> Report:
        return build_feature_table(
            spark, events_path, watched, lookback, features_path
        ).report

    def train_model() -> Report:
        bundle = fit_final_model(
            spark, features_path, model_path, boosting=boosting, is_stored=True
        )
        return {"n_trees": len(bundle.forest.trees)}

    checksums = _feed_checksums(
        spark, manifest, archives, lookback
    ), compute_watched_checksum(read_watched(spark, watched))
    collect_report = run_stage(
        "collect",
        events_path,
        run_collection,
        checksums,
        lookback,
        sorted(positions.items()),
    )
    if (
        not collect_report["events_kept"]
        or not run_stage("features", features_path, build_features)["n_labelled"]
    ):
        log.warning("No day has a label yet, so there is no model to rank with.")
        return finish_job(
            "all stages", spark.createDataFrame([], RANKING_SCHEMA), **reports
        )
    run_stage("train", model_path, train_model, boosting)
    run_stage(
        "rank",
        ranking_path,
        lambda: publish_ranking(spark, features_path, model_path, ranking_path).report,
    )
    return finish_job(
        "all stages",
        read_table(spark, ranking_path, RANKING_SCHEMA, "the ranking"),
        **reports,
    )


def _feed_checksums(
    spark: SparkSession, manifest: Source, archives: Source, lookback: Lookback
) -> list[str | None]:
    """Checksum the period's manifest entries and responses. Bodies aren't read: a new body implies a new fetch time."""
    manifest_checksum_df = select_archives(
        read_manifest(spark, manifest), lookback
    ).agg(checksum("url"))
    recent_archives_df = read_archives(spark, archives).filter(is_recent_file(lookback))
    return [
        df.first()[0]
        for df in (
            manifest_checksum_df,
            recent_archives_df.agg(checksum("url", "fetched_at", "http_status")),
        )
    ]


def _run_stage_if_needed(
    spark: SparkSession,
    journal_path: str,
    fingerprint: str,
    output: str,
    stage_fn: Callable[[], Report],
) -> Report:
    """Run a stage unless it completed with the same inputs and its output exists. Return the latest journal entry."""
    latest_entry = journal.read_latest_entry(spark, journal_path)
    if (
        latest_entry
        and latest_entry["made_from"] == fingerprint
        and files.exists(spark, output)
    ):
        log.info("Skipping a finished stage, see %s.", journal_path)
        return latest_entry
    if latest_entry:
        # Invalidate the entry first, so an interrupted run's output isn't mistaken for the previous result.
        latest_entry = journal.append_entry(
            spark, journal_path, after=latest_entry, made_from=None
        )
    return journal.append_entry(
        spark,
        journal_path,
        after=latest_entry,
        made_from=fingerprint,
        report=stage_fn(),
    )
