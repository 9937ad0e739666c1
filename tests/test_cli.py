"""End-to-end CLI tests in which each pipeline stage reads the previous stage's output."""

import json
import shlex

import pytest

from pairsignal.cli import main
from pairsignal.cli.commands import COMMANDS
from tests.support import assert_same_rows, run_named_sql, crash_at_commit


@pytest.fixture
def run(spark, awkward_dir, tmp_path, capsys):
    """Provide a CLI runner that expands placeholders, checks the exit code and returns stdout (stderr on failure)."""
    placeholders = {
        "out": tmp_path,
        "data": awkward_dir,
        "feed": f"--manifest {awkward_dir}/feed_manifest.parquet --archives {awkward_dir}/feed_archives.parquet",
        "scope": f"--watched {awkward_dir}/watched_actors.parquet --run-date 2024-06-29",
    }

    def run_command(command: str, status: int = 0) -> str:
        assert main(shlex.split(command.format(**placeholders))) == status
        captured = capsys.readouterr()
        return captured.err if status else captured.out

    return run_command


def report(stdout: str) -> dict:
    return json.loads(stdout.splitlines()[-1])


def test_individual_stages_match_full_pipeline_resumed_after_crash(
    spark, run, tmp_path
):
    collect_report = report(run("collect {feed} {scope} --output {out}/events"))
    features_report = report(
        run("features --events {out}/events {scope} --output {out}/features")
    )
    run("export --features {out}/features --output {out}/csv")
    train_report = report(
        run("train --features {out}/csv --trees 3 --bundle {out}/model")
    )
    watchlist_report = report(
        run(
            "watchlist --features {out}/features --bundle {out}/model --output {out}/list"
        )
    )
    assert "running_margin" in run(
        "explain --features {out}/features --bundle {out}/model --pair AAA-CCC"
    )
    assert (
        train_report["n_rows"] == features_report["n_labelled"]
        and len(train_report["fold_aucs"]) == 5
    )

    pipeline_command = "run {feed} {scope} --trees 3 --store {out}/whole"
    with crash_at_commit(2, is_finished=True), pytest.raises(InterruptedError):
        run(pipeline_command)
    files_before_restart = set((tmp_path / "whole").rglob("*"))
    stage_reports = report(run(pipeline_command))
    assert files_before_restart < set((tmp_path / "whole").rglob("*"))
    assert (stage_reports["collect"], stage_reports["features"]) == (
        collect_report,
        features_report,
    )

    ranking = (
        spark.read.parquet(f"{tmp_path}/whole/2024-01-01_2024-06-29/ranking")
        .orderBy("risk_rank")
        .collect()
    )
    assert ranking == sorted(ranking, key=lambda row: (-row.risk, row.pair_id))
    assert [row.risk_rank for row in ranking] == list(
        range(1, watchlist_report["n_pairs"] + 1)
    )
    assert (ranking[0].pair_id, ranking[0].risk) == (
        watchlist_report["top_pair"],
        pytest.approx(watchlist_report["top_risk"]),
    )


def test_features_and_label_stream_use_frozen_thresholds(run):
    event_args = "--events {data}/news_events.parquet {scope}"
    freeze_report = report(
        run(f"freeze {event_args} --through 2024-03-31 --output {{out}}/frozen")
    )
    features_report = report(
        run(
            f"features {event_args} --thresholds {{out}}/frozen --output {{out}}/features"
        )
    )
    assert (features_report["alpha"], features_report["v_critical"]) == (
        freeze_report["alpha"],
        freeze_report["v_critical"],
    )
    run(
        f"stream-labels {event_args} --thresholds {{out}}/frozen --store {{out}}/labels"
    )
    assert "future_volume" in run("result stream-labels --store {out}/labels")


def test_named_query_writes_result_to_parquet(spark, run, awkward_dir, tmp_path):
    run(
        "query select_archives --data-dir {data} --run-date 2024-06-29 --output {out}/result"
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"),
        run_named_sql(awkward_dir, "select_archives"),
    )


@pytest.mark.parametrize(
    ("line", "missing"),
    [
        ("features --events {out}/none --output {out}/result", "the raw events"),
        ("train --features {out}/none --bundle {out}/result", "the feature table"),
        (
            "stream-risk --events {data}/news_events.parquet --bundle {out} --store {out}/result",
            "the model's",
        ),
    ],
)
def test_missing_input_reports_error_and_writes_no_output(run, tmp_path, line, missing):
    assert f"Can't find {missing}" in run(line, status=1)
    assert not (tmp_path / "result").exists()


def test_every_command_has_help(capsys):
    for name in COMMANDS:
        with pytest.raises(SystemExit, match="0"):
            main([name, "--help"])
        assert name in capsys.readouterr().out
