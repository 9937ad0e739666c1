"""Test that every query with a reference SQL implementation returns the same result as that SQL."""

from datetime import date

import pytest

from pairsignal.operators import live
from pairsignal.plans import sql
from pairsignal.plans.catalog import QUERIES
from pairsignal.plans.dataset import Dataset
from tests import sample_data
from tests.support import assert_same_table, run_named_sql

QUERIES_WITH_SQL = [name for name in QUERIES if name in sql.names()]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_data(spark, awkward_dir, name):
    expected = run_named_sql(awkward_dir, name)
    assert expected.num_rows
    assert_same_table(QUERIES[name](spark, awkward_dir), expected)


@pytest.mark.parametrize(
    "name",
    ["clean_events", "build_feature_table", "score_history", "publish_watchlist"],
)
def test_matches_sql_on_supplied_tables(spark, supplied_dir, name):
    assert_same_table(
        QUERIES[name](spark, supplied_dir), run_named_sql(supplied_dir, name)
    )


@pytest.mark.parametrize(
    "name",
    [
        "build_feature_table",
        "label_thresholds",
        "label_sensitivity",
        "purged_time_folds",
        "publish_watchlist",
        "tier_transitions",
        "alert_threshold_sweep",
        "compare_saved_models",
        "stream_matured_labels",
        "roll_event_window",
        "feature_drift",
        "alert_evidence",
        "replay_live_alerts",
        "saved_model_fold_auc",
    ],
)
def test_matches_sql_with_no_events(spark, empty_dir, name):
    assert_same_table(QUERIES[name](spark, empty_dir), run_named_sql(empty_dir, name))


@pytest.mark.parametrize(
    ("name", "last_day"),
    [
        ("class_balance", "20240308"),
        ("class_balance", "20240309"),
        ("publish_watchlist", "20240304"),
    ],
)
def test_matches_sql_on_short_history(spark, tmp_path, name, last_day):
    tables = sample_data.make_edge_case_tables()
    tables["news_events"] = [
        row for row in tables["news_events"] if (row["event_date"] or "") <= last_day
    ]
    data_dir = sample_data.write_tables(tmp_path, tables)
    assert_same_table(QUERIES[name](spark, data_dir), run_named_sql(data_dir, name))


@pytest.mark.parametrize("name", ["quarantine_events", "actor_exposure"])
def test_matches_sql_with_empty_watched_actor_code(spark, tmp_path, name):
    tables = sample_data.make_edge_case_tables()
    tables["watched_actors"].append({"actor": ""})
    data_dir = sample_data.write_tables(tmp_path, tables)
    assert_same_table(QUERIES[name](spark, data_dir), run_named_sql(data_dir, name))


@pytest.mark.parametrize(
    "name",
    [
        "clean_events",
        "quarantine_events",
        "threshold_history",
        "export_feature_csv",
        "threat_tiers",
        "alert_evidence",
    ],
)
def test_matches_sql_with_broadcast_disabled_and_many_partitions(
    spark, awkward_dir, settings, many_partitions, name
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.pairsignal.broadcastLimitBytes": "0",
        }
    )
    assert_same_table(
        QUERIES[name](spark, awkward_dir), run_named_sql(awkward_dir, name)
    )


@pytest.mark.parametrize("name", ["actor_exposure", "alert_clusters"])
def test_matches_sql_with_pair_id_collisions(spark, tmp_path, name):
    tables = sample_data.make_edge_case_tables()
    pairs = [("AAA-B", "B"), ("X", "X-Y-Z"), ("X-X", "Y-Z"), ("X-X-Y", "Z")]
    tables["watched_actors"] += [{"actor": actor} for pair in pairs for actor in pair]
    tables["news_events"] += [
        sample_data.make_event(-9 - i, date(2024, 4, 2), *pair)
        for i, pair in enumerate(pairs)
    ]
    data_dir = sample_data.write_tables(tmp_path, tables)
    assert_same_table(QUERIES[name](spark, data_dir), run_named_sql(data_dir, name))


def test_point_in_time_features_match_sql(spark, awkward_dir):
    data = Dataset(spark, awkward_dir)
    expected = run_named_sql(awkward_dir, "live_features")
    features_df = live.live_features(
        live.build_bitemporal_panel(data.raw_events, data.watched, data.lookback)
    )
    assert_same_table(
        features_df.filter("is_known").select(*expected.column_names), expected
    )


@pytest.mark.parametrize("broadcast_limit", ["0", "1000000"])
def test_mention_overflow_is_clamped_without_affecting_thresholds(
    spark, tmp_path, settings, broadcast_limit
):
    max_long = 2**63 - 1
    tables = sample_data.make_edge_case_tables()
    cases = {
        1: ([max_long, 1], max_long),
        2: ([-max_long, -max_long], -max_long - 1),
        3: ([max_long, max_long, -max_long, -5], max_long - 5),
    }
    tables["news_events"] += [
        sample_data.make_event(
            -100 * day - i, date(2024, 4, day), "NEW", actor2, mentions=str(value)
        )
        for actor2 in ("SILENT", "UNWATCHED")
        for day, (values, _) in cases.items()
        for i, value in enumerate(values, 10 * len(actor2))
    ]
    data_dir = sample_data.write_tables(tmp_path, tables)
    settings({"spark.pairsignal.broadcastLimitBytes": broadcast_limit})
    rollup = (
        QUERIES["daily_pair_rollup"](spark, data_dir)
        .filter("pair_id = 'NEW-SILENT'")
        .collect()
    )
    assert {row.event_date.day: row.n_mentions for row in rollup} == {
        day: total for day, (_, total) in cases.items()
    }
    assert_same_table(
        QUERIES["label_thresholds"](spark, data_dir),
        run_named_sql(data_dir, "label_thresholds"),
    )
