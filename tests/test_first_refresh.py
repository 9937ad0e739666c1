"""Test the initial refresh of an empty feature store."""

from datetime import date
from unittest import mock

from pairsignal.jobs import features
from pairsignal.plans.dataset import DEFAULT_LOOKBACK, Dataset
from tests import sample_data
from tests.support import assert_same_rows, make_df, run_named_sql

NO_CHANGES = dict.fromkeys(("weeks_written", *features.CHANGE_KINDS, "expired"), 0)


def test_initial_refresh_writes_features_without_staging_copy(
    spark, awkward_dir, tmp_path
):
    data = Dataset(spark, awkward_dir)
    expected = run_named_sql(awkward_dir, "build_feature_table").to_pylist()
    with mock.patch.object(
        features, "write_measured", wraps=features.write_measured
    ) as write_spy:
        result = features.refresh_feature_table(
            spark, data.raw_events, data.watched, DEFAULT_LOOKBACK, str(tmp_path)
        )
    assert_same_rows(
        result.table, [{**row, "change_kind": "inserted"} for row in expected]
    )
    weeks = {row["event_date"].isocalendar()[:2] for row in expected}
    assert result.report == NO_CHANGES | {
        "weeks_written": len(weeks),
        "inserted": len(expected),
    }
    assert not write_spy.called


def test_initial_refresh_without_valid_events_inserts_nothing(spark, tmp_path):
    for rows in (
        [],
        [sample_data.make_event(1, date(2024, 5, 1), None, None, tone=None)] * 2,
    ):
        events_df = make_df(spark, "news_events", rows)
        store_path = f"{tmp_path}/{len(rows)}"
        result = features.refresh_feature_table(
            spark, events_df, ["AAA", "CCC"], DEFAULT_LOOKBACK, store_path
        )
        assert result.report == NO_CHANGES and result.table.isEmpty()
