"""Test that estimates stay within their documented error bounds, including on inputs that exceed sketch capacity."""

from datetime import timedelta

import numpy as np
import pytest

from pairsignal.operators import sketches
from pairsignal.plans import events, labels
from tests.support import assert_same_rows, run_sql, run_named_sql


def assert_rank_within(
    estimate: float, values, quantile: float, rank_error: float
) -> None:
    values = np.asarray(values)
    assert np.sum(values < estimate - 1e-9) <= (quantile + rank_error) * len(values) + 1
    assert (
        np.sum(values <= estimate + 1e-9) >= (quantile - rank_error) * len(values) - 1
    )


def test_approx_label_thresholds_are_within_rank_error(spark, awkward_dir, empty_dir):
    baselines = run_named_sql(awkward_dir, "escalation_labels")["baseline"]
    rows = labels.approx_label_thresholds(spark, awkward_dir).collect()
    assert [row[:3] for row in rows] == [
        ("alpha", 0.5, len(baselines)),
        ("v_critical", 0.75, len(baselines)),
    ]
    for row in rows:
        assert_rank_within(row.estimate, baselines, row.fraction, 0.001)
    assert [
        row[2:] for row in labels.approx_label_thresholds(spark, empty_dir).collect()
    ] == [(0, None)] * 2


def test_approx_tone_quantiles_are_within_rank_error(spark, awkward_dir):
    tones_by_pair = (
        run_named_sql(awkward_dir, "clean_events").to_pandas().groupby("pair_id").tone
    )
    rows = events.approx_tone_quantiles(spark, awkward_dir).collect()
    assert len(rows) == tones_by_pair.ngroups
    for row in rows:
        tones = tones_by_pair.get_group(row.pair_id)
        assert (row.n_events, row.hostile_share) == (
            len(tones),
            pytest.approx(np.mean(tones <= -4)),
        )
        for name, quantile in sketches.TONE_FRACTIONS.items():
            assert_rank_within(row[name], tones, quantile, 0.01)


def test_active_pair_counts_are_exact_within_sketch_capacity(spark, awkward_dir):
    events_pdf = run_named_sql(awkward_dir, "clean_events").to_pandas()
    expected = []
    for day in set(
        run_named_sql(awkward_dir, "dense_pair_panel")["event_date"].to_pylist()
    ):
        week_pdf = events_pdf[events_pdf.event_date.between(day - timedelta(6), day)]
        expected.append(
            {
                "event_date": day,
                "n_events": len(week_pdf),
                "active_pairs": week_pdf.pair_id.nunique(),
                "conflict_pairs": week_pdf[week_pdf.is_conflict == 1].pair_id.nunique(),
                "active_actors": len({*week_pdf.actor1, *week_pdf.actor2}),
            }
        )
    assert_same_rows(events.approx_active_pairs(spark, awkward_dir), expected)


def test_high_cardinality_estimates_ignore_duplicates_and_actor_order(spark):
    events_df = spark.range(90_000).selectExpr(
        "DATE '2024-03-01' + int(id % 2) AS event_date",
        "'A' || id AS actor1",
        "'B' || id % 100 AS actor2",
        "string(id) AS pair_id",
        "0 AS is_conflict",
    )
    estimates = sorted(sketches.approx_active_pairs(events_df).collect())
    assert estimates[1][1:] == (
        90_000,
        pytest.approx(90_000, rel=0.05),
        0,
        pytest.approx(90_100, rel=0.05),
    )
    swapped_df = events_df.select(
        "event_date", "actor2", "actor1", "pair_id", "is_conflict"
    )
    estimates_with_duplicates = sorted(
        sketches.approx_active_pairs(
            swapped_df.union(events_df).repartition(3)
        ).collect()
    )
    assert [row[2:] for row in estimates_with_duplicates] == [
        row[2:] for row in estimates
    ]


def test_heavy_hitters_match_exact_counts_on_unfiltered_feed(spark, awkward_dir):
    exact_sql = """
        SELECT least(actor1, actor2) || '-' || greatest(actor1, actor2) AS pair_id, count(*) AS n_events,
               (sum(count(*)) OVER ())::BIGINT AS n_total
        FROM news_events WHERE actor1 <> '' AND actor2 <> '' AND actor1 <> actor2
        GROUP BY pair_id QUALIFY n_events >= 0.0015 * n_total"""
    assert_same_rows(
        events.approx_heavy_pairs(spark, awkward_dir), run_sql(awkward_dir, exact_sql)
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    actor2_expr = """CASE WHEN id % 3 = 0 THEN 'third' WHEN id % 1500 IN (1, 2, 4) THEN 'barely'
                      WHEN id % 1500 = 5 THEN 'too small' ELSE 'x' || id END"""
    events_df = spark.range(300_000).selectExpr(
        "'A' AS actor1", f"{actor2_expr} AS actor2"
    )
    actual = dict(
        sketches.approx_heavy_pairs(events_df).select("pair_id", "n_events").collect()
    )
    assert actual == pytest.approx({"A-third": 100_000, "A-barely": 600}, abs=150)
