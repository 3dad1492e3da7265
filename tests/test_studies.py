"""Tests for study output tables and approximate distinct counts."""

from pathlib import Path

import pytest
from queuelens.plans.studies.overview import overview_study
from queuelens.plans.studies.places import brand_summary
from queuelens.plans.studies.quality import clean_waits
from queuelens.plans.studies.sketches import approx_weekly_distincts
from queuelens.plans.studies.tiers import tier_study
from tests.support import at, run_sql_definition, select_tuples, collect_records


def test_clean_waits_reports_removed_rows(world):
    world.park(1, "No clock", None, rides=[("a", "Ride", 1)])
    world.park(2, "Every day", rides=[("b", "Ride", 1)])
    world.waits("a", "2026-03-01", [5, 99, 100, None])
    world.waits("a", "2026-03-01", [5, 10, 100])
    world.waits("b", "2026-01-01", [5] * 51, minutes=1440)
    assert len(world.run(clean_waits, limit=99)) == 53
    assert world.stored("cleaning_summary") == [
        {
            "rows_read": 56,
            "outliers_removed": 2,
            "duplicates_removed": 1,
            "rows_kept": 53,
        }
    ]
    assert select_tuples(world.stored("parks_without_timezone"), "park_name") == [
        ("No clock",)
    ]
    assert select_tuples(world.stored("sparse_parks"), "park_name", "n_days") == [
        ("No clock", 1)
    ]


def test_brand_summary_accepts_custom_period_and_brands(world):
    world.park(1, "The KITE Fields", rides=[("a", "Ride", 1)])
    world.waits("a", "2025-06-01", [10, 20, 30], minutes=1440)
    summary = world.query(
        brand_summary, as_of=at("2025-06-03"), days=2, brands={"Kites": ["kite"]}
    )
    assert select_tuples(summary, "brand", "n_rows", "mean_wait") == [("Kites", 2, 25)]


def test_approx_weekly_distincts_are_within_tolerance(spark, medium_tables):
    exact_counts = (
        run_sql_definition("exact_weekly_distincts", medium_tables)
        .sort_by("week_start")
        .to_pylist()
    )
    estimates = collect_records(approx_weekly_distincts(spark, medium_tables))
    assert select_tuples(estimates, "week_start", "n_rows") == select_tuples(
        exact_counts, "week_start", "n_rows"
    )
    for estimate, expected in zip(estimates, exact_counts):
        for metric in ("parks", "rides", "readings"):
            assert estimate[f"approx_{metric}"] == pytest.approx(
                expected[metric], rel=0.03
            )


def test_approx_weekly_distincts_ignore_row_order_and_duplicates(world):
    world.park(1, "Park", rides=[("a", "Ride", 1)])
    timestamps = [at("2026-03-02", seconds=second) for second in range(30_000)]
    world.add("wait_times", *(world.measurement("a", ts, 5) for ts in timestamps))
    (baseline,) = world.query(approx_weekly_distincts)
    world.add(
        "wait_times", *(world.measurement("a", ts, 5) for ts in reversed(timestamps))
    )
    assert world.query(approx_weekly_distincts) == [{**baseline, "n_rows": 60_000}]
