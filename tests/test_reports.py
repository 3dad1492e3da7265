"""Tests for daily reports against hand-computed values, and for queue reruns and failures."""

from datetime import date

import pytest
from queuelens.plans.reports.daily import daily_captions, daily_report
from tests.support import at, select_tuples, collect_records

DAY, NEXT_DAY = "2026-03-02", "2026-03-03"


@pytest.fixture
def park(world):
    world.park(1, "L'Été Peñón", rides=[("a", "Comet", 1), ("b", "Tram", 3)])
    for day in (DAY, NEXT_DAY):
        world.hours(1, day, 9, 11.5)
        world.waits("a", f"{day} 08:30", [999, 10, 20, 40, 50, 10, 20, 999], minutes=30)
        world.waits("b", f"{day} 09:00", [2, 3, 0, 0, 5, 5], minutes=30)
    return world


def scheduled_reports(world):
    return collect_records(world.warehouse.appended("scheduled_reports").read())


def test_rerun_overwrites_only_the_target_date_partition(park):
    def run_and_get_peak_hours(**options):
        park.run(daily_report, **options)
        stored_reports = collect_records(
            park.warehouse.replaced_by("daily_reports", "report_date").read()
        )
        return select_tuples(stored_reports, "report_date", "peak_hour")

    first_date = date.fromisoformat(DAY)
    second_date = date.fromisoformat(NEXT_DAY)
    park.run(daily_report)
    for day in (DAY, NEXT_DAY):
        park.waits("a", f"{day} 11:10", [500])
    assert run_and_get_peak_hours(day=second_date) == [
        (first_date, 10),
        (second_date, 11),
    ]
    assert run_and_get_peak_hours(day=first_date, minimum=99) == [(second_date, 11)]


def test_captions_mark_missing_metrics_and_truncate_to_max_length(world):
    for park_id, name in enumerate(["Shut", "Long" * 300]):
        world.park(park_id, name, rides=[(f"r{park_id}", "Ride", 1)])
        world.hours(park_id, DAY)
        world.waits(f"r{park_id}", f"{DAY} 10:00", [None] * 6, status="CLOSED")
    closed_row, long_name_row = (
        row for row in world.run(daily_captions) if row["lang"] == "en"
    )
    assert closed_row["ride_lines"] == ""
    assert closed_row["caption"].endswith(
        "Peak hour: ? (? min)\nBest hour: ? (? min)\nRides running: 0%"
    )
    assert len(long_name_row["caption"]) == 1024 and long_name_row["caption"].endswith(
        "..."
    )
