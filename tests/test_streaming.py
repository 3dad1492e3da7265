"""Tests that final stream state is independent of arrival order, batching and restarts."""

import csv
import json
import random
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from queuelens.plans.ingest.tier_sheet import apply_tier_sheet
from queuelens.sources.schemas import TABLE_SCHEMAS
from queuelens.sources.stored import AppendTable
from queuelens.streaming.live import (
    stream_collection_summary,
    stream_open_hours_gate,
    stream_poll_throttle,
)
from queuelens.streaming.monitor import monitor_collector
from queuelens.streaming.registry import register_rides
from queuelens.streaming.standalone import run_collector
from tests.support import make_live_response, at, make_attraction, select_tuples

DAY = "2026-04-01"


@pytest.fixture
def scrambled(world, small_tables):
    """Shuffle the small tables, duplicate some polls and split streamed tables into three files."""
    rng = random.Random(5)
    for table in TABLE_SCHEMAS:
        rows = pq.read_table(Path(small_tables, f"{table}.parquet")).to_pylist()
        if table == "live_polls":
            rows += rng.sample(rows, 60)
        rng.shuffle(rows)
        num_files = 3 if table in ("live_polls", "wait_times") else 1
        for file_index in range(num_files):
            world.add(table, *rows[file_index::num_files])
    return world


@pytest.fixture
def park(world):
    world.park(1, "Park", rides=[("a", "Comet", 1)])
    world.hours(1, DAY, 9, 12)
    return world


@pytest.fixture
def stop_once_after_each_table(monkeypatch):
    """Make a job fail right after its first write to each table."""
    written_paths = set()
    original_save = AppendTable.save

    def save_then_fail_once(table, *args):
        path = original_save(table, *args)
        if table.path not in written_paths:
            written_paths.add(table.path)
            raise InterruptedError(table.path)
        return path

    monkeypatch.setattr(AppendTable, "save", save_then_fail_once)


def run_until_done(world, job, **options):
    for num_restarts in count():
        try:
            result = job(world.spark, world.source, output=world.output, **options)
        except (InterruptedError, StreamingQueryException) as error:
            assert "InterruptedError" in f"{error!r} {error}"
        else:
            assert num_restarts
            return result


def make_poll(poll_id, time, *entries):
    return (
        poll_id,
        "e1",
        at(f"{DAY} {time}"),
        make_live_response(*entries or [make_attraction("a", poll_id)]),
    )


def test_late_arriving_earlier_poll_renames_new_ride_and_preserves_tier(park):
    park.add(
        "live_polls",
        make_poll(
            2, "10:00", make_attraction("n", name="Second"), make_attraction("a")
        ),
    )
    park.run(register_rides)
    park.add("tier_sheet", ("Park", "Second", 2))
    park.run(apply_tier_sheet)
    park.add("live_polls", make_poll(1, "09:00", make_attraction("n", name="First")))
    park.add("live_polls", make_poll(3, "11:00", make_attraction("n", name="Third")))
    rides = park.run(register_rides, files_per_batch=1)
    assert select_tuples(rides, "ride_name", "tier") == [("Comet", 1), ("First", 2)]
    assert not any(ride["inserted"] for ride in rides)


def test_open_hours_gate_reloads_schedules_between_batches(world, monkeypatch):
    world.park(1, "Park")
    world.add("live_polls", make_poll(1, "10:00"))
    world.add("live_polls", make_poll(2, "10:10"))
    original_save = AppendTable.save

    def save_then_add_schedule(table, df, label):
        path = original_save(table, df, label)
        if table.read().count() == 1:
            world.hours(1, DAY)
        return path

    monkeypatch.setattr(AppendTable, "save", save_then_add_schedule)
    verdicts = world.run(stream_open_hours_gate, files_per_batch=1)
    assert select_tuples(verdicts, "poll_id", "verdict") == [
        (1, "no_schedule"),
        (2, "open"),
    ]


def make_schedule_fetch(fetch_id, time, opening_time, closing_time):
    hours = {
        "openingTime": f"{DAY}T{opening_time}:00Z",
        "closingTime": f"{DAY}T{closing_time}:00Z",
    }
    body = json.dumps({"schedule": [{"date": DAY, "type": "OPERATING", **hours}]})
    return (fetch_id, "e1", at(f"{DAY} {time}"), body)
