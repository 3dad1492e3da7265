"""Tests for stored tables, the checkpoint directory, and text and JDBC sources."""

import shutil
from datetime import date, timedelta
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from queuelens.session import materialize, run_concurrently, get_checkpoint_dir
from queuelens.sources import filesystem, stored
from queuelens.sources.jdbc import DatabaseTables
from tests.support import at, select_tuples, collect_records

SCHEMA = "key string, value int, day date"
MONDAY = date(2026, 3, 2)
TUESDAY = date(2026, 3, 3)


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(list(values), SCHEMA)


def read_key_values(table):
    return select_tuples(collect_records(table.read()), "key", "value")


def test_labelled_write_is_idempotent(world, rows):
    table = world.warehouse.appended("t", SCHEMA, by="day")
    assert read_key_values(table) == []
    table.save(rows(("a", 1, MONDAY)), "batch-1")
    table.save(rows(("b", 2, MONDAY)), "batch-11")
    replayed_df = table.write(rows(("c", 3, MONDAY)), "batch-1")
    assert select_tuples(collect_records(replayed_df), "key") == [("a",)]
    assert read_key_values(table) == [("a", 1), ("b", 2)]


def test_failed_write_leaves_table_unchanged(world, rows):
    table = world.warehouse.replaced("t")
    table.save(rows(("a", 1, MONDAY)))
    with pytest.raises(PySparkException):
        table.save(
            rows(("b", 0, MONDAY)).withColumn("value", 1 % F.col("value")), "again"
        )
    assert read_key_values(table) == [("a", 1)]
    table.save(rows(("c", 3, MONDAY)), "again")
    assert read_key_values(table) == [("c", 3)]


def test_partition_overwrite_preserves_other_partitions(world, rows):
    table = world.warehouse.replaced_by("t", "day")
    table.save(rows(("a", 1, MONDAY), ("b", 2, TUESDAY)))
    superseded_path = table.save(rows(("c", 3, TUESDAY)))
    table.save(rows(("d", 4, TUESDAY)))
    assert read_key_values(table) == [("a", 1), ("d", 4)]
    assert [Path(path).name for path in table.expired()] == [Path(superseded_path).name]


def test_upsert_keeps_latest_row_per_key(world, rows):
    table = world.warehouse.keyed("t", SCHEMA, ["key"], by="day")
    table.save(rows(("a", 1, MONDAY), ("b", 2, TUESDAY)))
    snapshot_df = table.read()
    table.save(rows(("a", 5, MONDAY)))
    assert read_key_values(table) == [("a", 5), ("b", 2)]
    assert select_tuples(collect_records(snapshot_df), "key", "value") == [
        ("a", 1),
        ("b", 2),
    ]


def test_compaction_preserves_rows_and_labels(world, rows, monkeypatch):
    monkeypatch.setattr(stored, "MOST_REVISIONS", 4)
    append_table = world.warehouse.appended("log", SCHEMA)
    upsert_table = world.warehouse.keyed("latest", SCHEMA, ["key"])
    for table in (append_table, upsert_table):
        for value, key in enumerate("aabbcb"):
            table.save(rows((key, value, MONDAY)), f"batch-{value}")
        table.save(rows(("z", 9, MONDAY)), "batch-0")
        assert len(table.revisions()) == len(table.expired()) == 4
    assert read_key_values(append_table) == [
        ("a", 0),
        ("a", 1),
        ("b", 2),
        ("b", 3),
        ("b", 5),
        ("c", 4),
    ]
    assert read_key_values(upsert_table) == [("a", 1), ("b", 5), ("c", 4)]


def test_concurrent_appends_preserve_all_rows(world, rows):
    def append_row(value):
        world.warehouse.appended("t", SCHEMA).save(rows(("a", value, MONDAY)))

    run_concurrently(world.spark, *(partial(append_row, value) for value in range(4)))
    assert read_key_values(world.warehouse.appended("t")) == [
        ("a", value) for value in range(4)
    ]


def test_new_row_detection_prunes_date_partitions(world, rows, capsys):
    table = world.warehouse.appended("t", SCHEMA, by="day")
    table.save(rows((None, 1, MONDAY), ("a", None, MONDAY), ("b", 2, TUESDAY)))
    new_df = table.unseen(rows((None, 1, MONDAY), ("", 1, MONDAY)), ["key", "value"])
    assert select_tuples(collect_records(new_df), "key", "value") == [("", 1)]
    new_df.explain("formatted")
    assert "= 2026-03-02)]" in capsys.readouterr().out.split("PartitionFilters")[1]


def test_empty_write_creates_no_revision(world, rows):
    for table in (
        world.warehouse.appended("a", SCHEMA),
        world.warehouse.appended("b", SCHEMA, "day"),
    ):
        assert table.save(rows(), "batch-1") is None
        assert list(Path(table.path).iterdir()) == []


def test_batch_cost_is_independent_of_revision_count(world, monkeypatch):
    table = world.warehouse.changes("wait_times")
    batch_df = world.spark.createDataFrame(
        [("a", MONDAY)], "ride_id string, local_date date"
    )
    world.warehouse.add_measurements(
        batch_df.withColumn("local_date", F.lit(TUESDAY)), ["ride_id"]
    )
    template_path = Path(table.latest())
    sc = world.spark.sparkContext
    listed_revisions = []

    def add_revisions(revision_numbers):
        for number in revision_numbers:
            name = f"revision={number:09d}-0"
            day = TUESDAY + timedelta(days=number // 288)
            shutil.copytree(template_path, template_path.with_name(name))
            for key in (f"local_date={day}", f"numbers/{number // 100:07d}"):
                Path(table.path, "_index", key).mkdir(exist_ok=True)
                Path(table.path, "_index", key, name).touch()

    def spy_on_listing(list_fn):
        def wrapper(*args):
            names = list_fn(*args)
            listed_revisions.extend(name for name in names if "revision=" in name)
            return names

        return wrapper

    def measure_batch_cost(day):
        listed_revisions.clear()
        sc.setLocalProperty("spark.jobGroup.id", str(day))
        world.warehouse.add_measurements(
            batch_df.withColumn("local_date", F.lit(day)), ["ride_id"]
        )
        assert world.warehouse.added_measurements([day]).count() == 1
        sc.setLocalProperty("spark.jobGroup.id", None)
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        return len(sc.statusTracker().getJobIdsForGroup(str(day))), len(
            listed_revisions
        )

    monkeypatch.setattr(stored, "names_in", spy_on_listing(filesystem.names_in))
    monkeypatch.setattr(stored, "glob", spy_on_listing(filesystem.glob))
    add_revisions(range(100, 110))
    baseline_cost = measure_batch_cost(MONDAY)
    add_revisions(range(111, 2110))
    assert measure_batch_cost(MONDAY - timedelta(days=1)) == baseline_cost


def test_read_dates_includes_rows_from_multi_date_backfill(world, rows):
    table = world.warehouse.appended("t", SCHEMA, by="day")
    table.save(
        rows(
            *(
                ("a", days_ago, TUESDAY - timedelta(days=days_ago))
                for days_ago in range(12)
            )
        )
    )
    table.save(rows(("b", 0, MONDAY)))
    assert select_tuples(
        collect_records(table.read_dates([MONDAY])), "key", "value"
    ) == [("a", 1), ("b", 0)]


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    (path,) = materialize(spark.range(1, numPartitions=1)).inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path


def test_checkpoint_dir_is_required_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=sc, conf={}))


def test_jdbc_read_partitions_by_id_range_and_applies_declared_schema(
    spark, monkeypatch
):
    calls = []
    responses = [
        spark.createDataFrame([(3, 90)], "low int, high int"),
        spark.createDataFrame(
            [(3, MONDAY, "Norland", "Kite Day")],
            "holiday_id int, date date, country string, holiday_name string",
        ),
    ]

    def fake_jdbc(_, *args, **kwargs):
        calls.append(args)
        return responses[len(calls) - 1]

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    holidays_df = DatabaseTables(spark, "", "jdbc:none", {}, connections=4).read(
        "holidays"
    )
    assert calls[1] == ("jdbc:none", "holidays", "holiday_id", 3, 90, 4)
    assert holidays_df.dtypes[:2] == [
        ("holiday_id", "bigint"),
        ("holiday_date", "date"),
    ]


def test_jdbc_appends_are_batched(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(DataFrameWriter, "jdbc", lambda _, *args: calls.append(args))
    DatabaseTables(spark, "", "jdbc:none", {}, connections=2).append(
        "parks", spark.range(1)
    )
    assert calls == [
        ("jdbc:none", "parks", "append", {"batchsize": "1000", "numPartitions": "2"})
    ]
