"""Helpers for building small source tables and comparing results with their SQL definitions."""

import json
import math
import os
from datetime import date, datetime, timedelta, timezone
from functools import cache
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from queuelens.sources.schemas import TABLE_SCHEMAS
from queuelens.sources.tables import Warehouse
from queuelens.sql_definitions import get_sql_definition


def at(iso_string, **offset):
    """Parse `iso_string` as a UTC timestamp and add an optional `timedelta` offset."""
    return datetime.fromisoformat(iso_string).replace(tzinfo=timezone.utc) + timedelta(
        **offset
    )


def make_attraction(ride_id, wait=10, name="Ride", status="OPERATING"):
    entry = {"id": ride_id, "name": name, "entityType": "ATTRACTION", "status": status}
    return {**entry, "queue": {"STANDBY": {"waitTime": wait}}}


def make_live_response(*entries):
    return json.dumps({"liveData": entries})


@cache
def _arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table]))


class SourceFixture:
    """Initially empty source tables. Each `add` writes a Parquet file with a later mtime."""

    def __init__(self, spark, base_dir):
        self.spark = spark
        self.source = str(base_dir / "source")
        self.output = str(base_dir / "output")
        self._files = count()
        self._measurement_ids = count(1)
        for table in TABLE_SCHEMAS:
            self.add(table)

    @property
    def warehouse(self):
        return Warehouse(self.spark, self.source, self.output)

    def add(self, table, *rows):
        """Append rows given as dicts or as tuples in column order. Missing columns are null."""
        schema = _arrow_schema(table)
        records = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        file_index = next(self._files)
        path = Path(self.source, f"{table}.parquet", f"part-{file_index}.parquet")
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.Table.from_pylist(records, schema), path)
        mtime = at("2026-04-01", seconds=file_index).timestamp()
        os.utime(path, (mtime, mtime))

    def park(self, park_id, name, zone="UTC", rides=(), **config):
        """Add a park, its config (entity id `e<park_id>`) and its (id, name, tier) rides."""
        self.add("parks", (park_id, name, "Norland", "Europe"))
        self.add(
            "park_config",
            dict(name=name, entity_id=f"e{park_id}", timezone=zone, **config),
        )
        self.add(
            "rides",
            *(
                (ride_id, park_id, ride_name, tier, True)
                for ride_id, ride_name, tier in rides
            ),
        )

    def hours(self, park_id, day, opening_hour=9, closing_hour=18):
        row = (
            park_id,
            date.fromisoformat(day),
            at(day, hours=opening_hour),
            at(day, hours=closing_hour),
        )
        self.add("park_schedules", row)

    def measurement(self, ride_id, ts, wait, status="OPERATING", evento=""):
        return (
            next(self._measurement_ids),
            ride_id,
            ts,
            f"{ts:%A}",
            status,
            wait,
            evento,
        )

    def waits(self, ride_id, start, waits, minutes=15, **labels):
        """Append wait time measurements for a ride, spaced `minutes` apart."""
        timestamps = (at(start, minutes=minutes * step) for step in count())
        rows = [
            self.measurement(ride_id, ts, wait, **labels)
            for wait, ts in zip(waits, timestamps)
        ]
        self.add("wait_times", *rows)

    def query(self, job, **options):
        return collect_records(job(self.spark, self.source, **options))

    def run(self, job, **options):
        return self.query(job, output=self.output, **options)

    def stored(self, name):
        return collect_records(self.warehouse.replaced(name).read())


def collect_records(df):
    """Collect the rows of a DataFrame as dicts, in a deterministic order."""
    return _sort_rows(df.toArrow().to_pylist())


def select_tuples(rows, *columns):
    """Project each row onto `columns` and return the results as sorted tuples."""
    projected = _sort_rows(
        [{column: row[column] for column in columns} for row in rows]
    )
    return [tuple(row.values()) for row in projected]


def _sort_rows(rows):
    def sort_key(row):
        values = [round(v, 6) if isinstance(v, float) else v for v in row.values()]
        return [
            (v is None, str(v) if isinstance(v, list | dict) else v) for v in values
        ]

    return sorted(rows, key=sort_key)


def run_sql_definition(name, source_dir):
    """Run an SQL definition in DuckDB over the tables in `source_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLE_SCHEMAS:
            path = Path(source_dir, f"{table}.parquet")
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{file_pattern}'")
        return connection.sql(get_sql_definition(name)).to_arrow_table()


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-11)
    return actual == expected


def assert_matches_sql_definition(df, name, source_dir):
    """Assert that the columns, types and rows of `df` match the SQL definition `name`."""
    actual, expected = df.toArrow(), run_sql_definition(name, source_dir)
    assert actual.schema.names == expected.schema.names
    assert [field.type.id for field in actual.schema] == [
        field.type.id for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (column, "ascending") for column in _columns_with_floats_last(actual.schema)
    ]
    actual, expected = actual.cast(expected.schema).sort_by(
        sort_keys
    ), expected.sort_by(sort_keys)
    for column in actual.schema.names:
        if not actual[column].equals(expected[column]):
            pairs = zip(actual[column].to_pylist(), expected[column].to_pylist())
            for row_index, pair in enumerate(pairs):
                assert _values_match(*pair), (
                    column,
                    *pair,
                    actual.slice(row_index, 1).to_pylist(),
                )


def _columns_with_floats_last(schema):
    return sorted(
        schema.names, key=lambda name: pa.types.is_floating(schema.field(name).type)
    )
