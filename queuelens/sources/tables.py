"""Access to the source tables, optionally merged with the changes that jobs have written."""

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from queuelens.operators.ranking import with_row_number
from queuelens.session import resolve_output_dir, run_concurrently
from queuelens.sources.feeds import allow_duplicate_json_keys
from queuelens.sources.filesystem import is_file, write_text_atomically, ensure_dir
from queuelens.sources.schemas import TABLE_SCHEMAS
from queuelens.sources.stored import (
    AppendTable,
    UpsertTable,
    PartitionOverwriteTable,
    OverwriteTable,
)

# Keys used to detect existing rows in the tables that jobs insert into.
NATURAL_KEYS = {
    "parks": ["park_name"],
    "rides": ["park_id", "ride_id"],
    "park_schedules": ["park_id", "schedule_date"],
    "report_queue": ["park_id", "report_date"],
}
SERIAL_ID_COLUMNS = {
    "parks": "park_id",
    "report_queue": "report_id",
    "wait_times": "measurement_id",
}
UPSERT_KEYS = {
    "rides": ["park_id", "ride_id"],
    "park_schedules": ["park_id", "schedule_date"],
    "report_queue": ["report_id"],
}

# Jobs generate ids above this offset, so the source's own ids can grow without colliding.
RESERVED_IDS = 10**15

# Lineage columns that link a stored measurement to its source poll, if any.
_MEASUREMENT_LINEAGE_SCHEMA = (
    "poll_id bigint, position int, park_id bigint, local_date date"
)


class Tables:
    """A read-only directory with one `<name>.parquet` file or directory per table."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a streaming file source."""
        allow_duplicate_json_keys(self.spark)
        reader = self.spark.readStream.schema(TABLE_SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        path = f"{self.folder}/{name}.parquet"
        if is_file(self.spark, path):
            # The file source accepts a directory or a glob pattern, but not a single file.
            path = f"{self.folder}/{{{name}.parquet}}"
        return reader.parquet(path)


class Warehouse(Tables):
    """Source tables plus an output directory that stores all changes and results.

    The source is never modified or copied: `read` merges the stored changes on read. Jobs that
    share an output directory therefore see each other's parks, rides, schedules, measurements
    and queue entries.

    If `until` is set, `read` excludes later measurements, for point-in-time analysis.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str | Tables,
        output: str | None = None,
        until: datetime | None = None,
    ):
        self.until = until
        self.source = open_tables(spark, source)
        super().__init__(spark, self.source.folder)
        self.output = resolve_output_dir(spark, output)

    def appended(
        self, name: str, schema: StructType | str | None = None, by: str | None = None
    ) -> AppendTable:
        """Return an append-only output table, optionally partitioned by the column `by`."""
        return AppendTable(self.spark, f"{self.output}/{name}", schema, by)

    def replaced(self, name: str, by: str | None = None) -> OverwriteTable:
        """Return an output table that each run overwrites in full."""
        return OverwriteTable(self.spark, f"{self.output}/{name}", partition_by=by)

    def replaced_by(self, name: str, partition_by: str) -> PartitionOverwriteTable:
        """Return an output table in which each run overwrites only the partitions it writes."""
        return PartitionOverwriteTable(
            self.spark, f"{self.output}/{name}", partition_by=partition_by
        )

    def keyed(
        self, name: str, schema: str | None, key: Sequence[str], by: str | None = None
    ) -> UpsertTable:
        """Return an output table that is upserted by `key`."""
        return UpsertTable(self.spark, f"{self.output}/{name}", schema, key, by)

    def publish(
        self, builders: Mapping[str, Callable[[], DataFrame]]
    ) -> dict[str, OverwriteTable]:
        """Build and overwrite several output tables concurrently, and return them by name."""
        tables = {name: self.replaced(name) for name in builders}

        def write_table(name: str) -> None:
            tables[name].save(builders[name]())

        run_concurrently(self.spark, *(partial(write_table, name) for name in builders))
        return tables

    def changes(self, name: str) -> AppendTable:
        """Return the change table with the rows that jobs inserted or updated in a source table."""
        schema = TABLE_SCHEMAS[name]
        if name in UPSERT_KEYS:
            return self.keyed(name, schema, UPSERT_KEYS[name])
        if name == "wait_times":
            return self.appended(
                name, f"{schema}, {_MEASUREMENT_LINEAGE_SCHEMA}", by="local_date"
            )
        return self.appended(name, schema)

    def withdrawals(self) -> AppendTable:
        """Return the tombstone table for soft-deleted measurements."""
        schema = self.changes("wait_times").schema
        return self.appended("withdrawn_measurements", schema, by="local_date")

    def added_measurements(
        self, local_dates: Sequence[date] | None = None
    ) -> DataFrame:
        """Return the measurements that jobs inserted and have not deleted, with their lineage."""
        inserted, tombstones = (
            table.read() if local_dates is None else table.read_dates(local_dates)
            for table in (self.changes("wait_times"), self.withdrawals())
        )
        return inserted.join(tombstones, "measurement_id", "left_anti")

    def add_measurements(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Append measurements with new ids in `order_by` order. Missing columns are set to null."""
        table = self.changes("wait_times")
        self._save_noticed(
            table, self._with_new_ids("wait_times", df, order_by).to(table.schema)
        )

    def withdraw_measurements(self, df: DataFrame) -> None:
        """Soft-delete previously added measurements by writing tombstones."""
        self._save_noticed(self.withdrawals(), df)

    def measurement_notices(self) -> DataFrame:
        """Stream change notifications, with one `notice` per measurement insert or delete batch."""
        folder = ensure_dir(self.spark, f"{self.output}/measurement_notices")
        return self.spark.readStream.text(folder).toDF("notice")

    def noticed_measurements(self, notifications: DataFrame) -> DataFrame:
        """Return the inserted or deleted measurements that a batch of notifications refers to."""
        latest_revision = self.changes("wait_times").latest()
        notification_rows = (
            notifications.select("notice").dropna().collect() if latest_revision else []
        )
        paths = [f"{self.output}/{row.notice}" for row in notification_rows]
        inserted, deleted = (
            table.scan([path for path in paths if path.startswith(f"{table.path}/")])
            for table in (self.changes("wait_times"), self.withdrawals())
        )
        return inserted.unionByName(deleted).drop("revision")

    def read(self, name: str) -> DataFrame:
        """Read a source table merged with its stored changes."""
        df = self.source.read(name)
        change_table = self.changes(name)
        if name == "wait_times":
            if change_table.latest():
                df = df.unionByName(self.added_measurements().select(*df.columns))
            return df if self.until is None else df.filter(F.col("ts") <= self.until)
        if not change_table.latest():
            return df
        changes = change_table.read()
        key = UPSERT_KEYS.get(name, NATURAL_KEYS[name])
        return changes.unionByName(df.join(changes, key, "left_anti"))

    def insert_absent(
        self, name: str, candidates: DataFrame, key_filter: Column | None = None
    ) -> DataFrame:
        """Insert the candidates whose natural key does not exist yet, so reruns are idempotent.

        `key_filter` narrows the existing rows to check; it must hold for every candidate's key.
        Returns the full table, with `inserted` flagging the rows that this call added.
        """
        key = NATURAL_KEYS[name]
        existing = self.read(name)
        filtered_existing = (
            existing if key_filter is None else existing.filter(key_filter)
        )
        new_rows = candidates.join(filtered_existing, key, "left_anti")
        if name in SERIAL_ID_COLUMNS:
            new_rows = self._with_new_ids(name, new_rows, key)
        inserted = (
            self.changes(name).write(new_rows).withColumn("inserted", F.lit(True))
        )
        return existing.withColumn("inserted", F.lit(False)).unionByName(inserted)

    def _save_noticed(self, table: AppendTable, df: DataFrame) -> None:
        """Save `df` and notify, first retrying the last notification in case a crash skipped it."""

        def notify(revision: str | None) -> None:
            if revision:
                relative_path = revision.removeprefix(f"{self.output}/")
                file_name = relative_path.replace("/revision=", "-")
                write_text_atomically(
                    self.spark,
                    f"{self.output}/measurement_notices",
                    file_name,
                    relative_path,
                )

        notify(table.latest())
        notify(table.save(df))

    def _with_new_ids(
        self, name: str, df: DataFrame, order_by: Sequence[str]
    ) -> DataFrame:
        """Assign sequential ids to `df`, starting after the highest id the table has ever held."""
        id_column = SERIAL_ID_COLUMNS[name]
        numbered = with_row_number(df, order_by, id_column)
        return numbered.withColumn(id_column, F.col(id_column) + self._highest_id(name))

    def _highest_id(self, name: str) -> int:
        change_table = self.changes(name)
        id_column = SERIAL_ID_COLUMNS[name]
        if name not in UPSERT_KEYS and (latest_revision := change_table.latest()):
            # Ids increase across revisions and none is empty, so the latest holds the maximum.
            df = change_table.scan([latest_revision])
        else:
            all_versions = change_table.scan(change_table.revisions())
            df = (
                self.source.read(name)
                .select(id_column)
                .union(all_versions.select(id_column))
            )
        return max(df.agg(F.max(id_column)).first()[0] or 0, RESERVED_IDS)


Source = str | Tables


def open_tables(spark: SparkSession, source: Source) -> Tables:
    """Open the tables for a read-only job. Pass a `Warehouse` to include stored changes."""
    return source if isinstance(source, Tables) else Tables(spark, source)


def open_warehouse(
    spark: SparkSession, source: Source, output: str | None
) -> Warehouse:
    """Open the warehouse for a job that writes. Output defaults to a new shared directory."""
    if isinstance(source, Warehouse) and output in (None, source.output):
        return source
    return Warehouse(spark, source, output)
