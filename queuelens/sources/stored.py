"""Versioned Parquet tables for job output.

Every write goes to a new directory, `<table>/revision=<number>`, which is committed by its
`_SUCCESS` marker. Committed files are immutable and never deleted, so an interrupted job leaves
the table unchanged, and a job can read the table it is about to write. The classes differ in
write mode: append, overwrite, partition overwrite or upsert.

Empty files in `<table>/_index` index the revisions by number, label and date, so that a stream
can look up the few it needs without listing the table's entire history.
"""

import uuid
from collections.abc import Iterable, Iterator, Sequence
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from queuelens.operators.joins import join_skewed
from queuelens.sources.filesystem import delete_dir, glob, is_file, names_in, touch

SUCCESS_MARKER = "_SUCCESS"
COMPACTED = "compacted"

# An unpartitioned table is always read in full, so it is compacted at this many revisions.
MOST_REVISIONS = 100

NUMBERS_PER_LIST = 100
# A revision with more dates than this is a backfill. Backfills are rare and share one index key.
MAX_LISTED_DATES = 8
BACKFILLS = "backfills"


def list_committed_revisions(spark: SparkSession, folder: str) -> list[str]:
    """Return the committed revisions in `folder`, oldest first."""
    markers = glob(spark, f"{folder}/revision=*/{SUCCESS_MARKER}")
    return sorted(marker.removesuffix(f"/{SUCCESS_MARKER}") for marker in markers)


def new_revision_path(
    spark: SparkSession, folder: str, label: str | None = None
) -> str:
    """Return an unused path that sorts after every revision in `folder`, committed or not."""
    return _next_revision_path(
        folder, max(glob(spark, f"{folder}/revision=*"), default=None), label
    )


def _parse_revision_number(revision: str) -> int:
    return int(revision.rpartition("revision=")[2].partition("-")[0])


def _next_revision_path(folder: str, latest: str | None, label: str | None) -> str:
    return _make_unique_path(
        f"{folder}/revision={_parse_revision_number(latest) + 1 if latest else 1:09d}",
        label,
    )


def _make_unique_path(path: str, label: str | None) -> str:
    """Add a random suffix so that concurrent jobs with the same revision number do not collide."""
    return f"{path}-{uuid.uuid4().hex[:8]}" + (f"_{label}" if label else "")


def writer_with_success_marker(df: DataFrame, enabled: bool = True) -> DataFrameWriter:
    """Return a writer with the `_SUCCESS` marker on or off, overriding the cluster setting."""
    return df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", enabled)


class AppendTable:
    """A table in which every revision appends rows."""

    keeps_empty_revisions = False

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        partition_by: str | None = None,
    ):
        """`schema` is required to read a table that may still be empty."""
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self.partition_by = partition_by

    def revisions(self) -> list[str]:
        """Return the committed revisions from the last compaction onward, oldest first."""
        paths = []
        for path in self._finished(self._newest_first()):
            paths.append(path)
            if path.endswith(f"_{COMPACTED}"):
                break
        return paths[::-1]

    def latest(self) -> str | None:
        """Return the latest committed revision, or None if there is none."""
        return next(self._finished(self._newest_first()), None)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that later writes do not affect."""
        return self._current(self.live_folders())

    def read_dates_of(self, df: DataFrame) -> DataFrame:
        """Read only the date partitions present in `df`, so that cost scales with the new data."""
        if not self.latest():
            return self._current([])
        date_rows = df.select(self.partition_by).distinct().collect()
        return self.read_dates([row[0] for row in date_rows])

    def read_dates(self, dates: Sequence[date]) -> DataFrame:
        """Read the given date partitions, using the index to avoid listing other revisions."""
        index_keys = [BACKFILLS, *(f"{self.partition_by}={day}" for day in dates)]
        revisions = sorted({path for key in index_keys for path in self._listed(key)})
        df = self._current(list(self._finished(revisions)))
        return df.filter(F.col(self.partition_by).isin(list(dates)))

    def read_touched(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the stored rows that match `df` on date partition and `key`."""
        return join_skewed(
            self.read_dates_of(df), df.select(*key).distinct(), key, "left_semi"
        )

    def unseen(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Anti-join `df` against its stored date partitions on `key`, using null-safe equality."""
        existing = self.read_dates_of(df)
        return df.join(
            existing, [df[name].eqNullSafe(existing[name]) for name in key], "left_anti"
        )

    def write(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write `df` as a new revision and return the rows read back from it.

        A `label` makes the write idempotent: a retry returns the rows of the first write.
        """
        path = self.save(df, label)
        return self.scan([path] if path else []).drop("revision")

    def save(self, df: DataFrame, label: str | None = None) -> str | None:
        """Like `write`, but return the revision path, or None if there was nothing to add."""
        if label and (
            existing_path := next(self._finished(self._listed(f"label={label}")), None)
        ):
            return existing_path
        if not self.partition_by and len(self.live_folders()) >= MOST_REVISIONS:
            self._compact(self.revisions()[: MOST_REVISIONS // 2])
        return self._save(df, self._next_revision(label), label)

    def expired(self) -> list[str]:
        """Return the committed revisions that are no longer read, for external retention tools."""
        live_ids = {
            path.rpartition("revision=")[2].partition("/")[0]
            for path in self.live_folders()
        }
        older_revisions = sorted(self._finished(self._newest_first()))[:-1]
        return [
            path
            for path in older_revisions
            if path.rpartition("revision=")[2] not in live_ids
        ]

    def live_folders(self) -> list[str]:
        """Return the directories that make up the current snapshot."""
        return self.revisions()

    def scan(self, folders: Sequence[str]) -> DataFrame:
        """Read all rows in the given table directories, including the `revision` column."""
        reader = self.spark.read.option("basePath", self.path)
        if self.schema is None:
            if not folders:
                raise FileNotFoundError(f"Nothing has been written to {self.path}")
            return reader.parquet(*folders)
        schema = StructType([*self.schema, StructField("revision", StringType())])
        if not folders:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name) for field in schema
            ]
            return self.spark.range(1).filter(F.lit(False)).select(*null_columns)
        return reader.schema(schema).parquet(*folders).select(*schema.names)

    def _current(self, folders: Sequence[str]) -> DataFrame:
        return self.scan(folders).drop("revision")

    def _compact(self, oldest_revisions: Sequence[str]) -> None:
        """Compact only the oldest revisions into one, as newer ones may still be in progress."""
        self._save(
            self._current(oldest_revisions).hint("rebalance"),
            _make_unique_path(oldest_revisions[-1], COMPACTED),
        )

    def _save(self, df: DataFrame, path: str, label: str | None = None) -> str | None:
        self.schema = self.schema or df.schema
        df, index_keys = df.select(*self.schema.names), []
        if self.partition_by:
            # Rebalancing avoids small files while still splitting a large partition across tasks.
            writer = writer_with_success_marker(
                df.hint("rebalance", self.partition_by), False
            )
            writer.partitionBy(self.partition_by).parquet(path)
        else:
            writer_with_success_marker(df, False).parquet(path)
        if not self.keeps_empty_revisions and not path.endswith(f"_{COMPACTED}"):
            if self.partition_by:
                index_keys = [
                    name for name in names_in(self.spark, path) if "=" in name
                ]
            if not index_keys and (self.partition_by or self.scan([path]).isEmpty()):
                delete_dir(self.spark, path)
                return None
        index_keys = index_keys if len(index_keys) <= MAX_LISTED_DATES else [BACKFILLS]
        index_keys.append(
            f"numbers/{_parse_revision_number(path) // NUMBERS_PER_LIST:07d}"
        )
        for key in [*index_keys, f"label={label}"] if label else index_keys:
            touch(self.spark, f"{self.path}/_index/{key}/{path.rpartition('/')[2]}")
        touch(self.spark, f"{path}/{SUCCESS_MARKER}")
        return path

    def _next_revision(self, label: str | None) -> str:
        return _next_revision_path(self.path, next(self._newest_first(), None), label)

    def _listed(self, key: str) -> list[str]:
        return [
            f"{self.path}/{name}"
            for name in names_in(self.spark, f"{self.path}/_index/{key}")
        ]

    def _newest_first(self) -> Iterator[str]:
        for bucket in reversed(names_in(self.spark, f"{self.path}/_index/numbers")):
            yield from reversed(self._listed(f"numbers/{bucket}"))

    def _finished(self, revisions: Iterable[str]) -> Iterator[str]:
        return (
            path
            for path in revisions
            if is_file(self.spark, f"{path}/{SUCCESS_MARKER}")
        )


class OverwriteTable(AppendTable):
    """A table in which each revision overwrites all earlier ones."""

    keeps_empty_revisions = True

    def live_folders(self) -> list[str]:
        return [latest] if (latest := self.latest()) else []


class PartitionOverwriteTable(AppendTable):
    """A table in which each revision overwrites only the partitions it contains."""

    keeps_empty_revisions = True

    def write_days(self, df: DataFrame, *days: date | None) -> DataFrame:
        """Like `write`, but overwrite the `days` partitions even if `df` has no rows for them."""
        path = self.save(df)
        for day in filter(None, days):
            touch(self.spark, f"{path}/{self.partition_by}={day}/_REPLACED")
        return self.scan([path]).drop("revision")

    def live_folders(self) -> list[str]:
        revisions = self.revisions()
        if len(revisions) < 2:
            return revisions
        latest_by_partition = {}
        for revision in revisions:
            for folder in glob(self.spark, f"{revision}/{self.partition_by}=*"):
                latest_by_partition[folder.rpartition("/")[2]] = folder
        return sorted(latest_by_partition.values())


class UpsertTable(AppendTable):
    """A table in which each revision replaces all rows for the keys it contains."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None,
        key: Sequence[str],
        partition_by: str | None = None,
    ):
        """The key must determine the partition."""
        super().__init__(spark, path, schema, partition_by)
        self.key = list(key)

    def replace_all(self, df: DataFrame) -> None:
        """Overwrite the table with a compacted revision, so that `read` ignores earlier ones."""
        self._save(df, self._next_revision(COMPACTED))

    def _current(self, folders: Sequence[str]) -> DataFrame:
        df = self.scan(folders)
        if len(folders) > 1:
            # Include the partition column in the window so that partition pruning still applies.
            window_keys = dict.fromkeys(filter(None, [*self.key, self.partition_by]))
            revision_rank = F.rank().over(
                Window.partitionBy(*window_keys).orderBy(F.desc("revision"))
            )
            df = (
                df.withColumn("_age", revision_rank)
                .filter(F.col("_age") == 1)
                .drop("_age")
            )
        return df.drop("revision")
