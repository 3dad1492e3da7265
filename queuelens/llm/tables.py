"""Helpers for reading corpus tables, materializing intermediate results and joining safely."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.session import resolve_output_dir

# With a few numeric columns, this many rows take about 100 MB as a hash table.
BROADCAST_ROWS = 2_000_000
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Materializer = Callable[[DataFrame], DataFrame]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet file or directory `<name>.parquet` in `folder`."""
    return spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")


def select_texts_with_id(documents: DataFrame, *more: str) -> DataFrame:
    """Select `doc_id`, `text` (empty if null) and the `more` columns, dropping null ids."""
    return documents.filter(F.col("doc_id").isNotNull()).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
        *more,
    )


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a function that checkpoints a DataFrame to a temporary table, deleted on exit.

    Tables are written to a new subdirectory of the shared directory, so they survive executor loss.
    After each write, Spark removes the upstream shuffle files, which would otherwise accumulate.
    """
    folder = resolve_output_dir(spark)

    def checkpoint(df: DataFrame) -> DataFrame:
        path = f"{folder}/{uuid.uuid4().hex}"
        previous_setting = spark.conf.get(SHUFFLE_CLEANUP_CONF)
        spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, previous_setting)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield checkpoint
    finally:
        scratch_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        scratch_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            scratch_path, True
        )
        release_idle_memory(spark)


def release_idle_memory(spark: SparkSession) -> None:
    """Ask the driver JVM to return freed native memory to the OS, if it supports the command.

    Planning and compiling many queries leaves the C allocator holding over 100 MB, which counts
    against the container's memory limit.
    """
    jvm = spark._jvm
    server = jvm.java.lang.management.ManagementFactory.getPlatformMBeanServer()
    # Py4J can't access the server's implementation class, so call it through its interface.
    methods = jvm.java.lang.Class.forName("javax.management.MBeanServer").getMethods()
    invoke = next(method for method in methods if method.getName() == "invoke")
    arguments = spark.sparkContext._gateway.new_array(jvm.Object, 4)
    arguments[0] = jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    arguments[1] = "systemTrimNativeHeap"
    with suppress(Py4JJavaError):
        invoke.invoke(server, arguments)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized table if its row count is small enough.

    This avoids shuffling the texts joined to it. Larger tables fall back to a shuffle join.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def replicate_to_tiles(df: DataFrame, id_col: str, blocks: Column) -> DataFrame:
    """Hash each group into `blocks` blocks and replicate each row to every tile of its block.

    A tile (`low`, `high`) is a pair of blocks. When they differ, `is_high` marks the rows from the
    second. Any two rows of a group land on opposite sides of one tile, or together in a diagonal
    tile (`low == high`), so groups of any size can be compared pairwise in tasks of bounded size.
    """
    blocked_df = df.withColumn("block", F.pmod(F.xxhash64(id_col), blocks))
    replicated_df = blocked_df.withColumn(
        "other", F.explode(F.sequence(F.lit(0), blocks - 1))
    )
    return replicated_df.select(
        *df.columns,
        F.least("block", "other").alias("low"),
        F.greatest("block", "other").alias("high"),
        (F.col("block") > F.col("other")).alias("is_high"),
    )


def repartition_and_sort(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition and sort by `keys` so groups are contiguous for `batches.rebatch_by_group`."""
    return df.repartition(*keys).sortWithinPartitions(*keys)
