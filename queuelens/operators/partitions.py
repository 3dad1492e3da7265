"""Partition sizing for operations that hold all their rows in memory, such as `distinct`."""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_TASK = 500_000
# Spark streams shuffle writes to disk up to this many partitions. Above it, map tasks buffer rows.
MAX_STREAMED_PARTITIONS = 200


def repartition_for_aggregation(df: DataFrame, row_count: int, *keys: str) -> DataFrame:
    """Repartition about `row_count` rows by `keys` before a high-cardinality aggregation.

    By default Spark would partially aggregate in the upstream tasks, however many rows each has,
    and then coalesce partitions by compressed size. Here the partition count scales with the row
    count, capped at the larger of `MAX_STREAMED_PARTITIONS` and the session's shuffle partitions.
    """
    if row_count <= ROWS_PER_TASK:
        return df
    spark = df.sparkSession
    max_partitions = max(
        MAX_STREAMED_PARTITIONS, int(spark.conf.get("spark.sql.shuffle.partitions"))
    )
    target_partitions = max(
        math.ceil(row_count / ROWS_PER_TASK), spark.sparkContext.defaultParallelism
    )
    return df.repartition(min(target_partitions, max_partitions), *keys)


def sorted_distinct(df: DataFrame, sort_column: str) -> DataFrame:
    """Deduplicate already repartitioned rows by sorting them, on `sort_column` first.

    `sort_column` should be the column with the highest cardinality. Spark runs a partial and a
    final aggregation even with no shuffle between them, so with `distinct` a task holds all its
    rows in two hash tables at once. A sort holds them only once.
    """
    other_columns = [name for name in df.columns if name != sort_column]
    row_number = F.row_number().over(
        Window.partitionBy(sort_column, *other_columns).orderBy(sort_column)
    )
    return df.withColumn("_copy", row_number).filter(F.col("_copy") == 1).drop("_copy")
