"""Top-k and row numbering that never sort a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from queuelens.session import checkpoint

SortOrder = Sequence[Column | str]


def top_k(
    df: DataFrame, order_by: SortOrder, k: int, output_column: str = "place"
) -> DataFrame:
    """Return the top `k` rows, numbered from 1. Only those rows are moved to a single partition."""
    top_df = df.orderBy(*order_by).limit(k)
    return top_df.withColumn(
        output_column, F.row_number().over(Window.orderBy(*order_by))
    )


def top_k_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: SortOrder,
    k: int,
    output_column: str = "place",
) -> DataFrame:
    """Return the top `k` rows of each group, numbered from 1. `order_by` must leave no ties.

    For `k` below the window group limit threshold, Spark limits each group before the shuffle.
    Otherwise each group is salted, and an extra stage takes the top `k` of each salt bucket.
    """

    def limit_per_group(input_df: DataFrame, *group_keys: str) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*group_keys).orderBy(*order_by)
        )
        return input_df.withColumn(output_column, row_number).filter(
            F.col(output_column) <= k
        )

    conf = df.sparkSession.conf
    if k >= int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(*df.columns), int(conf.get("spark.sql.shuffle.partitions"))
        )
        df = limit_per_group(df.withColumn("_salt", salt), *keys, "_salt").drop("_salt")
    return limit_per_group(df, *keys)


def with_row_number(
    df: DataFrame,
    order_by: SortOrder,
    output_column: str = "place",
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based bigint row number, globally or per group of the non-null keys `within`.

    The rows are globally sorted and checkpointed, which fixes each row's partition and position.
    The row number is that position plus the row counts of the preceding partitions.
    """
    sorted_df = checkpoint(
        df.orderBy(*within, *order_by).withColumns(
            {
                "_partition": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    offset_keys = ["_partition", *within]
    sizes_df = sorted_df.groupBy(*offset_keys).agg(
        F.count("*").alias("size"), F.min("_serial").alias("first")
    )
    preceding_count = F.sum("size").over(
        Window.partitionBy(*within).orderBy("_partition")
    ) - F.col("size")
    offsets_df = sizes_df.select(
        *offset_keys, (preceding_count + 1 - F.col("first")).alias("_shift")
    )
    if not within:
        # Safe to broadcast: at most one row per shuffle partition.
        offsets_df = F.broadcast(offsets_df)
    row_number = F.col("_serial") + F.col("_shift")
    return sorted_df.join(offsets_df, offset_keys).select(
        *df.columns, row_number.alias(output_column)
    )


def with_rank(
    df: DataFrame, order_by: SortOrder, within: Sequence[str] = ()
) -> DataFrame:
    """Add each row's 1-based position in the sort order as the int column `place`."""
    numbered_df = with_row_number(df, order_by, "place", within)
    return numbered_df.withColumn("place", F.col("place").cast("int"))


def with_surrogate_key(
    df: DataFrame, columns: Sequence[str], output_column: str
) -> DataFrame:
    """Add a bigint surrogate key that two rows share if and only if their `columns` are equal.

    On a dimension table, it keeps long strings out of large shuffles. The upper 32 bits are a
    hash, and the lower 32 bits are a dense rank that resolves hash collisions.
    """
    key_hash = F.hash(*columns)
    collision_rank = F.dense_rank().over(Window.partitionBy(key_hash).orderBy(*columns))
    return df.withColumn(
        output_column, F.shiftleft(key_hash.cast("long"), 32) + collision_rank
    )
