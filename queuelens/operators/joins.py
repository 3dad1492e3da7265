"""Joins between measurements and dimension tables that grow with the data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.clock import utc_date

# Accounts for rows being larger in memory than in Parquet.
DECODED_SIZE_FACTOR = 4


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Check whether the source tables of `lookup_df` are safely within the broadcast threshold.

    Spark estimates a join's size as the product of its inputs, so it never plans to broadcast
    rides joined to their parks. Such a lookup has no more rows than its largest source table, so
    the sum of the table sizes is a sound estimate. A table of unknown size, such as a database
    table, never fits. Don't use this for joins that fan out rows.
    """
    leaves = lookup_df._jdf.queryExecution().analyzed().collectLeaves()
    total_bytes = sum(
        int(leaves.apply(index).stats().sizeInBytes()) for index in range(leaves.size())
    )
    sql_conf = lookup_df.sparkSession._jsparkSession.sessionState().conf()
    return total_bytes * DECODED_SIZE_FACTOR <= sql_conf.autoBroadcastJoinThreshold()


def join_skewed(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution can always split skewed keys in `df`.

    Spark skips skew join optimization if an adjacent operator reuses the join's partitioning, such
    as an aggregation on the same keys. Adding a hash of the keys to the join keys prevents that.
    """
    if df.select(*keys).dtypes != lookup_df.select(*keys).dtypes:
        raise TypeError(
            f"The keys {list(keys)} must have the same types on both sides."
        )
    left_df, right_df = (
        side.withColumn("_hash", F.hash(*keys)) for side in (df, lookup_df)
    )
    return left_df.join(right_df, [*keys, "_hash"], how).drop("_hash")


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "inner"
) -> DataFrame:
    """Broadcast `lookup_df` if it fits, otherwise use a shuffle hash join with skew handling.

    Either way `lookup_df` is the build side and `df` is streamed without sorting, so a hot key
    uses no extra memory even if its partition is too small to be split.
    """
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), list(keys), how)
    return join_skewed(df, lookup_df.hint("shuffle_hash"), keys, how)


def join_opening_hours(
    waits_df: DataFrame, rides_df: DataFrame, park_days_df: DataFrame
) -> DataFrame:
    """Join each measurement to its ride and to every park-day whose opening hours contain it.

    `park_days_df` has `park_id`, `opening_time` and `closing_time`; both bounds are inclusive. Each
    interval is exploded to the UTC dates it overlaps. This turns the range join into an equi-join
    with about two candidates per measurement, and distributes a hot ride across its dates.
    """
    dates = F.sequence(utc_date("opening_time"), utc_date("closing_time"))
    intervals_df = park_days_df.filter(F.col("opening_time") <= F.col("closing_time"))
    intervals_df = intervals_df.withColumn("_date", F.explode(dates))
    dated_df = waits_df.withColumn("_date", utc_date("ts"))
    if fits_broadcast(rides_df):
        joined_df = dated_df.join(rides_df, "ride_id").join(
            intervals_df, ["park_id", "_date"]
        )
    else:
        # Join the two smaller tables first so the measurements are shuffled only once.
        joined_df = dated_df.join(
            rides_df.join(intervals_df, "park_id"), ["ride_id", "_date"]
        )
    is_within_hours = F.col("ts").between(F.col("opening_time"), F.col("closing_time"))
    return joined_df.filter(is_within_hours).drop("_date")
