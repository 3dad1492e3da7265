"""Input datasets for the studies, as rows weighted by a count column `n`.

*Recent* measurements cover the last N days as stored, including duplicates. *Distinct*
measurements cover the full history of parks with a known time zone, with outliers and duplicates
removed.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.clock import utc_date, utc_hour, utc_weekday, weekday_name
from queuelens.operators.distributions import argmax_by_median
from queuelens.operators.joins import join_lookup
from queuelens.operators.partitions import repartition_for_aggregation, sorted_distinct
from queuelens.operators.ranking import with_surrogate_key
from queuelens.plans.dimensions import (
    configured_ride_directory,
    measurement_local_time,
    ride_directory,
    filter_valid_timezone,
    with_event_name,
    with_sheet_tier,
)
from queuelens.settings import OPERATING
from queuelens.sources.tables import Tables

RECENT_DAYS = 90

# Studies identify a ride by its park name and ride name.
RIDE_NAME_KEY = ["park_name", "ride_name"]

# Waits above this limit are feed errors.
OUTLIER_LIMIT = 300
# Comparisons of means also exclude waits that are plausible but extreme.
TYPICAL_LIMIT = 180

# Sentinel values for all tiers combined and for untiered rides; no table uses both.
ALL_TIERS = 0
NO_TIER = 0


def drop_outliers(df: DataFrame) -> DataFrame:
    """Keep rows with a wait of at most `OUTLIER_LIMIT`."""
    return df.filter(F.col("wait_time") <= OUTLIER_LIMIT)


def filter_typical_waits(df: DataFrame) -> DataFrame:
    """Keep rows with a wait of at most `TYPICAL_LIMIT`, for comparisons of means."""
    return df.filter(F.col("wait_time") <= TYPICAL_LIMIT)


def with_local_hour(df: DataFrame, tables: Tables) -> DataFrame:
    """Add `local_hour`, the hour of `ts` in the park's `timezone`."""
    return df.withColumn("local_hour", utc_hour(measurement_local_time(tables)))


def as_weighted_rows(df: DataFrame) -> DataFrame:
    """Add a weight `n` of 1, `utc_date`, `utc_hour` and `dayofweek` to each measurement."""
    return df.withColumns(
        {
            "n": F.lit(1),
            "utc_date": utc_date("ts"),
            "utc_hour": utc_hour("ts"),
            "dayofweek": utc_weekday("ts"),
        }
    )


def repartition_by_keys(df: DataFrame, tables: Tables, *keys: str) -> DataFrame:
    """Repartition measurements by `keys`, sizing partitions for the full `wait_times` table."""
    return repartition_for_aggregation(df, tables.read("wait_times").count(), *keys)


def colocate_duplicates(df: DataFrame, tables: Tables) -> DataFrame:
    """Repartition by ride and timestamp to colocate duplicates without skew from large rides."""
    return repartition_by_keys(df, tables, "name_key", "ts")


def _recent_waits(tables: Tables, as_of: datetime, days: int) -> DataFrame:
    is_recent = F.col("ts") > as_of - timedelta(days=days)
    return tables.read("wait_times").filter(is_recent & F.col("wait_time").isNotNull())


def _rides_with_name_key(tables: Tables, clock: bool, tiers: bool) -> DataFrame:
    """Return rides with `name_key`, a surrogate for park and ride name; Spark prunes it if unused."""
    rides = configured_ride_directory(tables) if clock else ride_directory(tables)
    rides = with_surrogate_key(rides, RIDE_NAME_KEY, "name_key")
    return with_sheet_tier(rides, tables) if tiers else rides.drop("tier")


def recent_measurements(
    tables: Tables,
    as_of: datetime,
    days: int,
    *,
    clock: bool = False,
    tiers: bool = False
) -> DataFrame:
    """Return recent measurements with a non-null wait, joined to their ride and park.

    `clock` adds the park's configuration, and `tiers` adds the ride's `tier` from the tier sheet.
    """
    ride_lookup = _rides_with_name_key(tables, clock, tiers)
    return as_weighted_rows(
        join_lookup(_recent_waits(tables, as_of, days), ride_lookup, "ride_id")
    )


def recent_measurement_counts(
    tables: Tables, as_of: datetime, days: int, *grain: str, tiers: bool = False
) -> DataFrame:
    """Like `recent_measurements`, but pre-aggregated by ride and `grain` to shrink the join."""
    waits = _recent_waits(tables, as_of, days)
    counts = waits.groupBy("ride_id", *grain).agg(F.count("*").alias("n"))
    return join_lookup(counts, _rides_with_name_key(tables, False, tiers), "ride_id")


def distinct_measurements(
    tables: Tables, *extra_cols: str, any_status: bool = False
) -> DataFrame:
    """Return deduplicated measurements without outliers, for operating rides unless `any_status`.

    Rides with the same name in one park are treated as one ride. `extra_cols` selects from
    `park_name`, `ride_name`, `operator`, `tier`, `local_hour` and `event_name`. These are all
    functionally dependent on the deduplication key, and no other columns are shuffled.
    """
    waits = drop_outliers(tables.read("wait_times"))
    dedup_cols = ["name_key", "ts", "wait_time", "evento"]
    if any_status:
        dedup_cols.append("status")
    else:
        waits = waits.filter(F.col("status") == OPERATING)
    ride_lookup = filter_valid_timezone(
        _rides_with_name_key(tables, True, "tier" in extra_cols)
    )
    df = join_lookup(
        waits.withColumn("utc_date", utc_date("ts")), ride_lookup, "ride_id"
    )
    if "local_hour" in extra_cols:
        df = with_local_hour(df, tables)
    if "event_name" in extra_cols:
        df = with_event_name(df, tables, F.col("utc_date"))
    repartitioned = colocate_duplicates(df.select(*dedup_cols, *extra_cols), tables)
    return as_weighted_rows(sorted_distinct(repartitioned, "ts"))


def distinct_measurements_with_tier(tables: Tables, *extra_cols: str) -> DataFrame:
    """Return distinct measurements with a nullable `tier` and names trimmed as in the tier sheet."""
    df = distinct_measurements(tables, "tier", *extra_cols)
    return df.withColumns(
        {name: F.trim(name) for name in RIDE_NAME_KEY if name in extra_cols}
    )


def filter_tiered(df: DataFrame) -> DataFrame:
    """Keep rows with a non-null tier."""
    return df.filter(F.col("tier").isNotNull())


def peak_times(df: DataFrame, key: str) -> DataFrame:
    """Return the local hour and the UTC weekday with the highest median wait for each `key`."""
    peak_hours = argmax_by_median(df, [key], "local_hour", "peak_hour")
    peak_days = argmax_by_median(df, [key], "dayofweek", "peak_weekday")
    return peak_hours.join(
        peak_days.withColumn("peak_weekday", weekday_name(F.col("peak_weekday"))), key
    )
