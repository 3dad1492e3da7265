"""Data quality checks and the cleaning job for stored measurements."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.clock import utc_weekday, weekday_name
from queuelens.functions.ratios import safe_percent
from queuelens.operators.distributions import (
    describe_waits,
    weighted_count,
    build_frequency_tables,
)
from queuelens.operators.ranking import top_k, with_rank
from queuelens.plans.dimensions import configured_parks, ride_directory, with_sheet_tier
from queuelens.plans.studies.cohorts import (
    OUTLIER_LIMIT,
    RECENT_DAYS,
    as_weighted_rows,
    repartition_by_keys,
    drop_outliers,
    recent_measurement_counts,
    recent_measurements,
    colocate_duplicates,
    with_local_hour,
)
from queuelens.settings import AS_OF
from queuelens.sources.tables import Source, open_tables, open_warehouse

# Deduplication key: rows that match on all of these columns are duplicates of one reading.
READING_COLUMNS = ["name_key", "ts", "weekday", "status", "wait_time", "evento"]

NO_EVENT = "Sin evento"
MIN_DAYS_TO_COMPARE = 50

# Correlated columns are grouped together to keep each frequency table small. The cardinality
# of `ts` is too high for a frequency table, so it is profiled separately.
PROFILED_COLUMNS = (
    ("park_name", "country", "continent", "ride_name"),
    ("weekday", "status", "wait_time", "evento"),
    ("utc_date", "utc_hour", "local_hour"),
)


def column_profile(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return the data type, null counts and exact distinct count of each analysis column."""
    tables = open_tables(spark, source)
    df = with_local_hour(recent_measurements(tables, as_of, days, clock=True), tables)
    profile_inputs = [
        *build_frequency_tables(df, *PROFILED_COLUMNS),
        repartition_by_keys(df.select("ts", "n"), tables, "ts"),
    ]
    return reduce(DataFrame.unionByName, map(_profile_columns, profile_inputs))


def _profile_columns(rows: DataFrame) -> DataFrame:
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            weighted_count(F.col(name).isNotNull()).alias("non_nulls"),
            weighted_count(F.col(name).isNull()).alias("nulls"),
            safe_percent(weighted_count(F.col(name).isNull()), weighted_count()).alias(
                "null_pct"
            ),
            F.count_distinct(name).alias("distinct_values"),
        )
        for name, data_type in rows.drop("n").dtypes
    ]
    return rows.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


def quality_report(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Count outliers in recent measurements, and other quality issues in the remaining rows."""
    tables = open_tables(spark, source)
    df = colocate_duplicates(
        recent_measurements(tables, as_of, days, clock=True), tables
    )
    missing_timezone = F.col("timezone").isNull().alias("no_clock")
    readings = df.groupBy(*READING_COLUMNS, missing_timezone).agg(
        F.count("*").alias("n")
    )
    within_limit = F.col("wait_time") <= OUTLIER_LIMIT
    checks = {
        "negative_waits": F.col("wait_time") < 0,
        "null_status": F.col("status").isNull(),
        "null_events": F.col("evento").isNull(),
        "empty_events": F.col("evento") == "",
        "weekday_mismatches": ~F.col("weekday").eqNullSafe(
            weekday_name(utc_weekday("ts"))
        ),
        "no_local_hour": F.col("no_clock"),
    }
    return readings.agg(
        weighted_count(~within_limit).alias("over_300"),
        weighted_count(within_limit).alias("n_rows"),
        (weighted_count(within_limit) - F.count_if(within_limit)).alias("duplicates"),
        *(
            weighted_count(within_limit & condition).alias(name)
            for name, condition in checks.items()
        ),
    )


def outlier_parks(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
    places: int = 10,
) -> DataFrame:
    """Return the top parks by outlier count, with each park's share of all outliers."""
    df = recent_measurement_counts(open_tables(spark, source), as_of, days, "wait_time")
    outliers = df.filter(F.col("wait_time") > OUTLIER_LIMIT)
    park_stats = outliers.groupBy("park_name").agg(
        weighted_count().alias("outliers"), F.max("wait_time").alias("max_wait")
    )
    share = safe_percent(F.col("outliers"), outliers.agg(weighted_count()).scalar())
    return top_k(park_stats, [F.desc("outliers"), "park_name"], places).select(
        "park_name", "place", "outliers", "max_wait", share.alias("share_pct")
    )


def _count_days_per_park(rows: DataFrame) -> DataFrame:
    day_counts = rows.groupBy("park_name").agg(
        F.count_distinct("utc_date").alias("n_days")
    )
    return day_counts.withColumn("sparse", F.col("n_days") < MIN_DAYS_TO_COMPARE)


def park_coverage(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Rank parks by recent row count after cleaning; flag those with too few days as `sparse`."""
    tables = open_tables(spark, source)
    df = colocate_duplicates(
        drop_outliers(recent_measurements(tables, as_of, days)), tables
    )
    readings = as_weighted_rows(df.select(*READING_COLUMNS, "park_name").distinct())
    park_stats = describe_waits(readings, ["park_name"], "median_wait")
    ranked = with_rank(
        park_stats.join(_count_days_per_park(readings), "park_name"),
        [F.desc("n_rows"), "park_name"],
    )
    return ranked.select(
        "park_name",
        "place",
        "n_rows",
        "n_days",
        "sparse",
        "mean_wait",
        "median_wait",
        "max_wait",
    )


def clean_waits(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
    limit: int = OUTLIER_LIMIT,
) -> DataFrame:
    """Drop outliers and duplicates from recent measurements, normalize labels and add local time.

    Writes `clean_waits`, `cleaning_summary` (counts of removed rows), `parks_without_timezone`
    and `sparse_parks`. The output `weekday` is derived from the UTC date.
    """
    warehouse = open_warehouse(spark, source, output)
    df = with_local_hour(
        recent_measurements(warehouse, as_of, days, clock=True), warehouse
    )
    within_limit = F.col("wait_time") <= limit
    ride_cols = ["park_name", "country", "continent", "ride_name"]
    readings = colocate_duplicates(
        df.filter(within_limit).select(*READING_COLUMNS, *ride_cols, "local_hour"),
        warehouse,
    )
    cleaned = as_weighted_rows(readings.distinct()).select(
        *ride_cols,
        "ts",
        "utc_date",
        "utc_hour",
        "local_hour",
        weekday_name(F.col("dayofweek")).alias("weekday"),
        "status",
        "wait_time",
        F.coalesce(F.nullif(F.trim("evento"), F.lit("")), F.lit(NO_EVENT)).alias(
            "evento"
        ),
    )
    cleaned = warehouse.replaced("clean_waits").write(cleaned)
    rows_kept = cleaned.agg(F.count("*")).scalar()
    duplicate_count = F.col("rows_read") - F.col("outliers_removed") - rows_kept
    summary = (
        recent_measurement_counts(warehouse, as_of, days, "wait_time")
        .agg(
            weighted_count().alias("rows_read"),
            weighted_count(~within_limit).alias("outliers_removed"),
        )
        .withColumn("duplicates_removed", duplicate_count)
        .withColumn("rows_kept", rows_kept)
    )
    missing_timezone_by_park = cleaned.filter(F.col("local_hour").isNull()).groupBy(
        "park_name"
    )
    warehouse.publish(
        {
            "cleaning_summary": lambda: summary,
            "parks_without_timezone": lambda: missing_timezone_by_park.agg(
                F.count("*").alias("n_rows")
            ),
            "sparse_parks": lambda: _count_days_per_park(cleaned)
            .filter("sparse")
            .drop("sparse"),
        }
    )
    return cleaned


def unmatched_keys(spark: SparkSession, source: Source) -> DataFrame:
    """List parks and rides that a join would drop or duplicate, with their measurement counts.

    Measurements are counted per ride in a single scan; all other steps use the dimension tables.
    """
    tables = open_tables(spark, source)
    waits = tables.read("wait_times").filter(F.col("ride_id").isNotNull())
    ride_counts = waits.groupBy("ride_id").agg(F.count("*").alias("n"))
    rides = tables.read("rides")
    parks = tables.read("parks")

    park_counts = (
        rides.join(ride_counts, "ride_id")
        .groupBy("park_id")
        .agg(weighted_count().alias("n"))
    )
    park_details = (
        parks.join(park_counts, "park_id", "left")
        .groupBy("park_name")
        .agg(weighted_count().alias("n"))
        .join(configured_parks(tables), "park_name", "left")
        .join(tables.read("park_locations"), "park_name", "left")
    )
    park_checks = {
        "no_config": F.col("entity_id").isNull(),
        "no_timezone": F.col("entity_id").isNotNull() & F.col("timezone").isNull(),
        "no_location": F.col("lat").isNull(),
    }

    unlisted_flags = with_sheet_tier(ride_directory(tables), tables).select(
        "park_id", "ride_id", F.col("tier").isNull().alias("unlisted")
    )
    ride_details = (
        rides.join(unlisted_flags, ["park_id", "ride_id"], "left")
        .groupBy("ride_id")
        .agg(
            F.count("*").alias("listings"),
            F.bool_or(F.col("unlisted").isNull()).alias("orphaned"),
            F.bool_or(F.col("tier").isNull()).alias("untiered"),
            F.bool_or("unlisted").alias("unlisted"),
        )
        .join(ride_counts, "ride_id", "full")
    )
    ride_checks = {
        "unknown_ride": F.col("listings").isNull(),
        "shared_ride": F.col("listings") > 1,
        "unknown_park": F.col("orphaned"),
        "no_tier": F.col("untiered"),
        "not_in_sheet": F.col("unlisted"),
    }
    return _explode_problems(park_details, "park_name", park_checks).unionByName(
        _explode_problems(ride_details, "ride_id", ride_checks)
    )


def _explode_problems(
    df: DataFrame, key_col: str, checks: dict[str, Column]
) -> DataFrame:
    failed_checks = F.array(
        *(F.when(condition, name) for name, condition in checks.items())
    )
    return df.select(
        F.explode(F.array_compact(failed_checks)).alias("problem"),
        F.col(key_col).alias("subject"),
        F.coalesce("n", F.lit(0)).alias("measurements"),
    )
