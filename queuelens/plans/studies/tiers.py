"""Wait time patterns by ride tier: headliner, popular and family.

Tiers come from the manually maintained tier sheet. Hours are local, while weekdays are in UTC.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.clock import weekday_name
from queuelens.operators.distributions import (
    WEEKDAY_COLUMNS,
    compute_boxplot_stats,
    describe_waits,
    weighted_count,
    build_frequency_tables,
    weekday_medians,
    with_share_pct,
    with_total_group,
)
from queuelens.operators.ranking import top_k
from queuelens.plans.studies.cohorts import (
    ALL_TIERS,
    NO_TIER,
    RIDE_NAME_KEY,
    peak_times,
    distinct_measurements_with_tier,
    filter_tiered,
)
from queuelens.sources.tables import Source, open_tables, open_warehouse

TOP_UNTIERED_LIMIT = 20
TIME_GRAIN = ["tier", "local_hour", "dayofweek", "wait_time"]


def _count_rows_per_ride(df: DataFrame) -> DataFrame:
    return df.groupBy("tier", *RIDE_NAME_KEY).agg(weighted_count().alias("n_rows"))


def _build_tier_coverage(df: DataFrame) -> DataFrame:
    by_tier = _count_rows_per_ride(df).fillna(NO_TIER, "tier").groupBy("tier")
    return with_share_pct(
        by_tier.agg(F.sum("n_rows").alias("n_rows"), F.count("*").alias("n_rides"))
    )


def _rank_untiered_rides(df: DataFrame) -> DataFrame:
    ride_counts = _count_rows_per_ride(df.filter(F.col("tier").isNull()))
    ranked = top_k(ride_counts, [F.desc("n_rows"), *RIDE_NAME_KEY], TOP_UNTIERED_LIMIT)
    return ranked.select("place", *RIDE_NAME_KEY, "n_rows")


def _build_heatmap(by_time: DataFrame) -> DataFrame:
    waits = filter_tiered(by_time)
    scale_max = describe_waits(waits, [], "p95").select("p95").scalar()
    medians = weekday_medians(
        with_total_group(waits, "tier", ALL_TIERS), ["tier", "local_hour"]
    )
    return medians.select(
        "tier", "local_hour", *WEEKDAY_COLUMNS, scale_max.alias("scale_max")
    )


def _build_hourly_quartiles(df: DataFrame) -> DataFrame:
    keys = ["tier", "local_hour"]
    quartiles = ["p25", "median_wait", "p75"]
    hourly_stats = describe_waits(
        with_total_group(filter_tiered(df), "tier", ALL_TIERS), keys, *quartiles
    )
    return hourly_stats.select(*keys, "n_rows", *quartiles)


def _build_weekday_boxplots(df: DataFrame) -> DataFrame:
    box_stats = compute_boxplot_stats(
        filter_tiered(df), ["tier", "dayofweek"]
    ).withColumnRenamed("dayofweek", "weekday")
    return box_stats.withColumn("weekday", weekday_name(F.col("weekday")))


def _build_summary(df: DataFrame) -> DataFrame:
    tier_stats = describe_waits(df, ["tier"], "median_wait", "p75", "p95").drop(
        "min_wait", "max_wait"
    )
    return tier_stats.join(peak_times(df, "tier"), "tier")


def tier_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows and rides in each tier; tier 0 holds rides unclassified in the tier sheet."""
    return _build_tier_coverage(
        distinct_measurements_with_tier(open_tables(spark, source), *RIDE_NAME_KEY)
    )


def untiered_rides(spark: SparkSession, source: Source) -> DataFrame:
    """List the untiered rides with the most measurements, to prioritize their classification."""
    return _rank_untiered_rides(
        distinct_measurements_with_tier(open_tables(spark, source), *RIDE_NAME_KEY)
    )


def tier_heatmap(spark: SparkSession, source: Source) -> DataFrame:
    """Compute median waits by hour and weekday per tier; tier 0 is all tiers combined.

    `scale_max`, the 95th percentile of all waits, lets the panels share one colour scale.
    """
    df = filter_tiered(
        distinct_measurements_with_tier(open_tables(spark, source), "local_hour")
    )
    return _build_heatmap(*build_frequency_tables(df, TIME_GRAIN))


def hourly_wait_band(spark: SparkSession, source: Source) -> DataFrame:
    """Compute wait quartiles by tier and local hour; tier 0 is all tiers combined."""
    return _build_hourly_quartiles(
        distinct_measurements_with_tier(open_tables(spark, source), "local_hour")
    )


def tier_weekday_box_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute box plot statistics of waits by tier and weekday."""
    return _build_weekday_boxplots(
        distinct_measurements_with_tier(open_tables(spark, source))
    )


def tier_study(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write all tier tables in one pass; return wait statistics and peak times per tier."""
    warehouse = open_warehouse(spark, source, output)
    df = distinct_measurements_with_tier(warehouse, *RIDE_NAME_KEY, "local_hour")
    by_time, by_ride = build_frequency_tables(df, TIME_GRAIN, ["tier", *RIDE_NAME_KEY])
    published = warehouse.publish(
        {
            "tier_summary": lambda: _build_summary(filter_tiered(by_time)),
            "tier_coverage": lambda: _build_tier_coverage(by_ride),
            "untiered_rides": lambda: _rank_untiered_rides(by_ride),
            "tier_heatmap": lambda: _build_heatmap(by_time),
            "hourly_wait_band": lambda: _build_hourly_quartiles(by_time),
            "tier_weekday_box_stats": lambda: _build_weekday_boxplots(by_time),
        }
    )
    return published["tier_summary"].read()
