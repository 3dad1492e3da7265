"""Wait time comparisons by continent, country and brand, and park map markers."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.distributions import (
    WEEKDAY_COLUMNS,
    compute_boxplot_stats,
    describe_waits,
    mean_wait,
    build_frequency_table,
    weekday_means,
)
from queuelens.operators.ranking import with_rank
from queuelens.plans.dimensions import BRANDS, BrandKeywords, with_brand
from queuelens.plans.studies.cohorts import (
    RECENT_DAYS,
    drop_outliers,
    recent_measurement_counts,
    recent_measurements,
    filter_typical_waits,
)
from queuelens.settings import AS_OF
from queuelens.sources.tables import Source, open_tables

MIN_ROWS_PER_COUNTRY = 1000
MINUTES_PER_RADIUS_UNIT = 5
SMALLEST_RADIUS = 5.0


def build_country_summary(df: DataFrame) -> DataFrame:
    """Build the `country_summary` table from weighted rows."""
    waits = build_frequency_table(filter_typical_waits(df), "country")
    countries = (
        describe_waits(waits, ["country"], "median_wait")
        .filter(F.col("country").isNotNull() & (F.col("n_rows") > MIN_ROWS_PER_COUNTRY))
        .withColumn("global_mean", waits.agg(mean_wait()).scalar())
    )
    return with_rank(countries, [F.desc("mean_wait"), "country"]).select(
        "country", "place", "n_rows", "mean_wait", "median_wait", "global_mean"
    )


def build_park_map_points(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Build the `park_map_points` table from weighted rows."""
    park_cols = ["park_name", "country", "continent"]
    means = (
        filter_typical_waits(df)
        .dropna(subset=park_cols)
        .groupBy(*park_cols)
        .agg(mean_wait().alias("mean_wait"))
    )
    radius = F.greatest(
        F.col("mean_wait") / MINUTES_PER_RADIUS_UNIT, F.lit(SMALLEST_RADIUS)
    )
    return means.join(locations, "park_name").select(
        *park_cols, "lat", "lon", "mean_wait", radius.alias("radius")
    )


def build_brand_summary(df: DataFrame, brands: BrandKeywords) -> DataFrame:
    """Build the `brand_summary` table from weighted rows that include tier and weekday."""
    keys = ["scope", "brand"]
    park_waits = build_frequency_table(
        filter_typical_waits(df),
        "park_name",
        (F.col("tier") == 1).alias("headliner"),
        "dayofweek",
    )
    scopes = F.when(F.col("headliner"), F.lit(["all", "tier_1"])).otherwise(
        F.lit(["all"])
    )
    scoped = with_brand(park_waits, brands).withColumn("scope", F.explode(scopes))
    waits = build_frequency_table(scoped, *keys, "dayofweek")
    return (
        describe_waits(waits, keys, "median_wait")
        .join(weekday_means(waits, keys).drop("n_rows"), keys)
        .select(
            *keys, "n_rows", "mean_wait", "median_wait", "max_wait", *WEEKDAY_COLUMNS
        )
    )


def country_summary(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Rank countries with enough measurements by mean wait, and include the global mean."""
    return build_country_summary(
        recent_measurement_counts(open_tables(spark, source), as_of, days, "wait_time")
    )


def park_map_points(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Return a map marker for each park with coordinates, with its radius scaled by mean wait."""
    tables = open_tables(spark, source)
    return build_park_map_points(
        recent_measurement_counts(tables, as_of, days, "wait_time"),
        tables.read("park_locations"),
    )


def continent_box_stats(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Compute the park count and wait time box plot statistics for each continent."""
    df = drop_outliers(
        recent_measurement_counts(open_tables(spark, source), as_of, days, "wait_time")
    )
    park_counts = df.groupBy("continent").agg(
        F.count_distinct("park_id").alias("n_parks")
    )
    box_stats = compute_boxplot_stats(df, ["continent"])
    return box_stats.join(park_counts, "continent").select(
        *box_stats.columns[:2], "n_parks", *box_stats.columns[2:]
    )


def brand_summary(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
    brands: BrandKeywords = BRANDS,
) -> DataFrame:
    """Compare waits by brand (matched by park name keywords), overall and for headliners."""
    return build_brand_summary(
        recent_measurements(open_tables(spark, source), as_of, days, tiers=True), brands
    )


def brand_box_stats(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
    brands: BrandKeywords = BRANDS,
) -> DataFrame:
    """Compute box plot statistics of each brand's typical waits, to compare their variability."""
    df = filter_typical_waits(
        recent_measurement_counts(open_tables(spark, source), as_of, days, "wait_time")
    )
    return compute_boxplot_stats(with_brand(df, brands), ["brand"])
