"""Overview of recent data: builds all overview tables in one pass over the measurements."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.distributions import (
    mean_wait,
    weighted_count,
    build_frequency_tables,
)
from queuelens.plans.dimensions import BRANDS, BrandKeywords
from queuelens.plans.studies import places, recorded_events, rhythms, rides
from queuelens.plans.studies.cohorts import (
    RECENT_DAYS,
    RIDE_NAME_KEY,
    recent_measurements,
    filter_typical_waits,
)
from queuelens.plans.studies.continents import with_continent_hour
from queuelens.settings import AS_OF
from queuelens.sources.tables import Source, open_warehouse


def overview_study(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
    brands: BrandKeywords = BRANDS,
) -> DataFrame:
    """Write the heatmaps, rankings, comparisons and trends for the last `days` days.

    Each table is named after the standalone job that computes it. Returns a one-row summary of
    the input data volume.
    """
    warehouse = open_warehouse(spark, source, output)
    by_hour, by_ride, by_date, by_event = build_frequency_tables(
        with_continent_hour(recent_measurements(warehouse, as_of, days, tiers=True)),
        ["continent", "tier", "clock_hour", "utc_hour", "dayofweek", "wait_time"],
        [
            *RIDE_NAME_KEY,
            "country",
            "continent",
            "tier",
            "status",
            "usually_open",
            "wait_time",
        ],
        [
            "park_id",
            "park_name",
            "continent",
            "tier",
            "utc_date",
            "dayofweek",
            "wait_time",
        ],
        ["park_name", "evento", "wait_time"],
    )
    locations = warehouse.read("park_locations")
    published = warehouse.publish(
        {
            "overview_summary": lambda: _build_summary(
                warehouse.read("wait_times"), by_ride, by_date
            ),
            "mean_heatmap": lambda: rhythms.world_heatmap(by_hour),
            "continent_heatmap": lambda: rhythms.panel_heatmaps(by_hour),
            "weekly_trend": lambda: rhythms.weekly_table(by_date),
            "top_rides": lambda: rides.longest_waits(by_ride),
            "recent_tier_summary": lambda: rides.tier_table(by_ride),
            "ride_downtime": lambda: rides.most_downtime(by_ride),
            "open_hours_downtime": lambda: rides.most_downtime_while_open(by_ride),
            "brand_summary": lambda: places.build_brand_summary(by_date, brands),
            "country_summary": lambda: places.build_country_summary(by_ride),
            "park_map_points": lambda: places.build_park_map_points(by_ride, locations),
            "top_recorded_events": lambda: recorded_events.build_top_events(by_event),
            "recorded_event_impact": lambda: recorded_events.build_event_impact(
                by_event
            ),
        }
    )
    return published["overview_summary"].read()


def _build_summary(
    waits: DataFrame, by_ride: DataFrame, by_date: DataFrame
) -> DataFrame:
    period = F.struct(
        F.min("utc_date").alias("first_date"),
        F.max("utc_date").alias("last_date"),
        F.count_distinct("utc_date").alias("n_days"),
    )
    typical_stats = F.struct(
        weighted_count().alias("kept_rows"), mean_wait().alias("kept_mean")
    )
    counts = by_ride.agg(
        weighted_count().alias("n_rows"),
        F.count_distinct("park_name").alias("n_parks"),
        F.count_distinct("ride_name").alias("n_rides"),
        F.count_distinct("country").alias("n_countries"),
        F.count_distinct("continent").alias("n_continents"),
    )
    return counts.withColumns(
        {
            "total_measurements": waits.agg(F.count("*")).scalar(),
            "period": by_date.agg(period).scalar(),
            "kept": filter_typical_waits(by_ride).agg(typical_stats).scalar(),
        }
    ).select("total_measurements", *counts.columns, "period.*", "kept.*")
