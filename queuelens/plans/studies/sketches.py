"""Sketch-based estimates over the full history, using bounded memory per group."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.clock import week_start
from queuelens.functions.text import null_to_empty
from queuelens.operators.distributions import (
    with_cumulative_counts,
    nearest_rank,
    weighted_count,
)
from queuelens.operators.joins import join_lookup
from queuelens.plans.dimensions import ride_directory
from queuelens.plans.studies.cohorts import drop_outliers
from queuelens.settings import OPERATING
from queuelens.sources.tables import Source, open_tables

# 2^14 registers give a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def approx_ride_quantiles(spark: SparkSession, source: Source) -> DataFrame:
    """Compute the 50th, 75th, 95th and 99th percentile wait per ride, per park and overall.

    Each ride's frequency table serves as its sketch. Since waits are whole minutes, it is smaller
    than a general quantile sketch, merges by addition and has no rank error.
    """
    tables = open_tables(spark, source)
    waits = drop_outliers(tables.read("wait_times")).filter(
        F.col("status") == OPERATING
    )
    counts = waits.groupBy("ride_id", "wait_time").agg(F.count("*").alias("n"))
    scope = F.get(
        F.lit(["ride", "park", "all"]), F.grouping("park_name") + F.grouping("ride_id")
    )
    grouping_sets = [
        ["wait_time", "park_name", "ride_id"],
        ["wait_time", "park_name"],
        ["wait_time"],
    ]
    frequencies = (
        join_lookup(counts, ride_directory(tables), "ride_id")
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(scope.alias("scope"), weighted_count().alias("n"))
        .withColumns(
            {
                "park_name": null_to_empty("park_name"),
                "ride_id": null_to_empty("ride_id"),
            }
        )
    )
    keys = ["scope", "park_name", "ride_id"]
    percentiles = map(nearest_rank, ("p50", "p75", "p95", "p99"))
    return (
        with_cumulative_counts(frequencies, keys)
        .groupBy(*keys)
        .agg(weighted_count().alias("n_rows"), *percentiles)
    )


def _approx_distinct_count(column: str) -> Column:
    """Estimate the distinct count, merging the sketch with itself so row order has no effect."""
    sketch = F.hll_sketch_agg(column, HLL_LG_CONFIG_K)
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def approx_weekly_distincts(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each week's active parks, active rides and distinct readings with HyperLogLog."""
    tables = open_tables(spark, source)
    df = join_lookup(tables.read("wait_times"), ride_directory(tables), "ride_id")
    hashed = df.select(
        week_start("ts").alias("week_start"),
        "park_id",
        F.xxhash64("ride_id").alias("ride"),
        F.xxhash64("ride_id", "ts").alias("reading"),
    )
    return hashed.groupBy("week_start").agg(
        F.count("*").alias("n_rows"),
        _approx_distinct_count("park_id").alias("approx_parks"),
        _approx_distinct_count("ride").alias("approx_rides"),
        _approx_distinct_count("reading").alias("approx_readings"),
    )
