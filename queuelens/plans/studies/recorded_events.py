"""Recent waits grouped by the raw event label stored by the collector."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.ratios import round_half_even
from queuelens.functions.text import null_to_empty
from queuelens.operators.distributions import (
    describe_waits,
    weighted_count,
    build_frequency_table,
    wait_sum,
)
from queuelens.operators.ranking import top_k_per_group, with_rank
from queuelens.plans.studies.cohorts import (
    RECENT_DAYS,
    recent_measurement_counts,
    filter_typical_waits,
)
from queuelens.settings import AS_OF
from queuelens.sources.tables import Source, open_tables

MIN_ROWS_PER_EVENT = 100
TOP_EVENTS_LIMIT = 15


def _has_event_label() -> Column:
    return null_to_empty("evento") != ""


def build_top_events(df: DataFrame) -> DataFrame:
    """Build the `top_recorded_events` table from weighted rows."""
    event_flag = F.when(_has_event_label(), "with_event").otherwise("without_event")
    labels = F.create_map(F.lit("flag"), event_flag, F.lit("event"), F.col("evento"))
    waits = build_frequency_table(filter_typical_waits(df), "evento").select(
        "*", F.explode(labels).alias("kind", "label")
    )
    is_event = F.col("kind") == "event"
    label_stats = describe_waits(
        waits.filter(F.col("label") != ""), ["kind", "label"], "median_wait"
    )
    eligible = label_stats.filter(~is_event | (F.col("n_rows") > MIN_ROWS_PER_EVENT))
    ranked = top_k_per_group(
        eligible, ["kind"], [F.desc("mean_wait"), "label"], TOP_EVENTS_LIMIT
    )
    event_rank = F.when(is_event, F.col("place")).alias("place")
    return ranked.select(
        "kind", "label", event_rank, "n_rows", "mean_wait", "median_wait"
    )


def build_event_impact(df: DataFrame) -> DataFrame:
    """Build the `recorded_event_impact` table from weighted rows."""
    totals = (
        filter_typical_waits(df)
        .groupBy("park_name", null_to_empty("evento").alias("evento"))
        .agg(weighted_count().alias("n_rows"), wait_sum().alias("total"))
    )
    baseline = totals.filter(~_has_event_label()).select(
        "park_name",
        F.col("n_rows").alias("normal_rows"),
        F.col("total").alias("normal_total"),
    )
    # Cast to decimal: products of sums and counts overflow 64 bits long before the sums do.
    event_count, event_total, baseline_count, baseline_total = (
        F.col(name).cast("decimal(19,0)")
        for name in ("n_rows", "total", "normal_rows", "normal_total")
    )
    mean_diff = round_half_even(
        event_total * baseline_count - baseline_total * event_count,
        event_count * baseline_count,
    )
    impact_tenths = F.round(F.col("impact_min") * F.signum(baseline_total) * 10).cast(
        "long"
    )
    impacts = (
        totals.filter(_has_event_label() & (F.col("n_rows") > MIN_ROWS_PER_EVENT))
        .join(baseline, "park_name")
        .withColumn("event_mean", F.col("total") / F.col("n_rows"))
        .withColumn("normal_mean", F.col("normal_total") / F.col("normal_rows"))
        .withColumn("impact_min", mean_diff)
        .withColumn(
            "impact_pct",
            round_half_even(impact_tenths * 10 * baseline_count, F.abs(baseline_total)),
        )
    )
    keys = ["park_name", "evento"]
    return with_rank(impacts, [F.desc("impact_min"), *keys]).select(
        *keys,
        "place",
        "n_rows",
        "event_mean",
        "normal_mean",
        "impact_min",
        "impact_pct"
    )


def top_recorded_events(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS
) -> DataFrame:
    """Compare waits with and without an event label, and rank the labels by mean wait."""
    tables = open_tables(spark, source)
    return build_top_events(
        recent_measurement_counts(tables, as_of, days, "evento", "wait_time")
    )


def recorded_event_impact(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS
) -> DataFrame:
    """Rank park events by the increase in mean wait, in minutes, over the no-event baseline."""
    tables = open_tables(spark, source)
    return build_event_impact(
        recent_measurement_counts(tables, as_of, days, "evento", "wait_time")
    )
