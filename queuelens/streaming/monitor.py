"""Hourly summaries of the measurements that the collector has persisted."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from queuelens.functions.clock import hour_start, format_local_iso, utc_date
from queuelens.operators.joins import join_lookup
from queuelens.operators.ranking import with_row_number
from queuelens.plans.dimensions import parks_by_entity_id
from queuelens.settings import POLL_INTERVAL_SECONDS
from queuelens.sources.tables import Source, Tables, open_warehouse
from queuelens.streaming.collector import follow_collector
from queuelens.streaming.runner import dates_around, run_stream

PARK_HOUR_KEY = ["park_id", "summary_at"]
COLLECTED_HOURS_SCHEMA = (
    "park_id bigint, summary_at timestamp, hour_rows bigint, last_saved_at timestamp"
)


def _aggregate_hourly(measurements: DataFrame) -> DataFrame:
    hour_end = (hour_start("ts") + timedelta(hours=1)).alias("summary_at")
    grouped = measurements.filter(F.col("poll_id").isNotNull()).groupBy(
        "park_id", hour_end
    )
    return grouped.agg(
        F.count("*").alias("hour_rows"), F.max("ts").alias("last_saved_at")
    )


def _forward_fill_summaries(hourly_counts: DataFrame, tables: Tables) -> DataFrame:
    """Forward-fill each park's metrics across summary hours until its next hour with rows."""
    hourly_counts = hourly_counts.filter(F.col("hour_rows") > 0)
    summary_hours = with_row_number(
        hourly_counts.select("summary_at").distinct(), ["summary_at"]
    )
    park_window = Window.partitionBy("park_id").orderBy("place")
    fill_end = F.coalesce(
        F.lead("place").over(park_window) - 1, F.lit(summary_hours.count())
    )
    filled = (
        hourly_counts.join(summary_hours, "summary_at")
        .withColumns(
            {"stored_rows": F.sum("hour_rows").over(park_window), "until": fill_end}
        )
        .select(
            *["park_id", "hour_rows", "stored_rows", "last_saved_at"],
            F.posexplode(F.sequence("place", "until")).alias("silent", "place"),
        )
        .join(summary_hours, "place")
    )
    totals = filled.groupBy("summary_at").agg(
        F.count("*").alias("active_parks"), F.sum("stored_rows").alias("total_rows")
    )
    local_time = F.substring(
        format_local_iso("last_saved_at", F.col("timezone")), 12, 5
    )
    return join_lookup(
        filled.join(totals, "summary_at"), parks_by_entity_id(tables), "park_id"
    ).select(
        "summary_at",
        "park_id",
        "park_name",
        F.when(F.col("silent") == 0, F.col("hour_rows"))
        .otherwise(0)
        .alias("hour_rows"),
        "stored_rows",
        "last_saved_at",
        local_time.alias("last_saved_local"),
        "active_parks",
        F.lit(tables.read("park_config").count())
        .cast("long")
        .alias("configured_parks"),
        "total_rows",
    )


def monitor_collector(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    follow_only: bool = False,
    interval_seconds: int = POLL_INTERVAL_SECONDS,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Summarize every hour with collected rows in `collector_summaries`, partitioned by date.

    Each summary has the per-park row count, running total and last save time, plus overall totals.
    Also runs the collector, unless `follow_only` leaves that to another process with the same
    output directory. Changed hours are recomputed from stored data to avoid double counting.
    """
    warehouse = open_warehouse(spark, source, output)
    hourly_table = warehouse.keyed(
        "collected_hours", COLLECTED_HOURS_SCHEMA, PARK_HOUR_KEY
    )
    summaries_table = warehouse.replaced_by("collector_summaries", "utc_date")

    def summarize_batch(notifications: DataFrame, _label: str) -> None:
        changes = warehouse.noticed_measurements(notifications)
        if dates := dates_around(changes, utc_date("ts")):
            recomputed = _aggregate_hourly(warehouse.added_measurements(dates))
            hourly_table.save(
                _aggregate_hourly(changes)
                .select(*PARK_HOUR_KEY)
                .join(recomputed, PARK_HOUR_KEY, "left")
            )
            summaries = _forward_fill_summaries(hourly_table.read(), warehouse)
            dated_summaries = summaries.withColumn("utc_date", utc_date("summary_at"))
            summaries_table.write_days(
                dated_summaries.filter(F.col("utc_date") >= dates[0]), *dates
            )

    def run_monitor_stream() -> None:
        run_stream(
            warehouse,
            "monitor",
            warehouse.measurement_notices(),
            summarize_batch,
            every_seconds,
        )

    follow_collector(
        warehouse,
        run_monitor_stream,
        follow_only,
        interval_seconds,
        files_per_batch,
        every_seconds,
    )
    return _forward_fill_summaries(hourly_table.read(), warehouse)
