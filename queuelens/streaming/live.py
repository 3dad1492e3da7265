"""Streaming jobs over live polls: opening-hours classification, throttling and running counters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.clock import local_date, utc_date
from queuelens.functions.text import null_to_empty
from queuelens.operators.joins import join_lookup
from queuelens.operators.ranking import top_k_per_group
from queuelens.operators.throttle import throttle
from queuelens.plans.dimensions import (
    configured_parks,
    event_name_on,
    parks_by_entity_id,
    filter_valid_timezone,
)
from queuelens.plans.ingest.polls import distinct_answers
from queuelens.session import cached
from queuelens.settings import POLL_INTERVAL_SECONDS
from queuelens.sources.tables import Source, Tables, open_warehouse
from queuelens.streaming.runner import run_stream

POLL_COLUMNS = ["poll_id", "entity_id", "polled_at"]

POLL_VERDICTS_SCHEMA = """
    poll_id bigint, park_name string, local_date date, verdict string, evento string,
    utc_date date"""
ANSWERED_POLLS_SCHEMA = (
    "poll_id bigint, entity_id string, polled_at timestamp, local_date date"
)
KEPT_POLLS_SCHEMA = """
    entity_id string, kept array<struct<kept_no: int, poll_id: bigint, polled_at: timestamp>>,
    local_date date"""
COUNTED_POLLS_SCHEMA = """
    poll_id bigint, entity_id string, polled_at timestamp, readings int, error_msg string,
    utc_date date"""
COUNTERS_SCHEMA = """
    entity_id string, polls bigint, readings bigint, last_reading_at timestamp, errors bigint,
    last_errors array<struct<polled_at: timestamp, poll_id: bigint, error_msg: string>>"""

MAX_ERRORS_SHOWN = 3
MAX_ERROR_LENGTH = 100


def schedules_for_batch(batch: DataFrame, tables: Tables) -> DataFrame:
    """Return the schedules for the batch's UTC date range, padded by a day for any time zone."""
    poll_date = utc_date("polled_at")
    start_date, end_date = batch.agg(F.min(poll_date) - 1, F.max(poll_date) + 1).first()
    return tables.read("park_schedules").filter(
        F.col("schedule_date").between(start_date, end_date)
    )


def with_verdict(polls: DataFrame, tables: Tables, schedules: DataFrame) -> DataFrame:
    """Add each poll's park, `local_date`, `evento` and a `verdict` based on that date's schedule.

    The verdict is unconfigured, no_schedule, before_opening, after_closing or open.
    """
    opening_hours = schedules.withColumnRenamed("schedule_date", "local_date")
    is_configured = F.col("timezone").isNotNull()
    verdict = (
        F.when(~is_configured, "unconfigured")
        .when(F.col("opening_time").isNull(), "no_schedule")
        .when(F.col("polled_at") < F.col("opening_time"), "before_opening")
        .when(F.col("polled_at") >= F.col("closing_time"), "after_closing")
        .otherwise("open")
    )
    return (
        join_lookup(polls, parks_by_entity_id(tables), "entity_id", how="left")
        .withColumn("park_name", F.when(is_configured, F.col("park_name")))
        .withColumn("local_date", local_date("polled_at", F.col("timezone")))
        .withColumn(
            "evento",
            F.when(is_configured, null_to_empty(event_name_on(F.col("local_date")))),
        )
        .join(opening_hours, ["park_id", "local_date"], "left")
        .select(
            *polls.columns,
            "park_id",
            "park_name",
            "local_date",
            "evento",
            verdict.alias("verdict"),
        )
    )


def stream_open_hours_gate(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Classify each incoming poll by its park's opening hours and append it to `poll_verdicts`.

    Schedules and configuration are reloaded for every micro-batch.
    """
    warehouse = open_warehouse(spark, source, output)
    verdicts_table = warehouse.appended(
        "poll_verdicts", POLL_VERDICTS_SCHEMA, by="utc_date"
    )

    def classify_batch(batch: DataFrame, label: str) -> None:
        polls = batch.distinct().withColumn("utc_date", utc_date("polled_at"))
        new_polls = verdicts_table.unseen(polls, ["poll_id"])
        verdicts_table.save(
            with_verdict(new_polls, warehouse, schedules_for_batch(batch, warehouse)),
            label,
        )

    stream = warehouse.stream("live_polls", files_per_batch).select(*POLL_COLUMNS)
    run_stream(warehouse, "gate", stream, classify_batch, every_seconds)
    return verdicts_table.read().drop("utc_date")


def stream_poll_throttle(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    interval_seconds: int = POLL_INTERVAL_SECONDS,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Throttle polls with a payload to one per interval, by park and local date, in `kept_polls`.

    A late-arriving poll can change which later polls are kept, so each micro-batch recomputes the
    affected park-days from all their polls so far.
    """
    warehouse = open_warehouse(spark, source, output)
    park_day_key = ["entity_id", "local_date"]
    responses_table = warehouse.appended(
        "answered_polls", ANSWERED_POLLS_SCHEMA, by="local_date"
    )
    throttled_table = warehouse.keyed(
        "kept_polls", KEPT_POLLS_SCHEMA, park_day_key, by="local_date"
    )

    def throttle_batch(batch: DataFrame, label: str) -> None:
        polls = join_lookup(
            batch.distinct(),
            filter_valid_timezone(configured_parks(warehouse)),
            "entity_id",
        )
        polls = polls.withColumn(
            "local_date", local_date("polled_at", F.col("timezone"))
        )
        new_polls = responses_table.write(
            responses_table.unseen(polls, ["poll_id"]), label
        )
        throttled = throttle(
            responses_table.read_touched(new_polls, park_day_key),
            park_day_key,
            interval_seconds,
        )
        poll_list = F.collect_list(F.struct("kept_no", "poll_id", "polled_at"))
        throttled_table.save(
            throttled.groupBy(*park_day_key).agg(poll_list.alias("kept")), label
        )

    stream = warehouse.stream("live_polls", files_per_batch).filter(
        F.col("payload").isNotNull()
    )
    run_stream(
        warehouse,
        "throttle",
        stream.select(*POLL_COLUMNS),
        throttle_batch,
        every_seconds,
    )
    polls = throttled_table.read().select(*park_day_key, F.inline("kept"))
    return polls.select("poll_id", *park_day_key, "polled_at", "kept_no")


def _update_counters(counters: DataFrame, polls: DataFrame) -> DataFrame:
    """Merge `polls` into the running counters and return the rows for the affected parks."""
    is_failed = F.col("error_msg").isNotNull()
    error = F.struct("polled_at", "poll_id", "error_msg")
    increments = polls.select(
        "entity_id",
        F.lit(1).alias("polls"),
        "readings",
        F.when(F.col("readings") > 0, F.col("polled_at")).alias("last_reading_at"),
        is_failed.cast("int").alias("errors"),
        F.when(is_failed, F.array(error)).alias("last_errors"),
    )
    affected_counters = counters.join(
        polls.select("entity_id").distinct(), "entity_id", "left_semi"
    )
    combined = increments.unionByName(affected_counters)
    totals = combined.groupBy("entity_id").agg(
        *(F.sum(name).alias(name) for name in ("polls", "readings", "errors")),
        F.max("last_reading_at").alias("last_reading_at"),
    )
    latest_errors = top_k_per_group(
        combined.select("entity_id", F.inline("last_errors")),
        ["entity_id"],
        [F.desc("polled_at"), F.desc("poll_id")],
        MAX_ERRORS_SHOWN,
    )
    sorted_errors = F.sort_array(F.collect_list(error)).alias("last_errors")
    return totals.join(
        latest_errors.groupBy("entity_id").agg(sorted_errors), "entity_id", "left"
    )


def stream_collection_summary(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Maintain each park's counts, last reading time and latest errors in `collection_summary`."""
    warehouse = open_warehouse(spark, source, output)
    processed_table = warehouse.appended(
        "counted_polls", COUNTED_POLLS_SCHEMA, by="utc_date"
    )
    counters_table = warehouse.keyed(
        "collection_summary", COUNTERS_SCHEMA, ["entity_id"]
    )

    def aggregate_batch(batch: DataFrame, label: str) -> None:
        polls = distinct_answers(batch).select(
            *POLL_COLUMNS,
            F.size("readings").alias("readings"),
            F.substring("error_msg", 1, MAX_ERROR_LENGTH).alias("error_msg"),
            utc_date("polled_at").alias("utc_date"),
        )
        with cached(polls):
            new_polls = processed_table.write(
                processed_table.unseen(polls, ["poll_id"]), label
            )
        counters_table.save(_update_counters(counters_table.read(), new_polls), label)

    stream = warehouse.stream("live_polls", files_per_batch)
    run_stream(warehouse, "summary", stream, aggregate_batch, every_seconds)
    last_errors = null_to_empty(F.array_join("last_errors.error_msg", "\n")).alias(
        "last_errors"
    )
    park_counters = join_lookup(
        counters_table.read(), configured_parks(warehouse), "entity_id", how="left"
    )
    return park_counters.select(
        "entity_id",
        "park_name",
        "polls",
        "readings",
        "last_reading_at",
        "errors",
        last_errors,
    )
