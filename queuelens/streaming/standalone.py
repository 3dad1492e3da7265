"""Standalone collector that depends only on the two raw feeds and the configuration."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.clock import utc_date
from queuelens.plans.dimensions import parks_by_entity_id
from queuelens.plans.ingest.polls import (
    add_delivering_parks,
    distinct_answers,
    first_offers,
    unregistered_polls,
)
from queuelens.plans.reports.daily import scheduled_days_with_park_name
from queuelens.plans.reports.park_days import DAY, scheduled_days
from queuelens.session import cached
from queuelens.settings import POLL_INTERVAL_SECONDS
from queuelens.sources.feeds import parse_schedule_responses
from queuelens.sources.tables import NATURAL_KEYS, Source, Warehouse, open_warehouse
from queuelens.streaming.collector import POLL_CLOCK, Collector
from queuelens.streaming.runner import clock_time, run_stream

SCHEDULE_CANDIDATE_KEY = ["entity_id", "schedule_date"]
SCHEDULE_CANDIDATES_SCHEMA = """
    entity_id string, schedule_date date, opening_time timestamp, closing_time timestamp,
    fetched_at timestamp, fetch_id bigint"""
REJECTED_RESPONSES_SCHEMA = """
    fetch_id bigint, entity_id string, fetched_at timestamp, problem string, utc_date date"""


def _save_rejected_responses(warehouse: Warehouse, responses: DataFrame) -> None:
    table = warehouse.appended(
        "rejected_schedule_polls", REJECTED_RESPONSES_SCHEMA, by="utc_date"
    )
    rejected = responses.dropna(subset="problem").withColumn(
        "utc_date", utc_date("fetched_at")
    )
    table.save(table.unseen(rejected, ["fetch_id"]))


def _upsert_schedules(warehouse: Warehouse, candidates: DataFrame) -> None:
    """Upsert the earliest candidate schedule for each day that has no schedule in the source.

    Candidates are persisted because their park may be registered later and a late-arriving response
    may be the earliest. Pending queue entries are then updated with the corrected closing time.
    """
    candidates_table = warehouse.keyed(
        "schedule_offers", SCHEDULE_CANDIDATES_SCHEMA, SCHEDULE_CANDIDATE_KEY
    )
    sort_key = F.struct("fetched_at", "fetch_id")
    existing = candidates_table.read().select(
        *SCHEDULE_CANDIDATE_KEY, sort_key.alias("known")
    )
    is_new_or_earlier = F.col("known").isNull() | (sort_key < F.col("known"))
    candidates_table.save(
        candidates.join(existing, SCHEDULE_CANDIDATE_KEY, "left").filter(
            is_new_or_earlier
        )
    )

    schedules_table = warehouse.changes("park_schedules")
    schedules_table.save(
        candidates_table.read()
        .join(parks_by_entity_id(warehouse).dropna(subset="park_id"), "entity_id")
        .join(
            warehouse.source.read("park_schedules"),
            NATURAL_KEYS["park_schedules"],
            "left_anti",
        )
        .join(schedules_table.read(), schedules_table.schema.names, "left_anti")
    )
    queue_table = warehouse.changes("report_queue")
    closing_times = schedules_table.read().drop("opening_time").toDF(*DAY, "closes")
    pending = (
        queue_table.read().filter(F.col("status") == "pending").join(closing_times, DAY)
    )
    rescheduled = pending.filter(F.col("closing_time") != F.col("closes"))
    queue_table.save(rescheduled.withColumn("closing_time", F.col("closes")))


def _build_overview(warehouse: Warehouse) -> DataFrame:
    source = warehouse.source

    def flag_keys(df: DataFrame, key_cols: list[str], flag_col: str) -> DataFrame:
        return df.select(*key_cols, F.lit(True).alias(flag_col)).distinct()

    ride_key = ["park_id", "ride_id"]
    new_ride_id = F.when(
        F.col("given_ride").isNull() & (F.col("ride_id") != ""), F.col("ride_id")
    )
    daily_stats = (
        warehouse.added_measurements()
        .filter(F.col("poll_id").isNotNull())
        .join(flag_keys(source.read("rides"), ride_key, "given_ride"), ride_key, "left")
        .groupBy("park_id", F.col("local_date").alias("report_date"))
        .agg(
            F.count_distinct("poll_id").alias("kept_polls"),
            F.count("*").alias("n_rows"),
            F.count_distinct(new_ride_id).alias("new_rides"),
            F.sum("wait_time").alias("wait_sum"),
        )
    )
    # A schedule correction can move a queued day's closing time back into the future.
    is_due = F.col("given_entry") | (
        F.col("closing_time") <= clock_time(warehouse, POLL_CLOCK)
    )
    due_reports = (
        warehouse.read("report_queue")
        .join(flag_keys(source.read("report_queue"), DAY, "given_entry"), DAY, "left")
        .filter(is_due)
        .select(*DAY, F.col("status").alias("report_status"))
    )
    count_cols = ["kept_polls", "n_rows", "new_rides"]
    return (
        scheduled_days_with_park_name(warehouse)
        .join(
            flag_keys(source.read("parks"), ["park_id"], "given_park"),
            "park_id",
            "left",
        )
        .join(flag_keys(scheduled_days(source), DAY, "given_schedule"), DAY, "left")
        .join(daily_stats, DAY, "left")
        .join(due_reports, DAY, "left")
        .fillna(0, count_cols)
        .select(
            "park_name",
            F.col("report_date").alias("schedule_date"),
            "opening_time",
            "closing_time",
            F.isnull("given_park").alias("new_park"),
            F.isnull("given_schedule").alias("new_schedule"),
            *count_cols,
            "wait_sum",
            "report_status",
        )
    )


def run_collector(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    interval_seconds: int = POLL_INTERVAL_SECONDS,
    backup: bool = False,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Stream both feeds to register parks, save schedules and measurements, and queue closed days.

    The feeds may arrive in any order. With `backup`, each saved measurement is also appended to
    its park-day's file in `csv_backup`. Invalid responses are written to `rejected_polls` and
    `rejected_schedule_polls`. Returns each scheduled day with new-record flags and collection stats.
    """
    warehouse = open_warehouse(spark, source, output)
    collector = Collector(warehouse, interval_seconds, backup, queue_lookback=None)

    def process_batch(batch: DataFrame, batch_label: str) -> None:
        raw_polls = batch.filter(F.col("poll").isNotNull()).select("poll.*")
        raw_responses = batch.filter(F.col("answer").isNotNull()).select("answer.*")
        with (
            cached(distinct_answers(raw_polls)) as polls,
            cached(parse_schedule_responses(raw_responses).distinct()) as responses,
            cached(first_offers(responses, warehouse)) as candidates,
        ):
            add_delivering_parks(warehouse, unregistered_polls(polls, warehouse))
            _save_rejected_responses(warehouse, responses)
            _upsert_schedules(warehouse, candidates)
            collector.take(
                polls,
                batch_label,
                rescheduled=candidates.select(*SCHEDULE_CANDIDATE_KEY),
            )

    poll_stream, schedule_stream = (
        warehouse.stream(table, files_per_batch).select(F.struct("*").alias(struct_col))
        for struct_col, table in (("poll", "live_polls"), ("answer", "schedule_polls"))
    )
    combined_stream = poll_stream.unionByName(schedule_stream, allowMissingColumns=True)
    run_stream(warehouse, "standalone", combined_stream, process_batch, every_seconds)
    return _build_overview(warehouse)
