"""Parsers for the JSON responses of the live and schedule feeds."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.text import null_to_empty

# Keep waitTime as a variant to distinguish "12" and 12.5 from the integer 12.
LIVE_PAYLOAD_SCHEMA = """struct<liveData: array<struct<
    id: string, name: string, entityType: string, status: string,
    queue: struct<STANDBY: struct<waitTime: variant>>>>>"""

SCHEDULE_PAYLOAD_SCHEMA = """struct<schedule: array<struct<
    date: string, type: string, openingTime: string, closingTime: string>>>"""

READINGS_SCHEMA = """array<struct<
    position: int, ride_id: string, ride_name: string, status: string, wait_time: int>>"""

RIDE_ENTITY_TYPE = "ATTRACTION"


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. This can only be set on the session."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_payload_entries(polls: DataFrame, schema: str, field: str) -> DataFrame:
    """Replace `payload` with `entries` (its array `field`) and `problem` (set if there is none).

    Parsing as a variant confines a type mismatch to the affected field. The parser ignores
    trailing content, so the payload is wrapped in an array and followed by its hash. A payload
    cannot contain its own hash, so the second element matches only for exactly one JSON value.
    """
    allow_duplicate_json_keys(polls.sparkSession)
    payload_hash = F.xxhash64("payload").cast("string")
    envelope = F.try_parse_json(
        F.concat(F.lit("["), "payload", F.lit(',"'), payload_hash, F.lit('"]'))
    )
    response = F.struct(
        F.try_variant_get("envelope", "$[0]", schema).alias("body"),
        F.when(
            F.try_variant_get("envelope", "$[1]", "string") == payload_hash, True
        ).alias("whole"),
    )
    entries = F.when(F.col("answer.whole"), F.col(f"answer.body.{field}"))
    error_code = (
        F.when(F.col("payload").isNull(), "failed")
        .when(F.col("answer.whole").isNull(), "unreadable")
        .when(entries.isNull(), "no_list")
    )
    return (
        polls.withColumn("envelope", envelope)
        .withColumn("answer", response)
        .withColumns({"entries": entries, "problem": error_code})
        .drop("payload", "envelope", "answer")
    )


def _parse_reading(entry: Column, position: Column) -> Column:
    wait_time = entry["queue"]["STANDBY"]["waitTime"]
    reading = F.struct(
        position.alias("position"),
        null_to_empty(entry["id"]).alias("ride_id"),
        null_to_empty(entry["name"]).alias("ride_name"),
        null_to_empty(entry["status"]).alias("status"),
        F.when(
            F.schema_of_variant(wait_time) == "BIGINT", wait_time.try_cast("int")
        ).alias("wait_time"),
    )
    return F.when(entry["entityType"] == RIDE_ENTITY_TYPE, reading)


def parse_live_responses(polls: DataFrame) -> DataFrame:
    """Parse each poll's `payload` into `readings`, a possibly empty array of attractions.

    `problem` gives the reason for an empty array: failed, unreadable, no_list or no_attractions.
    """
    attractions = F.filter(
        F.transform("entries", _parse_reading), lambda reading: reading.isNotNull()
    )
    empty_error_code = F.when(F.size("readings") == 0, "no_attractions")
    return (
        _parse_payload_entries(polls, LIVE_PAYLOAD_SCHEMA, "liveData")
        .withColumn(
            "readings", F.coalesce(attractions, F.array().cast(READINGS_SCHEMA))
        )
        .withColumn("problem", F.coalesce("problem", empty_error_code))
        .drop("entries")
    )


def flatten_readings(polls: DataFrame) -> DataFrame:
    """Explode parsed polls into one row per reading, keeping the other poll columns."""
    # An inner explode would make Spark add a size filter, which parses the payload again.
    exploded = polls.select("*", F.inline_outer("readings")).drop("readings")
    return exploded.filter(F.col("position").isNotNull())


def parse_schedule_responses(polls: DataFrame) -> DataFrame:
    """Parse each poll's `payload` into schedule `entries` and a nullable `problem` code."""
    return _parse_payload_entries(polls, SCHEDULE_PAYLOAD_SCHEMA, "schedule")
