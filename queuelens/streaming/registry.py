"""Register new rides as they first appear in the live feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.operators.joins import join_lookup
from queuelens.operators.ranking import top_k_per_group
from queuelens.plans.dimensions import parks_by_entity_id
from queuelens.session import cached
from queuelens.sources.feeds import flatten_readings
from queuelens.sources.stored import (
    list_committed_revisions,
    writer_with_success_marker,
    new_revision_path,
)
from queuelens.sources.tables import Source, Warehouse, open_warehouse

RIDE_KEY = ["park_id", "ride_id"]
OBSERVATION_ORDER = ["polled_at", "poll_id", "position"]
OBSERVATIONS_SCHEMA = """
    park_id bigint, ride_id string, polled_at timestamp, poll_id bigint, position int,
    ride_name string"""


def register_new_rides(warehouse: Warehouse, polls: DataFrame) -> None:
    """Register rides missing from the source, given a batch of parsed polls with a `park_id`.

    A ride takes its name from its earliest observation, which may arrive in a late poll. The
    observation is therefore persisted, and an earlier one updates the ride's name but not its tier.
    """
    observations_table = warehouse.keyed(
        "ride_sightings", OBSERVATIONS_SCHEMA, RIDE_KEY
    )
    readings = flatten_readings(polls.filter(F.col("park_id").isNotNull()))
    sort_key = F.struct(*OBSERVATION_ORDER)
    observation_updates = (
        top_k_per_group(
            readings.filter(F.col("ride_id") != ""), RIDE_KEY, OBSERVATION_ORDER, 1
        )
        .join(warehouse.source.read("rides"), RIDE_KEY, "left_anti")
        .join(
            observations_table.read().select(*RIDE_KEY, sort_key.alias("known")),
            RIDE_KEY,
            "left",
        )
        .filter(F.col("known").isNull() | (sort_key < F.col("known")))
    )
    rides_table = warehouse.changes("rides")
    with cached(observation_updates):
        if not observation_updates.isEmpty():
            # Save observations last, so that a retry after a failure picks up the same rides.
            ride_updates = observation_updates.join(
                rides_table.read().drop("ride_name"), RIDE_KEY, "left"
            )
            rides_table.save(ride_updates.fillna(True, "is_active"))
            observations_table.save(observation_updates)


def register_rides(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    every_seconds: int | None = None,
) -> DataFrame:
    """Register each attraction of a registered park under its earliest name in the feed.

    Returns all rides; `inserted` flags those added since the last completed run.
    """
    warehouse = open_warehouse(spark, source, output)
    completed_runs_path = f"{warehouse.output}/reported_rides"
    existing_keys = warehouse.source.read("rides").select(*RIDE_KEY)
    for last_run_path in list_committed_revisions(spark, completed_runs_path)[-1:]:
        existing_keys = existing_keys.union(
            spark.read.parquet(last_run_path)
        ).distinct()
    existing_rides = existing_keys.withColumn("inserted", F.lit(False))

    def process_batch(batch: DataFrame, _batch_label: str) -> None:
        parks = parks_by_entity_id(warehouse).select("entity_id", "park_id")

    stream = warehouse.stream("live_polls", files_per_batch)
    reported_keys = warehouse.changes("rides").read().select(*RIDE_KEY)
    writer_with_success_marker(reported_keys).parquet(
        new_revision_path(spark, completed_runs_path)
    )
    rides = (
        warehouse.read("rides")
        .join(existing_rides, RIDE_KEY, "left")
        .fillna(True, "inserted")
    )
    return rides.select(*RIDE_KEY, "ride_name", "tier", "inserted")
