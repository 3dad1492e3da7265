"""Load and validate the manually maintained park configuration."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.plans.dimensions import operator_name, valid_events
from queuelens.sources.tables import Source, open_warehouse
from queuelens.sources.text_files import read_config_json, write_config_json


def _count_event_days(events: Column) -> Column:
    """Count the distinct days covered by the events, without exploding their date ranges."""

    def make_state(day_count: Column, last_day: Column) -> Column:
        return F.struct(day_count.alias("days"), last_day.alias("until"))

    def merge_event(acc: Column, event: Column) -> Column:
        first_new_day = F.greatest(event.first_day, acc.until + 1)
        new_days = F.greatest(F.date_diff(event.last_day, first_new_day) + 1, F.lit(0))
        return make_state(acc.days + new_days, F.greatest(acc.until, event.last_day))

    initial_state = make_state(F.lit(0), F.lit(None).cast("date"))
    return F.aggregate(F.sort_array(events), initial_state, merge_event).days


def load_park_config(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    json_path: str | None = None,
) -> DataFrame:
    """Load a JSON array of park entries into `park_dimension`, with event counts per park.

    Without `json_path`, the stored configuration is exported to `park_config_json` and loaded
    from there. Entries missing a name or an entity id are written to `rejected_config`. Events
    without a name or a valid date range are counted as unusable and otherwise ignored.
    """
    warehouse = open_warehouse(spark, source, output)
    if json_path is None:
        config_df = warehouse.read("park_config")
        json_path = write_config_json(config_df, f"{warehouse.output}/park_config_json")
    entries_df = read_config_json(spark, json_path)
    has_required_fields = F.col("name").isNotNull() & F.col("entity_id").isNotNull()
    parks_df = warehouse.read("parks").select(
        F.col("park_name").alias("name"), "park_id"
    )
    event_counts = {
        "events_listed": F.array_size("eventos"),
        "events_unusable": F.array_size("eventos") - F.array_size("events"),
        "event_names": F.array_size(F.array_distinct("events.event_name")),
        "event_days": _count_event_days(F.col("events")),
    }
    dimension_df = (
        entries_df.filter(has_required_fields)
        .withColumn("events", valid_events())
        .join(parks_df, "name", "left")
        .select(
            "name",
            "entity_id",
            "timezone",
            operator_name().alias("operator"),
            "park_id",
            *(
                F.coalesce(count, F.lit(0)).cast("long").alias(name)
                for name, count in event_counts.items()
            ),
        )
    )
    warehouse.replaced("rejected_config").save(entries_df.filter(~has_required_fields))
    return warehouse.replaced("park_dimension").write(dimension_df)
