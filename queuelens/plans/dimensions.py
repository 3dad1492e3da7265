"""Dimension lookups that enrich measurements with ride, park, local time, tier and event."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from queuelens.functions.clock import parse_day, valid_zone, to_local_timestamp
from queuelens.functions.text import classify_by_keywords
from queuelens.operators.joins import join_lookup
from queuelens.settings import TIERS
from queuelens.sources.tables import Tables

BrandKeywords = Mapping[str, Sequence[str]]

# Keywords that identify each brand in a park name; the first match wins.
BRANDS = {"Zelvara": ["zelvara"], "Quorvex": ["quorvex"], "Nine Kites": ["nine kites"]}
OTHER_BRAND = "Other"

DEFAULT_OPERATOR = "Independent"
SHEET_JOIN_KEY = ["sheet_park", "sheet_ride"]

# Maximum number of branches when unrolling an expression evaluated for every measurement.
MAX_BRANCHES = 16


def operator_name() -> Column:
    """Return the `operator` column, with nulls replaced by `DEFAULT_OPERATOR`."""
    return F.coalesce("operator", F.lit(DEFAULT_OPERATOR))


def with_brand(rows: DataFrame, brands: BrandKeywords = BRANDS) -> DataFrame:
    """Add `brand`, inferred from keywords in `park_name`. No park configuration is required."""
    return rows.withColumn(
        "brand", classify_by_keywords("park_name", brands, OTHER_BRAND)
    )


def valid_events() -> Column:
    """Parse `eventos`, keeping events with a name and a valid date range, in priority order."""
    parsed_events = F.transform(
        "eventos",
        lambda event, position: F.struct(
            parse_day(event.desde).alias("first_day"),
            parse_day(event.hasta).alias("last_day"),
            position.alias("position"),
            event.nombre.alias("event_name"),
        ),
    )
    return F.filter(
        parsed_events,
        lambda event: event.event_name.isNotNull()
        & (event.first_day <= event.last_day),
    )


def event_name_on(day: Column) -> Column:
    """Return the name of the first of a park's `events` that covers `day`, or null if none does.

    The array is small and stored with the other park attributes, which avoids a calendar join.
    """
    return F.get(
        F.filter("events", lambda event: _event_covers_day(event, day)), 0
    ).event_name


def with_event_name(rows: DataFrame, tables: Tables, day: Column) -> DataFrame:
    """Add `event_name` for each row's `park_name` on `day`, like `event_name_on` for large inputs.

    The event arrays are joined by park, since a copy per ride would exceed the size estimate used
    for the broadcast check. Higher-order functions disable whole-stage codegen, so the search is
    unrolled by index for short arrays.
    """
    max_events = (
        tables.read("park_config").agg(F.max(F.array_size("eventos"))).first()[0]
    )
    if not max_events or max_events > MAX_BRANCHES:
        event_name = event_name_on(day)
    else:
        events = [F.get("events", index) for index in range(max_events)]
        event_name = F.coalesce(
            *(
                F.when(_event_covers_day(event, day), event.event_name)
                for event in events
            )
        )
    park_events_df = configured_parks(tables).select("park_name", "events")
    return (
        join_lookup(rows, park_events_df, "park_name")
        .withColumn("event_name", event_name)
        .drop("events")
    )


def measurement_local_time(tables: Tables) -> Column:
    """Convert `ts` to the park's `timezone`, with a fast path for the most common timezones."""
    zones_df = filter_valid_timezone(
        tables.read("park_config").withColumn("timezone", _valid_timezone())
    )
    zone_counts_df = (
        zones_df.groupBy("timezone").count().orderBy(F.desc("count"), "timezone")
    )
    return to_local_timestamp(
        "ts",
        F.col("timezone"),
        [row.timezone for row in zone_counts_df.take(MAX_BRANCHES)],
    )


def _event_covers_day(event: Column, day: Column) -> Column:
    return day.between(event.first_day, event.last_day)


def _valid_timezone() -> Column:
    return valid_zone(F.col("timezone"))


def configured_parks(tables: Tables) -> DataFrame:
    """Read the park configuration, nulling invalid timezones and keeping only valid `events`."""
    return tables.read("park_config").select(
        F.col("name").alias("park_name"),
        "entity_id",
        "country",
        "continent",
        _valid_timezone().alias("timezone"),
        operator_name().alias("operator"),
        valid_events().alias("events"),
    )


def parks_by_entity_id(tables: Tables) -> DataFrame:
    """Return the configured park for each `entity_id`, with its `park_id` if it is registered."""
    registered_df = tables.read("parks").select("park_name", "park_id")
    return configured_parks(tables).join(registered_df, "park_name", "left")


def filter_valid_timezone(df: DataFrame) -> DataFrame:
    """Keep only rows with a non-null `timezone`."""
    return df.filter(F.col("timezone").isNotNull())


def ride_directory(tables: Tables) -> DataFrame:
    """Join rides to their parks. A ride listed by two parks appears once for each."""
    return tables.read("rides").join(tables.read("parks"), "park_id")


def configured_ride_directory(tables: Tables) -> DataFrame:
    """Return the ride directory with each park's `timezone` and `operator`, if configured."""
    config_df = configured_parks(tables).select("park_name", "timezone", "operator")
    rides_df = ride_directory(tables).join(config_df, "park_name", "left")
    return rides_df.withColumn("operator", operator_name())


def with_sheet_key(rows: DataFrame) -> DataFrame:
    """Add the trimmed park and ride names that form the join key to the tier sheet."""
    return rows.withColumns(
        {"sheet_park": F.trim("park_name"), "sheet_ride": F.trim("ride_name")}
    )


def sheet_tiers(sheet_df: DataFrame) -> DataFrame:
    """Deduplicate the sheet to one `sheet_tier` per ride, keeping the lowest valid tier."""
    valid_df = (
        with_sheet_key(sheet_df)
        .dropna(subset=SHEET_JOIN_KEY)
        .filter(F.col("tier").isin(*TIERS))
    )
    return valid_df.groupBy(*SHEET_JOIN_KEY).agg(F.min("tier").alias("sheet_tier"))


def with_sheet_tier(rides_df: DataFrame, tables: Tables) -> DataFrame:
    """Replace each ride's registered `tier` with the tier sheet's value, or null if it has none."""
    tiers_df = sheet_tiers(tables.read("tier_sheet"))
    joined_df = with_sheet_key(rides_df).join(tiers_df, SHEET_JOIN_KEY, "left")
    return joined_df.drop("tier", *SHEET_JOIN_KEY).withColumnRenamed(
        "sheet_tier", "tier"
    )
