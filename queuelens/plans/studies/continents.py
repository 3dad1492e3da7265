"""Approximate time zones and typical opening hours by continent.

These do not depend on park configuration, so they also cover unconfigured parks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from queuelens.functions.clock import utc_hour

# Representative time zone per continent; any other continent falls back to UTC.
CONTINENT_ZONES = {
    "North America": "America/New_York",
    "Europe": "Europe/Paris",
    "Asia": "Asia/Tokyo",
    "Oceania": "Australia/Sydney",
    "South America": "America/Mexico_City",
}

# First and last hour (inclusive) in which parks are usually open.
TYPICAL_OPENING_HOURS = {
    "North America": (9, 23),
    "Europe": (9, 23),
    "Oceania": (10, 18),
}
DEFAULT_OPENING_HOURS = (9, 22)


def with_continent_hour(df: DataFrame) -> DataFrame:
    """Add `clock_hour`, the hour in the continent's time zone, and a `usually_open` flag."""
    continent = F.col("continent")
    hour = F.col("clock_hour")
    local_time_cases = [
        F.when(continent == name, F.from_utc_timestamp("ts", zone))
        for name, zone in CONTINENT_ZONES.items()
    ]
    is_open_cases = [
        F.when(continent == name, hour.between(*bounds))
        for name, bounds in TYPICAL_OPENING_HOURS.items()
    ]
    with_hour = df.withColumn(
        "clock_hour", utc_hour(F.coalesce(*local_time_cases, "ts"))
    )
    return with_hour.withColumn(
        "usually_open", F.coalesce(*is_open_cases, hour.between(*DEFAULT_OPENING_HOURS))
    )
