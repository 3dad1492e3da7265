"""Date and time expressions, in UTC or in a park's local time zone.

None of these depends on `spark.sql.session.timeZone`.
"""

import zoneinfo
from collections.abc import Sequence
from datetime import date, datetime, time, timezone
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
SATURDAY = WEEKDAYS.index("Saturday")

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400

_ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}\z"
_ISO_TIMESTAMP_PATTERN = (
    r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)\z"
)


def timestamp_literal(micros: int | None) -> Column:
    """Build a timestamp literal from a `unix_micros` value, avoiding any time zone conversion."""
    return F.timestamp_micros(F.lit(micros).cast("long"))


def day_start(day: date) -> datetime:
    """Return midnight UTC at the start of `day`."""
    return datetime.combine(day, time.min, timezone.utc)


def utc_date(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(ts) / SECONDS_PER_DAY).cast("int")
    )


def epoch_hour(ts: Column | str) -> Column:
    """Return the number of whole hours since the Unix epoch."""
    return F.floor(F.unix_seconds(ts) / SECONDS_PER_HOUR)


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of day (0 to 23)."""
    return F.pmod(epoch_hour(ts), F.lit(24)).cast("int")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(epoch_hour(ts) * SECONDS_PER_HOUR)


def utc_weekday(ts: Column | str) -> Column:
    """Return the UTC day of the week (Monday = 0)."""
    return F.weekday(utc_date(ts))


def week_start(ts: Column | str) -> Column:
    """Return the Monday on or before the UTC date."""
    return F.date_sub(utc_date(ts), utc_weekday(ts))


def weekday_name(weekday: Column) -> Column:
    """Return the English name for a day of the week (Monday = 0)."""
    return F.get(F.lit(list(WEEKDAYS)), weekday)


def to_local_timestamp(
    ts: Column | str, zone: Column, common_zones: Sequence[str] = ()
) -> Column:
    """Shift a timestamp so its UTC fields show the local time in `zone`; null if `zone` is null.

    Spark parses a time zone column for every row, but a literal only once. Rows in one of
    `common_zones` use the literal path, which is several times faster.
    """
    fast_paths = [
        F.when(zone == name, F.from_utc_timestamp(ts, name)) for name in common_zones
    ]
    return F.coalesce(*fast_paths, F.from_utc_timestamp(ts, zone))


def local_date(ts: Column | str, zone: Column) -> Column:
    """Return the local date in `zone`, or null if `zone` is null."""
    return utc_date(to_local_timestamp(ts, zone))


def format_local_iso(ts: Column | str, zone: Column) -> Column:
    """An instant as local ISO 8601 text, such as 2026-04-01T10:00:00.000000+05:30."""
    local_ts = to_local_timestamp(ts, zone)
    local_ntz = F.timestamp_add(
        "MICROSECOND",
        F.unix_micros(local_ts),
        F.lit("1970-01-01").cast("timestamp_ntz"),
    )
    offset_minutes = ((F.unix_seconds(local_ts) - F.unix_seconds(ts)) / 60).cast("int")
    return F.format_string(
        "%s.%06d%s%02d:%02d",
        F.translate(F.substring(local_ntz.cast("string"), 1, 19), " ", "T"),
        F.pmod(F.unix_micros(ts), F.lit(1_000_000)),
        F.when(offset_minutes < 0, "-").otherwise("+"),
        F.floor(F.abs(offset_minutes) / 60),
        F.abs(offset_minutes) % 60,
    )


@cache
def _zone_names() -> str:
    if not (names := zoneinfo.available_timezones()):
        raise RuntimeError("Python knows no time zones; install the tzdata package.")
    return ",".join(sorted(names))


def valid_zone(name: Column) -> Column:
    """Return `name` if it is an IANA time zone that Spark supports, otherwise null."""
    is_iana = F.find_in_set(name, F.lit(_zone_names())) > 0
    is_supported = F.try_make_timestamp(
        *map(F.lit, (2000, 1, 1, 0, 0, 0)), name
    ).isNotNull()
    return F.when(is_iana & is_supported, name)


def parse_day(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def parse_instant(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, returning null if it is invalid or has no UTC offset."""
    with_seconds = F.regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return F.when(
        text.rlike(_ISO_TIMESTAMP_PATTERN), with_seconds.try_cast("timestamp")
    )
