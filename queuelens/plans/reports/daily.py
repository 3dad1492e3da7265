"""Daily report: one row per park-day with metrics, top rides, star ride curve and captions."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.text import report_slug
from queuelens.plans.dimensions import with_brand
from queuelens.plans.reports.captions import CAPTION_LABELS, build_caption, ride_lines
from queuelens.plans.reports.park_days import (
    DAY,
    day_cells,
    day_figures,
    day_hours,
    day_totals,
    ranked_rides,
    scheduled_days,
    star_hours,
    waits_during,
)
from queuelens.session import cached
from queuelens.settings import MIN_ROWS_PER_RIDE
from queuelens.sources.tables import Source, Tables, open_warehouse

STAR_RIDE_PLACEHOLDER = "—"
REPORT_GRAIN = ("ride_key", "ride_name", "tier", "utc_hour")

HEADLINE_COLUMNS = [
    *DAY,
    "park_name",
    "slug",
    "star_ride",
    "peak_hour",
    "peak_wait",
    "best_hour",
    "best_wait",
    "pct_operating",
]


def scheduled_days_with_park_name(tables: Tables) -> DataFrame:
    """Return the scheduled days of registered parks, with their `park_name`."""
    return scheduled_days(tables).join(
        tables.read("parks").select("park_id", "park_name"), "park_id"
    )


def aggregate_ride_hours(
    waits: DataFrame, rides: DataFrame, days: DataFrame
) -> DataFrame:
    """Aggregate waits by ride and hour, as the input to every report section.

    A ride has at most 24 rows per day, however often it is measured. The result is repartitioned
    by park-day once, so the individual sections need no further shuffles.
    """
    opening_hours = days.select(*DAY, "opening_time", "closing_time")
    return day_cells(waits, rides, opening_hours, *REPORT_GRAIN).repartition(*DAY)


def build_reports(ride_hours: DataFrame, days: DataFrame) -> DataFrame:
    """Build the full report for each park-day in `days`.

    Besides the headline columns and captions, it includes the data needed to render the report
    image: `top_rides`, `star_curve`, and the `brand` that determines the colours.
    """
    ranked = ranked_rides(ride_hours)
    ride_struct = F.struct("tier", "place", "ride_name", "avg_wait", "bar_share")
    top_rides = ranked.groupBy(*DAY).agg(
        F.sort_array(F.collect_list(ride_struct)).alias("top_rides")
    )
    star_curves = (
        star_hours(ride_hours, ranked)
        .groupBy(*DAY)
        .agg(
            F.min("star_ride").alias("star_ride"),
            F.sort_array(F.collect_list(F.struct("utc_hour", "avg_wait"))).alias(
                "star_curve"
            ),
        )
    )
    return (
        days.select(*DAY, "park_name")
        .join(day_figures(day_hours(ride_hours)), DAY, "left")
        .join(top_rides, DAY, "left")
        .join(star_curves, DAY, "left")
        .withColumns(
            {
                "slug": report_slug("park_name"),
                "star_ride": F.coalesce("star_ride", F.lit(STAR_RIDE_PLACEHOLDER)),
                "top_rides": F.coalesce("top_rides", F.array()),
                "star_curve": F.coalesce("star_curve", F.array()),
            }
        )
        .select(*HEADLINE_COLUMNS, "top_rides", "star_curve")
        .transform(with_brand)
        .withColumns(
            {
                f"caption_{lang}": build_caption(labels)
                for lang, labels in CAPTION_LABELS.items()
            }
        )
    )


@contextmanager
def _reports_with_enough_data(
    tables: Tables, day: date | None, minimum: int
) -> Iterator[DataFrame]:
    waits = tables.read("wait_times")
    schedule = scheduled_days(tables)
    days = scheduled_days_with_park_name(tables)
    if day is not None:
        schedule = schedule.filter(F.col("report_date") == day)
        waits = waits_during(waits, schedule)
    with cached(
        aggregate_ride_hours(waits, tables.read("rides"), schedule)
    ) as ride_hours:
        yield build_reports(
            ride_hours, day_totals(ride_hours, days, minimum).filter("enough_data")
        )


def daily_report(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    day: date | None = None,
    minimum: int = MIN_ROWS_PER_RIDE,
) -> DataFrame:
    """Build a report for every park-day with enough data, optionally limited to one `day`.

    Writes the full reports to `daily_reports`, partitioned by date, overwriting only the dates
    covered by this run. Returns their headline columns.
    """
    warehouse = open_warehouse(spark, source, output)
    with _reports_with_enough_data(warehouse, day, minimum) as reports:
        written = warehouse.replaced_by("daily_reports", "report_date").write_days(
            reports, day
        )
    return written.select(*HEADLINE_COLUMNS)


def daily_captions(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    day: date | None = None,
    minimum: int = MIN_ROWS_PER_RIDE,
) -> DataFrame:
    """Write one caption per daily report and language to `daily_captions`, partitioned by date."""
    warehouse = open_warehouse(spark, source, output)
    caption_structs = F.array(
        *(
            F.struct(
                F.lit(lang).alias("lang"), F.col(f"caption_{lang}").alias("caption")
            )
            for lang in CAPTION_LABELS
        )
    )
    with _reports_with_enough_data(warehouse, day, minimum) as reports:
        captions = reports.select(
            *DAY,
            ride_lines(F.col("top_rides")).alias("ride_lines"),
            F.inline(caption_structs),
        ).select(*DAY, "lang", "ride_lines", "caption")
        return warehouse.replaced_by("daily_captions", "report_date").write_days(
            captions, day
        )
