"""Spanish and English captions for the daily report."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from queuelens.functions.clock import WEEKDAYS
from queuelens.functions.text import truncate_text
from queuelens.settings import TIERS

# Character limit that chat services impose on image captions.
CAPTION_LIMIT = 1024
RIDE_NAME_LIMIT = 32


@dataclass(frozen=True)
class CaptionLabels:
    """Localized caption labels for one language."""

    title: str
    weekdays: tuple[str, ...]
    tiers: tuple[str, ...]
    peak: str
    best: str
    operating: str


CAPTION_LABELS = {
    "es": CaptionLabels(
        title="Resumen del día",
        weekdays=(
            "lunes",
            "martes",
            "miércoles",
            "jueves",
            "viernes",
            "sábado",
            "domingo",
        ),
        tiers=("Estrella", "Popular", "Familiar"),
        peak="Hora pico",
        best="Mejor hora",
        operating="Atracciones en marcha",
    ),
    "en": CaptionLabels(
        title="Daily summary",
        weekdays=WEEKDAYS,
        tiers=("Star rides", "Popular", "Family"),
        peak="Peak hour",
        best="Best hour",
        operating="Rides running",
    ),
}


def ride_lines(rides: Column) -> Column:
    """Format an array of ranked rides, one line each, with name and mean wait in whole minutes."""
    lines = F.transform(
        rides,
        lambda ride: F.concat(
            F.substring(ride.ride_name, 1, RIDE_NAME_LIMIT),
            F.lit(" — "),
            F.bround(ride.avg_wait).cast("long").cast("string"),
            F.lit(" min"),
        ),
    )
    return F.array_join(lines, "\n")


def _format_tier_section(tier: int, heading: str) -> Column:
    rides = F.filter("top_rides", lambda ride: ride.tier == tier)
    return F.when(
        F.size(rides) > 0, F.concat(F.lit(f"{heading}:\n"), ride_lines(rides))
    )


def _format_metric(column: str, pattern: str) -> Column:
    return F.when(
        F.col(column).isNotNull(), F.format_string(pattern, column)
    ).otherwise("?")


def _format_hour_line(label: str, hour_column: str, wait_column: str) -> Column:
    return F.format_string(
        "%s: %s (%s min)",
        F.lit(label),
        _format_metric(hour_column, "%d:00 UTC"),
        _format_metric(wait_column, "%d"),
    )


def build_caption(labels: CaptionLabels) -> Column:
    """Build the caption for a report row: heading, top rides per tier, then daily metrics."""
    heading = F.format_string(
        "%s · %s\n%s, %s",
        F.lit(labels.title),
        "park_name",
        F.get(F.lit(list(labels.weekdays)), F.weekday("report_date")),
        F.col("report_date").cast("string"),
    )
    metrics = F.concat_ws(
        "\n",
        _format_hour_line(labels.peak, "peak_hour", "peak_wait"),
        _format_hour_line(labels.best, "best_hour", "best_wait"),
        F.format_string(
            "%s: %s%%", F.lit(labels.operating), _format_metric("pct_operating", "%d")
        ),
    )
    sections = map(_format_tier_section, TIERS, labels.tiers)
    return truncate_text(
        F.concat_ws("\n\n", heading, *sections, metrics), CAPTION_LIMIT
    )
