"""Features for the wait time model: calendar, park and ride history.

Lags are measured in rows, not minutes, because polling is irregular and pauses overnight. No
feature includes the row's own wait time, which avoids target leakage. Calendar features use UTC.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from queuelens.functions.clock import SATURDAY, utc_date, utc_hour, utc_weekday
from queuelens.functions.text import null_to_empty
from queuelens.operators.joins import join_lookup
from queuelens.operators.ranking import with_row_number
from queuelens.operators.series import CHUNK_ROWS, over_trailing_rows
from queuelens.plans.dimensions import ride_directory
from queuelens.session import materialize
from queuelens.settings import OPERATING
from queuelens.sources.tables import Source, Tables, open_tables, open_warehouse

# Waits outside this range are mostly placeholders or errors.
MODELLED_WAIT_RANGE = (1, 120)

LAGS = (1, 4, 96, 672)
MEAN_WINDOWS = (4, 96)
MAX_WINDOW = 4

# Minimum number of preceding rows per measurement; only the longest lag may be null.
WARM_UP_ROWS = 96

FEATURES = (
    "hour",
    "dayofweek",
    "month",
    "is_weekend",
    "is_holiday",
    "has_event",
    "park_encoded",
    "tier",
    *(f"lag_{k}" for k in LAGS),
    *(f"roll_mean_{k}" for k in MEAN_WINDOWS),
    f"roll_max_{MAX_WINDOW}",
)

ROW_KEY = ["measurement_id", "park_id"]
SERIES_ORDER = ["ts", "measurement_id"]
UNKNOWN_PARK_CODE = 0


def operating_waits(waits_df: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Select the non-null waits of operating rides, with a `has_event` flag and `extra_columns`."""
    return waits_df.filter(
        (F.col("status") == OPERATING) & F.col("wait_time").isNotNull()
    ).select(
        "ride_id",
        *SERIES_ORDER,
        "wait_time",
        (null_to_empty("evento") != "").cast("int").alias("has_event"),
        *extra_columns,
    )


def modelled_waits(tables: Tables) -> DataFrame:
    """Return the waits used for training: those of operating rides within `MODELLED_WAIT_RANGE`."""
    waits_df = operating_waits(tables.read("wait_times"))
    return waits_df.filter(F.col("wait_time").between(*MODELLED_WAIT_RANGE))


def tiered_rides(tables: Tables) -> DataFrame:
    """Return the rides that have a tier, with their parks. Only these can be modelled."""
    return ride_directory(tables).filter(F.col("tier").isNotNull())


def with_holiday(df: DataFrame, tables: Tables, ts_column: str = "ts") -> DataFrame:
    """Add `is_holiday` by `country` and UTC date. Holidays on the same day are deduplicated."""
    join_keys = ["country", "holiday_date"]
    holidays_df = tables.read("holidays").select(*join_keys).distinct()
    dated_df = df.withColumn("holiday_date", utc_date(ts_column))
    flagged_df = join_lookup(
        dated_df, holidays_df.withColumn("is_holiday", F.lit(1)), *join_keys, how="left"
    )
    return flagged_df.fillna(0, "is_holiday").drop("holiday_date")


def calendar_features(ts: Column | str) -> dict[str, Column]:
    """Return the four UTC calendar features of a timestamp, keyed by column name."""
    return {
        "hour": utc_hour(ts),
        "dayofweek": utc_weekday(ts),
        "month": F.month(utc_date(ts)),
        "is_weekend": (utc_weekday(ts) >= SATURDAY).cast("int"),
    }


def build_park_codes(tables: Tables, waits_df: DataFrame | None = None) -> DataFrame:
    """Label-encode the parks with modelled waits as `park_encoded`, from 0 in `park_name` order.

    Pass `waits_df` to reuse modelled waits that are already loaded.
    """
    ride_ids_df = (
        (modelled_waits(tables) if waits_df is None else waits_df)
        .select("ride_id")
        .distinct()
    )
    park_names_df = (
        join_lookup(ride_ids_df, tiered_rides(tables), "ride_id")
        .select("park_name")
        .distinct()
    )
    park_code = (F.col("place") - 1).cast("int").alias("park_encoded")
    return materialize(
        with_row_number(park_names_df, ["park_name"]).select("park_name", park_code)
    )


def with_park_code(df: DataFrame, codes_df: DataFrame) -> DataFrame:
    """Add `park_encoded`, using `UNKNOWN_PARK_CODE` for parks missing from `codes_df`."""
    return df.join(codes_df, "park_name", "left").fillna(
        UNKNOWN_PARK_CODE, "park_encoded"
    )


def _with_history_features(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Add lag and rolling features. Means use a running sum, so cost is independent of width."""

    def lag(column: str, offset: int) -> Column:
        return F.lag(column, offset).over(window)

    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_df = df.withColumn(
        "_sum", F.coalesce(F.sum("wait_time").over(preceding_window), F.lit(0))
    )
    recent_waits = [lag("wait_time", offset + 1) for offset in range(MAX_WINDOW)]
    return cumulative_df.withColumns(
        {
            **{f"lag_{k}": lag("wait_time", k) for k in LAGS},
            **{
                f"roll_mean_{k}": (F.col("_sum") - lag("_sum", k)) / k
                for k in MEAN_WINDOWS
            },
            f"roll_max_{MAX_WINDOW}": F.greatest(*recent_waits),
        }
    ).drop("_sum")


def build_features_and_codes(
    tables: Tables, cutoff: datetime | None = None, chunk_rows: int = CHUNK_ROWS
) -> tuple[DataFrame, DataFrame]:
    """Return the features and wait of each modelled row with enough history, and the park codes.

    The measurements are scanned once, materializing only the rows and columns later steps need.
    """
    waits_df = materialize(modelled_waits(tables).filter(F.col("ride_id").isNotNull()))
    codes_df = build_park_codes(tables, waits_df)
    if cutoff is not None:
        waits_df = waits_df.filter(F.col("ts") < cutoff)
    features_df = with_features(
        waits_df, SERIES_ORDER, tables, codes_df, WARM_UP_ROWS, chunk_rows
    )
    return (
        features_df.select(*ROW_KEY, "ride_id", "ts", "wait_time", *FEATURES),
        codes_df,
    )


def with_features(
    waits_df: DataFrame,
    order_by: Sequence[str],
    tables: Tables,
    codes_df: DataFrame,
    warm_up_rows: int,
    chunk_rows: int = CHUNK_ROWS,
) -> DataFrame:
    """Add `park_id` and the features, keeping waits with at least `warm_up_rows` preceding rows."""
    rides_df = with_park_code(tiered_rides(tables), codes_df).select(
        "ride_id", "park_id", "park_encoded", "tier", "country"
    )

    def add_history(df: DataFrame, window: WindowSpec) -> DataFrame:
        has_enough_history = F.lag("wait_time", warm_up_rows).over(window).isNotNull()
        return _with_history_features(df, window).withColumn(
            "_warm", has_enough_history
        )

    history_df = over_trailing_rows(
        waits_df, ["ride_id"], order_by, max(LAGS), add_history, chunk_rows
    )
    eligible_df = join_lookup(
        history_df.filter("_warm").drop("_warm"), rides_df, "ride_id"
    )
    return with_holiday(eligible_df, tables).withColumns(calendar_features("ts"))


def training_set(spark: SparkSession, source: Source) -> DataFrame:
    """Select the measurements suitable for modelling, with event and public holiday flags."""
    tables = open_tables(spark, source)
    waits_df = join_lookup(modelled_waits(tables), ride_directory(tables), "ride_id")
    ride_columns = ["ride_id", "park_name", "country", "ride_name", "tier"]
    return with_holiday(waits_df, tables).select(
        *ROW_KEY, *ride_columns, "ts", "wait_time", "has_event", "is_holiday"
    )


def ride_features(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write the 15 features of every measurement with enough history to `ride_features`."""
    warehouse = open_warehouse(spark, source, output)
    features_df, _ = build_features_and_codes(warehouse)
    return warehouse.replaced("ride_features").write(features_df)


def park_encoding(
    spark: SparkSession, source: Source, *, output: str | None = None
) -> DataFrame:
    """Write each park's integer code to `park_encoding`. Parks that aren't `known` get code 0."""
    warehouse = open_warehouse(spark, source, output)
    codes_df = build_park_codes(warehouse).withColumn("known", F.lit(True))
    parks_df = with_park_code(warehouse.read("parks"), codes_df).fillna(False, "known")
    mapping_df = parks_df.select("park_name", "park_id", "park_encoded", "known")
    return warehouse.replaced("park_encoding").write(mapping_df)
