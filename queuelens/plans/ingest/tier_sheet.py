"""Export, validate and import the spreadsheet used to assign ride tiers manually."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from queuelens.functions.ratios import round_half_even
from queuelens.operators.distributions import weighted_count, wait_sum
from queuelens.operators.ranking import with_rank
from queuelens.plans.dimensions import (
    SHEET_JOIN_KEY,
    ride_directory,
    sheet_tiers,
    with_sheet_key,
)
from queuelens.plans.studies.cohorts import (
    RECENT_DAYS,
    recent_measurement_counts,
    filter_typical_waits,
)
from queuelens.settings import AS_OF, TIERS
from queuelens.sources.schemas import TABLE_SCHEMAS
from queuelens.sources.tables import Source, Tables, open_tables, open_warehouse
from queuelens.sources.text_files import read_csv, read_csv_by_name, write_csv

SHEET_SCHEMA = """
    park_name string, ride_name string, avg_wait_min double, mediciones bigint, tier int,
    place int"""

MIN_ROWS_TO_CLASSIFY = 100


def export_tier_template(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    as_of: datetime = AS_OF,
    days: int = RECENT_DAYS,
) -> DataFrame:
    """Write `tier_template`, a CSV of rides with enough measurements and a blank tier to fill in.

    Each park's rides are sorted by mean wait, descending. Returns the sheet read back from the CSV.
    """
    warehouse = open_warehouse(spark, source, output)
    rides_df = (
        filter_typical_waits(
            recent_measurement_counts(warehouse, as_of, days, "wait_time")
        )
        .groupBy("park_name", "ride_name")
        .agg(
            round_half_even(wait_sum(), weighted_count()).alias("avg_wait_min"),
            weighted_count().alias("mediciones"),
            F.lit(None).cast("int").alias("tier"),
        )
        .filter(F.col("mediciones") > MIN_ROWS_TO_CLASSIFY)
    )
    sheet_df = with_rank(
        rides_df, [F.desc("avg_wait_min"), "ride_name"], within=["park_name"]
    )
    path = write_csv(
        sheet_df.orderBy("park_name", "place"), f"{warehouse.output}/tier_template"
    )
    return read_csv(spark, path, SHEET_SCHEMA)


def _apply_corrections(
    sheet_df: DataFrame, corrections: Mapping[str, int]
) -> DataFrame:
    if invalid := {
        name: tier for name, tier in corrections.items() if tier not in TIERS
    }:
        raise ValueError(f"Corrections must be one of the tiers {TIERS}: {invalid}")
    trimmed_name = F.trim("ride_name")
    overrides = [
        F.when(trimmed_name == name.strip(" "), tier)
        for name, tier in corrections.items()
    ]
    return sheet_df.select(
        "park_name", "ride_name", F.coalesce(*overrides, "tier").alias("tier")
    )


def _find_sheet_problems(sheet_df: DataFrame, tables: Tables) -> DataFrame:
    ride_keys_df = (
        with_sheet_key(ride_directory(tables)).select(*SHEET_JOIN_KEY).distinct()
    )
    is_valid = F.col("sheet_tier").isNotNull() & F.col("tier").isin(*TIERS)
    problem = (
        F.when(~is_valid.eqNullSafe(True), "unusable")
        .when(F.col("registered").isNull(), "unmatched")
        .when(F.col("tier") != F.col("sheet_tier"), "conflicting")
    )
    return (
        with_sheet_key(sheet_df)
        .join(sheet_tiers(sheet_df), SHEET_JOIN_KEY, "left")
        .join(
            ride_keys_df.withColumn("registered", F.lit(True)), SHEET_JOIN_KEY, "left"
        )
        .groupBy(problem.alias("problem"), "park_name", "ride_name", "tier")
        .agg(F.count("*").alias("n_rows"))
        .dropna(subset="problem")
    )


def tier_sheet_problems(spark: SparkSession, source: Source) -> DataFrame:
    """List the sheet rows that the merge would ignore, so they can be fixed beforehand.

    A row is unusable if it lacks either name or a valid tier, unmatched if its names match no
    ride, and conflicting if another row assigns the same ride a lower tier.
    """
    tables = open_tables(spark, source)
    return _find_sheet_problems(tables.read("tier_sheet"), tables)


def apply_tier_sheet(
    spark: SparkSession,
    source: Source,
    *,
    output: str | None = None,
    csv_path: str | None = None,
    corrections: Mapping[str, int] | None = None,
) -> DataFrame:
    """Merge the tiers from a completed template into the rides table.

    The sheet must have the columns `park_name`, `ride_name` and `tier`, in any order; extra columns
    are allowed. Without `csv_path`, the stored sheet is exported to `tier_sheet_csv` and read from
    there. `corrections` override the sheet by ride name. Ignored rows are reported in
    `tier_sheet_problems`. Returns every ride with its old and new tier.
    """
    warehouse = open_warehouse(spark, source, output)
    if csv_path is None:
        csv_path = write_csv(
            warehouse.read("tier_sheet"), f"{warehouse.output}/tier_sheet_csv"
        )
    raw_sheet_df = read_csv_by_name(spark, csv_path, TABLE_SCHEMAS["tier_sheet"])
    sheet_df = _apply_corrections(raw_sheet_df, corrections or {})
    warehouse.replaced("tier_sheet_problems").save(
        _find_sheet_problems(sheet_df, warehouse)
    )
    merged_df = (
        with_sheet_key(
            warehouse.read("rides").join(warehouse.read("parks"), "park_id", "left")
        )
        .join(sheet_tiers(sheet_df), SHEET_JOIN_KEY, "left")
        .withColumnRenamed("tier", "old_tier")
        .withColumn("tier", F.coalesce("sheet_tier", "old_tier"))
        .withColumn("changed", ~F.col("tier").eqNullSafe(F.col("old_tier")))
    )
    warehouse.changes("rides").save(merged_df.filter("changed"))
    return merged_df.select(
        "park_id", "ride_id", "old_tier", "sheet_tier", "tier", "changed"
    )
