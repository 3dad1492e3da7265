"""Tests for column expressions, using Python's datetime and Fraction as the reference."""

import math
from datetime import date, timedelta
from fractions import Fraction
from zoneinfo import ZoneInfo

from pyspark.sql import functions as F

from queuelens.functions import clock, ratios, text
from tests.support import at


def apply(spark, column_fn, values, data_type="string"):
    df = spark.createDataFrame([(value,) for value in values], f"x {data_type}")
    return df.select(column_fn(F.col("x"))).toArrow().column(0).to_pylist()


def test_local_times_handle_dst_and_half_hour_offsets(spark):
    zones = [
        "America/New_York",
        "Europe/Lisbon",
        "Australia/Adelaide",
        "America/St_Johns",
    ]
    start_dates = ["1969-12-31", "2026-03-08", "2026-03-29", "2026-04-04"]
    cases = [
        (at(start, minutes=50 * step, microseconds=step), zone)
        for start in start_dates
        for step in range(40)
        for zone in zones
    ]
    zone_col = F.col("zone")
    actual_df = spark.createDataFrame(cases, "ts timestamp, zone string").select(
        clock.utc_hour(clock.to_local_timestamp("ts", zone_col, zones[:2])),
        clock.local_date("ts", zone_col),
        clock.format_local_iso("ts", zone_col),
        clock.week_start("ts"),
        clock.weekday_name(clock.utc_weekday("ts")),
    )
    for (ts, zone_name), row in zip(cases, actual_df.collect()):
        local_ts = ts.astimezone(ZoneInfo(zone_name))
        monday = ts.date() - timedelta(ts.weekday())
        local_iso = local_ts.isoformat(timespec="microseconds")
        assert tuple(row) == (
            local_ts.hour,
            local_ts.date(),
            local_iso,
            monday,
            f"{ts:%A}",
        )


def test_only_iana_names_are_valid_zones(spark):
    invalid = ["europe/paris", "Mars/Olympus", "+02:00", "PST", "UTC,GMT", "", None]
    assert apply(spark, clock.valid_zone, invalid) == [None] * len(invalid)
    assert apply(spark, clock.valid_zone, ["UTC", "Asia/Kolkata"]) == [
        "UTC",
        "Asia/Kolkata",
    ]


def test_parse_day_requires_valid_iso_date(spark):
    date_strings = [
        "2024-02-29",
        "2026-02-29",
        "2026-3-1",
        "2026-03-01 ",
        "2026-03-01\n",
        "TBD",
        None,
    ]
    assert (
        apply(spark, clock.parse_day, date_strings) == [date(2024, 2, 29)] + [None] * 6
    )


def test_parse_instant_requires_utc_offset(spark):
    valid = [
        "2026-04-01T10:00:00+05:30",
        "2026-04-01T04:30Z",
        "2026-04-01T00:30:00.000-0400",
    ]
    invalid = ["2026-04-01T10:00:00", "2026-04-01", "2026-04-31T10:00:00Z", "now", ""]
    assert apply(spark, clock.parse_instant, valid) == [at("2026-04-01 04:30")] * 3
    assert apply(spark, clock.parse_instant, invalid) == [None] * 5


def test_ratio_rounding_matches_exact_fractions(spark):
    cases = [
        (numerator, denominator)
        for numerator in range(-260, 260)
        for denominator in (1, 3, 4, 20, 200)
    ]
    a, b = F.col("a"), F.col("b")
    actual_df = spark.createDataFrame([*cases, (5, 0)], "a bigint, b bigint").select(
        ratios.round_half_even(a, b), ratios.round_half_away(a, b)
    )
    *rounded_rows, div_by_zero_row = actual_df.collect()
    for (numerator, denominator), (half_even, half_away) in zip(cases, rounded_rows):
        exact = Fraction(numerator, denominator)
        assert half_even == float(round(exact, 1))
        assert (
            half_away
            == math.copysign(math.floor(abs(exact) * 10 + Fraction(1, 2)), numerator)
            / 10
        )
    assert tuple(div_by_zero_row) == (None, None)


def test_uplift_requires_positive_baseline(spark):
    def compute_uplift(baseline):
        return ratios.uplift_percent(F.lit(15), baseline)

    assert apply(spark, compute_uplift, [10, 0, -5, None], "int") == [
        50.0,
        None,
        None,
        None,
    ]


def test_classify_by_keywords_uses_first_matching_rule(spark):
    def classify_brand(name):
        return text.classify_by_keywords(
            name, {"A": ["alpha", "Beta"], "G": ["gamma"]}, "none"
        )

    assert apply(spark, classify_brand, ["Gamma BETA", "xgammax", "delta"]) == [
        "A",
        "G",
        "none",
    ]


def test_folder_names_are_sanitized_only_when_needed(spark):
    names = ["Plain", "Peñón", "Peñén", "🎢" * 100]
    plain, accented, _, truncated = apply(
        spark, lambda name: text.safe_folder_name(name, True), names
    )
    assert (plain, accented) == ("Plain", "Peñón") and len(truncated.encode()) < 80
    ascii_names = apply(spark, lambda name: text.safe_folder_name(name, False), names)
    assert len(set(ascii_names)) == 4 and all(name.isascii() for name in ascii_names)


def test_truncate_text_counts_code_points(spark):
    actual = apply(
        spark, lambda value: text.truncate_text(value, 5), ["🎢" * 5, "🎢" * 6]
    )
    assert actual == ["🎢" * 5, "🎢🎢..."]
