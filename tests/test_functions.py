"""Tests for scalar column expressions. The malformed strings are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql import functions as F

from backsight.clock import MonthRange, month_start
from backsight.functions.dates import ceil_to_day, seconds_between
from backsight.functions.ratios import percent_change, percent_change_or_zero
from backsight.functions.values import parse_date, parse_money
from backsight.operators.calendars import ReportingCalendar


def evaluate(spark, expression, inputs, schema="value string"):
    """Map each input to the expression's result. An input is a row tuple, or a scalar for a single-column row."""
    df = spark.createDataFrame(
        [item if isinstance(item, tuple) else (item,) for item in inputs], schema
    )
    return {
        item: result for item, (result,) in zip(inputs, df.select(expression).collect())
    }


def test_parse_money_accepts_only_plain_decimals(spark):
    valid = {
        text: Decimal(text) for text in ("900", "-0.5", "007.25", "9999999999999999.99")
    }
    malformed = dict.fromkeys(
        ["", " 7", "7\n", "+7", "7.", ".5", "1e3", "1.234", "1,250.00", "1" * 17, None]
    )
    assert evaluate(spark, parse_money("value"), valid | malformed) == valid | malformed


def test_parse_date_accepts_only_valid_full_iso_dates(spark):
    valid = {
        text: date.fromisoformat(text)
        for text in ("2024-02-29", "1582-10-10", "9999-12-31")
    }
    malformed = dict.fromkeys(
        [
            "2023-02-29",
            "2023-4-01",
            "2023",
            "2023-04-01 ",
            "2023-04-01T00",
            "0000-01-01",
            None,
        ]
    )
    assert evaluate(spark, parse_date("value"), valid | malformed) == valid | malformed


def test_percent_change_variants_differ_only_on_zero_base(spark):
    variants = F.array(
        percent_change("current", "base"), percent_change_or_zero("current", "base")
    )
    expected = {
        (15, 10): [50, 50],
        (0, 10): [-100, -100],
        (5, 0): [None, 0],
        (5, None): [None, None],
    }
    assert (
        evaluate(spark, variants, expected, "current bigint, base bigint") == expected
    )


def test_seconds_between_truncates_and_ignores_daylight_saving_time(spark):
    seconds = seconds_between(
        F.lit("2023-03-12 01:00:00.5").cast("timestamp_ntz"),
        F.col("value").cast("timestamp_ntz"),
    )
    expected = {
        "2023-03-12 01:00:01.499999": 0,
        "2023-03-12 01:00:01.5": 1,
        "2023-03-12 02:30:00.5": 5400,
    }
    assert evaluate(spark, seconds, expected) == expected


def test_ceil_to_day_rounds_up_except_at_midnight(spark):
    expected = {
        "2024-01-31 00:00:00": date(2024, 1, 31),
        "2024-01-31 00:00:00.000001": date(2024, 2, 1),
    }
    assert (
        evaluate(spark, ceil_to_day(F.col("value").cast("timestamp_ntz")), expected)
        == expected
    )


def test_calendar_positions_count_earlier_reporting_dates(spark):
    calendar = ReportingCalendar(date(2023, 1, 1), date(2023, 1, 16))
    expected = {
        "1970-01-01": 0,
        "2023-01-01": 0,
        "2023-01-03": 2,
        "2023-01-16": 4,
        "2030-01-01": 5,
        None: 5,
    }
    assert (
        evaluate(spark, calendar.position(F.col("value").cast("date")), expected)
        == expected
    )


def test_month_ranges_span_year_boundaries():
    months = MonthRange.ending(month_start(date(2024, 2, 29)), 3)
    assert (months.first, months.end, len(months)) == (
        date(2023, 12, 1),
        date(2024, 3, 1),
        3,
    )
    assert months.shifted(-12) == MonthRange(date(2022, 12, 1), date(2023, 2, 1))
    assert not MonthRange(months.last, months.first)
