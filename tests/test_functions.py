"""Tests for column expressions against hand-computed expected values."""

from datetime import date

import pandas as pd
import pytest
from pandas.tseries.holiday import USFederalHolidayCalendar
from pyspark.sql import functions as F

from tests.support import parse_datetime, table
from zonepulse.functions import calendar, clock, demand, metrics, parsing

NEW_YORK = "America/New_York"
NAN = float("nan")


@pytest.fixture
def check(spark):
    """Return a helper that asserts a single-column function maps each key of `cases` to its value."""

    def assert_cases(column_fn, input_type: str, cases: dict) -> None:
        input_df = table(spark, f"value {input_type}", [(value,) for value in cases])
        results = [row[0] for row in input_df.select(column_fn("value")).collect()]
        assert dict(zip(cases, results)) == cases

    return assert_cases


def test_parse_number_accepts_only_finite_ascii_decimals(check):
    valid_cases = {" 4.5 ": 4.5, "+.5": 0.5, "5.": 5.0, "-1.2E1": -12.0}
    invalid_inputs = [
        "",
        ".",
        "-",
        "1-2",
        "1.2.3",
        "9" * 400,
        "T",
        "NaN",
        "inf",
        "3f",
        "3d",
        "1,5",
        "1e999",
    ]
    invalid_inputs += ["0x10", "−3", "５", "1 2", "4\n", None]
    check(parsing.parse_number, "string", valid_cases | dict.fromkeys(invalid_inputs))


def test_zone_id_truncates_towards_zero(check):
    check(
        parsing.zone_id,
        "double",
        {7.7: 7, -5.9: -5, 1e15: None, 1e30: None, NAN: None, None: None},
    )


def test_parse_wall_clock_accepts_only_valid_local_timestamps(check):
    invalid_inputs = [
        "2024-02-30 00:00:00",
        "2024-01-05 24:00:00",
        "2024-01-05 10:00:60",
        "2024-01-05",
        "2024-01-05 10:00:00Z",
    ]
    valid_cases = {" 2024-03-10T02:30:00.25 ": parse_datetime("2024-03-10 02:30:00.25")}
    check(
        parsing.parse_wall_clock, "string", valid_cases | dict.fromkeys(invalid_inputs)
    )


def test_parse_instant_normalizes_offsets_to_utc(check):
    equivalent_inputs = [
        "2023-11-05T06:00:00Z",
        "2023-11-05T01:00:00-05:00",
        "2023-11-05T05:30:00.000-00:30",
    ]
    invalid_inputs = [
        "2023-11-05T06:00:00",
        "2023-11-05 06:00:00Z",
        "2023-11-05T06:00Z",
        "2023-11-05T06:00:00+0100",
        "",
    ]
    check(
        parsing.parse_instant,
        "string",
        dict.fromkeys(equivalent_inputs, parse_datetime("2023-11-05 06:00"))
        | dict.fromkeys(invalid_inputs),
    )


@pytest.mark.parametrize("floor", [clock.floor_hour, clock.hour_bucket])
def test_flooring_preserves_hours_in_session_timezone_dst_gap(check, floor):
    cases = {
        "2024-03-10 02:30": "2024-03-10 02:00",
        "1969-12-31 23:59:59.999999": "1969-12-31 23:00",
    }
    check(
        floor,
        "timestamp_ntz",
        {parse_datetime(time): parse_datetime(hour) for time, hour in cases.items()},
    )


def test_local_to_utc_shifts_dst_gap_forward_and_picks_earlier_ambiguous_time(check):
    cases = {
        "2024-03-10 02:30": "2024-03-10 07:30",
        "2023-11-05 01:00": "2023-11-05 05:00",
    }
    check(
        lambda time: clock.local_to_utc(time, NEW_YORK),
        "timestamp_ntz",
        {parse_datetime(local): parse_datetime(utc) for local, utc in cases.items()},
    )


@pytest.mark.parametrize(
    "timezone, instant, label",
    [
        (NEW_YORK, "2024-11-03 05:00", "2024-11-03T01:00:00-04:00"),
        (NEW_YORK, "2024-11-03 06:00", "2024-11-03T01:00:00-05:00"),
        ("America/St_Johns", "2024-01-01 03:30", "2024-01-01T00:00:00-03:30"),
        ("UTC", "2024-03-10 02:30:15.75", "2024-03-10T02:30:15+00:00"),
    ],
)
def test_iso_timestamp_includes_local_utc_offset(check, timezone, instant, label):
    check(
        lambda time: clock.iso_timestamp(time, timezone),
        "timestamp_ntz",
        {parse_datetime(instant): label},
    )


def test_horizon_starts_at_next_local_hour(check):
    cases = dict.fromkeys(
        [parse_datetime("2024-01-01 10:00"), parse_datetime("2024-01-01 10:59:59.9")],
        parse_datetime("2024-01-01 11:00"),
    )
    check(lambda now: clock.horizon_start(now, NEW_YORK), "timestamp_ntz", cases)
    half_hour_offset_cases = {
        parse_datetime("2024-01-01 10:00"): parse_datetime("2024-01-01 10:30")
    }
    check(
        lambda now: clock.horizon_start(now, "Asia/Kolkata"),
        "timestamp_ntz",
        half_hour_offset_cases,
    )


def test_holiday_flag_matches_pandas_calendar(spark):
    days_df = spark.sql(
        "SELECT explode(sequence(DATE '1980-01-01', DATE '2040-12-31')) AS day"
    )
    holidays = {
        row.day for row in days_df.where(calendar.holiday_flag("day") == 1).collect()
    }
    assert holidays == set(
        USFederalHolidayCalendar()
        .holidays(pd.Timestamp("1980"), pd.Timestamp("2040-12-31"))
        .date
    )
    assert date(2021, 12, 31) in holidays and date(2023, 11, 11) not in holidays


def test_calendar_columns_at_year_boundaries(check):
    def build_calendar_array(time):
        return F.array(
            *calendar.calendar_columns(time).values(), calendar.week_hour(time)
        )

    cases = {
        parse_datetime("2023-01-01 00:00"): [0, 6, 1, 1, 52, 1, 0, 144],
        parse_datetime("2024-12-31 23:00"): [23, 1, 12, 366, 1, 0, 0, 47],
    }
    check(build_calendar_array, "timestamp_ntz", cases)


def test_rain_flag_requires_positive_precipitation(check):
    check(demand.rain_flag, "double", {None: 0, NAN: 0, 0.0: 0, -1.0: 0, 0.1: 1})


def test_predictions_round_half_to_even_and_clip_at_zero(check):
    check(
        demand.round_prediction, "double", {-0.7: 0, 0.5: 0, 2.5: 2, 3.5: 4, None: None}
    )


def test_demand_tier_lower_bounds_are_inclusive(check):
    check(
        demand.demand_tier,
        "double",
        {None: 1, -3: 1, 24.9: 1, 25: 2, 75: 3, 150: 4, 350: 5, 749: 5, 750: 6},
    )


def test_metrics_skip_missing_predictions(spark):
    scored_df = table(
        spark, "trip_count bigint, prediction double", [(20, 15), (20, 30), (5, None)]
    )
    metric_exprs = [
        *metrics.scores(),
        metrics.bias(),
        metrics.relative_mae(),
        metrics.missing_rate("prediction"),
    ]
    assert list(scored_df.agg(*metric_exprs).first()) == pytest.approx(
        [2, 7.5, 12 / 35, 2.5, 37.5, 1 / 3]
    )
