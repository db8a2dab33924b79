"""Aggregate weather station readings into one citywide row per hour."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.clock import (
    add_hours,
    hour_bucket,
    hours_between,
    timestamp_from_parts,
)
from zonepulse.functions.demand import rain_flag
from zonepulse.operators.frames import coerce_types, drop_incomplete
from zonepulse.operators.ordering import with_position
from zonepulse.schemas import WEATHER_MEASURES, format_ddl_fields
from zonepulse.sources.scratch import materialize

STATION_HOUR = ("station_id", "hour")
TIME_PARTS = ("obs_year", "obs_month", "obs_day", "obs_hour", "obs_minute")

STATION_TOTALS_SCHEMA = f"""
    station_id string, hour timestamp_ntz,
    {format_ddl_fields((f"{measure}_sum" for measure in WEATHER_MEASURES), "double")},
    {format_ddl_fields((f"{measure}_count" for measure in WEATHER_MEASURES), "bigint")}"""


def observations(
    readings: DataFrame, start_date: date = date.min, end_date: date = date.max
) -> DataFrame:
    """Parse station readings from `start_date` to `end_date` inclusive, adding `datetime` and a rain flag.

    Readings with an invalid timestamp are dropped. Measures are cast to numbers, and non-numeric values become null.
    """
    # Station files span decades; filtering on the raw year column lets predicate pushdown skip most of the data.
    year_filtered = readings.filter(
        F.col("obs_year").between(start_date.year, end_date.year)
    )
    with_timestamp = year_filtered.withColumn(
        "datetime", timestamp_from_parts(*TIME_PARTS)
    )
    date_filtered = with_timestamp.filter(
        F.to_date("datetime").between(start_date.isoformat(), end_date.isoformat())
    )
    return coerce_types(date_filtered, numbers=WEATHER_MEASURES).withColumn(
        "is_rain", rain_flag("precipitation")
    )


def station_totals(parsed_readings: DataFrame) -> DataFrame:
    """Return the sum and non-null count of each measure per station and hour.

    Unlike means, these can be updated incrementally when more readings arrive for the same hour.
    """
    return (
        drop_incomplete(parsed_readings, "station_id")
        .groupBy("station_id", hour_bucket("datetime").alias("hour"))
        .agg(
            *(
                F.expr(f"sum({measure}) AS {measure}_sum")
                for measure in WEATHER_MEASURES
            ),
            *(
                F.expr(f"count({measure}) AS {measure}_count")
                for measure in WEATHER_MEASURES
            ),
        )
    )


def station_hourly_weather(totals: DataFrame) -> DataFrame:
    """Compute the mean of each measure per station-hour from `station_totals`.

    Precipitation is reported as the amount since the previous reading, so it is summed instead and defaults to 0.
    """
    measure_exprs = {
        measure: f"try_divide({measure}_sum, {measure}_count)"
        for measure in WEATHER_MEASURES
    }
    measure_exprs["precipitation"] = "coalesce(precipitation_sum, 0)"
    hourly = totals.selectExpr(
        *STATION_HOUR,
        *(f"{expr} AS {measure}" for measure, expr in measure_exprs.items()),
    )
    return hourly.withColumn("is_rain", rain_flag("precipitation"))


def citywide_hourly_weather(
    station_hours: DataFrame, count_stations: bool = False
) -> DataFrame:
    """Average each measure per hour, weighting stations equally. `is_rain` is set if any station reports rain."""
    citywide = station_hours.groupBy("hour").agg(
        *(F.expr(f"avg({measure}) AS {measure}") for measure in WEATHER_MEASURES),
        F.max("is_rain").alias("is_rain"),
        F.count("*").alias("n_stations"),
    )
    return citywide if count_stations else citywide.drop("n_stations")


def station_outages(station_hours: DataFrame) -> DataFrame:
    """Find gaps between each station's readings and count the hours in each gap with no data from any station.

    Hours with at least one reading are numbered sequentially. The difference between the positions at the two
    ends of a gap gives the number of hours covered by other stations, without exploding the gap into rows.
    """
    reported_hours = materialize(station_hours.select(*STATION_HOUR), "station_hours")
    city_hours, _ = with_position(
        reported_hours.select("hour").distinct(), ["hour"], "city_position"
    )
    station_window = Window.partitionBy("station_id").orderBy("hour")
    with_previous = reported_hours.join(city_hours, "hour").withColumns(
        {
            "previous": F.lag("hour").over(station_window),
            "n_covered": F.col("city_position")
            - F.lag("city_position").over(station_window)
            - 1,
        }
    )
    gap_hours = hours_between("previous", "hour") - 1
    return with_previous.filter(gap_hours > 0).select(
        "station_id",
        add_hours("previous", 1).alias("first_hour"),
        add_hours("hour", -1).alias("last_hour"),
        gap_hours.alias("n_hours"),
        (gap_hours - F.col("n_covered")).alias("n_citywide"),
    )
