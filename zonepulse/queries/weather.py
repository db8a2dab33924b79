"""Queries on observed and forecast weather."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators import monitoring, responses, summaries, weather
from zonepulse.plans import ingest
from zonepulse.queries.dataset import Dataset, DatasetSource
from zonepulse.schemas import WEATHER_MEASURES


def station_hourly_weather(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Aggregate observations by station and hour, summing precipitation and averaging the other measures."""
    return Dataset(spark, folder).station_hours


def aggregate_weather(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Aggregate observations into hourly citywide weather and return the saved table."""
    data = Dataset(spark, folder)
    input_path = data.stored(
        data.observations.select("station_id", "datetime", *WEATHER_MEASURES),
        "observations",
    )
    return ingest.roll_up_weather(spark, input_path, data.output("weather.parquet"))


def station_outages(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Find the gaps of consecutive hours in which a station reported no observations."""
    return weather.station_outages(Dataset(spark, folder).station_hours)


def approx_weather_medians(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute the approximate median of each measure per station and month."""
    return summaries.weather_medians(Dataset(spark, folder).observations)


def validate_weather_responses(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return each weather response's validation status: usable for forecasting, or the reason it is not."""
    return Dataset(spark, folder).examined_responses.select(
        "response_id", "start_utc", "status"
    )


def parse_weather_responses(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Explode all parseable responses into hourly entries with local and UTC timestamps."""
    return responses.explode_hourly_entries(Dataset(spark, folder).examined_responses)


def weather_horizons(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the 48-hour forecast horizon of each valid response as of its fetch time."""
    return responses.explode_horizons(Dataset(spark, folder).examined_responses).drop(
        "start_utc"
    )


def weather_forecast_error(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute weather forecast error against station observations, by lead time in hours."""
    data = Dataset(spark, folder)
    return monitoring.weather_forecast_error(
        responses.explode_horizons(data.examined_responses), data.city_weather
    )
