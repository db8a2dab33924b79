"""Queries on historical demand and pickup zones."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from zonepulse.models import zones
from zonepulse.operators import patterns, summaries, trends
from zonepulse.operators.baselines import training_rows
from zonepulse.operators.features import build_tree_features
from zonepulse.plans import ingest
from zonepulse.queries.dataset import Dataset, DatasetSource


def zone_dimension(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Write and return the zone dimension table, which shares its join key with trips and forecasts."""
    data = Dataset(spark, folder)
    return ingest.store_zones(
        spark, data.path("taxi_zones"), data.output("zones.parquet")
    )


def citywide_hourly_demand(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return hourly trip totals across all zones."""
    return trends.citywide_hourly_demand(Dataset(spark, folder).counts_for_one_pass)


def daily_trend_report(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the first year's daily trips with 7-day and 28-day moving averages, temperature and precipitation."""
    data = Dataset(spark, folder)
    return trends.daily_trend(
        data.features_for_one_pass, data.first_day, date(data.first_day.year + 1, 1, 1)
    )


def borough_daily_demand(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return daily trip totals by borough, with each borough's share and busiest zone."""
    data = Dataset(spark, folder)
    return trends.borough_daily_demand(data.counts_for_one_pass, data.zones)


def rain_effect_by_zone(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute each zone's demand uplift in rainy hours relative to dry hours at the same hour of week."""
    data = Dataset(spark, folder)
    return patterns.rain_effect(data.counts, data.city_weather)


def holiday_effect(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compare each zone's demand on each holiday with the same weekday in nearby weeks."""
    return patterns.holiday_effect(Dataset(spark, folder).counts_for_one_pass)


def demand_surges(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Find runs of consecutive hours in which a zone's demand was at least three times its baseline."""
    return patterns.detect_demand_surges(Dataset(spark, folder).counts_for_one_pass)


def zone_autocorrelation(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compute the autocorrelation of each zone's demand at lags of one hour, one day and one week."""
    return patterns.autocorrelation(Dataset(spark, folder).counts)


def approx_demand_quantiles(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the approximate median, 90th and 99th percentiles of hourly demand for each zone."""
    return summaries.demand_quantiles(Dataset(spark, folder).counts_for_one_pass)


def zone_weather_models(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Estimate the effects of temperature, rain and holidays on each zone's demand relative to its profile."""
    return zones.weather_effects(
        training_rows(build_tree_features(Dataset(spark, folder).split_features))
    )


def cluster_zone_profiles(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Group zones into four clusters by their weekly demand profiles."""
    return zones.cluster_profiles(Dataset(spark, folder).counts_for_one_pass)
