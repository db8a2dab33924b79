"""Queries on the feature table and model inputs."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.functions.calendar import calendar_columns
from zonepulse.models import encoding
from zonepulse.operators import features, monitoring
from zonepulse.operators.baselines import training_rows
from zonepulse.operators.responses import explode_horizons
from zonepulse.plans import ingest
from zonepulse.queries.dataset import Dataset, DatasetSource
from zonepulse.session import map_concurrently


def _build_feature_table(data: Dataset, fill_weather: bool) -> DataFrame:
    inputs = [(data.counts_for_one_pass, "counts"), (data.city_weather, "weather")]
    counts_path, weather_path = map_concurrently(
        data.spark, lambda table: data.stored(*table), inputs
    )
    return ingest.store_features(
        data.spark,
        counts_path,
        weather_path,
        data.output("features.parquet"),
        fill_weather,
    )


def build_features(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Write and return the feature table: hourly zone counts with citywide weather and calendar columns."""
    return _build_feature_table(Dataset(spark, folder), fill_weather=False)


def build_features_filled(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Write and return the feature table with missing weather values forward-filled within each zone."""
    return _build_feature_table(Dataset(spark, folder), fill_weather=True)


def calendar_features(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return calendar features and the holiday flag for every pickup hour, without filtering by date range."""
    return features.build_calendar_table(Dataset(spark, folder).pickups, "pickup_time")


def feature_weather_coverage(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return per-zone counts of missing and forward-filled weather values, and the maximum age of a filled value."""
    return features.weather_coverage(Dataset(spark, folder).features_for_one_pass)


def tree_feature_table(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Build the training and holdout features for the tree models."""
    return features.build_tree_features(Dataset(spark, folder).split_features)


def category_index(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the ordinal encoding of the tree models' categorical features, including levels unseen in training."""
    return encoding.category_index(
        Dataset(spark, folder).split_counts.withColumns(calendar_columns("hour"))
    )


def preprocessing_statistics(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the imputation values, means, scales and cardinalities of the linear model's features."""
    return encoding.compute_preprocessing_statistics(
        training_rows(Dataset(spark, folder).split_features)
    ).drop("levels")


def linear_design_matrix(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Encode each feature row as a sparse vector for the linear model."""
    return encoding.build_design_matrix(Dataset(spark, folder).split_features)


def feature_drift(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Compare weather feature statistics across training, holdout and serving data."""
    data = Dataset(spark, folder)
    return monitoring.feature_drift(
        data.split_features, explode_horizons(data.examined_responses)
    )
