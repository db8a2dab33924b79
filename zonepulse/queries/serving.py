"""Queries that generate and serve forecasts."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.clock import local_to_utc
from zonepulse.models.registry import load_model
from zonepulse.operators import serving
from zonepulse.operators.baselines import Baseline, fit_baseline
from zonepulse.operators.documents import clean_entries
from zonepulse.operators.responses import explode_horizons
from zonepulse.plans import forecasting, retrain, schedule, training
from zonepulse.queries.dataset import Dataset, DatasetSource
from zonepulse.schemas import BASELINE_MEAN, CITY_TIMEZONE, TREE_FEATURES, ZONE
from zonepulse.sources.serving import read_forecast_documents, read_forecast_entries
from zonepulse.sources.store import TableStore

log = logging.getLogger(__name__)


def _baseline_paths(data: Dataset) -> tuple[str, str]:
    return data.output("baseline_profile.csv"), data.output("baseline.json")


def _build_inference_inputs(data: Dataset, baseline: Baseline) -> DataFrame:
    response, _ = forecasting.load_latest_weather(
        data.spark, data.path("weather_responses")
    )
    return serving.build_inference_features(baseline, explode_horizons(response))


def _publish_forecast(
    data: Dataset, name: str, blind_from: datetime | None = None
) -> forecasting.Forecast:
    """Save the baseline and publish a forecast using the latest weather, or without weather from `blind_from`."""
    paths = _baseline_paths(data)
    forecasting.store_baseline(data.spark, data.counts_path, *paths)
    model = data.path("model_trees")
    weather = None if blind_from else data.path("weather_responses")
    forecast = forecasting.publish_forecast(
        data.spark, model, weather, data.output(name), *paths, now=blind_from
    )
    log.info("%s", forecast)
    return forecast


def build_serving_baseline(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Save the serving baseline and return the reloaded hour-of-week profile and global mean."""
    data = Dataset(spark, folder)
    baseline = forecasting.store_baseline(
        spark, data.counts_path, *_baseline_paths(data)
    )
    return baseline.profile.withColumn("baseline_global_mean", baseline.fallback)


def resolve_baseline(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Summarize per zone the baseline loaded from both saved files and the one recomputed when a file is missing."""
    data = Dataset(spark, folder)
    profile_path, metadata_path = _baseline_paths(data)
    forecasting.store_baseline(spark, data.counts_path, profile_path, metadata_path)
    saved = forecasting.resolve_baseline(
        spark, profile_path, metadata_path, data.counts_path
    )
    recomputed = forecasting.resolve_baseline(
        spark, profile_path, data.output("absent.json"), data.counts_path
    )
    return saved.summary().unionByName(recomputed.summary())


def inference_frame(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Build the inference features for every zone and each of the next 48 hours."""
    data = Dataset(spark, folder)
    feature_cols = (feature for feature in TREE_FEATURES if feature != ZONE)
    return _build_inference_inputs(data, data.baseline).select(
        ZONE, "hour_utc", *feature_cols
    )


def generate_forecast(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Forecast the next 48 hours for every zone with the saved model."""
    return _publish_forecast(Dataset(spark, folder), "forecast.parquet").rows.select(
        ZONE, "hour", "prediction"
    )


def publish_forecast_document(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Publish the forecast as the JSON document for the map page and read it back."""
    document_path = _publish_forecast(Dataset(spark, folder), "forecast.json").path
    return read_forecast_documents(spark, document_path, value_type="bigint").drop(
        "document_id"
    )


def read_published_forecast(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Publish the forecast document and return its cleaned predictions, read in chunks to support any file size."""
    document_path = _publish_forecast(Dataset(spark, folder), "forecast.json").path
    return clean_entries(read_forecast_entries(spark, document_path)).select(
        ZONE, "hour_utc", "prediction"
    )


def serve_linear_run(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Train and save the linear model, reload it with its preprocessing, and forecast the next 48 hours."""
    data = Dataset(spark, folder)
    run_path = training.train_linear(
        spark, data.features_path, data.output("models")
    ).run.path
    scored = load_model(spark, run_path).score(
        _build_inference_inputs(data, fit_baseline(data.split_features))
    )
    return scored.select(ZONE, "hour_utc", "all_levels_seen", "prediction")


def prediction_intervals(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the saved model's forecast with 80% prediction intervals."""
    data = Dataset(spark, folder)
    forecast = data.model.score(
        _build_inference_inputs(data, fit_baseline(data.split_features))
    )
    return serving.prediction_intervals(forecast, data.model.score(data.tree_holdout))


def forecast_without_weather(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Forecast the 48 hours after the history ends without weather, as a fallback for weather service outages."""
    data = Dataset(spark, folder)
    now = data.counts.agg(local_to_utc(F.max("hour"), CITY_TIMEZONE)).first()[0]
    return _publish_forecast(data, "forecast.parquet", blind_from=now).rows.select(
        ZONE, "hour_utc", "prediction"
    )


def forecast_backfill(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Backfill forecasts from past weather responses and return the citywide total and peak per run and hour."""
    data = Dataset(spark, folder)
    forecaster = forecasting.Forecaster.load(data.path("model_trees"), data.baseline)
    store = TableStore(spark, data.output("past_runs"))
    return serving.run_totals(
        forecasting.backfill_forecasts(
            store, forecaster, data.path("weather_responses")
        )
    )


def retrain_and_forecast(
    spark: SparkSession, folder: DatasetSource, max_trees: int | None = None
) -> DataFrame:
    """Retrain the model from the raw tables and generate a forecast in one resumable run."""
    data = Dataset(spark, folder)
    forecast = retrain.retrain_and_forecast(
        spark,
        trips=[*data.feed_paths.values()],
        stations=data.path("station_readings"),
        weather=data.path("weather_responses"),
        run_folder=data.output("retraining"),
        out=data.output("forecast.json"),
        first_day=data.first_day,
        last_day=data.last_day,
        max_trees=max_trees,
    )
    return forecast.rows.select(ZONE, "hour_utc", BASELINE_MEAN, "prediction")


def backtest_as_served(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Backtest the saved model on every holdout zone-hour, comparing serving-time inputs with observed inputs."""
    data = Dataset(spark, folder)
    hours = serving.served_hours(data.examined_responses, data.counts)
    inputs = serving.served_and_observed_inputs(data.baseline, hours, data.city_weather)
    return serving.grid_errors(
        serving.round_predictions(data.model.score(inputs)), data.counts
    )


def scheduled_forecast_runs(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the run log of an hourly schedule that publishes only when a weather response covers the horizon."""
    data = Dataset(spark, folder)
    forecaster = forecasting.Forecaster.load(data.path("model_trees"), data.baseline)
    output_paths = data.output("forecast.json"), data.output("runs.parquet")
    return schedule.run_schedule(
        forecaster, data.path("weather_responses"), *output_paths
    )
