"""End-to-end pipeline from raw trips and weather to a retrained model and its published forecast."""

import json
import logging
from datetime import date, datetime, timedelta
from functools import partial

from pyspark.sql import SparkSession

from zonepulse.models.registry import LATEST
from zonepulse.plans import ingest
from zonepulse.plans.forecasting import (
    Forecast,
    ForecastSettings,
    publish_forecast,
    store_baseline,
)
from zonepulse.plans.training import train_model
from zonepulse.sources import files

log = logging.getLogger(__name__)


def retrain_and_forecast(
    spark: SparkSession,
    trips: files.InputPaths,
    stations: files.InputPaths,
    weather: str,
    run_folder: str,
    out: str,
    first_day: date,
    last_day: date,
    max_trees: int | None = None,
    now: datetime | None = None,
    settings: ForecastSettings = ForecastSettings(),
) -> Forecast:
    """Ingest, build features, train and save the baseline in `run_folder`, and only then publish to `out`.

    A stage's completion marker is written only after all its outputs are published. Rerunning with the same folder
    skips completed stages and runs the rest. Raises `ValueError` if the folder was initialized with different inputs.
    """
    inputs = {
        "trips": trips,
        "stations": stations,
        "days": [str(first_day), str(last_day)],
        "max_trees": max_trees,
    }
    _record_or_validate_inputs(
        spark, files.join(run_folder, "inputs.json"), json.dumps(inputs, indent=2)
    )

    run_path = partial(files.join, run_folder)
    counts_path = run_path("counts.parquet")
    city_weather_path = run_path("weather.parquet")
    features_path = run_path("features.parquet")
    observations_path = run_path(ingest.observations_filename(first_day, last_day))
    profile_path = run_path("baseline_profile.csv")
    metadata_path = run_path("baseline.json")
    stages = {
        "counts": lambda: ingest.ingest_trips(
            spark, trips, counts_path, start=first_day, end=last_day + timedelta(days=1)
        ),
        "observations": lambda: ingest.ingest_stations(
            spark, stations, run_folder, first_day, last_day
        ),
        "weather": lambda: ingest.roll_up_weather(
            spark, observations_path, city_weather_path
        ),
        "features": lambda: ingest.store_features(
            spark, counts_path, city_weather_path, features_path
        ),
        "model": lambda: train_model(
            spark, features_path, run_path("models"), "primary", max_trees
        ),
        "baseline": lambda: store_baseline(
            spark, counts_path, profile_path, metadata_path
        ),
    }
    for stage_name, run_stage in stages.items():
        if files.exists(spark, run_path("done", stage_name)):
            log.info("Reusing the %s of an earlier start", stage_name)
        else:
            run_stage()
            files.write_text(spark, run_path("done", stage_name), "")
    model_path = run_path("models", "primary", LATEST)
    return publish_forecast(
        spark,
        model_path,
        weather,
        out,
        profile_path,
        metadata_path,
        now=now,
        settings=settings,
    )


def _record_or_validate_inputs(
    spark: SparkSession, path: str, inputs_json: str
) -> None:
    if not files.exists(spark, path):
        files.write_text(spark, path, inputs_json)
    elif files.read_text(spark, path) != inputs_json:
        raise ValueError(
            f"The run folder was started with the other inputs in {path}; use a new folder"
        )
