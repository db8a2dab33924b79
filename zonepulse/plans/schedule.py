"""Replay the hourly forecast schedule against an archive of weather responses."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.clock import (
    add_hours,
    ceil_hour,
    horizon_start,
    hours_between,
    seconds_between,
    wall_clock,
)
from zonepulse.operators import responses
from zonepulse.operators.serving import build_inference_features, round_predictions
from zonepulse.plans.forecasting import Forecaster, ForecastSettings
from zonepulse.schemas import MODEL_WEATHER_MEASURES
from zonepulse.sources.scratch import materialize
from zonepulse.sources.tables import write_parquet
from zonepulse.sources.weather import read_weather_responses

# Runs start this long after every UTC hour.
RUN_DELAY = timedelta(minutes=15)


def run_schedule(
    forecaster: Forecaster, weather: str, out: str, run_log_path: str
) -> DataFrame:
    """Replay all hourly runs from the first response to the last, write the run log and publish the latest forecast.

    Each run uses the latest response available at run time that covers its horizon. If there is none, its
    `status` is `no_weather` and the forecast from `live_run_utc` stays live. The system clock is never read.
    """
    spark = forecaster.baseline.profile.sparkSession
    settings = forecaster.settings
    responses_df = read_weather_responses(spark, weather)
    first_run, last_run = map(
        wall_clock,
        responses_df.agg(
            _next_run_time(F.min("fetched_utc")), _next_run_time(F.max("fetched_utc"))
        ).first(),
    )
    valid_df = materialize(
        responses.filter_valid_responses(settings.examine(responses_df)).drop(
            "body", "horizon"
        ),
        "usable_responses",
    )
    run_responses_df = _choose_responses(valid_df, last_run, settings).join(
        valid_df, "response_id"
    )
    horizon_start_col = horizon_start("run_utc", settings.timezone)
    served_runs_df = materialize(
        responses.shift_horizon_start(
            run_responses_df, horizon_start_col, settings.horizon_hours
        ).drop("entries"),
        "served_runs",
    )

    if latest_served_utc := served_runs_df.agg(F.max("run_utc")).first()[0]:
        predictions_df = forecaster.predict(
            served_runs_df.filter(F.col("run_utc") == wall_clock(latest_served_utc))
        )
        forecaster.publish(
            materialize(predictions_df, "forecast"), latest_served_utc, weather, out
        )

    runs_df = _explode_hourly_runs(spark.range(1), first_run, last_run).join(
        served_runs_df, "run_utc", "left"
    )
    is_published = F.isnotnull("response_id")
    # An unpartitioned window is acceptable here because there is only one row per hour.
    live_run_utc = F.max(F.when(is_published, F.col("run_utc"))).over(
        Window.orderBy("run_utc")
    )
    run_log_df = runs_df.join(
        _run_totals(forecaster, served_runs_df), "run_utc", "left"
    ).select(
        "run_utc",
        F.when(is_published, "published").otherwise("no_weather").alias("status"),
        "response_id",
        seconds_between("fetched_utc", "run_utc").alias("weather_age_seconds"),
        "total_prediction",
        live_run_utc.alias("live_run_utc"),
    )
    return write_parquet(run_log_df, run_log_path)


def _next_run_time(timestamp: Column) -> Column:
    return ceil_hour(timestamp - F.lit(RUN_DELAY)) + F.lit(RUN_DELAY)


def _explode_hourly_runs(
    df: DataFrame, first_run: Column, last_run: Column
) -> DataFrame:
    """Explode each row into one row per hourly `run_utc` from `first_run` to `last_run`, inclusive."""
    offsets = F.when(
        first_run <= last_run, F.sequence(F.lit(0), hours_between(first_run, last_run))
    )
    return df.withColumn("run_utc", F.explode(offsets)).withColumn(
        "run_utc", add_hours(first_run, F.col("run_utc"))
    )


def _choose_responses(
    valid_df: DataFrame, last_run: Column, settings: ForecastSettings
) -> DataFrame:
    """Select the latest eligible response per run, if any, deduplicating by run range before exploding."""
    run_ranges_df = valid_df.groupBy(
        _next_run_time(F.col("fetched_utc")).alias("first_run"),
        responses.last_covered_start(settings.horizon_hours).alias("last_start"),
    ).agg(F.max(F.struct("fetched_utc", "response_id")).alias("response"))
    candidates_df = _explode_hourly_runs(
        run_ranges_df, F.col("first_run"), F.least("last_start", last_run)
    )
    eligible_df = candidates_df.filter(
        horizon_start("run_utc", settings.timezone) <= F.col("last_start")
    )
    return eligible_df.groupBy("run_utc").agg(
        F.max("response")["response_id"].alias("response_id")
    )


def _run_totals(forecaster: Forecaster, served_runs_df: DataFrame) -> DataFrame:
    """Sum predictions per run. Runs that share a response mostly overlap, so hours are deduplicated before scoring."""
    settings = forecaster.settings
    join_keys = ["response_id", "hour_utc"]
    horizon_df = responses.explode_horizons(
        served_runs_df, settings.timezone, keep=["run_utc"]
    )
    distinct_hours_df = horizon_df.select(
        *join_keys, "local_hour", *MODEL_WEATHER_MEASURES
    ).distinct()
    scored_df = forecaster.model.score(
        build_inference_features(
            forecaster.baseline, distinct_hours_df, settings.holidays
        )
    )
    citywide_df = (
        round_predictions(scored_df)
        .groupBy(join_keys)
        .agg(F.sum("prediction").alias("trips"))
    )
    return (
        horizon_df.join(citywide_df, join_keys)
        .groupBy("run_utc")
        .agg(F.sum("trips").alias("total_prediction"))
    )
