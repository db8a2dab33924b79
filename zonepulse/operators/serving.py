"""Build inference features from a baseline and forecast weather, and post-process predictions for publication."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.calendar import calendar_columns, week_hour
from zonepulse.functions.clock import add_hours, wall_clock
from zonepulse.functions.demand import (
    clip_at_zero,
    from_log_target,
    log_target,
    rain_flag,
    round_prediction,
)
from zonepulse.functions.metrics import bias, scores
from zonepulse.operators import responses
from zonepulse.operators.baselines import Baseline, add_baseline_feature
from zonepulse.operators.frames import repartition_across_cores
from zonepulse.operators.ordering import exact_quantiles
from zonepulse.schemas import (
    HOLDOUT_DAYS,
    HOURS_PER_WEEK,
    MODEL_WEATHER_MEASURES,
    ZONE,
    ZONE_HOUR_KEYS,
)
from zonepulse.sources.scratch import materialize


def build_inference_features(
    baseline: Baseline, horizons: DataFrame, holidays: bool = False
) -> DataFrame:
    """Build tree model features for every combination of baseline zone and row of `horizons`.

    Each zone is expanded to all 168 hours of the week, so an equi-join on the hour of the week
    yields the complete grid. `is_holiday` is 0 unless `holidays` is set.
    """
    calendar_features = calendar_columns("local_hour") | (
        {} if holidays else {"is_holiday": F.lit(0)}
    )
    hourly_features = horizons.withColumns(
        calendar_features
        | {"week_hour": week_hour("local_hour"), "is_rain": rain_flag("precipitation")}
    )
    week_hours = F.explode(F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))).alias(
        "week_hour"
    )
    baseline_grid = add_baseline_feature(
        baseline.zones.select(ZONE, week_hours), baseline.profile, baseline.fallback
    )
    # The join output is far larger than either input, so repartition both: Spark may stream either side.
    return repartition_across_cores(baseline_grid, ZONE, "week_hour").join(
        repartition_across_cores(hourly_features, "hour_utc"), "week_hour"
    )


def round_predictions(scored: DataFrame) -> DataFrame:
    """Round `prediction` for publication. Backtests score the unrounded value instead."""
    return scored.withColumn("prediction", round_prediction("prediction"))


def run_totals(predictions: DataFrame) -> DataFrame:
    """Return the citywide total and peak zone per forecast run and step, breaking ties by lowest zone ID."""
    step_keys = ["start_utc", "step", "response_id", "hour_utc"]
    # `min_by` on a struct forces a sort, so hash-aggregate the many duplicate prediction values first.
    preaggregated = predictions.groupBy(*step_keys, "prediction").agg(
        F.sum("prediction").alias("trips"), F.min(ZONE).alias(ZONE)
    )
    return preaggregated.groupBy(*step_keys).agg(
        F.sum("trips").alias("total_prediction"),
        F.max("prediction").alias("peak_prediction"),
        F.min_by(ZONE, F.struct(-F.col("prediction"), ZONE)).alias("peak_zone"),
    )


def with_bounds(
    scored: DataFrame,
    scored_holdout: DataFrame,
    low: float = 0.1,
    high: float = 0.9,
    min_residuals: int = 30,
) -> DataFrame:
    """Add `lower_bound` and `upper_bound` from the `low` and `high` quantiles of each zone's holdout residuals.

    Residuals are in log space, so the interval widens with demand. A zone with fewer than `min_residuals` falls
    back to the quantiles over all zones and is flagged `pooled`. A zone has at most one residual per holdout hour.
    """
    quantile_levels = {"lower_bound": low, "upper_bound": high}
    residual = (log_target("trip_count") - F.col("log_prediction")).alias("residual")
    residuals = materialize(scored_holdout.select(ZONE, residual), "residuals")
    pooled_quantiles = exact_quantiles(residuals, "residual", quantile_levels)
    zone_quantiles = (
        residuals.groupBy(ZONE)
        .agg(
            F.count("*").alias("n_residuals"),
            F.percentile("residual", [low, high]).alias("quantiles"),
        )
        .filter(F.col("n_residuals") >= min_residuals)
    )

    def compute_bound(index: int, name: str) -> Column:
        offset = F.coalesce(F.get("quantiles", index), F.lit(pooled_quantiles[name]))
        return clip_at_zero(from_log_target(F.col("log_prediction") + offset)).alias(
            name
        )

    return scored.join(zone_quantiles, ZONE, "left").select(
        *scored.columns,
        *(compute_bound(index, name) for index, name in enumerate(quantile_levels)),
        F.isnull("n_residuals").alias("pooled"),
    )


def prediction_intervals(
    forecast: DataFrame, scored_holdout: DataFrame, **options
) -> DataFrame:
    """Return rounded predictions with their prediction intervals. `options` are passed to `with_bounds`."""
    rounded_prediction = round_prediction("prediction").alias("prediction")
    intervals = with_bounds(forecast, scored_holdout, **options)
    return intervals.select(
        ZONE, "hour_utc", rounded_prediction, "lower_bound", "upper_bound", "pooled"
    )


def served_hours(
    parsed_responses: DataFrame, counts: DataFrame, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Return the weather from the latest response covering each holdout hour, omitting uncovered hours."""
    max_hour = wall_clock(counts.agg(F.max("hour")).first()[0])
    in_holdout = F.col("local_hour").between(
        add_hours(max_hour, -24 * holdout_days), max_hour
    )
    holdout_forecasts = responses.explode_horizons(
        parsed_responses, keep=["fetched_utc"]
    ).filter(in_holdout)
    recency_rank = F.row_number().over(
        Window.partitionBy("local_hour").orderBy(
            F.desc("fetched_utc"), F.desc("response_id")
        )
    )
    latest_forecasts = holdout_forecasts.withColumn("age", recency_rank).filter(
        "age = 1"
    )
    return materialize(
        latest_forecasts.select("hour_utc", "local_hour", *MODEL_WEATHER_MEASURES),
        "served_hours",
    )


def served_and_observed_inputs(
    baseline: Baseline, forecast_hours: DataFrame, city_weather: DataFrame
) -> DataFrame:
    """Union two feature grids labeled by `inputs`: `serving`, and `observed` with actual weather and holidays."""
    observed_weather = city_weather.selectExpr(
        "hour AS local_hour", *MODEL_WEATHER_MEASURES, "is_rain AS rained"
    )
    observed_hours = forecast_hours.drop(*MODEL_WEATHER_MEASURES).join(
        observed_weather, "local_hour", "left"
    )
    observed = build_inference_features(baseline, observed_hours, holidays=True)
    observed = observed.withColumns(
        {"is_rain": F.col("rained"), "inputs": F.lit("observed")}
    ).drop("rained")
    return (
        build_inference_features(baseline, forecast_hours)
        .withColumn("inputs", F.lit("serving"))
        .unionByName(observed)
    )


def grid_errors(predictions: DataFrame, counts: DataFrame) -> DataFrame:
    """Compute full-grid error metrics by `inputs` and `has_trips`. Backtests only cover zone-hours with trips."""
    with_actuals = predictions.withColumnRenamed("local_hour", "hour").join(
        counts, list(ZONE_HOUR_KEYS), "left"
    )
    has_trips = (F.col("trip_count") > 0).alias("has_trips")
    return (
        with_actuals.fillna({"trip_count": 0})
        .groupBy("inputs", has_trips)
        .agg(*scores(), bias())
    )
