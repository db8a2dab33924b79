"""Backtests of baseline forecasts that need no trained model. `split_df` is the output of `temporal_split`."""

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from zonepulse.functions.calendar import week_hour
from zonepulse.functions.clock import add_hours, hours_between, wall_clock
from zonepulse.functions.metrics import mae, missing_rate, scores, smape
from zonepulse.operators.baselines import (
    PROFILE_KEYS,
    lag_count_by_rows,
    holdout_rows,
    holdout_start,
    training_rows,
    week_hour_profile,
    with_hourly_lags,
    with_training_means,
)
from zonepulse.schemas import BASELINE_MEAN, HOLDOUT_DAYS, HOURS_PER_WEEK, ZONE


def _coverage_and_error(predictions: DataFrame | GroupedData) -> DataFrame:
    n_scored, *error_metrics = scores()
    return predictions.agg(
        n_scored, F.count_if(F.isnull("prediction")).alias("n_missing"), *error_metrics
    )


def seasonal_naive(counts_df: DataFrame, lag_rows: int = HOURS_PER_WEEK) -> DataFrame:
    """Evaluate the seasonal naive forecast (each zone's count `lag_rows` rows earlier) over the full history."""
    return _coverage_and_error(
        counts_df.withColumn("prediction", lag_count_by_rows(lag_rows))
    )


def backtest_time_lag(
    counts_df: DataFrame, lag_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Evaluate the count exactly `lag_hours` earlier as a forecast, per zone. Missing hours give null predictions."""
    predictions_df = with_hourly_lags(counts_df, {"prediction": lag_hours})
    return predictions_df.groupBy(ZONE).agg(F.count("*").alias("n_rows"), *scores())


def backtest_week_hour_mean(split_df: DataFrame) -> DataFrame:
    """Evaluate the hour-of-week profile on the holdout set, skipping rows with no profile value."""
    profile_df = week_hour_profile(training_rows(split_df)).withColumnRenamed(
        BASELINE_MEAN, "prediction"
    )
    return _coverage_and_error(
        holdout_rows(split_df).join(profile_df, PROFILE_KEYS, "left")
    )


def calendar_predictions(split_df: DataFrame) -> DataFrame:
    """Predict the holdout set from the profile, falling back to the zone mean. Unseen zones get null predictions."""
    return with_training_means(split_df).withColumn(
        "prediction", F.coalesce(BASELINE_MEAN, "zone_mean")
    )


def backtest_calendar_overall(split_df: DataFrame) -> DataFrame:
    """Evaluate `calendar_predictions`, including the missing prediction rate before and after the fallback."""
    return calendar_predictions(split_df).agg(
        F.count("*").alias("n_holdout"),
        F.count("prediction").alias("n_scored"),
        missing_rate(BASELINE_MEAN).alias("missing_rate_before"),
        missing_rate("prediction").alias("missing_rate_after"),
        mae(),
        smape(),
    )


def backtest_baselines_by_period(
    counts_df: DataFrame, period_col: str, holdout_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Evaluate the `seasonal_naive`, `week_hour` and `calendar` baselines per value of `period_col`, in one pass."""
    period_stats_df = counts_df.groupBy(period_col).agg(
        F.sum("trip_count").alias("n_trips"),
        add_hours(F.max("hour"), -24 * holdout_days).alias("cutoff"),
    )
    joined_df = counts_df.join(period_stats_df, period_col).withColumn(
        "week_hour", week_hour("hour")
    )
    train_mean = F.avg(F.when(F.col("hour") < F.col("cutoff"), F.col("trip_count")))
    profile_window = Window.partitionBy(period_col, *PROFILE_KEYS)
    zone_window = Window.partitionBy(period_col, ZONE)
    models = {
        "seasonal_naive": F.lag("trip_count", HOURS_PER_WEEK)
        .over(zone_window.orderBy("hour"))
        .cast("double"),
        "calendar": F.coalesce(
            train_mean.over(profile_window), train_mean.over(zone_window)
        ),
        "week_hour": train_mean.over(profile_window),
    }
    id_cols = [period_col, "n_trips", "cutoff", "hour", "trip_count"]
    predictions_df = joined_df.repartition(period_col, ZONE).select(
        *id_cols, *(prediction.alias(name) for name, prediction in models.items())
    )
    unpivoted_df = predictions_df.unpivot(
        id_cols, list(models), "model_name", "prediction"
    )
    evaluation_df = unpivoted_df.filter(
        "model_name = 'seasonal_naive' OR hour >= cutoff"
    )
    return _coverage_and_error(
        evaluation_df.groupBy(period_col, "model_name", "n_trips", "cutoff")
    )


def backtest_calendar_by_zone(split_df: DataFrame) -> DataFrame:
    """Evaluate `calendar_predictions` per zone, including the number of rows that used the fallback."""
    return (
        calendar_predictions(split_df)
        .groupBy(ZONE)
        .agg(
            F.count("*").alias("n_holdout"),
            F.count("prediction").alias("n_scored"),
            (F.count("prediction") - F.count(BASELINE_MEAN)).alias("n_fallback"),
            mae(),
            smape(),
        )
    )


def backtest_rolling_origin(
    counts_df: DataFrame, fold_days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Evaluate the calendar forecast with rolling-origin cross-validation. Fold 0 is the most recent.

    Each fold trains on all earlier (higher-numbered) folds, so cumulative means over the folds give all
    predictions in one pass, regardless of the number of folds.
    """
    fold_hours = 24 * fold_days
    latest_cutoff = wall_clock(holdout_start(counts_df, fold_days))
    fold = F.greatest(
        F.ceil(hours_between("hour", latest_cutoff) / fold_hours), F.lit(0)
    ).cast("int")
    with_folds_df = counts_df.withColumns(
        {"fold": fold, "week_hour": week_hour("hour")}
    )

    train_window = Window.orderBy(F.desc("fold")).rangeBetween(
        Window.unboundedPreceding, -1
    )
    with_fallback_df = with_folds_df.withColumn(
        "zone_mean", F.avg("trip_count").over(train_window.partitionBy(ZONE))
    )
    prediction = F.coalesce(
        F.avg("trip_count").over(train_window.partitionBy(PROFILE_KEYS)), "zone_mean"
    )
    fold_metrics_df = (
        with_fallback_df.withColumn("prediction", prediction)
        .groupBy("fold")
        .agg(F.count("*").alias("n_validation"), *scores())
    )
    # An unpartitioned window is safe here because there is only one row per fold.
    return fold_metrics_df.select(
        "fold",
        add_hours(latest_cutoff, F.col("fold") * -fold_hours).alias("cutoff"),
        F.sum("n_validation").over(train_window).alias("n_train"),
        *fold_metrics_df.columns[1:],
    ).filter("n_train > 0")


def backtest_smoothed_profile(
    split_df: DataFrame, smoothing_factor: float = 0.3
) -> DataFrame:
    """Evaluate an exponentially smoothed hour-of-week profile per zone.

    Each (zone, hour of week) pair gains one count a week, so its history is a short array that can be aggregated
    within the row.
    """
    history_window = (
        Window.partitionBy(PROFILE_KEYS)
        .orderBy("hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    with_history_df = split_df.withColumn(
        "past", F.collect_list("trip_count").over(history_window)
    )
    smoothed_count = F.aggregate(
        "past",
        F.lit(None).cast("double"),
        lambda acc, count: F.coalesce(
            smoothing_factor * count + (1 - smoothing_factor) * acc, count
        ),
    )
    predictions_df = holdout_rows(with_history_df).withColumn(
        "prediction", smoothed_count
    )
    return predictions_df.groupBy(ZONE).agg(F.count("*").alias("n_holdout"), *scores())
