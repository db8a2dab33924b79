"""Queries that backtest the baselines and the linear model."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.models import linear
from zonepulse.operators import backtests
from zonepulse.operators.frames import create_small_df
from zonepulse.operators.trips import hourly_zone_counts, valid_pickups
from zonepulse.plans import periods, training
from zonepulse.queries.dataset import Dataset, DatasetSource

log = logging.getLogger(__name__)

RIDGE_PENALTIES = (1, 10, 100, 1000)


def backtest_seasonal_naive(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Evaluate the seasonal naive baseline (a 168-row lag within each zone) over the full history."""
    return backtests.seasonal_naive(Dataset(spark, folder).counts_for_one_pass)


def backtest_lag_by_time(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return per-zone error metrics for a baseline that uses the count from the same hour one week earlier."""
    return backtests.backtest_time_lag(Dataset(spark, folder).counts_for_one_pass)


def backtest_week_hour(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Evaluate the per-zone hour-of-week mean on the 28-day holdout set."""
    return backtests.backtest_week_hour_mean(Dataset(spark, folder).split_counts)


def backtest_calendar(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Evaluate the hour-of-week mean with a zone-mean fallback, reporting missing rates before and after fallback."""
    return backtests.backtest_calendar_overall(Dataset(spark, folder).split_counts)


def backtest_by_zone(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return per-zone error metrics for the hour-of-week mean with fallback on the 28-day holdout set."""
    return backtests.backtest_calendar_by_zone(Dataset(spark, folder).split_counts)


def rolling_origin_backtest(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Evaluate the calendar baseline on consecutive 28-day folds, training only on data before each fold."""
    return backtests.backtest_rolling_origin(Dataset(spark, folder).counts)


def smoothed_profile_backtest(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return per-zone error metrics for an exponentially smoothed hour-of-week baseline."""
    return backtests.backtest_smoothed_profile(Dataset(spark, folder).split_counts)


def backtest_linear(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return least-squares predictions for each zone and hour in the 28-day holdout set."""
    backtest = training.backtest_linear(spark, Dataset(spark, folder).features_path)
    log.info("Linear model on the holdout: %s", backtest.metrics)
    return backtest.predictions


def linear_holdout_metrics(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return one row of linear model holdout metrics: MAE, sMAPE, mean count and MAE as a percentage of the mean."""
    metrics = training.backtest_linear(
        spark, Dataset(spark, folder).features_path
    ).metrics
    return create_small_df(
        spark,
        [metrics],
        "n_scored bigint, mae double, smape double, mean_count double, mae_pct double",
    )


def ridge_path(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the linear model's coefficient norm and holdout error at four ridge penalties."""
    path_df = linear.ridge_path(Dataset(spark, folder).split_features, RIDGE_PENALTIES)
    return path_df.withColumn("alpha", F.col("alpha").cast("int"))


def backtest_any_period(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Evaluate the three baselines for each calendar year with trips, using only that year's data."""
    data = Dataset(spark, folder)
    counts_path = data.stored(hourly_zone_counts(valid_pickups(data.pickups)), "counts")
    return periods.evaluate_periods(
        spark, counts_path, data.output("periods"), by_year=True
    ).scores
