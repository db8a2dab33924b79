"""Baseline backtests and the daily report for any period of stored history."""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators.backtests import backtest_baselines_by_period
from zonepulse.operators.frames import in_period
from zonepulse.operators.trends import daily_trips_by_period
from zonepulse.schemas import HOLDOUT_DAYS
from zonepulse.sources import files
from zonepulse.sources.history import read_counts
from zonepulse.sources.tables import EmptyResultError, write_parquet

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PeriodReport:
    """The score and daily output tables, and the number of trips outside the requested date range."""

    scores: DataFrame
    daily: DataFrame
    n_trips_left_out: int


def evaluate_periods(
    spark: SparkSession,
    history: files.InputPaths,
    out_folder: str,
    first_day: date | None = None,
    last_day: date | None = None,
    by_year: bool = False,
    holdout_days: int = HOLDOUT_DAYS,
) -> PeriodReport:
    """Write `scores.parquet` and `daily.parquet` for a count or feature table, optionally filtered by date range.

    The rows form a single period labeled with its start year, or one period per calendar year with `by_year`.
    Periods are evaluated independently. Raises `EmptyResultError` if no rows match.
    """
    counts_df = read_counts(spark, history)
    in_date_range = in_period(
        "hour", first_day, last_day and last_day + timedelta(days=1)
    )
    first_year, n_excluded_trips = counts_df.agg(
        F.year(F.min(F.when(in_date_range, F.col("hour")))),
        F.sum(F.when(in_date_range, 0).otherwise(F.col("trip_count"))),
    ).first()
    if first_year is None:
        raise EmptyResultError(
            f"No trips to evaluate in {history!r}; {n_excluded_trips or 0} lie outside the days asked for"
        )
    if first_day or last_day:
        log.info("%d trips lie outside the days asked for", n_excluded_trips)
    period_counts_df = counts_df.filter(in_date_range).withColumn(
        "period_year", F.year("hour") if by_year else F.lit(first_year)
    )
    scores_df = backtest_baselines_by_period(
        period_counts_df, "period_year", holdout_days
    )
    daily_df = daily_trips_by_period(period_counts_df, "period_year")
    return PeriodReport(
        write_parquet(scores_df, files.join(out_folder, "scores.parquet")),
        write_parquet(daily_df, files.join(out_folder, "daily.parquet")),
        n_excluded_trips,
    )
