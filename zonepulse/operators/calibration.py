"""Check how well a model's past errors predict its later errors. `scored_df` is a holdout with tree model predictions.

Each zone has at most one row per hour regardless of trip volume, which bounds the size of every group and window here.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.demand import from_log_target, log_target
from zonepulse.functions.metrics import mae
from zonepulse.operators.baselines import holdout_rows, temporal_split, training_rows
from zonepulse.operators.serving import with_bounds
from zonepulse.schemas import HOURS_PER_WEEK, ZONE, ZONE_HOUR_KEYS
from zonepulse.sources.scratch import materialize

# Counts within floating-point error of a bound are treated as inside the interval.
_BOUND_TOLERANCE = 1e-9


def interval_coverage(
    scored_df: DataFrame, evaluation_days: int = 14, **options
) -> DataFrame:
    """Compute per-zone prediction interval coverage over the last `evaluation_days`, calibrating on earlier errors.

    `options` are passed to `with_bounds`, whose default intervals should have a `coverage` of 0.8.
    """
    materialized_df = materialize(
        scored_df.select(*ZONE_HOUR_KEYS, "trip_count", "log_prediction"), "scored"
    )
    split_df = temporal_split(materialized_df, evaluation_days)
    is_below = F.col("trip_count") < F.col("lower_bound") - _BOUND_TOLERANCE
    is_above = F.col("trip_count") > F.col("upper_bound") + _BOUND_TOLERANCE
    return (
        with_bounds(holdout_rows(split_df), training_rows(split_df), **options)
        .groupBy(ZONE, "pooled")
        .agg(
            F.count("*").alias("n_scored"),
            F.count_if(is_below).alias("n_below"),
            F.count_if(is_above).alias("n_above"),
            F.avg((~is_below & ~is_above).cast("int")).alias("coverage"),
            F.avg(F.col("upper_bound") - F.col("lower_bound")).alias("mean_width"),
        )
    )


def evaluate_bias_correction(
    scored_df: DataFrame, delay_hours: int = 48, lookback_hours: int = HOURS_PER_WEEK
) -> DataFrame:
    """Compute each zone's `mae`, and its `corrected_mae` after shifting predictions by the zone's recent bias.

    The shift is the mean log-space residual over a window of `lookback_hours` ending `delay_hours` before the hour
    starts, so it uses only data available at that lead time. Rows with no residuals in the window are scored unchanged.
    """
    if delay_hours < 0 or lookback_hours < 1:
        raise ValueError(
            "delay_hours must not be negative, and memory_hours must be positive"
        )
    frame_start, frame_end = (
        f"INTERVAL {delay_hours + hours} HOURS PRECEDING"
        for hours in (lookback_hours, 1)
    )
    shift = F.expr(
        f"avg(residual) OVER (PARTITION BY {ZONE} ORDER BY hour RANGE BETWEEN {frame_start} AND {frame_end})"
    )
    corrected_prediction = from_log_target(
        F.col("log_prediction") + F.coalesce("shift", F.lit(0.0))
    )
    return (
        scored_df.withColumn(
            "residual", log_target("trip_count") - F.col("log_prediction")
        )
        .withColumn("shift", shift)
        .groupBy(ZONE)
        .agg(
            F.count("*").alias("n_scored"),
            F.count("shift").alias("n_corrected"),
            mae(),
            mae(predicted=corrected_prediction).alias("corrected_mae"),
        )
    )
