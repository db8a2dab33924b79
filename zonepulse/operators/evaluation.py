"""Compare forecasters and break down their errors. `scored_df` has `trip_count` and `prediction` columns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.demand import demand_tier
from zonepulse.functions.metrics import bias, mae, relative_mae, scores, smape
from zonepulse.operators.baselines import lag_count_by_rows, with_training_means
from zonepulse.operators.frames import drop_incomplete
from zonepulse.operators.ordering import with_position
from zonepulse.schemas import BASELINE_MEAN, ZONE, ZONE_HOUR_KEYS


def compare_forecasters(
    split_df: DataFrame, scored_df: DataFrame, model_name: str = "stored_model"
) -> DataFrame:
    """Score three baselines and a model on the holdout rows that all four predict. Returns one row per forecaster."""
    prediction_columns = {
        "seasonal_naive": "lagged_count",
        "week_hour": BASELINE_MEAN,
        "zone_mean": "zone_mean",
        model_name: "prediction",
    }
    baselines_df = with_training_means(
        split_df.withColumn("lagged_count", lag_count_by_rows())
    )
    common_df = drop_incomplete(baselines_df, "lagged_count", BASELINE_MEAN).join(
        scored_df.select(*ZONE_HOUR_KEYS, "prediction"), list(ZONE_HOUR_KEYS)
    )
    metric_structs = (
        F.struct(
            F.lit(name).alias("model_name"),
            *scores(predicted=column),
            relative_mae(predicted=column)
        )
        for name, column in prediction_columns.items()
    )
    return common_df.agg(F.array(*metric_structs).alias("results")).select(
        F.inline("results")
    )


def error_by_segment(scored_df: DataFrame) -> DataFrame:
    """Compute error metrics by hour of day, weekday, rain flag, zone and demand tier in a single pass."""
    dimensions = {
        "hour_of_day": F.hour("hour"),
        "day_of_week": F.weekday("hour"),
        "is_rain": F.col("is_rain"),
        ZONE: F.col(ZONE),
        "tier": demand_tier("trip_count"),
    }
    return (
        scored_df.withColumns(dimensions)
        .unpivot(["trip_count", "prediction"], list(dimensions), "dimension", "segment")
        .groupBy("dimension", "segment")
        .agg(F.count("*").alias("n_rows"), mae(), smape(), bias())
        .withColumn(
            "segment", F.coalesce(F.col("segment").cast("string"), F.lit("missing"))
        )
    )


def leaderboard(model_scores_df: DataFrame) -> DataFrame:
    """Rank complete experiment log records by MAE and by sMAPE, starting at 1. Ties are broken by model name."""
    ranked_df = model_scores_df.filter(F.col("model_name") != "").dropna(
        subset=["mae", "smape"]
    )
    rank_orderings = {
        "mae_rank": ["mae", "model_name", "smape"],
        "smape_rank": ["smape", "model_name", "mae_rank"],
    }
    for rank_column, order_by in rank_orderings.items():
        indexed_df, _ = with_position(ranked_df, order_by, rank_column)
        ranked_df = indexed_df.withColumn(
            rank_column, (F.col(rank_column) + 1).cast("int")
        )
    return ranked_df
