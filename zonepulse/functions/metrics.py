"""Aggregate expressions for forecast error metrics. Rows with a null prediction are skipped."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from zonepulse.functions.columns import ColumnOrName, as_column

# Avoids division by zero in sMAPE when the actual and predicted values are both 0.
SMAPE_EPSILON = 1e-8


def _error(actual: ColumnOrName, predicted: ColumnOrName) -> Column:
    return as_column(predicted) - as_column(actual)


def mae(
    actual: ColumnOrName = "trip_count", predicted: ColumnOrName = "prediction"
) -> Column:
    """Compute the mean absolute error."""
    return F.avg(F.abs(_error(actual, predicted))).alias("mae")


def smape(
    actual: ColumnOrName = "trip_count", predicted: ColumnOrName = "prediction"
) -> Column:
    """Compute the symmetric mean absolute percentage error, as a ratio from 0 to 2."""
    denominator = F.abs(actual) + F.abs(predicted) + SMAPE_EPSILON
    return F.avg(2 * F.abs(_error(actual, predicted)) / denominator).alias("smape")


def bias(
    actual: ColumnOrName = "trip_count", predicted: ColumnOrName = "prediction"
) -> Column:
    """Compute the mean error; positive values indicate overprediction."""
    return F.avg(_error(actual, predicted)).alias("bias")


def relative_mae(
    actual: ColumnOrName = "trip_count", predicted: ColumnOrName = "prediction"
) -> Column:
    """Compute MAE as a percentage of the mean actual value over rows that have a prediction."""
    scored_actual = F.when(F.isnotnull(predicted), as_column(actual))
    return F.try_divide(
        100 * F.avg(F.abs(_error(actual, predicted))), F.avg(scored_actual)
    ).alias("mae_pct")


def missing_rate(predicted: ColumnOrName) -> Column:
    """Compute the fraction of rows, from 0 to 1, with a null prediction."""
    return F.avg(F.isnull(predicted).cast("int"))


def scores(
    actual: ColumnOrName = "trip_count", predicted: ColumnOrName = "prediction"
) -> list[Column]:
    """Return the standard backtest metrics: `n_scored`, `mae` and `smape`."""
    return [
        F.count(predicted).alias("n_scored"),
        mae(actual, predicted),
        smape(actual, predicted),
    ]
