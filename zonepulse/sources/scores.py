"""Read and write the CSV log of model scores."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.sources.tables import read_csv, write_single_csv

_SCORES_CSV_SCHEMA = "Model string, MAE double, sMAPE double"


def read_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """Read the score log. The file is edited manually, so non-numeric scores are read as null."""
    return read_csv(spark, path, _SCORES_CSV_SCHEMA, multiLine=True).toDF(
        "model_name", "mae", "smape"
    )


def write_model_scores(scores: DataFrame, path: str) -> None:
    write_single_csv(
        scores.selectExpr("model_name AS Model", "mae AS MAE", "smape AS sMAPE"), path
    )
