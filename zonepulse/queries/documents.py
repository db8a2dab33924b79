"""Queries on the archive of published forecasts."""

from pyspark.sql import DataFrame, SparkSession

from zonepulse.operators import documents, monitoring
from zonepulse.queries.dataset import Dataset, DatasetSource


def read_forecast_documents(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return cleaned predictions, deduplicated by document, UTC timestamp and zone."""
    return Dataset(spark, folder).published_predictions


def forecast_hours(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the index and peak prediction of each forecast hour in each document."""
    return documents.forecast_hours(Dataset(spark, folder).published_predictions)


def forecast_at_hour(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return predictions for the first hour of each document, which the map shows by default."""
    return documents.forecast_at_hour(Dataset(spark, folder).documents)


def forecast_map_values(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the label, prediction and tier of every map shape for each document and hour."""
    data = Dataset(spark, folder)
    return documents.build_map_values(data.published_predictions, data.zones)


def top_zones_per_hour(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the top five zones by predicted demand for each document and hour."""
    data = Dataset(spark, folder)
    # Repartition by document before exploding to parallelize parsing and avoid a separate shuffle for ranking.
    predictions_df = documents.explode_predictions(
        data.documents.repartition("document_id")
    )
    return documents.top_zones_per_hour(predictions_df, data.zones)


def audit_forecast_documents(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Check whether each document contains a complete zone-hour grid and matches its header."""
    return monitoring.audit_documents(Dataset(spark, folder).documents)


def forecast_freshness(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the active document at each hour, with its age and remaining forecast horizon."""
    return monitoring.freshness(Dataset(spark, folder).documents)


def forecast_accuracy_by_lead(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Evaluate published forecasts against actual trip counts, by model and lead time in hours."""
    data = Dataset(spark, folder)
    return monitoring.accuracy_by_lead(data.documents, data.counts)


def forecast_revisions(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Summarize how the prediction for each zone and hour changed across successive documents."""
    return monitoring.summarize_revisions(Dataset(spark, folder).documents)
