"""Queries on trip files and hourly counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators import frames, summaries
from zonepulse.operators.trips import union_feeds
from zonepulse.plans import deliveries, ingest
from zonepulse.queries.dataset import Dataset, DatasetSource
from zonepulse.schemas import FHV_PICKUP_COLUMN, TAXI_PICKUP_COLUMN, ZONE
from zonepulse.sources.store import TableStore


def ingest_trip_counts(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Ingest both feeds and return the saved table of trip counts per hour and pickup zone."""
    data = Dataset(spark, folder)
    input_paths = [*data.feed_paths.values()]
    return ingest.ingest_trips(
        spark, input_paths, data.output("counts.parquet"), **data.period
    ).rows


def ingest_mixed_trip_files(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Ingest both feeds plus the files with string-typed timestamps and zones, and return the hourly counts."""
    data = Dataset(spark, folder)
    input_paths = [*data.feed_paths.values(), data.path("text_trips")]
    return ingest.ingest_trips(
        spark, input_paths, data.output("counts.parquet"), **data.period
    ).rows


def append_trip_counts(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Load file months incrementally and return each count with its number of contributing batches."""
    data = Dataset(spark, folder)
    store = TableStore(spark, data.output("counts_store"))
    deliveries.append_file_months(store, data.pickups, **data.period)
    return store.read(deliveries.TOTALS)


def union_trip_feeds(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Union both feeds, keeping all rows and columns."""
    return union_feeds(Dataset(spark, folder).feeds)


def audit_trip_files(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Count each monthly file's rows by validation outcome and quarantine the rejected rows."""
    data = Dataset(spark, folder)
    return ingest.audit_trips(
        spark, data.feed_paths, data.output("quarantine.parquet"), **data.period
    )


def table_summary(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the row count, time range and distinct key count of the raw feeds, counts and observations."""
    data = Dataset(spark, folder)
    tables = {
        "taxi_trips": (data.feeds["taxi"], TAXI_PICKUP_COLUMN, ZONE),
        "hire_trips": (data.feeds["hire"], FHV_PICKUP_COLUMN, ZONE),
        "counts": (data.counts_for_one_pass, "hour", ZONE),
        "observations": (data.observations, "datetime", "station_id"),
    }
    return frames.union_tables(
        [
            frames.summarize_table(*table).select(F.lit(name).alias("dataset"), "*")
            for name, table in tables.items()
        ]
    )


def approx_file_summary(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Estimate distinct zone-hours per file month and cumulatively, using one saved sketch per month."""
    data = Dataset(spark, folder)
    return deliveries.summarize_file_months(
        TableStore(spark, data.output("sketch_store")), data.valid_pickups
    )


def approx_busiest_slots(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Find the (zone, hour-of-week) slots that account for at least 0.1% of all trips."""
    return summaries.busiest_slots(Dataset(spark, folder).valid_pickups)
