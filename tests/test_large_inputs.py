"""Tests that readers parallelize across many files and split large files across tasks."""

import json
import re
from contextlib import contextmanager
from uuid import uuid4

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    arrow_table,
    parse_datetime,
    get_query_plan,
    rows,
    sql_settings,
    table,
)
from tests.test_ingest import write_station_file
from zonepulse.operators.baselines import Baseline
from zonepulse.operators.documents import clean_entries, explode_predictions
from zonepulse.operators.trips import audit_files
from zonepulse.schemas import BASELINE_MEAN, ZONE
from zonepulse.sources import serving
from zonepulse.sources.footers import group_by_schema
from zonepulse.sources.history import read_pickups
from zonepulse.sources.weather import read_station_files

SMALL_SPLIT_CONF = {
    "spark.sql.files.maxPartitionBytes": "16384",
    "spark.sql.files.openCostInBytes": "0",
}

TRIP_FILES = [
    (
        "tpep_pickup_datetime timestamp_ntz, PULocationID int",
        (parse_datetime("2024-01-05 10:00"), 1),
    ),
    (
        "tpep_pickup_datetime timestamp_ntz, PULocationID double",
        (parse_datetime("2024-01-05 10:00"), 2.0),
    ),
    (
        "pickup_datetime timestamp_ntz, PULocationID bigint",
        (parse_datetime("2024-01-05 10:00"), 3),
    ),
    ("pulocationid string, tpep_pickup_datetime string", ("4", "2024-01-05 10:00:00")),
]


@contextmanager
def jobs_started(spark):
    """Yield a list that is populated on exit with the IDs of the Spark jobs started in the block."""
    job_group, job_ids = uuid4().hex, []
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group)
    yield job_ids
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += spark.sparkContext.statusTracker().getJobIdsForGroup(job_group)


def count_nonempty_partitions(df) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_reading_many_files_needs_at_most_one_footer_job_and_two_jobs_per_schema(
    spark, tmp_path
):
    arrow_tables = [arrow_table(schema, [trip]) for schema, trip in TRIP_FILES]
    for index in range(2000):
        pq.write_table(arrow_tables[index % 4], tmp_path / f"day {index}.parquet")
    listing_conf = {"spark.sql.sources.parallelPartitionDiscovery.parallelism": "8"}
    with sql_settings(spark, listing_conf), jobs_started(spark) as job_ids:
        pickups_df = read_pickups(spark, str(tmp_path))
    assert 0 < len(job_ids) <= 1 + 2 * len(TRIP_FILES)
    assert rows(pickups_df.groupBy(ZONE).count()) == [
        (zone, 500) for zone in (1, 2, 3, 4)
    ]


def test_schema_inference_falls_back_to_spark_when_tasks_cannot_open_input(
    spark, tmp_path
):
    flat_path, partitioned_path, corrupt_path = (
        str(tmp_path / f"{name}.parquet") for name in ("flat", "parted", "broken")
    )
    spark.range(2).write.parquet(flat_path)
    spark.range(2).withColumn("day", F.lit(1)).write.parquet(
        partitioned_path, partitionBy="day"
    )
    paths_by_columns = {
        tuple(schema.names): paths
        for schema, paths in group_by_schema(
            spark, [flat_path, partitioned_path]
        ).items()
    }
    assert paths_by_columns == {("id",): [flat_path], ("id", "day"): [partitioned_path]}
    (tmp_path / "broken.parquet").write_text("This is made up, and is no Parquet file.")
    with pytest.raises(Exception, match="broken.parquet"):
        group_by_schema(spark, [flat_path, corrupt_path])


def test_station_file_is_split_unless_it_has_multiline_fields(spark, tmp_path):
    for station_id, quoted_name in {
        "plain file": '"Pier | ""4"""',
        "wrapped": '"North\nField"',
    }.items():
        write_station_file(
            tmp_path / f"{station_id}.psv",
            [{"Station_ID": station_id, "Station_name": quoted_name}] * 2000,
        )
    with sql_settings(spark, SMALL_SPLIT_CONF):
        readings_df = read_station_files(spark, str(tmp_path)).withColumn(
            "task", F.spark_partition_id()
        )
        actual = rows(
            readings_df.groupBy("station_id", "station_name").agg(
                F.count("*"), F.count_distinct("task") > 3
            )
        )
    assert actual == [
        ("plain file", 'Pier | "4"', 2000, True),
        ("wrapped", "North\nField", 2000, False),
    ]


def test_station_file_header_reads_are_batched(spark, tmp_path):
    for station_id in range(30):
        write_station_file(
            tmp_path / f"{station_id}.psv",
            [{"Station_ID": station_id}],
            reverse=station_id % 2,
        )
    with jobs_started(spark) as job_ids:
        readings_df = read_station_files(spark, str(tmp_path))
    assert len(job_ids) <= 3 and sorted(
        int(row.station_id) for row in readings_df.collect()
    ) == list(range(30))


def test_single_forecast_document_is_read_in_parallel(spark, tmp_path):
    path = str(tmp_path / "forecast.json")
    hour_expr = "'2024-01-01T0' || id % 4 || ':00:00-05:00' AS hour"
    forecast_df = spark.range(4000).selectExpr(
        f"id DIV 4 AS {ZONE}", "id % 4 AS hour_utc", hour_expr, "id AS prediction"
    )
    header = {
        "generated_at": "2024-01-01T04:15:00Z",
        "model_path": 'runs/{a},{"hour": 1}',
    }
    serving.write_forecast_document(forecast_df, header, path)
    with sql_settings(spark, SMALL_SPLIT_CONF):
        entries_df = serving.read_forecast_entries(spark, path)
        assert count_nonempty_partitions(entries_df) > 10
        assert [
            row.prediction for row in entries_df.orderBy("place").collect()
        ] == list(range(4000))
    assert rows(entries_df.select(*header).distinct()) == [tuple(header.values())]


@pytest.mark.parametrize("indent", [None, 2])
def test_split_and_whole_document_reads_yield_same_cleaned_entries(
    spark, tmp_path, indent
):
    raw_timestamps = [
        "2024-01-01T05:00:00Z",
        "2024-01-01T00:00:00-05:00",
        "2024-01-01T06:00:00Z",
        "soon}",
        None,
    ]
    entries = [
        {
            "prediction": n / 2,
            "hour": raw_timestamps[n % 5],
            "PULocationID": n % 7 or None,
        }
        for n in range(900)
    ]
    entries[500:500] = [
        None,
        {"hour": raw_timestamps[0], "PULocationID": 99, "range": {"low": 1}},
        {},
    ]
    documents = [
        {"predictions": entries, "generated_at": raw_timestamps[0]},
        {"predictions": []},
        {},
    ]
    for index, document in enumerate(documents):
        (tmp_path / f"{index}.json").write_text(json.dumps(document, indent=indent))
    with sql_settings(spark, SMALL_SPLIT_CONF):
        split_rows = rows(
            clean_entries(serving.read_forecast_entries(spark, str(tmp_path)))
        )
    assert len(split_rows) == 13 and split_rows == rows(
        explode_predictions(serving.read_forecast_documents(spark, str(tmp_path)))
    )


def test_truncated_document_raises(spark, tmp_path):
    entries = [
        {"hour": "2024-01-01T05:00:00Z", "PULocationID": zone} for zone in range(3)
    ]
    (tmp_path / "cut.json").write_text(json.dumps({"predictions": entries})[:-2])
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        serving.read_forecast_entries(spark, str(tmp_path))


@pytest.mark.parametrize("n_zones", [0, 1, 20_000])
def test_baseline_zone_list_is_read_in_splits(spark, tmp_path, n_zones):
    paths = str(tmp_path / "profile.csv"), str(tmp_path / "baseline.json")
    profile_df = table(
        spark, f"{ZONE} bigint, week_hour int, {BASELINE_MEAN} double", [(1, 0, 2.5)]
    )
    serving.write_baseline(
        Baseline(profile_df, 2.5, spark.range(n_zones).toDF(ZONE), "features"), *paths
    )
    with sql_settings(spark, SMALL_SPLIT_CONF):
        baseline = serving.read_baseline(spark, *paths)
        assert (baseline.global_mean, rows(baseline.zones)) == (
            2.5,
            [(zone,) for zone in range(n_zones)],
        )
        assert count_nonempty_partitions(baseline.zones) >= n_zones // 4000


@pytest.mark.parametrize("tasks_per_core", [2, 4])
def test_audit_repartitions_by_row_hash_to_fit_input_size_before_aggregating(
    spark, monkeypatch, tasks_per_core
):
    monkeypatch.setattr("zonepulse.operators.frames._ROWS_PER_TASK", 10)
    n_tasks = tasks_per_core * spark.sparkContext.defaultParallelism
    duplicate_pairs_df = spark.range(10 * n_tasks, numPartitions=1).selectExpr(
        "'taxi' AS feed",
        "DATE '2024-01-01' AS file_month",
        "TIMESTAMP_NTZ '2024-01-05 10:00:00' AS tpep_pickup_datetime",
        f"nullif(id DIV 2, 0) AS {ZONE}",
        "double(if(id % 2 = 0, '0.0', '-0.0')) AS fare",
    )
    audit_df = audit_files(duplicate_pairs_df, None, None)
    plan = get_query_plan(audit_df)
    assert re.search(
        rf"hashpartitioning\(_row_hash#\d+, {n_tasks}\)", plan
    ).start() < plan.index(") HashAggregate")
    assert rows(audit_df, "n_rows", "n_no_zone", "n_repeats") == [
        (10 * n_tasks, 2, 5 * n_tasks)
    ]
