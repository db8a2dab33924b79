"""Tests for incremental appends, corrections and refreshes, including recovery from interrupted commits."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward_city import make_station_reading
from tests.support import parse_datetime, rows, fail_before_commit, table
from zonepulse.operators.weather import observations
from zonepulse.plans import deliveries, refresh
from zonepulse.schemas import COUNTS_SCHEMA, STATION_READINGS_SCHEMA, ZONE
from zonepulse.sources.store import TableStore
from zonepulse.sources.tables import EmptyResultError

JANUARY = parse_datetime("2024-01-31 23:00")
FEBRUARY = parse_datetime("2024-02-01 00:00")
PICKUPS_SCHEMA = f"pickup_time timestamp_ntz, {ZONE} bigint"


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    return TableStore(spark, str(tmp_path))


def test_append_is_idempotent_per_delivery_name(spark, store):
    counts_df = table(spark, COUNTS_SCHEMA, [(JANUARY, 1, 3)])
    for delivery_name in ("hire/2024-01", "hire/2024-01", "sent again"):
        deliveries.append_delivery(store, delivery_name, counts_df)
    with pytest.raises(EmptyResultError):
        deliveries.append_delivery(store, "sent again", counts_df.limit(0))
    assert rows(store.read(deliveries.TOTALS)) == [(JANUARY, 1, 6, 2)]


def test_interrupted_append_resumes_without_data_loss_or_double_counting(spark, store):
    trips = [
        (JANUARY, 1, date(2024, 1, 1)),
        (JANUARY, 1, date(2024, 2, 1)),
        (FEBRUARY, 2, date(2024, 2, 1)),
    ]
    valid_df = table(spark, f"{PICKUPS_SCHEMA}, file_month date", trips)
    with fail_before_commit(2), pytest.raises(InterruptedError):
        deliveries.append_file_months(store, valid_df)
    assert rows(store.read(deliveries.TOTALS)) == [(JANUARY, 1, 1, 1)]
    deliveries.append_file_months(TableStore(spark, store.root), valid_df)
    assert rows(store.read(deliveries.TOTALS)) == [
        (JANUARY, 1, 2, 2),
        (FEBRUARY, 2, 1, 1),
    ]
    assert store.latest_version() == 2


def test_month_without_valid_trips_is_rejected_and_reported(spark, store):
    trips = [(JANUARY, None, date(2024, 1, 1)), (FEBRUARY, 2, date(2024, 2, 1))]
    assert deliveries.append_file_months(
        store, table(spark, f"{PICKUPS_SCHEMA}, file_month date", trips)
    ) == ["2024-01-01"]
    assert rows(store.read(deliveries.TOTALS)) == [(FEBRUARY, 2, 1, 1)]


def test_correction_atomically_replaces_entire_delivery(spark, store):
    trips = [
        (JANUARY, 1, "a"),
        (JANUARY, 1, "b"),
        (JANUARY, 2, "b"),
        (FEBRUARY, 2, "b"),
    ]
    deliveries.store_deliveries(
        store, table(spark, f"{PICKUPS_SCHEMA}, delivery string", trips)
    )
    original_totals = rows(store.read(deliveries.TOTALS))
    corrected_df = table(spark, COUNTS_SCHEMA, [(JANUARY, 1, 4), (JANUARY, 3, 1)])
    with fail_before_commit(2), pytest.raises(InterruptedError):
        deliveries.replace_delivery(store, "b", corrected_df)
    with pytest.raises(ValueError, match="no delivery B to correct"):
        deliveries.replace_delivery(store, "B", corrected_df)
    assert rows(store.read(deliveries.TOTALS)) == original_totals
    for _ in range(2):
        deliveries.replace_delivery(store, "b", corrected_df)
        assert rows(store.read(deliveries.TOTALS)) == [
            (JANUARY, 1, 5, 2),
            (JANUARY, 3, 1, 1),
        ]
    deliveries.replace_delivery(store, "b", corrected_df.limit(0))
    assert rows(store.read(deliveries.TOTALS)) == [(JANUARY, 1, 1, 1)]


def test_refresh_reports_change_types_and_is_idempotent(spark, store):
    def run_refresh(batch_name, trips, readings):
        observations_df = observations(table(spark, STATION_READINGS_SCHEMA, readings))
        changes_df = refresh.refresh_features(
            store, batch_name, table(spark, PICKUPS_SCHEMA, trips), observations_df
        )
        return rows(changes_df, "hour", ZONE, "trip_count", "temperature", "change")

    run_refresh(
        "first",
        [(JANUARY, 1), (JANUARY, 2), (FEBRUARY, 1)],
        [make_station_reading("A", JANUARY, temperature="1")],
    )
    second_batch = (
        "second",
        [(JANUARY, 2), (FEBRUARY, 2)],
        [make_station_reading("A", FEBRUARY, temperature="2")],
    )
    with fail_before_commit(2), pytest.raises(InterruptedError):
        run_refresh(*second_batch)
    expected = [
        (JANUARY, 1, 1, 1, "unchanged"),
        (JANUARY, 2, 2, 1, "recounted"),
        (FEBRUARY, 1, 1, 2, "weather_added"),
        (FEBRUARY, 2, 1, 2, "inserted"),
    ]
    assert run_refresh(*second_batch) == run_refresh(*second_batch) == expected
    assert store.latest_version() == 2


def test_store_preserves_initial_partition_granularity(spark, tmp_path):
    daily_store = TableStore(spark, str(tmp_path), period="day")
    deliveries.append_delivery(
        daily_store,
        "first",
        table(
            spark,
            COUNTS_SCHEMA,
            [(JANUARY, 1, 1), (parse_datetime("2024-01-30"), 1, 1)],
        ),
    )
    deliveries.append_delivery(
        TableStore(spark, str(tmp_path)),
        "second",
        table(spark, COUNTS_SCHEMA, [(JANUARY, 1, 2)]),
    )
    assert daily_store.snapshot().partitions(deliveries.TOTALS) == [
        "2024-01-30",
        "2024-01-31",
    ]
    assert rows(daily_store.read(deliveries.TOTALS), "trip_count") == [(1,), (3,)]


def test_sketches_estimate_cumulative_distinct_counts_incrementally(
    spark, store, tmp_path
):
    def make_month_df(month: int, start_key: int, end_key: int):
        return spark.range(start_key, end_key).select(
            F.lit(date(2024, month, 1)).alias("file_month"),
            F.expr(
                "timestampadd(HOUR, id div 100, TIMESTAMP_NTZ '2024-01-01 00:20:00')"
            ).alias("pickup_time"),
            (F.col("id") % 100).alias(ZONE),
        )

    january_df = make_month_df(1, 0, 60_000)
    february_df = make_month_df(2, 50_000, 100_000)
    deliveries.summarize_file_months(store, january_df)
    columns = ("file_month", "zone_hours", "zone_hours_to_date")
    estimates = rows(deliveries.summarize_file_months(store, february_df), *columns)
    assert [*estimates[0][1:], *estimates[1][1:]] == pytest.approx(
        [60_000, 60_000, 50_000, 100_000], rel=0.05
    )

    duplicated_df = february_df.union(january_df).union(january_df).coalesce(1)
    recomputed_df = deliveries.summarize_file_months(
        TableStore(spark, str(tmp_path / "again")), duplicated_df
    )
    assert rows(recomputed_df, *columns) == estimates
    assert rows(recomputed_df, "n_trips") == [(50_000,), (120_000,)]
