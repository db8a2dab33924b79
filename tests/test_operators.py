"""Tests for operator options and edge cases not covered by the SQL comparison tests."""

import random

import numpy as np
import pytest

from tests.awkward_city import MODEL_SCORES, make_forecast_document, make_weather_body
from tests.support import parse_datetime, get_query_plan, rows, table
from zonepulse import schemas
from zonepulse.operators import (
    backtests,
    documents,
    frames,
    monitoring,
    ordering,
    patterns,
    responses,
    summaries,
)
from zonepulse.operators.baselines import fit_baseline, temporal_split
from zonepulse.operators.evaluation import leaderboard
from zonepulse.operators.trends import daily_trend
from zonepulse.schemas import COUNTS_SCHEMA, WEATHER_MEASURES, ZONE, ZONE_HOUR_KEYS
from zonepulse.sources.scores import read_model_scores, write_model_scores


def make_counts_df(spark, *records):
    return table(
        spark,
        COUNTS_SCHEMA,
        [(parse_datetime(hour), zone, count) for hour, zone, count in records],
    )


def test_holdout_includes_cutoff_hour_and_does_not_leak_into_baseline(spark):
    history_df = make_counts_df(
        spark,
        ("2024-12-03 22:00", 1, 4),
        ("2024-12-03 23:00", 1, 99),
        ("2024-12-31 23:00", 2, 99),
    )
    split_df = temporal_split(history_df)
    assert [is_holdout for _, is_holdout in rows(split_df, "hour", "is_holdout")] == [
        False,
        True,
        True,
    ]
    baseline = fit_baseline(split_df)
    assert (rows(baseline.profile), baseline.global_mean, rows(baseline.zones)) == (
        [(1, 46, 4)],
        4,
        [(1,)],
    )


def test_missing_hour_shifts_row_based_lag_but_not_time_based_lag(spark):
    counts_df = make_counts_df(
        spark,
        ("2024-03-10 00:00", 1, 10),
        ("2024-03-10 01:00", 1, 20),
        ("2024-03-10 03:00", 1, 30),
    )
    assert rows(backtests.seasonal_naive(counts_df, lag_rows=2), "n_scored", "mae") == [
        (1, 20)
    ]
    assert rows(
        backtests.backtest_time_lag(counts_df, lag_hours=2), "n_scored", "mae"
    ) == [(1, 10)]


def test_backtests_without_training_rows_score_nothing(spark):
    single_row_df = make_counts_df(spark, ("2024-01-01", 1, 5))
    empty_df = make_counts_df(spark)
    assert rows(backtests.backtest_calendar_overall(temporal_split(single_row_df))) == [
        (1, 0, 1, 1, None, None)
    ]
    assert rows(backtests.backtest_week_hour_mean(temporal_split(empty_df))) == [
        (0, 0, None, None)
    ]
    assert rows(backtests.backtest_rolling_origin(single_row_df)) == []


def test_autocorrelation_is_null_for_constant_or_too_short_series(spark):
    constant_series = [(f"2024-01-01 0{hour}:00", 1, 10**9) for hour in range(4)]
    counts_df = make_counts_df(
        spark,
        *constant_series,
        ("2024-01-01 00:00", 2, 10**12),
        ("2024-01-01 02:00", 2, 10**12),
    )
    expected = [
        (1, 1, 3, None),
        (1, 24, 0, None),
        (2, 1, 3, pytest.approx(-1)),
        (2, 24, 0, None),
    ]
    assert rows(patterns.autocorrelation(counts_df, lags=[1, 24])) == expected


def test_missing_days_count_as_zero_in_rolling_means(spark):
    records = [
        (parse_datetime("2024-01-01"), 7, 1.0, 0.5),
        (parse_datetime("2024-01-03"), 5, None, 0.0),
    ]
    features_df = table(
        spark,
        "hour timestamp_ntz, trip_count bigint, temperature double, precipitation double",
        records,
    )
    trend = rows(daily_trend(features_df, sizes=[2]))
    assert [row[1:] for row in trend] == [
        (7, None, 1, 0.5),
        (0, 3.5, None, None),
        (5, 2.5, None, 0),
    ]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(city):
    sample_pdf = frames.sample_rows(city.counts, ZONE_HOUR_KEYS).toPandas()
    assert len(sample_pdf.drop_duplicates()) == 5000
    assert sample_pdf.equals(
        frames.sample_rows(city.counts.repartition(7), ZONE_HOUR_KEYS).toPandas()
    )
    assert not sample_pdf.equals(
        frames.sample_rows(city.counts, ZONE_HOUR_KEYS, seed=1).toPandas()
    )
    zone_shares = [
        pdf[ZONE].value_counts(normalize=True)
        for pdf in (sample_pdf, city.counts.toPandas())
    ]
    assert zone_shares[0].sub(zone_shares[1], fill_value=0).abs().max() < 0.03
    assert frames.sample_rows(city.counts.limit(10), ZONE_HOUR_KEYS).count() == 10


@pytest.fixture
def many_ranges(spark):
    """Disable AQE partition coalescing so small tables keep multiple range partitions."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_row_positions_are_contiguous_across_range_partitions(spark, many_ranges):
    indexed_df, n_rows = ordering.with_position(
        spark.range(1000).repartition(5), ["id"], "position"
    )
    assert (rows(indexed_df), n_rows) == (
        [(index, index) for index in range(1000)],
        1000,
    )


@pytest.mark.parametrize("size", [0, 1, 600])
def test_quantiles_are_exact_on_skewed_data(spark, many_ranges, size):
    values = [*np.random.default_rng(0).normal(size=size), *[0.25] * (size // 2)]
    probabilities = {f"q{percent}": percent / 100 for percent in (0, 10, 50, 90, 100)}
    actual = ordering.exact_quantiles(
        table(spark, "x double", [(value,) for value in (*values, None)]),
        "x",
        probabilities,
    )
    assert actual == {
        name: pytest.approx(np.quantile(values, q)) if values else None
        for name, q in probabilities.items()
    }


def test_demand_quantile_rank_error_is_within_one_percent(spark):
    rng = random.Random(0)
    counts_by_zone = {1: [rng.randrange(10**6) for _ in range(8000)], 2: [5]}
    counts_df = table(
        spark,
        COUNTS_SCHEMA,
        [
            (None, zone, count)
            for zone in counts_by_zone
            for count in counts_by_zone[zone]
        ],
    )
    estimates = rows(summaries.demand_quantiles(counts_df.repartition(6)))
    assert [row[:3] for row in estimates] == [
        (zone, pct, len(counts_by_zone[zone]))
        for zone in counts_by_zone
        for pct in (50, 90, 99)
    ]
    for zone, pct, n_hours, estimate in estimates:
        assert sorted(counts_by_zone[zone]).index(estimate) == pytest.approx(
            pct / 100 * n_hours, abs=0.01 * n_hours + 1
        )


def test_weather_median_rank_error_is_within_one_percent(city):
    observations_pdf = city.observations.toPandas()
    observations_pdf["month_start"] = (
        observations_pdf["datetime"].dt.to_period("M").dt.start_time.dt.date
    )
    group_keys = ["station_id", "month_start"]
    groups = dict(
        list(
            observations_pdf.melt(group_keys, list(WEATHER_MEASURES))
            .dropna()
            .groupby([*group_keys, "variable"])["value"]
        )
    )
    medians = rows(summaries.weather_medians(city.observations))
    assert [row[:4] for row in medians] == [
        (*key, len(values)) for key, values in groups.items()
    ]
    for *key, n_values, estimate in medians:
        values = groups[tuple(key)]
        assert (
            max((values < estimate).sum(), (values > estimate).sum()) <= 0.51 * n_values
        )


def test_response_validation_assigns_status_for_each_failure_mode(spark):
    # All response bodies are synthetic, and most are deliberately malformed.
    valid_body = make_weather_body("2024-01-08")
    expected_status_by_body = {
        valid_body: "ok",
        f" \n{valid_body}\n ": "ok",
        '{"extra": 1, "extra": [2], "marker": {}, ' + valid_body[1:]: "ok",
        valid_body + valid_body: "bad_json",
        valid_body + "," + valid_body: "bad_json",
        valid_body + "]": "bad_json",
        valid_body.replace('"', "'"): "bad_json",
        valid_body.replace("0.4", "NaN"): "bad_json",
        "null": "bad_json",
        "3": "bad_json",
        "{}": "no_time",
        '{"hourly": [1]}': "no_time",
        '{"hourly": {"time": "[]"}}': "no_time",
        make_weather_body("2024-01-08", precipitation=[True] * 72): "bad_arrays",
        make_weather_body("2024-01-08", precipitation=[[1]] * 72): "bad_arrays",
        make_weather_body("2024-01-08", precipitation=[1] * 71 + ["1"]): "bad_arrays",
        make_weather_body("2024-01-08", precipitation=[None] * 72): "ok",
        make_weather_body(
            "2024-01-08", precipitation=[10**36, 0.123456, 1e-300] * 24
        ): "ok",
        make_weather_body("2024-01-08", time=list(range(72))): "bad_time",
        make_weather_body("2024-01-08", time=["2024-01-09T00:00"] * 72): "short",
        make_weather_body("2024-01-08", hours=49): "ok",
        make_weather_body("2024-01-08", hours=48): "short",
    }
    raw_responses = [
        (index, parse_datetime("2024-01-08 05:00"), body)
        for index, body in enumerate(expected_status_by_body)
    ]
    validated_df = responses.examine_responses(
        table(spark, schemas.WEATHER_RESPONSES_SCHEMA, raw_responses)
    )
    assert rows(validated_df, "response_id", "status") == list(
        enumerate(expected_status_by_body.values())
    )


def test_documents_and_responses_are_parsed_without_a_shuffle(city):
    assert "Exchange" not in get_query_plan(city.published_predictions)
    plan = get_query_plan(responses.explode_horizons(city.examined_responses))
    assert "Exchange" not in plan and plan.count("from_json(") == 2


def test_forecast_at_hour_selects_predictions_by_hour_index(spark):
    entries = [
        ("2024-01-01T03:00:00Z", 1, 30),
        ("2024-01-01T01:00:00Z", 1, 10),
        ("2024-01-01T04:00:00+01:00", 2, None),
    ]
    documents_df = table(
        spark,
        schemas.FORECAST_DOCUMENTS_SCHEMA,
        [
            make_forecast_document(1, None, entries),
            make_forecast_document(2, None, entries[:1]),
        ],
    )
    expected_hour = parse_datetime("2024-01-01 03:00")
    assert rows(documents.forecast_at_hour(documents_df, 1)) == [
        (1, 1, expected_hour, 30),
        (1, 2, expected_hour, None),
    ]


def test_map_values_have_one_row_per_zone_for_large_zone_table(spark):
    documents_df = table(
        spark,
        schemas.FORECAST_DOCUMENTS_SCHEMA,
        [make_forecast_document(1, None, [("2024-01-01T03:00:00Z", 2500, 30)])],
    )
    zones_df = table(
        spark,
        f"{ZONE} bigint, zone_name string",
        [(zone, None) for zone in range(3000)],
    )
    map_values = rows(
        documents.build_map_values(
            documents.explode_predictions(documents_df), zones_df
        ),
        ZONE,
        "prediction",
    )
    assert map_values == [(zone, 30 if zone == 2500 else 0) for zone in range(3000)]


def test_freshness_handles_multi_year_gap_from_clock_skew(spark):
    records = [
        make_forecast_document(1, "2021-01-01T00:00:00Z", []),
        make_forecast_document(2, "2024-01-01T00:00:00Z", []),
    ]
    freshness_df = monitoring.freshness(
        table(spark, schemas.FORECAST_DOCUMENTS_SCHEMA, records)
    )
    gap_hours = 3 * 365 * 24
    assert rows(freshness_df, "document_id", "age_seconds") == [
        *((1, 3600 * hour) for hour in range(gap_hours)),
        (2, 0),
    ]


@pytest.mark.parametrize("stretch_length", [1, 2])
def test_revision_summary_is_independent_of_chunk_size(city, stretch_length):
    assert rows(monitoring.summarize_revisions(city.documents, stretch_length)) == rows(
        monitoring.summarize_revisions(city.documents)
    )


def test_model_scores_round_trip_through_csv_and_are_ranked(spark, tmp_path):
    path = tmp_path / "scores.csv"
    write_model_scores(
        table(spark, schemas.MODEL_SCORES_SCHEMA, MODEL_SCORES), str(path)
    )
    assert path.read_text().startswith("Model,MAE,sMAPE\n")
    rankings = rows(
        leaderboard(read_model_scores(spark, str(path))),
        "mae_rank",
        "smape_rank",
        "model_name",
    )
    assert rankings == [
        (1, 5, 'blend, "wide"\nsecond line'),
        (2, 4, " a"),
        (3, 2, "b"),
        (4, 3, "b"),
        (5, 1, "é"),
    ]
