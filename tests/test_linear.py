"""Tests for the linear models against dense NumPy reference solutions."""

import numpy as np
import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F

from tests.awkward_city import NEW_ZONE
from tests.support import parse_datetime, get_query_plan, rows, table
from zonepulse.models import linear, zones
from zonepulse.models.encoding import (
    SCALED_MEASURES,
    LinearEncoding,
    build_design_matrix,
)
from zonepulse.models.pipeline import LinearModel
from zonepulse.models.registry import load_run
from zonepulse.operators.baselines import holdout_rows, training_rows
from zonepulse.operators.features import build_tree_features
from zonepulse.plans import training
from zonepulse.schemas import COUNTS_SCHEMA, FEATURES_SCHEMA, ZONE, ZONE_HOUR_KEYS


@pytest.fixture(scope="module")
def dense(city):
    """Return the dense design matrix (with intercept), trip counts and holdout mask, ordered by hour and zone."""
    design_pdf = (
        build_design_matrix(city.split_features)
        .join(city.counts, list(ZONE_HOUR_KEYS))
        .orderBy(*ZONE_HOUR_KEYS)
        .toPandas()
    )
    matrix = np.zeros((len(design_pdf), design_pdf["width"][0] + 1))
    matrix[:, :4], matrix[:, -1] = design_pdf[list(SCALED_MEASURES)], 1
    for row, one_hot_indices in zip(matrix, design_pdf["ones"]):
        row[one_hot_indices] = 1
    return (
        matrix,
        design_pdf["trip_count"].to_numpy(float),
        design_pdf["is_holdout"].to_numpy(),
    )


def test_least_squares_predictions_match_numpy_for_seen_categories(spark, city, dense):
    matrix, counts, is_holdout = dense
    expected = (
        matrix[is_holdout]
        @ np.linalg.lstsq(matrix[~is_holdout], counts[~is_holdout])[0]
    )
    backtest = training.backtest_linear(spark, city.features_path)
    predictions_pdf = backtest.predictions.orderBy(*ZONE_HOUR_KEYS).toPandas()
    all_levels_seen = predictions_pdf["all_levels_seen"].to_numpy()
    assert (
        ~all_levels_seen
        == (predictions_pdf[ZONE] == NEW_ZONE)
        | (predictions_pdf["hour"] >= "2024-03-01")
    ).all()
    np.testing.assert_allclose(
        predictions_pdf["prediction"][all_levels_seen],
        expected[all_levels_seen],
        atol=1e-8,
    )
    assert predictions_pdf["prediction"][~all_levels_seen].between(-10, 30).all()
    mae = np.abs(predictions_pdf["prediction"] - counts[is_holdout]).mean()
    actual_metrics = [
        backtest.metrics[name] for name in ("mae", "mean_count", "mae_pct")
    ]
    assert actual_metrics == pytest.approx(
        [mae, counts[is_holdout].mean(), 100 * mae / counts[is_holdout].mean()]
    )


def test_reloaded_run_encodes_sparse_vectors_and_reproduces_predictions(
    spark, city, dense, tmp_path
):
    matrix, counts, is_holdout = dense
    trained_run = training.train_linear(spark, city.features_path, str(tmp_path))
    latest_run = load_run(spark, f"{tmp_path}/linear/latest")
    holdout_df = holdout_rows(city.split_features)
    vectors = [
        row.features
        for row in latest_run.model.pipeline.transform(holdout_df)
        .orderBy(*ZONE_HOUR_KEYS)
        .collect()
    ]
    assert all(isinstance(vector, SparseVector) for vector in vectors)
    np.testing.assert_allclose(
        [vector.toArray() for vector in vectors], matrix[is_holdout, :-1], atol=1e-12
    )

    centered_matrix = matrix - matrix[~is_holdout].mean(axis=0)
    min_norm_solution = np.linalg.lstsq(
        centered_matrix[~is_holdout], counts[~is_holdout], rcond=1e-9
    )[0]
    expected = (
        centered_matrix[is_holdout] @ min_norm_solution + counts[~is_holdout].mean()
    )
    reloaded_predictions_df = training.score_rows(
        spark,
        latest_run.path,
        city.stored(holdout_df, "unseen"),
        f"{tmp_path}/scored.parquet",
    )
    for predictions_df in (
        linear.fit_linear(training_rows(city.split_features)).predict(holdout_df),
        reloaded_predictions_df,
    ):
        np.testing.assert_allclose(
            predictions_df.orderBy(*ZONE_HOUR_KEYS).toPandas()["prediction"],
            expected,
            atol=1e-8,
        )
    assert latest_run.metrics == trained_run.metrics
    assert latest_run.metrics["mae"] == pytest.approx(
        np.abs(expected - counts[is_holdout]).mean()
    )
    assert "Exchange" not in get_query_plan(latest_run.model.score(holdout_df))
    with pytest.raises(FileNotFoundError):
        training.score_rows(
            spark,
            f"{tmp_path}/linear/20200101_000000",
            city.features_path,
            f"{tmp_path}/none",
        )


def test_ridge_fits_match_closed_form_solution(city, dense):
    matrix, counts, is_holdout = dense
    train_matrix = matrix[~is_holdout]
    penalty_matrix = np.diag([1] * (matrix.shape[1] - 1) + [0])
    regularization_path = rows(
        linear.ridge_path(city.split_features, [1, 1000]),
        "alpha",
        "n_scored",
        "coefficient_norm",
        "mae",
    )
    assert [alpha for alpha, *_ in regularization_path] == [1, 1000]
    for alpha, *actual_metrics in regularization_path:
        solution = np.linalg.solve(
            train_matrix.T @ train_matrix + alpha * penalty_matrix,
            train_matrix.T @ counts[~is_holdout],
        )
        mae = np.abs(matrix[is_holdout] @ solution - counts[is_holdout]).mean()
        assert actual_metrics == pytest.approx(
            [is_holdout.sum(), np.linalg.norm(solution[:-1]), mae], rel=1e-9
        )


def test_encoding_uses_exact_median_and_population_stddev(spark):
    temperatures = [1, 2, 3, 4]
    train_records = [
        {"temperature": value, "wind_speed": 0.1, "month": value // 3}
        for value in temperatures
    ]
    stats = LinearEncoding.fit(table(spark, FEATURES_SCHEMA, train_records)).statistics
    scaling_params = {
        name: stats[name][2:5]
        for name in ("temperature", "wind_speed", "precipitation")
    }
    assert scaling_params == {
        "temperature": (2.5, 2.5, pytest.approx(np.std(temperatures))),
        "wind_speed": (0.1, pytest.approx(0.1), 1),
        "precipitation": (0, 0, 1),
    }
    assert (
        stats["month"].fill_value,
        stats["is_rain"].fill_value,
        stats["is_rain"].n_levels,
    ) == (0, 0, 0)


def test_fit_accepts_single_row_and_rejects_empty_training_set(city):
    single_row_df = (
        training_rows(city.split_features)
        .orderBy(*ZONE_HOUR_KEYS)
        .limit(1)
        .withColumn("trip_count", F.lit(7))
    )
    fits = linear.fit_linear(single_row_df)
    holdout_df = holdout_rows(city.split_features)
    for predictions_df in (
        fits.predict(holdout_df),
        LinearModel.from_fit(fits).score(holdout_df),
    ):
        assert list(
            predictions_df.agg(F.min("prediction"), F.max("prediction")).first()
        ) == pytest.approx([7, 7])
    with pytest.raises(ValueError, match="no training rows"):
        linear.fit_linear(single_row_df.limit(0))


def test_per_zone_weather_models_match_closed_form_solution(city):
    train_df = training_rows(build_tree_features(city.split_features))
    zone_groups = dict(
        list(train_df.toPandas().dropna(subset=list(zones.EFFECTS)).groupby(ZONE))
    )
    zone_fits = rows(zones.weather_effects(train_df))
    assert [row[:2] for row in zone_fits] == [
        (zone, len(zone_pdf)) for zone, zone_pdf in zone_groups.items()
    ]
    for zone, _, *coefficients in zone_fits:
        zone_pdf = zone_groups[zone]
        design_matrix = np.column_stack(
            [np.ones(len(zone_pdf)), zone_pdf[list(zones.EFFECTS)]]
        )
        target = zone_pdf["log_count"] - np.log1p(zone_pdf["baseline_week_hour_mean"])
        expected = np.linalg.solve(
            design_matrix.T @ design_matrix + np.diag([0, 1, 1, 1]),
            design_matrix.T @ target,
        )
        np.testing.assert_allclose(coefficients, expected, atol=1e-10)


def test_clusters_converge_and_are_numbered_by_lowest_zone_id(city):
    counts_pdf = city.split_counts.toPandas()
    weekly_profiles_pdf = counts_pdf.pivot_table(
        "trip_count", ZONE, "week_hour", "sum", fill_value=0
    )
    clusters_pdf = zones.cluster_profiles(city.counts).orderBy(ZONE).toPandas()
    assert list(clusters_pdf["cluster_id"].drop_duplicates()) == [0, 1, 2, 3]
    assert list(clusters_pdf["trips"]) == list(weekly_profiles_pdf.sum(axis=1))

    def normalize_profiles(profiles_pdf):
        return profiles_pdf.div(profiles_pdf.sum(axis=1), axis=0).to_numpy()

    centroids = normalize_profiles(
        weekly_profiles_pdf.groupby(clusters_pdf["cluster_id"].to_numpy()).sum()
    )
    distances = np.linalg.norm(
        normalize_profiles(weekly_profiles_pdf)[:, None] - centroids, axis=2
    )
    assert list(distances.argmin(axis=1)) == list(clusters_pdf["cluster_id"])
    np.testing.assert_allclose(
        clusters_pdf["distance"], distances.min(axis=1), atol=1e-12
    )


def test_cluster_count_is_capped_by_distinct_normalized_profiles(spark):
    morning = parse_datetime("2024-01-01 08:00")
    evening = parse_datetime("2024-01-01 20:00")
    counts_df = table(
        spark,
        COUNTS_SCHEMA,
        [
            (morning, 5, 1),
            (evening, 5, 2),
            (morning, 9, 7),
            (evening, 9, 14),
            (evening, 7, 1),
        ],
    )
    assert rows(zones.cluster_profiles(counts_df)) == [
        (5, 3, 0, 0),
        (7, 1, 1, 0),
        (9, 21, 0, 0),
    ]
    assert rows(zones.cluster_profiles(counts_df.limit(0))) == []
