"""Check named queries that have no reference SQL against invariants and NumPy, on the small city dataset."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests import trees
from tests.support import (
    arrow_table,
    assert_scalable,
    before_every_write,
    connect_duckdb,
)
from zonepulse.cli import QUERIES
from zonepulse.queries import dataset_sql, features_sql, models_sql, serving_sql
from zonepulse.schemas import (
    BASELINE_MEAN,
    FLAG_COLUMNS,
    WEATHER_MEASURES,
    MODEL_WEATHER_MEASURES,
    MODEL_TREES_SCHEMA,
    TREE_FEATURES,
    ZONE,
)

KEY_COLUMNS = ["hour", ZONE]

# Keyword arguments for each query. The training invariants hold for any number of trees.
TRAINING_QUERIES = """train_boosted_primary train_boosted_challenger tune_boosted_model feature_ablation explain_trained_model
    retrain_and_forecast promote_model continue_boosted_training"""
OTHER_QUERIES = """explain_model publish_forecast_document forecast_backfill backtest_linear linear_holdout_metrics ridge_path
    cluster_zone_profiles approx_file_summary sample_holdout_rows approx_weather_medians approx_demand_quantiles
    zone_weather_models shap_importance top_contributions shap_distribution shap_dependence shap_interaction_ranking
    explanation_report serve_linear_run"""
KWARGS_BY_QUERY = dict.fromkeys(
    TRAINING_QUERIES.split(), {"max_trees": 2}
) | dict.fromkeys(OTHER_QUERIES.split(), {})


@pytest.fixture(scope="module")
def sql(city):
    connection = connect_duckdb(city.folder)
    return lambda statement: pa.table(connection.sql(statement)).to_pandas()


@pytest.fixture(scope="module")
def run(spark, city):
    """Run the queries concurrently and yield a function that returns a query's sorted result."""

    def collect_result(name: str) -> pd.DataFrame:
        result_df = QUERIES[name](spark, city.folder, **KWARGS_BY_QUERY[name])
        assert_scalable(result_df)
        return result_df.toArrow().to_pandas()

    pool = ThreadPoolExecutor(4)
    with before_every_write(assert_scalable):
        futures = {name: pool.submit(collect_result, name) for name in KWARGS_BY_QUERY}
        yield lambda name, *sort_columns: futures[name].result().sort_values(
            list(sort_columns), ignore_index=True
        )
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def tree_rows(sql) -> pd.DataFrame:
    return sql(features_sql.TREE_MODEL_INPUTS).sort_values(
        KEY_COLUMNS, ignore_index=True
    )


@pytest.fixture(scope="module")
def holdout(tree_rows) -> pd.DataFrame:
    return tree_rows.query("is_holdout").reset_index(drop=True)


@pytest.fixture(scope="module")
def baseline_mae(holdout) -> float:
    return (holdout[BASELINE_MEAN] - holdout["trip_count"]).abs().mean()


@pytest.mark.parametrize(
    "name, limit", [("train_boosted_primary", 1.2), ("train_boosted_challenger", 1.5)]
)
def test_trained_model_mae_is_within_baseline_tolerance(
    run, holdout, baseline_mae, name, limit
):
    predictions = run(name, *KEY_COLUMNS)
    assert predictions[[*KEY_COLUMNS, "trip_count"]].equals(
        holdout[[*KEY_COLUMNS, "trip_count"]]
    )
    mae_ratio = (predictions["prediction"] - predictions["trip_count"]).abs().mean(
        skipna=False
    ) / baseline_mae
    assert mae_ratio <= limit and predictions["prediction"].nunique() > 1


def test_continued_training_errors_match_reference_tree_traversal(run, city, tree_rows):
    rounds = run("continue_boosted_training", "n_added")
    stored_trees = pq.read_table(city.path("model_trees"))["nodes"].to_pylist()
    records = tree_rows.astype(object).where(tree_rows.notna(), None).to_dict("records")
    is_holdout = tree_rows["is_holdout"]
    residuals = tree_rows["log_count"] - [
        trees.output(stored_trees, row) for row in records
    ]
    assert list(rounds["n_added"]) == [0, 1, 2] and rounds["nodes"][0] is None
    added_trees = pa.array(
        rounds["nodes"], arrow_table(MODEL_TREES_SCHEMA, [])["nodes"].type
    ).to_pylist()
    for nodes, metrics in zip(added_trees, rounds.itertuples()):
        residuals -= [trees.worth(nodes, row) if nodes else 0 for row in records]
        expected = (
            np.sqrt(np.mean(residuals[~is_holdout] ** 2)),
            residuals[is_holdout].abs().mean(),
        )
        assert (metrics.train_rmse, metrics.holdout_l1) == pytest.approx(
            expected, abs=1e-8
        )
    assert list(rounds.query("is_best").index) == [rounds["holdout_l1"].argmin()]


def test_tuning_flags_trial_with_lowest_mae(run, baseline_mae):
    trials = run("tune_boosted_model", "mae")
    assert (
        list(trials["is_best"]) == [True, False, False, False]
        and trials["mae"][0] <= 1.2 * baseline_mae
    )


def test_ablation_reports_mae_change_from_full_model(run, baseline_mae):
    variants = run("feature_ablation", "variant")
    assert variants["mae"][0] <= 1.2 * baseline_mae
    np.testing.assert_allclose(
        variants["mae_change"], variants["mae"] - variants["mae"][0]
    )


def test_trained_model_shap_values_satisfy_additivity(run, tree_rows, holdout):
    attributions = run("explain_trained_model", *KEY_COLUMNS, "feature")
    np.testing.assert_allclose(
        attributions["feature_value"],
        holdout[sorted(TREE_FEATURES)].to_numpy().ravel(),
        atol=1e-9,
    )
    by_row = attributions.groupby(KEY_COLUMNS).agg(
        {"phi": "sum", "base_value": "first", "log_prediction": "first"}
    )
    np.testing.assert_allclose(
        by_row["base_value"] + by_row["phi"], by_row["log_prediction"], atol=1e-9
    )
    np.testing.assert_allclose(
        by_row["base_value"],
        tree_rows.query("not is_holdout")["log_count"].mean(),
        atol=0.1,
    )


def test_stored_model_shap_values_match_brute_force(run, city, holdout):
    phi = (
        run("explain_model", *KEY_COLUMNS, "feature")["phi"]
        .to_numpy()
        .reshape(len(holdout), -1)
    )
    stored_trees = (
        pq.read_table(city.path("model_trees")).sort_by("tree_id")["nodes"].to_pylist()
    )
    for row_index in (
        0,
        len(holdout) // 2,
        holdout["temperature"].isna().argmax(),
        holdout["precipitation"].argmax(),
    ):
        row = {
            name: None if pd.isna(value) else value
            for name, value in holdout.iloc[row_index].items()
        }
        expected = [
            value
            for _, value in sorted(trees.shapley_values(stored_trees, row).items())
        ]
        np.testing.assert_allclose(phi[row_index], expected, atol=1e-11)


def test_retrained_forecast_total_is_within_factor_of_two_of_baseline(run, sql):
    inputs = sql(serving_sql.MODEL_INPUTS)
    forecast = run("retrain_and_forecast").merge(
        inputs[[ZONE, "hour_utc", "week_hour"]]
    )
    matched = forecast.merge(sql(serving_sql.SERVING_BASELINE)[[ZONE, "week_hour"]])
    assert (
        len(forecast) == len(inputs)
        and 0.5 < matched["prediction"].sum() / matched[BASELINE_MEAN].sum() < 2
    )


def test_published_document_and_latest_backfill_run_match_forecast(run, sql):
    forecast = sql(serving_sql.FORECAST).sort_values([ZONE, "hour"], ignore_index=True)
    (entries,) = run("publish_forecast_document")["predictions"]
    assert pd.DataFrame(list(entries))[forecast.columns].equals(forecast)
    latest_run = run("forecast_backfill", "start_utc", "step").tail(48)
    assert list(latest_run["total_prediction"]) == list(
        forecast.groupby("hour")["prediction"].sum()
    )
    assert list(latest_run["peak_zone"]) == list(
        forecast[ZONE][forecast.groupby("hour")["prediction"].idxmax()]
    )


def test_linear_models_match_numpy(run, sql, tree_rows):
    design = sql(features_sql.DESIGN_MATRIX).sort_values(KEY_COLUMNS, ignore_index=True)
    matrix = np.zeros((len(design), design["width"][0] + 1))
    matrix[:, :4], matrix[:, -1] = design.filter(like="z_"), 1
    for row, active_indices in zip(matrix, design["ones"]):
        row[active_indices] = 1
    is_holdout = design["is_holdout"].to_numpy()
    counts = tree_rows["trip_count"].to_numpy()
    x_train = matrix[~is_holdout]

    predictions = run("backtest_linear", *KEY_COLUMNS)
    all_levels_seen = predictions["all_levels_seen"].to_numpy()
    expected = matrix[is_holdout] @ np.linalg.lstsq(x_train, counts[~is_holdout])[0]
    np.testing.assert_allclose(
        predictions["prediction"][all_levels_seen], expected[all_levels_seen], atol=1e-7
    )

    (metrics,) = run("linear_holdout_metrics").itertuples()
    mae = np.abs(predictions["prediction"] - counts[is_holdout]).mean()
    np.testing.assert_allclose(
        [metrics.mae, metrics.mae_pct],
        [mae, 100 * mae / counts[is_holdout].mean()],
        rtol=1e-6,
    )

    for fit in run("ridge_path").itertuples():
        penalty = fit.alpha * np.diag([1] * (matrix.shape[1] - 1) + [0])
        coefficients = np.linalg.solve(
            x_train.T @ x_train + penalty, x_train.T @ counts[~is_holdout]
        )
        expected = [
            np.linalg.norm(coefficients[:-1]),
            np.abs(matrix[is_holdout] @ coefficients - counts[is_holdout]).mean(),
        ]
        np.testing.assert_allclose([fit.coefficient_norm, fit.mae], expected, rtol=1e-9)


def test_served_linear_run_matches_minimum_norm_least_squares(run, sql, tree_rows):
    train = tree_rows.query("not is_holdout")
    future = sql(serving_sql.MODEL_INPUTS).sort_values([ZONE, "hour_utc"])
    stats = sql(features_sql.PREPROCESSING).set_index("feature")
    combined = pd.concat([train, future], ignore_index=True).fillna(stats["fill_value"])
    levels = combined[["month", ZONE]].assign(
        hour=combined["week_hour"] % 24, weekday=combined["week_hour"] // 24
    )
    indicators = pd.get_dummies(levels.astype(str)).pipe(
        lambda dummies: dummies.loc[:, dummies[: len(train)].any()]
    )
    scaled = [
        (combined[name] - stats["center"][name]) / stats["scale"][name]
        for name in MODEL_WEATHER_MEASURES
    ]
    matrix = np.column_stack(
        [*scaled, indicators, combined[list(FLAG_COLUMNS)]]
    ).astype(float)
    x_train, x_future = np.split(
        matrix - matrix[: len(train)].mean(axis=0), [len(train)]
    )
    expected = (
        x_future @ np.linalg.lstsq(x_train, train["trip_count"], rcond=1e-9)[0]
        + train["trip_count"].mean()
    )
    predictions = run("serve_linear_run", ZONE, "hour_utc")
    np.testing.assert_allclose(predictions["prediction"], expected, atol=1e-7)
    assert list(predictions["all_levels_seen"]) == list(
        indicators[len(train) :].sum(axis=1) == 4
    )


def test_zones_are_assigned_to_nearest_centroid(run, tree_rows):
    weekly_counts = tree_rows.pivot_table(
        "trip_count", ZONE, "week_hour", "sum", fill_value=0
    )
    assignments = run("cluster_zone_profiles", ZONE)
    cluster_totals = weekly_counts.groupby(assignments["cluster_id"].to_numpy()).sum()
    profiles, centroids = (
        trips.div(trips.sum(axis=1), axis=0).to_numpy()
        for trips in (weekly_counts, cluster_totals)
    )
    assert list(assignments["cluster_id"].drop_duplicates()) == [0, 1, 2, 3]
    np.testing.assert_allclose(
        assignments["distance"],
        np.linalg.norm(profiles[:, None] - centroids, axis=2).min(axis=1),
    )


def test_approximate_distinct_counts_are_within_five_percent(run, sql):
    exact_counts = sql(f"""
        WITH {dataset_sql.PICKUPS}, keys AS (SELECT DISTINCT file_month, hour, pulocationid FROM valid_pickups)
        SELECT count(*) AS zone_hours,
            (SELECT count(DISTINCT (hour, pulocationid)) FROM keys WHERE file_month <= this.file_month) AS to_date
        FROM keys this GROUP BY file_month ORDER BY file_month""")
    np.testing.assert_allclose(
        run("approx_file_summary", "file_month").filter(like="zone_hours"),
        exact_counts,
        rtol=0.05,
    )


def test_sample_matches_holdout_distribution(run, holdout):
    sample = run("sample_holdout_rows")
    assert len(sample.merge(holdout).drop_duplicates(KEY_COLUMNS)) == min(
        5000, len(holdout)
    )
    for group_key in (lambda df: df[ZONE], lambda df: df["hour"].dt.date):
        sample_shares, holdout_shares = (
            group_key(df).value_counts(normalize=True) for df in (sample, holdout)
        )
        assert sample_shares.sub(holdout_shares, fill_value=0).abs().max() <= 0.03


def test_candidate_is_promoted_when_it_beats_baseline_and_incumbent(
    run, sql, holdout, baseline_mae
):
    (decision,) = run("promote_model").itertuples()
    predictions = sql(models_sql.HOLDOUT_PREDICTIONS), run("train_boosted_primary")
    incumbent_mae, candidate_mae = (
        (df["prediction"] - df["trip_count"]).abs().mean() for df in predictions
    )
    scores = (
        decision.baseline_mae,
        decision.incumbent_mae,
        decision.candidate_mae,
        decision.serving_mae,
    )
    np.testing.assert_allclose(
        scores, [baseline_mae, incumbent_mae, candidate_mae, candidate_mae]
    )
    assert decision.promoted and candidate_mae < min(baseline_mae, incumbent_mae)
    assert (decision.n_scored, decision.n_rounds) == (len(holdout), 2)


def test_approximate_medians_are_within_rank_error(run, sql):
    group_keys = ["station_id", "month_start", "measure"]
    observations = sql(
        f"""
        WITH {dataset_sql.WEATHER} SELECT station_id, date_trunc('month', datetime)::DATE AS month_start, measure, value
        FROM observations UNPIVOT (value FOR measure IN ({", ".join(WEATHER_MEASURES)})) WHERE station_id IS NOT NULL"""
    )
    joined = observations.merge(run("approx_weather_medians"), "outer", on=group_keys)
    for _, group in joined.groupby(group_keys):
        assert (group["n_values"] == group["value"].count()).all()
        tail_counts = (group["value"] < group["estimate"]).sum(), (
            group["value"] > group["estimate"]
        ).sum()
        assert max(tail_counts) <= 0.51 * len(group) + 1


def test_approximate_quantiles_are_within_rank_error(run, tree_rows):
    quantiles = run("approx_demand_quantiles")
    assert len(quantiles) == 3 * tree_rows[ZONE].nunique()
    for zone, pct, n_hours, estimate in quantiles.itertuples(index=False):
        counts = tree_rows["trip_count"][tree_rows[ZONE] == zone]
        assert (
            n_hours == len(counts)
            and (counts < estimate).sum() <= (pct + 1) / 100 * n_hours + 1
        )
        assert (counts <= estimate).sum() >= (pct - 1) / 100 * n_hours - 1


def test_zone_weather_models_match_numpy(run, tree_rows):
    zone_models = run("zone_weather_models").set_index(ZONE)
    train = tree_rows.query("not is_holdout").dropna(subset=["temperature", "is_rain"])
    assert set(zone_models.index) == set(train[ZONE])
    for zone, group in train.groupby(ZONE):
        inputs = group.assign(one=1)[
            ["one", "temperature", "is_rain", "is_holiday"]
        ].to_numpy(float)
        target = group["log_count"] - np.log1p(group[BASELINE_MEAN])
        coefficients = np.linalg.solve(
            inputs.T @ inputs + np.diag([0, 1, 1, 1]), inputs.T @ target
        )
        np.testing.assert_allclose(
            zone_models.loc[zone], [len(group), *coefficients], atol=1e-9
        )


def test_shap_reports_are_consistent_with_attributions(run):
    attributions = run("explain_model", *KEY_COLUMNS, "feature")
    mean_abs_phi = attributions["phi"].abs().groupby(attributions["feature"]).mean()
    importance = run("shap_importance", "feature")
    np.testing.assert_allclose(importance["mean_abs_phi"], mean_abs_phi, atol=1e-12)
    assert list(importance["importance_rank"]) == list(
        mean_abs_phi.round(9).rank(method="first", ascending=False)
    )

    distribution = run("shap_distribution", *KEY_COLUMNS, "feature")
    np.testing.assert_allclose(
        distribution[["feature_value", "phi"]],
        attributions[["feature_value", "phi"]],
        atol=1e-12,
    )
    top_abs_phi = np.sort(
        attributions["phi"].abs().to_numpy().reshape(-1, len(TREE_FEATURES))
    )[:, :-11:-1]
    contributions = run("top_contributions", *KEY_COLUMNS, "contribution_rank")
    np.testing.assert_allclose(
        contributions["phi"].abs(), top_abs_phi.ravel(), atol=1e-9
    )

    interactions = run("shap_interaction_ranking", "feature", "partner_rank")
    assert (
        len(interactions) == 13 * 12
        and (interactions.groupby("feature")["strength"].diff().dropna() <= 1e-9).all()
    )
    partner = interactions.query("feature == 'precipitation'")["partner"].iloc[0]
    dependence = run("shap_dependence", *KEY_COLUMNS)
    by_feature = attributions.groupby("feature")
    np.testing.assert_allclose(
        dependence["phi"], by_feature.get_group("precipitation")["phi"], atol=1e-12
    )
    np.testing.assert_allclose(
        dependence["partner_value"], by_feature.get_group(partner)["feature_value"]
    )


def test_explanation_report_matches_individual_reports(run, sql):
    report = run("explanation_report", "feature")
    importance_columns = ["mean_abs_phi", "importance_rank"]
    np.testing.assert_allclose(
        report[importance_columns],
        run("shap_importance", "feature")[importance_columns],
        atol=1e-12,
    )
    top_interactions = run("shap_interaction_ranking", "feature").query(
        "partner_rank == 1"
    )
    assert list(report["partner"]) == list(top_interactions["partner"])
    first_prediction = (
        sql(models_sql.HOLDOUT_PREDICTIONS).sort_values(KEY_COLUMNS).iloc[0]
    )
    last_contribution = report.sort_values("contribution_rank").iloc[12]
    assert list(last_contribution[KEY_COLUMNS]) == list(first_prediction[KEY_COLUMNS])
    assert last_contribution["running_output"] == pytest.approx(
        first_prediction["log_prediction"]
    )
