"""Compare named queries with their DuckDB reference SQL. The rest are covered in test_query_laws.py."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    assert_same_table,
    assert_scalable,
    before_every_write,
    data_folder,
    connect_duckdb,
)
from tests.test_query_laws import KWARGS_BY_QUERY
from zonepulse.cli import QUERIES
from zonepulse.queries import (
    backtests,
    backtests_sql,
    demand,
    demand_sql,
    documents,
    documents_sql,
    features,
    features_sql,
    models,
    models_sql,
    serving,
    serving_sql,
    trips,
    trips_sql,
    weather,
    weather_sql,
)

REFERENCE_SQL = {
    trips.ingest_trip_counts: trips_sql.HOURLY_COUNTS,
    trips.ingest_mixed_trip_files: trips_sql.COUNTS_WITH_TEXT_FILES,
    trips.append_trip_counts: trips_sql.COUNTS_WITH_BATCHES,
    trips.union_trip_feeds: trips_sql.COMBINED_TRIPS,
    trips.audit_trip_files: trips_sql.FILE_AUDIT,
    trips.table_summary: trips_sql.TABLE_SUMMARIES,
    trips.approx_busiest_slots: trips_sql.BUSIEST_SLOTS,
    weather.station_hourly_weather: weather_sql.HOURLY_STATION_WEATHER,
    weather.aggregate_weather: weather_sql.HOURLY_CITY_WEATHER,
    weather.station_outages: weather_sql.OUTAGES,
    weather.validate_weather_responses: weather_sql.RESPONSE_STATUSES,
    weather.parse_weather_responses: weather_sql.RESPONSE_ENTRIES,
    weather.weather_horizons: weather_sql.HORIZONS,
    weather.weather_forecast_error: weather_sql.FORECAST_ERROR,
    features.build_features: features_sql.FEATURE_TABLE,
    features.build_features_filled: features_sql.FILLED_FEATURE_TABLE,
    features.calendar_features: features_sql.CALENDAR,
    features.feature_weather_coverage: features_sql.WEATHER_COVERAGE,
    features.tree_feature_table: features_sql.TREE_MODEL_INPUTS,
    features.category_index: features_sql.CATEGORY_CODES,
    features.preprocessing_statistics: features_sql.PREPROCESSING,
    features.linear_design_matrix: features_sql.DESIGN_MATRIX,
    features.feature_drift: features_sql.DRIFT,
    demand.zone_dimension: demand_sql.ZONE_TABLE,
    demand.citywide_hourly_demand: demand_sql.CITYWIDE_HOURLY_DEMAND,
    demand.daily_trend_report: demand_sql.DAILY_TREND,
    demand.borough_daily_demand: demand_sql.BOROUGH_DAILY_DEMAND,
    demand.rain_effect_by_zone: demand_sql.RAIN_EFFECT,
    demand.holiday_effect: demand_sql.HOLIDAY_EFFECT,
    demand.demand_surges: demand_sql.SURGES,
    demand.zone_autocorrelation: demand_sql.AUTOCORRELATION,
    backtests.backtest_seasonal_naive: backtests_sql.ROW_LAG_SCORE,
    backtests.backtest_lag_by_time: backtests_sql.TIME_LAG_SCORES,
    backtests.backtest_week_hour: backtests_sql.PROFILE_SCORE,
    backtests.backtest_calendar: backtests_sql.CALENDAR_SCORE,
    backtests.backtest_by_zone: backtests_sql.CALENDAR_SCORES_BY_ZONE,
    backtests.rolling_origin_backtest: backtests_sql.SCORES_BY_FOLD,
    backtests.smoothed_profile_backtest: backtests_sql.SMOOTHED_SCORES,
    backtests.backtest_any_period: backtests_sql.SCORES_BY_YEAR,
    models.score_holdout: models_sql.HOLDOUT_PREDICTIONS,
    models.early_stopping_curve: models_sql.ERROR_CURVE,
    models.error_by_segment: models_sql.SEGMENT_ERRORS,
    models.interval_coverage: models_sql.INTERVAL_COVERAGE,
    models.recent_error_correction: models_sql.CORRECTED_ERRORS,
    models.compare_forecasters: models_sql.FORECASTER_SCORES,
    serving.build_serving_baseline: serving_sql.SERVING_BASELINE,
    serving.resolve_baseline: serving_sql.BASELINES_BY_SOURCE,
    serving.inference_frame: serving_sql.MODEL_INPUTS,
    serving.generate_forecast: serving_sql.FORECAST,
    serving.read_published_forecast: serving_sql.FORECAST_ROUND_TRIP,
    serving.forecast_without_weather: serving_sql.FORECAST_WITHOUT_WEATHER,
    serving.prediction_intervals: serving_sql.FORECAST_INTERVALS,
    documents.read_forecast_documents: documents_sql.PUBLISHED_PREDICTIONS,
    documents.forecast_hours: documents_sql.TIMELINES,
    documents.forecast_at_hour: documents_sql.FIRST_HOUR_PREDICTIONS,
    documents.forecast_map_values: documents_sql.MAP_VALUES,
    documents.top_zones_per_hour: documents_sql.TOP_ZONES,
    documents.audit_forecast_documents: documents_sql.DOCUMENT_AUDIT,
    documents.forecast_freshness: documents_sql.FRESHNESS,
    documents.forecast_accuracy_by_lead: documents_sql.ACCURACY_BY_LEAD_TIME,
    documents.forecast_revisions: documents_sql.REVISIONS,
}

SMALL_CITY_REFERENCE_SQL = {
    serving.backtest_as_served: serving_sql.SERVING_ERRORS,
    serving.scheduled_forecast_runs: serving_sql.RUN_LOG,
}

CASES = [(query, "awkward") for query in REFERENCE_SQL | SMALL_CITY_REFERENCE_SQL]
CASES += [(query, "sf0.001") for query in REFERENCE_SQL]


@pytest.fixture(scope="module")
def outcomes(request, spark, city):
    """Run the selected cases concurrently, since one query on so few rows leaves most cores idle."""

    def run_query(query, dataset_name):
        data_dir = (
            city.folder if dataset_name == "awkward" else data_folder(dataset_name)
        )
        result_df = query(spark, data_dir)
        return data_dir, result_df, result_df.toArrow()

    items = [
        item
        for item in request.session.items
        if item.module is request.module and hasattr(item, "callspec")
    ]
    pool = ThreadPoolExecutor(4)
    with before_every_write(assert_scalable):
        yield {
            case: pool.submit(run_query, *case)
            for case in (item.callspec.params["case"] for item in items)
        }
        pool.shutdown(cancel_futures=True)


def test_every_query_has_a_correctness_test():
    assert {query.__name__ for query, _ in CASES} | set(
        KWARGS_BY_QUERY
    ) == QUERIES.keys()


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[0].__name__}-{case[1]}"
)
def test_query_has_scalable_plans_and_matches_reference_sql(outcomes, case):
    data_dir, result_df, result_table = outcomes[case].result()
    assert result_table.num_rows > 0
    assert_scalable(result_df)
    assert_same_table(
        result_table,
        connect_duckdb(data_dir),
        (REFERENCE_SQL | SMALL_CITY_REFERENCE_SQL)[case[0]],
    )
