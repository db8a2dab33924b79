"""Tests for baseline files, forecast publishing, backfills and the end-to-end pipeline."""

import json
import math
from collections import defaultdict
from pathlib import Path

import pytest

from tests import trees
from tests.awkward_city import NEW_ZONE, ZONES, make_weather_body
from tests.support import (
    parse_datetime,
    rows,
    sql_settings,
    fail_before_commit,
    write_parquet_file,
)
from zonepulse.models.registry import load_model
from zonepulse.operators import responses, serving
from zonepulse.operators.documents import explode_predictions
from zonepulse.operators.monitoring import audit_documents
from zonepulse.plans import forecasting, retrain, schedule
from zonepulse.plans.forecasting import Forecaster, ForecastSettings, NoUsableWeather
from zonepulse.queries.dataset import FIRST_DAY, LAST_DAY
from zonepulse.schemas import (
    BASELINE_MEAN,
    COUNTS_SCHEMA,
    WEATHER_RESPONSES_SCHEMA,
    ZONE,
)
from zonepulse.sources import files
from zonepulse.sources import serving as serving_files
from zonepulse.sources.store import TableStore
from zonepulse.sources.tables import EmptyResultError

TRAINING_ZONES = sorted(ZONES.keys() - {NEW_ZONE})


@pytest.fixture(scope="module")
def saved(spark, city, tmp_path_factory) -> tuple[str, str]:
    folder = tmp_path_factory.mktemp("baseline")
    paths = str(folder / "profile.csv"), str(folder / "metadata.json")
    for holdout_days in (100, 28):
        forecasting.store_baseline(spark, city.counts_path, *paths, holdout_days)
    return paths


@pytest.fixture
def publish(spark, city, saved):
    def run_publish(output_path, weather_path=city.path("weather_responses"), **kwargs):
        return forecasting.publish_forecast(
            spark,
            city.path("model_trees"),
            str(weather_path),
            str(output_path),
            *saved,
            **kwargs,
        )

    return run_publish


def test_baseline_files_match_latest_run(spark, city, saved):
    profile_path, metadata_path = map(Path, saved)
    assert (
        next(profile_path.glob("*.csv"))
        .read_text()
        .startswith("PULocationID,week_hour,baseline_week_hour_mean\n")
    )
    baseline = city.baseline
    assert json.loads(metadata_path.read_text()) == {
        "baseline_global_mean": baseline.global_mean,
        "zone_ids": TRAINING_ZONES,
    }
    assert rows(forecasting.resolve_baseline(spark, *saved).profile) == rows(
        baseline.profile
    )


def test_missing_baseline_file_requires_non_empty_history(spark, saved, tmp_path):
    incomplete_paths = saved[0], str(tmp_path / "absent.json")
    for history_path in (None, str(tmp_path / "absent.parquet")):
        with pytest.raises(FileNotFoundError):
            forecasting.resolve_baseline(spark, *incomplete_paths, history_path)
    with pytest.raises(EmptyResultError):
        forecasting.resolve_baseline(
            spark,
            *incomplete_paths,
            write_parquet_file(tmp_path / "empty.parquet", COUNTS_SCHEMA, []),
        )


def test_document_contains_complete_sorted_grid_and_provenance(
    spark, city, publish, tmp_path
):
    output_path = tmp_path / "forecast.json"
    forecast = publish(output_path)
    document = json.loads(output_path.read_text())
    entries = document.pop("predictions")
    assert document == {
        "generated_at": "2024-03-09T14:59:59+00:00",
        "timezone": "America/New_York",
        "horizon_hours": 48,
        "zone_count": 7,
        "prediction_count": 7 * 48,
        "model_path": city.path("model_trees"),
        "weather_source": city.path("weather_responses"),
        "baseline_source": "serving_baseline",
    }
    sorted_rows = rows(forecast.rows, ZONE, "hour_utc", "hour", "prediction")
    assert entries == [
        {"hour": hour, "PULocationID": zone, "prediction": value}
        for zone, _, hour, value in sorted_rows
    ]
    assert (forecast.first_hour, forecast.last_hour) == (
        "2024-03-09T10:00:00-05:00",
        "2024-03-11T10:00:00-04:00",
    )
    audit_df = audit_documents(
        serving_files.read_forecast_documents(spark, str(output_path))
    )
    assert rows(audit_df, "is_complete", "header_agrees") == [(True, True)]


def test_publish_applies_time_settings_and_keeps_last_forecast_on_failure(
    publish, tmp_path
):
    output_path = tmp_path / "forecast.json"
    weather_path = tmp_path / "weather.json"
    weather_path.write_text(make_weather_body("2024-07-04"))
    settings = ForecastSettings(horizon_hours=3, timezone="Asia/Kolkata")
    publish(output_path)
    forecast = publish(
        output_path,
        weather_path,
        now=parse_datetime("2024-07-04T09:10+05:30"),
        settings=settings,
    )
    assert (forecast.first_hour, forecast.last_hour) == (
        "2024-07-04T10:00:00+05:30",
        "2024-07-04T12:00:00+05:30",
    )
    with pytest.raises(NoUsableWeather, match="short"):
        publish(output_path, weather_path, now=parse_datetime("2024-07-06 12:00"))
    assert (
        json.loads(output_path.read_text())["generated_at"]
        == "2024-07-04T03:40:00+00:00"
    )


def test_forecast_without_weather_covers_every_hour_across_dst_transition(
    spark, city, saved, tmp_path
):
    args = (
        spark,
        city.path("model_trees"),
        None,
        str(tmp_path / "forecast.json"),
        *saved,
    )
    with pytest.raises(ValueError, match="needs the current time"):
        forecasting.publish_forecast(*args)
    forecast = forecasting.publish_forecast(
        *args, now=parse_datetime("2023-11-05 04:00"), settings=ForecastSettings(2)
    )
    assert forecast.header["weather_source"] == "none"
    assert rows(forecast.rows.groupBy("hour").count()) == [
        (f"2023-11-05T01:00:00-0{offset}:00", 7) for offset in (4, 5)
    ]


def test_document_concatenates_part_files_in_order(spark, tmp_path, monkeypatch):
    grid_df = spark.range(30_000, numPartitions=7).selectExpr(
        f"id * 7919 % 10000 AS {ZONE}",
        "2 - id div 10000 AS hour_utc",
        "string(hour_utc) AS hour",
        "id AS prediction",
    )
    part_files, concatenate = [], files.concatenate
    monkeypatch.setattr(
        files,
        "concatenate",
        lambda *args, skip: part_files.extend(args[3]) or concatenate(*args, skip),
    )
    with sql_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        serving_files.write_forecast_document(
            grid_df, {"model_path": 'a "quoted" ]}'}, str(tmp_path / "forecast.json")
        )
    document = json.loads((tmp_path / "forecast.json").read_text())
    assert len(part_files) > 1 and document["model_path"] == 'a "quoted" ]}'
    entries = [
        (entry["PULocationID"], entry["hour"]) for entry in document["predictions"]
    ]
    assert entries == [(zone, hour) for zone in range(10_000) for hour in "012"]


def test_weather_lookup_scans_older_responses_only_when_needed(
    spark, tmp_path, monkeypatch, caplog
):
    records = [
        (1, parse_datetime("2021-01-08 10:00"), make_weather_body("2024-01-08")),
        (2, parse_datetime("2024-01-08 10:00"), "cut off"),
    ]
    records.append(
        (3, parse_datetime("2024-01-08 11:00"), make_weather_body("2024-01-08"))
    )
    weather_path = write_parquet_file(
        tmp_path / "w.parquet", WEATHER_RESPONSES_SCHEMA, records
    )
    scanned_ids = set()
    original_examine = responses.examine_responses

    def spy_examine(candidates_df, *args):
        scanned_ids.update(
            response_id for (response_id,) in rows(candidates_df, "response_id")
        )
        return original_examine(candidates_df, *args)

    monkeypatch.setattr(responses, "examine_responses", spy_examine)
    assert forecasting.load_latest_weather(spark, weather_path)[1] == records[2][1]
    assert scanned_ids == {2, 3} and "stale" not in caplog.text
    assert (
        forecasting.load_latest_weather(
            spark, weather_path, now=parse_datetime("2024-01-08 10:30")
        )[1]
        == records[0][1]
    )
    assert "stale" in caplog.text


def test_schedule_keeps_last_published_forecast_live(spark, city, publish, tmp_path):
    records = [
        (1, parse_datetime("2024-01-09 03:20"), make_weather_body("2024-01-08")),
        (2, parse_datetime("2024-01-09 06:15"), None),
    ]
    weather_path = write_parquet_file(
        tmp_path / "w.parquet", WEATHER_RESPONSES_SCHEMA, records
    )
    output_path = tmp_path / "forecast.json"
    forecaster = Forecaster.load(city.path("model_trees"), city.baseline)
    run_log_df = schedule.run_schedule(
        forecaster, weather_path, str(output_path), str(tmp_path / "runs.parquet")
    )
    live_run_utc = parse_datetime("2024-01-09 04:15")
    assert [
        run[1:]
        for run in rows(
            run_log_df, "run_utc", "status", "weather_age_seconds", "live_run_utc"
        )
    ] == [
        ("published", 3300, live_run_utc),
        *[("no_weather", None, live_run_utc)] * 2,
    ]
    standalone_forecast = publish(
        tmp_path / "single.json", weather_path, now=live_run_utc
    )
    document, expected = (
        json.loads(Path(path).read_text())
        for path in (output_path, standalone_forecast.path)
    )
    assert (document["generated_at"], document["predictions"]) == (
        expected["generated_at"],
        expected["predictions"],
    )


def test_publishes_forecast_as_parquet(spark, publish, tmp_path):
    forecast_df = spark.read.parquet(publish(tmp_path / "forecast.parquet").path)
    assert rows(forecast_df.groupBy("baseline_source", "prediction_count").count()) == [
        ("serving_baseline", 336, 336)
    ]


@pytest.mark.parametrize("holidays, flags", [(False, [(0,)]), (True, [(0,), (1,)])])
def test_inference_features_flag_holidays_only_when_enabled(
    spark, city, tmp_path, holidays, flags
):
    weather_path = write_parquet_file(
        tmp_path / "w.parquet",
        WEATHER_RESPONSES_SCHEMA,
        [(1, parse_datetime("2024-07-04"), make_weather_body("2024-07-03"))],
    )
    hours_df = responses.explode_horizons(
        forecasting.load_latest_weather(spark, weather_path)[0]
    )
    assert (
        rows(
            serving.build_inference_features(city.baseline, hours_df, holidays)
            .select("is_holiday")
            .distinct()
        )
        == flags
    )


def test_reads_documents_from_first_non_empty_location(spark, tmp_path):
    entry = {"hour": "2024-01-01T05:00:00Z", "PULocationID": 7, "prediction": 1.5}
    legacy_document = {
        "generated_at": "2024-01-01T04:15:00Z",
        "horizon_hours": 1,
        "predictions": [entry],
    }
    (tmp_path / "mirror.json").write_text(json.dumps(legacy_document, indent=2))
    (tmp_path / "spare.json").write_text("{}")
    missing_paths = [f"{tmp_path}/primary.json", f"{tmp_path}/none*.json"]
    documents_df = serving_files.read_forecast_documents(
        spark, [*missing_paths, f"{tmp_path}/mirror.json", f"{tmp_path}/spare.json"]
    )
    assert documents_df.count() == 1
    predictions_df = explode_predictions(documents_df).drop("document_id")
    assert rows(predictions_df) == [
        (parse_datetime("2024-01-01 05:00"), 7, 1.5, parse_datetime("2024-01-01 04:15"))
    ]
    with pytest.raises(FileNotFoundError):
        serving_files.read_forecast_documents(spark, missing_paths)


def test_interrupted_backfill_resumes_and_matches_reference_predictions(
    spark, city, tmp_path
):
    store = TableStore(spark, str(tmp_path))
    weather_path = city.path("weather_responses")
    forecaster = Forecaster.load(city.path("model_trees"), city.baseline)
    with fail_before_commit(2), pytest.raises(InterruptedError):
        forecasting.backfill_forecasts(
            store, forecaster, weather_path, periods_per_step=1
        )
    for _ in range(2):
        forecasts_df = forecasting.backfill_forecasts(store, forecaster, weather_path)
    assert store.latest_version() == 2

    hours_df = responses.explode_horizons(
        city.examined_responses.filter("response_id IN (1, 3, 100)")
    )
    nodes = trees.collect_tree_nodes(city.model)
    predictions_by_step = defaultdict(dict)
    for row in serving.build_inference_features(
        forecaster.baseline, hours_df
    ).collect():
        step_key = (row.start_utc, row.step, row.response_id, row.hour_utc)
        predictions_by_step[step_key][row[ZONE]] = max(
            round(math.expm1(trees.output(nodes, row))), 0
        )
    assert rows(serving.run_totals(forecasts_df)) == [
        (
            *step_key,
            sum(by_zone.values()),
            max(by_zone.values()),
            max(sorted(by_zone), key=by_zone.get),
        )
        for step_key, by_zone in sorted(predictions_by_step.items())
    ]


def test_backfill_overwrites_run_when_response_is_newer(spark, city, tmp_path):
    store = TableStore(spark, str(tmp_path / "store"))
    forecaster = Forecaster.load(city.path("model_trees"), city.baseline)
    body = make_weather_body("2024-01-08")
    for name, fetch_times in {
        "early": {1: "10:10", 2: "11:10"},
        "late": {3: "10:20", 4: "11:05"},
    }.items():
        records = [
            (response_id, parse_datetime(f"2024-01-08 {time}"), body)
            for response_id, time in fetch_times.items()
        ]
        write_parquet_file(
            tmp_path / "landed" / f"{name}.parquet", WEATHER_RESPONSES_SCHEMA, records
        )
        forecasts_df = forecasting.backfill_forecasts(
            store, forecaster, str(tmp_path / "landed")
        )
    assert rows(forecasts_df.groupBy("response_id").count()) == [
        (2, 7 * 48),
        (3, 7 * 48),
    ]


def test_pipeline_resumes_after_interruption_and_publishes_last(
    spark, city, tmp_path, monkeypatch
):
    run_dir = tmp_path / "run"
    output_path = tmp_path / "forecast.json"
    inputs = (
        [*city.feed_paths.values()],
        city.path("station_readings"),
        city.path("weather_responses"),
    )

    def run_pipeline(max_trees=1):
        return retrain.retrain_and_forecast(
            spark,
            *inputs,
            str(run_dir),
            str(output_path),
            FIRST_DAY,
            LAST_DAY,
            max_trees,
        )

    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(serving_files, "write_json_document", raise_interrupted)
        run_pipeline()
    assert not output_path.exists()
    completed_files = set(run_dir.glob("*.parquet/*.parquet")) | set(
        run_dir.glob("models/**/*.parquet")
    )
    forecast = run_pipeline()
    assert completed_files == set(run_dir.glob("*.parquet/*.parquet")) | set(
        run_dir.glob("models/**/*.parquet")
    )

    predicted_total, baseline_total = (
        forecast.rows.groupBy().sum("prediction", BASELINE_MEAN).first()
    )
    assert baseline_total / 2 < predicted_total < baseline_total * 2
    reloaded_forecaster = Forecaster(
        "", load_model(spark, forecast.header["model_path"]), city.baseline
    )
    assert rows(
        reloaded_forecaster.predict(city.examined_responses.filter("response_id = 3"))
    ) == rows(forecast.rows)
    with pytest.raises(ValueError, match="other inputs"):
        run_pipeline(max_trees=2)
