"""Tests for the command-line interface."""

import inspect
import json
from datetime import timedelta

import pytest

from tests.support import parse_datetime, rows, write_parquet_file
from zonepulse import cli
from zonepulse.plans.forecasting import NoUsableWeather
from zonepulse.schemas import FHV_PICKUP_COLUMN, TAXI_PICKUP_COLUMN, ZONE


@pytest.mark.parametrize("name", cli.COMMANDS)
def test_command_help_lists_all_required_options(name, capsys):
    with pytest.raises(SystemExit):
        cli.main([name, "--help"])
    help_text = capsys.readouterr().out
    for parameter in list(inspect.signature(cli.COMMANDS[name]).parameters.values())[
        1:
    ]:
        assert (
            parameter.default is not parameter.empty
            or f"--{parameter.name.replace('_', '-')}" in help_text
        )


def test_forecasts_from_trip_files_end_to_end(spark, city, tmp_path, capsys):
    counts_path = tmp_path / "counts.parquet"
    output_path = tmp_path / "forecast.json"
    commands = [
        f"counts --inputs {city.folder}/*_trips.parquet --out {counts_path} --start 2023-01-01 --end 2025-01-01",
        f"""forecast --model {city.path("model_trees")} --weather {city.path("weather_responses")} --out {output_path}
            --history {counts_path} --now 2023-11-04T18:30Z --horizon-hours 2""",
        f"query --query backtest_calendar --folder {city.folder}",
    ]
    for command in commands:
        cli.main(command.split(), spark)
    document = json.loads(output_path.read_text())
    assert document["baseline_source"] == "features"
    assert document["predictions"][1]["hour"] == "2023-11-04T16:00:00-04:00"
    assert "missing_rate_before" in capsys.readouterr().out


def test_exports_streamed_table(spark, tmp_path):
    hour = parse_datetime("2024-01-05 10:00")
    for feed, column in {"taxi": TAXI_PICKUP_COLUMN, "hire": FHV_PICKUP_COLUMN}.items():
        write_parquet_file(
            tmp_path / feed / "1.parquet",
            f"{column} timestamp_ntz, {ZONE} bigint",
            [(hour, 7)],
        )
    store_option = f"--store {tmp_path}/store"
    cli.main(
        f"stream-counts {store_option} --taxi {tmp_path}/taxi --hire {tmp_path}/hire".split(),
        spark,
    )
    cli.main(
        f"export {store_option} --table counts --out {tmp_path}/counts.parquet".split(),
        spark,
    )
    assert rows(spark.read.parquet(f"{tmp_path}/counts.parquet")) == [(hour, 7, 2)]


def test_backtest_supports_trips_from_any_year(spark, tmp_path, caplog):
    trips = [
        (parse_datetime("2025-03-03 08:00") + timedelta(days=day), 7)
        for day in range(60)
    ]
    for feed, column in {"taxi": TAXI_PICKUP_COLUMN, "hire": FHV_PICKUP_COLUMN}.items():
        write_parquet_file(
            tmp_path / f"{feed}_trips.parquet",
            f"{column} timestamp_ntz, {ZONE} bigint",
            trips,
        )
    output_dir = tmp_path / "out"
    date_options = "--first-day 2025-03-05 --last-day 2025-12-31"
    commands = [
        f"query --query backtest_calendar --folder {tmp_path} {date_options} --out {output_dir}/calendar.parquet",
        f"counts --inputs {tmp_path} --out {output_dir}/counts.parquet",
        f"backtest --history {output_dir}/counts.parquet --out-folder {output_dir} {date_options}",
    ]
    for command in commands:
        cli.main(command.split(), spark)
    calendar_df, scores_df, daily_df = (
        spark.read.parquet(f"{output_dir}/{name}.parquet")
        for name in ("calendar", "scores", "daily")
    )
    assert rows(calendar_df, "n_scored", "mae") == [(29, 0)]
    assert rows(scores_df, "period_year", "model_name", "n_trips", "n_scored")[0] == (
        2025,
        "calendar",
        116,
        29,
    )
    assert rows(daily_df.groupBy("trips", "trips_28d").count()) == [
        (2, None, 27),
        (2, 2, 31),
    ]
    assert "4 trips lie outside" in caplog.text


def test_forecast_rejects_outdated_weather(spark, city, tmp_path):
    command = f"""forecast --model {city.path("model_trees")} --weather {city.path("weather_responses")}
        --history {city.counts_path} --out {tmp_path}/forecast.json"""
    with pytest.raises(NoUsableWeather):
        cli.main(command.split(), spark)


def test_report_requires_only_stored_attributions(spark, city, tmp_path, caplog):
    model_path = city.path("model_trees")
    attributions_path = tmp_path / "attributions.parquet"
    cli.main(
        f"explain --features {city.features_path} --model {model_path} --out {attributions_path}".split(),
        spark,
    )
    command = f"report --attributions {attributions_path} --out-folder {tmp_path}/report --feature moon --zone 147"
    cli.main(f"{command} --hour 2024-03-01T08:00".split(), spark)
    assert {path.stem for path in (tmp_path / "report").iterdir()} == {
        "importance",
        "beeswarm",
        "waterfall",
    }
    assert "no feature moon" in caplog.text
    waterfall_df = spark.read.parquet(f"{tmp_path}/report/waterfall.parquet")
    assert (
        rows(waterfall_df, "hour", ZONE)
        == [(parse_datetime("2024-03-01 08:00"), 147)] * 13
    )
