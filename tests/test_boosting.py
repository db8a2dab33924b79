"""Tests for boosted tree training and the model registry."""

import json
import re
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests import trees
from tests.support import rows, table
from zonepulse.functions.metrics import mae
from zonepulse.models.registry import load_run, get_serving_model_path, save_run
from zonepulse.operators.features import build_tree_features
from zonepulse.plans import promotion, training
from zonepulse.schemas import ZONE, ZONE_HOUR_KEYS


def test_learns_outage_effect_separately_from_normal_weather(spark, city, tmp_path):
    is_outage = F.isnull("is_rain") | (F.xxhash64("hour") % 5 == 0)
    outage_columns = {
        name: F.when(~is_outage, F.col(name)) for name in training.WEATHER_FEATURES
    }
    outage_columns["trip_count"] = F.col("trip_count") * F.when(is_outage, 3).otherwise(
        1
    )
    features_path = city.stored(
        spark.read.parquet(city.features_path).withColumns(outage_columns), "planted"
    )
    predictions = training.learn_outage_effect(
        spark, features_path, str(tmp_path), max_trees=2
    ).toPandas()
    outage_totals = predictions.query("is_outage").sum(numeric_only=True)
    assert outage_totals["prediction"] == pytest.approx(
        outage_totals["trip_count"], rel=0.35
    )
    assert outage_totals["prediction"] > 1.5 * outage_totals["filled_prediction"]
    complete_rows = predictions.merge(
        spark.read.parquet(features_path).dropna().select(*ZONE_HOUR_KEYS).toPandas()
    )
    assert len(complete_rows) and complete_rows["prediction"].equals(
        complete_rows["filled_prediction"]
    )


def test_continued_training_appends_to_initial_trees(spark, city, tmp_path):
    rounds_df = training.continue_training(
        spark, city.path("model_trees"), city.features_path, str(tmp_path), 2
    )
    saved_run = load_run(spark, f"{tmp_path}/continued/latest")
    rounds = rounds_df.toArrow().sort_by("n_added").to_pydict()
    assert rounds["is_best"] == [False, False, True] and saved_run.metrics.keys() >= {
        "mae",
        "smape",
    }
    assert (
        trees.collect_tree_nodes(saved_run.model)
        == trees.collect_tree_nodes(city.model) + rounds["nodes"][1:]
    )


def test_tied_candidate_is_saved_but_not_promoted(spark, city, tmp_path):
    args = spark, city.features_path, str(tmp_path), city.path("model_trees"), 1
    first, second = (
        promotion.train_and_promote(*args, run_id=f"2024040{day}_060000")
        for day in (1, 2)
    )
    assert (first["promoted"], first["incumbent"]) == (True, city.path("model_trees"))
    assert not second["promoted"] and second["serving_mae"] == second["candidate_mae"]
    assert (
        get_serving_model_path(spark, str(tmp_path / promotion.SERVING_POINTER_FILE))
        == first["candidate"]
    )
    assert load_run(spark, second["candidate"]).settings["max_trees"] == 1
    decision = json.loads((tmp_path / "decisions" / "20240402_060000.json").read_text())
    assert len(decision["holdout_log_errors"]) == decision["n_rounds"] == 1


def test_tuning_saves_hyperparameters_with_lowest_error(spark, city, tmp_path):
    trials_df = training.tune_model(
        spark, city.features_path, str(tmp_path), [20, 10**6], [100], max_trees=1
    )
    assert rows(trials_df, "min_leaf_rows", "is_best") == [(20, True), (10**6, False)]
    saved_run = load_run(spark, str(tmp_path / "tuned" / "latest"))
    assert (saved_run.settings["min_leaf_rows"], saved_run.metrics["mae"]) == rows(
        trials_df, "min_leaf_rows", "mae"
    )[0]


def test_ablation_detects_synthetic_weather_effect(spark, city):
    variants = {
        row.variant: row
        for row in training.ablate_features(
            spark, city.features_path, max_trees=1
        ).collect()
    }
    assert {name: row.n_features for name, row in variants.items()} == {
        "full": 13,
        "no_baseline": 12,
        "no_weather": 8,
    }
    assert variants["full"].mae_change == 0 < variants["no_weather"].mae_change


def test_registry_isolates_runs_and_tracks_latest(spark, city, tmp_path):
    registry = str(tmp_path)
    save_run(city.model.first_trees(4), {"mae": 2.0}, registry, "20240401_060000")
    save_run(city.model, {"mae": 1.0}, registry, "20240402_060000")
    with pytest.raises(FileExistsError):
        save_run(city.model, {"mae": 9.0}, registry, "20240401_060000")
    with pytest.raises(ValueError):
        save_run(city.model, {}, registry, "../elsewhere")
    with pytest.raises(FileNotFoundError):
        load_run(spark, f"{registry}/20240403_060000")
    first, latest = (
        load_run(spark, f"{registry}/{name}") for name in ("20240401_060000", "latest")
    )
    assert (first.metrics, trees.collect_tree_nodes(first.model)) == (
        {"mae": 2.0},
        trees.collect_tree_nodes(city.model)[:4],
    )
    assert (latest.run_id, latest.metrics, latest.model.n_trees) == (
        "20240402_060000",
        {"mae": 1.0},
        9,
    )
