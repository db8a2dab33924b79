"""Tests for tree predictions and SHAP values against reference implementations, and for attribution reports."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import trees
from tests.support import parse_datetime, rows, table
from zonepulse.models import attributions, ensemble
from zonepulse.models.batches import TreeGroup
from zonepulse.models.ensemble import TreeModel
from zonepulse.plans import training
from zonepulse.schemas import (
    MODEL_TREES_SCHEMA,
    TREE_FEATURES,
    ZONE,
    ZONE_HOUR_KEYS,
    format_ddl_fields,
)
from zonepulse.sources.scratch import materialize

INPUT_VALUES = [None, 0.5, 1000, *trees.VALUES]


def make_input_df(spark, records):
    return table(
        spark,
        f"hour timestamp_ntz, log_count double, {format_ddl_fields(TREE_FEATURES, 'double')}",
        records,
    )


@settings(deadline=None, derandomize=True, database=None)
@given(
    st.integers(0, 10**6),
    st.fixed_dictionaries(dict.fromkeys(TREE_FEATURES, st.sampled_from(INPUT_VALUES))),
)
def test_tree_group_matches_reference_implementation(seed, row):
    nodes = [
        {"categories": None} | node
        for node in trees.random_trees(random.Random(seed), 1, depth=6)[0][1]
    ]
    tree_group = TreeGroup([nodes], TREE_FEATURES)
    inputs = np.array([[row[feature]] for feature in TREE_FEATURES], dtype=float)
    assert (
        tree_group.outputs(inputs)[0]
        == tree_group.tree_outputs(inputs)[0, 0]
        == trees.worth(nodes, row)
    )
    assert tree_group.expected_output() == pytest.approx(
        trees.worth(nodes, row, known=())
    )
    expected = list(trees.shapley_values([nodes], row).values())
    np.testing.assert_allclose(
        tree_group.attributions(inputs)[:, 0], expected, atol=1e-12
    )


def test_grouping_adjacent_leaves_preserves_attributions(monkeypatch):
    monkeypatch.setattr("zonepulse.models.batches._TWIGS_AT_ONCE", 5)
    monkeypatch.setattr("zonepulse.models.batches._LOOKUPS_AT_ONCE", 4)
    rng = random.Random(2)
    model = [
        [trees.make_leaf(0.5)],
        *(nodes for _, nodes in trees.random_trees(rng, 4, depth=7)),
    ]
    records = [
        {feature: rng.choice(INPUT_VALUES) for feature in TREE_FEATURES}
        for _ in range(9)
    ]
    tree_group = TreeGroup(model, TREE_FEATURES)
    actual = tree_group.attributions(
        np.array([list(row.values()) for row in records], dtype=float).T
    )
    expected = [list(trees.shapley_values(model, row).values()) for row in records]
    np.testing.assert_allclose(actual.T, expected, atol=1e-12)
    assert 2 * len(tree_group.twigs) < len(tree_group.values)


def test_splitting_model_into_groups_preserves_results(spark, city, monkeypatch):
    monkeypatch.setattr(ensemble, "_NODES_PER_GROUP", 50)
    monkeypatch.setattr(ensemble, "_NODES_PER_TASK", 80)
    model = TreeModel(city.model.trees)
    rng = random.Random(1)
    records = [
        {feature: rng.choice(INPUT_VALUES) for feature in TREE_FEATURES}
        | {"log_count": 1}
        for _ in range(20)
    ]
    nodes = trees.collect_tree_nodes(model)
    input_df = make_input_df(spark, records)
    for row in model.score(model.attribute(input_df)).collect():
        assert row.log_prediction == pytest.approx(trees.output(nodes, row))
        phi = {entry.feature: entry.phi for entry in row.attributions}
        assert phi == pytest.approx(trees.shapley_values(nodes, row))
    expected_errors = [
        np.mean([abs(trees.output(nodes[:n_trees], row) - 1) for row in records])
        for n_trees in range(1, 10)
    ]
    assert [
        error for _, error, _ in rows(model.error_curve(input_df))
    ] == pytest.approx(expected_errors)


def test_error_curve_stops_early_and_prefers_fewer_trees_on_ties(spark):
    leaf_values = [0.5, 0.25, 0.0, -0.25, 0.5]
    model = TreeModel(
        table(
            spark,
            MODEL_TREES_SCHEMA,
            [
                (index, [trees.make_leaf(value)])
                for index, value in enumerate(leaf_values)
            ],
        )
    )
    holdout_df = make_input_df(spark, [{"log_count": 1}] * 5)
    assert rows(model.error_curve(holdout_df, patience=2)) == [
        (1, 0.5, 1),
        (2, 0.25, 2),
        (3, 0.25, 2),
        (4, 0.5, 2),
    ]
    assert rows(model.error_curve(holdout_df, patience=3))[-1] == (5, 0, 5)


def test_sharding_model_over_broadcast_limit_preserves_results(
    spark, city, monkeypatch
):
    monkeypatch.setattr(ensemble, "_NODES_PER_GROUP", 1)
    unsharded_model = TreeModel(city.model.trees)
    holdout_df = materialize(city.tree_holdout, "holdout")
    (only_shard,) = unsharded_model._prepared.shards
    max_shard_bytes = only_shard.n_bytes // 2
    payloads = []
    broadcast = spark.sparkContext.broadcast

    def collect_results(model: TreeModel) -> tuple[list, ...]:
        phi = [
            row[-1]
            for row in rows(
                model.attribute(holdout_df), *ZONE_HOUR_KEYS, "attributions.phi"
            )
        ]
        return rows(model.score(holdout_df)), phi, rows(model.error_curve(holdout_df))

    predictions, *expected = collect_results(unsharded_model)
    monkeypatch.setattr(
        spark.sparkContext,
        "broadcast",
        lambda groups: payloads.append(groups) or broadcast(groups),
    )
    sharded_predictions, *actual = collect_results(
        TreeModel(city.model.trees, shard_bytes=max_shard_bytes)
    )
    assert sharded_predictions == predictions
    for actual_values, expected_values in zip(actual, expected):
        np.testing.assert_allclose(actual_values, expected_values, atol=1e-12)
    assert (
        len(payloads) > 3
        and max(sum(map(len, groups)) for groups in payloads) <= max_shard_bytes
    )


def test_rejects_empty_model(city):
    with pytest.raises(ValueError, match="at least one tree"):
        TreeModel(city.model.trees.limit(0)).score(city.tree_holdout)


@pytest.fixture(scope="module")
def explained(spark, city):
    return training.explain_model(
        spark, city.features_path, city.path("model_trees"), city.output("explained")
    )


@pytest.fixture(scope="module")
def long_form(explained):
    return attributions.explode_attributions(
        explained, "base_value", "log_prediction"
    ).toPandas()


def test_attributions_cover_all_holdout_rows_and_are_additive(city, long_form):
    assert len(long_form) == city.tree_holdout.count() * len(TREE_FEATURES)
    by_row = long_form.groupby(list(ZONE_HOUR_KEYS)).agg(
        {"phi": "sum", "base_value": "first", "log_prediction": "first"}
    )
    np.testing.assert_allclose(
        by_row["base_value"] + by_row["phi"], by_row["log_prediction"], atol=1e-12
    )


def test_importance_and_distribution_rank_by_mean_absolute_attribution(
    explained, long_form
):
    expected = (
        long_form["phi"]
        .abs()
        .groupby(long_form["feature"])
        .mean()
        .sort_values(ascending=False, kind="stable")
    )
    ranked = rows(
        attributions.feature_importance(explained),
        "importance_rank",
        "feature",
        "mean_abs_phi",
    )
    assert ranked == [
        (rank, name, pytest.approx(importance))
        for rank, (name, importance) in enumerate(expected.items(), 1)
    ]
    point_counts_df = (
        attributions.attribution_distribution(explained, top=3)
        .groupBy("importance_rank", "feature")
        .count()
    )
    assert rows(point_counts_df) == [
        (rank, name, len(long_form) // 13) for rank, name, _ in ranked[:3]
    ]


def test_waterfall_accumulates_top_attributions_from_base_value(explained, long_form):
    keys = list(ZONE_HOUR_KEYS)
    ordered = long_form.assign(order=-long_form["phi"].abs().round(9)).sort_values(
        [*keys, "order", "feature"]
    )
    expected = ordered.groupby(keys).head(10)
    actual = (
        attributions.top_contributions(explained)
        .orderBy(*keys, "contribution_rank")
        .toPandas()
    )
    assert list(actual["feature"]) == list(expected["feature"])
    assert list(actual["contribution_rank"][:11]) == [*range(1, 11), 1]
    np.testing.assert_allclose(
        actual["running_output"],
        expected["base_value"] + expected.groupby(keys)["phi"].cumsum(),
    )


def test_detects_synthetic_feature_interaction(spark):
    def make_split(feature, threshold, left_child, row_count):
        children = {"left_child": left_child, "right_child": left_child + 1}
        return {
            "feature": feature,
            "threshold": threshold,
            "missing_left": True,
            "row_count": row_count,
        } | children

    rain_wind_tree = [
        make_split("precipitation", 0, 1, 30),
        trees.make_leaf(0),
        make_split("wind_speed", 5, 3, 20),
    ]
    rain_wind_tree += [trees.make_leaf(0), trees.make_leaf(1)]
    temperature_tree = [
        make_split("temperature", 4, 1, 20),
        trees.make_leaf(0),
        trees.make_leaf(5),
    ]
    model = TreeModel(
        table(spark, MODEL_TREES_SCHEMA, enumerate([rain_wind_tree, temperature_tree]))
    )
    rng = random.Random(0)
    records = [
        {feature: rng.choice([None, 0, 3, 6, 9]) for feature in TREE_FEATURES}
        | {"hour": parse_datetime("2024-01-01"), ZONE: zone}
        for zone in range(1000)
    ]
    explained = model.attribute(make_input_df(spark, records))
    ranking = attributions.rank_interactions(explained).toPandas()
    assert len(ranking) == 13 * 12 and ranking["strength"].between(0, 1).all()
    assert set(
        ranking.query("strength > 0.1")[
            ["feature", "partner", "partner_rank"]
        ].itertuples(index=False)
    ) == {
        ("precipitation", "wind_speed", 1),
        ("wind_speed", "precipitation", 1),
    }
    actual = rows(
        attributions.feature_dependence(explained),
        ZONE,
        "feature_value",
        "partner",
        "partner_value",
    )
    assert actual == [
        (row[ZONE], row["precipitation"], "wind_speed", row["wind_speed"])
        for row in records
    ]
    assert attributions.feature_dependence(explained, "moon_phase").count() == 0


def test_detects_rain_zone_interaction_regardless_of_zone_numbering(spark):
    rng = random.Random(0)
    records = [
        {feature: float(rng.randrange(4)) for feature in TREE_FEATURES}
        for _ in range(2000)
    ]

    def rank_rain_interactions(to_zone_id) -> list[tuple]:
        attribution_rows = []
        for index, record in enumerate(records):
            zone, inputs = index % 40, record | {ZONE: float(to_zone_id(index % 40))}
            phi = inputs["precipitation"] * (
                (10 <= zone < 30) + 0.1 * inputs["temperature"]
            )
            attribution_rows.append(
                [
                    [
                        (name, inputs[name], phi * (name == "precipitation"))
                        for name in TREE_FEATURES
                    ]
                ]
            )
        schema = "attributions array<struct<feature: string, feature_value: double, phi: double>>"
        ranking_df = attributions.rank_interactions(
            table(spark, schema, attribution_rows)
        )
        return rows(
            ranking_df.where("feature = 'precipitation'"),
            "partner_rank",
            "partner",
            "strength",
        )

    original = rank_rain_interactions(lambda zone: zone)
    assert [partner for _, partner, _ in original[:2]] == [ZONE, "temperature"]
    assert original[0][2] > 0.9 and original[2][2] < 0.02
    renumbered = rank_rain_interactions(lambda zone: zone * 17 % 41)
    assert renumbered == [
        (rank, partner, pytest.approx(strength)) for rank, partner, strength in original
    ]
