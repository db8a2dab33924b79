"""Random tree model generators and reference implementations of prediction and Shapley values."""

import random
from itertools import combinations
from math import comb

from zonepulse.schemas import TREE_CATEGORICAL_FEATURES, TREE_FEATURES

VALUES = [-5, 0, 1, 2, 3, 7, 10, 11, 70, 147]


def make_leaf(value: float, row_count: int = 10) -> dict:
    return {"feature": None, "leaf_value": value, "row_count": row_count}


def random_nodes(rng: random.Random, features, depth: int) -> list[dict]:
    nodes = []

    def build_subtree(remaining_depth: int) -> int:
        node_index = len(nodes)
        nodes.append(make_leaf(rng.uniform(-0.2, 0.5), rng.randint(1, 50)))
        if remaining_depth and rng.random() < 0.85:
            feature = rng.choice(features)
            is_categorical_split = rng.random() < (
                0.9 if feature in TREE_CATEGORICAL_FEATURES else 0.0
            )
            left = build_subtree(remaining_depth - 1)
            right = build_subtree(remaining_depth - 1)
            nodes[node_index] = {
                "feature": feature,
                "threshold": (
                    None if is_categorical_split else float(rng.choice(VALUES))
                ),
                "categories": (
                    rng.sample(VALUES, rng.randint(0, 5))
                    if is_categorical_split
                    else None
                ),
                "missing_left": rng.random() < 0.5,
                "left_child": left,
                "right_child": right,
                "row_count": nodes[left]["row_count"] + nodes[right]["row_count"],
            }
        return node_index

    build_subtree(depth)
    return nodes


def random_trees(
    rng: random.Random, n_trees: int, depth: int = 4
) -> list[tuple[int, list[dict]]]:
    """Generate shuffled model table rows with non-contiguous tree IDs. Features can repeat along a path."""
    trees = [
        (3 * index - 4, random_nodes(rng, rng.sample(TREE_FEATURES, 5), depth))
        for index in range(n_trees)
    ]
    rng.shuffle(trees)
    return trees


def worth(
    nodes: list[dict], row: dict, known=TREE_FEATURES, node_index: int = 0
) -> float:
    """Return a tree's expected output, weighting branches by row count for features not in `known`."""
    node = nodes[node_index]
    if node["feature"] is None:
        return node["leaf_value"]
    left = node["left_child"]
    right = node["right_child"]
    if node["feature"] not in known:
        weighted_outputs = (
            nodes[child]["row_count"] * worth(nodes, row, known, child)
            for child in (left, right)
        )
        return sum(weighted_outputs) / node["row_count"]
    value = row[node["feature"]]
    if value is None:
        goes_left = node["missing_left"]
    else:
        goes_left = (
            value <= node["threshold"]
            if node["categories"] is None
            else value in node["categories"]
        )
    return worth(nodes, row, known, left if goes_left else right)


def output(trees: list[list[dict]], row: dict) -> float:
    return sum(worth(nodes, row) for nodes in trees)


def shapley_values(trees: list[list[dict]], row: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating the feature subsets of each tree."""
    phi = dict.fromkeys(TREE_FEATURES, 0.0)
    for nodes in trees:
        split_features = {node["feature"] for node in nodes} - {None}
        for feature in split_features:
            for size in range(len(split_features)):
                for subset in combinations(split_features - {feature}, size):
                    contribution = worth(nodes, row, {*subset, feature}) - worth(
                        nodes, row, subset
                    )
                    phi[feature] += contribution / (
                        len(split_features) * comb(len(split_features) - 1, size)
                    )
    return phi


def collect_tree_nodes(model) -> list[list[dict]]:
    return model.trees.toArrow().sort_by("tree_id")["nodes"].to_pylist()
