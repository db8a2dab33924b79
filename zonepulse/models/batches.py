"""The NumPy arithmetic that tasks run on Arrow batches.

Trees are restated leaf by leaf. For each feature a leaf *admits* the values that pass all of its path's
splits on that feature, and keeps the *share* of training rows that those splits let through. A row reaches
the leaves that admit all its values, and its Shapley values follow from the same two facts.
"""

import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import cache, reduce
from operator import iadd, iand

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

Batches = Iterable[pa.RecordBatch]

# Unpacking a model and tabulating its leaves costs the same for any number of rows, so batches are gathered first.
_ROWS_PER_CHUNK = 100_000

# A twig is a subtree of at most so many leaves. They share most of their path, so one small table explains them all.
_LEAVES_PER_SUBTREE = 6

# So many twigs are looked up for so many rows at a time, which keeps the work in a processor's cache.
_TWIGS_AT_ONCE, _LOOKUPS_AT_ONCE = 48, 2048


class _FeatureBins:
    """The values of one feature, in bins that no split tells apart: categories, ranges, and missing."""

    def __init__(self, splits: list[dict]):
        self.categories = np.unique(
            [float(level) for split in splits for level in split["categories"] or ()]
        )
        self.limits = np.unique(
            [split["threshold"] for split in splits if split["categories"] is None]
            + [np.inf]
        )
        self.size = len(self.categories) + len(self.limits) + 1

    def bins(self, values: np.ndarray) -> np.ndarray:
        position = np.searchsorted(self.categories, values)
        listed = np.append(self.categories, np.nan)[position] == values
        # NaN sorts after infinity, and so lands in the last bin.
        return np.where(
            listed,
            position,
            len(self.categories) + np.searchsorted(self.limits, values),
        )

    def goes_left(self, split: dict) -> np.ndarray:
        if split["categories"] is None:
            known = np.concatenate([self.categories, self.limits]) <= split["threshold"]
        else:
            known = np.zeros(self.size - 1, bool)
            known[np.searchsorted(self.categories, split["categories"])] = True
        return np.append(known, bool(split["missing_left"]))


class TreeGroup:
    """Consecutive trees of a model. Inputs are arrays with one row per feature, NaN where missing."""

    def __init__(self, trees: list[list[dict]], features: Sequence[str]):
        self.n_trees = len(trees)
        self.axes = [
            _FeatureBins(
                [node for tree in trees for node in tree if node["feature"] == name]
            )
            for name in features
        ]
        leaves = [
            leaf for tree in trees for leaf in self._walk(tree, tree[0], features, {})
        ]
        self.values = np.array([value for value, _ in leaves])
        self.shares = np.ones((len(leaves), len(features)))
        admits = [np.ones((axis.size, len(leaves)), bool) for axis in self.axes]
        for leaf, (_, conditions) in enumerate(leaves):
            for feature, (admitted, share) in conditions.items():
                admits[feature][:, leaf], self.shares[leaf, feature] = admitted, share
        self.admits = [np.packbits(table, axis=1) for table in admits]
        self.twigs = np.cumsum(
            [0, *(size for tree in trees for size in _get_subtree_sizes(tree, tree[0]))]
        )

    def _walk(
        self, tree: list[dict], node: dict, features: Sequence[str], conditions: dict
    ) -> Iterator[tuple]:
        if node["feature"] is None:
            yield node["leaf_value"], conditions
            return
        feature = features.index(node["feature"])
        left = self.axes[feature].goes_left(node)
        admitted, share = conditions.get(feature, (True, 1.0))
        for child, side in (
            (tree[node["left_child"]], left),
            (tree[node["right_child"]], ~left),
        ):
            narrowed = (admitted & side, share * child["row_count"] / node["row_count"])
            yield from self._walk(
                tree, child, features, conditions | {feature: narrowed}
            )

    def expected_output(self) -> float:
        return float(self.values @ self.shares.prod(axis=1))

    def _bins(self, inputs: np.ndarray) -> list[np.ndarray]:
        return [axis.bins(values) for axis, values in zip(self.axes, inputs)]

    def _reached(self, inputs: np.ndarray) -> np.ndarray:
        """For each row one bit per leaf, which is set for exactly one leaf of every tree."""
        return reduce(
            iand,
            (
                table.take(bins, axis=0)
                for table, bins in zip(self.admits, self._bins(inputs))
            ),
        )

    def outputs(self, inputs: np.ndarray) -> np.ndarray:
        """Each row's sum over the leaves it reaches, looked up for eight leaves at a time."""
        byte_bits = np.unpackbits(np.arange(256, dtype=np.uint8)[None], axis=0)
        byte_sums = (
            np.pad(self.values, (0, -len(self.values) % 8)).reshape(-1, 8) @ byte_bits
        )
        return sum(map(np.take, byte_sums, self._reached(inputs).T))

    def tree_outputs(self, inputs: np.ndarray) -> np.ndarray:
        """The value of the leaf reached, by row and tree."""
        reached = np.unpackbits(
            self._reached(inputs), axis=1, count=len(self.values)
        ).view(bool)
        row_starts = np.arange(len(reached))[:, None] * len(self.values)
        return self.values[
            np.flatnonzero(reached).reshape(-1, self.n_trees) - row_starts
        ]

    def attributions(self, inputs: np.ndarray) -> np.ndarray:
        """Shapley values by feature and row, with one lookup for each row and twig."""
        bins = self._bins(inputs)
        phi = np.zeros(inputs.shape[::-1])
        admits = [np.unpackbits(table, axis=1) for table in self.admits]
        for first in range(0, len(self.twigs) - 1, _TWIGS_AT_ONCE):
            bounds = self.twigs[first : first + _TWIGS_AT_ONCE + 1]
            own = slice(bounds[0], bounds[-1])
            steps, tables = _build_subtree_tables(
                [table[:, own] for table in admits],
                self.shares[own],
                self.values[own],
                bounds - bounds[0],
            )
            for start in range(0, len(phi), _LOOKUPS_AT_ONCE):
                rows = slice(start, start + _LOOKUPS_AT_ONCE)
                cases = reduce(
                    iadd,
                    (
                        step.take(values[rows], axis=0)
                        for step, values in zip(steps, bins)
                    ),
                )
                sums, found = phi[rows], np.empty_like(phi[rows])
                for table, case in zip(tables, cases.T):
                    sums += table.take(case, axis=0, out=found, mode="clip")
        return phi.T


def _get_subtree_sizes(tree: list[dict], node: dict) -> list[int]:
    """The number of leaves in each twig below a node, from left to right."""
    if node["feature"] is None:
        return [1]
    sizes = _get_subtree_sizes(tree, tree[node["left_child"]]) + _get_subtree_sizes(
        tree, tree[node["right_child"]]
    )
    return [sum(sizes)] if sum(sizes) <= _LEAVES_PER_SUBTREE else sizes


def _build_subtree_tables(
    admits: Sequence[np.ndarray],
    shares: np.ndarray,
    values: np.ndarray,
    bounds: np.ndarray,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    """For each feature the steps by bin and twig, and for each twig its leaves' summed Shapley values by case.

    Bins are of one kind to a twig if the same of its leaves admit them. A case has one kind of every feature, and its
    number is the sum of the steps of a row's bins.
    """
    on_path = shares < 1
    twigs = np.arange(len(bounds) - 1)
    bits = on_path << (on_path.cumsum(axis=1) - on_path)
    by_leaf, leaf_starts = _compute_leaf_shapley(np.minimum(shares, 1), values, bits)
    places = np.arange(len(values)) - np.repeat(bounds[:-1], np.diff(bounds))
    members = np.minimum(
        bounds[:-1, None] + np.arange(_LEAVES_PER_SUBTREE), len(values) - 1
    )
    steps, n_cases, leaf_cases = (
        [],
        np.ones(len(twigs), np.int64),
        list(leaf_starts[members][:, :, None]),
    )
    for admitted, bit in zip(admits, bits.T):
        kinds = np.add.reduceat(
            admitted * ((bit > 0) << places).astype(np.uint8),
            bounds[:-1],
            axis=1,
            dtype=np.intp,
        )
        occurs = np.zeros((len(twigs), 1 << _LEAVES_PER_SUBTREE), bool)
        occurs[twigs, kinds] = True
        n_kinds = occurs.sum(axis=1)
        in_order = np.argsort(~occurs, stable=True)
        steps.append(((occurs.cumsum(axis=1) - 1) * n_cases[:, None])[twigs, kinds])
        n_cases *= n_kinds
        is_admitted = (
            in_order[:, None, : n_kinds.max()]
            >> np.arange(_LEAVES_PER_SUBTREE)[:, None]
        ) & 1
        added = (is_admitted * bit[members][:, :, None])[..., None]
        for twig in np.flatnonzero(occurs[:, 1:].any(axis=1)).tolist():
            combined = added[twig, :, : n_kinds[twig]] + leaf_cases[twig][:, None]
            leaf_cases[twig] = combined.reshape(_LEAVES_PER_SUBTREE, -1)
    sizes = np.diff(bounds).tolist()
    tables = [
        by_leaf.take(cases[:size], axis=0).sum(axis=0)
        for cases, size in zip(leaf_cases, sizes)
    ]
    return [step.astype(np.min_scalar_type(n_cases.max())) for step in steps], tables


def _compute_leaf_shapley(
    shares: np.ndarray, values: np.ndarray, bits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Shapley values by a leaf's case and feature, and where each leaf's cases start. A leaf's case is the sum of the
    `bits` of the features that it admits; those off its path have none.

    The chance of reaching the leaf is a product over features, of 0 or 1 for those that are known and of the
    share for the others. Such a game's Shapley value is the integral over t of its derivative, when each
    feature is known with probability t (Owen, 1972). That is a polynomial, so Gaussian quadrature is exact.
    """
    known, weights = _quadrature(shares.shape[1] // 2 + 1)
    lengths = np.count_nonzero(bits, axis=1)
    starts = np.zeros(len(values), np.int64)
    tables = []
    for length in np.unique(lengths):
        own = np.flatnonzero(lengths == length)
        starts[own] = sum(map(len, tables)) + (np.arange(len(own)) << length)
        chances = values[own, None, None] * weights
        for share in (
            shares[own][bits[own] > 0].reshape(len(own), length).T[:, :, None, None]
        ):
            unknown = share * (1 - known)
            chances = np.hstack([chances * unknown, chances * (unknown + known)])
        gains = 1 - shares[own, None]
        table = chances @ (gains / (shares[own, None] + gains * known[:, None]))
        is_refused = (~np.arange(1 << length)[:, None] & bits[own, None]) > 0
        tables.append(
            np.where(is_refused, chances @ (1 / (known[:, None] - 1)), table).reshape(
                -1, shares.shape[1]
            )
        )
    return np.concatenate(tables), starts


@cache
def _quadrature(n_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Gauss's points and weights between 0 and 1."""
    points, weights = np.polynomial.legendre.leggauss(n_points)
    return (points + 1) / 2, weights / 2


def restate_trees(
    features: Sequence[str], group_size: int, batches: Batches
) -> Batches:
    """For batches of trees in order: each group of them as packed `Leaves`. A list of those is a `model`."""
    for batch in batches:
        for start in range(0, batch.num_rows, group_size):
            group = batch.slice(start, group_size).to_pydict()
            leaves = TreeGroup(group["nodes"], features)
            packed = zlib.compress(cloudpickle.dumps(leaves), 1)
            summary = {
                "first_tree": group["tree_id"][0],
                "n_trees": leaves.n_trees,
                "mean": leaves.expected_output(),
            }
            yield pa.RecordBatch.from_pylist(
                [summary | {"n_bytes": len(packed), "leaves": packed}]
            )


def _to_matrix(columns: Iterable[pa.Array]) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in columns], dtype=float
    )


def _deserialize_tree_groups(model: Sequence[bytes]) -> Iterator[TreeGroup]:
    return (cloudpickle.loads(zlib.decompress(group)) for group in model)


def _coalesce_batches(batches: Iterable[Sequence[pa.Array]]) -> Iterator[np.ndarray]:
    waiting = []
    for columns in batches:
        waiting.append(_to_matrix(columns))
        if sum(inputs.shape[1] for inputs in waiting) >= _ROWS_PER_CHUNK:
            yield np.hstack(waiting)
            waiting = []
    if waiting:
        yield np.hstack(waiting)


def model_outputs(
    model: Sequence[bytes], batches: Iterable[Sequence[pa.Array]]
) -> Iterator[pa.Array]:
    """For batches of a running sum and the inputs: that sum with the model's output added."""
    for columns in _coalesce_batches(batches):
        yield pa.array(
            sum(
                (
                    leaves.outputs(columns[1:])
                    for leaves in _deserialize_tree_groups(model)
                ),
                columns[0],
            )
        )


def model_attributions(
    model: Sequence[bytes], batches: Iterable[Sequence[pa.Array]]
) -> Iterator[pa.Array]:
    for inputs in _coalesce_batches(batches):
        phi = sum(
            leaves.attributions(inputs) for leaves in _deserialize_tree_groups(model)
        )
        yield pa.ListArray.from_arrays(
            np.arange(0, phi.size + 1, len(phi), dtype=np.int32), phi.T.ravel()
        )


def staged_errors(model: Sequence[bytes], batches: Batches) -> Batches:
    """For batches of a target and the inputs: the summed absolute error after each number of trees."""
    for batch in batches:
        columns = _to_matrix(batch.columns)
        errors, sums = -columns[0][:, None], []
        for leaves in _deserialize_tree_groups(model):
            errors = errors[:, -1:] + leaves.tree_outputs(columns[1:]).cumsum(axis=1)
            sums.extend(np.abs(errors).sum(axis=0))
        yield pa.record_batch({"n_rows": [batch.num_rows], "sums": [sums]})


def weighted_products(batches: Batches) -> Batches:
    """For batches of `terms` and `weights` arrays: per weight, the flat sum of weight * terms * terms'."""
    for batch in batches:
        terms, weights = (
            column.flatten().to_numpy().reshape(batch.num_rows, -1)
            for column in batch.columns
        )
        sums = np.array([(terms.T * weight) @ terms for weight in weights.T])
        yield pa.record_batch({"sums": [sums.ravel()]})
