"""Distributed tree ensemble inference that scales with both model size and data size."""

from collections.abc import Callable, Iterator
from functools import cached_property, partial
from math import isqrt
from typing import NamedTuple

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.demand import from_log_target
from zonepulse.models import batches
from zonepulse.operators.frames import repartition_across_cores, union_tables
from zonepulse.schemas import TREE_FEATURES, ZONE_HOUR_KEYS
from zonepulse.sources.scratch import materialize

# Maximum amount of model data held on the driver or in a broadcast at one time.
SHARD_BYTES = 2**26

# Trees are evaluated in groups to bound memory usage per task. These set a group's approximate node count and
# its approximate maximum number of (node, listed category) pairs.
_NODES_PER_GROUP = 4096
_PAIRS_PER_GROUP = 2**30
_NODES_PER_TASK = 4 * _NODES_PER_GROUP


class _Shard(NamedTuple):
    """Tree groups whose starting tree id is between `first` and `last`. `n_before` counts the trees in earlier shards."""

    first: int
    last: int
    n_before: int
    n_bytes: int


class _PreparedModel(NamedTuple):
    n_trees: int
    base_value: float
    groups: DataFrame
    shards: list[_Shard]


class TreeModel:
    """An additive ensemble of regression trees that predicts ln(1 + trips), stored as one DataFrame row per tree.

    A tree is an array of nodes with the root first; a node without a `feature` is a leaf. At a split, missing
    values follow `missing_left`. Other values go left if they are in `categories` or, when that is null, less
    than or equal to `threshold`. Newly trained and saved models use the same representation.

    The model is applied in shards of at most `shard_bytes`, or a single tree group if that is larger. Rows and
    their running sums are materialized between shards. Sharding does not affect predictions.
    """

    def __init__(self, trees: DataFrame, shard_bytes: int = SHARD_BYTES):
        self.trees = trees
        self.spark = trees.sparkSession
        self._shard_bytes = shard_bytes

    @cached_property
    def _prepared(self) -> _PreparedModel:
        """Compile the trees on the executors for fast evaluation and materialize them. Only group metadata is collected."""
        category_count_sql = "aggregate(nodes.categories, 1L, (n, levels) -> n + coalesce(array_size(levels), 0))"
        n_trees, n_nodes, n_categories = self.trees.selectExpr(
            "count(*)", "sum(size(nodes))", f"sum({category_count_sql})"
        ).first()
        if not n_nodes:
            raise ValueError("A model must have at least one tree")
        group_size_limits = _NODES_PER_GROUP * n_trees // n_nodes, isqrt(
            _PAIRS_PER_GROUP * n_trees**2 // (n_nodes * n_categories)
        )
        partitioned_df = self.trees.repartitionByRange(
            n_nodes // _NODES_PER_TASK + 1, "tree_id"
        )
        compiled_df = partitioned_df.sortWithinPartitions("tree_id").mapInArrow(
            partial(
                batches.restate_trees, TREE_FEATURES, max(1, min(group_size_limits))
            ),
            "first_tree bigint, n_trees bigint, mean double, n_bytes bigint, leaves binary",
        )
        groups_df = materialize(compiled_df, "tree_groups")
        shards = []
        tree_offset = 0
        group_metadata = sorted(groups_df.drop("leaves").collect())
        for group in group_metadata:
            if (
                shards
                and (n_bytes := shards[-1].n_bytes + group.n_bytes) <= self._shard_bytes
            ):
                shards[-1] = shards[-1]._replace(last=group.first_tree, n_bytes=n_bytes)
            else:
                shards.append(
                    _Shard(
                        group.first_tree, group.first_tree, tree_offset, group.n_bytes
                    )
                )
            tree_offset += group.n_trees
        return _PreparedModel(
            n_trees, sum(group.mean for group in group_metadata), groups_df, shards
        )

    def _broadcast(self, shard: _Shard) -> Broadcast:
        groups_df = self._prepared.groups.filter(
            F.col("first_tree").between(shard.first, shard.last)
        )
        return self.spark.sparkContext.broadcast(
            [group.leaves for group in sorted(groups_df.collect())]
        )

    @cached_property
    def _last_leaves(self) -> Broadcast:
        return self._broadcast(self._prepared.shards[-1])

    def _through_shards(
        self,
        rows: DataFrame,
        apply_shard: Callable[[DataFrame, _Shard, Broadcast], DataFrame],
    ) -> DataFrame:
        """Apply each shard in order. All but the last result are materialized so their broadcasts can be destroyed."""
        *earlier_shards, last_shard = self._prepared.shards
        for shard in earlier_shards:
            leaves = self._broadcast(shard)
            rows = materialize(apply_shard(rows, shard, leaves), "partly_scored")
            leaves.destroy()
        return apply_shard(rows, last_shard, self._last_leaves)

    def save(self, path: str) -> None:
        self.trees.write.parquet(path)

    @property
    def n_trees(self) -> int:
        return self._prepared.n_trees

    @property
    def base_value(self) -> float:
        """The mean model output over the training set."""
        return self._prepared.base_value

    def first_trees(self, n_trees: int) -> "TreeModel":
        """Return the model truncated to its first `n_trees` trees."""
        return TreeModel(
            self.trees.orderBy("tree_id").limit(n_trees), self._shard_bytes
        )

    def score(self, rows: DataFrame) -> DataFrame:
        """Add the raw model output as `log_prediction` and the unrounded trip count as `prediction`."""
        scored_df = self._through_shards(
            rows.withColumn("log_prediction", F.lit(0.0)), _add_outputs
        )
        return scored_df.withColumn("prediction", from_log_target("log_prediction"))

    def attribute(self, rows: DataFrame) -> DataFrame:
        """Decompose each row's output into `base_value` and an array of SHAP `attributions`, one per feature.

        `phi` is the exact Shapley value in log space under path-dependent TreeSHAP, where splits on features
        outside the coalition weight their branches by training row counts (Lundberg, Erion and Lee, 2018).
        """
        shap_df = self._through_shards(
            repartition_across_cores(rows, *ZONE_HOUR_KEYS), _add_attributions
        )
        attributions_sql = ", ".join(
            f"struct('{feature}' AS feature, double({feature}) AS feature_value, phi[{index}] AS phi)"
            for index, feature in enumerate(TREE_FEATURES)
        )
        return shap_df.withColumns(
            {
                "base_value": F.lit(self.base_value),
                "attributions": F.expr(f"array({attributions_sql})"),
            }
        ).drop("phi")

    def error_curve(self, rows: DataFrame, patience: int = 100) -> DataFrame:
        """Return the mean absolute error on `log_count` after each tree, with the best number of trees so far.

        Early stopping ends the curve after `patience` consecutive trees without improvement. Ties favor the
        smaller model.
        """
        partial_sums = []

        def sum_errors(
            scored_df: DataFrame, shard: _Shard, leaves: Broadcast
        ) -> DataFrame:
            sums_df = scored_df.select(
                F.col("log_count") - F.col("log_prediction"), *TREE_FEATURES
            ).mapInArrow(
                lambda input_batches: batches.staged_errors(
                    leaves.value, input_batches
                ),
                "n_rows bigint, sums array<double>",
            )
            partial_sums.append(
                materialize(sums_df, "error_sums").withColumn(
                    "n_before", F.lit(shard.n_before)
                )
            )
            return _add_outputs(scored_df, shard, leaves)

        self._through_shards(
            rows.select(
                "log_count", *TREE_FEATURES, F.lit(0.0).alias("log_prediction")
            ),
            sum_errors,
        )
        # Decimal sums are order-independent, so trees that leave the predictions unchanged tie exactly.
        total_error = F.sum(F.col("error").cast("decimal(38, 20)")).cast("double")
        errors_df = (
            union_tables(partial_sums)
            .select("n_rows", "n_before", F.posexplode("sums").alias("tree", "error"))
            .groupBy((F.col("n_before") + F.col("tree") + 1).alias("n_trees"))
            .agg((total_error / F.sum("n_rows")).alias("l1"))
        )
        # An unpartitioned window is safe here because there is only one row per tree.
        cumulative_window = Window.orderBy("n_trees")
        curve_df = errors_df.withColumn(
            "best_round",
            F.min(F.struct("l1", "n_trees")).over(cumulative_window)["n_trees"],
        )
        should_stop = F.col("n_trees") - F.col("best_round") >= patience
        has_stopped = (
            F.count_if(should_stop).over(
                cumulative_window.rowsBetween(Window.unboundedPreceding, -1)
            )
            > 0
        )
        return (
            curve_df.withColumn("stopped", has_stopped)
            .filter("NOT stopped")
            .drop("stopped")
        )


def _evaluate(
    batch_fn: Callable, leaves: Broadcast, result_type: str, *columns: str
) -> Column:
    def evaluate(input_batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
        return batch_fn(leaves.value, input_batches)

    return F.arrow_udf(evaluate, result_type)(*columns)


def _add_outputs(rows: DataFrame, _: _Shard, leaves: Broadcast) -> DataFrame:
    log_prediction = _evaluate(
        batches.model_outputs, leaves, "double", "log_prediction", *TREE_FEATURES
    )
    return rows.withColumn("log_prediction", log_prediction)


def _add_attributions(rows: DataFrame, shard: _Shard, leaves: Broadcast) -> DataFrame:
    phi = _evaluate(batches.model_attributions, leaves, "array<double>", *TREE_FEATURES)
    return rows.withColumn(
        "phi", F.zip_with("phi", phi, lambda acc, x: acc + x) if shard.n_before else phi
    )
