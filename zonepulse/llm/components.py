"""Connected components by iterative graph contraction (Bögeholz, Brand and Todor, 2020)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.llm.tables import Stage


def connected_components(input_edges: DataFrame, stage: Stage) -> DataFrame:
    """Label each `node` in the edge list (`a`, `b`) with a representative node of its `component`.

    Each iteration merges every node into the lowest-ranked of itself and its neighbours. Iterations alternate between
    node id order, which collapses a star centred on its smallest node in one step, and a new random order, which
    shrinks any graph by a constant factor. Every iteration is materialized to keep the lineage short and make
    recovery from executor loss cheap.
    """
    edges = stage(_normalize_edges(input_edges))
    merge_history = []
    while not edges.isEmpty():
        merges = stage(_choose_merge_targets(edges, len(merge_history)))
        merge_history.append(merges)
        edges = stage(
            _normalize_edges(relabel(relabel(edges, "a", merges), "b", merges))
        )
    labels = merge_history.pop() if merge_history else edges.toDF("node", "component")
    for merges in reversed(merge_history):
        labels = stage(relabel(merges, "component", labels))
    return labels


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the node ids in `column` with their component labels. Unlabelled nodes are left unchanged."""
    joined = df.join(
        labels.select("node", "component").toDF(column, "new_label"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("new_label", column)).drop("new_label")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a != b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )


def _choose_merge_targets(edges: DataFrame, iteration: int) -> DataFrame:
    def make_candidate(node: str, other: str) -> Column:
        return F.struct(F.col(node).alias("node"), F.col(other).alias("other"))

    candidates = edges.select(
        F.inline(
            F.array(*(make_candidate(node, other) for node in "ab" for other in "ab"))
        )
    )
    sort_key = (
        F.xxhash64(F.lit(iteration), "other") if iteration % 2 else F.col("other")
    )
    return candidates.groupBy("node").agg(
        F.min_by("other", sort_key).alias("component")
    )
