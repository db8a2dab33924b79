"""Compute exact global row positions and quantiles without a single-partition sort."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import nested_literal
from zonepulse.sources.scratch import materialize


def with_position(
    df: DataFrame,
    order_by: Sequence[str],
    output_column: str,
    weight: Column | None = None,
) -> tuple[DataFrame, int]:
    """Add a column with the count, or total `weight`, of all preceding rows. Also returns the grand total.

    Rows are range-partitioned and numbered within each partition, so only partition totals are collected.
    """
    weight = F.lit(1) if weight is None else weight
    partitioned_df = materialize(
        df.repartitionByRange(*order_by).withColumn("range", F.spark_partition_id()),
        "ranges",
    )
    totals = dict(partitioned_df.groupBy("range").agg(F.sum(weight)).collect())
    offsets = [
        0,
        *accumulate(
            totals.get(index, 0) for index in range(max(totals, default=0) + 1)
        ),
    ]
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    position = (
        nested_literal(offsets, "array<bigint>")[F.col("range")]
        + F.sum(weight).over(running_window)
        - weight
    )
    return partitioned_df.withColumn(output_column, position).drop("range"), offsets[-1]


def exact_quantiles(
    df: DataFrame, column: str, quantiles: Mapping[str, float]
) -> dict[str, float | None]:
    """Return named quantiles of a column, interpolated at position `q * (n - 1)` of its sorted non-null values.

    Spark's `percentile` gives the same results, but collects every distinct value in a single task.
    """
    histogram_df = (
        df.filter(F.isnotnull(column)).groupBy(column).agg(F.count("*").alias("copies"))
    )
    indexed_df, n_values = with_position(
        histogram_df, [column], "position", F.col("copies")
    )

    def get_value_at(position: int) -> Column:
        return F.max(F.when(F.col("position") <= position, F.col(column)))

    def interpolate(quantile: float) -> Column:
        lower_index, fraction = divmod(quantile * (n_values - 1), 1)
        return (
            get_value_at(int(lower_index)) * (1 - fraction)
            + get_value_at(int(lower_index) + 1) * fraction
        )

    return (
        indexed_df.agg(*(interpolate(q).alias(name) for name, q in quantiles.items()))
        .first()
        .asDict()
    )
