"""General-purpose DataFrame operators."""

from collections.abc import Sequence
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StringType, TimestampType

from zonepulse.functions.clock import (
    TimestampLike,
    utc_to_local,
    zoned_to_utc,
    wall_clock,
)
from zonepulse.functions.columns import ColumnOrName, nested_literal
from zonepulse.functions.parsing import (
    finite_or_null,
    parse_number,
    parse_wall_clock,
    zone_id,
)
from zonepulse.schemas import CITY_TIMEZONE

# Sorting or grouping this many rows uses 100 to 500 MB per task, depending on row width.
_ROWS_PER_TASK = 1_000_000


def create_small_df(spark: SparkSession, records: list[dict], schema: str) -> DataFrame:
    """Create a small, possibly empty DataFrame from literals, so reading it needs no Python worker."""
    records_array = nested_literal(records, f"array<struct<{schema}>>")
    return spark.range(min(len(records), 1), numPartitions=1).select(
        F.inline(records_array)
    )


def lowercase_columns(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))


def resolve_column_name(df: DataFrame, *candidates: str) -> str:
    """Return the actual column name of the first candidate found, ignoring case. Raise `ValueError` if none match."""
    column_lookup = {column.lower(): column for column in df.columns}
    for name in candidates:
        if name.lower() in column_lookup:
            return column_lookup[name.lower()]
    raise ValueError(f"Missing column {' or '.join(candidates)}")


def union_tables(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def coerce_types(
    df: DataFrame,
    times: Sequence[str] = (),
    ids: Sequence[str] = (),
    numbers: Sequence[str] = (),
    timezone: str = CITY_TIMEZONE,
) -> DataFrame:
    """Cast columns to wall-clock timestamps, integer ids or finite numbers; invalid values become null.

    Timezone-aware timestamps are converted to local time in `timezone`. Time and id columns that already have
    the target type are unchanged, which preserves predicate pushdown.
    """

    def coerce_time(name: str) -> Column:
        match df.schema[name].dataType:
            case StringType():
                return parse_wall_clock(name)
            case TimestampType():
                return utc_to_local(zoned_to_utc(name), timezone)
        return F.col(name).cast("timestamp_ntz")

    def coerce_number(name: str) -> Column:
        if isinstance(df.schema[name].dataType, NumericType):
            return finite_or_null(F.col(name).cast("double"))
        return parse_number(F.col(name).cast("string"))

    def coerce_id(name: str) -> Column:
        if isinstance(df.schema[name].dataType, IntegralType):
            return F.col(name).cast("bigint")
        return zone_id(coerce_number(name))

    return df.withColumns(
        {name: coerce_time(name) for name in times}
        | {name: coerce_id(name) for name in ids}
        | {name: coerce_number(name) for name in numbers}
    )


def drop_incomplete(df: DataFrame, *required_columns: str) -> DataFrame:
    """Drop rows with a null in any required column. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return df.filter(reduce(Column.__and__, map(F.isnotnull, required_columns)))


def in_period(
    time_column: str, start: TimestampLike | None, end: TimestampLike | None
) -> Column:
    """Return the predicate `start <= time < end`. Either bound may be `None`."""
    time = F.col(time_column)
    predicate = time.isNotNull()
    if start is not None:
        predicate &= time >= wall_clock(start)
    if end is not None:
        predicate &= time < wall_clock(end)
    return predicate


def summarize_table(df: DataFrame, time_column: str, key_column: str) -> DataFrame:
    """Return one row with the row count, time range and exact distinct key count."""
    return df.agg(
        F.count("*").alias("n_rows"),
        F.min(time_column).alias("first_time"),
        F.max(time_column).alias("last_time"),
        F.count_distinct(key_column).alias("n_keys"),
    )


def sample_rows(
    df: DataFrame, keys: Sequence[str], sample_size: int = 5000, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of exactly `sample_size` rows, or all rows if there are fewer.

    Sampling is by key hash, so it does not depend on row order or file layout, and each task emits
    only its local top `sample_size` rows.
    """
    return df.orderBy(F.xxhash64(F.lit(seed), *keys), *keys).limit(sample_size)


def repartition_across_cores(df: DataFrame, *keys: ColumnOrName) -> DataFrame:
    """Repartition by key across all cores. Use before work that costs far more per row than a shuffle."""
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, *keys)


def estimate_partition_count(spark: SparkSession, n_rows: int) -> int:
    """Estimate how many partitions `n_rows` rows need to use all cores and fit each partition in memory."""
    return max(spark.sparkContext.defaultParallelism, ceil(n_rows / _ROWS_PER_TASK))
