"""DataFrame helpers shared by the corpus operators. None of them runs Python on executors."""

import uuid
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import ColumnOrName
from zonepulse.llm.bloom import BloomFilter
from zonepulse.sources import files
from zonepulse.sources.scratch import create_scratch_path, get_shared_dir

# Join key between texts and their findings. The hash distinguishes texts that share a `doc_id`.
TEXT_KEY = ["doc_id", "text_hash"]

Stage = Callable[..., DataFrame]

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_changing_setting = Lock()
_own_values = defaultdict(list)


def read_table(spark: SparkSession, directory: str, name: str) -> DataFrame:
    return spark.read.parquet(files.join(str(directory), f"{name}.parquet"))


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup while any thread is in this context, then restore the session's original setting."""
    with _changing_setting:
        _own_values[spark].append(spark.conf.get(_SHUFFLE_CLEANUP_CONF))
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        with _changing_setting:
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, _own_values[spark].pop())


def _materialize(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write rows to Parquet and read them back. Upstream shuffle files are no longer needed and are deleted eagerly."""
    spark = rows.sparkSession
    with _shuffle_cleanup_enabled(spark):
        rows.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(rows.schema).parquet(path)


def keep(rows: DataFrame) -> DataFrame:
    """Materialize rows in the shared directory until the application ends, so that they survive executor loss."""
    return _materialize(rows, create_scratch_path(rows.sparkSession, "table"))


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a staging function like `keep`, whose tables are deleted when the context exits."""
    temp_dir = files.TempDirectory(spark, get_shared_dir(spark), "workspace")
    try:
        yield lambda rows, **kwargs: _materialize(
            rows, files.join(temp_dir.path, uuid.uuid4().hex), **kwargs
        )
    finally:
        temp_dir.remove()


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to `name` until it no longer collides with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def _text_key() -> list[Column]:
    return [F.col("doc_id").cast("bigint"), F.xxhash64(F.col("text").cast("string"))]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only the `TEXT_KEY` columns and `text`."""
    key_cols = (expr.alias(name) for expr, name in zip(_text_key(), TEXT_KEY))
    return docs.select(*key_cols, F.col("text").cast("string"))


def join_findings(
    docs: DataFrame, findings_df: DataFrame, value: ColumnOrName
) -> tuple[DataFrame, str]:
    """Left join the findings' `value` to the documents on `TEXT_KEY`. Return the result and the new column's name."""
    doc_hash_col, id_col, hash_col, name = (
        unique_column_name(docs, name)
        for name in ("hash", "found_id", "found_hash", "found")
    )
    # Findings grow with the corpus and compress so well that file size is unreliable for choosing a broadcast join.
    # A shuffle hash join also avoids sorting the texts.
    lookup_df = (
        findings_df.select(*TEXT_KEY, value)
        .toDF(id_col, hash_col, name)
        .hint("shuffle_hash")
    )
    doc_id, text_hash = _text_key()
    join_condition = doc_id.eqNullSafe(F.col(id_col)) & (
        F.col(doc_hash_col) == F.col(hash_col)
    )
    return (
        docs.withColumn(doc_hash_col, text_hash)
        .join(lookup_df, join_condition, "left")
        .drop(doc_hash_col, id_col, hash_col),
        name,
    )


def split_candidate_docs(
    docs: DataFrame, findings_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Use a Bloom filter to split documents that may have stored findings from the rest, which can skip the shuffle."""
    return BloomFilter(findings_df.select(F.xxhash64(*TEXT_KEY))).split(
        docs, F.xxhash64(*_text_key())
    )


def anti_join_findings(docs: DataFrame, findings_df: DataFrame) -> DataFrame:
    """Return the documents whose `TEXT_KEY` is not in the materialized `findings_df`, with all their columns."""
    candidates_df, unmatched_df = split_candidate_docs(docs, findings_df)
    joined_df, match_col = join_findings(
        candidates_df, findings_df.select(TEXT_KEY).distinct(), F.lit(True)
    )
    return unmatched_df.union(joined_df.filter(F.isnull(match_col)).drop(match_col))


def salt_bucket_count(weight: Column, max_weight: int) -> Column:
    """Return the number of salt buckets a group needs to limit each bucket to about `max_weight`."""
    return F.greatest(F.ceil(weight / max_weight), F.lit(1))


def hash_salt(n_buckets: ColumnOrName, *keys: ColumnOrName) -> Column:
    """Assign each row to a salt bucket by hashing its keys."""
    return F.pmod(F.xxhash64(*keys), n_buckets)


def explode_salts(n_buckets: Column) -> Column:
    """Replicate each row once per salt bucket."""
    return F.explode(F.sequence(F.lit(0).cast("bigint"), n_buckets - 1))


def with_prefix_sum(
    rows: DataFrame, group_col: str, order_cols: Sequence[ColumnOrName], weight: Column
) -> DataFrame:
    """Add `position`, the exclusive prefix sum of `weight` within each group, and the `group_total`.

    Rows are ordered by their `bucket` column and then by `order_cols`. Buckets are summed independently and only their
    totals are combined per group, so a skewed group is spread over many tasks. Group and bucket must not be null.
    """
    running_window = (
        Window.partitionBy(group_col, "bucket")
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_sums_df = keep(
        rows.withColumn("position", F.sum(weight).over(running_window) - weight)
    )
    totals_df = local_sums_df.groupBy(group_col, "bucket").agg(
        F.sum(weight).alias("total")
    )
    group_window = Window.partitionBy(group_col)
    offsets_df = totals_df.select(
        group_col,
        "bucket",
        (F.sum("total").over(group_window.orderBy("bucket")) - F.col("total")).alias(
            "base"
        ),
        F.sum("total").over(group_window).alias("group_total"),
    )
    joined_df = local_sums_df.join(keep(offsets_df), [group_col, "bucket"])
    return joined_df.withColumn("position", F.col("base") + F.col("position")).drop(
        "base"
    )


def with_group_position(
    rows: DataFrame, group_col: str, order_cols: Sequence[str]
) -> DataFrame:
    """Add `position`, the zero-based row number within each group, and the `group_total`.

    Rows are range partitioned on the full sort key, so a skewed group is spread over many tasks even if its rows
    differ only in the last of `order_cols`. The sort key must be unique, and the group must not be null.
    """
    sorted_df = rows.repartitionByRange(group_col, *order_cols).sortWithinPartitions(
        group_col, *order_cols
    )
    indexed_df = keep(
        sorted_df.withColumns(
            {"range": F.spark_partition_id(), "serial": F.monotonically_increasing_id()}
        )
    )
    range_stats_df = indexed_df.groupBy(group_col, "range").agg(
        F.count("*").alias("n"), F.max("serial").alias("last")
    )
    group_window = Window.partitionBy(group_col)
    offset = F.sum("n").over(group_window.orderBy("range")) - 1 - F.col("last")
    offsets_df = range_stats_df.select(
        group_col,
        "range",
        offset.alias("shift"),
        F.sum("n").over(group_window).alias("group_total"),
    )
    joined_df = indexed_df.join(keep(offsets_df), [group_col, "range"])
    return joined_df.withColumn("position", F.col("serial") + F.col("shift")).drop(
        "range", "serial", "shift"
    )


def apply_with_passthrough(
    rows: DataFrame,
    input_cols: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply a transform that filters rows or modifies `input_cols`, and return only the original columns.

    The other columns are passed through in a struct, so columns added by the transform cannot overwrite them.
    """
    passthrough_cols = [
        "`" + name.replace("`", "``") + "`"
        for name in rows.columns
        if name not in input_cols
    ]
    transformed_df = transform(
        rows.select(*input_cols, F.struct(*passthrough_cols).alias("spared"))
    )
    return transformed_df.select(
        *(
            name if name in input_cols else F.col("spared")[name].alias(name)
            for name in rows.columns
        )
    )
