"""Line-level deduplication of boilerplate such as menus and footers, using only built-in Spark functions."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.columns import evaluate_once
from zonepulse.llm.tables import (
    TEXT_KEY,
    keep,
    select_keyed_texts,
    join_findings,
    workspace,
)

_LINE_HASH_COLUMNS = ["high", "low"]


def drop_repeated_lines(
    docs: DataFrame, min_documents: int = 3, min_length: int = 20
) -> DataFrame:
    """Drop lines found in at least `min_documents` documents, keeping them only in the one with the largest `doc_id`.

    Lines are compared by a 128-bit hash after trimming whitespace and lowercasing ASCII letters. Lines shorter than
    `min_length` code points after trimming are always kept. Every input row is returned with its `text` cleaned,
    plus `n_lines` (before cleaning) and `n_dropped`, which replace any columns with those names.

    A null or empty text counts as one empty line and is returned unchanged. Rows that share a `doc_id` count as one
    document. Rows with a null id do not count toward `min_documents`, but their repeated lines are still dropped.
    Long texts are not truncated, and empty input gives empty output.
    """
    with workspace(docs.sparkSession) as stage:
        occurrences = stage(_hash_eligible_lines(docs, min_length))
        line_stats = occurrences.groupBy(*_LINE_HASH_COLUMNS).agg(
            F.count_distinct("doc_id").alias("n_documents"),
            F.max("doc_id").alias("keeper"),
        )
        # Materialize both sides of the join so Spark can split partitions skewed by very common lines.
        repeated = stage(line_stats.filter(F.col("n_documents") >= min_documents))
        dropped = occurrences.join(repeated, _LINE_HASH_COLUMNS).filter(
            ~F.col("doc_id").eqNullSafe(F.col("keeper"))
        )
        drop_positions = keep(
            dropped.groupBy(*TEXT_KEY).agg(F.collect_set("position").alias("positions"))
        )
    joined, positions_col = join_findings(docs, drop_positions, "positions")
    cleaned_text = evaluate_once(
        _split_lines(), lambda lines: _drop_lines_at(lines, F.col(positions_col))
    )
    return joined.withColumns(
        {
            "text": F.when(F.isnull(positions_col), F.col("text")).otherwise(
                cleaned_text
            ),
            "n_lines": F.size(_split_lines()).cast("bigint"),
            "n_dropped": F.coalesce(F.array_size(positions_col), F.lit(0)).cast(
                "bigint"
            ),
        }
    ).drop(positions_col)


def _split_lines() -> Column:
    return F.split(F.coalesce(F.col("text").cast("string"), F.lit("")), "\n")


def _hash_eligible_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return the position and hash of each line with at least `min_length` code points after trimming."""
    lines = select_keyed_texts(docs).select(
        *TEXT_KEY, F.posexplode(_split_lines()).alias("position", "line")
    )
    stripped = lines.withColumn("line", F.btrim("line", F.lit(whitespace))).withColumn(
        "length", F.length("line")
    )
    # `lower` is much faster than `translate` and gives the same result for ASCII-only lines.
    key = F.when(F.col("length") == F.octet_length("line"), F.lower("line")).otherwise(
        F.translate("line", ascii_uppercase, ascii_lowercase)
    )
    keyed = stripped.filter(F.col("length") >= min_length).withColumn("key", key)
    hash_cols = F.xxhash64("key").alias("high"), F.xxhash64("length", "key").alias(
        "low"
    )
    return keyed.select(*TEXT_KEY, "position", *hash_cols)


def _drop_lines_at(lines: Column, positions: Column) -> Column:
    remaining_positions = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), positions
    )
    return F.array_join(
        F.transform(remaining_positions, lambda position: lines[position]), "\n"
    )
