"""Read and publish whole tables as Parquet, CSV and JSON."""

import json
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators.frames import lowercase_columns, summarize_table, union_tables
from zonepulse.sources import files
from zonepulse.sources.footers import group_by_schema
from zonepulse.sources.scratch import get_shared_dir

# Use standard CSV quoting and disable trimming, since whitespace around a name is significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class EmptyResultError(ValueError):
    """Raised when a job has no rows to write. Existing data is left unchanged."""


@dataclass(frozen=True)
class TableReport:
    """A published table with summary statistics for sanity checks."""

    path: str
    n_rows: int
    first_time: datetime
    last_time: datetime
    n_keys: int
    rows: DataFrame = field(repr=False)


def read_parquet(
    spark: SparkSession, inputs: files.InputPaths, transform=lambda df: df
) -> DataFrame:
    """Read Parquet files, directories or glob patterns and union them by lowercase column name.

    Files with the same schema share a scan. `transform` is applied to each scan before the union, and can
    select columns or reconcile types that differ between files.
    """
    dfs = []
    for schema, paths in group_by_schema(
        spark, files.expand_inputs(spark, inputs, ".parquet")
    ).items():
        with files.blaming(paths[0]):
            dfs.append(
                transform(lowercase_columns(spark.read.schema(schema).parquet(*paths)))
            )
    return union_tables(dfs)


def write_parquet(df: DataFrame, path: str) -> DataFrame:
    """Publish a Parquet table, replacing any existing one, and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with files.publishing(spark, path) as staged:
        df.write.parquet(staged)
    return spark.read.schema(df.schema).parquet(path)


def write_validated_parquet(
    df: DataFrame, path: str, time_column: str, key_column: str
) -> TableReport:
    """Like `write_parquet`, but return a summary report and raise `EmptyResultError` if the table is empty.

    Validation reads the staged output, so the input is computed only once.
    """
    spark = df.sparkSession
    reader = spark.read.schema(df.schema)
    with files.publishing(spark, path) as staged:
        df.write.parquet(staged)
        summary = summarize_table(
            reader.parquet(staged), time_column, key_column
        ).first()
        if summary.n_rows == 0:
            raise EmptyResultError(f"No rows to write to {path}")
    return TableReport(path, **summary.asDict(), rows=reader.parquet(path))


def read_csv(spark: SparkSession, path: str, schema: str, **options) -> DataFrame:
    """Read a CSV table, validating its header against the declared schema."""
    return spark.read.csv(
        files.require_path(spark, path),
        schema,
        enforceSchema=False,
        **_CSV_OPTIONS,
        **options,
    )


def write_csv(df: DataFrame, path: str) -> None:
    """Publish a directory of CSV part files, each with a header, replacing any existing output."""
    with files.publishing(df.sparkSession, path) as staged:
        df.write.csv(staged, **_CSV_OPTIONS)


def write_single_csv(df: DataFrame, path: str) -> None:
    """Publish a small DataFrame as a single CSV file for non-Spark consumers."""
    spark = df.sparkSession
    with files.publishing(spark, path) as staged:
        parts_dir = f"{staged}.parts"
        df.repartition(1).write.csv(parts_dir, compression="none", **_CSV_OPTIONS)
        (part_file,) = files.matches(spark, files.join(parts_dir, "part-*"))
        files.move(spark, part_file, staged)


def read_text_records(
    spark: SparkSession, paths: list[str], separator: str | None = None
) -> DataFrame:
    """Read text files split by line or `separator`, returning each record's `file`, position (`place`) and `value`."""
    position = F.struct(
        "_metadata.file_block_start", F.monotonically_increasing_id().alias("serial")
    )
    records_df = spark.read.text(paths, lineSep=separator)
    return records_df.select(
        F.col("_metadata.file_path").alias("file"), position.alias("place"), "value"
    )


def split_json_documents(
    spark: SparkSession,
    paths: list[str],
    schema: str,
    separator: str,
    item_pattern: str,
) -> tuple[DataFrame, DataFrame]:
    """Read JSON files that each contain one large array, splitting them across tasks regardless of formatting.

    The text is split on `separator`. Chunks matching `item_pattern` are returned with their `file`, their `place`
    and the first capture group as `item`. The remaining chunks of each file form a JSON envelope with the header
    and the few items adjacent to it. It is returned separately as `outline`, and fails the read if it is malformed.
    """
    records_df = read_text_records(spark, paths, separator).withColumn(
        "item", F.regexp_extract("value", item_pattern, 1)
    )
    chunks = F.sort_array(F.collect_list(F.struct("place", "value")))["value"]
    envelope_json = F.concat(F.array_join(chunks, separator), F.lit(separator))
    envelope = F.from_json(envelope_json, schema, {"mode": "FAILFAST"}).alias("outline")
    return records_df.filter("item != ''").drop("value"), records_df.filter(
        "item = ''"
    ).groupBy("file").agg(envelope)


def write_json_document(
    header: dict, array_key: str, sorted_df: DataFrame, item_json: Column, path: str
) -> None:
    """Publish one JSON object: the header, then an array under `array_key` with each row's `item_json` in order.

    Tasks write their sorted ranges to part files that are then concatenated, so no process holds the whole array.
    """
    spark = sorted_df.sparkSession
    temp_dir = files.TempDirectory(spark, get_shared_dir(spark), "document")
    try:
        parts_dir = files.join(temp_dir.path, "items")
        sorted_df.select(F.concat(F.lit(","), item_json)).write.text(
            parts_dir, compression="none"
        )
        parts = files.matches(spark, files.join(parts_dir, "part-*"))
        parts.sort(key=lambda part: (int(files.name_of(part).split("-")[1]), len(part)))
        head = json.dumps(header | {array_key: []}).removesuffix("]}")
        files.concatenate(spark, path, head, parts, "]}\n", skip=len(","))
    finally:
        temp_dir.remove()
