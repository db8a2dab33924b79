"""Readers for raw weather station files and weather service responses."""

import csv
from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from zonepulse.functions.clock import TimestampLike, zoned_to_utc, wall_clock
from zonepulse.operators.frames import union_tables
from zonepulse.schemas import STATION_READINGS_SCHEMA, WEATHER_RESPONSES_SCHEMA
from zonepulse.sources import files
from zonepulse.sources.tables import read_text_records

STATION_PLACEHOLDER = "{station}"

_CORRUPT_RECORD_COLUMN = "_broken_record"

# Use a null marker that never occurs, so unquoted empty fields read as null and quoted ones as empty strings.
_STATION_CSV_OPTIONS = {
    "sep": "|",
    "header": True,
    "escape": '"',
    "nullValue": "\x01",
    "unescapedQuoteHandling": "RAISE_ERROR",
    "columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN,
    "columnPruning": False,
}


class _CsvLayout(NamedTuple):
    """A station file's lowercase column names, and whether it contains multiline quoted fields."""

    header: tuple[str, ...]
    spans_lines: bool


def _group_files_by_layout(
    spark: SparkSession, paths: list[str]
) -> dict[_CsvLayout, list[str]]:
    """Group non-empty files by CSV layout in one scan. A line with an odd quote count marks its file as multiline."""
    line = F.col("value")
    n_quotes = F.octet_length(line) - F.octet_length(F.replace(line, F.lit('"')))
    # Only candidate header lines get their own grouping key, so the first aggregation is small and needs no sort.
    header_candidate = (
        F.when(line.ilike("%station_id%"), line).otherwise("").alias("heading")
    )
    block_stats_df = (
        read_text_records(spark, paths)
        .groupBy("file", "place.file_block_start", header_candidate)
        .agg(
            F.min("place.serial").alias("serial"),
            F.bool_or(n_quotes % 2 == 1).alias("is_open"),
        )
    )
    first_line = F.min_by("heading", F.struct("file_block_start", "serial"))
    groups = defaultdict(list)
    for path, header, is_multiline in sorted(
        block_stats_df.groupBy("file").agg(first_line, F.bool_or("is_open")).collect()
    ):
        (column_names,) = csv.reader([header], delimiter="|")
        groups[
            _CsvLayout(
                tuple(name.strip().lower() for name in column_names), is_multiline
            )
        ].append(unquote(path))
    return groups


def read_station_files(
    spark: SparkSession,
    inputs: files.InputPaths,
    station_ids: Sequence[str] | None = None,
) -> DataFrame:
    """Read pipe-delimited station files, matching columns by header name regardless of order or case.

    Also accepts `.parquet` tables with the schema `STATION_READINGS_SCHEMA`.
    If every input contains `{station}`, `station_ids` selects which files to read and all their rows are kept.
    Otherwise it filters rows by station id.

    Quoted fields may contain pipes, line breaks and doubled quotes. A record with an unescaped quote or the wrong
    number of fields fails the read and is included in the error, so no reading is silently dropped. Large files are
    split across tasks unless they contain multiline fields.
    """
    if station_ids is not None and not station_ids:
        raise ValueError("The station list is empty")
    templates = [inputs] if isinstance(inputs, str) else list(inputs)
    filter_by_path = all(STATION_PLACEHOLDER in template for template in templates)
    substitutions = station_ids if filter_by_path and station_ids else ["*"]
    patterns = [
        template.replace(STATION_PLACEHOLDER, value)
        for template in templates
        for value in substitutions
    ]
    paths = files.expand_inputs(spark, patterns, ".psv", ".parquet")
    if all(path.rstrip("/").endswith(".parquet") for path in paths):
        readings_df = spark.read.schema(STATION_READINGS_SCHEMA).parquet(*paths)
    else:
        groups = _group_files_by_layout(spark, paths)
        if not groups:
            raise ValueError(f"All station files are empty: {inputs!r}")
        readings_df = union_tables(
            [
                _read_files_with_layout(spark, layout, group)
                for layout, group in groups.items()
            ]
        )
    return (
        readings_df
        if filter_by_path or station_ids is None
        else readings_df.filter(F.col("station_id").isin(*station_ids))
    )


def _read_files_with_layout(
    spark: SparkSession, layout: _CsvLayout, paths: list[str]
) -> DataFrame:
    """Read files that share a CSV layout. Their time columns, `Year` to `Minute`, lack the `obs_` prefix."""
    header = layout.header
    error_message = F.format_string(
        "Broken record in %s: %.300s", "_metadata.file_path", _CORRUPT_RECORD_COLUMN
    )
    columns = []
    for field in StructType.fromDDL(STATION_READINGS_SCHEMA):
        name = field.name if field.name in header else field.name.removeprefix("obs_")
        if name not in header:
            raise ValueError(f"{paths[0]}: Missing column {name}")
        value = F.when(
            F.isnull(_CORRUPT_RECORD_COLUMN), F.col(name).try_cast(field.dataType)
        ).otherwise(F.raise_error(error_message))
        columns.append(value.alias(field.name))
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*header, _CORRUPT_RECORD_COLUMN)]
    )
    return (
        spark.read.options(**_STATION_CSV_OPTIONS)
        .csv(paths, string_schema, multiLine=layout.spans_lines)
        .select(columns)
    )


def read_weather_responses(
    spark: SparkSession, path: str, now: TimestampLike | None = None
) -> DataFrame:
    """Read a Parquet table of responses, or `.json` files that each contain one response body.

    For JSON files, the fetch time is the file modification time, capped at `now`.
    """
    if not path.endswith(".json"):
        return spark.read.schema(WEATHER_RESPONSES_SCHEMA).parquet(
            *files.expand_inputs(spark, path, ".parquet")
        )
    return spark.read.text(
        files.expand_inputs(spark, path, ".json"), wholetext=True
    ).select(
        F.xxhash64("_metadata.file_path").alias("response_id"),
        F.least(
            zoned_to_utc("_metadata.file_modification_time"), wall_clock(now)
        ).alias("fetched_utc"),
        F.col("value").alias("body"),
    )
