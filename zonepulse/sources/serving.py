"""Readers and writers for serving artifacts: the saved baseline and the forecast document."""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.operators.baselines import Baseline
from zonepulse.operators.frames import create_small_df
from zonepulse.schemas import BASELINE_MEAN, FORECAST_HEADER_SCHEMA, ZONE
from zonepulse.sources import files
from zonepulse.sources.scratch import materialize
from zonepulse.sources.tables import (
    read_csv,
    split_json_documents,
    write_csv,
    write_json_document,
)

# Published files use the same zone column name as the map page.
PUBLISHED_ZONE_COLUMN = "PULocationID"

_PROFILE_SCHEMA = (
    f"{PUBLISHED_ZONE_COLUMN} bigint, week_hour int, {BASELINE_MEAN} double"
)
_METADATA_SCHEMA = "baseline_global_mean double, zone_ids array<bigint>"

# Matches a zone id between two commas.
_ZONE_ID_PATTERN = r"\A\s*(-?\d+)\s*\z"

# Matches from the end of one forecast entry up to the closing brace of the next, which must have no nested values.
_FORECAST_ENTRY_PATTERN = rf"""(?x) \A \s* , (?: \s* null \s* , )*+ \s*
    ( \{{ \s* "(?: hour | {PUBLISHED_ZONE_COLUMN} | prediction )" \s* : (?: [^{{\["]++ | "(?: [^"\\]++ | \\. )*+" )*+ ) \z"""


def write_baseline(baseline: Baseline, profile_path: str, metadata_path: str) -> None:
    """Publish the profile as CSV, and the global mean and sorted zone ids as one JSON document.

    Both outputs are staged before either existing output is replaced.
    """
    spark = baseline.profile.sparkSession
    header = {"baseline_global_mean": baseline.global_mean}
    zones_df = baseline.zones.orderBy(ZONE)
    with files.publishing(spark, metadata_path) as staged_metadata, files.publishing(
        spark, profile_path
    ) as staged_profile:
        write_csv(
            baseline.profile.withColumnRenamed(ZONE, PUBLISHED_ZONE_COLUMN),
            staged_profile,
        )
        write_json_document(
            header, "zone_ids", zones_df, F.col(ZONE).cast("string"), staged_metadata
        )


def read_baseline(
    spark: SparkSession, profile_path: str, metadata_path: str
) -> Baseline:
    """Read a baseline saved by `write_baseline`. Corrupt files fail the read instead of silently losing rows."""
    profile_df = read_csv(spark, profile_path, _PROFILE_SCHEMA, mode="FAILFAST")
    items_df, envelopes_df = split_json_documents(
        spark,
        [files.require_path(spark, metadata_path)],
        _METADATA_SCHEMA,
        ",",
        _ZONE_ID_PATTERN,
    )
    global_mean, boundary_zone_ids = envelopes_df.first().outline
    boundary_zones_df = create_small_df(
        spark, [{ZONE: zone} for zone in boundary_zone_ids or ()], f"{ZONE} bigint"
    )
    return Baseline(
        profile=profile_df.withColumnRenamed(PUBLISHED_ZONE_COLUMN, ZONE),
        global_mean=global_mean,
        zones=items_df.select(F.col("item").cast("bigint").alias(ZONE)).union(
            boundary_zones_df
        ),
        source="serving_baseline",
    )


def write_forecast_document(predictions: DataFrame, header: dict, path: str) -> None:
    """Publish the JSON document for the map page: the header, then the entries sorted by zone and UTC hour."""
    entry = F.struct("hour", F.col(ZONE).alias(PUBLISHED_ZONE_COLUMN), "prediction")
    sorted_df = predictions.orderBy(ZONE, "hour_utc")
    write_json_document(
        header,
        "predictions",
        sorted_df,
        F.to_json(entry, {"ignoreNullFields": "false"}),
        path,
    )


def _build_entry_schema(zone: str, value_type: str = "double") -> str:
    return f"struct<hour: string, {zone}: bigint, prediction: {value_type}>"


def _resolve_document_paths(
    spark: SparkSession, locations: files.InputPaths
) -> list[str]:
    for location in [locations] if isinstance(locations, str) else locations:
        with suppress(FileNotFoundError, ValueError):
            return files.expand_inputs(spark, location, ".json")
    raise FileNotFoundError(f"No forecast document at {locations!r}")


def read_forecast_documents(
    spark: SparkSession, locations: files.InputPaths, value_type: str = "double"
) -> DataFrame:
    """Read JSON documents from the first location (file, directory or glob pattern) that contains any.

    Returns one row per file, with an id derived from its path. Legacy documents lack most header fields and
    have fractional predictions, so only the current format can be read with a `value_type` of `bigint`.
    """
    schema = f"{FORECAST_HEADER_SCHEMA}, predictions array<{_build_entry_schema(PUBLISHED_ZONE_COLUMN, value_type)}>"
    documents_df = spark.read.json(
        _resolve_document_paths(spark, locations), schema, multiLine=True
    )
    with_id_df = documents_df.select(
        F.xxhash64("_metadata.file_path").alias("document_id"), "*"
    )
    return with_id_df.withColumn(
        "predictions",
        F.col("predictions").cast(f"array<{_build_entry_schema(ZONE, value_type)}>"),
    )


def read_forecast_entries(
    spark: SparkSession, locations: files.InputPaths
) -> DataFrame:
    """Like `read_forecast_documents`, but return one row per entry, so large documents can be read in parallel.

    Each row includes its document's id and header, plus a `place` sort key for its position in the array. Entries
    with nested objects sort first. Corrupt documents fail the read.
    """
    schema = f"{FORECAST_HEADER_SCHEMA}, predictions array<{_build_entry_schema(PUBLISHED_ZONE_COLUMN)}>"
    items_df, envelopes_df = split_json_documents(
        spark,
        _resolve_document_paths(spark, locations),
        schema,
        "}",
        _FORECAST_ENTRY_PATTERN,
    )
    envelopes_df = materialize(envelopes_df, "outlines").select("file", "outline.*")
    leading_position = F.struct(F.lit(-1), "pos").cast(
        items_df.schema["place"].dataType
    )
    leading_entries_df = envelopes_df.select(
        "file", F.posexplode("predictions")
    ).select("file", leading_position, "col")
    parsed_entry = F.from_json(
        F.concat("item", F.lit("}")), _build_entry_schema(PUBLISHED_ZONE_COLUMN)
    )
    entries_df = items_df.withColumn("item", parsed_entry).union(leading_entries_df)
    joined_df = envelopes_df.drop("predictions").join(
        entries_df.select("file", "place", "item.*"), "file"
    )
    with_id_df = joined_df.withColumn("file", F.xxhash64("file"))
    return with_id_df.withColumnsRenamed(
        {"file": "document_id", PUBLISHED_ZONE_COLUMN: ZONE}
    )
