"""Parse published forecast documents and build the views shown on the map.

Each document is a single row containing all its predictions. They are cleaned within that row, so reading an
archive of any size needs no shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import evaluate_once
from zonepulse.functions.demand import demand_tier
from zonepulse.functions.parsing import finite_or_null, parse_instant
from zonepulse.operators.frames import estimate_partition_count
from zonepulse.operators.zones import label_zones, zone_label
from zonepulse.schemas import ZONE

DOCUMENT_HOUR = ("document_id", "hour_utc")

# Maximum distinct hour strings per document to parse once into a lookup map; the rest are parsed per entry.
_MAX_CACHED_HOURS = 256

# Map shapes are joined to forecast hours in blocks of roughly this size. Blocks are broadcast up to the
# limit below; beyond it there are enough join keys to distribute a regular join.
_SHAPES_PER_BLOCK = 1024
_MAX_BROADCAST_BLOCKS = 128


def _parse_valid_entries(predictions: Column) -> Column:
    """Return the entries that have a zone and a parseable hour, each with its original array position."""
    hour_strings = F.slice(
        F.array_compact(F.array_distinct(predictions["hour"])), 1, _MAX_CACHED_HOURS
    )
    hour_lookup = F.map_from_entries(
        F.transform(hour_strings, lambda text: F.struct(text, parse_instant(text)))
    )

    def parse_entries(lookup: Column) -> Column:
        return F.transform(
            predictions,
            lambda entry, position: F.struct(
                entry[ZONE].alias(ZONE),
                F.coalesce(lookup[entry["hour"]], parse_instant(entry["hour"])).alias(
                    "hour_utc"
                ),
                position.alias("position"),
                finite_or_null(entry["prediction"]).alias("prediction"),
            ),
        )

    return F.filter(
        evaluate_once(hour_lookup, parse_entries),
        lambda entry: entry[ZONE].isNotNull() & entry["hour_utc"].isNotNull(),
    )


def _deduplicate_entries(entries: Column) -> Column:
    """Keep the last entry for each zone and UTC hour. Only arrays with duplicate key hashes are sorted."""

    def get_key(entry: Column) -> Column:
        return F.struct(entry[ZONE], entry["hour_utc"])

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: get_key(entry)
            != get_key(F.get(sorted_entries, index + 1)),
        )

    key_hashes = F.transform(
        entries, lambda entry: F.xxhash64(entry[ZONE], entry["hour_utc"])
    )
    all_distinct = F.array_size(F.array_distinct(key_hashes)) == F.array_size(entries)
    return F.when(all_distinct, entries).otherwise(
        evaluate_once(F.sort_array(entries), keep_last_per_key)
    )


def _entries() -> Column:
    return evaluate_once(
        _parse_valid_entries(F.col("predictions")), _deduplicate_entries
    )


def with_entries(documents_df: DataFrame) -> DataFrame:
    """Add `generated_utc` and `entries`, the cleaned `predictions` array.

    Hours are normalized to UTC regardless of input format. Entries without a zone or a parseable hour are dropped,
    the last of any duplicates is kept, and non-finite predictions become null.
    """
    return documents_df.withColumns(
        {"generated_utc": parse_instant("generated_at"), "entries": _entries()}
    )


def explode_predictions(documents_df: DataFrame, *header_columns: str) -> DataFrame:
    """Return one row per cleaned entry (see `with_entries`), plus any `header_columns` from its document."""
    timestamped_df = documents_df.withColumn(
        "generated_utc", parse_instant("generated_at")
    )
    entries_df = timestamped_df.select(
        "document_id", "generated_utc", *header_columns, F.inline(_entries())
    )
    return entries_df.select(
        *DOCUMENT_HOUR, ZONE, "prediction", "generated_utc", *header_columns
    )


def repartition_by_generation_time(documents_df: DataFrame) -> DataFrame:
    """Range-partition documents so each task can sort its entries, which are far larger in memory than on disk.

    Documents generated close in time are co-located. They cover the same hours, so a task can drop most older values.
    """
    (n_entries,) = documents_df.agg(
        F.sum(F.array_size("predictions.prediction"))
    ).first()
    n_partitions = estimate_partition_count(documents_df.sparkSession, n_entries or 0)
    return documents_df.repartitionByRange(n_partitions, "generated_at", "document_id")


def clean_entries(entries: DataFrame) -> DataFrame:
    """Apply the cleaning of `explode_predictions` to row-per-entry input, needed for documents too large for one row."""
    hour_utc = parse_instant("hour").alias("hour_utc")
    generated_utc = parse_instant("generated_at")
    deduplicated_df = entries.groupBy(
        "document_id", hour_utc, ZONE, "generated_at"
    ).agg(F.max_by(finite_or_null("prediction"), "place").alias("prediction"))
    valid_df = deduplicated_df.filter(F.isnotnull("hour_utc") & F.isnotnull(ZONE))
    return valid_df.select(
        *DOCUMENT_HOUR, ZONE, "prediction", generated_utc.alias("generated_utc")
    )


def covered_hours() -> Column:
    """Return the distinct UTC hours `explode_predictions` would yield for a document, without cleaning its entries."""
    entries_with_zone = F.filter("predictions", lambda entry: entry[ZONE].isNotNull())
    return F.array_distinct(
        F.array_compact(
            F.transform(F.array_distinct(entries_with_zone["hour"]), parse_instant)
        )
    )


def filter_dated_predictions(predictions_df: DataFrame) -> DataFrame:
    """Keep rows with a non-null prediction and generation time."""
    return predictions_df.filter("prediction IS NOT NULL AND generated_utc IS NOT NULL")


def forecast_hours(predictions_df: DataFrame) -> DataFrame:
    """Return each document's forecast hours, indexed from 0, with the peak value used to scale the map."""
    hours_df = predictions_df.groupBy(*DOCUMENT_HOUR).agg(
        F.count("*").alias("n_zones"),
        F.greatest(F.max("prediction"), F.lit(1.0)).alias("peak"),
    )
    hour_index = (
        F.row_number().over(Window.partitionBy("document_id").orderBy("hour_utc")) - 1
    )
    return hours_df.select(
        *DOCUMENT_HOUR, hour_index.alias("hour_index"), "n_zones", "peak"
    )


def forecast_at_hour(documents_df: DataFrame, hour_index: int = 0) -> DataFrame:
    """Return each document's predictions for the forecast hour at `hour_index`."""

    def filter_to_hour(entries: Column) -> Column:
        target_hour = F.get(
            F.sort_array(F.array_distinct(entries["hour_utc"])), hour_index
        )
        return evaluate_once(
            target_hour,
            lambda hour: F.filter(entries, lambda entry: entry["hour_utc"] == hour),
        )

    entries_df = documents_df.select(
        "document_id", F.inline(evaluate_once(_entries(), filter_to_hour))
    )
    return entries_df.select("document_id", ZONE, "hour_utc", "prediction")


def top_zones_per_hour(
    predictions_df: DataFrame, zones_df: DataFrame, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` zones by prediction for each document and hour. Ties are broken by lowest zone id."""
    rank_window = Window.partitionBy(*DOCUMENT_HOUR).orderBy(F.desc("prediction"), ZONE)
    ranked_df = predictions_df.filter("prediction IS NOT NULL").withColumn(
        "zone_rank", F.row_number().over(rank_window)
    )
    top_zones_df = label_zones(ranked_df.filter(F.col("zone_rank") <= top_n), zones_df)
    return top_zones_df.select(*DOCUMENT_HOUR, "zone_rank", ZONE, "label", "prediction")


def build_map_values(predictions_df: DataFrame, zones_df: DataFrame) -> DataFrame:
    """Return a label, prediction and tier for every map shape in every hour of every document.

    Each hour's predictions are collected into a lookup map, no larger than the source document, and the shapes
    are exploded against it. This avoids shuffling the result, which is far larger than either input.
    """
    n_blocks = zones_df.count() // _SHAPES_PER_BLOCK + 1
    blocks_df = zones_df.groupBy(F.pmod(F.hash(ZONE), n_blocks).alias("block")).agg(
        F.collect_list(F.struct(ZONE, zone_label().alias("label"))).alias("shapes")
    )
    hourly_lookup_df = predictions_df.groupBy(*DOCUMENT_HOUR).agg(
        F.map_from_entries(F.collect_list(F.struct(ZONE, "prediction"))).alias(
            "by_zone"
        )
    )
    return (
        hourly_lookup_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
        )
        .join(
            F.broadcast(blocks_df) if n_blocks <= _MAX_BROADCAST_BLOCKS else blocks_df,
            "block",
        )
        .select(*DOCUMENT_HOUR, "by_zone", F.inline("shapes"))
        .withColumn(
            "prediction", F.coalesce(F.try_element_at("by_zone", ZONE), F.lit(0.0))
        )
        .select(
            *DOCUMENT_HOUR,
            ZONE,
            "label",
            "prediction",
            demand_tier("prediction").alias("tier")
        )
    )
