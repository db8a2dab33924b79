"""Build the zone dimension and look up geometries, names and boroughs by zone ID."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.operators.frames import (
    coerce_types,
    resolve_column_name,
    lowercase_columns,
)
from zonepulse.schemas import ZONE

ATTRIBUTES = ("borough", "zone_name", "service_zone", "geometry_wkt")


def zone_dimension(shapes: DataFrame) -> DataFrame:
    """Normalize `shapes` to the join key used by trips and forecasts, keeping any available attributes."""
    shapes = lowercase_columns(shapes)
    if "zone_name" not in shapes.columns:
        shapes = shapes.withColumnRenamed("zone", "zone_name")
    zone = F.col(resolve_column_name(shapes, ZONE, "locationid")).alias(ZONE)
    return coerce_types(
        shapes.select(zone, *(name for name in ATTRIBUTES if name in shapes.columns)),
        ids=[ZONE],
    )


def zone_attribute(zones: DataFrame, attribute: str) -> DataFrame:
    """Deduplicate to the maximum non-empty `attribute` value per zone to prevent join fan-out."""
    return (
        zones.filter(F.col(attribute) != "")
        .groupBy(ZONE)
        .agg(F.max(attribute).alias(attribute))
    )


def zone_label() -> Column:
    """Return `zone_name`, falling back to `Zone <id>` if it is null or empty."""
    return F.when(F.col("zone_name") != "", F.col("zone_name")).otherwise(
        F.concat(F.lit("Zone "), ZONE)
    )


def label_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Add a `label` to every row, including rows with no match in the zone dimension."""
    with_zone_name = df.join(zone_attribute(zones, "zone_name"), ZONE, "left")
    return with_zone_name.select(*df.columns, zone_label().alias("label"))
