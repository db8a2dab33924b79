"""Build the explainability report for a saved run using only its stored feature attributions."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.clock import wall_clock
from zonepulse.functions.columns import nested_literal
from zonepulse.models.attributions import (
    feature_dependence,
    attribution_distribution,
    feature_importance,
    get_strongest_interactions,
    top_contributions,
)
from zonepulse.schemas import TREE_FEATURES, ZONE, ZONE_HOUR_KEYS
from zonepulse.sources import files
from zonepulse.sources.tables import EmptyResultError, read_parquet, write_parquet

log = logging.getLogger(__name__)

_LOGGED_CONTRIBUTIONS = 10


def write_report(
    spark: SparkSession,
    attributions: files.InputPaths,
    out_folder: str,
    feature: str = "precipitation",
    hour: datetime | None = None,
    zone: int | None = None,
) -> DataFrame:
    """Write the `importance`, `beeswarm`, `dependence` and `waterfall` tables and return a per-feature summary.

    The dependence table is built for `feature`, and is skipped with a warning if the model lacks it. The waterfall
    explains the first prediction (earliest hour, then lowest zone ID) matching the `hour` and `zone` filters.
    Raises `EmptyResultError` if no prediction matches.
    """

    def write_table(df: DataFrame, name: str) -> DataFrame:
        return write_parquet(df, files.join(out_folder, f"{name}.parquet"))

    all_attributions = filtered = read_parquet(spark, attributions)
    if hour is not None:
        filtered = filtered.filter(F.col("hour") == wall_clock(hour))
    if zone is not None:
        filtered = filtered.filter(F.col(ZONE) == zone)
    if filtered.isEmpty():
        raise EmptyResultError(
            f"No prediction for hour {hour} and zone {zone} is explained in {attributions!r}"
        )
    waterfall = write_table(
        top_contributions(
            filtered.orderBy(*ZONE_HOUR_KEYS).limit(1), len(TREE_FEATURES)
        ),
        "waterfall",
    )
    for row in waterfall.orderBy("contribution_rank").take(_LOGGED_CONTRIBUTIONS):
        log.info(
            "Zone %s at %s: %s = %s adds %+.4f",
            row[ZONE],
            row.hour,
            row.feature,
            row.feature_value,
            row.phi,
        )

    importance = write_table(feature_importance(all_attributions), "importance")
    strongest_interactions = get_strongest_interactions(all_attributions)
    write_table(attribution_distribution(all_attributions), "beeswarm")
    if feature in strongest_interactions:
        write_table(
            feature_dependence(
                all_attributions, feature, strongest_interactions[feature]
            ),
            "dependence",
        )
    else:
        log.warning(
            "The model has no feature %s, so there is no dependence table", feature
        )
    summary = importance.withColumn(
        "partner",
        nested_literal(strongest_interactions, "map<string, string>")[F.col("feature")],
    )
    contributions = waterfall.select(
        "feature",
        *ZONE_HOUR_KEYS,
        "feature_value",
        "phi",
        "contribution_rank",
        "running_output",
    )
    return summary.join(contributions, "feature")
