"""Feature preprocessing that is fitted on the training set and then applied unchanged to all rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from zonepulse.functions.columns import nested_literal
from zonepulse.operators.baselines import distinct_zones, training_rows
from zonepulse.operators.frames import create_small_df
from zonepulse.operators.ordering import with_position
from zonepulse.schemas import (
    FLAG_COLUMNS,
    LINEAR_CATEGORICAL_FEATURES,
    MODEL_WEATHER_MEASURES,
    TREE_CATEGORICAL_FEATURES,
    ZONE,
    ZONE_HOUR_KEYS,
)

CALENDAR_CATEGORIES = tuple(
    category for category in LINEAR_CATEGORICAL_FEATURES if category != ZONE
)
SCALED_MEASURES = tuple(f"z_{measure}" for measure in MODEL_WEATHER_MEASURES)

_DISCRETE_FEATURES = (*LINEAR_CATEGORICAL_FEATURES, *FLAG_COLUMNS)

# To allow for rounding error, treat a column as constant if its standard deviation is at most this fraction of its mean.
_CONSTANT_TOLERANCE = 1e-12


def category_levels(
    split_df: DataFrame, categories: Sequence[str] = TREE_CATEGORICAL_FEATURES
) -> DataFrame:
    """Count the training and holdout rows for each `level` of each categorical `feature`."""
    return (
        split_df.unpivot("is_holdout", list(categories), "feature", "level")
        .groupBy("feature", F.col("level").cast("bigint"))
        .agg(
            F.count_if(~F.col("is_holdout")).alias("n_train"),
            F.count_if("is_holdout").alias("n_holdout"),
        )
    )


def category_index(
    split_df: DataFrame, categories: Sequence[str] = TREE_CATEGORICAL_FEATURES
) -> DataFrame:
    """Assign zero-based codes to each feature's training levels. Holdout-only levels share the next code."""
    levels_df = category_levels(split_df, categories)
    seen_in_training = F.col("n_train") > 0
    indexed_df, _ = with_position(
        levels_df, ["feature", "level"], "position", weight=seen_in_training.cast("int")
    )
    offsets_df = indexed_df.groupBy("feature").agg(
        F.min("position").alias("start"), F.count_if(seen_in_training).alias("n_levels")
    )
    code = F.when(seen_in_training, F.col("position") - F.col("start")).otherwise(
        F.col("n_levels")
    )
    return indexed_df.join(F.broadcast(offsets_df), "feature").select(
        "feature", "level", code.cast("int").alias("code"), "n_train", "n_holdout"
    )


def _value_counts(train_df: DataFrame) -> DataFrame:
    """Count the rows for each `value` of a measure and each `level` of a category or flag, including nulls."""
    struct_exprs = [
        *(
            f"struct('{name}' AS feature, bigint(NULL) AS level, double({name}) AS value)"
            for name in MODEL_WEATHER_MEASURES
        ),
        *(
            f"struct('{name}' AS feature, bigint({name}) AS level, double(NULL) AS value)"
            for name in _DISCRETE_FEATURES
        ),
    ]
    unpivoted_df = train_df.selectExpr(f"inline(array({', '.join(struct_exprs)}))")
    counts_df = unpivoted_df.groupBy("feature", "level", "value").agg(
        F.count("*").alias("n_rows")
    )
    # Add zero-count placeholders so that every feature has a row even if the training set is empty.
    placeholders = [
        {"feature": name, "n_rows": 0}
        for name in (*MODEL_WEATHER_MEASURES, *_DISCRETE_FEATURES)
    ]
    placeholders_df = create_small_df(
        train_df.sparkSession, placeholders, "feature string, n_rows bigint"
    )
    return counts_df.unionByName(placeholders_df, allowMissingColumns=True)


def compute_preprocessing_statistics(train_df: DataFrame) -> DataFrame:
    """Compute the `fill_value` and the scaling parameters or levels of each linear model feature in a single scan.

    Returns one row per feature. Measures are imputed with their exact median before scaling; other features are
    imputed with their mode. Zone levels are counted but not collected. The cardinality of every other feature is
    bounded by the number of hours.
    """
    level = F.col("level")
    value = F.col("value")
    n_rows = F.col("n_rows")
    mode = F.min_by(level, F.when(level.isNotNull(), F.struct(-n_rows, level)))
    summary_df = (
        _value_counts(train_df)
        .groupBy("feature")
        .agg(
            F.sum(n_rows).alias("n_train"),
            F.sum(F.when(level.isNull() & value.isNull(), n_rows)).alias("n_missing"),
            F.coalesce(
                F.percentile(value, 0.5, n_rows), mode.cast("double"), F.lit(0.0)
            ).alias("fill_value"),
            F.collect_list(F.when(value.isNotNull(), F.struct(value, n_rows))).alias(
                "known"
            ),
            F.count(level).alias("n_levels"),
            F.collect_list(F.when(F.col("feature") != ZONE, level)).alias("levels"),
        )
    )

    def compute_moment(order: int) -> Column:
        """Compute a moment about the median, so imputed rows contribute zero and catastrophic cancellation is avoided."""

        def accumulate(acc: Column, entry: Column) -> Column:
            return (
                acc + entry["n_rows"] * (entry["value"] - F.col("fill_value")) ** order
            )

        return F.aggregate(F.sort_array("known"), F.lit(0.0), accumulate) / F.greatest(
            "n_train", F.lit(1)
        )

    is_measure = F.col("feature").isin(*MODEL_WEATHER_MEASURES)
    mean = F.col("fill_value") + compute_moment(1)
    stddev = F.sqrt(compute_moment(2) - compute_moment(1) ** 2)
    scale = F.when(stddev > _CONSTANT_TOLERANCE * F.abs(mean), stddev).otherwise(1.0)
    return summary_df.select(
        "feature",
        "n_missing",
        "fill_value",
        F.when(is_measure, mean).alias("center"),
        F.when(is_measure, scale).alias("scale"),
        F.when(~is_measure, F.col("n_levels")).alias("n_levels"),
        F.when(~is_measure, F.sort_array("levels")).alias("levels"),
    )


@dataclass(frozen=True)
class LinearEncoding:
    """Fitted preprocessing state: the eleven rows from `compute_preprocessing_statistics`, keyed by feature."""

    statistics: dict[str, Row]

    @classmethod
    def fit(cls, train_df: DataFrame) -> "LinearEncoding":
        return cls(
            {
                row.feature: row
                for row in compute_preprocessing_statistics(train_df).collect()
            }
        )

    def levels(self, category: str) -> list[int]:
        return self.statistics[category].levels

    def prepare(self, df: DataFrame) -> DataFrame:
        """Impute missing measures with medians and flags with modes, then add the standardized measures."""
        imputed_df = df.fillna(
            {
                name: self.statistics[name].fill_value
                for name in (*MODEL_WEATHER_MEASURES, *FLAG_COLUMNS)
            }
        )
        scaled_columns = {
            name: (F.col(measure) - self.statistics[measure].center)
            / self.statistics[measure].scale
            for name, measure in zip(SCALED_MEASURES, MODEL_WEATHER_MEASURES)
        }
        return imputed_df.withColumns(scaled_columns)


def build_design_matrix(split_df: DataFrame) -> DataFrame:
    """Encode each row as a sparse feature vector of length `width` for the linear model.

    The standardized measures come first, followed by a one-hot block per categorical feature and then the flags.
    `ones` lists the one-hot and flag indices set to 1. Each block has an index per training level, so an unseen
    level is encoded as all zeros.
    """
    train_df = training_rows(split_df)
    encoding = LinearEncoding.fit(train_df)
    zone_codes_df, n_zones = with_position(
        distinct_zones(train_df), [ZONE], "zone_code"
    )

    def encode_calendar_feature(category: str) -> tuple[Column, int]:
        levels = encoding.levels(category)
        position = F.array_position(
            nested_literal(levels, "array<int>"), F.col(category)
        )
        return F.when(position > 0, position - 1), len(levels)

    blocks = [
        *map(encode_calendar_feature, CALENDAR_CATEGORIES),
        (F.col("zone_code"), n_zones),
        *((F.when(F.col(flag) == 1, 0), 1) for flag in FLAG_COLUMNS),
    ]
    width, active_indices = len(SCALED_MEASURES), []
    for code, block_size in blocks:
        active_indices.append((width + code).cast("int"))
        width += block_size
    return (
        encoding.prepare(split_df)
        .join(zone_codes_df, ZONE, "left")
        .withColumns(
            {"width": F.lit(width), "ones": F.array_compact(F.array(*active_indices))}
        )
        .select(*ZONE_HOUR_KEYS, "is_holdout", *SCALED_MEASURES, "width", "ones")
    )
