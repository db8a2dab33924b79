"""A fitted linear model and its preprocessing, packaged as an MLlib pipeline that any Spark application can load."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    OneHotEncoder,
    SQLTransformer,
    StringIndexerModel,
    VectorAssembler,
)
from pyspark.ml.linalg import Vectors
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession

from zonepulse.models.encoding import (
    CALENDAR_CATEGORIES,
    SCALED_MEASURES,
    LinearEncoding,
)
from zonepulse.models.linear import LinearFits
from zonepulse.operators.frames import create_small_df
from zonepulse.schemas import (
    FLAG_COLUMNS,
    LINEAR_CATEGORICAL_FEATURES,
    MODEL_WEATHER_MEASURES,
    ZONE,
    format_ddl_fields,
)

_INPUT_SCHEMA = f"{ZONE} bigint, week_hour int, month int, {format_ddl_fields(MODEL_WEATHER_MEASURES, 'double')}, {format_ddl_fields(FLAG_COLUMNS, 'int')}"
_FILLED_FLAGS = tuple(f"{flag}_filled" for flag in FLAG_COLUMNS)
_OUTPUT_COLUMNS = ("all_levels_seen", "prediction")

# SQL expressions that derive each categorical feature from the input columns.
_CATEGORY_SQL = {
    "hour_of_day": "week_hour % 24",
    "day_of_week": "week_hour DIV 24",
    "month": "month",
    ZONE: ZONE,
}


@dataclass(frozen=True)
class LinearModel:
    """An imputation, scaling, encoding and regression pipeline. Its `features` vectors match `build_design_matrix`."""

    spark: SparkSession
    pipeline: PipelineModel

    @classmethod
    def from_fit(cls, fits: LinearFits, alpha: float = 0) -> "LinearModel":
        """Build the pipeline for one `alpha`. Like any MLlib model, it holds its coefficients (one per zone) in memory."""
        spark = fits.zone_sums.sparkSession
        effects_df = fits.zone_effects()
        zones, zone_effects = zip(
            *sorted(
                effects_df.filter(effects_df.alpha == alpha)
                .select(ZONE, "zone_effect")
                .collect()
            )
        )
        levels = [
            list(map(str, feature_levels))
            for feature_levels in (
                *map(fits.encoding.levels, CALENDAR_CATEGORIES),
                zones,
            )
        ]
        intercept, *slopes = fits.coefficients[alpha]
        slopes[-len(FLAG_COLUMNS) : -len(FLAG_COLUMNS)] = zone_effects

        level_cols, code_cols, one_hot_cols = (
            [f"{name}_{suffix}" for name in LINEAR_CATEGORICAL_FEATURES]
            for suffix in ("level", "code", "block")
        )
        all_levels_seen_sql = " AND ".join(
            f"{code_col} < {len(labels)}" for code_col, labels in zip(code_cols, levels)
        )
        stages = [
            _build_preprocessor(fits.encoding),
            # Unseen levels get the last code, which the encoder then drops.
            *(
                StringIndexerModel.from_labels(*indexer_args, handleInvalid="keep")
                for indexer_args in zip(levels, level_cols, code_cols)
            ),
            SQLTransformer(
                statement=f"SELECT *, {all_levels_seen_sql} AS all_levels_seen FROM __THIS__"
            ),
            OneHotEncoder(inputCols=code_cols, outputCols=one_hot_cols, dropLast=True),
            VectorAssembler(
                inputCols=[*SCALED_MEASURES, *one_hot_cols, *_FILLED_FLAGS],
                outputCol="features",
            ),
            _build_regression_model(slopes, intercept),
        ]
        return cls(
            spark,
            Pipeline(stages=stages).fit(create_small_df(spark, [], _INPUT_SCHEMA)),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "LinearModel":
        return cls(spark, PipelineModel.load(path))

    def save(self, path: str) -> None:
        self.pipeline.save(path)

    def score(self, df: DataFrame) -> DataFrame:
        """Add the unrounded trip count `prediction` and the `all_levels_seen` flag, without a shuffle."""
        input_df = df.drop(*_OUTPUT_COLUMNS)
        return self.pipeline.transform(input_df).select(
            *input_df.columns, *_OUTPUT_COLUMNS
        )


def _build_preprocessor(encoding: LinearEncoding) -> SQLTransformer:
    """Build the preprocessing stage with the fitted statistics inlined as SQL literals.

    MLlib's built-in stages would use an approximate median and the sample standard deviation.
    """
    stats = encoding.statistics

    def build_impute_sql(name: str) -> str:
        return f"coalesce(nanvl(double({name}), NULL), {stats[name].fill_value!r}D)"

    select_exprs = [
        *(
            f"({build_impute_sql(name)} - {stats[name].center!r}D) / {stats[name].scale!r}D AS {scaled_name}"
            for name, scaled_name in zip(MODEL_WEATHER_MEASURES, SCALED_MEASURES)
        ),
        *(
            f"{build_impute_sql(name)} AS {flag}"
            for name, flag in zip(FLAG_COLUMNS, _FILLED_FLAGS)
        ),
        *(
            f"string(bigint({source_sql})) AS {name}_level"
            for name, source_sql in _CATEGORY_SQL.items()
        ),
    ]
    return SQLTransformer(
        statement=f"SELECT *, {', '.join(select_exprs)} FROM __THIS__"
    )


def _build_regression_model(
    slopes: list[float], intercept: float
) -> LinearRegressionModel:
    """Build the model from exact coefficients, since MLlib's solvers give no unique solution for a singular design."""
    estimator = LinearRegression()
    java_class = "org.apache.spark.ml.regression.LinearRegressionModel"
    return LinearRegressionModel(
        estimator._new_java_obj(
            java_class, estimator.uid, Vectors.dense(slopes), intercept
        )
    )
