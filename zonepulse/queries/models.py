"""Queries that train, score and explain tree models. `max_trees` caps the number of trees in a preset."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.models import attributions
from zonepulse.models.registry import save_run
from zonepulse.operators import calibration, evaluation
from zonepulse.operators.baselines import holdout_rows
from zonepulse.operators.frames import sample_rows, create_small_df
from zonepulse.plans import explaining, promotion, training
from zonepulse.queries.dataset import Dataset, DatasetSource
from zonepulse.schemas import ZONE_HOUR_KEYS


def _train_and_predict(data: Dataset, preset: str, max_trees: int | None) -> DataFrame:
    trained = training.train_model(
        data.spark, data.features_path, data.output("models"), preset, max_trees
    )
    n_trees = F.lit(trained.metrics["n_trees"]).alias("n_trees")
    return trained.predictions.select(
        *ZONE_HOUR_KEYS, "trip_count", "prediction", n_trees
    )


def _compute_attributions(data: Dataset, model: str | None = None) -> DataFrame:
    output_path = data.output("attributions.parquet")
    return training.explain_model(
        data.spark, data.features_path, model or data.path("model_trees"), output_path
    )


def train_boosted_primary(
    spark: SparkSession, folder: DatasetSource, max_trees: int | None = None
) -> DataFrame:
    """Train and save the production model, and return its holdout predictions."""
    return _train_and_predict(Dataset(spark, folder), "primary", max_trees)


def train_boosted_challenger(
    spark: SparkSession, folder: DatasetSource, max_trees: int | None = None
) -> DataFrame:
    """Train and save the challenger model, and return its holdout predictions."""
    return _train_and_predict(Dataset(spark, folder), "challenger", max_trees)


def continue_boosted_training(
    spark: SparkSession, folder: DatasetSource, max_trees: int | None = None
) -> DataFrame:
    """Continue training the saved model on the current history and return the additional boosting rounds."""
    data = Dataset(spark, folder)
    model_path = data.path("model_trees")
    return training.continue_training(
        spark, model_path, data.features_path, data.output("models"), max_trees
    )


def tune_boosted_model(
    spark: SparkSession, folder: DatasetSource, max_trees: int | None = None
) -> DataFrame:
    """Return the production model's holdout error over a grid of two leaf sizes and two sampling rates."""
    data = Dataset(spark, folder)
    return training.tune_model(
        spark, data.features_path, data.output("models"), max_trees=max_trees
    )


def feature_ablation(
    spark: SparkSession, folder: DatasetSource, max_trees: int | None = None
) -> DataFrame:
    """Measure the effect of removing the baseline feature or the weather features from the production model."""
    return training.ablate_features(
        spark, Dataset(spark, folder).features_path, max_trees=max_trees
    )


def explain_trained_model(
    spark: SparkSession, folder: DatasetSource, max_trees: int | None = None
) -> DataFrame:
    """Train, save and reload the production model, and return its holdout attributions."""
    data = Dataset(spark, folder)
    trained = training.train_model(
        spark, data.features_path, data.output("models"), "primary", max_trees
    )
    return attributions.explode_attributions(
        _compute_attributions(data, trained.run.path), "base_value", "log_prediction"
    )


def score_holdout(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Score every zone-hour of the last 28 days with the saved model."""
    data = Dataset(spark, folder)
    return data.model.score(data.tree_holdout).select(
        *ZONE_HOUR_KEYS, "trip_count", "log_prediction", "prediction"
    )


def early_stopping_curve(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the saved model's holdout error per boosting round, with the best round for early stopping."""
    data = Dataset(spark, folder)
    return data.model.error_curve(data.tree_holdout)


def error_by_segment(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the saved model's holdout error by time of day, weekday, rain, zone and demand tier."""
    data = Dataset(spark, folder)
    return evaluation.error_by_segment(data.model.score(data.tree_holdout))


def interval_coverage(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return per-zone coverage over the last 14 days of 80% intervals calibrated on earlier holdout residuals."""
    data = Dataset(spark, folder)
    return calibration.interval_coverage(data.model.score(data.tree_holdout))


def recent_error_correction(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Evaluate per-zone bias correction of two-day-ahead forecasts using the saved model's last week of residuals."""
    data = Dataset(spark, folder)
    return calibration.evaluate_bias_correction(data.model.score(data.tree_holdout))


def compare_forecasters(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Evaluate the baselines and the saved model on the same holdout rows."""
    data = Dataset(spark, folder)
    return training.compare_model(
        spark, data.features_path, data.path("model_trees"), data.output("scores.csv")
    )


def sample_holdout_rows(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return a deterministic uniform sample of 5,000 holdout rows, small enough to plot."""
    holdout = holdout_rows(Dataset(spark, folder).split_counts)
    return sample_rows(holdout.select(*ZONE_HOUR_KEYS, "trip_count"), ZONE_HOUR_KEYS)


def explain_model(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the attributions of the saved model's 13 features for every holdout prediction."""
    return attributions.explode_attributions(
        _compute_attributions(Dataset(spark, folder)), "base_value"
    )


def shap_importance(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Rank the saved model's features by mean absolute SHAP value."""
    data = Dataset(spark, folder)
    return attributions.feature_importance(data.model.attribute(data.tree_holdout))


def top_contributions(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return the ten largest feature contributions to each holdout prediction, for a waterfall plot."""
    data = Dataset(spark, folder)
    return attributions.top_contributions(data.model.attribute(data.tree_holdout))


def shap_distribution(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return each feature's values and SHAP values across the holdout, with its importance rank."""
    return attributions.attribution_distribution(
        _compute_attributions(Dataset(spark, folder))
    )


def shap_dependence(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Return SHAP dependence data for precipitation and the feature it interacts with most strongly."""
    return attributions.feature_dependence(
        _compute_attributions(Dataset(spark, folder))
    )


def shap_interaction_ranking(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """For each feature of the saved model, rank the other features by estimated interaction strength."""
    return attributions.rank_interactions(_compute_attributions(Dataset(spark, folder)))


def explanation_report(spark: SparkSession, folder: DatasetSource) -> DataFrame:
    """Report each feature's importance, top interaction and contribution to one prediction from saved attributions."""
    data = Dataset(spark, folder)
    shap_path = data.output("attributions.parquet")
    training.explain_model(
        spark,
        data.features_path,
        save_run(data.model, {}, data.output("models")).path,
        shap_path,
    )
    return explaining.write_report(spark, shap_path, data.output("report"))


def promote_model(
    spark: SparkSession, folder: DatasetSource, max_trees: int | None = None
) -> DataFrame:
    """Train a production model, promote it if it beats the incumbent and the baseline, and return the decision."""
    data = Dataset(spark, folder)
    incumbent_path = data.path("model_trees")
    decision = promotion.train_and_promote(
        spark, data.features_path, data.output("models"), incumbent_path, max_trees
    )
    return create_small_df(spark, [decision], promotion.DECISION_SCHEMA)
