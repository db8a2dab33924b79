"""Jobs that fit, compare and explain models on the stored feature table."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.demand import log_target
from zonepulse.functions.metrics import relative_mae, scores
from zonepulse.models.boosting import (
    PRESETS,
    PRIMARY,
    UPDATE,
    BoostingSettings,
    TreeTrainer,
)
from zonepulse.models.ensemble import TreeModel
from zonepulse.models.linear import fit_linear
from zonepulse.models.pipeline import LinearModel
from zonepulse.models.registry import ModelRun, load_model, save_run
from zonepulse.operators.baselines import holdout_rows, temporal_split, training_rows
from zonepulse.operators.evaluation import compare_forecasters
from zonepulse.operators.features import build_tree_features
from zonepulse.operators.frames import sample_rows, create_small_df
from zonepulse.schemas import (
    BASELINE_MEAN,
    HOLDOUT_DAYS,
    MODEL_WEATHER_MEASURES,
    ZONE_HOUR_KEYS,
)
from zonepulse.session import map_concurrently, eager_shuffle_cleanup
from zonepulse.sources import files
from zonepulse.sources.history import read_hourly_tables
from zonepulse.sources.scores import write_model_scores
from zonepulse.sources.scratch import materialize
from zonepulse.sources.tables import read_parquet, write_parquet

WEATHER_FEATURES = (*MODEL_WEATHER_MEASURES, "is_rain")

# Features dropped in each variant of the ablation study.
ABLATIONS = {"no_baseline": (BASELINE_MEAN,), "no_weather": WEATHER_FEATURES}

_CONCURRENT_FITS = 4


@dataclass(frozen=True)
class Backtest:
    """Backtest result: holdout rows with a `prediction` column, their metrics and the saved run, if any."""

    metrics: dict
    predictions: DataFrame = field(repr=False)
    run: ModelRun | None = None


def split_features(
    spark: SparkSession, features: files.InputPaths, holdout_days: int
) -> DataFrame:
    return temporal_split(read_hourly_tables(spark, features), holdout_days)


def create_tree_trainer(split_df: DataFrame, registry: str | None) -> TreeTrainer:
    """Create a trainer that checkpoints completed rounds to `<registry>/fits`, so an interrupted job can resume.

    The baseline feature is fitted unless the input already has that column.
    """
    features_df = (
        split_df if BASELINE_MEAN in split_df.columns else build_tree_features(split_df)
    )
    checkpoint_folder = registry and files.join(registry, "fits")
    return TreeTrainer(
        features_df.withColumn("log_count", log_target("trip_count")), checkpoint_folder
    )


def holdout_metrics(model: TreeModel, holdout_df: DataFrame) -> dict:
    """Return `n_trees`, `n_scored`, `mae` and `smape` for a tree model on the holdout set."""
    return {"n_trees": model.n_trees} | model.score(holdout_df).agg(
        *scores()
    ).first().asDict()


def backtest_linear(
    spark: SparkSession,
    features: files.InputPaths,
    alpha: float = 0,
    holdout_days: int = HOLDOUT_DAYS,
) -> Backtest:
    """Fit the linear model with regularization strength `alpha` (0 for OLS), and score the holdout set."""
    split_df = split_features(spark, features, holdout_days)
    scored_df = fit_linear(training_rows(split_df), [alpha]).predict(
        holdout_rows(split_df)
    )
    predictions_df = materialize(
        scored_df.select(
            *ZONE_HOUR_KEYS, "trip_count", "all_levels_seen", "prediction"
        ),
        "linear",
    )
    metrics = predictions_df.agg(
        *scores(), F.avg("trip_count").alias("mean_count"), relative_mae()
    ).first()
    return Backtest(metrics.asDict(), predictions_df)


def train_linear(
    spark: SparkSession,
    features: files.InputPaths,
    registry: str,
    alpha: float = 0,
    holdout_days: int = HOLDOUT_DAYS,
    run_id: str | None = None,
) -> Backtest:
    """Fit the linear model, and save it with its preprocessing and metrics as one run in `<registry>/linear`."""
    split_df = split_features(spark, features, holdout_days)
    model = LinearModel.from_fit(fit_linear(training_rows(split_df), [alpha]), alpha)
    holdout_df = holdout_rows(split_df)
    metrics = model.score(holdout_df).agg(*scores()).first().asDict()
    run = save_run(
        model, metrics, files.join(registry, "linear"), run_id, {"alpha": alpha}
    )
    return Backtest(metrics, run.model.score(holdout_df), run)


def score_rows(
    spark: SparkSession, model: str, inputs: files.InputPaths, out: str
) -> DataFrame:
    """Score a table of input features with a saved model and write the predictions. No training data is needed."""
    return write_parquet(
        load_model(spark, model).score(read_parquet(spark, inputs)), out
    )


def train_model(
    spark: SparkSession,
    features: files.InputPaths,
    registry: str,
    preset: str = "primary",
    max_trees: int | None = None,
    holdout_days: int = HOLDOUT_DAYS,
    run_id: str | None = None,
) -> Backtest:
    """Train the `primary` or the `challenger` model, and save it with its metrics in `<registry>/<preset>`.

    The returned predictions come from the model reloaded from the registry.
    """
    settings = PRESETS[preset].with_budget(max_trees)
    trainer = create_tree_trainer(
        split_features(spark, features, holdout_days), registry
    )
    model = trainer.fit(settings).model
    metrics = holdout_metrics(model, trainer.holdout)
    run = save_run(
        model, metrics, files.join(registry, preset), run_id, asdict(settings)
    )
    return Backtest(metrics, run.model.score(trainer.holdout), run)


def continue_training(
    spark: SparkSession,
    model: str,
    features: files.InputPaths,
    registry: str,
    max_trees: int | None = None,
    holdout_days: int = HOLDOUT_DAYS,
    run_id: str | None = None,
) -> DataFrame:
    """Add trees to a saved model until early stopping, and save it as a new run in `<registry>/continued`.

    The original model is unchanged. Returns each boosting round's tree and errors, with round 0 as the original model.
    The new run is truncated at the `is_best` round, so no trees are added if none improves the holdout error.
    """
    settings = UPDATE.with_budget(max_trees)
    initial_model = load_model(spark, model)
    trainer = create_tree_trainer(
        split_features(spark, features, holdout_days), registry
    )
    fit_result = trainer.fit(settings, initial_model)
    metrics = holdout_metrics(fit_result.model, trainer.holdout) | {
        "n_added": fit_result.best_round
    }
    save_run(
        fit_result.model,
        metrics,
        files.join(registry, "continued"),
        run_id,
        asdict(settings) | {"started_from": model},
    )
    return fit_result.rounds.withColumn(
        "is_best", F.col("n_added") == fit_result.best_round
    )


def learn_outage_effect(
    spark: SparkSession,
    features: files.InputPaths,
    registry: str,
    max_trees: int | None = None,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Train and save the primary model, and measure how outages (hours with no station data) affect its predictions.

    Returns each holdout `prediction` with a `filled_prediction`, for which missing weather features are imputed with
    the training median. Exact medians are cheap because weather cardinality is bounded by the number of hours.
    """
    backtest = train_model(
        spark, features, registry, "primary", max_trees, holdout_days
    )
    medians = (
        training_rows(split_features(spark, features, holdout_days))
        .agg(*map(F.median, WEATHER_FEATURES))
        .first()
    )
    imputed_cols = {
        name: F.coalesce(name, F.lit(median or 0.0))
        for name, median in zip(WEATHER_FEATURES, medians)
    }
    imputed_df = backtest.predictions.withColumns(
        {"is_outage": F.isnull("is_rain"), "as_is": F.col("prediction")} | imputed_cols
    )
    prediction_cols = F.col("as_is").alias("prediction"), F.col("prediction").alias(
        "filled_prediction"
    )
    return backtest.run.model.score(imputed_df).select(
        *ZONE_HOUR_KEYS, "is_outage", "trip_count", *prediction_cols
    )


def _fit_trials_concurrently(
    trainer: TreeTrainer, trials: Sequence[BoostingSettings]
) -> list[tuple[TreeModel, dict]]:
    """Fit trials concurrently, since a single fit only uses the cluster in bursts."""

    def fit_trial(settings: BoostingSettings) -> tuple[TreeModel, dict]:
        model = trainer.fit(settings).model
        return model, holdout_metrics(model, trainer.holdout)

    # The fits share one session, so the first to finish must not reset the shuffle cleanup config for the others.
    with eager_shuffle_cleanup(trainer.train.sparkSession):
        return map_concurrently(
            trainer.train.sparkSession, fit_trial, trials, _CONCURRENT_FITS
        )


def tune_model(
    spark: SparkSession,
    features: files.InputPaths,
    registry: str,
    leaf_sizes: Sequence[int] = (20, 150),
    sampling_pcts: Sequence[int] = (70, 100),
    max_trees: int | None = None,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Grid search the primary model's leaf size and sampling rate, and save the best model in `<registry>/tuned`.

    Selects the lowest holdout MAE. Ties go to the more regularized setting: larger leaves, then a lower sampling rate.
    """
    trainer = create_tree_trainer(
        split_features(spark, features, holdout_days), registry
    )
    param_grid = list(
        product(sorted(set(leaf_sizes), reverse=True), sorted(set(sampling_pcts)))
    )
    base_settings = PRIMARY.with_budget(max_trees)
    trials = [
        replace(base_settings, min_leaf_rows=leaf_rows, sampling=pct / 100)
        for leaf_rows, pct in param_grid
    ]
    models, metrics = zip(*_fit_trials_concurrently(trainer, trials))
    best_idx = min(
        range(len(param_grid)), key=lambda trial_idx: metrics[trial_idx]["mae"]
    )
    save_run(
        models[best_idx],
        metrics[best_idx],
        files.join(registry, "tuned"),
        settings=asdict(trials[best_idx]),
    )
    results = [
        {
            "min_leaf_rows": leaf_rows,
            "sampling_pct": pct,
            "n_train": trainer.n_train,
            "is_best": trial_idx == best_idx,
        }
        | metrics[trial_idx]
        for trial_idx, (leaf_rows, pct) in enumerate(param_grid)
    ]
    schema = """min_leaf_rows int, sampling_pct int, n_train bigint, n_scored bigint, mae double, smape double,
        is_best boolean"""
    return create_small_df(spark, results, schema)


def ablate_features(
    spark: SparkSession,
    features: files.InputPaths,
    ablations: Mapping[str, Sequence[str]] = ABLATIONS,
    max_trees: int | None = None,
    holdout_days: int = HOLDOUT_DAYS,
    registry: str | None = None,
) -> DataFrame:
    """Train the primary model with all features (`full`) and without each feature group, and compare holdout errors.

    No run is saved. `registry` is only used for checkpoints, so interrupted fits can resume.
    """
    trainer = create_tree_trainer(
        split_features(spark, features, holdout_days), registry
    )
    base_settings = PRIMARY.with_budget(max_trees)
    trials = {"full": base_settings} | {
        variant: replace(
            base_settings,
            features=tuple(
                name for name in base_settings.features if name not in dropped_features
            ),
        )
        for variant, dropped_features in ablations.items()
    }
    _, metrics = zip(*_fit_trials_concurrently(trainer, list(trials.values())))
    results = [
        {
            "variant": variant,
            "n_features": len(trial.features),
            "mae_change": trial_metrics["mae"] - metrics[0]["mae"],
        }
        | trial_metrics
        for (variant, trial), trial_metrics in zip(trials.items(), metrics)
    ]
    schema = "variant string, n_features int, n_scored bigint, mae double, smape double, mae_change double"
    return create_small_df(spark, results, schema)


def explain_model(
    spark: SparkSession,
    features: files.InputPaths,
    model: str,
    out: str,
    sample_size: int | None = None,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Write a saved model's feature attributions for every holdout row, or for a sample to use in charts.

    The table has one row per zone-hour and is the input to the reports in `zonepulse.models.attributions`.
    """
    loaded_model = load_model(spark, model)
    holdout_df = holdout_rows(
        build_tree_features(split_features(spark, features, holdout_days))
    )
    if sample_size is not None:
        holdout_df = sample_rows(holdout_df, ZONE_HOUR_KEYS, sample_size)
    log_prediction = F.aggregate(
        "attributions.phi", "base_value", lambda acc, phi: acc + phi
    )
    attributions_df = loaded_model.attribute(holdout_df).withColumn(
        "log_prediction", log_prediction
    )
    return write_parquet(
        attributions_df.select(
            *ZONE_HOUR_KEYS, "base_value", "log_prediction", "attributions"
        ),
        out,
    )


def compare_model(
    spark: SparkSession,
    features: files.InputPaths,
    model: str,
    out: str,
    holdout_days: int = HOLDOUT_DAYS,
) -> DataFrame:
    """Benchmark a saved model against the baselines on the same holdout rows, and write the CSV score table."""
    loaded_model = load_model(spark, model)
    split_df = split_features(spark, features, holdout_days)
    scores_df = materialize(
        compare_forecasters(
            split_df, loaded_model.score(holdout_rows(build_tree_features(split_df)))
        ),
        "scores",
    )
    write_model_scores(scores_df, out)
    return scores_df
