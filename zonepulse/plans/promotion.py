"""Train a candidate model and promote it to production only if it outperforms the incumbent and the baseline."""

import json
from dataclasses import asdict

from pyspark.sql import SparkSession

from zonepulse.functions.metrics import mae
from zonepulse.models.boosting import PRIMARY
from zonepulse.models.registry import (
    load_model,
    get_serving_model_path,
    set_serving_model,
    save_run,
)
from zonepulse.plans.training import (
    holdout_metrics,
    split_features,
    create_tree_trainer,
)
from zonepulse.schemas import BASELINE_MEAN, HOLDOUT_DAYS
from zonepulse.sources import files

# Registry file that points to the serving model. Forecast jobs use it as their model path.
SERVING_POINTER_FILE = "serving.json"

DECISION_SCHEMA = """n_scored bigint, baseline_mae double, incumbent_mae double, candidate_mae double, n_trees int,
    n_rounds int, promoted boolean, serving_mae double"""


def train_and_promote(
    spark: SparkSession,
    features: files.InputPaths,
    registry: str,
    incumbent: str | None = None,
    max_trees: int | None = None,
    holdout_days: int = HOLDOUT_DAYS,
    run_id: str | None = None,
) -> dict:
    """Train the primary model, and promote it if its holdout MAE is below the serving model's and the baseline's.

    If the registry has no serving model yet, it is initialized with `incumbent`. The candidate is always saved, and
    `decisions/<run id>.json` records the scores, the previous model and the holdout error after each boosting round.
    Promotion is the last write and only replaces the pointer file, so an interrupted run still leaves a serving model.
    """
    pointer_path = files.join(registry, SERVING_POINTER_FILE)
    if incumbent is not None and not files.exists(spark, pointer_path):
        set_serving_model(spark, pointer_path, incumbent)
    incumbent = get_serving_model_path(spark, pointer_path)

    settings = PRIMARY.with_budget(max_trees)
    trainer = create_tree_trainer(
        split_features(spark, features, holdout_days), registry
    )
    fit_result = trainer.fit(settings)
    model = fit_result.model
    holdout_errors = [error.holdout_l1 for error in fit_result.errors[1:]]
    metrics = holdout_metrics(model, trainer.holdout)
    run = save_run(
        model, metrics, files.join(registry, "primary"), run_id, asdict(settings)
    )

    def compute_holdout_mae(model_path: str) -> float:
        return holdout_metrics(load_model(spark, model_path), trainer.holdout)["mae"]

    scores = {
        "baseline_mae": trainer.holdout.agg(mae(predicted=BASELINE_MEAN)).first()[0],
        "incumbent_mae": compute_holdout_mae(incumbent),
        "candidate_mae": compute_holdout_mae(run.path),
    }
    promoted = scores["candidate_mae"] < min(
        scores["baseline_mae"], scores["incumbent_mae"]
    )
    run_stats = {
        "n_scored": metrics["n_scored"],
        "n_trees": model.n_trees,
        "n_rounds": len(holdout_errors),
    }
    decision = (
        scores
        | run_stats
        | {"promoted": promoted, "incumbent": incumbent, "candidate": run.path}
    )
    decision_json = json.dumps(
        decision | {"holdout_log_errors": holdout_errors}, indent=2
    )
    files.write_text(
        spark, files.join(registry, "decisions", f"{run.run_id}.json"), decision_json
    )
    if promoted:
        set_serving_model(spark, pointer_path, run.path)
    return decision | {"serving_mae": compute_holdout_mae(pointer_path)}
