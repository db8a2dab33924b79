"""A file-based model registry, with one directory per run id and a copy of the last saved run in `latest`."""

import json
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from zonepulse.models.ensemble import TreeModel
from zonepulse.models.pipeline import LinearModel
from zonepulse.schemas import MODEL_TREES_SCHEMA
from zonepulse.sources import files

# A run id is the timestamp at which the run was saved, e.g. 20240401_060000.
RUN_ID_FORMAT = "%Y%m%d_%H%M%S"
LATEST = "latest"

Model = TreeModel | LinearModel

_TREES, _PIPELINE = "trees.parquet", "pipeline"
_RUN_METADATA_FILE = "run.json"


@dataclass(frozen=True)
class ModelRun:
    """A saved model, with its holdout metrics and the settings it was trained with."""

    path: str
    run_id: str
    metrics: dict
    settings: dict
    model: Model = field(repr=False)


def save_run(
    model: Model,
    metrics: dict,
    registry_path: str,
    run_id: str | None = None,
    settings: dict | None = None,
) -> ModelRun:
    """Save a run and publish it as `latest`. `run_id` defaults to the current UTC time and cannot be reused."""
    run_id = run_id or datetime.now(UTC).strftime(RUN_ID_FORMAT)
    if datetime.strptime(run_id, RUN_ID_FORMAT).strftime(RUN_ID_FORMAT) != run_id:
        raise ValueError(f"A run id has the form YYYYMMDD_HHMMSS, unlike {run_id!r}")
    run = ModelRun(
        files.join(registry_path, run_id), run_id, metrics, settings or {}, model
    )
    _write(run, run.path, replace=False)
    saved_run = load_run(model.spark, run.path)
    _write(saved_run, files.join(registry_path, LATEST), replace=True)
    return saved_run


def _write(run: ModelRun, path: str, replace: bool) -> None:
    spark = run.model.spark
    metadata = {"run_id": run.run_id, "metrics": run.metrics, "settings": run.settings}
    with files.publishing(spark, path, replace) as staging_path:
        run.model.save(
            files.join(
                staging_path, _TREES if isinstance(run.model, TreeModel) else _PIPELINE
            )
        )
        files.write_text(
            spark,
            files.join(staging_path, _RUN_METADATA_FILE),
            json.dumps(metadata, indent=2),
        )


def load_run(spark: SparkSession, path: str) -> ModelRun:
    """Load a run from a directory, raising an error if it does not exist."""
    metadata = json.loads(
        files.read_text(
            spark, files.join(files.require_path(spark, path), _RUN_METADATA_FILE)
        )
    )
    return ModelRun(path, **metadata, model=load_model(spark, path))


def set_serving_model(spark: SparkSession, pointer_path: str, model_path: str) -> None:
    """Atomically update the `.json` pointer file that specifies which model to serve."""
    files.write_text(
        spark,
        pointer_path,
        json.dumps({"model": files.require_path(spark, model_path)}),
    )


def get_serving_model_path(spark: SparkSession, pointer_path: str) -> str:
    return json.loads(files.read_text(spark, pointer_path))["model"]


def load_model(spark: SparkSession, path: str) -> Model:
    """Load a model from a run directory, a standalone Parquet table of trees, or a `.json` pointer file."""
    if path.endswith(".json"):
        path = get_serving_model_path(spark, path)
    if files.exists(spark, files.join(path, _PIPELINE)):
        return LinearModel.load(spark, files.join(path, _PIPELINE))
    trees_path = files.join(files.require_path(spark, path), _TREES)
    return TreeModel(
        spark.read.schema(MODEL_TREES_SCHEMA).parquet(
            trees_path if files.exists(spark, trees_path) else path
        )
    )
