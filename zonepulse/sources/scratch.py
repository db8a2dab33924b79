"""Intermediate tables, kept in the shared folder that `spark.checkpoint.dir` names."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from zonepulse.sources import files


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, which is also used for MLlib checkpoints.

    Only local sessions may omit `spark.checkpoint.dir`; they fall back to their own temporary directory.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        temp_dir = files.TempDirectory(
            spark, f"file:{tempfile.gettempdir()}", "zonepulse"
        )
        temp_dir.remove_on_exit()
        shared_dir = temp_dir.path
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path ending in `name`, inside a new directory that is deleted when the application exits."""
    temp_dir = files.TempDirectory(spark, get_shared_dir(spark), "scratch")
    temp_dir.remove_on_exit()
    return files.join(temp_dir.path, name)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write a DataFrame to temporary Parquet and read it back, so it can be reused without recomputation.

    Unlike a cache, the written table survives executor loss and gives Spark accurate size statistics
    for deciding whether to broadcast it.
    """
    spark = df.sparkSession
    path = create_scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
