"""Shared test helpers for building small tables and comparing results against DuckDB."""

import os
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonepulse.sources import files


def data_folder(name: str) -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def parse_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text)


def arrow_table(schema: str, records) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns omitted from a dict are null."""
    struct = StructType.fromDDL(schema)
    row_dicts = [
        (
            record
            if isinstance(record, dict)
            else dict(zip(struct.names, record, strict=True))
        )
        for record in records
    ]
    return pa.Table.from_pylist(row_dicts, to_arrow_schema(struct))


def table(spark: SparkSession, schema: str, records) -> DataFrame:
    return spark.createDataFrame(
        arrow_table(schema, records), StructType.fromDDL(schema)
    )


def write_parquet_file(path: Path, schema: str, records) -> str:
    """Write records to a single Parquet file and return its path."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, records), path)
    return str(path)


def rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples with nulls first, selecting only `columns` if given."""
    collected = [
        tuple(row) for row in (result.select(*columns) if columns else result).collect()
    ]
    return sorted(
        collected, key=lambda row: [(value is not None, value) for value in row]
    )


def fail_before_commit(version: int):
    """Return a patch that makes a store update fail after writing its rows, just before committing `version`."""
    write_text = files.write_text

    def failing_write_text(spark, path, *args, **kwargs):
        if path.endswith(f"{version:010d}.json"):
            raise InterruptedError
        write_text(spark, path, *args, **kwargs)

    return patch.object(files, "write_text", failing_write_text)


@contextmanager
def sql_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def get_query_plan(result: DataFrame) -> str:
    """Return the formatted `explain` plan directly from the JVM to avoid interleaved output across threads."""
    return result.sparkSession._jvm.PythonSQLUtils.explainString(
        result._jdf.queryExecution(), "formatted"
    )


def assert_scalable(result: DataFrame) -> None:
    plan = get_query_plan(result)
    assert (
        "CartesianProduct" not in plan
        and "NestedLoopJoin" not in plan
        and "BatchEvalPython" not in plan
    )


@contextmanager
def before_every_write(inspect) -> Iterator[None]:
    """Patch DataFrameWriter to call `inspect` on each DataFrame before it is written, from any thread."""

    def with_inspection(write):
        def wrapper(writer, *args, **kwargs):
            inspect(writer._df)
            return write(writer, *args, **kwargs)

        return wrapper

    with ExitStack() as patches:
        for name in ("parquet", "csv", "text", "save"):
            patches.enter_context(
                patch.object(
                    DataFrameWriter,
                    name,
                    with_inspection(getattr(DataFrameWriter, name)),
                )
            )
        yield


def connect_duckdb(folder: str):
    """Open a DuckDB connection with a view per table. Spilling is disabled so runaway queries fail."""
    connection = duckdb.connect()
    connection.execute("SET memory_limit = '6GB'")
    connection.execute("SET temp_directory = ''")
    for path in Path(folder).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{source}'")
    return connection


def assert_same_table(actual: pa.Table, connection, sql: str) -> None:
    """Assert that the schema and rows match the SQL result, ignoring row order and floating-point rounding."""
    connection.register("spark_result", actual)
    connection.execute(f"CREATE OR REPLACE TEMP TABLE expected AS {sql}")
    schemas = [
        connection.sql(f"DESCRIBE {name}").fetchall()
        for name in ("spark_result", "expected")
    ]
    actual_types, expected_types = (
        [column[:2] for column in columns] for columns in schemas
    )
    assert actual_types == expected_types

    order_by = ", ".join(
        f'"{name}"'
        for name, dtype in sorted(
            actual_types, key=lambda column: column[1] == "DOUBLE"
        )
    )
    actual_sorted, expected_sorted = (
        pa.table(connection.sql(f"FROM {name} ORDER BY {order_by}"))
        for name in ("spark_result", "expected")
    )
    assert actual_sorted.num_rows == expected_sorted.num_rows
    for name, dtype in actual_types:
        if dtype == "DOUBLE":
            assert (
                actual_sorted[name].is_null().equals(expected_sorted[name].is_null())
            ), f"Nulls differ in {name}"
            np.testing.assert_allclose(
                actual_sorted[name].to_numpy(),
                expected_sorted[name].to_numpy(),
                1e-9,
                1e-10,
                err_msg=name,
            )
        else:
            assert actual_sorted[name].equals(
                expected_sorted[name]
            ), f"Values differ in {name}"
