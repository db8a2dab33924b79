"""Helpers for running NumPy and Arrow code on DataFrames, in slices small enough to bound memory usage."""

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from zonepulse.llm.tables import unique_column_name
from zonepulse.llm.text import sizes_to_offsets

# Maps column names to Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, object]

SLICE_BYTES = 2**19
SLICE_ROWS = 1024

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python workers to 2 MiB, unless the session already sets a limit.

    A default 64 MiB batch is copied several times off-heap, which would use most of an executor's memory overhead.
    DataFrames are evaluated lazily, so the setting cannot be restored afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "2m")


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def to_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from the columns named in `schema`, cast to its types."""

    def to_typed_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_typed_array(columns[field.name], field.type) for field in schema], schema
    )


def records_to_columns(records: list[tuple], *names: str) -> Columns:
    """Transpose a possibly empty list of tuples into named columns."""
    return {
        name: [record[index] for record in records] for index, name in enumerate(names)
    }


def take(batch: pa.RecordBatch, indices, *names: str) -> Columns:
    """Return the named columns at the given row indices."""
    indices = pa.array(indices, pa.int64())
    return {name: batch[name].take(indices) for name in names}


def to_single_batch(table: pa.Table) -> pa.RecordBatch:
    return pa.record_batch(
        [column.combine_chunks() for column in table.columns], table.schema
    )


def iter_text_slices(
    batch: pa.RecordBatch, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield consecutive slices with at most `max_bytes` of `text`. A longer text is yielded intact as its own slice."""
    offsets = sizes_to_offsets(pc.binary_length(batch["text"]).fill_null(0))
    start = 0
    while start < batch.num_rows:
        rows_within_limit = (
            np.searchsorted(offsets, offsets[start] + max_bytes, "right") - 1 - start
        )
        n_rows = int(np.clip(rows_within_limit, 1, SLICE_ROWS))
        yield batch.slice(start, n_rows)
        start += n_rows


def map_texts(
    df: DataFrame,
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to each slice of a DataFrame with a `text` column. It may return any number of rows."""
    use_small_batches(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_text_slices(batch, max_bytes):
                yield to_batch(kernel(batch_slice), output_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: list[str],
    kernel: Callable[[pa.RecordBatch], Columns],
    schema: str,
) -> DataFrame:
    """Map each group to any number of rows with `kernel`. The caller must choose keys that bound the group size."""
    output_schema = arrow_schema(schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            [to_batch(kernel(to_single_batch(group)), output_schema)]
        )

    return df.groupBy(*keys).applyInArrow(process_group, schema)


def annotate(
    docs: DataFrame, kernel: Callable[..., Columns], schema: str, *extra_cols: str
) -> DataFrame:
    """Add the columns that `kernel(texts, *extra_cols)` computes for each row, overwriting any with the same names."""
    use_small_batches(docs.sparkSession)
    output_schema = arrow_schema(schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        slices = iter_text_slices(pa.record_batch(list(columns), ["text", *extra_cols]))
        chunks = [
            to_batch(kernel(*batch_slice.columns), output_schema).to_struct_array()
            for batch_slice in slices
        ]
        return pa.chunked_array(chunks, pa.struct(output_schema)).combine_chunks()

    # Mark the UDF nondeterministic so Spark does not evaluate it a second time for a filter on its result.
    kernel_udf = F.arrow_udf(process_batch, schema).asNondeterministic()
    struct_col = unique_column_name(docs, "fields")
    annotated_df = docs.withColumn(
        struct_col, kernel_udf(F.col("text").cast("string"), *extra_cols)
    )
    return annotated_df.withColumns(
        {name: F.col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)


class _SelfContainedPickle:
    """Unpickles as the wrapped object, even where this package is not installed."""

    def __init__(self, value):
        self.value = value

    def __reduce__(self):
        return cloudpickle.loads, (cloudpickle.dumps(self.value),)


def broadcast_model(spark: SparkSession, model) -> Broadcast:
    """Broadcast an object whose size does not depend on the data."""
    return spark.sparkContext.broadcast(_SelfContainedPickle(model))
