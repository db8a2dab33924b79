"""Shared streaming utilities: file sources and exactly-once micro-batch writes to a store.

Job state lives in the stored tables. There is no watermark, so late data is always processed and an
erroneous future timestamp cannot cause other rows to be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from zonepulse.sources import files
from zonepulse.sources.store import TableStore, Transaction

_LAST_BATCH_ID_KEY = "last_stream_batch"

# By default, Spark ignores incoming files with a modification time over a week old.
_MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Arrivals:
    """Streaming source for a directory of Parquet files, with an optional limit on files per micro-batch."""

    folder: str
    files_per_batch: int | None = None

    def stream(self, spark: SparkSession, schema: str) -> DataFrame:
        rate_limit_options = (
            {"maxFilesPerTrigger": self.files_per_batch} if self.files_per_batch else {}
        )
        return (
            spark.readStream.schema(schema)
            .options(maxFileAge=_MAX_FILE_AGE, **rate_limit_options)
            .parquet(self.folder)
        )


def start_store_stream(
    store: TableStore,
    stream_df: DataFrame,
    process_batch: Callable[[Transaction, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that calls `process_batch` on each micro-batch.

    `every` sets the trigger interval. If omitted, the query processes all available files and stops.

    The batch ID is committed atomically with the batch's changes, so a batch replayed after a restart is
    skipped if already committed and processed in full otherwise. The checkpoint is kept inside the
    store, so the two are always moved or restored together.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        with store.update() as txn:
            if batch_id > txn.marks.get(_LAST_BATCH_ID_KEY, -1):
                process_batch(txn, batch_df)
                txn.marks[_LAST_BATCH_ID_KEY] = batch_id

    writer = stream_df.writeStream.foreachBatch(process_batch_once)
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=files.join(store.root, "stream_checkpoint"))
