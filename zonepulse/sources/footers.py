"""Group Parquet inputs by schema, reading their footers on the executors."""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from hashlib import sha256
from urllib.parse import quote

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from zonepulse.session import map_concurrently
from zonepulse.sources import files


def group_by_schema(
    spark: SparkSession, paths: Sequence[str]
) -> dict[StructType, list[str]]:
    """Group paths by schema, using one job for all footers and one per distinct fingerprint, regardless of file count.

    Falls back to Spark's schema inference for inputs that PyArrow cannot open, such as partitioned tables or paths
    on a file system that only Hadoop supports.
    """
    fingerprints = _get_schema_fingerprints(spark, paths) if len(paths) > 1 else {}
    paths_by_fingerprint = defaultdict(list)
    for path in paths:
        paths_by_fingerprint[fingerprints.get(path) or path].append(path)
    schemas = map_concurrently(
        spark,
        lambda group: spark.read.parquet(group[0]).schema,
        paths_by_fingerprint.values(),
    )
    paths_by_schema = defaultdict(list)
    for schema, group in zip(schemas, paths_by_fingerprint.values()):
        paths_by_schema[schema] += group
    return paths_by_schema


def _get_schema_fingerprints(
    spark: SparkSession, paths: Sequence[str]
) -> dict[str, str | None]:
    """Map each path to a hash of the schema metadata in its footer, or to None if the footer cannot be read."""

    def compute_fingerprint(path: str) -> str | None:
        try:
            filesystem, fs_path = fs.FileSystem.from_uri(
                quote(path, ":/@").replace("s3a://", "s3://", 1)
            )
            if not filesystem.get_file_info(fs_path).is_file:
                parts = filesystem.get_file_info(fs.FileSelector(fs_path))
                fs_path = min(
                    part.path
                    for part in parts
                    if not part.base_name.startswith(("_", "."))
                )
            footer = pq.read_metadata(fs_path, filesystem=filesystem)
        except (OSError, ValueError, pa.ArrowException):
            return None
        spark_schema = (footer.metadata or {}).get(
            b"org.apache.spark.sql.parquet.row.metadata"
        )
        return sha256(repr([spark_schema, *footer.schema]).encode()).hexdigest()

    def fingerprint_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fingerprints = pa.array(
                map(compute_fingerprint, batch["uri"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"path": batch["path"], "layout": fingerprints})

    paths_table = pa.table(
        {"path": paths, "uri": [files.qualify_path(spark, path) for path in paths]}
    )
    return dict(
        spark.createDataFrame(paths_table)
        .mapInArrow(fingerprint_batches, "path string, layout string")
        .collect()
    )
