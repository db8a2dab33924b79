"""Approximate nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008)."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import nested_literal
from zonepulse.llm.routing import Cells, order_by_nearest_neighbor
from zonepulse.llm.tables import explode_salts, keep, hash_salt, salt_bucket_count
from zonepulse.llm.tasks import (
    Columns,
    arrow_schema,
    broadcast_model,
    to_single_batch,
    to_batch,
)
from zonepulse.llm.text import to_list_array, find_run_starts
from zonepulse.operators.frames import sample_rows

_NEIGHBOURS_SCHEMA = "query_id bigint, vec_id bigint, score double"
_ROWS_PER_BATCH = 256
_CALIBRATION_ROWS = 128
_MIN_CANDIDATES_PER_NEIGHBOUR = 10


@dataclass(frozen=True)
class PermutationIndex:
    """Index of each vector's `depth` nearest pivots, in order. Similar pivot rankings indicate similar vectors.

    Each vector is stored in one shard of its nearest pivot's cell.
    """

    entries: DataFrame = field(repr=False)
    pivots: Broadcast = field(repr=False)
    cells: Cells = field(repr=False)
    dimensions: int
    depth: int

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        rerank_share: float = 0.125,
        block_rows: int = 32_768,
        coverage: float = 0.99,
        trial_queries: int = 256,
    ) -> DataFrame:
        """Return each query's approximate top `k`: `query_id`, `rank` (1-based), `vec_id` and `score` (inner product).

        A query probes only the cells of its nearest pivots. The probe budget is first calibrated on a sample of
        `trial_queries` queries to include the fraction `coverage` of their true neighbours. In each probed shard, the
        pivots' inverted files give every vector's footrule distance to the query. The nearest `rerank_share` of the
        shard, but at least ten times `k` vectors, are then scored exactly in double precision. The search is exact when
        `coverage` and `rerank_share` are both 1. A shard is shuffled once, unless its queries have to be split into
        blocks of about `block_rows`.

        Ties go to the smaller `vec_id`, and a query's own id is excluded. Queries are filtered as in `build_index`.
        Duplicate query or vector ids are deduplicated, keeping the best score. If there are fewer than `k`
        candidates, all are returned.
        """
        encoded_queries = keep(
            _with_permutations(
                _filter_valid_vectors(queries), self.pivots, self.dimensions, self.depth
            )
        )
        routed = self._routed(
            encoded_queries, self._reach(encoded_queries, k, coverage, trial_queries)
        )
        block_counts = keep(
            routed.groupBy("shard").agg(
                salt_bucket_count(F.count("*"), block_rows).alias("n_blocks")
            )
        )
        entries = self.entries.withColumn("shard", self._home_shard()).join(
            block_counts, "shard"
        )
        entries = entries.withColumn("block", explode_salts(F.col("n_blocks"))).drop(
            "n_blocks"
        )
        salted_queries = (
            routed.join(block_counts, "shard")
            .withColumn("block", hash_salt("n_blocks", "vec_id"))
            .drop("n_blocks")
        )
        schema = arrow_schema(_NEIGHBOURS_SCHEMA)
        search = partial(
            _search_shard,
            n_pivots=len(self.pivots.value),
            k=k,
            rerank_share=rerank_share,
        )

        def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
            results = (
                search(to_single_batch(shard.sort_by("vec_id")), to_single_batch(block))
                if shard and block
                else ()
            )
            return pa.Table.from_batches(
                [to_batch(columns, schema) for columns in results], schema
            )

        hits = (
            entries.groupBy("shard", "block")
            .cogroup(salted_queries.groupBy("shard", "block"))
            .applyInArrow(search_block, _NEIGHBOURS_SCHEMA)
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        best_scores = (
            hits.repartition("query_id")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
        )
        return best_scores.select(
            "query_id", rank.alias("rank"), "vec_id", "score"
        ).filter(F.col("rank") <= k)

    def _home_shard(self) -> Column:
        pivot_cells = self.cells.of_pivots(np.arange(len(self.pivots.value)))
        first_shard, n_shards = (
            nested_literal(by_cell[pivot_cells].tolist(), "array<bigint>")[
                F.col("permutation")[0]
            ]
            for by_cell in (self.cells.first_shards, self.cells.n_shards)
        )
        return first_shard + hash_salt(n_shards, "vec_id")

    def _routed(self, encoded_queries: DataFrame, reach: int) -> DataFrame:
        """Explode each query into one row per `shard` to probe."""
        pivots, cells = self.pivots, self.cells

        def select_shards(embeddings: pa.Array) -> pa.Array:
            starts = range(0, len(embeddings), _ROWS_PER_BATCH)
            chunks = (
                _to_matrix(embeddings.slice(start, _ROWS_PER_BATCH), -1)
                for start in starts
            )
            return pa.concat_arrays(
                [
                    to_list_array(*cells.shards_within(chunk @ pivots.value.T, reach))
                    for chunk in chunks
                ]
            )

        return encoded_queries.withColumn(
            "shard", F.explode(F.arrow_udf(select_shards, "array<bigint>")("embedding"))
        )

    def _reach(
        self, encoded_queries: DataFrame, k: int, coverage: float, trial_queries: int
    ) -> int:
        """Estimate how many vectors a query's probed cells must contain. Calibration scans the index without shuffling it."""
        n_vectors = int(self.cells.sizes.sum())
        if coverage >= 1:
            return n_vectors
        sample = to_single_batch(
            sample_rows(
                encoded_queries, ["vec_id", "embedding"], trial_queries
            ).toArrow()
        )
        ids = sample["vec_id"].to_numpy()
        queries = _to_matrix(sample["embedding"], self.dimensions).astype(float)
        entries = self.entries.select(
            "vec_id", "embedding", F.col("permutation")[0].alias("home")
        )
        hits = entries.mapInArrow(
            partial(_exact_top_k_with_pivots, ids, queries, k),
            "query bigint, home bigint, score double",
        )
        rank = F.row_number().over(
            Window.partitionBy("query").orderBy(F.desc("score"), "home")
        )
        ground_truth = (
            hits.withColumn("rank", rank).filter(F.col("rank") <= k).toArrow()
        )
        if not ground_truth.num_rows:
            return n_vectors
        cell_offsets = self.cells.vectors_ahead(queries @ self.pivots.value.T)
        neighbour_offsets = cell_offsets[
            ground_truth["query"].to_numpy(),
            self.cells.of_pivots(ground_truth["home"].to_numpy()),
        ]
        return max(
            int(np.quantile(neighbour_offsets, coverage, method="higher")) + 1,
            _MIN_CANDIDATES_PER_NEIGHBOUR * k,
        )

    def recall(self, queries: DataFrame, k: int = 20, **options) -> float | None:
        """Return the recall@k of `search` with these options, or None if exact search finds no neighbours."""
        approximate = self.search(queries, k, **options).select(
            "query_id", "vec_id", F.lit(1.0).alias("hit")
        )
        exact = self.search(queries, k, rerank_share=1, coverage=1).join(
            approximate, ["query_id", "vec_id"], "left"
        )
        return exact.agg(F.avg(F.coalesce("hit", F.lit(0.0)))).first()[0]


def build_index(
    vectors: DataFrame,
    n_pivots: int = 1024,
    depth: int = 128,
    shard_rows: int = 8192,
    seed: int = 0,
) -> PermutationIndex:
    """Index each row's `embedding` by its `vec_id`, sampling at most `n_pivots` distinct vectors as pivots.

    Rows with a null id are skipped, as are vectors that are null, all zero, contain a null or non-finite value, or
    differ from the most common length. Other columns are ignored, and empty input gives an index that returns no
    results. Cells with more than about `shard_rows` vectors are sharded by id hash, even if the vectors are identical.
    """
    valid_vectors = _filter_valid_vectors(vectors)
    dimensions = (
        valid_vectors.agg(F.mode(F.size("embedding"), deterministic=True)).first()[0]
        or 1
    )
    distinct = (
        valid_vectors.filter(F.size("embedding") == dimensions)
        .select("embedding")
        .distinct()
    )
    sample = (
        sample_rows(distinct, ["embedding"], n_pivots, seed)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    pivots = _to_matrix(sample, dimensions).astype(float)
    pivots = broadcast_model(
        vectors.sparkSession,
        order_by_nearest_neighbor(pivots / _norms(pivots)[:, None]),
    )
    depth = min(depth, ceil(len(sample) / 2))
    entries = keep(_with_permutations(valid_vectors, pivots, dimensions, depth))
    list_sizes = np.zeros(len(sample), np.int64)
    for pivot, size in entries.groupBy(F.col("permutation")[0]).count().collect():
        list_sizes[pivot] = size
    return PermutationIndex(
        entries, pivots, Cells.of_lists(list_sizes, shard_rows), dimensions, depth
    )


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    min_value = F.array_min("embedding")
    max_value = F.array_max("embedding")
    # Spark orders NaN above infinity.
    is_finite = (
        (min_value > float("-inf"))
        & (max_value < float("inf"))
        & ~F.exists("embedding", F.isnull)
    )
    valid_vectors = vectors.filter(
        F.isnotnull("vec_id") & is_finite & ((min_value != 0) | (max_value != 0))
    )
    return valid_vectors.select(F.col("vec_id").cast("bigint"), "embedding")


def _to_matrix(column: pa.ListArray, width: int) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), width)


def _norms(vectors: np.ndarray) -> np.ndarray:
    return np.hypot.reduce(vectors, axis=1, initial=0)


def _with_permutations(
    vectors: DataFrame, pivots: Broadcast, dimensions: int, depth: int
) -> DataFrame:
    """Add `permutation`: the indices of each vector's `depth` nearest pivots by cosine similarity, nearest first."""

    def append_permutations(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH)
                nearest_pivots = np.argsort(
                    -(_to_matrix(rows["embedding"], dimensions) @ pivots.value.T)
                )[:, :depth]
                permutations = to_list_array(
                    nearest_pivots.astype(np.int32).ravel(),
                    depth * np.arange(rows.num_rows + 1),
                )
                yield rows.append_column("permutation", permutations)

    schema = f"vec_id bigint, embedding {vectors.schema['embedding'].dataType.simpleString()}, permutation array<int>"
    return vectors.filter(F.size("embedding") == dimensions).mapInArrow(
        append_permutations, schema
    )


def _exact_top_k_with_pivots(
    query_ids: np.ndarray,
    queries: np.ndarray,
    k: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each query's exact top `k` within a partition: `query` (query index), `home` (nearest pivot) and `score`."""
    scores = np.full((len(queries), k), -np.inf)
    pivot_ids = np.zeros((len(queries), k), np.int64)
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            products = queries @ _to_matrix(rows["embedding"], -1).T
            products[query_ids[:, None] == rows["vec_id"].to_numpy()] = -np.inf
            scores = np.hstack([scores, products])
            pivot_ids = np.hstack(
                [pivot_ids, np.broadcast_to(rows["home"].to_numpy(), products.shape)]
            )
            top_k = np.argpartition(-scores, k)[:, :k]
            scores = np.take_along_axis(scores, top_k, axis=1)
            pivot_ids = np.take_along_axis(pivot_ids, top_k, axis=1)
    is_valid = scores > -np.inf
    yield pa.record_batch(
        {
            "query": np.nonzero(is_valid)[0],
            "home": pivot_ids[is_valid],
            "score": scores[is_valid],
        }
    )


class InvertedFiles:
    """Per-pivot posting lists of the vectors whose permutation includes the pivot, weighted by depth minus its rank."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self._n_vectors, self._depth = permutations.shape
        self._lead_at = np.arange(
            self._depth,
            0,
            -1,
            dtype=np.min_scalar_type(self._depth * (self._depth + 1)),
        )
        pivots = permutations.ravel().astype(np.min_scalar_type(n_pivots))
        vector_indices, ranks = np.divmod(np.argsort(pivots, stable=True), self._depth)
        self._sizes = np.bincount(pivots, minlength=n_pivots)
        split_points = np.cumsum(self._sizes)
        self._vectors = np.split(
            vector_indices.astype(np.min_scalar_type(self._n_vectors)), split_points
        )
        self._leads = np.split(self._lead_at[ranks], split_points)

    def footrule(self, permutation: list[int]) -> np.ndarray:
        """Return each vector's Spearman footrule distance to a query permutation. Unlisted pivots rank last.

        The distance starts at its maximum, and each shared pivot subtracts twice the smaller of its two weights, so
        only the posting lists of the query's pivots need to be read.
        """
        vector_indices = np.concatenate(
            [self._vectors[pivot] for pivot in permutation], dtype=np.intp
        )
        weights = np.concatenate([self._leads[pivot] for pivot in permutation])
        overlap = np.zeros(self._n_vectors, weights.dtype)
        np.add.at(
            overlap,
            vector_indices,
            np.minimum(weights, np.repeat(self._lead_at, self._sizes[permutation])),
        )
        return self._depth * (self._depth + 1) - 2 * overlap


def _smallest_k_mask(values: np.ndarray, count: int) -> np.ndarray:
    """Return a boolean mask of the `count` smallest values, including ties."""
    return values <= (
        np.partition(values, count - 1)[count - 1] if count < len(values) else np.inf
    )


def _search_shard(
    shard: pa.RecordBatch,
    block: pa.RecordBatch,
    n_pivots: int,
    k: int,
    rerank_share: float,
) -> Iterator[Columns]:
    """Yield the top `k` vectors in `shard` for each query in `block`. The shard must be sorted by id."""
    ids = shard["vec_id"].to_numpy()
    vectors = _to_matrix(shard["embedding"], -1).astype(float)
    inverted_files = InvertedFiles(_to_matrix(shard["permutation"], -1), n_pivots)
    norms = _norms(vectors)
    stride = len(ids) // _CALIBRATION_ROWS + 1
    sample_unit_vectors = vectors[::stride] / norms[::stride, None]
    n_candidates = max(ceil(rerank_share * len(ids)), _MIN_CANDIDATES_PER_NEIGHBOUR * k)

    def find_top_k(
        query_id: int, query: np.ndarray, permutation: list[int]
    ) -> tuple[np.ndarray, np.ndarray]:
        # Footrule distance reflects angle only. Quantile-map it to sampled true cosines so it can be scaled by the norm.
        distances = inverted_files.footrule(permutation)
        calibration = (
            np.sort(distances[::stride]),
            np.sort(sample_unit_vectors @ query)[::-1],
        )
        estimated_scores = (
            norms * np.interp(np.arange(distances.max() + 1.0), *calibration)[distances]
        )
        candidates = np.flatnonzero(
            _smallest_k_mask(-estimated_scores, n_candidates) & (ids != query_id)
        )
        run_starts = find_run_starts(ids[candidates])
        scores = np.maximum.reduceat(
            np.einsum("ij,j->i", vectors.take(candidates, axis=0), query), run_starts
        )
        top_k = np.flatnonzero(_smallest_k_mask(-scores, k))
        top_k = top_k[np.argsort(-scores[top_k], stable=True)[:k]]
        return ids[candidates[run_starts[top_k]]], scores[top_k]

    for start in range(0, block.num_rows, _ROWS_PER_BATCH):
        query_batch = block.slice(start, _ROWS_PER_BATCH)
        query_ids = query_batch["vec_id"].to_numpy()
        queries = _to_matrix(query_batch["embedding"], -1).astype(float)
        neighbour_ids, scores = zip(
            *map(
                find_top_k,
                query_ids,
                queries,
                _to_matrix(query_batch["permutation"], -1).tolist(),
            )
        )
        yield {
            "query_id": np.repeat(query_ids, list(map(len, neighbour_ids))),
            "vec_id": np.concatenate(neighbour_ids),
            "score": np.concatenate(scores),
        }
