"""PCA whitening: project embeddings onto their leading principal components, each scaled to unit variance."""

import json
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from zonepulse.functions.columns import nested_literal
from zonepulse.llm.eigen import leading_eigenpairs
from zonepulse.llm.tables import keep
from zonepulse.llm.tasks import broadcast_model, use_small_batches
from zonepulse.llm.text import sizes_to_offsets
from zonepulse.sources import files

# Components with less than this fraction of the total variance are treated as rounding noise.
_VARIANCE_TOLERANCE = 1e-13


class Moments(NamedTuple):
    """The count, sum and population covariance (divisor `n`) of a set of vectors."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    @property
    def mean(self) -> np.ndarray:
        return self.sums / max(self.n, 1)

    def merged(self, other: "Moments") -> "Moments":
        """Combine the moments of two sets of vectors using centred products (Chan, Golub and LeVeque, 1979)."""
        if not (self.n and other.n):
            return self if self.n else other
        if len(self.sums) != len(other.sums):
            raise ValueError(
                f"Vectors of {len(other.sums)} entries cannot join those of {len(self.sums)}"
            )
        n = self.n + other.n
        delta = self.mean - other.mean
        within_cov = (self.n * self.covariance + other.n * other.covariance) / n
        return Moments(
            n,
            self.sums + other.sums,
            within_cov + np.outer(delta, delta) * (self.n * other.n / n**2),
        )


@dataclass(frozen=True)
class Whitener:
    """A fitted PCA whitening model, whose size depends only on the vector dimension.

    The columns of `components` are unit vectors, ordered by descending `variances`.
    """

    moments: Moments
    variances: np.ndarray
    components: np.ndarray

    @classmethod
    def from_moments(cls, moments: Moments, n_components: int) -> "Whitener":
        variances, components = leading_eigenpairs(moments.covariance, n_components)
        cutoff = _VARIANCE_TOLERANCE * (
            moments.covariance.trace()
            + _VARIANCE_TOLERANCE * moments.mean @ moments.mean
        )
        return cls(
            moments, variances[variances > cutoff], components[:, variances > cutoff]
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitener":
        state = {
            name: np.array(value)
            for name, value in json.loads(files.read_text(spark, path)).items()
        }
        dim = len(state["sums"])
        variances = state["variances"]
        moments = Moments(
            int(state["n"]), state["sums"], state["covariance"].reshape(dim, dim)
        )
        return cls(moments, variances, state["components"].reshape(dim, len(variances)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to one JSON file at full precision, so later vectors are projected into the same space."""
        state = self.moments._asdict() | {
            "variances": self.variances,
            "components": self.components,
        }
        files.write_text(spark, path, json.dumps(state, default=np.ndarray.tolist))

    def updated(
        self, df: DataFrame, n_components: int = 8, column: str = "embedding"
    ) -> "Whitener":
        """Return a model incrementally updated with the vectors in `df`, without rereading earlier data."""
        return self.from_moments(
            self.moments.merged(compute_centred_moments(df, column)), n_components
        )

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.moments.covariance.trace()

    def transform(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Add a `whitened` vector column, replacing any existing column of that name.

        The result is null if the input vector is null, does not match the fitted dimension, or contains a null or
        non-finite element. Duplicate rows are preserved, and ids are not read.
        """
        use_small_batches(df.sparkSession)
        projection = broadcast_model(
            df.sparkSession,
            (self.moments.mean, self.components / np.sqrt(self.variances)),
        )

        def project(batch: pa.Array) -> pa.Array:
            mean, weights = projection.value
            is_valid, matrix = _to_valid_matrix(batch, len(mean))
            offsets = pa.array(
                sizes_to_offsets(is_valid * weights.shape[1]), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, ((matrix - mean) @ weights).ravel(), mask=pa.array(~is_valid)
            )

        return df.withColumn("whitened", F.arrow_udf(project, "array<double>")(column))


def fit_whitener(
    df: DataFrame, n_components: int = 8, column: str = "embedding"
) -> Whitener:
    """Fit the leading principal components of all vectors that `compute_centred_moments` accepts.

    Zero-variance components cannot be scaled, so too few or identical vectors yield fewer components, and an empty
    DataFrame yields none. Components with equal variance are orthogonal but arbitrarily oriented.
    """
    return Whitener.from_moments(compute_centred_moments(df, column), n_components)


def compute_centred_moments(df: DataFrame, column: str = "embedding") -> Moments:
    """Compute the moments of all vectors in two passes: one for the mean and one for the centred products.

    Null and empty vectors are skipped, as are those with a null or non-finite element. If the rest differ in length,
    only the most common length is used, with ties going to the longer. Duplicate rows are all counted. Each task emits
    one partial sum, so the amount of data shuffled or collected does not grow with its row count.
    """
    use_small_batches(df.sparkSession)
    vectors_df = df.select(column)
    sums_by_length_df = (
        vectors_df.mapInArrow(_sums_by_length, "n bigint, sums array<double>")
        .select("n", F.size("sums").alias("length"), F.posexplode("sums"))
        .groupBy("length", "pos")
        .agg(F.sum("n").alias("n"), F.sum("col").alias("total"))
        .groupBy("n", "length")
        .agg(
            F.sort_array(F.collect_list(F.struct("pos", "total")))["total"].alias(
                "sums"
            )
        )
    )
    most_common = sums_by_length_df.orderBy(F.desc("n"), F.desc("length")).first()
    if most_common is None:
        return Moments(0, np.zeros(0), np.zeros((0, 0)))
    n = most_common.n
    dim = most_common.length
    sums = np.array(most_common.sums)

    def sum_centred_products(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = np.zeros((dim, dim))
        for batch in batches:
            centred = _to_valid_matrix(batch[0], dim)[1] - sums / n
            products += centred.T @ centred
        triangle = products[np.triu_indices(dim)]
        yield pa.record_batch({"cell": np.arange(len(triangle)), "product": triangle})

    cells_df = (
        vectors_df.mapInArrow(sum_centred_products, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
    )
    upper = np.zeros((dim, dim))
    upper[np.triu_indices(dim)] = cells_df.toArrow().sort_by("cell")[1].to_numpy() / n
    return Moments(n, sums, upper + np.triu(upper, 1).T)


def whitening_report(df: DataFrame, n_components: int = 8) -> DataFrame:
    """Whiten integer vectors (`vec_id`, `embedding`) and return them with validation metrics.

    Returns one row per fitted vector and `component` (1-based), with its `whitened` value and `explained` variance
    ratio. `n` is the vector count. `deviation` is the exact squared distance between `n` times the vector and the sum
    of all vectors, or null on 64-bit overflow. `identity_error` is the maximum absolute difference between the
    covariance of all whitened vectors and the identity matrix. Null ids are preserved, and other columns are ignored.
    """
    whitener = fit_whitener(df, n_components)
    whitened_df = whitener.transform(df.select("vec_id", "embedding"))
    persisted_df = keep(
        whitened_df.select(
            "vec_id", _deviation(whitener.moments).alias("deviation"), "whitened"
        )
    )
    whitened_cov = compute_centred_moments(persisted_df, "whitened").covariance
    return persisted_df.select("vec_id", "deviation", F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(whitener.moments.n).cast("bigint").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        nested_literal(whitener.explained.tolist(), "array<double>")[
            F.col("pos")
        ].alias("explained"),
        F.lit(
            float(np.abs(whitened_cov - np.eye(len(whitened_cov))).max(initial=0))
        ).alias("identity_error"),
    )


def _deviation(moments: Moments) -> Column:
    n = F.lit(moments.n).cast("bigint")
    sums = nested_literal([int(total) for total in moments.sums], "array<bigint>")
    deltas = F.zip_with(
        "embedding", sums, lambda x, total: F.try_subtract(F.try_multiply(x, n), total)
    )
    return F.aggregate(
        deltas,
        F.lit(0).cast("bigint"),
        lambda acc, x: F.try_add(acc, F.try_multiply(x, x)),
    )


def _to_valid_matrix(vectors: pa.Array, dim: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the vectors with exactly `dim` elements, all finite, and a matrix with those vectors as rows."""
    is_valid = (pc.list_value_length(vectors).fill_null(0).to_numpy() == dim) & (
        dim > 0
    )
    values = (
        vectors.filter(is_valid).flatten().to_numpy(zero_copy_only=False).astype(float)
    )
    matrix = values.reshape(is_valid.sum(), dim)
    is_finite = np.isfinite(matrix).all(axis=1)
    is_valid[is_valid] = is_finite
    return is_valid, matrix[is_finite]


def _sums_by_length(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts, sums = Counter(), defaultdict(float)
    for batch in batches:
        for length in pc.list_value_length(batch[0]).drop_null().unique().to_pylist():
            _, matrix = _to_valid_matrix(batch[0], length)
            counts[length] += len(matrix)
            sums[length] += matrix.sum(axis=0)
    for length, count in (+counts).items():
        yield pa.record_batch({"n": [count], "sums": [sums[length]]})
