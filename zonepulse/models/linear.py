"""Exact least squares and ridge regression of the hourly count on the features from `build_design_matrix`.

Given the shared coefficients, a zone's coefficient is its residual sum divided by (row count + penalty).
Substituting this reduces the normal equations to at most 51 terms shared by all zones. Spark aggregates them for
all penalties in one pass, and the zone coefficients stay in a DataFrame, so the fit scales to any number of rows
and zones.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.columns import nested_literal
from zonepulse.functions.metrics import scores
from zonepulse.models import batches
from zonepulse.models.encoding import (
    CALENDAR_CATEGORIES,
    SCALED_MEASURES,
    LinearEncoding,
)
from zonepulse.operators.baselines import holdout_rows, training_rows
from zonepulse.schemas import FLAG_COLUMNS, ZONE
from zonepulse.sources.scratch import materialize

# Eigenvalues of the scaled Gram matrix at or below this threshold indicate exactly collinear terms.
_SINGULARITY_TOLERANCE = 1e-10


def _shared_terms(encoding: LinearEncoding) -> list[str]:
    """Return SQL expressions for all terms except the zone indicators, starting with the intercept."""
    indicators = (
        f"{name} = {level}"
        for name in CALENDAR_CATEGORIES
        for level in encoding.levels(name)
    )
    return [
        f"double({term})"
        for term in ("1", *SCALED_MEASURES, *indicators, *FLAG_COLUMNS)
    ]


def _dot(terms: Sequence[str]) -> Column:
    """Return the dot product of `terms` and the row's `coefficients`."""
    return F.expr(
        " + ".join(
            f"{term} * coefficients[{index}]" for index, term in enumerate(terms)
        )
    )


@dataclass(frozen=True)
class LinearFits:
    """Fitted models, one per penalty `alpha`. `zone_sums` holds the term and trip count sums of each training zone."""

    encoding: LinearEncoding
    zone_sums: DataFrame
    coefficients: dict[float, list[float]]

    def _per_fit(self, df: DataFrame) -> DataFrame:
        fits = [
            {"alpha": alpha, "coefficients": values}
            for alpha, values in self.coefficients.items()
        ]
        return df.select(
            "*",
            F.inline(
                nested_literal(
                    fits, "array<struct<alpha: double, coefficients: array<double>>>"
                )
            ),
        )

    def zone_effects(self) -> DataFrame:
        """Return each training zone's coefficient for each `alpha`, along with the shared `coefficients`."""
        n_terms = len(_shared_terms(self.encoding))
        residual_sum = F.col("terms")[n_terms] - _dot(
            [f"terms[{index}]" for index in range(n_terms)]
        )
        zone_effect = residual_sum / (F.col("terms")[0] + F.col("alpha"))
        return self._per_fit(self.zone_sums).select(
            "alpha", "coefficients", ZONE, zone_effect.alias("zone_effect")
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Return a `prediction` per row and `alpha`. `all_levels_seen` marks rows whose levels all occur in training."""
        all_levels_seen = F.isnotnull("zone_effect")
        for category in CALENDAR_CATEGORIES:
            all_levels_seen &= F.array_contains(
                nested_literal(self.encoding.levels(category), "array<int>"),
                F.col(category),
            )
        prediction = _dot(_shared_terms(self.encoding)) + F.coalesce(
            "zone_effect", F.lit(0.0)
        )
        return (
            self._per_fit(self.encoding.prepare(df))
            .join(self.zone_effects().drop("coefficients"), ["alpha", ZONE], "left")
            .select(
                *df.columns,
                "alpha",
                all_levels_seen.alias("all_levels_seen"),
                prediction.alias("prediction"),
            )
        )

    def coefficient_norms(self) -> DataFrame:
        """Return the L2 norm of each fit's coefficients, excluding the intercept."""
        slopes = F.slice(F.first("coefficients"), 2, len(_shared_terms(self.encoding)))
        sum_of_squares = F.aggregate(
            slopes, F.sum(F.pow("zone_effect", 2)), lambda acc, x: acc + x * x
        )
        return (
            self.zone_effects()
            .groupBy("alpha")
            .agg(F.sqrt(sum_of_squares).alias("coefficient_norm"))
        )


def _solve_coefficients(
    cross_products: np.ndarray, zone_cross_products: np.ndarray, alpha: float
) -> list[float]:
    """Solve for the shared coefficients from the cross products of the terms and target, with zone effects eliminated.

    Without a penalty the system is singular, so return the minimum-norm solution. The norm includes the zone
    coefficients and excludes the intercept, and computing it requires the cross products of the zone means.
    """
    gram = cross_products[:-1, :-1]
    moments = cross_products[:-1, -1]
    penalty_mask = np.diag(np.arange(len(gram)) > 0)
    if alpha > 0:
        return np.linalg.solve(gram + alpha * penalty_mask, moments).tolist()
    scale = np.sqrt(np.maximum(gram.diagonal()[1:], 1))
    eigvals, eigvecs = np.linalg.eigh(gram[1:, 1:] / np.outer(scale, scale))
    eigvecs = np.vstack([np.zeros(len(scale)), eigvecs / scale[:, None]])
    is_nonzero = eigvals > _SINGULARITY_TOLERANCE
    particular_solution = eigvecs[:, is_nonzero] @ (
        moments @ eigvecs[:, is_nonzero] / eigvals[is_nonzero]
    )
    null_basis = np.column_stack(
        [
            np.eye(len(gram), 1),
            eigvecs[:, ~is_nonzero] / np.linalg.norm(eigvecs[:, ~is_nonzero], axis=0),
        ]
    )
    norm_matrix = penalty_mask + zone_cross_products[:-1, :-1]
    shift = np.linalg.solve(
        null_basis.T @ norm_matrix @ null_basis,
        null_basis.T
        @ (zone_cross_products[:-1, -1] - norm_matrix @ particular_solution),
    )
    return (particular_solution + null_basis @ shift).tolist()


def fit_linear(train_df: DataFrame, alphas: Sequence[float] = (0,)) -> LinearFits:
    """Minimize the sum of squared errors plus an L2 penalty for each `alpha`. The intercept is not penalized."""
    encoding = LinearEncoding.fit(train_df)
    if not encoding.statistics[ZONE].n_levels:
        raise ValueError("There are no training rows to fit a linear model to")
    terms = [*_shared_terms(encoding), "double(trip_count)"]
    term_sums = F.expr(
        f"array({', '.join(f'sum(terms[{index}])' for index in range(len(terms)))})"
    )

    # In a single scan, sum the terms both by zone and by shared feature values (e.g. all zones in the same hour).
    shared_features = [*SCALED_MEASURES, *CALENDAR_CATEGORIES, *FLAG_COLUMNS]
    vectors_df = encoding.prepare(train_df).select(
        ZONE, *shared_features, F.expr(f"array({', '.join(terms)})").alias("terms")
    )
    aggregated_df = vectors_df.groupingSets(
        [[ZONE], shared_features], ZONE, *shared_features
    ).agg((F.grouping(ZONE) == 0).alias("is_zone"), term_sums.alias("terms"))
    sums_df = materialize(aggregated_df.select("is_zone", ZONE, "terms"), "term_sums")
    zone_sums_df = sums_df.filter("is_zone").drop("is_zone")
    n_rows = F.col("terms")[0]
    weights = [
        F.when(F.col("is_zone"), -1 / (n_rows + alpha)).otherwise(1 / n_rows)
        for alpha in alphas
    ]
    weights.append(F.when(F.col("is_zone"), 1 / n_rows**2).otherwise(0.0))
    matrix_entries_df = (
        sums_df.select("terms", F.array(*weights).alias("weights"))
        .mapInArrow(batches.weighted_products, "sums array<double>")
        .select(F.posexplode("sums").alias("cell", "value"))
        .groupBy("cell")
        .agg(F.sum("value").alias("value"))
    )
    *cross_products, zone_cross_products = (
        matrix_entries_df.toArrow()
        .sort_by("cell")["value"]
        .to_numpy()
        .reshape(-1, len(terms), len(terms))
    )
    solutions = {
        alpha: _solve_coefficients(system, zone_cross_products, alpha)
        for alpha, system in zip(alphas, cross_products)
    }
    return LinearFits(encoding, zone_sums_df, solutions)


def ridge_path(split_df: DataFrame, alphas: Sequence[float]) -> DataFrame:
    """Return the coefficient norm and holdout error metrics for each `alpha`."""
    fits = fit_linear(training_rows(split_df), alphas)
    metrics_df = fits.predict(holdout_rows(split_df)).groupBy("alpha").agg(*scores())
    return metrics_df.join(fits.coefficient_norms(), "alpha").select(
        "alpha", "n_scored", "coefficient_norm", "mae", "smape"
    )
