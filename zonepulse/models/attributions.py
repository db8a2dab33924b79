"""Feature attribution reports. `shap_df` is the output of `TreeModel.attribute`."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonepulse.functions.columns import nested_literal, evaluate_once
from zonepulse.schemas import TREE_CATEGORICAL_FEATURES, TREE_FEATURES, ZONE_HOUR_KEYS

# Round to this many decimals before ranking, since smaller differences depend on summation order.
_RANKING_DECIMALS = 9

# Variances below this threshold are treated as rounding noise.
_VARIANCE_TOLERANCE = 1e-20


def _magnitude_desc(column: Column) -> Column:
    return -F.round(F.abs(column), _RANKING_DECIMALS)


def explode_attributions(shap_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per zone-hour and feature, with its `feature_value` and `phi`."""
    return shap_df.select(*ZONE_HOUR_KEYS, F.inline("attributions"), *extra_cols)


def feature_importance(shap_df: DataFrame, top: int = 25) -> DataFrame:
    """Return the `top` features by mean absolute attribution, breaking ties by name."""
    importance_df = (
        explode_attributions(shap_df)
        .groupBy("feature")
        .agg(F.avg(F.abs("phi")).alias("mean_abs_phi"))
    )
    rank = F.row_number().over(
        Window.orderBy(_magnitude_desc(F.col("mean_abs_phi")), "feature")
    )
    return importance_df.withColumn("importance_rank", rank).filter(
        F.col("importance_rank") <= top
    )


def attribution_distribution(shap_df: DataFrame, top: int = 25) -> DataFrame:
    """Return every value and attribution of the `top` features, for a beeswarm plot."""
    points_df = explode_attributions(shap_df).join(
        F.broadcast(feature_importance(shap_df, top)), "feature"
    )
    return points_df.select(
        "feature", *ZONE_HOUR_KEYS, "importance_rank", "feature_value", "phi"
    )


def top_contributions(shap_df: DataFrame, top: int = 10) -> DataFrame:
    """Return the `top` attributions by magnitude for each zone-hour, for a waterfall plot.

    Running totals start from the base value and are computed within each input row.
    """

    def build_waterfall(entries: Column) -> Column:
        def build_step(entry: Column, index: Column) -> Column:
            running_total = F.aggregate(
                F.slice(entries["phi"], 1, index + 1),
                "base_value",
                lambda acc, phi: acc + phi,
            )
            return entry.withField("contribution_rank", index + 1).withField(
                "running_output", running_total
            )

        return F.transform(entries, build_step)

    sortable = F.transform(
        "attributions",
        lambda entry: F.struct(
            _magnitude_desc(entry["phi"]).alias("order"),
            *(entry[name].alias(name) for name in ("feature", "feature_value", "phi")),
        ),
    )
    ranked_df = shap_df.select(
        *ZONE_HOUR_KEYS,
        F.inline(
            evaluate_once(F.slice(F.sort_array(sortable), 1, top), build_waterfall)
        ),
    )
    return ranked_df.select(
        *ZONE_HOUR_KEYS,
        "contribution_rank",
        "feature",
        "feature_value",
        "phi",
        "running_output",
    )


def rank_interactions(shap_df: DataFrame, n_bins: int = 20) -> DataFrame:
    """For each feature, rank the other features by estimated interaction strength.

    Without interactions, a feature's attribution depends only on its own value. Rows are therefore binned by that
    value, and `strength` is the fraction (0 to 1) of within-bin attribution variance explained by the partner,
    using per-level means for categorical partners and a linear fit for numeric ones.
    The fraction is adjusted for the number of fitted terms, so neither cardinality nor level ids affect it.
    Categorical features get one bin per level. Numeric features get `n_bins` equal-width bins on an asinh scale,
    which compresses long tails.
    """
    feature_names = nested_literal(list(TREE_FEATURES), "array<string>")
    long_df = shap_df.selectExpr(
        "attributions.feature_value AS inputs",
        "posexplode(attributions.phi) AS (index, phi)",
    )
    long_df = long_df.withColumn("feature_value", F.expr("inputs[index]"))
    scaled_value = F.asinh("feature_value")
    ranges_df = long_df.groupBy("index").agg(
        F.min(scaled_value).alias("low"), F.max(scaled_value).alias("high")
    )
    categorical_idx = [TREE_FEATURES.index(name) for name in TREE_CATEGORICAL_FEATURES]
    numeric_bin = F.width_bucket(scaled_value, "low", "high", n_bins)
    level_stats_df = (
        long_df.join(F.broadcast(ranges_df), "index")
        .withColumn(
            "bin",
            F.when(
                F.col("index").isin(categorical_idx), F.col("feature_value")
            ).otherwise(numeric_bin),
        )
        .select(
            "index",
            "bin",
            "phi",
            F.posexplode("inputs").alias("partner_index", "partner_value"),
        )
        .withColumn(
            "level",
            F.when(
                F.col("partner_index").isin(categorical_idx), F.col("partner_value")
            ),
        )
        .groupBy("index", "bin", "partner_index", "level")
        .agg(
            F.count("*").alias("n_rows"),
            (F.count("*") * F.var_pop("phi")).alias("variation"),
            F.var_pop("partner_value").alias("partner_variance"),
            (
                F.count("partner_value") * F.pow(F.covar_pop("phi", "partner_value"), 2)
            ).alias("covariation"),
        )
    )
    model_ss = F.when(
        F.col("partner_variance") > _VARIANCE_TOLERANCE,
        F.col("covariation") / F.col("partner_variance"),
    )
    bin_stats_df = level_stats_df.groupBy("index", "bin", "partner_index").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.count("*") + F.count(model_ss)).alias("n_terms"),
        F.sum("variation").alias("variation"),
        F.sum(F.col("variation") - F.coalesce(model_ss, F.lit(0.0))).alias(
            "unexplained"
        ),
    )
    # A numeric partner has a single group per bin, so its variation is the bin's total sum of squares.
    bin_stats_df = bin_stats_df.withColumn(
        "variation", F.max("variation").over(Window.partitionBy("index", "bin"))
    )
    n_rows = F.col("n_rows")
    n_terms = F.col("n_terms")
    variation = F.col("variation")
    has_variance = variation > n_rows * _VARIANCE_TOLERANCE
    total_ss = F.sum(F.when(has_variance, variation))
    adjusted_residual_ss = F.col("unexplained") * (n_rows - 1) / (n_rows - n_terms)
    explained_ss = F.sum(
        F.when(has_variance & (n_rows > n_terms), variation - adjusted_residual_ss)
    )
    rank_window = Window.partitionBy("feature").orderBy(
        _magnitude_desc(F.col("strength")), "partner"
    )
    return (
        bin_stats_df.filter("index != partner_index")
        .groupBy(
            feature_names[F.col("index")].alias("feature"),
            feature_names[F.col("partner_index")].alias("partner"),
        )
        .agg(
            F.least(F.greatest(explained_ss / total_ss, F.lit(0.0)), F.lit(1.0)).alias(
                "strength"
            )
        )
        .withColumn("partner_rank", F.row_number().over(rank_window))
    )


def get_strongest_interactions(shap_df: DataFrame) -> dict[str, str]:
    """Map each feature to its top-ranked partner from `rank_interactions`."""
    return dict(
        rank_interactions(shap_df)
        .filter("partner_rank = 1")
        .select("feature", "partner")
        .collect()
    )


def feature_dependence(
    shap_df: DataFrame, feature: str = "precipitation", partner: str | None = None
) -> DataFrame:
    """Return a feature's values and attributions with the values of an interaction partner, by default its strongest.

    Returns no rows if the feature is not in the model.
    """
    partner_name = F.lit(
        partner or get_strongest_interactions(shap_df).get(feature)
    ).cast("string")
    value_map = F.map_from_arrays("attributions.feature", "attributions.feature_value")
    paired_df = shap_df.withColumns(
        {
            "partner": partner_name,
            "partner_value": F.try_element_at(value_map, partner_name),
        }
    )
    return (
        explode_attributions(paired_df, "partner", "partner_value")
        .filter(F.col("feature") == feature)
        .drop("feature")
    )
