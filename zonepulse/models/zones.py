"""Zone-level models: weather effect regression and clustering by weekly demand profile."""

from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonepulse.functions.calendar import week_hour
from zonepulse.functions.columns import nested_literal
from zonepulse.functions.demand import log_target
from zonepulse.operators.frames import drop_incomplete
from zonepulse.schemas import BASELINE_MEAN, HOURS_PER_WEEK, ZONE
from zonepulse.sources.scratch import materialize

# Maps each feature of the per-zone weather model to its coefficient column.
EFFECTS = {
    "temperature": "temperature_effect",
    "is_rain": "rain_effect",
    "is_holiday": "holiday_effect",
}

WeeklyProfile = list[float]


def _determinant(matrix: list[list[str]]) -> str:
    """Return SQL for the determinant of a 3x3 matrix of SQL expressions."""
    (a, b, c), (d, e, f), (g, h, i) = matrix
    return f"({a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g}))"


def weather_effects(train_df: DataFrame, alpha: float = 1.0) -> DataFrame:
    """Fit a ridge regression per zone of the log deviation from its profile on temperature, rain and holidays.

    All zones are fitted in a single aggregation: the scan computes each zone's covariances, and Cramer's rule
    solves the three normal equations.
    """
    features = list(EFFECTS)
    variables = [*features, "deviation"]
    deviations_df = drop_incomplete(train_df, *features).withColumn(
        "deviation", F.col("log_count") - log_target(BASELINE_MEAN)
    )

    def get_product_name(left: str, right: str) -> str:
        return "_by_".join(sorted((left, right)))

    zone_stats_df = deviations_df.groupBy(ZONE).agg(
        F.count("*").alias("n_rows"),
        *(F.avg(name).alias(f"mean_{name}") for name in variables),
        *(
            (F.covar_pop(left, right) * F.count("*") + alpha * (left == right)).alias(
                get_product_name(left, right)
            )
            for left, right in combinations_with_replacement(variables, 2)
        ),
    )

    def build_determinant_sql(replaced_feature: str | None = None) -> str:
        columns = [
            "deviation" if name == replaced_feature else name for name in features
        ]
        return _determinant(
            [[get_product_name(row, column) for column in columns] for row in features]
        )

    effects_df = zone_stats_df.selectExpr(
        "*",
        *(
            f"{build_determinant_sql(name)} / {build_determinant_sql()} AS {EFFECTS[name]}"
            for name in features
        ),
    )
    mean_effect_sql = " + ".join(
        f"{effect} * mean_{name}" for name, effect in EFFECTS.items()
    )
    return effects_df.selectExpr(
        ZONE,
        "n_rows",
        f"mean_deviation - ({mean_effect_sql}) AS intercept",
        *EFFECTS.values(),
    )


def build_weekly_profiles(counts_df: DataFrame) -> DataFrame:
    """Return each zone's total `trips` and their breakdown over the 168 hours of the week as `slot_trips`."""
    slot_totals_df = counts_df.groupBy(ZONE, week_hour("hour").alias("slot")).agg(
        F.sum("trip_count").alias("trips")
    )
    zone_totals_df = slot_totals_df.groupBy(ZONE).agg(
        F.sum("trips").alias("trips"),
        F.map_from_entries(F.collect_list(F.struct("slot", "trips"))).alias("by_slot"),
    )
    all_slots = F.sequence(F.lit(0), F.lit(HOURS_PER_WEEK - 1))
    slot_trips = F.transform(
        all_slots, lambda slot: F.coalesce(F.try_element_at("by_slot", slot), F.lit(0))
    )
    return zone_totals_df.select(ZONE, "trips", slot_trips.alias("slot_trips"))


def _assign_clusters(
    profiles_df: DataFrame, centroids: list[WeeklyProfile]
) -> DataFrame:
    """Add the index of each zone's nearest centroid as `cluster`, and the Euclidean `distance` to it."""

    def compute_distance(centroid: Column) -> Column:
        differences = F.zip_with(
            "slot_trips", centroid, lambda trips, share: trips / F.col("trips") - share
        )
        return F.sqrt(F.aggregate(differences, F.lit(0.0), lambda acc, x: acc + x * x))

    distances_df = profiles_df.withColumn(
        "distances",
        F.transform(
            nested_literal(centroids, "array<array<double>>"), compute_distance
        ),
    )
    return distances_df.selectExpr(
        *profiles_df.columns,
        "array_position(distances, array_min(distances)) - 1 AS cluster",
        "array_min(distances) AS distance",
    )


def _compute_centroids(assignments_df: DataFrame) -> list[WeeklyProfile]:
    """Return each cluster's trip-weighted mean profile, ordered by lowest zone id. Integer sums keep it exact."""
    slots_df = assignments_df.select(
        "cluster", ZONE, F.posexplode("slot_trips").alias("slot", "trips")
    )
    totals_df = slots_df.groupBy("cluster", "slot").agg(
        F.min(ZONE).alias("first_zone"), F.sum("trips").alias("trips")
    )
    trips_by_cluster: dict[int, list[int]] = {}
    for first_zone, _, trips in sorted(
        totals_df.select("first_zone", "slot", "trips").collect()
    ):
        trips_by_cluster.setdefault(first_zone, []).append(trips)
    return [
        [trips / sum(slot_trips) for trips in slot_trips]
        for slot_trips in trips_by_cluster.values()
    ]


def _add_missing_centroids(
    profiles_df: DataFrame, centroids: list[WeeklyProfile], n_clusters: int
) -> list[WeeklyProfile]:
    """Seed centroids from the farthest zones until there are `n_clusters` or every zone matches a centroid.

    Squared distances are weighted by trips to avoid low-volume zones, whose profiles are outliers due to noise alone.
    """
    while len(centroids) < n_clusters:
        candidates_df = _assign_clusters(profiles_df, centroids).filter("distance > 0")
        farthest_zone = candidates_df.orderBy(
            F.expr("-trips * distance * distance"), ZONE
        ).first()
        if farthest_zone is None:
            break
        centroids = [
            *centroids,
            [trips / farthest_zone.trips for trips in farthest_zone.slot_trips],
        ]
    return centroids


def cluster_profiles(
    counts_df: DataFrame, n_clusters: int = 4, max_iterations: int = 500
) -> DataFrame:
    """Cluster zones by normalized weekly profile, running trip-weighted k-means to convergence.

    The algorithm is deterministic and collects only the centroids. Clusters are numbered in order of lowest zone id.
    """
    profiles_df = materialize(build_weekly_profiles(counts_df), "week_shapes")
    centroids = _compute_centroids(profiles_df.withColumn("cluster", F.lit(0)))
    for _ in range(max_iterations):
        centroids = _add_missing_centroids(profiles_df, centroids, n_clusters)
        assignments_df = _assign_clusters(profiles_df, centroids)
        previous_centroids = centroids
        centroids = _compute_centroids(assignments_df)
        if centroids == previous_centroids:
            return assignments_df.select(
                ZONE,
                "trips",
                F.col("cluster").cast("int").alias("cluster_id"),
                "distance",
            )
    raise RuntimeError(f"The clusters still move after {max_iterations} steps")
