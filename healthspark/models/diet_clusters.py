"""Cluster diets with k-means on the shares of energy from fat, carbohydrate and protein."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from healthspark.functions.numbers import finite_or_null, total
from healthspark.session import materialize
from healthspark.sources.filesystem import Folder

# Maps each macronutrient to its source column and kcal per gram.
MACRONUTRIENTS = {
    "fat": ("fat_g", 9),
    "carb": ("carbohydrates_g", 4),
    "protein": ("protein_g", 4),
}
SHARE_COLUMNS = tuple(f"{nutrient}_share" for nutrient in MACRONUTRIENTS)
NUM_CLUSTERS = 4
CONVERGENCE_TOLERANCE = 1e-3
CENTROIDS_FILE = "diet_centres.json"

Point = Sequence[float]


def compute_energy_shares(nutrition: DataFrame) -> DataFrame:
    """Return one row of macronutrient energy shares per subject with positive total energy."""
    energies = [
        total(column) * kcal_per_gram
        for column, kcal_per_gram in MACRONUTRIENTS.values()
    ]
    total_energy = finite_or_null(sum(energies))
    shares = (
        F.try_divide(energy, total_energy).alias(name)
        for name, energy in zip(SHARE_COLUMNS, energies)
    )
    subjects = nutrition.groupBy("subject_id").agg(
        (total_energy > 0).alias("has_energy"), *shares
    )
    return subjects.filter("has_energy").drop("has_energy")


def fit_centroids(points: DataFrame, n_clusters: int = NUM_CLUSTERS) -> list[Point]:
    """Fit k-means centroids with Lloyd's algorithm, using one aggregation per iteration.

    Clusters are initialized from quantiles of carbohydrate share rather than at random, so the
    result is reproducible and at least as compact as that split. While there are too few centroids,
    the point furthest from its centroid becomes a new one. The loop ends only when every centroid is
    within ``CONVERGENCE_TOLERANCE`` of its cluster mean; each earlier iteration reduces the inertia.
    """
    quantiles = points.approxQuantile(
        "carb_share", [i / n_clusters for i in range(1, n_clusters)], 1e-4
    )
    initial_cluster = sum(
        ((F.col("carb_share") > quantile).cast("int") for quantile in quantiles),
        F.lit(0),
    )
    initial_assignments = points.withColumns(
        {"cluster": initial_cluster, "distance": F.lit(0.0)}
    )
    new_centroids = [
        cluster.mean for cluster in _summarise_clusters(initial_assignments)
    ]
    if not new_centroids:
        return []
    while True:
        centroids = new_centroids
        clusters = _summarise_clusters(_with_nearest_centroid(points, centroids))
        new_centroids = [cluster.mean for cluster in clusters]
        splittable_clusters = [cluster for cluster in clusters if cluster.is_divisible]
        if len(new_centroids) < n_clusters and splittable_clusters:
            new_centroids.append(
                max(splittable_clusters, key=lambda cluster: cluster.radius).outermost
            )
        elif (
            len(new_centroids) == len(centroids)
            and _max_centroid_shift(centroids, new_centroids) <= CONVERGENCE_TOLERANCE
        ):
            return centroids


def assign_clusters(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    """Add the index of each point's nearest centroid as ``cluster``, along with its coordinates."""
    centroid = F.get(F.lit(list(centroids)).cast("array<array<double>>"), "cluster")
    coordinates = {
        f"centre_{nutrient}": centroid[i] for i, nutrient in enumerate(MACRONUTRIENTS)
    }
    return (
        _with_nearest_centroid(points, centroids)
        .drop("distance")
        .withColumns(coordinates)
    )


def cluster_diets(
    nutrition: DataFrame, model_dir: str, n_clusters: int = NUM_CLUSTERS
) -> DataFrame:
    """Fit centroids on all subjects, save them, and assign each subject to a cluster."""
    points = materialize(compute_energy_shares(nutrition))
    centroids = fit_centroids(points, n_clusters)
    model = {"axes": SHARE_COLUMNS, "centres": centroids}
    Folder(nutrition.sparkSession, model_dir).write_json(CENTROIDS_FILE, model)
    return assign_clusters(points, centroids)


def _with_nearest_centroid(points: DataFrame, centroids: Sequence[Point]) -> DataFrame:
    def squared_distance(centroid: Point) -> Column:
        return F.expr(
            " + ".join(
                f"pow({name} - {coordinate}D, 2)"
                for name, coordinate in zip(SHARE_COLUMNS, centroid)
            )
        )

    distances = F.array(*map(squared_distance, centroids)).cast("array<double>")
    min_distance = F.array_min(distances)
    nearest_cluster = (F.array_position(distances, min_distance) - 1).cast("int")
    return points.withColumns({"cluster": nearest_cluster, "distance": min_distance})


def _summarise_clusters(assignments: DataFrame) -> list[Row]:
    """Collect summary statistics for each non-empty cluster, sorted by cluster index."""
    summary = assignments.groupBy("cluster").agg(
        F.array(*map(F.avg, SHARE_COLUMNS)).alias("mean"),
        (
            F.array(*map(F.min, SHARE_COLUMNS)) != F.array(*map(F.max, SHARE_COLUMNS))
        ).alias("is_divisible"),
        F.max("distance").alias("radius"),
        F.array(*(F.max_by(name, "distance") for name in SHARE_COLUMNS)).alias(
            "outermost"
        ),
    )
    return sorted(summary.collect())


def _max_centroid_shift(centroids: Sequence[Point], means: Sequence[Point]) -> float:
    return max(
        abs(a - b)
        for centroid, mean in zip(centroids, means)
        for a, b in zip(centroid, mean)
    )
