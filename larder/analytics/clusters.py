"""K-means clustering of foods by nutrients. Only one summary row per cluster is collected to the driver."""

import math

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame

from larder.analytics.similarity import AXES, nutrient_points
from larder.functions.sql import array_literal, literal, aliased_columns
from larder.workspace import materialize_with_metrics

Centers = list[list[float]]

# Clustering has converged once another iteration would reduce the sum of squares by less than this fraction.
CONVERGENCE_TOLERANCE = 0.005
_ROUNDING_EPSILON = 1e-24


def cluster_by_nutrients(key_nutrient_matrix: DataFrame, k: int = 12) -> DataFrame:
    """Return (fdc_id, cluster_no, center, distance) for ``k`` non-empty, converged clusters.

    There are fewer clusters only if there are fewer distinct points. Clusters are numbered in order of lowest id.
    """
    foods = nutrient_points(key_nutrient_matrix)
    distinct_points = foods.groupBy(*AXES).agg(
        *aliased_columns(weight="double(count(*))", fdc_id="min(fdc_id)")
    )
    points, metrics = materialize_with_metrics(
        distinct_points, "points", n_points="count(*)"
    )
    if metrics["n_points"] <= k:
        centers = [list(row) for row in points.orderBy("fdc_id").select(*AXES).head(k)]
    else:
        vectors = VectorAssembler(inputCols=list(AXES), outputCol="features").transform(
            points
        )
        model = KMeans(k=k, weightCol="weight", seed=0, maxIter=10, tol=0.1).fit(
            vectors
        )
        centers = _run_lloyd_iterations(
            points, [center.tolist() for center in model.clusterCenters()], k
        )
    center_expr = (
        f"element_at({array_literal(centers, 'array<double>')}, cluster_no) AS center"
    )
    return _assign_clusters(foods, centers).selectExpr(
        "fdc_id", "cluster_no", center_expr, "sqrt(squared) AS distance"
    )


def _assign_clusters(points: DataFrame, centers: Centers) -> DataFrame:
    """Add the ``cluster_no`` of each point's nearest center and the ``squared`` distance to it."""
    squared_distance_exprs = (
        " + ".join(f"pow({axis} - {literal(x)}, 2)" for axis, x in zip(AXES, center))
        for center in centers
    )
    with_distances = points.selectExpr(
        "*",
        f"CAST(array({', '.join(squared_distance_exprs)}) AS array<double>) AS squares",
    )
    nearest_columns = aliased_columns(
        squared="array_min(squares)",
        cluster_no="int(array_position(squares, array_min(squares)))",
    )
    return with_distances.select("*", *nearest_columns)


def _run_lloyd_iterations(points: DataFrame, centers: Centers, k: int) -> Centers:
    """Run Lloyd's algorithm until convergence, reseeding empty clusters with the farthest point."""
    weighted_means = ", ".join(f"sum(weight * {axis}) / sum(weight)" for axis in AXES)
    agg_columns = aliased_columns(
        mean=f"array({weighted_means})",
        size="sum(weight)",
        cost="sum(weight * squared)",
        first_id="min(fdc_id)",
    )
    while True:
        assignments = _assign_clusters(points, centers)
        clusters = sorted(
            assignments.groupBy("cluster_no").agg(*agg_columns).collect(),
            key=lambda row: row.first_id,
        )
        centers = [centers[row.cluster_no - 1] for row in clusters]
        cost = sum(row.cost for row in clusters)
        cost_reduction = sum(
            row.size * math.dist(row.mean, center) ** 2
            for row, center in zip(clusters, centers)
        )
        if len(clusters) < k and cost > 0:
            centers.append(
                list(
                    assignments.orderBy("squared", ascending=False)
                    .select(*AXES)
                    .first()
                )
            )
        elif cost_reduction > CONVERGENCE_TOLERANCE * cost + _ROUNDING_EPSILON * sum(
            row.size for row in clusters
        ):
            centers = [row.mean for row in clusters]
        else:
            return centers
