"""Approximate the mean Euclidean silhouette score in one pass, without a self-join of the points.

MLlib's Euclidean silhouette uses squared distances, which can favour a different number of clusters.
"""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import inline

from tillhouse.functions.columns import nested_literal, named_columns
from tillhouse.operators.kmeans import Clustering, Points, nearest_centroid_sql
from tillhouse.sources.scratch import materialize

# Grid cells per root-mean-square cluster radius, independent of the number of points. Cells widen with
# distance from the centroid, so the cell count grows only logarithmically with a long tail.
CELLS_PER_RADIUS = 4


def _aggregate_grid_cells(
    points: Points, clusterings: Sequence[Clustering]
) -> list[float]:
    """Return the mean silhouette score of each clustering. Each must have at least two clusters.

    Points are aggregated by cluster and grid cell. The mean distance between two cells is a second-order
    approximation from their means and variances, and is exact when each cell holds a single point. Each
    pair of clusters is compared independently.
    """
    if not clusterings:
        return []
    features = list(points.features)

    # Nested and self-contained so that executors do not need this package installed.
    def sum_distances(
        source_pdf: pd.DataFrame, target_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        totals = []
        for start in range(0, len(source_pdf), 256):
            batch = source_pdf[start : start + 256]
            sq_distances = sum(
                np.subtract.outer(batch[name].values, target_pdf[name].values) ** 2
                for name in features
            )
            # Only variance perpendicular to the line between two cells increases their mean distance.
            sq_distances += np.add.outer(
                batch.variance.values, target_pdf.variance.values
            ) * (1 - 1 / len(features))
            totals += list(np.sqrt(sq_distances) @ target_pdf.n.values)
        target_counts = target_pdf.n.sum() - (source_pdf.cluster == source_pdf.target)
        return source_pdf[["model", "cluster", "target", "pool", "n"]].assign(
            total=totals, partners=target_counts
        )

    cells_df = _pools(points, clusterings)
    pair_cols = ("model", "cluster", "target")
    num_partitions = points.distinct.sparkSession.sparkContext.defaultParallelism
    sources = cells_df.selectExpr("*", "explode(sequence(0, k - 1)) AS target")
    targets = cells_df.withColumnRenamed("cluster", "target").selectExpr(
        "*", "explode(sequence(0, k - 1)) AS cluster"
    )
    sources, targets = (
        df.toDF(*df.columns).repartition(num_partitions, *pair_cols).groupBy(*pair_cols)
        for df in (sources, targets)
    )
    schema = "model INT, cluster INT, target INT, pool BIGINT, n DOUBLE, total DOUBLE, partners DOUBLE"
    distance_aggs = named_columns(
        inside="min(try_divide(total, partners)) FILTER (WHERE target = cluster)",
        outside="min(try_divide(total, partners)) FILTER (WHERE target <> cluster)",
    )
    by_cell = (
        sources.cogroup(targets)
        .applyInPandas(sum_distances, schema)
        .groupBy("model", "pool", "n")
    )
    silhouette_sql = (
        "coalesce(try_divide(outside - inside, greatest(inside, outside)), 0)"
    )
    scores = dict(
        by_cell.agg(*distance_aggs)
        .groupBy("model")
        .agg(F.expr(f"sum(n * {silhouette_sql}) / sum(n)"))
        .collect()
    )
    # Round so that floating-point error cannot break a tie between equivalent clusterings.
    return [round(scores[model_id], 10) for model_id in range(len(clusterings))]


def _pools(points: Points, clusterings: Sequence[Clustering]) -> DataFrame:
    """Compute the weight ``n``, mean and total ``variance`` of the points in each grid cell, per clustering."""
    features = points.features
    model_params = [
        {
            "model": model_id,
            "k": clustering.k,
            "anchors": clustering.anchors.ravel().tolist(),
            "means": clustering.means.tolist(),
            "radii": np.sqrt(
                clustering.inertias / np.maximum(clustering.sizes, 1)
            ).tolist(),
        }
        for model_id, clustering in enumerate(clusterings)
    ]
    schema = "model INT, k INT, anchors ARRAY<DOUBLE>, means ARRAY<ARRAY<DOUBLE>>, radii ARRAY<DOUBLE>"
    exploded_df = points.distinct.select(
        "*", inline(nested_literal(model_params, f"ARRAY<STRUCT<{schema}>>"))
    )
    assigned_df = exploded_df.select(
        "*",
        *named_columns(
            cluster=nearest_centroid_sql(
                features, "anchors", max(c.k for c in clusterings)
            )
        ),
    )
    offsets = [
        f"({name} - means[cluster][{axis}])" for axis, name in enumerate(features)
    ]
    cell_coords = (
        F.expr(
            f"rint(asinh(try_divide({offset}, radii[cluster])) * {CELLS_PER_RADIUS})"
        )
        for offset in offsets
    )

    def weighted_mean(expr: str) -> str:
        return f"sum(weight * {expr}) / sum(weight)"

    variance_sql = " + ".join(
        f"{weighted_mean(f'pow({offset}, 2)')} - pow({weighted_mean(offset)}, 2)"
        for offset in offsets
    )
    moments = {
        "n": "sum(weight)",
        "variance": f"greatest({variance_sql}, 0)",
        **{name: weighted_mean(name) for name in features},
    }
    cells_df = assigned_df.groupBy("model", "k", "cluster", *cell_coords).agg(
        *named_columns(**moments)
    )
    return materialize(
        cells_df.selectExpr(
            "model", "k", "cluster", "monotonically_increasing_id() AS pool", *moments
        )
    )
