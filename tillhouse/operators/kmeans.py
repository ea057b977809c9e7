"""K-means that fits multiple initializations and values of k in the same passes over the data.

Each run applies Lloyd's algorithm to all points until it converges. The runs advance in lockstep,
so one Spark job computes an iteration for all of them, and tasks return only partial aggregates.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, min_by, posexplode

from tillhouse.functions.columns import nested_literal, named_columns
from tillhouse.sources.scratch import materialize

Seeding = Literal["random", "k-means++"]

# A run has converged once updating its centroids reduces the inertia by less than this fraction.
TOLERANCE = 1e-5


class Points:
    """The ``rows`` to cluster, and a materialized table of their ``count`` distinct points, each with a ``weight``."""

    def __init__(self, df: DataFrame, features: Sequence[str]):
        self.rows, self.features = df, tuple(features)
        self.distinct = materialize(
            df.groupBy(*features).agg(*named_columns(weight="double(count(*))"))
        )
        self.count = self.distinct.count()


@dataclass(frozen=True)
class Clustering:
    """A fitted k-means model.

    Each point is assigned to the nearest centroid in ``anchors``. ``means`` and ``inertias`` describe those clusters.
    """

    features: tuple[str, ...]
    anchors: np.ndarray
    means: np.ndarray
    sizes: np.ndarray
    inertias: np.ndarray

    @property
    def k(self) -> int:
        """The number of clusters."""
        return len(self.anchors)

    @property
    def inertia(self) -> float:
        """The sum of squared distances from each point to its cluster's mean."""
        return float(self.inertias.sum())

    def assign(self, points: DataFrame) -> DataFrame:
        """Add each point's ``cluster`` and its ``distance`` to that cluster's mean."""
        with_centroids = points.select(
            "*",
            _centroids_literal(self.anchors).alias("anchors"),
            _centroids_literal(self.means).alias("means"),
        )
        cluster = nearest_centroid_sql(self.features, "anchors", self.k)
        distance = (
            f"sqrt({_squared_distances_sql(self.features, 'means', self.k)}[{cluster}])"
        )
        return with_centroids.select(
            *points.columns, *named_columns(cluster=cluster, distance=distance)
        )


def nearest_centroid_sql(
    features: Sequence[str], centroids_col: str, max_k: int
) -> str:
    """Build SQL for the index of the nearest of up to ``max_k`` centroids, stored in one flat array column."""
    distances = _squared_distances_sql(features, centroids_col, max_k)
    return f"int(array_position({distances}, array_min({distances})) - 1)"


def fit_kmeans(
    points: Points,
    k_values: Iterable[int],
    seeding: Seeding = "k-means++",
    starts: int = 10,
    max_iterations: int = 300,
    seed: int = 42,
) -> dict[int, Clustering]:
    """Return the lowest-inertia clustering for each k across ``starts`` initializations.

    If there are fewer than k distinct points, each becomes its own cluster.
    """
    k_values = sorted(k_values)
    if not (points.count and k_values):
        origin = np.zeros((1, len(points.features)))
        return dict.fromkeys(
            k_values,
            Clustering(
                points.features, origin, origin, np.zeros(1, dtype=int), np.zeros(1)
            ),
        )

    initial_centroids = draw_seeds(
        points, min(k_values[-1], points.count), seeding, starts, seed
    )
    active_runs = {
        (k, start): initial_centroids[start, :k]
        for k in k_values
        for start in range(starts)
    }
    fits: dict[tuple[int, int], Clustering] = {}
    for _ in range(max_iterations):
        results = dict(
            zip(active_runs, _lloyd_pass(points, list(active_runs.values())))
        )
        fits |= {run: fit for run, (fit, _) in results.items()}
        active_runs = {
            run: centroids
            for run, result in results.items()
            if (centroids := _update_centroids(*result)) is not None
        }
        if not active_runs:
            break
    # Compare as float32 so that nondeterministic rounding in the sums does not break ties between equal fits.
    return {
        k: min(
            (fits[k, start] for start in range(starts)),
            key=lambda fit: np.float32(fit.inertia),
        )
        for k in k_values
    }


def draw_seeds(
    points: Points, k: int, seeding: Seeding, starts: int, seed: int
) -> np.ndarray:
    """Sample ``k`` distinct initial centroids per start, uniformly or weighted by squared distance to those already chosen.

    Each draw picks the point with the smallest exponential sampling key. The key is derived from the
    point's hash, so the result does not depend on row order.
    """
    features = points.features
    centroids = [[] for _ in range(starts)]
    rounded_features = ", ".join(f"rint({name} * 1e7)" for name in features)
    uniform = f"(shiftrightunsigned(xxhash64({int(seed)}L, start, size(drawn), {rounded_features}), 11) + 1) / pow(2, 53)"
    for draw in range(k):
        min_sq_dist = (
            f"array_min({_squared_distances_sql(features, 'drawn', draw)})"
            if draw
            else "1D"
        )
        sampling_key = f"try_divide(-ln({uniform}), weight * {f'sign({min_sq_dist})' if seeding == 'random' else min_sq_dist})"
        chosen_centroids = posexplode(
            nested_literal(centroids, "ARRAY<ARRAY<DOUBLE>>")
        ).alias("start", "drawn")
        # Scalar columns allow a hash aggregate. With an array, Spark would sort all points by start.
        next_centroid = (min_by(name, "_time") for name in features)
        candidates = points.distinct.select("*", chosen_centroids).withColumn(
            "_time", expr(sampling_key)
        )
        for start, *point in candidates.groupBy("start").agg(*next_centroid).collect():
            centroids[start] += point
    return np.reshape(centroids, (starts, k, len(features)))


def _lloyd_pass(
    points: Points, models: Sequence[np.ndarray]
) -> list[tuple[Clustering, np.ndarray]]:
    """Run one Lloyd iteration per set of centroids, returning each clustering and the point farthest from its centroid."""
    num_features = len(points.features)

    # Nested and self-contained so that executors do not need this package installed.
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((2 + num_features, len(centroids))) for centroids in models]
        farthest = [[] for _ in models]
        for batch in batches:
            *feature_arrays, weights = (column.to_numpy() for column in batch.columns)
            for model_index, centroids in enumerate(models):
                # Loop over centroids so that each NumPy operation is vectorized over a whole column.
                labels, min_sq_dist = np.zeros(len(weights), np.intp), np.full(
                    len(weights), np.inf
                )
                for cluster_id, centroid in enumerate(centroids):
                    sq_dist = np.square(feature_arrays[0] - centroid[0])
                    for values, coord in zip(feature_arrays[1:], centroid[1:]):
                        sq_dist += np.square(values - coord)
                    np.maximum(labels, (sq_dist < min_sq_dist) * cluster_id, out=labels)
                    np.minimum(min_sq_dist, sq_dist, out=min_sq_dist)
                offsets = [
                    values - coords.take(labels)
                    for values, coords in zip(feature_arrays, centroids.T)
                ]
                sums[model_index] += [
                    np.bincount(labels, weights * term, len(centroids))
                    for term in (1, min_sq_dist, *offsets)
                ]
                farthest_index = min_sq_dist.argmax()
                farthest[model_index] = max(
                    farthest[model_index],
                    [
                        values[farthest_index]
                        for values in (min_sq_dist, *feature_arrays)
                    ],
                )
        list_type = pa.list_(pa.float64())
        yield pa.record_batch(
            {
                "sums": pa.array(map(np.ravel, sums), list_type),
                "farthest": pa.array(farthest, list_type),
            }
        )

    partial_aggs = points.distinct.mapInArrow(
        aggregate_partition, "sums ARRAY<DOUBLE>, farthest ARRAY<DOUBLE>"
    ).collect()
    results = []
    for model_index, centroids in enumerate(models):
        model_aggs = partial_aggs[model_index :: len(models)]
        sizes, sq_dist_sums, *offset_sums = np.sum(
            [row.sums for row in model_aggs], axis=0
        ).reshape(2 + num_features, -1)
        shifts = np.transpose(offset_sums) / np.maximum(sizes, 1)[:, None]
        inertias = np.maximum(sq_dist_sums - sizes * (shifts**2).sum(axis=1), 0)
        fit = Clustering(
            points.features, centroids, centroids + shifts, sizes.astype(int), inertias
        )
        results.append((fit, np.array(max(row.farthest for row in model_aggs)[1:])))
    return results


def _update_centroids(fit: Clustering, farthest: np.ndarray) -> np.ndarray | None:
    """Return the cluster means as the next centroids, or None if the run has converged.

    Lloyd iterations alone cannot repopulate an empty cluster or reach an isolated outlier. If merging two
    clusters adds less inertia than the farthest point contributes, they are merged and that point becomes a centroid.
    """
    sizes = fit.sizes.astype(float)
    means = fit.means.copy()

    def compute_merge_cost(pair: tuple[int, int]) -> float:
        a, b = pair
        return (
            sizes[a]
            * sizes[b]
            / max(sizes[a] + sizes[b], 1)
            * ((means[a] - means[b]) ** 2).sum()
        )

    best_pair = min(combinations(range(fit.k), 2), key=compute_merge_cost, default=None)
    if (
        best_pair
        and compute_merge_cost(best_pair)
        < ((means[sizes > 0] - farthest) ** 2).sum(axis=1).min()
    ):
        indices = list(best_pair)
        means[indices] = (
            sizes[indices] @ means[indices] / max(sizes[indices].sum(), 1),
            farthest,
        )
        return means
    return (
        means
        if sizes @ ((means - fit.anchors) ** 2).sum(axis=1) > TOLERANCE * fit.inertia
        else None
    )


def _squared_distances_sql(
    features: Sequence[str], centroids_col: str, max_k: int
) -> str:
    def build_distance_sql(cluster_id: int) -> str:
        coordinates = enumerate(features, cluster_id * len(features))
        return " + ".join(
            f"pow({name} - get({centroids_col}, {position}), 2)"
            for position, name in coordinates
        )

    return f"array({', '.join(map(build_distance_sql, range(max_k)))})"


def _centroids_literal(centroids: np.ndarray) -> Column:
    return nested_literal(centroids.ravel().tolist(), "ARRAY<DOUBLE>")
