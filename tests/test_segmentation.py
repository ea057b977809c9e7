"""Test clustering and segmentation against brute-force NumPy and pandas implementations."""

from decimal import Decimal
from unittest import mock

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import PLANS, collect_sorted_rows
from tillhouse.customers import segmentation
from tillhouse.functions.probability import shapiro_wilk
from tillhouse.jobs import analysis
from tillhouse.operators import kmeans
from tillhouse.operators.silhouette import _aggregate_grid_cells
from tillhouse.plans import customers as plans
from tillhouse.plans.inputs import model
from tillhouse.sources.lake import Lake

FEATURE_COLUMNS = list(segmentation.SCALED_FEATURES)


def pairwise_distances(a, b):
    return np.linalg.norm(a[:, None] - b, axis=2)


def cluster_means(points, labels):
    return np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )


def find_min_inertia(points, k, starts=40):
    rng = np.random.default_rng(0)
    min_inertia = np.inf
    for _ in range(starts):
        centroids = rng.choice(points, 1)
        while len(centroids) < k:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(40):
            centroids = cluster_means(
                points, pairwise_distances(points, centroids).argmin(axis=1)
            )
        min_inertia = min(
            min_inertia, (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()
        )
    return min_inertia


def exact_silhouette(points, labels, first=None):
    """Return the mean silhouette score, optionally scoring only the first ``first`` points against the full dataset."""
    one_hot = np.eye(labels.max() + 1)[labels]
    coords = points.T.copy()
    sizes = one_hot.sum(axis=0)
    own_mask = one_hot[:first]
    dist_sums = np.array(
        [
            np.sqrt(((coords - point[:, None]) ** 2).sum(axis=0)) @ one_hot
            for point in points[:first]
        ]
    )
    a = (dist_sums * own_mask).sum(axis=1) / np.maximum(own_mask @ sizes - 1, 1)
    b = np.where(own_mask > 0, np.inf, dist_sums / sizes).min(axis=1)
    return np.where(own_mask @ sizes > 1, (b - a) / np.maximum(a, b), 0).mean()


def assert_is_good_clustering(points, labels, k):
    assert set(labels) == set(range(k))
    centroid_distances = pairwise_distances(points, cluster_means(points, labels))
    assigned_distances = centroid_distances[np.arange(len(points)), labels]
    assert np.mean(assigned_distances <= centroid_distances.min(axis=1) + 1e-12) >= 0.99
    assert (assigned_distances**2).sum() <= 1.05 * find_min_inertia(points, k) + 1e-12
    return assigned_distances


def make_points(spark, points):
    return kmeans.Points(
        spark.createDataFrame(pd.DataFrame(points, columns=FEATURE_COLUMNS)),
        FEATURE_COLUMNS,
    )


@pytest.fixture(scope="module")
def buyers(stated):
    query = "SELECT * REPLACE (monetary::DOUBLE AS monetary) FROM customer_features NATURAL JOIN scaled_features"
    return stated.sql(query).df().set_index("customer_id").sort_index()


@pytest.fixture(scope="module")
def clustered(spark, sample_dir, buyers):
    return buyers.join(
        plans.kmeans_clusters(spark, sample_dir).toPandas().set_index("customer_id"),
        how="outer",
    )


@pytest.fixture(scope="module")
def segments(clustered):
    means = (
        clustered.groupby("cluster")[["monetary", "frequency", "recency_days"]]
        .mean()
        .round(2)
    )
    ranked_clusters = (
        (means * [-1, -1, 1]).rank().mean(axis=1).sort_values(kind="stable").index
    )
    segment_names = dict(
        zip(ranked_clusters, ["VIP", "Regular", "At-Risk", "Inactive/New"])
    )
    return clustered.assign(segment=clustered.cluster.map(segment_names))


def test_customer_clusters_are_near_optimal(clustered):
    distances = assert_is_good_clustering(
        clustered[FEATURE_COLUMNS].to_numpy(), clustered.cluster.to_numpy(), 4
    )
    assert clustered.distance.tolist() == approx(distances)


def test_clusters_do_not_depend_on_partitioning(
    spark, sample_dir, clustered, as_if_large
):
    rerun_df = plans.kmeans_clusters(spark, sample_dir)
    assert collect_sorted_rows(rerun_df, "customer_id", "cluster") == list(
        clustered.cluster.items()
    )


def test_centroids_equal_cluster_means(spark, sample_dir, clustered):
    centroids = plans.cluster_centres(spark, sample_dir).toPandas()
    assert centroids[FEATURE_COLUMNS].to_numpy() == approx(
        clustered.groupby("cluster")[FEATURE_COLUMNS].mean().to_numpy()
    )
    assert centroids.inertia.tolist() == approx([(clustered.distance**2).sum()] * 4)


DATASET_GENERATORS = {
    "blobs": lambda rng: np.vstack(
        [rng.normal(centre, 0.25, (300, 3)) for centre in (-1.5, 0, 1.5)]
    ),
    "one cloud": lambda rng: rng.normal(size=(1500, 3)),
    "a third are copies": lambda rng: np.vstack(
        [np.full((400, 3), 0.3), rng.normal(size=(800, 3))]
    ),
    "a lone outlier": lambda rng: np.vstack(
        [rng.normal(0, 0.5, (400, 3)), [[15, 15, 15]]]
    ),
    "a speck and an outlier": lambda rng: np.vstack(
        [rng.normal(0, 1e-4, (400, 3)), [[20, 20, 20]]]
    ),
    "seven points": lambda rng: rng.normal(size=(7, 3)),
}


@pytest.mark.parametrize("shape", DATASET_GENERATORS)
def test_kmeans_and_silhouette_on_edge_case_datasets(spark, shape):
    points = DATASET_GENERATORS[shape](np.random.default_rng(5))
    spark_points = make_points(spark, points)
    fits = kmeans.fit_kmeans(spark_points, [2, 3, 6], "random")
    for (k, fit), silhouette in zip(
        fits.items(),
        _aggregate_grid_cells(spark_points, list(fits.values())),
        strict=True,
    ):
        labels = pairwise_distances(points, fit.anchors).argmin(axis=1)
        assert fit.inertia == approx(
            (assert_is_good_clustering(points, labels, k) ** 2).sum()
        )
        assert silhouette == approx(exact_silhouette(points, labels), abs=0.01)


def test_silhouette_is_accurate_on_large_heavy_tailed_dataset(spark):
    points = np.random.default_rng(6).standard_t(3, size=(150_000, 3)) * 4
    spark_points = make_points(spark, points)
    fit = kmeans.fit_kmeans(spark_points, [3], starts=1, max_iterations=5)[3]
    labels = pairwise_distances(points, fit.anchors).argmin(axis=1)
    assert _aggregate_grid_cells(spark_points, [fit]) == approx(
        [exact_silhouette(points, labels, first=2000)], abs=0.015
    )


def test_lloyd_iterations_run_for_every_initialization(spark):
    with mock.patch.object(
        kmeans, "_lloyd_pass", wraps=kmeans._lloyd_pass
    ) as lloyd_spy:
        kmeans.fit_kmeans(
            make_points(
                spark, DATASET_GENERATORS["one cloud"](np.random.default_rng(1))
            ),
            [2, 3],
            max_iterations=2,
        )
    assert [
        len({centroids.tobytes() for centroids in call.args[1]})
        for call in lloyd_spy.call_args_list
    ] == [20, 20]


def test_only_kmeans_plus_plus_favours_distant_seeds(spark):
    points = make_points(
        spark, DATASET_GENERATORS["a speck and an outlier"](np.random.default_rng(1))
    )
    outlier_counts = [
        (kmeans.draw_seeds(points, 2, init, 20, 42)[..., 0] > 1).sum()
        for init in ("random", "k-means++")
    ]
    assert outlier_counts[0] <= 1 and outlier_counts[1] == 20


def test_empty_cluster_is_reinitialized(spark, monkeypatch):
    points = np.array([[0, 0, 0], [0, 0, 1], [5, 5, 5.0]])
    monkeypatch.setattr(
        kmeans, "draw_seeds", lambda *_: np.array([[[1, 1, 1], [99, 99, 99.0]]])
    )
    assert sorted(
        kmeans.fit_kmeans(make_points(spark, points), [2], starts=1)[2].sizes
    ) == [1, 2]


def test_segment_profile(spark, sample_dir, segments):
    actual = (
        plans.segment_profile(spark, sample_dir)
        .toPandas()
        .set_index("segment")
        .sort_index()
    )
    groups = segments.groupby("segment")
    assert actual.customers.tolist() == groups.size().tolist()
    expected_means = groups[
        [
            "recency_days",
            "frequency",
            "monetary",
            "avg_order_value",
            "discount_usage_pct",
        ]
    ].mean()
    actual_means = actual[
        [
            "recency_mean",
            "frequency_mean",
            "monetary_mean",
            "aov_mean",
            "discount_pct_mean",
        ]
    ]
    assert actual_means.to_numpy() == approx(expected_means.round(2).to_numpy())
    expected_medians = [
        float(round(Decimal(f"{median:.3f}"), 2)) for median in groups.monetary.median()
    ]
    assert actual.monetary_median.tolist() == expected_medians
    assert (
        actual.pct_revenue.tolist()
        == (100 * groups.monetary.sum() / segments.monetary.sum()).round(1).tolist()
    )
    discount_user_pct = groups.discount_usage_pct.agg(
        lambda pct: 100 * (pct > 0).mean()
    )
    assert actual.pct_used_discount.tolist() == discount_user_pct.round(1).tolist()


def test_segment_mix(spark, sample_dir, segments):
    actual = (
        plans.segment_mix(spark, sample_dir)
        .toPandas()
        .sort_values(["member", "segment"])
    )
    for dimension in ("country", "age_range", "preferred_channel"):
        cells = actual[actual.dimension == dimension]
        counts = pd.crosstab(segments[dimension], segments.segment)
        assert cells.customers.tolist() == counts.to_numpy().ravel().tolist()
        assert cells.pct_of_member.tolist() == approx(
            100 * counts.div(counts.sum(axis=1), axis=0).to_numpy().ravel()
        )
        assert cells.pct_of_segment.tolist() == approx(
            100 * (counts / counts.sum()).to_numpy().ravel()
        )
        aov = segments.pivot_table(
            "avg_order_value", dimension, "segment", fill_value=0
        )
        assert cells.mean_aov.tolist() == approx(
            aov.to_numpy().ravel(), abs=0.05 + 1e-9
        )


def test_kruskal_wallis_and_mann_whitney_rank_sums(spark, sample_dir, clustered):
    expected = clustered.monetary.rank().groupby(clustered.cluster).agg(["size", "sum"])
    actual = collect_sorted_rows(
        plans.kruskal_wallis_spend(spark, sample_dir),
        "cluster",
        "customers",
        "rank_sum",
    )
    assert actual == list(expected.itertuples())
    binary_labels = (
        plans.kmeans_clusters(spark, sample_dir, k=2)
        .toPandas()
        .set_index("customer_id")
        .cluster
    )
    rank_sum = clustered.monetary.rank()[binary_labels == 0].sum()
    assert plans.mann_whitney_spend(spark, sample_dir).first().rank_sum_0 == rank_sum


def test_shapiro_wilk_runs_on_sample_of_each_cluster(spark, sample_dir, clustered):
    rows = plans.spend_normality(spark, sample_dir).collect()
    assert sorted(row.cluster for row in rows) == [0, 1, 2, 3]
    for row in rows:
        sample = clustered.loc[row.sample_customers]
        assert sample.index.nunique() == row.sample_size == 50 and set(
            sample.cluster
        ) == {row.cluster}
        assert (
            row.sample_values == sample.monetary.tolist() == sorted(row.sample_values)
        )
        assert (row.w_statistic, row.p_value) == shapiro_wilk(row.sample_values)


def test_principal_components(spark, sample_dir, buyers):
    points = buyers[FEATURE_COLUMNS].to_numpy()
    _, singular, components = np.linalg.svd(points, full_matrices=False)
    components = [vector * np.sign(max(vector, key=abs)) for vector in components[:2]]
    actual = (
        plans.pca_projection(spark, sample_dir).toPandas().sort_values("customer_id")
    )
    assert actual[["pca_1", "pca_2"]].to_numpy() == approx(
        points @ np.transpose(components), abs=1e-9
    )
    assert actual[["explained_1", "explained_2"]].iloc[0].tolist() == approx(
        singular[:2] ** 2 / (singular**2).sum()
    )


def test_segmentation_end_to_end(spark, sample_dir, buyers, tmp_path):
    reports = analysis.segment_customers(
        Lake(spark, tmp_path), model(spark, sample_dir)
    )
    k_scores = reports["cluster_counts"].toPandas().set_index("k").sort_index()
    assert list(k_scores.index) == list(range(2, 9)) and set(
        k_scores.cluster_sizes.map(sum)
    ) == {len(buyers)}
    assert list(k_scores[k_scores.is_best].index) == [k := k_scores.silhouette.idxmax()]
    assert (
        plans.select_cluster_count(spark, sample_dir).toPandas().silhouette.tolist()
        == k_scores.silhouette.tolist()
    )

    actual = reports["customer_segments"].toPandas().sort_values("customer_id")
    points = buyers[FEATURE_COLUMNS].to_numpy()
    labels = actual.cluster.to_numpy()
    assert_is_good_clustering(points, labels, k)
    (best_fit,) = reports["cluster_finalists"].where("is_best").collect()
    assert best_fit.silhouette == approx(exact_silhouette(points, labels), abs=0.01)
    assert (
        actual.groupby("segment").monetary.mean().idxmax()
        == segmentation.SEGMENT_NAMES[k][0]
    )


@pytest.mark.parametrize(("buyers_in_shop", "distinct"), [(0, 0), (3, 1), (3, 3)])
def test_handles_fewer_customers_than_clusters(
    spark, shop, tmp_path, buyers_in_shop, distinct
):
    for n in range(buyers_in_shop):
        shop.add("customers", customer_id=n).add(
            "sales", sale_id=n, customer_id=n, total_amount=10 ** (n % distinct)
        )
    raw_dir = shop.write(tmp_path)
    expected_counts = {
        "segment_customers": buyers_in_shop,
        "pca_projection": buyers_in_shop,
        "select_cluster_count": max(distinct - 2, 0),
        "segment_profile": distinct,
        "mann_whitney_spend": 1,
    }
    assert {
        name: len(PLANS[name](spark, raw_dir).collect()) for name in expected_counts
    } == expected_counts
