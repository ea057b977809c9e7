"""Customer segmentation: k-means on recency, frequency and monetary value (RFM), with clusters named by rank."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from tillhouse.functions.columns import (
    nested_literal,
    create_literal_df,
    exact_mean,
    money_sum,
    named_columns,
    percentage,
    quoted,
)
from tillhouse.operators import hypothesis
from tillhouse.operators.crosstab import crosstab
from tillhouse.operators.distribution import quantiles
from tillhouse.operators.kmeans import Clustering, Points, Seeding, fit_kmeans
from tillhouse.operators.scaling import principal_components, standardize
from tillhouse.operators.silhouette import _aggregate_grid_cells

logger = logging.getLogger(__name__)

SEED = 42
CLUSTER_COUNTS = range(2, 9)

# Frequency and spend have long tails, so they are log-transformed before clustering.
SCALED_FEATURES = {
    "z_recency": "recency_days",
    "z_frequency": "log1p(frequency)",
    "z_monetary": "log1p(monetary)",
}

# Segment names from best to worst, keyed by cluster count. Other counts fall back to numbered names.
SEGMENT_NAMES = {
    2: ("High-Value", "Low-Value"),
    3: ("VIP", "Regular", "At-Risk/Inactive"),
    4: ("VIP", "Regular", "At-Risk", "Inactive/New"),
}

_RFM_MEANS = {
    "recency_mean": f"bround({exact_mean('recency_days')}, 2)",
    "frequency_mean": f"bround({exact_mean('frequency')}, 2)",
    "monetary_mean": f"bround({exact_mean('monetary')}, 2)",
}


@dataclass(frozen=True)
class Candidate:
    """A fitted clustering with its initialisation method and silhouette score."""

    fit: Clustering
    seeding: Seeding
    silhouette: float


@dataclass(frozen=True)
class Segments:
    """Customer features with each customer's ``cluster`` and ``segment``; ``names`` is indexed by cluster."""

    customers: DataFrame
    names: tuple[str, ...]


def scale_features(features: DataFrame) -> DataFrame:
    """Add the three standardised RFM columns used for clustering."""
    return standardize(features, SCALED_FEATURES)


def pca_projection(features: DataFrame) -> DataFrame:
    """Project each buyer onto the first two principal components of the scaled features."""
    projected_df = principal_components(
        scale_features(features), list(SCALED_FEATURES), 2
    )
    return projected_df.select(
        "customer_id", "pca_1", "pca_2", "explained_1", "explained_2"
    )


def build_feature_points(features: DataFrame) -> Points:
    """Build scaled feature points that can be reused across clustering runs."""
    return Points(scale_features(features), list(SCALED_FEATURES))


def cluster_customers(
    features: DataFrame, k: int, seed: int = SEED
) -> tuple[DataFrame, Clustering]:
    """Fit k clusters and return the features with ``cluster`` and ``distance`` columns, plus the fitted model."""
    points = build_feature_points(features)
    model = fit_kmeans(points, [k], seed=seed)[k]
    logger.info(
        "Fitted %d clusters with inertia %.6g and centres %s",
        model.k,
        model.inertia,
        model.means.round(4).tolist(),
    )
    return model.assign(points.rows), model


def cluster_centres(customers_df: DataFrame, model: Clustering) -> DataFrame:
    """Return the size and scaled centroid of each non-empty cluster, with the model's total inertia."""
    rows = (
        {
            "cluster": cluster,
            "customers": size,
            **dict(zip(model.features, centroid)),
            "inertia": model.inertia,
        }
        for cluster, (size, centroid) in enumerate(
            zip(model.sizes.tolist(), model.means.tolist())
        )
        if size
    )
    centroid_fields = ", ".join(f"{name} DOUBLE" for name in model.features)
    return create_literal_df(
        customers_df.sparkSession,
        rows,
        f"cluster INT, customers BIGINT, {centroid_fields}, inertia DOUBLE",
    )


def fit_candidates(
    points: Points, k_values: Sequence[int], seeding: Seeding, seed: int = SEED
) -> list[Candidate]:
    """Fit and score a clustering for each k below the number of distinct points."""
    models = list(
        fit_kmeans(
            points, [k for k in k_values if k < points.count], seeding, seed=seed
        ).values()
    )
    return [
        Candidate(model, seeding, score)
        for model, score in zip(models, _aggregate_grid_cells(points, models))
    ]


def best(candidates: Sequence[Candidate]) -> Candidate:
    """Return the candidate with the highest silhouette score, taking the first on a tie."""
    return max(candidates, key=lambda candidate: candidate.silhouette)


def compare_candidates(points: Points, candidates: Sequence[Candidate]) -> DataFrame:
    """Return one row of metrics per candidate, flagging the best one."""
    rows = (
        {
            "k": candidate.fit.k,
            "seeding": candidate.seeding,
            "inertia": candidate.fit.inertia,
            "silhouette": candidate.silhouette,
            "cluster_sizes": sorted(candidate.fit.sizes.tolist(), reverse=True),
            "is_best": candidate is best(candidates),
        }
        for candidate in candidates
    )
    schema = "k INT, seeding STRING, inertia DOUBLE, silhouette DOUBLE, cluster_sizes ARRAY<BIGINT>, is_best BOOLEAN"
    return create_literal_df(points.rows.sparkSession, rows, schema)


def choose_clustering(
    points: Points, seed: int = SEED
) -> tuple[Clustering, list[Candidate], list[Candidate]]:
    """Select k using random initialisation, then compare that model with a k-means++ fit for the same k.

    Returns the best model, the candidates for k and the two finalists. With too few distinct points
    to compare values of k, there are no candidates and all customers form one cluster.
    """
    k_candidates = fit_candidates(points, CLUSTER_COUNTS, "random", seed)
    if not k_candidates:
        return fit_kmeans(points, [1], seed=seed)[1], [], []
    best_random_init = best(k_candidates)
    finalists = [
        *fit_candidates(points, [best_random_init.fit.k], "k-means++", seed),
        best_random_init,
    ]
    return best(finalists).fit, k_candidates, finalists


def name_segments(clustered: DataFrame) -> Segments:
    """Assign segment names to clusters in order of their mean RFM rank."""
    cluster_means = (
        clustered.groupBy("cluster").agg(*named_columns(**_RFM_MEANS)).collect()
    )
    # Lower scores are better. Each metric is ranked separately, and ties get their average rank.
    scores = {
        row.cluster: (row.recency_mean, -row.frequency_mean, -row.monetary_mean)
        for row in cluster_means
    }

    def sum_ranks(cluster: int) -> float:
        pairs = (
            pair
            for other_scores in scores.values()
            for pair in zip(scores[cluster], other_scores)
        )
        return sum(
            (other_score < score) + (other_score == score) / 2
            for score, other_score in pairs
        )

    ranked_names = SEGMENT_NAMES.get(len(scores)) or [
        f"Segment-{rank}" for rank in range(1, len(scores) + 1)
    ]
    name_by_cluster = dict(zip(sorted(sorted(scores), key=sum_ranks), ranked_names))
    names = tuple(name_by_cluster[cluster] for cluster in sorted(scores))
    return Segments(
        clustered.withColumn(
            "segment", nested_literal(names, "ARRAY<STRING>")[col("cluster")]
        ),
        names,
    )


def segment_profile(segments: Segments) -> DataFrame:
    """Summarise each segment's size, purchase behaviour and revenue share, rounding half to even."""
    customers_df = segments.customers
    median_cents_df = quantiles(
        customers_df, ["cluster"], "monetary * 100", {"median_cents": 0.5}
    )
    totals_df = customers_df.groupBy("segment", "cluster").agg(
        *named_columns(
            customers="count(*)",
            total_revenue=money_sum("monetary"),
            **_RFM_MEANS,
            aov_mean=_rounded_mean("avg(avg_order_value)", 2),
            discount_pct_mean=f"bround({exact_mean('CAST(discount_usage_pct AS DECIMAL(5, 2))')}, 2)",
            discount_users="count_if(discount_usage_pct > 0)",
        )
    )
    # Both sides have one row per cluster, so the broadcast and the unpartitioned windows stay small.
    return totals_df.join(broadcast(median_cents_df), "cluster").select(
        "segment",
        "cluster",
        "customers",
        "total_revenue",
        *_RFM_MEANS,
        *named_columns(monetary_median="rint(median_cents) / 100"),
        "aov_mean",
        "discount_pct_mean",
        *named_columns(
            pct_customers=f"bround({percentage('customers', 'sum(customers) OVER ()')}, 1)",
            pct_revenue=f"bround({percentage('total_revenue', 'sum(total_revenue) OVER ()')}, 1)",
            pct_used_discount=f"bround({percentage('discount_users', 'customers')}, 1)",
        ),
    )


def segment_mix(segments: Segments) -> DataFrame:
    """Cross-tabulate segments by country, age range and preferred channel, including empty cells."""
    unpivot_sql = "stack(3, 'country', country, 'age_range', age_range, 'preferred_channel', preferred_channel)"
    unpivoted_df = segments.customers.selectExpr(
        "segment", "avg_order_value", f"{unpivot_sql} AS (dimension, member)"
    )
    segment_literals = [quoted(name) for name in segments.names] or ["string(NULL)"]
    return crosstab(
        unpivoted_df,
        "member",
        "segment",
        segment_literals,
        ["dimension"],
        aov="avg(avg_order_value)",
    ).select(
        "dimension",
        "member",
        "segment",
        *named_columns(
            customers="observed",
            member_customers="row_total",
            pct_of_member=percentage("observed", "row_total"),
            pct_of_segment=f"coalesce({percentage('observed', 'column_total')}, 0)",
            mean_aov=f"coalesce({_rounded_mean('aov', 1)}, 0)",
        ),
    )


def mann_whitney_spend(clustered: DataFrame) -> DataFrame:
    """Run a Mann-Whitney U test for a difference in spend between two clusters."""
    return hypothesis.mann_whitney_test(
        clustered, "monetary", "cluster"
    ).withColumnRenamed("n", "customers")


def kruskal_wallis_spend(clustered: DataFrame, k: int) -> DataFrame:
    """Run a Kruskal-Wallis test for differences in spend across k clusters."""
    return hypothesis.kruskal_wallis_test(
        clustered, "monetary", "cluster", k
    ).withColumnRenamed("n", "customers")


def spend_normality(
    clustered: DataFrame, sample_size: int = 50, seed: int = SEED
) -> DataFrame:
    """Test a sample of each cluster's spend for normality. Informational only; the rank tests do not depend on it."""
    results_df = hypothesis.sampled_normality_tests(
        clustered, "monetary", "cluster", "customer_id", sample_size, seed
    )
    return results_df.withColumnRenamed("sample_keys", "sample_customers")


def _rounded_mean(mean_sql: str, digits: int) -> str:
    """Return SQL that rounds a mean half to even, first removing floating-point error that would hide an exact half."""
    return f"bround(round({mean_sql}, 9), {digits})"
