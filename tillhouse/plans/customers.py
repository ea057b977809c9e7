"""Plans for customer features, segments, churn and value."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import churn, features, segmentation, value
from tillhouse.jobs import analysis
from tillhouse.plans.inputs import model
from tillhouse.sources.lake import Lake


def customer_feasibility(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report the size of the customer base and whether it can support a churn model."""
    return churn.assess_feasibility(features.build_customer_base(model(spark, raw_dir)))


def customer_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute recency, frequency, spend, tenure, discount usage and preferred channel for each buyer."""
    return features.customer_features(model(spark, raw_dir))


def feature_distributions(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize the spread and skewness of the six numeric customer features."""
    return features.feature_distributions(customer_features(spark, raw_dir))


def feature_histograms(spark: SparkSession, raw_dir: str, bins: int = 30) -> DataFrame:
    """Compute equal-width histograms of the six numeric customer features."""
    return features.feature_histograms(customer_features(spark, raw_dir), bins)


def order_frequency(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count customers by number of orders placed."""
    return features.order_frequency(customer_features(spark, raw_dir))


def spearman_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute Spearman rank correlations between the six numeric customer features."""
    return features.spearman_matrix(customer_features(spark, raw_dir))


def pareto_curve(
    spark: SparkSession, raw_dir: str, cutoff_pct: float = 80
) -> DataFrame:
    """Compute the cumulative revenue share of customers ranked by spend."""
    return features.pareto_curve(customer_features(spark, raw_dir), cutoff_pct)


def scaled_features(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return standardized recency, log frequency and log spend."""
    scaled_df = segmentation.scale_features(customer_features(spark, raw_dir))
    return scaled_df.select("customer_id", *segmentation.SCALED_FEATURES)


def pca_projection(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Project each buyer onto the first two principal components of the scaled features."""
    return segmentation.pca_projection(customer_features(spark, raw_dir))


def kmeans_clusters(spark: SparkSession, raw_dir: str, k: int = 4) -> DataFrame:
    """Return each buyer's cluster and distance to its centroid."""
    return _cluster_customers(spark, raw_dir, k).select(
        "customer_id", "cluster", "distance"
    )


def cluster_centres(spark: SparkSession, raw_dir: str, k: int = 4) -> DataFrame:
    """Return the size and centroid of each cluster, and the model's inertia."""
    return segmentation.cluster_centres(
        *segmentation.cluster_customers(customer_features(spark, raw_dir), k)
    )


def select_cluster_count(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare inertia and silhouette scores for two to eight clusters and flag the best count."""
    points = segmentation.build_feature_points(customer_features(spark, raw_dir))
    candidates_by_k = segmentation.fit_candidates(
        points, segmentation.CLUSTER_COUNTS, "random"
    )
    return segmentation.compare_candidates(points, candidates_by_k).drop("seeding")


def segment_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write all segmentation tables and return each buyer's named segment."""
    return analysis.segment_customers(Lake.temporary(spark), model(spark, raw_dir))[
        "customer_segments"
    ]


def segment_profile(spark: SparkSession, raw_dir: str, k: int = 4) -> DataFrame:
    """Summarize the size, behaviour and revenue share of each named segment."""
    return segmentation.segment_profile(
        segmentation.name_segments(_cluster_customers(spark, raw_dir, k))
    )


def segment_mix(spark: SparkSession, raw_dir: str, k: int = 4) -> DataFrame:
    """Break down the named segments by country, age range and preferred channel."""
    return segmentation.segment_mix(
        segmentation.name_segments(_cluster_customers(spark, raw_dir, k))
    )


def mann_whitney_spend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Test whether spend differs between two customer clusters (Mann-Whitney U)."""
    return segmentation.mann_whitney_spend(_cluster_customers(spark, raw_dir, 2))


def kruskal_wallis_spend(spark: SparkSession, raw_dir: str, k: int = 4) -> DataFrame:
    """Test whether spend differs across the customer clusters (Kruskal-Wallis)."""
    return segmentation.kruskal_wallis_spend(_cluster_customers(spark, raw_dir, k), k)


def spend_normality(spark: SparkSession, raw_dir: str, k: int = 4) -> DataFrame:
    """Test spend for normality within each cluster, using a small seeded sample."""
    return segmentation.spend_normality(_cluster_customers(spark, raw_dir, k))


def churn_features(
    spark: SparkSession, raw_dir: str, churn_days: int = churn.CHURN_DAYS
) -> DataFrame:
    """Return the churn label and eight features for each buyer with complete attributes."""
    return churn.churn_features(customer_features(spark, raw_dir), churn_days)


def churn_split(
    spark: SparkSession, raw_dir: str, test_fraction: float = 0.2
) -> DataFrame:
    """Return a seeded, stratified train/test split."""
    return churn.split(churn_features(spark, raw_dir), test_fraction).select(
        "customer_id", "churn", "split"
    )


def score_churn(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write the churn model's reports and return each eligible buyer's churn probability."""
    return analysis.score_churn(Lake.temporary(spark), model(spark, raw_dir))[
        "churn_scores"
    ]


def churn_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the churn model's precision, recall, F1, accuracy and ROC AUC on the test set."""
    return churn.metrics(churn.score(*_prepare_churn_inputs(spark, raw_dir)))


def churn_coefficients(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Rank the churn model's features by coefficient magnitude."""
    return churn.coefficients(churn.score(*_prepare_churn_inputs(spark, raw_dir)))


def churn_cross_validation(
    spark: SparkSession, raw_dir: str, num_folds: int = 5
) -> DataFrame:
    """Compute the churn model's ROC AUC with stratified k-fold cross-validation."""
    return churn.cross_validate(*_prepare_churn_inputs(spark, raw_dir), num_folds)


def predict_customer_value(
    spark: SparkSession, raw_dir: str, horizon: int = value.HORIZON_DAYS
) -> DataFrame:
    """Write and return each buyer's expected spend over the next ``horizon`` days, with a backtest."""
    return analysis.predict_customer_value(
        Lake.temporary(spark), model(spark, raw_dir), horizon
    )["customer_value"]


def _cluster_customers(spark: SparkSession, raw_dir: str, k: int) -> DataFrame:
    clustered_df, _ = segmentation.cluster_customers(
        customer_features(spark, raw_dir), k
    )
    return clustered_df


def _prepare_churn_inputs(spark: SparkSession, raw_dir: str) -> tuple[DataFrame, bool]:
    feasibility_df, examples_df = churn.prepare(model(spark, raw_dir))
    return examples_df, feasibility_df.first().can_model
