"""Plans that profile the source feeds."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import quality as jobs
from tillhouse.plans.inputs import staged
from tillhouse.quality import profiles, reconciliation
from tillhouse.sources.feeds import read_raw
from tillhouse.sources.lake import Lake


def profile_sources(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write all source profiles and return the summary metrics."""
    return jobs.profile_sources(Lake.temporary(spark, raw_dir))


def source_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the row count, field count, natural key and warehouse role of each feed."""
    return profiles.source_overview(read_raw(spark, raw_dir))


def infer_source_types(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Infer the data type that fits all values of each source field."""
    return profiles.infer_source_types(read_raw(spark, raw_dir))


def missing_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the missing values in each source field and assign a severity."""
    return profiles.missing_profile(read_raw(spark, raw_dir))


def missing_matrix(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pivot missing-value rates to one row per field name and one column per feed."""
    return profiles.missing_matrix(missing_profile(spark, raw_dir))


def key_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check whether each feed is unique at its declared grain."""
    return profiles.key_profile(staged(spark, raw_dir))


def lines_per_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute summary statistics for the number of lines per order."""
    return profiles.lines_per_order(staged(spark, raw_dir))


def relationship_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the match rate for each of the ten relationships between feeds."""
    staging = staged(spark, raw_dir)
    return profiles.relationship_profile(staging, profiles.count_feed_links(staging))


def invalid_value_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the rows that violate each of sixteen business rules, with sample values."""
    staging = staged(spark, raw_dir)
    return profiles.invalid_value_profile(staging, profiles.count_feed_links(staging))


def source_category_profit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate revenue, cost and profit by category over all source lines, including invalid ones."""
    return profiles.category_profit(
        profiles.compute_line_measures(staged(spark, raw_dir))
    )


def order_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile each order header's total with the sum of its lines."""
    return reconciliation.order_reconciliation(staged(spark, raw_dir))


def reconciliation_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the number of orders that reconcile with their lines and the total discrepancy."""
    return reconciliation.reconciliation_summary(order_reconciliation(spark, raw_dir))


def largest_mismatches(spark: SparkSession, raw_dir: str, top_n: int = 20) -> DataFrame:
    """Return the orders whose header total differs most from the sum of their lines."""
    return reconciliation.largest_mismatches(
        order_reconciliation(spark, raw_dir), top_n
    )


def source_histograms(spark: SparkSession, raw_dir: str, bins: int = 30) -> DataFrame:
    """Compute histograms of line margins and of differences between header and line totals."""
    return profiles.source_histograms(staged(spark, raw_dir), bins)


def outlier_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute exact quantiles and outlier counts for ten measures."""
    staging = staged(spark, raw_dir)
    return profiles.outlier_profile(staging, profiles.compute_line_measures(staging))


def approx_outlier_profile(
    spark: SparkSession, raw_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Approximate the outlier profile using quantile sketches."""
    return profiles.approx_outlier_profile(staged(spark, raw_dir), rank_error)
