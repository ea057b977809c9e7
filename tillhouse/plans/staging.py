"""Plans for the staging layer: typed feeds with invalid rows flagged."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import build, quality
from tillhouse.plans.inputs import staged
from tillhouse.quality.checks import summarize_staging_errors
from tillhouse.sources.lake import Lake


def stg_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return typed and validated customers."""
    return staged(spark, raw_dir)["customers"]


def stg_products(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return typed products with price and cost validated."""
    return staged(spark, raw_dir)["products"]


def stg_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return typed and validated order headers."""
    return staged(spark, raw_dir)["sales"]


def stg_salesitems(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return typed and validated order lines."""
    return staged(spark, raw_dir)["salesitems"]


def stg_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return typed and validated stock counts for all snapshots."""
    return staged(spark, raw_dir)["stock"]


def stg_campaigns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return campaigns with the discount parsed as a fraction or an amount."""
    return staged(spark, raw_dir)["campaigns"]


def stg_channels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return trimmed and validated channels."""
    return staged(spark, raw_dir)["channels"]


def build_staging(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write all seven staging tables and return row counts grouped by validation errors."""
    return summarize_staging_errors(build.build_staging(Lake.temporary(spark, raw_dir)))


def quarantine_rows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write invalid and orphaned rows to quarantine and return each with its rejection reason."""
    quarantine_df = quality.quarantine(
        Lake.temporary(spark, raw_dir), staged(spark, raw_dir)
    )
    return quarantine_df.select("table_name", "row_id", "batch_id", "kind", "reason")
