"""Plans for the audit and the warehouse checks."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import quality as jobs
from tillhouse.jobs.build import read_warehouse
from tillhouse.plans.inputs import build_temporary_lake, model, staged
from tillhouse.quality import audit, checks
from tillhouse.reports.sales import campaign_coverage
from tillhouse.sources.feeds import read_raw
from tillhouse.sources.lake import Lake


def dq_duplicate_keys(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check the raw layer for duplicate natural keys."""
    return audit.duplicate_keys(read_raw(spark, raw_dir))


def dq_staged_values(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check the staging layer for invalid rows and missing values."""
    return audit.check_staged_values(staged(spark, raw_dir))


def dq_relationships(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check for orphaned rows and order totals that do not match their lines."""
    return audit.check_relationships(staged(spark, raw_dir))


def dq_fact_rules(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check the stored fact tables for row count mismatches, null keys and negative measures."""
    lake = build_temporary_lake(spark, raw_dir)
    return audit.check_facts(lake.staging(), read_warehouse(lake))


def dq_audit(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run all 113 audit rules and return the stored issue table."""
    return jobs.run_audit(build_temporary_lake(spark, raw_dir))


def dq_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the audit's rule counts and issue totals by status and severity."""
    return audit.summarize_issues(dq_audit(spark, raw_dir))


def validate_warehouse(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build and audit a warehouse, then return the release gate results."""
    lake = build_temporary_lake(spark, raw_dir)
    jobs.run_audit(lake)
    return jobs.validate_warehouse(lake)["release_gate"]


def check_redundancy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Check each warehouse table for duplicate grain keys and the sales star join for fan-out."""
    return checks.check_grain_and_fanout(
        read_warehouse(build_temporary_lake(spark, raw_dir))
    )


def check_campaigns(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Count the lines attributed to a campaign and those sold outside that campaign's channel."""
    return campaign_coverage(model(spark, raw_dir))


def campaign_overlaps(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Report the days when campaigns with the same tag overlap, and the lines attributed to an earlier campaign instead."""
    return jobs.campaign_overlaps(Lake.temporary(spark), staged(spark, raw_dir))
