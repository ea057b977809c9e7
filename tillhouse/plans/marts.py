"""Plans for the marts and the KPI catalog. Mart plans publish to a temporary lake and return the stored table."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import analysis
from tillhouse.jobs.build import build_marts
from tillhouse.plans.inputs import RUN_DATE, model
from tillhouse.reports.forecast import HORIZON_DAYS
from tillhouse.reports.kpis import KPIS, compute_kpis
from tillhouse.sources.lake import Lake


def daily_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return daily quantity, revenue, orders and discounts by category, customer country and channel."""
    return _publish_mart(spark, raw_dir, "daily_demand")


def sales_daily_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return daily revenue, orders, order value, units and profit."""
    return _publish_mart(spark, raw_dir, "sales_daily_summary")


def product_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return sales by category, brand, size, colour and gender."""
    return _publish_mart(spark, raw_dir, "product_performance")


def customer_cohort(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return buyers, revenue and retention by signup month and months since signup."""
    return _publish_mart(spark, raw_dir, "customer_cohort")


def channel_campaign_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return sales, discount rate and profit by sales channel and campaign."""
    return _publish_mart(spark, raw_dir, "channel_campaign_performance")


def inventory_status(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return current stock, stock value, days of cover and a low-stock flag by product and country."""
    return _publish_mart(spark, raw_dir, "inventory_status")


def forecast_demand(
    spark: SparkSession,
    raw_dir: str,
    run_date: date = RUN_DATE,
    horizon: int = HORIZON_DAYS,
) -> DataFrame:
    """Publish the demand mart, then write and return its forecast starting at ``run_date``, with a backtest."""
    lake = Lake.temporary(spark)
    build_marts(lake, model(spark, raw_dir), ["daily_demand"])
    return analysis.forecast_demand(lake, run_date, horizon)["demand_forecast"]


def kpi_catalog(
    spark: SparkSession,
    raw_dir: str,
    dimensions: Sequence[str] = ("country",),
    kpis: Sequence[str] = tuple(KPIS),
) -> DataFrame:
    """Compute dashboard KPIs by the given dimensions, each at the grain of its own fact table."""
    return compute_kpis(
        model(spark, raw_dir, parsed_once=("customers", "products", "sales")),
        dimensions,
        kpis,
    )


def _publish_mart(spark: SparkSession, raw_dir: str, mart_name: str) -> DataFrame:
    return build_marts(Lake.temporary(spark), model(spark, raw_dir), [mart_name])[
        mart_name
    ]
