"""Plans for the inventory reports."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.inputs import model
from tillhouse.reports import inventory
from tillhouse.sources.scratch import materialize


def describe_stock(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute descriptive statistics for the current stock rows."""
    return inventory.describe_stock(model(spark, raw_dir))


def inventory_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize current stock by category and by country."""
    return inventory.inventory_breakdown(model(spark, raw_dir))


def inventory_turnover(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute units sold relative to current stock for each stocked product."""
    return inventory.inventory_turnover(model(spark, raw_dir)).drop("avg_stock")


def inventory_quadrants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Classify stocked products into quadrants split at the median stock and turnover."""
    return inventory.inventory_quadrants(
        materialize(inventory.inventory_turnover(model(spark, raw_dir)))
    )


def inventory_watchlists(
    spark: SparkSession, raw_dir: str, top_n: int = 10
) -> DataFrame:
    """Build watchlists for stock planners: highest stock, fastest turnover and slow movers."""
    return inventory.inventory_watchlists(
        materialize(inventory.inventory_turnover(model(spark, raw_dir))), top_n
    )


def drill_across(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compare units sold with units in stock by day, product and country."""
    return inventory.drill_across(model(spark, raw_dir))


def stock_shortfall(
    spark: SparkSession, raw_dir: str, threshold: int = inventory.LOW_STOCK
) -> DataFrame:
    """Return product and country pairs whose current stock is low relative to units sold."""
    return inventory.stock_shortfall(model(spark, raw_dir), threshold)
