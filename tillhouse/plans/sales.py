"""Plans for the sales and product reports and their significance tests."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import analysis
from tillhouse.jobs.build import read_star_model
from tillhouse.plans.inputs import build_temporary_lake, model
from tillhouse.reports import baskets, products, sales, significance
from tillhouse.reports.significance import MAIN_CHANNELS
from tillhouse.sources.scratch import materialize


def analyze_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build a warehouse, write the full sales analysis and return its six summary KPIs."""
    lake = build_temporary_lake(spark, raw_dir)
    return analysis.analyze_sales(lake, read_star_model(lake))


def recommend_cross_sell(
    spark: SparkSession, raw_dir: str, top_n: int = 10, min_shared_orders: int = 2
) -> DataFrame:
    """Return the products most often ordered together with each product, with confidence and lift."""
    return baskets.cross_sell(model(spark, raw_dir), top_n, min_shared_orders)


def order_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute revenue, order count and average order value from the order headers."""
    return sales.order_kpis(model(spark, raw_dir))


def warehouse_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute eight summary KPIs across the fact and dimension tables."""
    return sales.warehouse_kpis(model(spark, raw_dir))


def describe_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute descriptive statistics for eight line measures."""
    return sales.describe_sales(model(spark, raw_dir))


def monthly_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return revenue, orders, units and days covered for each month."""
    return sales.monthly_sales(model(spark, raw_dir))


def monthly_channel_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate order header revenue and order counts by month and channel."""
    return sales.monthly_channel_sales(model(spark, raw_dir))


def monthly_category_country(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate gross, discount, net and profit amounts by month, category and customer country."""
    return sales.monthly_category_country(model(spark, raw_dir))


def sales_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate the main sales measures separately by country, channel and category."""
    return sales.sales_breakdown(model(spark, raw_dir))


def campaign_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate line counts, revenue and profit by campaign name."""
    return sales.campaign_summary(model(spark, raw_dir))


def discount_levels(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Summarize quantity and margin by discount level."""
    return sales.discount_levels(model(spark, raw_dir))


def top_customers_monthly(
    spark: SparkSession, raw_dir: str, top_n: int = 10
) -> DataFrame:
    """Return the top customers by revenue for each month."""
    return sales.top_customers_monthly(model(spark, raw_dir), top_n)


def approx_distinct_kpis(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Estimate distinct order, customer and product counts by month and country, with totals."""
    return sales.approx_distinct_kpis(model(spark, raw_dir))


def product_summary(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate the main sales measures by product name, category and brand."""
    return products.product_summary(model(spark, raw_dir))


def top_products(spark: SparkSession, raw_dir: str, top_n: int = 10) -> DataFrame:
    """Return the top products by revenue, by profit and by units sold."""
    return products.top_products(
        products.product_summary(model(spark, raw_dir), products.METRICS), top_n
    )


def product_quadrants(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Assign products to quadrants split at the median revenue and margin."""
    summary = products.product_summary(
        model(spark, raw_dir), [*products.METRICS, "profit_margin"]
    )
    return products.product_quadrants(materialize(summary))


def order_value_spread(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute the count, mean and standard deviation of order values by channel and by customer country."""
    return sales.order_value_spread(model(spark, raw_dir))


def welch_order_value(
    spark: SparkSession, raw_dir: str, channels: tuple[str, str] = MAIN_CHANNELS
) -> DataFrame:
    """Run Welch's t-test for a difference in mean order value between two channels."""
    return significance.welch_order_value(model(spark, raw_dir), channels)


def anova_order_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Run an ANOVA for differences in mean order value across customer countries."""
    return significance.anova_order_value(model(spark, raw_dir))


def discount_correlation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Test whether a line's discount correlates with its quantity and with its margin."""
    return significance.discount_correlation(model(spark, raw_dir))


def chi_square_discount(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Cross-tabulate channel and discount flag, and run a chi-square test of independence."""
    return significance.chi_square_discount(model(spark, raw_dir))
