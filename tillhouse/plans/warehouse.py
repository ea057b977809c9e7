"""Plans for the star schema: individual dimension and fact tables, and the full warehouse build."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import build
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.plans.inputs import RUN_DATE, build_temporary_lake, model, staged
from tillhouse.quality.checks import compute_control_totals
from tillhouse.sources.lake import Lake
from tillhouse.warehouse import dimensions, facts
from tillhouse.warehouse.attribution import attribute_campaigns
from tillhouse.warehouse.matching import OrderSkew
from tillhouse.warehouse.model import (
    SALES_EXTRACT_INPUTS,
    STOCK_EXTRACT_INPUTS,
    as_sales_extract,
    as_stock_extract,
)


def dim_date(spark: SparkSession, raw_dir: str, run_date: date = RUN_DATE) -> DataFrame:
    """Build a contiguous date dimension covering all staged dates and the run date."""
    return dimensions.dim_date(staged(spark, raw_dir), run_date)


def dim_geography(
    spark: SparkSession, raw_dir: str, region: str = dimensions.DEFAULT_REGION
) -> DataFrame:
    """Build a conformed dimension of customer, order and stock countries."""
    return dimensions.dim_geography(staged(spark, raw_dir), region)


def dim_channel(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Build a conformed dimension of sales and marketing channels."""
    return dimensions.dim_channel(staged(spark, raw_dir))


def dim_customer(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the first valid row per customer, with surrogate keys assigned in source order."""
    return dimensions.dim_customer(
        *dimensions.build_keyed_dimensions(
            staged(spark, raw_dir), "customers", "countries"
        )
    )


def dim_product(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the first valid row per product, with surrogate keys assigned in source order."""
    return dimensions.dim_product(
        dimensions.keyed_members(staged(spark, raw_dir), "products")
    )


def dim_campaign(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the first valid row per campaign, with surrogate keys assigned in source order."""
    return dimensions.dim_campaign(
        *dimensions.build_keyed_dimensions(
            staged(spark, raw_dir), "campaigns", "channels"
        )
    )


def fill_unknown_members(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Write products and customers with missing values filled as Unknown, and return the products."""
    return build.build_filled_dimensions(Lake.temporary(spark), staged(spark, raw_dir))[
        "dim_product_filled"
    ]


def attribute_campaign(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return each valid line with the campaign attributed by its tag and date, if any."""
    staging = staged(spark, raw_dir)
    lines = staging["salesitems"]
    campaigns = dimensions.keyed_members(staging, "campaigns")
    campaign_columns = ["campaign_key", "campaign_id"]
    attributed = attribute_campaigns(
        filter_valid_rows(lines),
        campaigns,
        campaign_columns,
        "campaign_key",
        OrderSkew(staging).lines,
    )
    return attributed.select("row_id", "item_id", "sale_date", *campaign_columns)


def fact_order(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return valid order headers for known customers, with surrogate keys and line counts."""
    staging = staged(spark, raw_dir)
    return facts.fact_order(
        staging, *dimensions.build_keyed_dimensions(staging, "customers", "channels")
    )


def fact_sales(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return valid order lines with surrogate keys, campaign, revenue, discount, cost and profit."""
    staging = staged(spark, raw_dir)
    return facts.fact_sales(
        staging,
        *dimensions.build_keyed_dimensions(
            staging, "customers", "products", "channels", "campaigns"
        )
    )


def fact_inventory(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return stock counts for all snapshots, valued at cost and at catalog price."""
    staging = staged(spark, raw_dir)
    return facts.fact_inventory(
        staging, *dimensions.build_keyed_dimensions(staging, "products", "countries")
    )


def fact_customer_activity(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Aggregate signups, orders and revenue by customer and day."""
    staging = staged(spark, raw_dir)
    return facts.fact_customer_activity(
        staging, dimensions.keyed_members(staging, "customers")
    )


def sales_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return sales lines denormalized with the attributes of all six dimensions."""
    staging = staged(spark, raw_dir)
    keyed_dims = dimensions.build_keyed_dimensions(
        staging, "customers", "products", "channels", "campaigns"
    )
    return as_sales_extract(
        facts.fact_sales(staging, *keyed_dims, carried=SALES_EXTRACT_INPUTS)
    )


def inventory_wide(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Return the latest stock snapshot denormalized with product and country attributes."""
    star_model = model(spark, raw_dir)
    keyed_dims = dimensions.build_keyed_dimensions(
        star_model.staging, "products", "countries"
    )
    latest_stock = {"stock": star_model.stock_counts_of(star_model.latest_snapshot)}
    return as_stock_extract(
        facts.fact_inventory(latest_stock, *keyed_dims, carried=STOCK_EXTRACT_INPUTS)
    )


def build_warehouse(
    spark: SparkSession, raw_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write staging and the star schema, and return row counts, key statistics and a control total per table."""
    return compute_control_totals(
        build.read_warehouse(build_temporary_lake(spark, raw_dir, run_date))
    )
