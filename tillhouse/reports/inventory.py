"""Inventory reports. Sales and stock are each aggregated to a common grain before being joined."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions.calendar import date_literal
from tillhouse.functions.columns import (
    exact_mean,
    money_or_zero,
    money_sum,
    named_columns,
    safe_divide,
)
from tillhouse.operators.distribution import describe
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sets import union_all
from tillhouse.reports.measures import aggregate_sales
from tillhouse.reports.products import STYLE_COLUMNS, label_quadrant
from tillhouse.reports.sales import DESCRIBE_COLUMNS
from tillhouse.warehouse.model import DimensionalModel

LOW_STOCK = 10

_SLOW_MOVER = "High Stock - Low Turnover"


def describe_stock(model: DimensionalModel) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles of current stock quantities and values."""
    measures_df = model.current_stock().select(
        "stock_quantity", "stock_value_at_cost", "stock_value_at_catalog"
    )
    return describe([measures_df]).select(*DESCRIBE_COLUMNS)


def inventory_breakdown(model: DimensionalModel) -> DataFrame:
    """Aggregate current stock by category and by country."""
    agg_cols = named_columns(
        total_stock="sum(stock_quantity)",
        avg_stock=exact_mean("stock_quantity"),
        products="count(DISTINCT product_key)",
    )
    return (
        model.current_stock("category", "country")
        .selectExpr(
            "*",
            "stack(2, 'category', category, 'country', country) AS (dimension, member)",
        )
        .filter("member IS NOT NULL")
        .groupBy("dimension", "member")
        .agg(*agg_cols)
    )


def inventory_turnover(model: DimensionalModel) -> DataFrame:
    """Compute all-time units sold divided by current stock for each stocked product with a category and a brand."""
    stock_df = model.current_stock("product_id", *STYLE_COLUMNS).filter(
        "category IS NOT NULL AND brand IS NOT NULL"
    )
    stock_totals_df = stock_df.groupBy("product_key", "product_id", *STYLE_COLUMNS).agg(
        *named_columns(
            stock_quantity="sum(stock_quantity)", avg_stock=exact_mean("stock_quantity")
        )
    )
    sales_totals_df = aggregate_sales(
        model.sales(), ["product_key"], "quantity", "revenue", "profit"
    )
    return stock_totals_df.join(sales_totals_df, "product_key", "left").select(
        "product_id",
        *STYLE_COLUMNS,
        "stock_quantity",
        *named_columns(
            quantity_sold="coalesce(quantity, 0)",
            revenue=money_or_zero("revenue"),
            profit=money_or_zero("profit"),
            inventory_turnover=safe_divide("coalesce(quantity, 0)", "stock_quantity"),
        ),
        "avg_stock",
    )


def inventory_quadrants(turnover: DataFrame) -> DataFrame:
    """Aggregate ``inventory_turnover`` output into quadrants split at median stock and turnover. Reads the input twice."""
    return turnover.groupBy(_classify_stock(turnover)).agg(
        *named_columns(
            products="count(*)",
            total_stock="sum(stock_quantity)",
            quantity_sold="sum(quantity_sold)",
            revenue=money_sum("revenue"),
            profit=money_sum("profit"),
        )
    )


def inventory_watchlists(turnover: DataFrame, top: int = 10) -> DataFrame:
    """List highest stock, fastest turnover and slow movers from ``inventory_turnover`` output. Reads the input twice."""
    unpivot_sql = f"""stack(3,
        'top_stock', true, stock_quantity, double(NULL),
        'top_turnover', true, bigint(NULL), inventory_turnover,
        'slow_movers', inventory_group = '{_SLOW_MOVER}', stock_quantity, double(NULL)
    ) AS (list_name, qualifies, by_stock, by_turnover)"""
    candidates_df = (
        turnover.select("*", _classify_stock(turnover))
        .selectExpr("*", unpivot_sql)
        .filter("qualifies")
    )
    ranked_df = top_n_per_group(
        candidates_df,
        ["list_name"],
        [desc("by_stock"), desc("by_turnover"), "product_id"],
        top,
    )
    return ranked_df.select(
        "list_name",
        "position",
        "product_id",
        "product_name",
        "stock_quantity",
        "avg_stock",
        "quantity_sold",
        "inventory_turnover",
    )


def drill_across(model: DimensionalModel) -> DataFrame:
    """Return units sold and units in stock for each day, product and country present in either fact."""
    combined_df = union_all(
        [
            model.sales("country").selectExpr(
                "sale_date AS full_date", "product_key", "country", "quantity"
            ),
            model.stock("country").selectExpr(
                "snapshot_date AS full_date", "product_key", "country", "stock_quantity"
            ),
        ]
    )
    return (
        combined_df.groupBy("full_date", "product_key", "country")
        .agg(
            *named_columns(
                sold_qty="coalesce(sum(quantity), 0)",
                stock_qty="coalesce(max(stock_quantity), 0)",
            )
        )
        .join(model.products("product_id", "product_name"), "product_key")
        .select(
            "full_date",
            "product_id",
            "product_name",
            "country",
            "sold_qty",
            "stock_qty",
        )
    )


def stock_shortfall(model: DimensionalModel, below: int = LOW_STOCK) -> DataFrame:
    """Return product-country pairs where current stock minus all-time units sold is under ``below``, lowest first."""
    join_keys = ["product_key", "country"]
    sales_totals_df = aggregate_sales(
        model.sales("country"), join_keys, total_sold="quantity"
    )
    stock_df = model.current_stock("product_id", "product_name", "country")
    stock_totals_df = stock_df.groupBy(*join_keys, "product_id", "product_name").agg(
        *named_columns(current_stock="max(stock_quantity)")
    )
    return (
        sales_totals_df.join(stock_totals_df, join_keys)
        .select("product_id", "product_name", "country", "total_sold", "current_stock")
        .select("*", *named_columns(stock_diff="current_stock - total_sold"))
        .filter(f"stock_diff < {int(below)}")
        .orderBy("stock_diff", "product_id", "country")
    )


def inventory_status(
    model: DimensionalModel, days: int = 30, low_stock: int = LOW_STOCK
) -> DataFrame:
    """Return current stock and its value per product and country, with coverage based on the last ``days`` of sales."""
    join_keys = ["product_key", "country"]
    agg_cols = named_columns(
        stock_quantity="sum(stock_quantity)",
        stock_value_at_cost=money_sum("stock_value_at_cost"),
        stock_value_at_catalog=money_sum("stock_value_at_catalog"),
    )
    stock_totals_df = (
        model.current_stock("product_id", "country")
        .groupBy(*join_keys, "product_id", "snapshot_date")
        .agg(*agg_cols)
    )
    snapshot_date_sql = date_literal(model.latest_snapshot)
    recent_sales_df = model.sales_between(
        f"date_sub({snapshot_date_sql}, {days - 1})", snapshot_date_sql, "country"
    )
    sales_totals_df = aggregate_sales(recent_sales_df, join_keys, "quantity")
    return stock_totals_df.join(sales_totals_df, join_keys, "left").select(
        "product_id",
        "country",
        "snapshot_date",
        "stock_quantity",
        "stock_value_at_cost",
        "stock_value_at_catalog",
        *named_columns(
            recent_sold="coalesce(quantity, 0)",
            coverage_days=safe_divide(f"stock_quantity * {days}BD", "quantity"),
            is_low_stock=f"stock_quantity < {int(low_stock)}",
        ),
    )


def _classify_stock(turnover: DataFrame) -> Column:
    return label_quadrant(
        turnover, {"stock_quantity": "Stock", "inventory_turnover": "Turnover"}
    ).alias("inventory_group")
