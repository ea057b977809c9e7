"""Joins that determine which staged rows become facts.

The inclusion rules are defined once here and shared by the fact tables and by reports that run directly
on staging. Each join keeps the valid rows whose parent records exist, and passes through any columns
the caller includes in ``customers`` and ``products`` besides their ids.
"""

from functools import cached_property, partial

from pyspark.sql import DataFrame

from tillhouse.operators.joins import HotKeys, skew_aware_join, fits_broadcast
from tillhouse.operators.narrowing import apply_with_packed_columns
from tillhouse.operators.packing import block_array_join
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.sources.feeds import LINEAGE_COLUMNS, Tables
from tillhouse.warehouse.attribution import TAG_EXPR

LINE_AMOUNTS = {
    "gross_amount": "quantity * original_price",
    "net_amount": "item_total",
    "discount_amount": "quantity * original_price - item_total",
    "cost_amount": "quantity * cost_price",
    "gross_profit": "item_total - quantity * cost_price",
}

STOCK_VALUES = {
    "stock_value_at_cost": "stock_quantity * cost_price",
    "stock_value_at_catalog": "stock_quantity * catalog_price",
}


class OrderSkew:
    """Hot keys of the staged headers and lines. Detection runs at most once per feed and is shared by its joins."""

    def __init__(self, staging: Tables):
        self._staging = staging

    @cached_property
    def headers(self) -> HotKeys:
        """Hot order, customer and channel keys in the headers."""
        return HotKeys(
            self._staging["sales"].selectExpr(
                "sale_id", "customer_id", "channel AS channel_name"
            )
        )

    @cached_property
    def lines(self) -> HotKeys:
        """Hot order, product, channel and campaign tag keys in the lines."""
        return HotKeys(
            self._staging["salesitems"].selectExpr(
                "sale_id", "product_id", "channel AS channel_name", TAG_EXPR
            )
        )


def order_headers(staging: Tables) -> DataFrame:
    """Return the valid order headers. The shipping country is omitted because reports use the customer's country."""
    return filter_valid_rows(staging["sales"]).selectExpr(
        "sale_id",
        "sale_date",
        "customer_id",
        "channel AS channel_name",
        "total_amount",
        "is_discounted",
    )


def order_lines(staging: Tables) -> DataFrame:
    """Return the valid order lines with a non-null channel."""
    lines_df = filter_valid_rows(staging["salesitems"]).drop("row_id", *LINEAGE_COLUMNS)
    return lines_df.filter("channel IS NOT NULL").withColumnRenamed(
        "channel", "channel_name"
    )


def join_known_members(
    df: DataFrame, dim_df: DataFrame, entity: str, hot_key_source: DataFrame | HotKeys
) -> DataFrame:
    """Inner join ``df`` to the dimension for ``entity`` (customer or product), detecting skew from ``hot_key_source``."""
    # Dimensions with surrogate keys are already materialized, so rereading them for packing is cheap.
    if f"{entity}_key" in dim_df.columns:
        return block_array_join(df, dim_df, f"{entity}_id", hot_key_source)
    return skew_aware_join(df, dim_df, f"{entity}_id", left_keys=hot_key_source)


def match_orders(staging: Tables, customers: DataFrame, skew: OrderSkew) -> DataFrame:
    """Join order headers to known customers, keeping duplicates."""
    return join_known_members(
        order_headers(staging), customers, "customer", skew.headers
    )


def match_lines(
    staging: Tables,
    lines: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    skew: OrderSkew,
    orders: DataFrame | None = None,
) -> DataFrame:
    """Return each ``order_lines`` row with a known product, once per matching header with a known customer.

    If the result of ``match_orders`` is passed as ``orders``, its columns are added instead of those of ``customers``.
    """
    headers_df = order_headers(staging).select("sale_id", "customer_id")

    def join_products(df: DataFrame) -> DataFrame:
        return join_known_members(df, products, "product", skew.lines)

    def join_headers(
        df: DataFrame, parent_df: DataFrame, by_block: bool = False
    ) -> DataFrame:
        return skew_aware_join(
            df,
            parent_df,
            "sale_id",
            left_keys=skew.lines,
            right_keys=skew.headers,
            by_block=by_block,
        )

    def join_customers(df: DataFrame) -> DataFrame:
        if fits_broadcast(customers):
            return join_headers(df, headers_df).join(customers, "customer_id")
        # Shuffling the headers by customer is far cheaper than shuffling their lines.
        return join_headers(
            df,
            skew_aware_join(
                headers_df, customers, "customer_id", left_keys=skew.headers
            ),
        )

    if orders is not None:
        # Shuffle lines by order before adding the product key and cost, while the rows are narrowest.
        join_orders = partial(join_headers, parent_df=orders, by_block=True)
        line_fields_df = order_lines(staging).drop("sale_id")
        return join_products(
            join_orders(lines)
            if fits_broadcast(orders)
            else apply_with_packed_columns(lines, line_fields_df, join_orders)
        )
    # Multiple product string columns are wider than the line itself, so join them after the other shuffles.
    if sum(dtype == "string" for _, dtype in products.dtypes) > 1:
        return join_products(join_customers(lines))
    # Shuffling by order last keeps each order's lines co-located for per-order aggregations.
    return join_customers(join_products(lines))


def match_stock(staged_stock: DataFrame, products: DataFrame) -> DataFrame:
    """Join valid stock counts to known products. The feed has no date, so the load date is the snapshot date."""
    counts_df = filter_valid_rows(staged_stock).selectExpr(
        "date(loaded_at) AS snapshot_date", "product_id", "country", "stock_quantity"
    )
    return join_known_members(counts_df, products, "product", staged_stock)
