"""The four fact tables of the star schema. None is deduplicated: the audit reports duplicates instead.

Each builder takes the dimensions it references and reads only their ids, keys and prices. An extract
can request extra attributes through ``carried`` to avoid joining those dimensions again.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import date_key
from tillhouse.functions.columns import cast_money, money_or_zero, named_columns
from tillhouse.operators.joins import HotKeys, skew_aware_join, fits_broadcast
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.packing import dictionary_encode
from tillhouse.operators.sets import union_all
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.sources.feeds import Tables
from tillhouse.warehouse import matching
from tillhouse.warehouse.attribution import attribute_campaigns

FACT_SALES_COLUMNS = (
    "sales_key",
    "item_id",
    "sale_id",
    "sale_date_key",
    "customer_key",
    "product_key",
    "channel_key",
    "campaign_key",
    "quantity",
    "original_price",
    "unit_price",
    "gross_amount",
    "net_amount",
    "discount_amount",
    "discount_percent",
    "cost_amount",
    "gross_profit",
    "is_discounted",
)


def fact_order(staging: Tables, customers: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the order fact: one row per valid header of a known customer, with its count of valid lines."""
    line_counts_df = (
        filter_valid_rows(staging["salesitems"])
        .groupBy("sale_id")
        .agg(*named_columns(lines="count(*)"))
    )
    skew = matching.OrderSkew(staging)
    orders_df = matching.match_orders(
        staging, customers.select("customer_id", "customer_key"), skew
    )
    orders_df = _with_channel_key(orders_df, channels, skew.headers)
    orders_df = skew_aware_join(
        orders_df, line_counts_df, "sale_id", "left", left_keys=skew.headers
    )
    fact_df = orders_df.select(
        "sale_id",
        *named_columns(sale_date_key=date_key("sale_date")),
        "customer_key",
        "channel_key",
        *named_columns(order_count="1L", line_item_count="coalesce(lines, 0)"),
        "total_amount",
        "is_discounted",
    )
    return add_row_numbers(fact_df, "order_key", dense=True)


def fact_sales(
    staging: Tables,
    customers: DataFrame,
    products: DataFrame,
    channels: DataFrame,
    campaigns: DataFrame,
    carried: Sequence[str] = (),
    orders: DataFrame | None = None,
) -> DataFrame:
    """Build the sales fact: one row per matched line and header, with its campaign and five amounts.

    ``campaigns`` must include the ``channel`` name. Pass an existing ``fact_order`` as ``orders`` to avoid
    joining headers to customers again, provided ``carried`` contains no customer attributes.
    """
    skew = matching.OrderSkew(staging)
    encoded_customers_df, profiles_df = dictionary_encode(
        _prune_columns(customers, "customer_id", "customer_key", *carried),
        "_profile_key",
    )
    # Keep broadcastable string attributes out of the shuffles and join them back by key afterwards.
    broadcast_dims = _get_broadcastable_dimensions(
        {
            "channel_key": channels,
            "campaign_key": campaigns,
            "_profile_key": profiles_df,
        },
        carried,
    )
    shuffled_columns = [
        name
        for name in carried
        if not any(name in dim_df.columns for dim_df in broadcast_dims.values())
    ]
    campaign_columns = _prune_columns(
        campaigns, "campaign_key", *shuffled_columns
    ).columns
    lines_df = attribute_campaigns(
        matching.order_lines(staging),
        campaigns,
        campaign_columns,
        "campaign_key",
        skew.lines,
    )
    required_columns = (
        *FACT_SALES_COLUMNS,
        "item_total",
        "cost_price",
        *broadcast_dims,
        *shuffled_columns,
    )
    sales_df = matching.match_lines(
        staging,
        _prune_columns(
            _with_channel_key(lines_df, channels, skew.lines),
            "product_id",
            "sale_date",
            *required_columns,
        ),
        encoded_customers_df,
        _prune_columns(products, "product_id", "product_key", "cost_price", *carried),
        skew,
        None if orders is None else orders.select("sale_id", "customer_key"),
    ).select("*", *named_columns(sale_date_key=date_key("sale_date")))
    # Row numbering materializes the data, so the wide amount columns are derived afterwards.
    pruned_df = _prune_columns(sales_df, *required_columns)
    amount_exprs = {
        name: cast_money(sql) for name, sql in matching.LINE_AMOUNTS.items()
    }
    keyed_df = add_row_numbers(pruned_df, "sales_key", dense=True)
    for key, dim_df in broadcast_dims.items():
        keyed_df = keyed_df.join(dim_df, key, "left")
    return keyed_df.select("*", *named_columns(**amount_exprs)).select(
        *FACT_SALES_COLUMNS, *carried
    )


def fact_inventory(
    staging: Tables,
    products: DataFrame,
    geography: DataFrame,
    carried: Sequence[str] = (),
    gathered: bool = False,
) -> DataFrame:
    """Build the inventory fact: one row per valid stock count of a known product, valued at cost and catalog price.

    For a table partitioned by snapshot, set ``gathered`` to rebalance each snapshot's rows into few tasks.
    """
    prices_df = _prune_columns(
        products, "product_id", "product_key", "cost_price", "catalog_price", *carried
    )
    stock_df = matching.match_stock(staging["stock"], prices_df)
    with_geography_df = skew_aware_join(
        stock_df,
        geography.select("country", "geography_key"),
        "country",
        left_keys=staging["stock"],
    )
    fact_columns = (
        "snapshot_date_key",
        "product_key",
        "geography_key",
        "stock_quantity",
    )
    with_date_key_df = with_geography_df.select(
        "*", *named_columns(snapshot_date_key=date_key("snapshot_date"))
    )
    # Rebalancing and row numbering both move data, so the wide value columns are derived afterwards.
    pruned_df = _prune_columns(
        with_date_key_df, *fact_columns, "cost_price", "catalog_price", *carried
    )
    rebalanced_df = (
        pruned_df.hint("rebalance", "snapshot_date_key") if gathered else pruned_df
    )
    value_exprs = {name: cast_money(sql) for name, sql in matching.STOCK_VALUES.items()}
    keyed_df = add_row_numbers(rebalanced_df, "inventory_key", dense=True)
    return keyed_df.select(
        "inventory_key", *fact_columns, *named_columns(**value_exprs), *carried
    )


def fact_customer_activity(
    staging: Tables, customers: DataFrame, orders: DataFrame | None = None
) -> DataFrame:
    """Aggregate signups, orders and revenue per known customer and day. See ``fact_sales`` for ``orders``."""
    customer_keys_df = customers.select("customer_id", "customer_key")
    if orders is None:
        headers_df = matching.match_orders(
            staging, customer_keys_df, matching.OrderSkew(staging)
        )
        orders = headers_df.select(
            "*", *named_columns(sale_date_key=date_key("sale_date"))
        )
    signups_df = skew_aware_join(
        filter_valid_rows(staging["customers"]),
        customer_keys_df,
        "customer_id",
        left_keys=staging["customers"],
    )
    events_df = union_all(
        [
            signups_df.select(
                "customer_key",
                *named_columns(
                    activity_date_key=date_key("signup_date"), is_signup="true"
                ),
            ),
            orders.selectExpr(
                "customer_key", "sale_date_key AS activity_date_key", "total_amount"
            ),
        ]
    )
    fact_df = events_df.groupBy("activity_date_key", "customer_key").agg(
        *named_columns(
            signup_count="count(is_signup)",
            order_count="count(total_amount)",
            revenue_amount=money_or_zero("sum(total_amount)"),
        )
    )
    return add_row_numbers(fact_df, "customer_activity_key", dense=True)


def _prune_columns(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(*(name for name in df.columns if name in columns))


def _get_broadcastable_dimensions(
    dimensions: Mapping[str, DataFrame | None], columns: Sequence[str]
) -> dict[str, DataFrame]:
    """Return the pruned dimensions, by join key, that have any of ``columns`` and are small enough to broadcast."""
    pruned_dims = {
        key: _prune_columns(df, key, *columns)
        for key, df in dimensions.items()
        if df is not None
    }
    return {
        key: df
        for key, df in pruned_dims.items()
        if len(df.columns) > 1 and fits_broadcast(df)
    }


def _with_channel_key(
    df: DataFrame, channels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    return skew_aware_join(
        df,
        channels.select("channel_name", "channel_key"),
        "channel_name",
        left_keys=hot_keys,
    )
