"""Sales reports by period, country, channel, campaign, discount and customer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions.calendar import month_label
from tillhouse.functions.columns import (
    exact_mean,
    cast_money,
    money_sum,
    named_columns,
    quoted,
    safe_divide,
)
from tillhouse.operators.distribution import QUARTILES, describe
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sets import union_all
from tillhouse.reports.measures import (
    LINE_MARGIN,
    ORDER_MEASURES,
    repartition_by_order_block,
    kpi_rows,
    sale_month,
    aggregate_sales,
)
from tillhouse.warehouse.history import CUSTOMER_HISTORY, PRODUCT_HISTORY, join_as_of
from tillhouse.warehouse.model import DimensionalModel, StarModel

UNATTRIBUTED = "No Campaign / Unmapped"

DESCRIBE_COLUMNS = (
    "measure",
    "value_count",
    "mean_value",
    "std_dev",
    "min_value",
    *QUARTILES,
    "max_value",
)

_MAIN_MEASURES = ("revenue", "profit", "quantity", "orders", "aov", "profit_margin")

# 2**14 registers per HyperLogLog sketch give a standard error of 0.8%.
_SKETCH_BITS = 14


def sales_kpis(model: DimensionalModel) -> DataFrame:
    """Compute the six headline KPIs from the sales line items."""
    kpis = {
        "Total Revenue": "coalesce(revenue, 0)",
        "Total Orders": "coalesce(orders, 0)",
        "Total Quantity Sold": "coalesce(quantity, 0)",
        "AOV": "aov",
        "Gross Profit": "coalesce(profit, 0)",
        "Profit Margin": "profit_margin",
    }
    return kpi_rows(aggregate_sales(model.sales(), [], *_MAIN_MEASURES), kpis, "DOUBLE")


def order_kpis(model: DimensionalModel) -> DataFrame:
    """Compute revenue, order count and average order value from order headers. All are null if there are no orders."""
    return model.orders().agg(
        *named_columns(**ORDER_MEASURES | {"orders": "nullif(count(*), 0)"})
    )


def warehouse_kpis(model: DimensionalModel) -> DataFrame:
    """Compute eight KPIs across facts and dimensions. Header and line item revenue are both reported and may differ."""
    line_kpis = {
        "Revenue from fact_sales": "revenue",
        "Quantity Sold": "quantity",
        "Gross Profit": "profit",
    }
    sources = (
        (order_kpis(model), {"Revenue from fact_order": "revenue", "Orders": "orders"}),
        (aggregate_sales(model.sales(), [], *line_kpis.values()), line_kpis),
        (model.customers(), {"Customers": "count(*)"}),
        (model.products(), {"Products": "count(*)"}),
        (model.current_stock(), {"Inventory Quantity": "sum(stock_quantity)"}),
    )
    return union_all(kpi_rows(df, kpis, "DECIMAL(38, 2)") for df, kpis in sources)


def describe_sales(model: DimensionalModel) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles for eight line item measures."""
    measures_df = model.sales().select(
        "quantity",
        "gross_amount",
        "net_amount",
        "discount_amount",
        "discount_percent",
        "cost_amount",
        "gross_profit",
        *named_columns(profit_margin=LINE_MARGIN),
    )
    return describe([measures_df]).select(*DESCRIBE_COLUMNS)


def monthly_sales(model: DimensionalModel) -> DataFrame:
    """Aggregate revenue, orders and quantity by month, with each month's sale date range and active day count."""
    measures = ("revenue", "orders", "quantity", "first_date", "last_date")
    monthly_df = aggregate_sales(
        model.sales(), sale_month(), *measures, active_days="days_of_month"
    )
    label_cols = named_columns(year_month=month_label("first_date"))
    return monthly_df.select(
        "year_number", "month_number", *label_cols, *measures, "active_days"
    )


def monthly_channel_sales(model: DimensionalModel) -> DataFrame:
    """Aggregate order header revenue and order count by month and channel."""
    total_cols = named_columns(
        revenue=ORDER_MEASURES["revenue"], orders=ORDER_MEASURES["orders"]
    )
    return (
        model.orders("channel_name")
        .groupBy(*sale_month(), "channel_name")
        .agg(*total_cols)
    )


def monthly_category_country(model: DimensionalModel) -> DataFrame:
    """Aggregate gross, discount, net and profit by month, category and customer country, sorted by net descending."""
    return aggregate_sales(
        model.sales("category", "country"),
        [*sale_month(), "category", "country"],
        total_gross="gross_sales",
        total_discount="discount_amount",
        total_net="revenue",
        total_profit="profit",
    ).orderBy(desc("total_net"))


def sales_breakdown(model: DimensionalModel) -> DataFrame:
    """Aggregate the main measures separately by customer country, channel and category."""
    unpivot_expr = "stack(3, 'country', country, 'channel', channel_name, 'category', category) AS (dimension, member)"
    group_cols = ["dimension", "member"]
    measures = (*_MAIN_MEASURES, "avg_discount_percent")
    sales_df = model.sales("country", "channel_name", "category")
    repartitioned_df = (
        repartition_by_order_block(sales_df)
        .selectExpr("* EXCEPT (order_block)", unpivot_expr)
        .filter("member IS NOT NULL")
    )
    if not isinstance(model, StarModel):
        return aggregate_sales(repartitioned_df, group_cols, *measures)
    return aggregate_sales(
        sales_df.selectExpr("*", unpivot_expr).filter("member IS NOT NULL"),
        group_cols,
        *measures,
        orders_from=repartitioned_df,
    )


def campaign_summary(model: DimensionalModel) -> DataFrame:
    """Aggregate line items, revenue and profit by campaign name, with a separate row for unattributed sales."""
    group_cols = named_columns(
        campaign_name=f"coalesce(campaign_name, {quoted(UNATTRIBUTED)})"
    )
    return aggregate_sales(
        model.sales("campaign_name"),
        group_cols,
        "line_items",
        "revenue",
        gross_profit="profit",
    )


def discount_levels(model: DimensionalModel) -> DataFrame:
    """Aggregate quantity and the unweighted mean line item margin by discount level."""
    avg_cols = named_columns(
        avg_quantity=exact_mean("quantity"), avg_profit_margin=f"avg({LINE_MARGIN})"
    )
    total_cols = named_columns(transactions="count(*)", total_quantity="sum(quantity)")
    return model.sales().groupBy("discount_percent").agg(*total_cols, *avg_cols)


def top_customers_monthly(model: DimensionalModel, top: int = 10) -> DataFrame:
    """Return the top customers by revenue for each month, including ties at the cutoff."""
    revenue_df = aggregate_sales(
        model.sales("customer_id"),
        [*sale_month(), "customer_id"],
        customer_revenue="revenue",
    )
    month_cols = ["year_number", "month_number"]
    return top_n_per_group(
        revenue_df,
        month_cols,
        [desc("customer_revenue")],
        top,
        "revenue_rank",
        keep_ties=True,
    )


def order_values(model: DimensionalModel, attribute: str) -> DataFrame:
    """Sum net amounts into ``order_value``, grouped by order and the given line item attribute."""
    return (
        model.sales(attribute)
        .groupBy("sale_id", attribute)
        .agg(*named_columns(order_value="sum(net_amount)"))
    )


def order_value_spread(model: DimensionalModel) -> DataFrame:
    """Compute the count, mean and standard deviation of order values for the groups in the significance tests."""
    unpivot_expr = (
        "stack(2, 'channel', channel_name, 'country', country) AS (dimension, member)"
    )
    return (
        model.sales("channel_name", "country")
        .selectExpr("sale_id", "net_amount", unpivot_expr)
        .groupBy("dimension", "member", "sale_id")
        .agg(*named_columns(order_value="sum(net_amount)"))
        .groupBy("dimension", "member")
        .agg(
            *named_columns(
                orders="count(*)",
                mean_value=exact_mean("order_value"),
                std_dev="stddev_samp(order_value)",
            )
        )
    )


def approx_distinct_kpis(model: DimensionalModel) -> DataFrame:
    """Estimate distinct orders, customers and products by month and country, with subtotals and a grand total.

    HyperLogLog sketches are built once at the finest grain and merged for the totals, which avoids shuffling IDs.
    """
    id_cols = {
        "orders": "sale_id",
        "active_customers": "customer_key",
        "products_sold": "product_key",
    }
    sketch_exprs = {
        name: f"hll_sketch_agg({column}, {_SKETCH_BITS})"
        for name, column in id_cols.items()
    }
    estimate_exprs = {
        name: f"hll_sketch_estimate(hll_union_agg({name}))" for name in id_cols
    }
    return (
        model.sales("country")
        .groupBy(*named_columns(month="trunc(sale_date, 'month')"), "country")
        .agg(
            *named_columns(
                line_items="count(*)", revenue="sum(net_amount)", **sketch_exprs
            )
        )
        .select("*", *named_columns(year_month=month_label("month")))
        .cube("year_month", "country")
        .agg(
            *named_columns(
                line_items="sum(line_items)",
                revenue=money_sum("revenue"),
                **estimate_exprs,
            )
        )
    )


def profit_at_historic_cost(
    model: DimensionalModel,
    customer_history_df: DataFrame,
    product_history_df: DataFrame,
) -> DataFrame:
    """Restate monthly profit using the cost, category and customer country as of each sale date."""
    id_cols = ("customer_id", "product_id")
    sales_df = model.sales(*id_cols).select(
        *id_cols, "sale_date", "quantity", "net_amount", "gross_profit"
    )
    sales_df = join_as_of(
        sales_df, CUSTOMER_HISTORY, customer_history_df, "sale_date", ["country"]
    )
    # Pre-aggregate by product and day so that best sellers do not skew the second join.
    daily_df = sales_df.groupBy("product_id", "sale_date", "country").agg(
        *named_columns(
            lines="count(*)",
            units="sum(quantity)",
            net="sum(net_amount)",
            booked_profit="sum(gross_profit)",
        )
    )
    with_cost_df = join_as_of(
        daily_df,
        PRODUCT_HISTORY,
        product_history_df,
        "sale_date",
        ["category", "cost_price"],
        skewed=False,
    )
    return with_cost_df.groupBy(
        *named_columns(year_month=month_label("sale_date")), "category", "country"
    ).agg(
        *named_columns(
            line_items="sum(lines)",
            revenue=money_sum("net"),
            historic_cost=money_sum("units * cost_price"),
            historic_profit=money_sum("net - units * cost_price"),
            profit_change=cast_money(
                "sum(net - units * cost_price) - sum(booked_profit)"
            ),
        )
    )


def campaign_coverage(model: DimensionalModel) -> DataFrame:
    """Count the line items attributed to a campaign and those sold outside their campaign's channel."""
    return model.sales("campaign_id", "campaign_channel", "channel_name").agg(
        *named_columns(
            total_lines="count(*)",
            campaign_lines="count(campaign_id)",
            coverage=safe_divide("count(campaign_id)", "count(*)"),
            channel_mismatches="count_if(campaign_channel <> channel_name)",
        )
    )
