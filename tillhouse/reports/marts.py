"""Data marts: summary tables for dashboards and forecasts."""

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import calendar_attributes
from tillhouse.functions.columns import (
    exact_mean,
    cast_money,
    money_or_zero,
    money_sum,
    named_columns,
    quoted,
)
from tillhouse.operators.sets import id_block, union_all
from tillhouse.reports.measures import (
    SALES_MEASURES,
    SUBTOTALS,
    repartition_by_order_block,
    aggregate_sales,
)
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.model import NO_CAMPAIGN, DimensionalModel, StarModel

DEMAND_GRAIN = ("full_date", "category", "country", "channel_name")

# Additive demand measures, with the SQL that merges their partial aggregates across disjoint sets of orders.
DEMAND_TOTALS = {
    **{
        name: f"sum({name})"
        for name in (
            "orders",
            "lines",
            "units",
            "basis_points",
            "discounted",
            "attributed",
        )
    },
    **{name: money_sum(name) for name in ("gross", "net")},
}

_DEMAND_CALENDAR = (
    "day_of_week",
    "day_name",
    "is_weekend",
    "week_of_year",
    "month_number",
    "quarter_number",
    "year_number",
)
_PRODUCT_ATTRIBUTES = ("category", "brand", "size", "color", "gender")


def daily_demand(model: DimensionalModel) -> DataFrame:
    """Aggregate quantity, revenue, orders and discounts by day, category, customer country and channel."""
    return merge_demand_totals(compute_partial_demand_totals(model))


def compute_partial_demand_totals(model: DimensionalModel) -> DataFrame:
    """Compute partial ``DEMAND_TOTALS``, with about one row per ``DEMAND_GRAIN`` key and block of order ids."""
    sum_exprs = {name: SUBTOTALS[name] for name in DEMAND_TOTALS if name in SUBTOTALS}
    order_count_cols = named_columns(orders=f"bit_count({SUBTOTALS['order_bits']})")
    line_count_cols = named_columns(
        discounted="count_if(is_discounted)", attributed="count(campaign_id)"
    )
    lines_df = model.sales("category", "country", "channel_name", "campaign_id")
    group_cols = [*named_columns(full_date="sale_date"), *DEMAND_GRAIN[1:]]
    grouped_by_block = lines_df.groupBy(
        *group_cols, *named_columns(order_block=id_block("sale_id"))
    )
    if not isinstance(model, StarModel):
        return grouped_by_block.agg(
            *named_columns(**sum_exprs), *order_count_cols, *line_count_cols
        ).drop("order_block")
    # Stored lines are cheap to scan twice, and only the order count needs a row per block.
    return union_all(
        [
            lines_df.groupBy(*group_cols).agg(
                *named_columns(**sum_exprs), *line_count_cols
            ),
            grouped_by_block.agg(*order_count_cols).drop("order_block"),
        ]
    )


def merge_demand_totals(
    partial_totals_df: DataFrame, with_totals: bool = False
) -> DataFrame:
    """Merge ``compute_partial_demand_totals`` output into demand mart rows, optionally keeping the additive totals."""
    measure_cols = named_columns(
        daily_quantity="units",
        daily_revenue="net",
        daily_discount_amount=cast_money("gross - net"),
        daily_orders="orders",
        daily_line_items="lines",
        avg_discount_percent="try_divide(basis_points, 10000D * lines)",
        has_discount="int(discounted > 0)",
        has_campaign="int(attributed > 0)",
    )
    calendar_cols = named_columns(
        **{name: calendar_attributes("full_date")[name] for name in _DEMAND_CALENDAR}
    )
    totals_df = partial_totals_df.groupBy(*DEMAND_GRAIN).agg(
        *named_columns(**DEMAND_TOTALS)
    )
    return totals_df.select(
        "full_date",
        *calendar_cols,
        *DEMAND_GRAIN[1:],
        *measure_cols,
        *(DEMAND_TOTALS if with_totals else ()),
    )


def sales_daily_summary(model: DimensionalModel) -> DataFrame:
    """Compute daily revenue, order count and average order value from headers, and revenue, units and profit from lines."""
    orders_df = model.orders().select("sale_date", "total_amount")
    lines_df = model.sales().select(
        "sale_date", "net_amount", "quantity", "gross_profit"
    )
    return (
        union_all([orders_df, lines_df])
        .groupBy(*named_columns(full_date="sale_date"))
        .agg(
            *named_columns(
                revenue=money_or_zero("sum(total_amount)"),
                orders="count(total_amount)",
                aov=exact_mean("total_amount"),
                line_revenue=money_or_zero("sum(net_amount)"),
                quantity_sold="coalesce(sum(quantity), 0)",
                gross_profit=money_or_zero("sum(gross_profit)"),
            )
        )
    )


def product_performance(model: DimensionalModel) -> DataFrame:
    """Aggregate sales separately by category, brand, size, color and gender.

    Amounts are pre-aggregated per product, so only the order ids are processed once per attribute.
    """
    attributes = _PRODUCT_ATTRIBUTES
    required_cols = (
        "sale_id",
        "product_key",
        *attributes,
        "quantity",
        "net_amount",
        "cost_amount",
    )
    lines_df = materialize(model.sales(*attributes).select(*required_cols), dense=True)
    stack_args = ", ".join(f"'{name}', {name}" for name in attributes)
    unpivot_sql = f"stack({len(attributes)}, {stack_args}) AS (attribute, member)"
    sum_exprs = {name: SUBTOTALS[name] for name in ("units", "net", "cost")}
    product_totals_df = (
        lines_df.groupBy("product_key", *attributes)
        .agg(*named_columns(**sum_exprs))
        .selectExpr(unpivot_sql, "product_key", *sum_exprs)
    )
    order_bitmaps_df = (
        repartition_by_order_block(lines_df.select("sale_id", *attributes))
        .selectExpr(unpivot_sql, "order_block", "sale_id")
        .groupBy("attribute", "member", "order_block")
        .agg(*named_columns(order_bits=SUBTOTALS["order_bits"]))
    )
    measure_exprs = {
        "revenue": SALES_MEASURES["revenue"],
        "quantity_sold": SALES_MEASURES["quantity"],
        "gross_profit": SALES_MEASURES["profit"],
        "orders": SALES_MEASURES["orders"],
        "products_sold": "count(product_key)",
        "gross_margin": SALES_MEASURES["profit_margin"],
    }
    return (
        union_all([product_totals_df, order_bitmaps_df])
        .groupBy("attribute", "member")
        .agg(*named_columns(**measure_exprs))
    )


def customer_cohort(model: DimensionalModel) -> DataFrame:
    """Compute active customers, orders, revenue and retention by signup month and calendar months since signup."""
    cohorts_df = model.customers("signup_date").select(
        "customer_key", *named_columns(cohort_month="trunc(signup_date, 'month')")
    )
    monthly_df = (
        model.orders_to_aggregate()
        .groupBy("customer_key", *named_columns(month="trunc(sale_date, 'month')"))
        .agg(*named_columns(orders="count(*)", revenue="sum(total_amount)"))
    )
    return (
        monthly_df.join(cohorts_df, "customer_key")
        .groupBy(
            "cohort_month",
            *named_columns(months_since="int(months_between(month, cohort_month))"),
        )
        .agg(
            *named_columns(
                active_customers="count(*)",
                orders="sum(orders)",
                revenue=money_sum("revenue"),
            )
        )
        .join(
            cohorts_df.groupBy("cohort_month").agg(
                *named_columns(cohort_size="count(*)")
            ),
            "cohort_month",
        )
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "orders",
            "revenue",
        )
        .select("*", *named_columns(retention="active_customers / cohort_size"))
    )


def channel_campaign_performance(model: DimensionalModel) -> DataFrame:
    """Compute sales, discount rate and profit per sales channel and attributed campaign."""
    return aggregate_sales(
        model.sales("channel_name", "campaign_id", "campaign_name"),
        [
            "channel_name",
            "campaign_id",
            *named_columns(
                campaign_name=f"coalesce(campaign_name, {quoted(NO_CAMPAIGN)})"
            ),
        ],
        *(
            "line_items",
            "orders",
            "quantity",
            "gross_sales",
            "discount_amount",
            "revenue",
            "profit",
            "discount_rate",
        ),
    ).withColumnsRenamed({"quantity": "quantity_sold", "profit": "gross_profit"})
