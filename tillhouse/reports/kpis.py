"""KPI catalog: dashboard metrics that can be grouped by any dimensions their fact table supports."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import calendar_attributes, month_label
from tillhouse.functions.columns import money_sum, named_columns
from tillhouse.operators.sets import union_all
from tillhouse.reports.inventory import LOW_STOCK
from tillhouse.reports.measures import ORDER_MEASURES, SALES_MEASURES, SUBTOTALS
from tillhouse.warehouse.model import (
    CAMPAIGN_COLUMNS,
    CHANNEL_COLUMNS,
    CUSTOMER_COLUMNS,
    PRODUCT_COLUMNS,
    DimensionalModel,
)


class Kpi(NamedTuple):
    """An aggregate over one fact table. For groups with no fact rows, ratios are null and other KPIs are 0."""

    fact: str
    sql: str
    is_ratio: bool = False


KPIS = {
    "revenue": Kpi("sales", SALES_MEASURES["revenue"]),
    "orders": Kpi("orders", ORDER_MEASURES["orders"]),
    "aov": Kpi("orders", ORDER_MEASURES["aov"], is_ratio=True),
    "quantity_sold": Kpi("sales", SALES_MEASURES["quantity"]),
    "gross_sales": Kpi("sales", SALES_MEASURES["gross_sales"]),
    "discount_amount": Kpi("sales", SALES_MEASURES["discount_amount"]),
    "discount_rate": Kpi("sales", SALES_MEASURES["discount_rate"], is_ratio=True),
    "gross_profit": Kpi("sales", SALES_MEASURES["profit"]),
    "gross_margin": Kpi("sales", SALES_MEASURES["profit_margin"], is_ratio=True),
    "active_customers": Kpi("sales", "count(customer_key)"),
    "new_customers": Kpi("signups", "sum(signup_count)"),
    "products_sold": Kpi("sales", "count(product_key)"),
    "inventory_quantity": Kpi("stock", "sum(units)"),
    "inventory_value": Kpi("stock", money_sum("value")),
    "low_stock_products": Kpi("stock", "count_if(is_low)"),
}


def _time_dimensions(date_col: str) -> dict[str, str]:
    return {
        "full_date": date_col,
        "year_month": month_label(date_col),
        **calendar_attributes(date_col),
    }


_TIME_DIMENSIONS = tuple(_time_dimensions("day"))

# Current stock is a single day's snapshot, so it has no time dimensions.
DIMENSIONS_BY_FACT = {
    "sales": (
        *_TIME_DIMENSIONS,
        *CUSTOMER_COLUMNS,
        *PRODUCT_COLUMNS,
        *CHANNEL_COLUMNS,
        *CAMPAIGN_COLUMNS,
    ),
    "orders": (*_TIME_DIMENSIONS, *CUSTOMER_COLUMNS, *CHANNEL_COLUMNS),
    "signups": (*_TIME_DIMENSIONS, *CUSTOMER_COLUMNS),
    "stock": ("country", *PRODUCT_COLUMNS),
}


def compute_kpis(
    model: DimensionalModel,
    dimensions: Sequence[str],
    kpis: Sequence[str] = tuple(KPIS),
    low_stock: int = LOW_STOCK,
) -> DataFrame:
    """Compute the KPIs for each combination of dimension values present in any of their facts.

    Each fact is aggregated at its own grain before the results are combined, which avoids fan-out.
    When grouping by country alone, every known country gets a row. Raises ValueError for an unknown KPI,
    or for one whose fact does not support a dimension, such as orders by category.
    """
    for name in kpis:
        if name not in KPIS:
            raise ValueError(f"Unknown KPI {name!r}. Choose from: {', '.join(KPIS)}.")
        if unsupported := [
            dimension
            for dimension in dimensions
            if dimension not in DIMENSIONS_BY_FACT[KPIS[name].fact]
        ]:
            raise ValueError(
                f"{name} comes from {KPIS[name].fact}, which cannot be split by {', '.join(unsupported)}."
            )

    partial_dfs = [model.countries()] if list(dimensions) == ["country"] else []
    for fact in DIMENSIONS_BY_FACT:
        if agg_exprs := {
            name: KPIS[name].sql for name in kpis if KPIS[name].fact == fact
        }:
            partial_dfs.append(
                _get_fact_rows(model, fact, dimensions, low_stock)
                .groupBy(*dimensions)
                .agg(*named_columns(**agg_exprs))
            )
    merge_exprs = {
        name: f"max({name})" if KPIS[name].is_ratio else f"coalesce(max({name}), 0)"
        for name in kpis
    }
    return (
        union_all(partial_dfs).groupBy(*dimensions).agg(*named_columns(**merge_exprs))
    )


def _get_fact_rows(
    model: DimensionalModel, fact: str, dimensions: Sequence[str], low_stock: int
) -> DataFrame:
    """Return the input rows for a fact's KPIs, including the requested dimension columns."""
    attributes = [
        dimension for dimension in dimensions if dimension not in _TIME_DIMENSIONS
    ]
    if fact == "orders":
        return model.orders(*attributes).select(
            "*", *named_columns(**_time_dimensions("sale_date"))
        )
    if fact == "signups":
        return model.signups(*attributes).select(
            "*", *named_columns(**_time_dimensions("activity_date"))
        )
    if fact == "stock":
        agg_cols = named_columns(
            units="sum(stock_quantity)",
            value="sum(stock_value_at_cost)",
            is_low=f"sum(stock_quantity) < {low_stock}",
        )
        return (
            model.current_stock(*attributes)
            .groupBy("product_key", *attributes)
            .agg(*agg_cols)
        )
    # Emit one row per customer and one per product. Only customer rows hold subtotals, to avoid double counting.
    keys = ("customer_key", "product_key")
    return (
        model.sales(*attributes)
        .select("*", *named_columns(**_time_dimensions("sale_date")))
        .groupingSets([[*dimensions, key] for key in keys], *dimensions, *keys)
        .agg(
            *named_columns(
                **{
                    name: f"if(grouping(customer_key) = 0, {sql}, NULL)"
                    for name, sql in SUBTOTALS.items()
                }
            )
        )
    )
