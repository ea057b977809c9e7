"""Shared measure definitions that keep reports consistent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tillhouse.functions.columns import (
    exact_mean,
    money_sum,
    named_columns,
    quoted,
    safe_divide,
)
from tillhouse.operators.sets import id_bits, id_block, union_all

LINE_MARGIN = safe_divide("gross_profit", "net_amount")

# Partial aggregates over sales lines, which can be merged across subsets of a group.
SUBTOTALS = {
    "lines": "count(*)",
    "units": "sum(quantity)",
    "gross": "sum(gross_amount)",
    "net": "sum(net_amount)",
    "cost": "sum(cost_amount)",
    "basis_points": "sum(bigint(discount_percent * 10000))",
    "order_bits": id_bits("sale_id"),
    "day_bits": id_bits("day(sale_date)"),
    "first_day": "min(sale_date)",
    "last_day": "max(sale_date)",
}

_ORDER_COUNT = "sum(bit_count(order_bits))"

# Final aggregates over subtotals. Ratios are computed from sums; only avg_discount_percent is a mean over lines.
SALES_MEASURES = {
    "line_items": "sum(lines)",
    "quantity": "sum(units)",
    "gross_sales": money_sum("gross"),
    "discount_amount": money_sum("gross - net"),
    "revenue": money_sum("net"),
    "profit": money_sum("net - cost"),
    "orders": _ORDER_COUNT,
    "aov": safe_divide("sum(net)", _ORDER_COUNT),
    "profit_margin": safe_divide("sum(net - cost)", "sum(net)"),
    "discount_rate": safe_divide("sum(gross - net)", "sum(gross)"),
    "avg_discount_percent": "sum(basis_points) / (10000D * sum(lines))",
    "first_date": "min(first_day)",
    "last_date": "max(last_day)",
    "days_of_month": "bigint(bit_count(bit_or(day_bits)))",
}

# Aggregates over order headers.
ORDER_MEASURES = {
    "revenue": money_sum("total_amount"),
    "orders": "count(*)",
    "aov": exact_mean("total_amount"),
}


def aggregate_sales(
    lines_df: DataFrame,
    group_cols: Sequence[Column | str],
    *measures: str,
    orders_from: DataFrame | None = None,
    **aliases: str,
) -> DataFrame:
    """Compute ``SALES_MEASURES`` per group: positional measures first, then aliased ones such as ``units="quantity"``.

    If the lines are cheap to scan twice, pass them again as ``orders_from``. Orders are then counted
    separately, so amounts are shuffled once per group instead of once per group and order block.
    """
    measure_exprs = {
        alias: SALES_MEASURES[name]
        for alias, name in (*zip(measures, measures), *aliases.items())
    }
    needs_order_count = any(_ORDER_COUNT in sql for sql in measure_exprs.values())
    block_cols = (
        named_columns(order_block=id_block("sale_id")) if needs_order_count else []
    )
    if needs_order_count and orders_from is not None:
        amounts_df = (
            lines_df.groupBy(*group_cols)
            .agg(*named_columns(**SUBTOTALS))
            .drop("order_bits")
        )
        order_bitmaps_df = orders_from.groupBy(*group_cols, *block_cols).agg(
            *named_columns(order_bits=SUBTOTALS["order_bits"])
        )
        subtotals_df = union_all([amounts_df, order_bitmaps_df])
    else:
        subtotals_df = lines_df.groupBy(*group_cols, *block_cols).agg(
            *named_columns(**SUBTOTALS)
        )
    return subtotals_df.groupBy(*subtotals_df.columns[: len(group_cols)]).agg(
        *named_columns(**measure_exprs)
    )


def repartition_by_order_block(lines_df: DataFrame) -> DataFrame:
    """Add ``order_block`` and rebalance on it, colocating each block's lines unless the partition is too large.

    A join scatters each block across partitions, making partial aggregation by block ineffective. When a
    report counts every line in several groups, shuffling the lines once up front avoids shuffling every copy.
    """
    return lines_df.select("*", *named_columns(order_block=id_block("sale_id"))).hint(
        "rebalance", "order_block"
    )


def sale_month() -> list[Column]:
    """Return the year and month columns derived from ``sale_date``."""
    return named_columns(year_number="year(sale_date)", month_number="month(sale_date)")


def kpi_rows(df: DataFrame, kpi_exprs: dict[str, str], value_type: str) -> DataFrame:
    """Evaluate table-level KPIs, given as a mapping of label to SQL, and return rows of ``kpi`` and ``value``."""
    struct_exprs = (
        f"struct({quoted(name)} AS kpi, CAST({sql} AS {value_type}) AS value)"
        for name, sql in kpi_exprs.items()
    )
    return df.select(
        *named_columns(kpis=f"array({', '.join(struct_exprs)})")
    ).selectExpr("inline(kpis)")
