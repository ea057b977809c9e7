"""Reconciliation of order header totals against their line items."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions.columns import (
    cast_money,
    money_or_zero,
    named_columns,
    safe_divide,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sets import union_all
from tillhouse.sources.feeds import Tables

# Two amounts reconcile when they differ by no more than a cent.
TOLERANCE = "0.01"


def order_reconciliation(staging: Tables) -> DataFrame:
    """Compare each staged order header, valid or not, with the sum of all its staged lines."""
    line_sums_df = (
        staging["salesitems"]
        .groupBy("sale_id")
        .agg(*named_columns(line_sum="sum(item_total)"))
    )
    headers_df = staging["sales"].select("row_id", "sale_id", "total_amount")
    diff_sql = "total_amount - coalesce(line_sum, 0)"
    return skew_aware_join(headers_df, line_sums_df, "sale_id", "left").select(
        *headers_df.columns,
        *named_columns(
            sum_item_total=money_or_zero("line_sum"),
            amount_diff=cast_money(diff_sql),
            is_reconciled=f"(abs({diff_sql}) <= {TOLERANCE}) IS TRUE",
        ),
    )


def reconciliation_summary(reconciliation_df: DataFrame) -> DataFrame:
    """Summarize ``order_reconciliation`` output as order counts, reconciliation rate and total absolute difference."""
    return reconciliation_df.agg(
        *named_columns(
            orders="count(*)",
            reconciled="count_if(is_reconciled)",
            unreconciled="count_if(NOT is_reconciled)",
            reconciliation_rate=safe_divide("count_if(is_reconciled)", "count(*)"),
            total_abs_diff=money_or_zero("sum(abs(amount_diff))"),
        )
    )


def largest_mismatches(reconciliation_df: DataFrame, top: int = 20) -> DataFrame:
    """Return the ``order_reconciliation`` rows with the largest absolute differences."""
    return reconciliation_df.orderBy(expr("abs(amount_diff)").desc(), "row_id").limit(
        top
    )


def order_status(headers_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Return the reconciliation status of every order in either input. Both inputs must be deduplicated."""
    combined_df = union_all(
        [
            headers_df.select("sale_id", "total_amount"),
            lines_df.select("sale_id", "item_total"),
        ]
    )
    status_sql = f"""CASE
        WHEN total_amount IS NULL THEN 'no_header'
        WHEN line_count = 0 THEN 'no_lines'
        WHEN abs(total_amount - line_total) <= {TOLERANCE} THEN 'reconciled'
        ELSE 'mismatch'
    END"""
    agg_cols = named_columns(
        total_amount="max(total_amount)",
        line_count="count(item_total)",
        line_total=money_or_zero("sum(item_total)"),
    )
    status_cols = named_columns(
        amount_diff=cast_money("total_amount - line_total"), status=status_sql
    )
    return combined_df.groupBy("sale_id").agg(*agg_cols).select("*", *status_cols)
