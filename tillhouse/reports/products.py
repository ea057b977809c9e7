"""Product reports: summary, best sellers and the revenue-margin quadrants."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, desc, expr, lit, struct, when

from tillhouse.functions.columns import money_sum, named_columns
from tillhouse.operators.distribution import medians
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.packing import packed_join
from tillhouse.reports.measures import aggregate_sales
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.model import DimensionalModel, StarModel

# Columns that identify a style. Its color and size variants are reported together.
STYLE_COLUMNS = ("product_name", "category", "brand")

METRICS = ("revenue", "profit", "quantity")

_SUMMARY_MEASURES = (*METRICS, "orders", "avg_discount_percent", "profit_margin")


def product_summary(
    model: DimensionalModel, measures: Sequence[str] = _SUMMARY_MEASURES
) -> DataFrame:
    """Compute revenue, profit, units, orders, discount and margin for each style with a category and a brand."""
    filter_sql = "category IS NOT NULL AND brand IS NOT NULL"
    if not isinstance(model, StarModel):
        return aggregate_sales(
            model.sales(*STYLE_COLUMNS).filter(filter_sql), STYLE_COLUMNS, *measures
        )
    # Stored lines need no other product attributes, so aggregate on a surrogate key and join the style back afterward.
    variants_df = (
        model.products(*STYLE_COLUMNS)
        .filter(filter_sql)
        .select("product_key", struct(*STYLE_COLUMNS).alias("style"))
    )
    styles_df = materialize(
        variants_df.groupBy("style").agg(*named_columns(style_key="min(product_key)")),
        dense=True,
    )
    style_keys_df = materialize(
        skew_aware_join(variants_df, styles_df, "style").drop("style")
    )
    lines_df = packed_join(model.sales(), style_keys_df, "product_key").filter(
        "style_key IS NOT NULL"
    )
    totals_df = aggregate_sales(
        lines_df, ["style_key"], *measures, orders_from=lines_df
    )
    return totals_df.join(styles_df, "style_key").select("style.*", *measures)


def top_products(summary: DataFrame, top: int = 10) -> DataFrame:
    """Return the top styles in ``product_summary`` output by revenue, by profit and by units. Ties are broken by name."""
    stack_args = ", ".join(
        f"'{metric}', CAST({metric} AS DECIMAL(38, 2))" for metric in METRICS
    )
    scores_df = summary.selectExpr(
        *STYLE_COLUMNS,
        *METRICS,
        f"stack({len(METRICS)}, {stack_args}) AS (metric, score)",
    )
    ranked_df = top_n_per_group(
        scores_df, ["metric"], [desc("score"), *STYLE_COLUMNS], top
    )
    return ranked_df.select("metric", "position", *STYLE_COLUMNS, *METRICS)


def product_quadrants(summary: DataFrame) -> DataFrame:
    """Aggregate ``product_summary`` output into quadrants split at median revenue and margin. Reads the input twice."""
    quadrant_col = label_quadrant(
        summary, {"revenue": "Revenue", "profit_margin": "Margin"}
    )
    return summary.groupBy(quadrant_col.alias("product_group")).agg(
        *named_columns(
            products="count(*)",
            revenue=money_sum("revenue"),
            profit=money_sum("profit"),
            quantity="sum(quantity)",
        )
    )


def label_quadrant(df: DataFrame, axis_labels: Mapping[str, str]) -> Column:
    """Build a quadrant label such as ``High Revenue - Low Margin`` from a mapping of column name to axis label.

    High means at or above the column's exact median. A row with a null on any axis is Low on every axis.
    """
    not_null_sql = " AND ".join(f"{column} IS NOT NULL" for column in axis_labels)
    label_cols = (
        when(
            expr(not_null_sql) & (col(column).cast("double") >= lit(median)),
            f"High {label}",
        ).otherwise(f"Low {label}")
        for (column, label), median in zip(
            axis_labels.items(), medians(df, list(axis_labels))
        )
    )
    return concat_ws(" - ", *label_cols)
