"""Helpers for column lists, monetary arithmetic and literals."""

import json
from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import from_json, inline, lit
from pyspark.sql.types import StructType


def named_columns(**expressions: str) -> list[Column]:
    """Build columns from SQL expressions, aliased by keyword: ``named_columns(revenue="sum(net_amount)")``."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def cast_money(expr: str) -> str:
    """Return SQL that casts to the decimal type used for all computed and aggregated monetary amounts."""
    return f"CAST({expr} AS DECIMAL(38, 2))"


def money_sum(expr: str) -> str:
    """Return SQL for the exact sum of a monetary amount."""
    return cast_money(f"sum({expr})")


def money_or_zero(expr: str) -> str:
    """Return SQL for a monetary amount with nulls replaced by 0."""
    return cast_money(f"coalesce({expr}, 0)")


def safe_divide(numerator: str, denominator: str) -> str:
    """Return SQL that divides two amounts or counts as a double, yielding null when the denominator is 0.

    Both operands are scaled to whole cents, which doubles represent exactly. Equal quotients such as
    0.30 / 3 and 0.10 / 1 therefore give the same double and tie in ranks and medians.
    """
    return f"try_divide(double(({numerator}) * 100BD), double(({denominator}) * 100BD))"


def percentage(part: str, total: str) -> str:
    """Return SQL for ``part`` as a percentage of ``total``, yielding null when the total is 0."""
    return safe_divide(f"({part}) * 100BD", total)


def exact_mean(expr: str) -> str:
    """Return SQL for the mean of a decimal as a double. Spark's ``avg`` keeps only four extra decimal places."""
    return safe_divide(f"sum({expr})", f"count({expr})")


def quoted(text: str) -> str:
    """Escape and quote text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quote_identifier(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def nested_literal(value: Any, data_type: str) -> Column:
    """Convert a nested Python value to a single literal, which keeps query plans and generated code small."""
    return from_json(
        lit(json.dumps(value, default=str)), data_type, {"mode": "FAILFAST"}
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows. ``schema`` is a DDL string; missing values become null."""
    return spark.range(0, 1, 1, 1).select(
        inline(nested_literal(list(rows), f"ARRAY<STRUCT<{schema}>>"))
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as empty."""
    return spark.range(0).select().to(schema.toNullable()).limit(0)


def with_labels(
    df: DataFrame,
    index_col: str,
    labels: Sequence[Mapping[str, Any]],
    label_schema: str,
) -> DataFrame:
    """Replace ``index_col``, an index into ``labels``, with that label's columns. Unmatched labels get a null-filled row.

    This lets operators that process many measures or rules at once shuffle a small integer instead of their names.
    """
    indexed_labels = ({index_col: index, **label} for index, label in enumerate(labels))
    return (
        create_literal_df(
            df.sparkSession, indexed_labels, f"{index_col} INT, {label_schema}"
        )
        .join(df, index_col, "left")
        .drop(index_col)
    )
