"""Schema inference for DataFrames of string columns, based on all of their values."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.functions import parsing
from tillhouse.functions.columns import (
    quote_identifier,
    named_columns,
    quoted,
    with_labels,
)

# Strings that spreadsheets and DataFrame libraries write for a missing value.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_KINDS = ("missing", "integer", "number", "text")
_MISSING, _INTEGER, _NUMBER, _TEXT = range(len(_KINDS))
_SQL_TYPES = {_MISSING: "DOUBLE", _INTEGER: "BIGINT", _NUMBER: "DOUBLE"}

# Number of rows sampled up front to choose each column's cheapest sufficient type check for the full scan.
INITIAL_SAMPLE_ROWS = 1_000


def is_missing(field: str) -> str:
    """Build a SQL predicate that checks whether a string is null or one of the ``MISSING_TOKENS``."""
    return f"({field} IS NULL OR {field} IN ({', '.join(map(quoted, MISSING_TOKENS))}))"


def aggregate_per_column(df: DataFrame, **aggregates: str) -> DataFrame:
    """Aggregate every column in one scan, returning one row per ``column_name``.

    Each aggregate is a SQL template with a ``{field}`` placeholder for the column.
    """

    def build_summary_sql(column: str) -> str:
        agg_exprs = (
            f"{sql.format(field=quote_identifier(column))} AS {name}"
            for name, sql in aggregates.items()
        )
        return f"struct({quoted(column)} AS column_name, {', '.join(agg_exprs)})"

    return df.agg(
        *named_columns(fields=f"array({', '.join(map(build_summary_sql, df.columns))})")
    ).selectExpr("inline(fields)")


def infer_types(raw_df: DataFrame) -> DataFrame:
    """Count each column's missing, integer, number and text values, and infer the narrowest type that fits them."""
    kinds = raw_df.select(
        *(
            expr(_infer_kind_sql(quote_identifier(column))).alias(column)
            for column in raw_df.columns
        )
    )
    counts = aggregate_per_column(
        kinds,
        **{
            f"{kind}_count": f"count_if({{field}} = {i})"
            for i, kind in enumerate(_KINDS)
        },
    )
    when_clauses = " ".join(
        f"WHEN {kind}_count > 0 THEN '{kind}'" for kind in reversed(_KINDS[1:])
    )
    return counts.select(
        "*", *named_columns(inferred_type=f"CASE {when_clauses} ELSE 'empty' END")
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast columns to bigint or double where possible, keep the rest as strings, and convert missing values to null."""
    columns = []
    for name, kind in zip(raw_df.columns, _find_widest_kinds(raw_df)):
        value = field = quote_identifier(name)
        if sql_type := _SQL_TYPES.get(kind):
            value = f"coalesce(try_cast({field} AS {sql_type}), try_cast({parsing.trim_whitespace(field)} AS {sql_type}))"
        columns.append(expr(f"if({is_missing(field)}, NULL, {value})").alias(name))
    return raw_df.select(*columns)


def describe_types(typed_df: DataFrame) -> DataFrame:
    """Profile each column: data type, row, null and exact distinct counts, plus min, max and mean if numeric."""
    value_types = ("bigint", "double", "string")
    stack_args = (
        f"{position}, "
        + ", ".join(
            quote_identifier(name) if dtype == sql_type else f"{sql_type}(NULL)"
            for sql_type in value_types
        )
        for position, (name, dtype) in enumerate(typed_df.dtypes)
    )
    values = typed_df.selectExpr(
        f"stack({len(typed_df.columns)}, {', '.join(stack_args)}) AS (position, whole, number, text)"
    )
    numeric = "coalesce(double(whole), number)"
    is_null = "whole IS NULL AND number IS NULL AND text IS NULL"
    counts = {"row_count": "sum(count)", "null_count": f"sum(if({is_null}, count, 0))"}
    counts["distinct_values"] = f"count_if(NOT ({is_null}))"
    mean = f"sum({numeric} * count) / sum(if({numeric} IS NULL, NULL, count))"
    aggs = named_columns(
        **counts,
        min_value=f"min({numeric})",
        max_value=f"max({numeric})",
        mean_value=mean,
    )
    stats = values.groupBy(*values.columns).count().groupBy("position").agg(*aggs)
    labels = [
        {"column_name": name, "data_type": dtype} for name, dtype in typed_df.dtypes
    ]
    return with_labels(
        stats, "position", labels, "column_name STRING, data_type STRING"
    ).fillna(0, list(counts))


def _infer_kind_sql(field: str) -> str:
    """Build SQL for the index in ``_KINDS`` of the narrowest kind that fits a string value."""
    fits_bigint = f"length({field}) < 19 OR try_cast({parsing.trim_whitespace(field)} AS BIGINT) IS NOT NULL"
    return f"""CASE
        WHEN {is_missing(field)} THEN {_MISSING}
        WHEN {parsing.matches(field, parsing.INTEGER_PATTERN)} AND ({fits_bigint}) THEN {_INTEGER}
        WHEN {parsing.matches(field, parsing.NUMBER_PATTERN)} THEN {_NUMBER}
        ELSE {_TEXT}
    END"""


def _find_widest_kinds(raw_df: DataFrame) -> list[int]:
    """Return the widest kind in each column, running the full check only on values that could still widen it."""
    fields = [quote_identifier(name) for name in raw_df.columns]

    def build_widest_kind_sql(field: str, min_kind: int) -> str:
        if min_kind == _TEXT:
            return str(_TEXT)
        fast_path_checks = {
            _MISSING: "false",
            _INTEGER: rf"{field} RLIKE r'^\d{{1,18}}+\z'",
            _NUMBER: rf"{field} RLIKE r'^\d++\.?+\d*+\z'",
        }
        return f"greatest({min_kind}, max(if({fast_path_checks[min_kind]}, {min_kind}, {_infer_kind_sql(field)})))"

    kinds = [_MISSING] * len(fields)
    for df in (raw_df.limit(INITIAL_SAMPLE_ROWS), raw_df):
        kinds = list(
            df.agg(*map(expr, map(build_widest_kind_sql, fields, kinds))).first()
        )
    return kinds
