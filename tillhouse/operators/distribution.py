"""Scalable quantiles, moments, outlier counts and histograms.

Spark's exact ``percentile`` collects all distinct values of a group in one task. This module counts
the values first and then ranks them with running totals, which distributes a single column across the cluster.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, broadcast, col, explode, expr, least, lit, when

from tillhouse.functions.columns import (
    nested_literal,
    named_columns,
    safe_divide,
    with_labels,
)
from tillhouse.operators.ordering import add_running_totals
from tillhouse.operators.sets import union_all

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Tukey's fences: an outlier is more than 1.5 interquartile ranges below Q1 or above Q3.
_IS_OUTLIER = (
    "{value} < {q1} - 1.5D * ({q3} - {q1}) OR {value} > {q3} + 1.5D * ({q3} - {q1})"
)


def quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_sql: str,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Compute exact, linearly interpolated quantiles of ``value_sql`` per group, ignoring nulls."""
    ranked = _cumulative_value_counts(
        df.selectExpr(*group_cols, f"double({value_sql}) AS value"), group_cols
    )
    return ranked.groupBy(*group_cols).agg(
        *named_columns(**{name: _quantile_sql(p) for name, p in probabilities.items()})
    )


def medians(df: DataFrame, columns: Sequence[str]) -> list[float | None]:
    """Return the exact median of each column, or None for a column with no non-null values."""
    values = df.selectExpr(
        f"posexplode(array({', '.join(f'double({name})' for name in columns)})) AS (measure, x)"
    )
    median_by_measure = dict(
        quantiles(values, ["measure"], "x", {"median": 0.5}).collect()
    )
    return [median_by_measure.get(measure) for measure in range(len(columns))]


def describe(
    dfs: Sequence[DataFrame], probabilities: Mapping[str, float] = QUARTILES
) -> DataFrame:
    """Compute exact statistics for every column of each DataFrame in one scan, with one row per ``measure``.

    The output columns are ``value_count``, ``mean_value``, ``std_dev`` (sample), ``min_value``,
    ``max_value``, the quartiles and any other requested quantiles, the bias-corrected ``skewness``
    and ``outlier_count``. Decimals are scaled to integers first, so rounding error never turns
    a value exactly on a Tukey fence into an outlier.
    """
    probabilities = {**QUARTILES, **probabilities}
    measures, stacked = [], []
    for df in dfs:
        scale_factors = {
            field.name: 10 ** getattr(field.dataType, "scale", 0) for field in df.schema
        }
        pairs = (
            f"{slot}, double({name} * {factor})"
            for slot, (name, factor) in enumerate(scale_factors.items(), len(measures))
        )
        stacked.append(
            df.selectExpr(
                f"stack({len(scale_factors)}, {', '.join(pairs)}) AS (slot, value)"
            )
        )
        measures += [
            {"measure": name, "unit": factor} for name, factor in scale_factors.items()
        ]

    ranked = _cumulative_value_counts(union_all(stacked), ["slot"])
    location_stats = ranked.groupBy("slot").agg(
        *named_columns(value_count="sum(n)", mean_value="sum(value * n) / sum(n)"),
        *named_columns(min_value="min(value)", max_value="max(value)"),
        *named_columns(**{name: _quantile_sql(p) for name, p in probabilities.items()}),
    )
    # The broadcast side has one row per measure.
    summary = (
        ranked.select("slot", "value", "n")
        .join(broadcast(location_stats), "slot")
        .groupBy(*location_stats.columns)
        .agg(
            *named_columns(
                m2="if(min(value) = max(value), 0, sum(n * pow(value - mean_value, 2)))",
                m3="sum(n * pow(value - mean_value, 3))",
                outliers=f"sum(if({_IS_OUTLIER.format(value='value', q1='q1', q3='q3')}, n, 0))",
            )
        )
    )
    skewness = (
        "value_count * sqrt(value_count - 1) / (value_count - 2) * m3 / pow(m2, 1.5)"
    )
    return with_labels(summary, "slot", measures, "measure STRING, unit DOUBLE").select(
        "measure",
        *named_columns(
            value_count="coalesce(value_count, 0)",
            std_dev="sqrt(try_divide(m2, value_count - 1)) / unit",
            **{
                name: f"{name} / unit"
                for name in ("mean_value", "min_value", *probabilities, "max_value")
            },
            skewness=f"CASE WHEN value_count < 3 THEN NULL WHEN m2 = 0 THEN 0 ELSE {skewness} END",
            outlier_count="coalesce(outliers, 0)",
        ),
    )


def describe_approximately(
    df: DataFrame, probabilities: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Approximate ``describe`` with quantile sketches, in two scans and without shuffling the values.

    Standard deviation and skewness are omitted. Count, mean, min and max are still exact, and
    outliers are counted against the estimated quartiles.
    """
    probabilities = {**QUARTILES, **probabilities}
    exact_aggs = {
        "value_count": "count",
        "min_value": "min",
        "mean_value": "avg",
        "max_value": "max",
    }
    values = df.selectExpr(*(f"double({name}) AS {name}" for name in df.columns))

    def build_summary_sql(name: str) -> str:
        probabilities_sql = ", ".join(f"{p}D" for p in probabilities.values())
        sketch = f"percentile_approx({name}, array({probabilities_sql}), {round(2 / rank_error)})"
        fields = [
            f"{function}({name}) AS {field}" for field, function in exact_aggs.items()
        ]
        fields += [
            f"{sketch}[{position}] AS {field}"
            for position, field in enumerate(probabilities)
        ]
        return f"struct('{name}' AS measure, {', '.join(fields)})"

    summary_df = values.agg(
        *named_columns(
            summaries=f"array({', '.join(map(build_summary_sql, df.columns))})"
        )
    )
    summaries = [row.asDict() for row in summary_df.first().summaries]
    outlier_conditions = (
        (
            _IS_OUTLIER.format(
                value=summary["measure"],
                q1=f"({summary['q1']!r}D)",
                q3=f"({summary['q3']!r}D)",
            )
            if summary["value_count"]
            else "false"
        )
        for summary in summaries
    )
    counts = values.agg(
        *named_columns(
            counts=f"array({', '.join(f'count_if({sql})' for sql in outlier_conditions)})"
        )
    )
    schema = summary_df.schema["summaries"].dataType.elementType.toNullable().toDDL()
    return with_labels(
        counts.selectExpr("posexplode(counts) AS (slot, outlier_count)"),
        "slot",
        summaries,
        schema,
    )


def histograms(
    df: DataFrame, measures: Mapping[str, tuple[str, str]], num_bins: int
) -> DataFrame:
    """Compute equal-width histograms, including empty bins, for measures given as SQL (numerator, denominator).

    Bins are half-open, [start, end), except for the last, which includes its end. Edges are computed
    as exact fractions, so a value on an edge always falls in the bin that starts there.
    """
    bounds_sql = {
        name: f"array(min_by(struct({a}, {b}), {safe_divide(a, b)}), max_by(struct({a}, {b}), {safe_divide(a, b)}))"
        for name, (a, b) in measures.items()
    }
    labels, slots = [], []
    for name, bounds in df.agg(*named_columns(**bounds_sql)).first().asDict().items():
        if bounds[0] is None:
            continue
        low, high = (Fraction(a) / Fraction(b) for a, b in bounds)
        if low == high:
            low, high = low - Fraction(1, 2), high + Fraction(1, 2)
        edges = [
            float(low + (high - low) * step / num_bins) for step in range(num_bins + 1)
        ]
        nearest_edge = expr(
            f"int(rint(({name} - ({edges[0]!r}D)) / {float((high - low) / num_bins)!r}D))"
        )
        is_below_edge = (
            col(name) < nested_literal(edges, "ARRAY<DOUBLE>")[nearest_edge]
        ).cast("int")
        slots.append(
            when(
                nearest_edge.isNotNull(),
                least(nearest_edge - is_below_edge, lit(num_bins - 1)) + len(labels),
            )
        )
        labels += [
            {
                "measure": name,
                "bin_number": bin_number,
                "bin_start": start,
                "bin_end": end,
            }
            for bin_number, (start, end) in enumerate(pairwise(edges), 1)
        ]
    values = df.select(
        *named_columns(**{name: safe_divide(a, b) for name, (a, b) in measures.items()})
    )
    counts = (
        values.select(explode(array(*slots).cast("ARRAY<INT>")).alias("slot"))
        .groupBy("slot")
        .count()
    )
    schema = "measure STRING, bin_number INT, bin_start DOUBLE, bin_end DOUBLE"
    return with_labels(counts, "slot", labels, schema).fillna({"count": 0})


def _cumulative_value_counts(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    counts = (
        df.filter("value IS NOT NULL")
        .groupBy(*group_cols, "value")
        .agg(*named_columns(n="count(*)"))
    )
    return add_running_totals(counts, ["value"], ["n"], group_cols)


def _quantile_sql(probability: float) -> str:
    position = f"({probability}D * (total_n - 1))"
    lower = f"min(if(running_n > floor({position}), value, NULL))"
    upper = f"min(if(running_n > ceil({position}), value, NULL))"
    return f"{lower} + ({upper} - {lower}) * max({position} % 1)"
