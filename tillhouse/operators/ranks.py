"""Rank statistics. Tied values are assigned their mean rank.

Only distinct values are sorted, so a very frequent value costs no more than any other.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import add_running_totals
from tillhouse.sources.scratch import materialize

_MEAN_RANK = "(running_n - (n - 1) / 2)"


def correlation(x: str, y: str) -> str:
    """Return aggregate SQL for Pearson's r over rows where both values are non-null; null if either is constant."""
    non_null_filter = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    has_variance = f"min({x}) {non_null_filter} < max({x}) {non_null_filter} AND min({y}) {non_null_filter} < max({y}) {non_null_filter}"
    r = f"try_divide(covar_pop({x}, {y}), sqrt(var_pop({x}) {non_null_filter} * var_pop({y}) {non_null_filter}))"
    return f"CASE WHEN {has_variance} THEN {'1D' if x == y else f'greatest(-1D, least(1D, {r}))'} END"


def with_mean_rank(
    df: DataFrame, value_col: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add the ascending ``mean_rank`` of ``value_col`` within each group. Rows with a null value are dropped."""
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_by, value_col)
        .agg(*named_columns(n="count(*)"))
    )
    ranks_df = add_running_totals(counts_df, [value_col], ["n"], group_by).select(
        *group_by, value_col, *named_columns(mean_rank=_MEAN_RANK)
    )
    return skew_aware_join(df, materialize(ranks_df), [value_col, *group_by])


def rank_sums(
    df: DataFrame,
    value_col: str,
    sample_col: str,
    num_samples: int,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Compute rank test inputs for samples labelled 0 to ``num_samples - 1`` and ranked together.

    Returns one row per ``group_by`` group with the ``sizes`` and ``rank_sums`` arrays and the ``tie_factor``.
    """
    size_exprs = {f"n_{i}": f"count_if({sample_col} = {i})" for i in range(num_samples)}
    counts_df = (
        df.filter(f"{value_col} IS NOT NULL")
        .groupBy(*group_by, value_col)
        .agg(*named_columns(n="count(*)", **size_exprs))
    )
    return (
        add_running_totals(counts_df, [value_col], ["n"], group_by)
        .groupBy(*group_by)
        .agg(
            *named_columns(
                sizes=f"array({', '.join(f'coalesce(sum({size_col}), 0)' for size_col in size_exprs)})",
                rank_sums=f"array({', '.join(f'coalesce(sum({size_col} * {_MEAN_RANK}), 0)' for size_col in size_exprs)})",
                tie_factor="1 - try_divide(sum(pow(n, 3) - n), pow(sum(n), 3) - sum(n))",
            )
        )
    )


def spearman_matrix(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Compute Spearman's ``rho`` for every ordered pair of columns. ``key`` must be unique."""
    unpivoted_df = df.selectExpr(
        key,
        f"posexplode(array({', '.join(f'double({name})' for name in columns)})) AS (slot, x)",
    )
    ranks_df = (
        with_mean_rank(unpivoted_df, "x", ["slot"])
        .groupBy(key)
        .agg(
            *named_columns(
                **{
                    name: f"max(if(slot = {i}, mean_rank, NULL))"
                    for i, name in enumerate(columns)
                }
            )
        )
    )
    pair_exprs = (
        f"struct('{a}' AS feature_a, '{b}' AS feature_b, {correlation(*sorted((a, b)))} AS rho)"
        for a, b in product(columns, repeat=2)
    )
    return ranks_df.agg(
        *named_columns(pairs=f"array({', '.join(pair_exprs)})")
    ).selectExpr("inline(pairs)")
