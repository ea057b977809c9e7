"""Statistical hypothesis tests on DataFrames.

Spark aggregates the data into the summary statistics that a test needs. Only those are collected
to the driver, where the p-value is computed. An undefined statistic is null and never significant.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, inline

from tillhouse.functions import probability
from tillhouse.functions.columns import (
    nested_literal,
    create_literal_df,
    exact_mean,
    named_columns,
    quoted,
    safe_divide,
)
from tillhouse.operators.crosstab import crosstab
from tillhouse.operators.ordering import seeded_random_order, top_n_per_group
from tillhouse.operators.ranks import correlation, rank_sums
from tillhouse.sources.scratch import materialize

SIGNIFICANCE_LEVEL = 0.05

_SIGNIFICANCE_SCHEMA = "p_value DOUBLE, significant BOOLEAN"


def welch_t_test(
    df: DataFrame, value: str, group: str, group_a: str, group_b: str
) -> DataFrame:
    """Run a two-sided t-test of mean ``value`` in ``group_a`` minus ``group_b``, without assuming equal variances."""
    filtered = df.filter(f"{group} IN ({quoted(group_a)}, {quoted(group_b)})")
    moments = {
        row[group]: (row.n, row.mean, row.squares)
        for row in _compute_group_moments(filtered, value, group).collect()
    }
    (n_a, mean_a, ss_a), (n_b, mean_b, ss_b) = (
        moments.get(label, (0, None, 0)) for label in (group_a, group_b)
    )
    result = {
        "n_a": n_a,
        "n_b": n_b,
        "mean_a": mean_a,
        "mean_b": mean_b,
        **_evaluate_significance(None),
    }
    if min(n_a, n_b) >= 2 and ss_a + ss_b > 0:
        se_squared_a = ss_a / (n_a * (n_a - 1))
        se_squared_b = ss_b / (n_b * (n_b - 1))
        t = (mean_a - mean_b) / math.sqrt(se_squared_a + se_squared_b)
        dof = (se_squared_a + se_squared_b) ** 2 / (
            se_squared_a**2 / (n_a - 1) + se_squared_b**2 / (n_b - 1)
        )
        result |= {
            "t_statistic": t,
            "dof": dof,
            **_evaluate_significance(probability.t_two_sided(t, dof)),
        }
    schema = f"n_a BIGINT, n_b BIGINT, mean_a DOUBLE, mean_b DOUBLE, t_statistic DOUBLE, dof DOUBLE, {_SIGNIFICANCE_SCHEMA}"
    return create_literal_df(df.sparkSession, [result], schema)


def one_way_anova(df: DataFrame, value: str, group: str) -> DataFrame:
    """Run an F-test of mean ``value`` across the groups that have at least two rows."""
    moments = materialize(_compute_group_moments(df, value, group).filter("n >= 2"))
    grand_mean = moments.agg(expr(safe_divide("sum(total)", "sum(n)"))).scalar()
    aggs = named_columns(
        groups="count(*)",
        values="coalesce(sum(n), 0)",
        ss_between="coalesce(sum(n * pow(mean - grand_mean, 2)), 0)",
        ss_within="coalesce(sum(squares), 0)",
    )
    stats = moments.withColumn("grand_mean", grand_mean).agg(*aggs).first()
    result = stats.asDict() | _evaluate_significance(None)
    if stats.groups >= 2 and stats.ss_within > 0:
        dof_between = stats.groups - 1
        dof_within = stats.values - stats.groups
        f = (stats.ss_between / dof_between) / (stats.ss_within / dof_within)
        result |= {
            "f_statistic": f,
            **_evaluate_significance(probability.f_tail(f, dof_between, dof_within)),
        }
    schema = f"groups BIGINT, values BIGINT, ss_between DOUBLE, ss_within DOUBLE, f_statistic DOUBLE, {_SIGNIFICANCE_SCHEMA}"
    return create_literal_df(df.sparkSession, [result], schema)


def pearson_tests(df: DataFrame, x: str, measures: Sequence[str]) -> DataFrame:
    """Run a two-sided correlation test of ``x`` against each measure, using the rows where both are non-null."""
    doubles = df.selectExpr(*(f"double({name}) AS {name}" for name in (x, *measures)))
    stats = doubles.agg(
        *named_columns(
            **{y: f"struct(count({x}, {y}), {correlation(x, y)})" for y in measures}
        )
    ).first()

    def run_test(measure: str, num_pairs: int, r: float | None) -> dict:
        if num_pairs < 3 or r is None:
            return {
                "measure": measure,
                "pairs": num_pairs,
                **_evaluate_significance(None),
            }
        p_value = (
            0.0
            if abs(r) == 1
            else probability.t_two_sided(
                r * math.sqrt((num_pairs - 2) / (1 - r * r)), num_pairs - 2
            )
        )
        return {
            "measure": measure,
            "pairs": num_pairs,
            "pearson_r": r,
            **_evaluate_significance(p_value),
        }

    results = [run_test(measure, *stats[measure]) for measure in measures]
    return create_literal_df(
        df.sparkSession,
        results,
        f"measure STRING, pairs BIGINT, pearson_r DOUBLE, {_SIGNIFICANCE_SCHEMA}",
    )


def chi_square_test(
    df: DataFrame, row: str, column: str, values: Sequence[str]
) -> DataFrame:
    """Test for independence and return the ``crosstab`` cells, each with its ``expected`` count and the test result.

    Values that never occur are omitted. Yates' continuity correction is applied to a 2x2 table.
    """
    cells = crosstab(df, row, column, values).filter("column_total > 0")
    cells = cells.select(
        "*", *named_columns(expected="double(row_total) * column_total / grand_total")
    )
    stats = cells.agg(
        *named_columns(
            dof=f"if(count(*) = 0, 0, (count(DISTINCT {row}) - 1) * (count(DISTINCT {column}) - 1))",
            plain="sum(pow(observed - expected, 2) / expected)",
            corrected="sum(pow(greatest(abs(observed - expected) - 0.5D, 0D), 2) / expected)",
        )
    ).first()
    chi_square = {0: 0.0, 1: stats.corrected}.get(stats.dof, stats.plain)
    result = {
        "chi_square": chi_square,
        "dof": stats.dof,
        **_evaluate_significance(probability.chi_square_tail(chi_square, stats.dof)),
    }
    return cells.select(
        "*",
        inline(
            nested_literal(
                [result],
                f"ARRAY<STRUCT<chi_square DOUBLE, dof BIGINT, {_SIGNIFICANCE_SCHEMA}>>",
            )
        ),
    )


def mann_whitney_test(df: DataFrame, value: str, group: str) -> DataFrame:
    """Run a two-sided U test on groups 0 and 1, using the normal approximation with tie and continuity corrections."""
    (n_0, n_1), (rank_sum_0, _), tie_factor = rank_sums(df, value, group, 2).first()
    u = rank_sum_0 - n_0 * (n_0 + 1) / 2
    std_dev = math.sqrt((tie_factor or 0) * n_0 * n_1 * (n_0 + n_1 + 1) / 12)
    z = (abs(u - n_0 * n_1 / 2) - 0.5) / std_dev if std_dev else None
    result = {
        "n": n_0 + n_1,
        "n_0": n_0,
        "n_1": n_1,
        "rank_sum_0": rank_sum_0,
        "u_statistic": u,
        "tie_factor": tie_factor,
        "z_score": z,
        **_evaluate_significance(
            None if z is None else min(1.0, 2 * probability.normal_tail(z))
        ),
    }
    stats_schema = (
        "rank_sum_0 DOUBLE, u_statistic DOUBLE, tie_factor DOUBLE, z_score DOUBLE"
    )
    return create_literal_df(
        df.sparkSession,
        [result],
        f"n BIGINT, n_0 BIGINT, n_1 BIGINT, {stats_schema}, {_SIGNIFICANCE_SCHEMA}",
    )


def kruskal_wallis_test(
    df: DataFrame, value: str, group: str, num_groups: int
) -> DataFrame:
    """Run a tie-corrected H test on groups 0 to ``num_groups - 1``, returning one row per non-empty group."""
    sizes, group_rank_sums, tie_factor = rank_sums(df, value, group, num_groups).first()
    total = sum(sizes)
    group_stats = [
        {group: group_id, "n": n, "rank_sum": group_rank_sums[group_id]}
        for group_id, n in enumerate(sizes)
        if n
    ]
    result = {
        "tie_factor": tie_factor,
        "dof": len(group_stats) - 1,
        **_evaluate_significance(None),
    }
    if tie_factor:
        ss_between = sum(
            stats["n"] * (stats["rank_sum"] / stats["n"] - (total + 1) / 2) ** 2
            for stats in group_stats
        )
        h = 12 * ss_between / (total * (total + 1)) / tie_factor
        result |= {
            "h_statistic": h,
            **_evaluate_significance(
                probability.chi_square_tail(h, len(group_stats) - 1)
            ),
        }
    schema = f"{group} INT, n BIGINT, rank_sum DOUBLE, tie_factor DOUBLE, h_statistic DOUBLE, dof BIGINT, {_SIGNIFICANCE_SCHEMA}"
    return create_literal_df(
        df.sparkSession, [stats | result for stats in group_stats], schema
    )


def sampled_normality_tests(
    df: DataFrame, value: str, group: str, key: str, sample_size: int, seed: int
) -> DataFrame:
    """Run a Shapiro-Wilk test per group on a seeded sample of at most ``sample_size`` rows. Expects few groups.

    Sampling is deliberate: on millions of rows the test would reject any real-world distribution.
    """
    sampled = top_n_per_group(
        df.select(group, key, value),
        [group],
        seeded_random_order(key, seed),
        sample_size,
    )
    samples = (
        sampled.groupBy(group)
        .agg(
            *named_columns(
                pairs=f"sort_array(collect_list(struct(double({value}) AS value, {key} AS key)))"
            )
        )
        .select(
            group,
            *named_columns(
                sample_size="size(pairs)",
                sample_keys="pairs.key",
                sample_values="pairs.value",
            ),
        )
    )

    def run_test(sample: dict) -> dict:
        w, p_value = probability.shapiro_wilk(sample["sample_values"])
        return sample | {
            "w_statistic": w,
            "p_value": p_value,
            "looks_normal": (p_value or 0) > SIGNIFICANCE_LEVEL,
        }

    schema = f"{samples.schema.toNullable().toDDL()}, w_statistic DOUBLE, p_value DOUBLE, looks_normal BOOLEAN"
    return create_literal_df(
        df.sparkSession,
        [run_test(sample.asDict()) for sample in samples.collect()],
        schema,
    )


def _compute_group_moments(df: DataFrame, value: str, group: str) -> DataFrame:
    """Compute each group's count, sum, mean and sum of squared deviations (exactly 0 if all values are equal)."""
    sum_of_squares = (
        f"if(min({value}) = max({value}), 0, var_pop({value}) * count({value}))"
    )
    return df.groupBy(group).agg(
        *named_columns(
            n=f"count({value})",
            total=f"sum({value})",
            mean=exact_mean(value),
            squares=sum_of_squares,
        )
    )


def _evaluate_significance(p_value: float | None) -> dict:
    return {
        "p_value": p_value,
        "significant": p_value is not None and p_value < SIGNIFICANCE_LEVEL,
    }
