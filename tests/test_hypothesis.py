"""Validate hypothesis tests against hand-computed results on small tables and against pandas on the sample data."""

import math

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from tests.support import collect_sorted_rows
from tillhouse.functions import probability
from tillhouse.operators import hypothesis
from tillhouse.plans import sales


def make_groups_df(spark, *groups):
    rows = [
        (group_id, str(group_id), value)
        for group_id, values in enumerate(groups)
        for value in values
    ]
    return spark.createDataFrame(rows, "number INT, name STRING, x INT")


def table(spark, counts):
    records = [
        (row, flag)
        for row, pair in enumerate(counts)
        for flag, n in zip((True, False), pair)
        for _ in range(n)
    ]
    df = spark.createDataFrame(records, "r INT, flag BOOLEAN")
    return hypothesis.chi_square_test(df, "r", "flag", ["true", "false"])


def test_welch(spark):
    result = hypothesis.welch_t_test(
        make_groups_df(spark, [1, 2, 3, None], [4, 5, 6], [99]), "x", "name", "0", "1"
    ).first()
    assert tuple(result) == approx(
        (3, 3, 2, 5, -3.674235, 4, 0.0213116, True), abs=1e-6
    )


@pytest.mark.parametrize("groups", [([1, 2], [3]), ([1, 1], [2, 2]), ([1, 2], [])])
def test_welch_is_undefined_for_too_few_samples_or_zero_variance(spark, groups):
    result = hypothesis.welch_t_test(
        make_groups_df(spark, *groups), "x", "name", "0", "1"
    ).first()
    assert result.n_b == len(groups[1])
    assert (result.t_statistic, result.dof, result.p_value, result.significant) == (
        None,
        None,
        None,
        False,
    )


def test_anova_excludes_singleton_groups(spark):
    result = hypothesis.one_way_anova(
        make_groups_df(spark, [1, 2, 3], [4, 5, 6], [7, 8, 9], [500]), "x", "name"
    ).first()
    assert tuple(result) == approx((3, 9, 54, 6, 27, 0.001, True))


@pytest.mark.parametrize(
    ("groups", "sums"),
    [((), (0, 0, 0, 0)), (([1, 3],), (1, 2, 0, 2)), (([1, 1], [3, 3]), (2, 4, 4, 0))],
)
def test_anova_is_undefined_for_too_few_groups_or_zero_variance(spark, groups, sums):
    assert tuple(
        hypothesis.one_way_anova(make_groups_df(spark, *groups), "x", "name").first()
    ) == (*sums, None, None, False)


def test_pearson_edge_cases(spark):
    values = [(1, -2, 7, 1), (2, -4, 7, 5), (3, -6, 7, None)]
    df = spark.createDataFrame(values, "x INT, line INT, flat INT, short INT")
    assert collect_sorted_rows(
        hypothesis.pearson_tests(df, "x", ["line", "flat", "short"])
    ) == [
        ("flat", 3, None, None, False),
        ("line", 3, -1, 0, True),
        ("short", 2, None, None, False),
    ]


def test_continuity_correction_applies_only_to_2x2_tables(spark):
    assert table(spark, [(10, 20), (20, 10)]).first().chi_square == approx(5.4)
    assert table(spark, [(10, 20), (20, 10), (15, 15)]).first().chi_square == approx(
        20 / 3
    )
    assert table(spark, [(10, 10), (10, 11)]).first().chi_square == 0


def test_chi_square_keeps_empty_cells_but_not_empty_columns(spark):
    assert collect_sorted_rows(table(spark, [(3, 0), (1, 1)]), "r", "flag", "observed")[
        0
    ] == (0, False, 0)
    one_column_df = table(spark, [(3, 0), (1, 0)])
    assert collect_sorted_rows(
        one_column_df, "observed", "dof", "chi_square", "p_value"
    ) == [(1, 0, 0, 1), (3, 0, 0, 1)]
    assert table(spark, []).count() == 0


def test_mann_whitney(spark, as_if_large):
    result = hypothesis.mann_whitney_test(
        make_groups_df(spark, [1, 2, 2], [2, 5, 6]), "x", "number"
    ).first()
    z = 3 / math.sqrt(31 / 35 * 9 * 7 / 12)
    assert tuple(result) == approx(
        (6, 3, 3, 7, 1, 31 / 35, z, math.erfc(z / math.sqrt(2)), False)
    )


def test_kruskal_wallis(spark, as_if_large):
    result = hypothesis.kruskal_wallis_test(
        make_groups_df(spark, [1, 2, 3], [4, 5, 6], [7, 8, 9]), "x", "number", 3
    )
    assert collect_sorted_rows(result)[2] == approx(
        (2, 3, 24, 1, 7.2, 2, math.exp(-3.6), True)
    )


def test_empty_group_adds_no_degree_of_freedom(spark):
    result = hypothesis.kruskal_wallis_test(
        make_groups_df(spark, [1], [2], [3]), "x", "number", 4
    )
    assert collect_sorted_rows(result, "number", "dof") == [(0, 2), (1, 2), (2, 2)]


def test_rank_tests_are_undefined_when_all_values_tie(spark):
    df = make_groups_df(spark, [4, 4], [4, 4, 4])
    results = (
        hypothesis.mann_whitney_test(df, "x", "number"),
        hypothesis.kruskal_wallis_test(df, "x", "number", 2),
    )
    for result in results:
        assert set(
            collect_sorted_rows(result, "tie_factor", "p_value", "significant")
        ) == {(0, None, False)}


@pytest.fixture(scope="module")
def lines(stated):
    casts = ", ".join(
        f"{name}::DOUBLE AS {name}"
        for name in ("net_amount", "gross_profit", "discount_percent")
    )
    return stated.sql(
        f"SELECT sale_id, channel_name, country, is_discounted, quantity, {casts} FROM sales_wide"
    ).df()


def test_order_value_by_channel(spark, sample_dir, lines):
    values = lines.groupby(["channel_name", "sale_id"]).net_amount.sum()
    a, b = values["Webshop"], values["Phone App"]
    t = (a.mean() - b.mean()) / math.hypot(a.sem(), b.sem())
    dof = math.hypot(a.sem(), b.sem()) ** 4 / (
        a.sem() ** 4 / (len(a) - 1) + b.sem() ** 4 / (len(b) - 1)
    )
    expected = (
        len(a),
        len(b),
        a.mean(),
        b.mean(),
        t,
        dof,
        probability.t_two_sided(t, dof),
    )
    assert sales.welch_order_value(spark, sample_dir).first()[:7] == approx(expected)


def test_order_value_by_country(spark, sample_dir, lines):
    values = lines.groupby(["country", "sale_id"]).net_amount.sum()
    values = values.groupby("country").filter(lambda group: len(group) > 1)
    fitted = values.groupby("country").transform("mean")
    num_groups = values.groupby("country").ngroups
    ss_between = ((fitted - values.mean()) ** 2).sum()
    ss_within = ((values - fitted) ** 2).sum()
    f = ss_between / (num_groups - 1) / (ss_within / (len(values) - num_groups))
    expected = (
        num_groups,
        len(values),
        ss_between,
        ss_within,
        f,
        probability.f_tail(f, num_groups - 1, len(values) - num_groups),
    )
    assert sales.anova_order_value(spark, sample_dir).first()[:6] == approx(expected)


def test_discount_correlations(spark, sample_dir, lines):
    paid = lines[lines.net_amount != 0]
    margin, quantity = collect_sorted_rows(
        sales.discount_correlation(spark, sample_dir)
    )
    assert margin[1:3] == approx(
        (len(paid), paid.discount_percent.corr(paid.gross_profit / paid.net_amount))
    )
    assert quantity[1:3] == approx(
        (len(lines), lines.discount_percent.corr(lines.quantity))
    )


def test_discounts_by_channel(spark, sample_dir, lines):
    observed = pd.crosstab(lines.channel_name, lines.is_discounted)
    expected = np.outer(observed.sum(axis=1), observed.sum()) / len(lines)
    result = (
        sales.chi_square_discount(spark, sample_dir)
        .toPandas()
        .sort_values(["channel_name", "is_discounted"])
    )
    assert result.observed.tolist() == observed.to_numpy().ravel().tolist()
    assert result.expected.tolist() == approx(expected.ravel())
    assert result.groupby("channel_name").channel_pct.sum().tolist() == approx(
        [100] * len(observed)
    )
    statistic = ((observed - expected) ** 2 / expected).to_numpy().sum()
    assert result.chi_square.tolist() == approx([statistic] * observed.size)
    assert set(result.dof) == {len(observed) - 1}
