"""Test the large-data code paths of the join, ordering, distribution and findings operators against brute force."""

import random
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import desc, expr, spark_partition_id

from tests.support import assert_same_rows, collect_sorted_rows, settings
from tillhouse.operators.distribution import (
    describe,
    describe_approximately,
    histograms,
    medians,
    quantiles,
)
from tillhouse.operators.findings import summarize_findings
from tillhouse.operators.joins import HotKeys, skew_aware_join, fits_broadcast
from tillhouse.operators.ordering import (
    add_row_numbers,
    add_running_totals,
    top_n_per_group,
)
from tillhouse.operators.ranks import spearman_matrix, with_mean_rank
from tillhouse.operators.sets import first_per_key
from tillhouse.sources.scratch import materialize

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def sides(spark):
    """Return skewed join inputs: key 1 is hot on the left, key 2 on the right, and key 3 and null on both."""
    left = [
        (key, n)
        for key, count in ((1, 40), (2, 2), (3, 9), (None, 12), (4, 1), (5, 8))
        for n in range(count)
    ]
    right = [
        (key, n)
        for key, count in ((1, 2), (2, 30), (3, 7), (None, 9), (6, 1))
        for n in range(count)
    ]
    return spark.createDataFrame(
        left + left[:3], "id LONG, a INT"
    ), spark.createDataFrame(right, "id LONG, b INT")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(sides, how):
    left, right = sides
    assert_same_rows(
        skew_aware_join(left, right, "id", how).collect(),
        left.join(right, "id", how).collect(),
    )


def test_both_sides_of_an_inner_join_can_be_salted(sides):
    left, right = sides
    joined_df = skew_aware_join(left, right, "id", condition="a <= b", right_keys=right)
    assert_same_rows(
        joined_df.collect(), left.join(right, "id").where("a <= b").collect()
    )


def test_salted_join_rejects_full_outer_join(sides):
    with pytest.raises(ValueError, match="cannot be salted"):
        skew_aware_join(*sides, "id", "full")


def get_salts_by_key(df):
    hashed_df = df.selectExpr("id", "xxhash64(id) AS _key_hash").distinct()
    return dict(
        collect_sorted_rows(
            hashed_df.join(HotKeys(df).salts("id"), "_key_hash"), "id", "_salts"
        )
    )


def test_salt_count_scales_with_hot_key_frequency(sides):
    assert get_salts_by_key(sides[0]) == {1: 8, 3: 2, 5: 2, None: 3}


def test_thousands_of_hot_keys_are_all_salted(spark):
    df = spark.range(2500 * 12).selectExpr("id % 2500 AS id")
    assert get_salts_by_key(df) == dict.fromkeys(range(2500), 3)


def test_salted_join_supports_different_key_types(sides):
    left = sides[0]
    right = sides[1].selectExpr("int(id) AS id", "b")
    assert_same_rows(
        skew_aware_join(left, right, "id").collect(), left.join(right, "id").collect()
    )


@pytest.mark.parametrize("source", ["one file", "many partitions"])
def test_duplicate_hot_key_rows_are_distributed_across_partitions(spark, source):
    duplicates_df = spark.range(0, 3200, 1, 16).selectExpr("1L AS id")
    if source == "one file":
        duplicates_df = materialize(duplicates_df.coalesce(1))
    with settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        joined_df = skew_aware_join(
            duplicates_df, spark.range(5).groupBy("id").count(), "id"
        )
        partition_sizes = (
            joined_df.select(spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
            .collect()
        )
    assert (
        sum(n for _, n in partition_sizes) == 3200
        and max(n for _, n in partition_sizes) <= 800
    )


def test_fits_broadcast_respects_session_threshold(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        assert fits_broadcast(spark.range(1000)) and not fits_broadcast(
            spark.range(10**9)
        )


def test_first_per_key_preserves_nulls_in_first_row(spark):
    rows = [(1, 9, "late"), (1, 2, None), (1, 2, None), (2, 5, "only")]
    df = spark.createDataFrame(rows, "id INT, row_id INT, x STRING")
    assert collect_sorted_rows(first_per_key(df, ["id"])) == [
        (1, 2, None),
        (2, 5, "only"),
    ]


def test_rows_are_numbered_without_gaps(spark):
    values = random.Random(2).sample(range(10**12), 500)
    df = spark.createDataFrame([(value,) for value in values], "x LONG")
    assert collect_sorted_rows(add_row_numbers(df, "n", [desc("x")])) == list(
        enumerate(sorted(values, reverse=True), 1)
    )
    skewed_df = df.repartition(20, expr("x % 3"))
    assert collect_sorted_rows(add_row_numbers(skewed_df, "n"), "n") == [
        (n,) for n in range(1, 501)
    ]


def test_running_totals_span_partitions_within_group(spark):
    rows = [("hot" if n % 10 else "rare", n, n % 7 - 2) for n in range(300)]
    totals_df = add_running_totals(
        spark.createDataFrame(rows, "g STRING, n INT, x INT"), ["n"], ["x"], ["g"]
    )
    for group in ("hot", "rare"):
        group_rows = [row for row in rows if row[0] == group]
        sums = list(accumulate(x for _, _, x in group_rows))
        assert collect_sorted_rows(totals_df.where(f"g = '{group}'")) == [
            (*row, cumsum, sums[-1]) for row, cumsum in zip(group_rows, sums)
        ]


def test_top_n_keeps_ties_only_when_requested(spark):
    df = spark.createDataFrame([(0, 9), (0, 7), (0, 7), (0, 1)], "g INT, x INT")
    assert collect_sorted_rows(
        top_n_per_group(df, ["g"], [desc("x")], 2, keep_ties=True), "position"
    ) == [(1,), (2,), (2,)]
    assert top_n_per_group(df, ["g"], [desc("x")], 2).count() == 2


def test_quantiles_match_numpy(spark):
    rng = random.Random(3)
    rows = [(n % 2, 5.0 if n % 3 else rng.expovariate(0.1)) for n in range(401)] + [
        (0, None)
    ]
    probabilities = {"least": 0, "p01": 0.01, "p95": 0.95, "greatest": 1}
    result_df = quantiles(
        spark.createDataFrame(rows, "g INT, x DOUBLE"), ["g"], "x", probabilities
    )
    expected = [
        (
            g,
            *np.quantile(
                [x for row_group, x in rows if row_group == g and x], [0, 0.01, 0.95, 1]
            ),
        )
        for g in (0, 1)
    ]
    assert_same_rows(result_df.collect(), expected)


def test_describe_handles_constant_single_value_and_all_null_columns(spark):
    df = spark.createDataFrame(
        [
            (1, 0.1, 5, None),
            (2, 0.1, None, None),
            (4, 0.1, None, None),
            (10, 0.1, None, None),
        ],
        "spread INT, flat DOUBLE, single INT, absent INT",
    )
    result_df = describe([df]).select(
        "measure", "value_count", "q1", "median", "std_dev", "skewness"
    )
    expected = [
        (
            "spread",
            4,
            1.75,
            3.0,
            pd.Series([1, 2, 4, 10]).std(),
            pd.Series([1, 2, 4, 10]).skew(),
        ),
        ("flat", 4, 0.1, 0.1, 0.0, 0.0),
        ("single", 1, 5.0, 5.0, None, None),
        ("absent", 0, None, None, None, None),
    ]
    assert_same_rows(result_df.collect(), expected)
    assert medians(df, ["spread", "absent"]) == [3, None]


def test_value_on_iqr_fence_is_not_an_outlier(spark):
    def count_outliers(max_value):
        values = [Decimal(text) for text in ("0.10", "0.10", "0.20", "0.30", max_value)]
        return (
            describe([spark.createDataFrame([(v,) for v in values], "x DECIMAL(9, 2)")])
            .first()
            .outlier_count
        )

    assert (count_outliers("0.60"), count_outliers("0.61")) == (0, 1)


def test_describe_approximately_handles_all_null_column(spark):
    df = spark.createDataFrame(
        [(-1, None), (-2, None), (-2, None), (-3, None), (-90, None)],
        "x INT, absent INT",
    )
    result_df = describe_approximately(df, {}, 0.001)
    expected = [("absent", 0, None, 0), ("x", 5, -2, 1)]
    assert (
        collect_sorted_rows(
            result_df, "measure", "value_count", "median", "outlier_count"
        )
        == expected
    )


def test_histogram_bins_include_lower_edge(spark):
    df = spark.range(31).selectExpr("CAST(0.07 * id + 0.1 AS DECIMAL(9, 2)) AS x")
    result_df = histograms(df, {"steps": ("x", "3"), "flat": ("7", "1")}, 30)
    assert [
        n
        for _, n in collect_sorted_rows(
            result_df.where("measure = 'steps'"), "bin_number", "count"
        )
    ] == [1] * 29 + [2]
    assert collect_sorted_rows(
        result_df.where("measure = 'flat' AND count > 0"),
        "bin_number",
        "bin_start",
        "count",
    ) == [(16, 7.0, 31)]


def test_ranks_and_spearman_correlations_match_pandas(spark):
    rng = random.Random(4)
    tied = rng.choices([1, 1, 2, 5], k=90)
    distinct = rng.sample(range(999), 90)
    pdf = pd.DataFrame({"id": range(90), "a": tied, "b": distinct, "c": 3})
    df = spark.createDataFrame(pdf)
    assert collect_sorted_rows(with_mean_rank(df, "a"), "id", "mean_rank") == list(
        zip(pdf.id, pdf.a.rank())
    )
    expected = pdf[["a", "b", "c"]].rank().corr().replace(np.nan, None)
    actual = spearman_matrix(df, "id", ["a", "b", "c"]).collect()
    assert_same_rows(actual, [(a, b, expected.loc[a, b]) for a in "abc" for b in "abc"])


def test_summarize_findings_reports_first_distinct_samples(spark):
    findings = [(0, f"id{n % 3000}", 1, 9000 - n) for n in range(6000)]
    findings += [(0, None, 50, 1), (1, None, 2, 1), (2, "", 2, 1), (2, "x", 2, 2)]
    result_df = summarize_findings(
        spark.createDataFrame(
            findings, "rule INT, sample STRING, n LONG, first_row LONG"
        )
    )
    assert collect_sorted_rows(result_df) == [
        (0, 6050, "id2999, id2998, id2997, id2996, id2995"),
        (1, 2, ""),
        (2, 4, ", x"),
    ]
