"""Check that approximate reports stay within their error bounds relative to exact results."""

import numpy as np
from pytest import approx

from tests.support import ShopBuilder
from tillhouse.plans import profiles, sales


def test_quantile_sketches_are_within_rank_error_bound(spark, sample_dir, stated):
    rows = profiles.approx_outlier_profile(spark, sample_dir).collect()
    assert len(rows) == 10
    for row in rows:
        reference = stated.sql(
            f"SELECT value FROM outlier_values WHERE column_name = '{row.column_name}'"
        )
        values = reference.df().value.to_numpy()
        n = len(values)
        assert row.value_count == n
        assert (row.min_value, row.mean_value, row.max_value) == approx(
            (values.min(), values.mean(), values.max())
        )
        for name, p in {
            "p01": 0.01,
            "q1": 0.25,
            "median": 0.5,
            "q3": 0.75,
            "p99": 0.99,
        }.items():
            assert np.sum(values < row[name] - 1e-12) <= (p + 0.001) * n + 1
            assert np.sum(values <= row[name] + 1e-12) >= (p - 0.001) * n - 1
        excess = np.maximum(row.q1 - values, values - row.q3) - 1.5 * (row.q3 - row.q1)
        assert np.sum(excess > 1e-9) <= row.outlier_count <= np.sum(excess > -1e-9)


def test_distinct_counts_are_within_five_percent(spark, sample_dir, stated):
    exact = {
        row[:2]: row[2:] for row in stated.sql("SELECT * FROM distinct_kpis").fetchall()
    }
    estimated = {
        row[:2]: row[2:]
        for row in sales.approx_distinct_kpis(spark, sample_dir).collect()
    }
    assert estimated.keys() == exact.keys()
    for group_key, metrics in exact.items():
        assert estimated[group_key][:2] == metrics[:2]
        assert estimated[group_key][2:] == approx(metrics[2:], rel=0.05, abs=2)


def test_empty_input_returns_no_estimates(spark, tmp_path):
    raw_dir = ShopBuilder().write(tmp_path)
    assert sales.approx_distinct_kpis(spark, raw_dir).collect() == []
    assert profiles.approx_outlier_profile(spark, raw_dir).collect() == []
