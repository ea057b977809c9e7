"""Tests for demand forecasting, customer value prediction and cross-sell recommendations."""

import random
from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pytest import approx

from tests.support import (
    PLANS,
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
    build_reference_db,
)
from tillhouse.customers import value
from tillhouse.jobs import analysis
from tillhouse.plans.inputs import model
from tillhouse.reports import baskets, forecast
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize

RUN_DATE = date(2025, 1, 1)
MART_SCHEMA = """full_date DATE, category STRING, country STRING, channel_name STRING,
    daily_quantity LONG, daily_revenue DECIMAL(38, 2), daily_orders LONG"""


def make_weekend_peak_mart(spark, backtest_factor=1):
    """Build a synthetic daily demand series whose sales double on weekends."""
    factor_by_day = {
        RUN_DATE - timedelta(days_ago): backtest_factor if days_ago <= 28 else 1
        for days_ago in range(1, 200)
    }
    units_by_day = {
        day: factor * (2000 if day.weekday() >= 5 else 1000)
        for day, factor in factor_by_day.items()
    }
    rows = [
        (day, None, "Belmora", "Webshop", n, Decimal(3 * n), n)
        for day, n in units_by_day.items()
    ]
    return spark.createDataFrame(rows, MART_SCHEMA)


def test_actuals_and_baselines_match_sql_and_forecast_beats_baseline(
    spark, sample_dir, stated
):
    reference_sql = """
        SELECT phase, category, country, channel_name, origin + ahead::INT AS day,
               if(phase = 'backtest', sum(if(full_date = day, daily_quantity, 0)), NULL),
               if(phase = 'backtest', sum(if(full_date = day, daily_revenue, 0)), NULL),
               sum(if(origin - full_date BETWEEN 1 AND 28, daily_quantity, 0)) / 28,
               sum(if(origin - full_date BETWEEN 1 AND 28, daily_revenue, 0)) / 28
        FROM daily_demand, range(28) days(ahead),
             (VALUES ('backtest', DATE '2024-12-04'), ('future', DATE '2025-01-01')) phases(phase, origin)
        GROUP BY phase, category, country, channel_name, origin, day HAVING min(full_date) < origin"""
    forecasts = PLANS["forecast_demand"](spark, sample_dir).collect()
    assert_same_rows(
        (row[:9] for row in forecasts), stated.sql(reference_sql).fetchall()
    )
    assert all(0 <= prediction < np.inf for row in forecasts for prediction in row[9:])
    errors = spark.table("reports.demand_forecast_errors").collect()
    assert len(errors) == 2 and all(
        row.forecast_rmse < row.baseline_rmse for row in errors
    )


def test_forecast_learns_weekly_seasonality_without_backtest_leakage(spark):
    backtest_df = forecast.forecast_demand(
        make_weekend_peak_mart(spark), RUN_DATE
    ).where("phase = 'backtest'")
    for row in backtest_df.collect():
        assert (row.forecast_quantity, row.forecast_revenue / 3) == approx(
            (row.actual_quantity,) * 2, rel=0.01
        )
    perturbed_df = forecast.forecast_demand(
        make_weekend_peak_mart(spark, 9), RUN_DATE
    ).where("phase = 'backtest'")
    assert collect_sorted_rows(
        perturbed_df, "full_date", "forecast_quantity"
    ) == collect_sorted_rows(backtest_df, "full_date", "forecast_quantity")


@pytest.mark.parametrize(
    ("days", "rows"),
    [("false", 0), ("full_date = '2024-12-31'", 28), ("month(full_date) = 7", 56)],
)
def test_forecast_handles_little_or_no_history(spark, days, rows):
    forecasts = forecast.forecast_demand(
        make_weekend_peak_mart(spark).where(days), RUN_DATE
    ).collect()
    assert len(forecasts) == rows and all(
        row.forecast_quantity == approx(row.baseline_quantity) for row in forecasts
    )


def test_customer_value_model_beats_training_mean_on_test_split(
    spark, sample_dir, stated
):
    reference_sql = """
        SELECT customer_id, min(full_date) >= cutoff, sum(if(full_date >= cutoff, total_amount, 0))
        FROM orders_wide, (SELECT snapshot_date - 60 AS cutoff FROM customer_feasibility)
        GROUP BY customer_id, cutoff"""
    pdf = PLANS["predict_customer_value"](spark, sample_dir).toPandas()
    assert_same_rows(
        zip(pdf.customer_id, pdf.split == "new", pdf.actual_spend),
        stated.sql(reference_sql).fetchall(),
    )
    assert (pdf.backtest_spend.isna() == (pdf.split == "new")).all() and (
        pdf.predicted_spend >= 0
    ).all()
    train, test = (
        pdf[pdf.split == name].astype({"actual_spend": float})
        for name in ("train", "test")
    )
    assert abs(len(test) - 0.2 * (len(train) + len(test))) < 1
    predictions = (test.backtest_spend, train.actual_spend.mean())
    rmses = [
        np.sqrt(np.mean((prediction - test.actual_spend) ** 2))
        for prediction in predictions
    ]
    assert rmses[0] < rmses[1] and spark.table("reports.customer_value_errors").first()[
        1:3
    ] == approx(rmses)


def test_holdout_labels_do_not_leak_into_customer_value_model(spark, sample_dir):
    examples_df = materialize(
        value.build_spend_examples(model(spark, sample_dir), RUN_DATE)
    )
    predictions_df = value.predict_spend(examples_df)
    perturbed_df = examples_df.join(
        predictions_df.select("customer_id", "split"), "customer_id"
    ).selectExpr(
        "customer_id",
        "if(split = 'train', actual_spend, 9999) AS actual_spend",
        "at_cutoff",
        "at_snapshot",
    )
    columns = ("customer_id", "backtest_spend", "predicted_spend")
    assert collect_sorted_rows(
        value.predict_spend(perturbed_df), *columns
    ) == collect_sorted_rows(predictions_df, *columns)


def test_short_history_skips_customer_value_and_reports_reason(spark, shop, tmp_path):
    raw_dir = shop.add("customers").add("sales").write(tmp_path / "raw")
    reports = analysis.predict_customer_value(
        Lake(spark, tmp_path / "lake"), model(spark, raw_dir)
    )
    assert reports["customer_value"].isEmpty()
    assert "span 0 days" in reports["customer_value_errors"].first().skipped_because


def test_cross_sell_with_large_baskets_matches_reference_sql(
    spark, shop, tmp_path, monkeypatch
):
    monkeypatch.setattr(baskets, "LARGE_BASKET", 6)
    rng = random.Random(4)
    for product_id in range(90):
        shop.add("products", product_id=product_id)
    for sale_id, size in enumerate(
        [90, 70, 40, 7, *(rng.randint(1, 6) for _ in range(60))]
    ):
        shop.add("sales", sale_id=sale_id)
        for product_id in rng.sample(range(90), size):
            shop.add("salesitems", sale_id=sale_id, product_id=product_id)
    raw_dir = shop.add("customers").write(tmp_path)
    assert_matches_reference_sql(
        baskets.cross_sell(model(spark, raw_dir)),
        build_reference_db(raw_dir),
        "recommend_cross_sell",
    )
