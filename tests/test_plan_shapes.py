"""Tests for the physical plan properties needed to scale to large datasets."""

import re

import pytest

from tests.support import PLANS, logged_events, settings
from tillhouse.plans.inputs import model
from tillhouse.reports import inventory, marts


@pytest.fixture
def explain(capsys):
    def get_plan_text(df, mode="formatted"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan_text


@pytest.mark.parametrize(
    "name",
    [
        "campaign_summary",
        "drill_across",
        "kpi_catalog",
        "profit_at_historic_cost",
        "stock_shortfall",
    ],
)
def test_plans_use_equi_joins_without_forced_broadcasts_or_python_udfs(
    spark, sample_dir, explain, name
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not re.search(
            "Cartesian|NestedLoop|Broadcast|Python|Pandas",
            explain(PLANS[name](spark, sample_dir)),
        )


@pytest.fixture
def executed_plans(spark, sample_dir, tmp_path):
    """Return a function that runs a named plan with auto-broadcast disabled and lists each query's physical plan."""

    def run_plan(name):
        with settings(
            spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ), logged_events(spark, tmp_path) as events:
            PLANS[name](spark, sample_dir).collect()
        return [
            event["physicalPlanDescription"]
            for event in events
            if event["Event"].endswith("SQLExecutionStart")
        ]

    return run_plan


def test_profiling_parses_sales_items_once(executed_plans):
    scan_plans = [
        plan
        for plan in executed_plans("profile_sources")
        if "raw_salesitems.parquet" in plan
    ]
    assert sum(plan.count("raw_salesitems.parquet") for plan in scan_plans) == 3
    assert sum("try_cast" in plan for plan in scan_plans) == 1


def test_hot_key_detection_runs_once_per_table_and_samples_before_parsing(
    executed_plans,
):
    sampling_plans = [
        plan for plan in executed_plans("daily_demand") if "rand(" in plan
    ]
    assert sorted(re.findall(r"raw_(\w+)\.parquet", "".join(sampling_plans))) == [
        "sales",
        "salesitems",
    ]
    assert all(plan.index("rand(") < plan.index("try_cast") for plan in sampling_plans)


def test_stock_extract_parses_only_latest_snapshot(executed_plans):
    scans = re.findall(
        r"(?s)raw_stock\.parquet.*?ReadSchema: [^\n]*",
        "".join(executed_plans("inventory_wide")),
    )
    quantity_scans = [scan for scan in scans if "stock_quantity" in scan]
    assert quantity_scans and all(
        "GreaterThanOrEqual(loaded_at" in scan for scan in quantity_scans
    )


def test_staging_does_not_shuffle(spark, sample_dir, explain):
    assert "Exchange" not in explain(PLANS["stg_salesitems"](spark, sample_dir))


def test_order_reconciliation_prunes_unused_columns(spark, sample_dir, explain):
    plan = explain(PLANS["order_reconciliation"](spark, sample_dir))
    assert "ReadSchema: struct<sale_id:string,item_total:string>" in plan


def test_current_stock_pushes_down_snapshot_filter(spark, sample_dir, explain):
    plan = explain(inventory.inventory_breakdown(model(spark, sample_dir)))
    assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(loaded_at", plan)


@pytest.mark.parametrize("name", ["top_customers_monthly", "top_products"])
def test_top_n_applies_partial_limit_before_shuffle(spark, sample_dir, explain, name):
    assert re.search(
        r"WindowGroupLimit .*Partial", explain(PLANS[name](spark, sample_dir), "simple")
    )


def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, explain):
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        for df in (
            marts.daily_demand(model(spark, sample_dir)),
            PLANS["stg_salesitems"](spark, sample_dir),
        ):
            assert (
                max(
                    map(
                        int,
                        re.findall(r"maxMethodCodeSize:(\d+)", explain(df, "codegen")),
                    )
                )
                < 8000
            )
