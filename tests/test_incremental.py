"""Check that incremental runs match a full run regardless of batch boundaries, reruns or interruptions."""

from datetime import date, datetime

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward import make_dirty_shop
from tests.support import (
    PLANS,
    assert_matches_reference_sql,
    write_feed_file,
    collect_sorted_rows,
    build_reference_db,
    stop_before_commit_of,
)
from tillhouse.jobs import demand, incremental
from tillhouse.jobs.load import load_raw
from tillhouse.sources.arrivals import arrivals
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.lake import Lake
from tillhouse.warehouse.history import CUSTOMER_HISTORY, PRODUCT_HISTORY

HISTORIES = [
    (CUSTOMER_HISTORY, "customer_history"),
    (PRODUCT_HISTORY, "product_history"),
]

# The first cutoff falls between two loads on the same day.
RUN_CUTOFFS = (datetime(2024, 6, 30, 12), datetime(2024, 12, 1), datetime(2025, 1, 1))


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake", str(tmp_path / "raw"))


def state(lake):
    return {table: lake.table(*table).folders() for table in lake.stored_tables()}


def read_last_write(lake, name):
    return lake.spark.read.parquet(lake.table("incremental", name).folders()[-1])


def test_incremental_order_merge_matches_full_run(lake):
    make_dirty_shop().write(lake.raw_dir)
    incremental.merge_order_batches(lake, RUN_CUTOFFS[0])
    with stop_before_commit_of("orders_salesitems_ledger"):
        incremental.merge_order_batches(lake, RUN_CUTOFFS[1])
    incremental.merge_order_batches(lake)
    assert_matches_reference_sql(
        incremental.read_current_orders(lake),
        build_reference_db(lake.raw_dir),
        "merge_order_batches",
    )

    before = state(lake)
    incremental.merge_order_batches(lake)
    assert state(lake) == before


def test_merge_ignores_stale_and_invalid_rows_without_rewriting_other_orders(
    lake, shop
):
    shop.add("sales", at="2024-05-01", total_amount=50).add(
        "sales", at="2024-05-01", sale_id=25
    ).write(lake.raw_dir)
    incremental.merge_order_batches(lake)
    shop.add("sales", at="2024-04-01", total_amount=40).add(
        "sales", at="2024-06-01", total_amount=-60
    )
    shop.write(lake.raw_dir)
    incremental.merge_order_batches(lake)
    assert collect_sorted_rows(
        incremental.read_current_orders(lake), "sale_id", "total_amount"
    ) == [(1, 50), (25, 10)]
    assert collect_sorted_rows(read_last_write(lake, "orders"), "sale_id") == [(1,)]


@pytest.mark.parametrize(("history", "name"), HISTORIES)
def test_history_matches_reference_after_each_run_with_stable_surrogate_keys(
    lake, history, name
):
    make_dirty_shop().write(lake.raw_dir)
    previous_keys = {}
    for cutoff in RUN_CUTOFFS:
        merged_df = incremental.merge_history(lake, history, cutoff)
        reference_db = build_reference_db(lake.raw_dir, f"loaded_at < '{cutoff}'")
        assert_matches_reference_sql(
            merged_df.drop(history.key_column), reference_db, name
        )
        keys = {
            row[:2]: row[2]
            for row in collect_sorted_rows(
                merged_df, history.id_column, "effective_from", history.key_column
            )
        }
        for version, key in keys.items():
            assert (
                key == previous_keys[version]
                if version in previous_keys
                else key > max(previous_keys.values(), default=0)
            )
        previous_keys = keys

    before = state(lake)
    incremental.merge_history(lake, history, RUN_CUTOFFS[0])
    incremental.merge_history(lake, history)
    assert state(lake) == before


def test_change_reverted_on_same_day_leaves_no_extra_version(lake, shop):
    shop.add("customers", at="2024-01-01").add(
        "customers", at="2024-02-01 08:00", country="Zelmark"
    )
    shop.write(lake.raw_dir)
    assert incremental.merge_history(lake, CUSTOMER_HISTORY).count() == 2
    shop.add("customers", at="2024-02-01 20:00").write(lake.raw_dir)
    with stop_before_commit_of(CUSTOMER_HISTORY.table):
        incremental.merge_history(lake, CUSTOMER_HISTORY)
    merged_df = incremental.merge_history(lake, CUSTOMER_HISTORY)
    assert collect_sorted_rows(merged_df, "country", "effective_to") == [
        ("Belmora", date(9999, 12, 31))
    ]


def test_refreshed_mart_matches_full_rebuild_after_each_run(lake):
    make_dirty_shop().write(lake.raw_dir)
    for cutoff in RUN_CUTOFFS:
        if cutoff == RUN_CUTOFFS[1]:
            with stop_before_commit_of("daily_demand"):
                demand.refresh_daily_demand(lake)
        mart_df = demand.refresh_daily_demand(lake, cutoff)
        assert_matches_reference_sql(
            mart_df,
            build_reference_db(lake.raw_dir, f"loaded_at < '{cutoff}'"),
            "daily_demand",
        )

    before = state(lake)
    demand.refresh_daily_demand(lake)
    assert state(lake) == before


def test_monthly_totals_reflect_mart_after_each_run(spark, sample_dir):
    totals_sql = """
        SELECT strftime(full_date, '%Y-%m'), count(*), sum(daily_quantity), sum(daily_revenue), sum(daily_orders),
               sum(daily_line_items), sum(has_campaign)
        FROM daily_demand GROUP BY ALL ORDER BY ALL"""
    load_filters = ("loaded_at < '2024-07-01'", "loaded_at < '2024-12-01'", "true")
    expected = [
        (run, *month)
        for run, condition in enumerate(load_filters, 1)
        for month in build_reference_db(sample_dir, condition)
        .sql(totals_sql)
        .fetchall()
    ]
    assert (
        collect_sorted_rows(PLANS["refresh_daily_demand"](spark, sample_dir))
        == expected
    )


def test_late_arriving_parent_records_recompute_only_affected_months(lake, shop):
    shop.add("customers").add("products").add("sales").add(
        "sales", sale_id=3, customer_id=3
    )
    shop.add(
        "campaigns",
        campaign_id=6,
        campaign_name="Moved",
        start_date="2024-06-01",
        end_date="2024-06-01",
    )
    campaign_overrides = (
        {"channel_campaigns": campaign} for campaign in ("May", "Moved")
    )
    line_overrides = (
        {},
        {"sale_id": 2},
        {"sale_id": 3},
        {"product_id": 4},
        *campaign_overrides,
    )
    for month, fields in enumerate(line_overrides, 1):
        shop.add("salesitems", sale_date=date(2024, month, 1), **fields)
    shop.write(lake.raw_dir)
    assert collect_sorted_rows(
        demand.refresh_daily_demand(lake), "month_number", "has_campaign"
    ) == [(1, 0), (5, 0), (6, 1)]

    late_date = "2024-08-01"
    shop.add("sales", late_date, sale_id=2).add(
        "customers", late_date, customer_id=3
    ).add("products", late_date, product_id=4)
    shop.add(
        "campaigns",
        late_date,
        campaign_name="May",
        start_date="2024-05-01",
        end_date="2024-05-31",
    )
    shop.add(
        "campaigns", late_date, row_id=1, campaign_id=6, campaign_name="Moved"
    ).write(lake.raw_dir)
    months = collect_sorted_rows(
        demand.refresh_daily_demand(lake), "month_number", "has_campaign"
    )
    assert months == [(1, 0), (2, 0), (3, 0), (4, 0), (5, 1), (6, 0)]
    assert collect_sorted_rows(
        read_last_write(lake, "daily_demand"), "month_number"
    ) == [(2,), (3,), (4,), (5,), (6,)]


def test_no_data_loss_when_batch_files_arrive_across_runs(lake, tmp_path):
    full_raw_dir = make_dirty_shop().write(tmp_path / "whole")
    for run in range(3):
        for feed in FEEDS:
            rows = pq.read_table(f"{full_raw_dir}/raw_{feed}.parquet")
            assigned_runs = np.random.default_rng(3).integers(
                feed == "customers", 3, len(rows)
            )
            write_feed_file(lake.raw_dir, feed, rows.filter(assigned_runs == run))
        reference_db = build_reference_db(lake.raw_dir)
        assert_matches_reference_sql(
            demand.refresh_daily_demand(lake), reference_db, "daily_demand"
        )
        for history, name in HISTORIES:
            assert_matches_reference_sql(
                incremental.merge_history(lake, history).drop(history.key_column),
                reference_db,
                name,
            )
        incremental.merge_order_batches(lake)
    assert_matches_reference_sql(
        incremental.read_current_orders(lake), reference_db, "merge_order_batches"
    )


def test_raw_layer_compaction_does_not_cause_batch_reprocessing(spark, shop, tmp_path):
    lake = Lake(spark, tmp_path / "lake")
    source_dir = shop.add("customers").deliver(tmp_path / "in")
    for _ in range(2):
        load_raw(lake, source_dir, append=True)
    lake.commit(arrivals(lake, "job", "customers").receipts)
    batch_id = load_raw(lake, source_dir, append=True)
    lake.compact("raw", "customers")
    assert collect_sorted_rows(arrivals(lake, "job", "customers").rows, "batch_id") == [
        (batch_id,)
    ]
