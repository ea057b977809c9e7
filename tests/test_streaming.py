"""Test that streaming output matches batch output regardless of input file splits or job interruptions."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.awkward import make_dirty_shop
from tests.support import (
    assert_matches_reference_sql,
    write_feed_file,
    collect_sorted_rows,
    build_reference_db,
    stop_before_commit_of,
)
from tillhouse.sources.lake import Lake
from tillhouse.streaming import lines, orders, stock
from tillhouse.streaming.runner import LandingZone


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    return make_dirty_shop().write(tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="module")
def stated(raw_dir):
    return build_reference_db(raw_dir)


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def run_in_pieces(raw_dir, lake, tmp_path):
    """Return a runner that streams each feed as three shuffled files, failing on the second and then restarting."""
    landing = LandingZone(str(tmp_path / "landing"), files_per_batch=1)

    def write_batch(index):
        for feed in ("sales", "salesitems", "stock"):
            table = pq.read_table(f"{raw_dir}/raw_{feed}.parquet")
            write_feed_file(
                landing.raw_dir,
                feed,
                table.take(np.random.default_rng(9).permutation(len(table))[index::3]),
            )

    def run(job, last_table):
        write_batch(0)
        job(lake, landing).awaitTermination()
        write_batch(1)
        with stop_before_commit_of(last_table):
            job(lake, landing).awaitTermination()
        write_batch(2)
        job(Lake(lake.spark, lake.root), landing).awaitTermination()

    return run


def test_line_items_are_staged_exactly_once(run_in_pieces, lake, stated):
    run_in_pieces(lines.stage_lines, lines.REJECTED_LINES)
    assert_matches_reference_sql(
        lines.summarize_staged_batches(lake), stated, "stream_stage_lines"
    )
    staged_df = lake.read("live", lines.VALID_LINES).union(
        lake.read("live", lines.REJECTED_LINES)
    )
    assert_matches_reference_sql(staged_df, stated, "stg_salesitems")


def test_streaming_mart_matches_batch_mart(run_in_pieces, lake, raw_dir, stated):
    run_in_pieces(
        lambda *args: lines.maintain_daily_demand(*args, raw_dir), lines.DEMAND_TABLE
    )
    assert_matches_reference_sql(
        lake.read("live", lines.DEMAND_TABLE), stated, "daily_demand"
    )


def test_restart_joins_pending_line_items_to_late_arriving_dimensions(
    lake, shop, tmp_path
):
    counts = []
    for feeds in (("salesitems", "sales", "products"), ("customers",)):
        for feed in feeds:
            shop.add(feed)
        lines.maintain_daily_demand(
            lake, LandingZone(shop.write(tmp_path / "landing"))
        ).awaitTermination()
        counts.append(
            collect_sorted_rows(
                lake.read("live", lines.DEMAND_TABLE), "daily_line_items"
            )
        )
    assert counts == [[], [(1,)]]


def test_orders_are_reconciled_regardless_of_arrival_order(run_in_pieces, lake, stated):
    run_in_pieces(orders.reconcile_orders, "order_lines")
    assert_matches_reference_sql(
        lake.read("live", orders.ORDER_STATUS), stated, "stream_order_reconciliation"
    )


def test_alerts_reflect_latest_stock_snapshot(run_in_pieces, lake, stated):
    run_in_pieces(stock.watch_low_stock, stock.ALERTS)
    assert_matches_reference_sql(
        lake.read("live", stock.ALERTS), stated, "stream_low_stock"
    )


def test_file_with_old_modification_time_is_ingested(lake, shop, tmp_path):
    landing = LandingZone(shop.add("salesitems").write(tmp_path / "landing"))
    lines.stage_lines(lake, landing).awaitTermination()
    shop.add("salesitems", item_id=2).write(landing.raw_dir)
    os.utime(
        tmp_path / "landing" / "raw_salesitems.parquet" / "0001.parquet", (1e9, 1e9)
    )
    lines.stage_lines(lake, landing).awaitTermination()
    assert collect_sorted_rows(lake.read("live", lines.VALID_LINES), "item_id") == [
        (1,),
        (2,),
    ]


def test_alert_ignores_stale_snapshot_and_clears_on_restock(lake, shop, tmp_path):
    alert_history = []
    for day, quantity in (("2024-06-30", 0), ("2024-03-31", 80), ("2024-09-30", 10)):
        landing = LandingZone(
            shop.add("stock", day, stock_quantity=quantity).write(tmp_path / "landing")
        )
        stock.watch_low_stock(lake, landing).awaitTermination()
        alert_history.append(
            collect_sorted_rows(lake.read("live", stock.ALERTS), "alert")
        )
    assert alert_history == [[("out_of_stock",)], [("out_of_stock",)], []]
