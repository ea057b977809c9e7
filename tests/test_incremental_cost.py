"""Check that I/O for a 1% incremental batch scales with the batch size, not with previously processed data."""

from functools import partial

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import write_feed_file, logged_events
from tillhouse.jobs import demand, incremental
from tillhouse.sources.lake import Lake
from tillhouse.streaming import lines, orders, stock
from tillhouse.streaming.runner import LandingZone
from tillhouse.warehouse.history import CUSTOMER_HISTORY, PRODUCT_HISTORY

ORDER_FEEDS = ("sales", "salesitems")


def make_stream_runner(job):
    return lambda lake: job(lake, LandingZone(lake.raw_dir)).awaitTermination()


@pytest.fixture
def cost(spark, data_dir, tmp_path):
    """Return a function that measures a job's I/O when processing the last 1% of the given feeds.

    Rows read and written include temporary copies and are reported as fractions of all input rows.
    """

    def measure_io(job, incremental_feeds, static_feeds=(), order_by="row_id"):
        lake = Lake(spark, tmp_path / "lake", str(tmp_path / "raw"))
        batches = {}
        total_rows = 0
        for feed in (*incremental_feeds, *static_feeds):
            rows = pq.read_table(data_dir / "sf0.1" / f"raw_{feed}.parquet")
            rows = rows.take(
                pd.to_numeric(rows[order_by].to_pandas(), errors="coerce")
                .fillna(0)
                .argsort()
                .to_numpy()
            )
            split_index = len(rows) * (99 if feed in incremental_feeds else 100) // 100
            write_feed_file(lake.raw_dir, feed, rows[:split_index])
            batches[feed], total_rows = rows[split_index:], total_rows + len(rows)
        job(lake)
        for feed in incremental_feeds:
            write_feed_file(lake.raw_dir, feed, batches[feed])
        with logged_events(spark, tmp_path) as events:
            job(lake)
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
        return (
            rows_read / total_rows,
            sum(task["Output Metrics"]["Records Written"] for task in tasks)
            / total_rows,
        )

    return measure_io


def test_order_merge_does_not_read_existing_rows(cost):
    read_ratio, write_ratio = cost(incremental.merge_order_batches, ORDER_FEEDS)
    assert read_ratio < 0.03 and 0 < write_ratio < 0.02


@pytest.mark.parametrize(
    "history", [CUSTOMER_HISTORY, PRODUCT_HISTORY], ids=lambda history: history.feed
)
def test_new_dimension_members_avoid_full_history_scan(cost, history):
    read_ratio, write_ratio = cost(
        partial(incremental.merge_history, history=history),
        [history.feed],
        order_by=history.id_column,
    )
    assert read_ratio < 0.3 and 0 < write_ratio < 0.06


def test_scattered_updates_scan_history_once_without_full_rewrite(cost):
    read_ratio, write_ratio = cost(
        partial(incremental.merge_history, history=CUSTOMER_HISTORY), ["customers"]
    )
    assert read_ratio < 1.1 and 0 < write_ratio < 0.06


@pytest.mark.parametrize(
    ("job", "arriving"),
    [
        (demand.refresh_daily_demand, ORDER_FEEDS),
        (make_stream_runner(lines.maintain_daily_demand), ["salesitems"]),
    ],
    ids=["refresh", "stream"],
)
def test_demand_scans_dimensions_but_few_historical_orders(cost, job, arriving):
    read_ratio, write_ratio = cost(
        job, arriving, static_feeds=set(demand.PARENT_FEEDS).difference(arriving)
    )
    assert read_ratio < 0.5 and 0 < write_ratio < 0.06


def test_order_reconciliation_reads_only_orders_in_batch(cost):
    read_ratio, write_ratio = cost(
        make_stream_runner(orders.reconcile_orders), ORDER_FEEDS
    )
    assert read_ratio < 0.35 and 0 < write_ratio < 0.06


def test_alerts_are_not_rewritten(cost):
    read_ratio, write_ratio = cost(make_stream_runner(stock.watch_low_stock), ["stock"])
    assert read_ratio < 0.3 and 0 < write_ratio < 0.06
