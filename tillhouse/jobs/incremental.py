"""Incremental loads: each run stages only new data and writes only the changed rows.

``until`` limits a run to data loaded before that time, so a backlog can be processed in steps.
Each run commits its changes atomically with its checkpoint. A run with no new data is therefore
a no-op, and an interrupted run is safe to retry.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.columns import money_or_zero, named_columns
from tillhouse.operators.lookup import IdLookup
from tillhouse.operators.sets import LOAD_ORDER, latest_per_key
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.sources.arrivals import arrivals
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.lake import INCREMENTAL, WAREHOUSE, Lake, TableWrite
from tillhouse.sources.scratch import materialize, released_afterwards
from tillhouse.sources.table import TableLayout
from tillhouse.warehouse.history import (
    HistorySpec,
    get_daily_snapshots,
    restate_history,
    assign_surrogate_keys,
)
from tillhouse.warehouse.staging import stage

_ORDER_TABLES = {"sales": "orders", "salesitems": "order_lines"}


def merge_order_batches(lake: Lake, until: datetime | None = None) -> None:
    """Upsert unprocessed batches into the current orders and lines, keeping the last loaded row per key.

    Batches may arrive out of order. Existing orders and lines are not read, since rows are deduplicated on read.
    """

    def plan_writes(feed: str, table_name: str) -> list[TableWrite]:
        batch = arrivals(lake, "orders", feed, until)
        key = FEEDS[feed].key
        if not batch.any_new and lake.table(INCREMENTAL, table_name).exists():
            return batch.receipts
        latest = latest_per_key(filter_valid_rows(stage(feed, batch.rows)), key)
        return [
            TableWrite(
                INCREMENTAL,
                table_name,
                latest,
                "append",
                TableLayout(key=key, order=LOAD_ORDER),
            ),
            *batch.receipts,
        ]

    order_writes, line_writes = run_concurrently(
        [partial(plan_writes, feed, name) for feed, name in _ORDER_TABLES.items()]
    )
    lake.commit(order_writes + line_writes)


def read_current_orders(lake: Lake) -> DataFrame:
    """Return the merged orders, each with its line count and line total."""
    orders, lines = lake.snapshot(INCREMENTAL, _ORDER_TABLES.values()).values()
    line_totals = lines.groupBy("sale_id").agg(
        *named_columns(lines="count(*)", total="sum(item_total)")
    )
    return orders.join(line_totals, "sale_id", "left").select(
        *orders.drop("row_id", "source_file", "loaded_at").columns,
        *named_columns(
            line_count="coalesce(lines, 0)", line_total=money_or_zero("total")
        ),
    )


def merge_history(
    lake: Lake, history: HistorySpec, until: datetime | None = None
) -> DataFrame:
    """Merge unprocessed rows into an SCD type 2 dimension, and return the dimension.

    Only members present in the new rows are restated. The table's mark stores the last assigned surrogate key.
    """
    table = lake.table(WAREHOUSE, history.table)
    id_column = history.id_column
    batch = arrivals(lake, "history", history.feed, until)
    with released_afterwards():
        writes = list(batch.receipts)
        if batch.any_new or not table.exists():
            snapshots, last_key = materialize(
                get_daily_snapshots(history, stage(history.feed, batch.rows))
            ), int(table.mark() or 0)
            stored_snapshots = IdLookup(snapshots, id_column).fetch(
                table, like=snapshots
            )
            merged = assign_surrogate_keys(
                history, restate_history(history, snapshots, stored_snapshots), last_key
            )
            (last_key,) = merged.selectExpr(
                f"greatest(max({history.key_column}), {last_key}L)"
            ).first()
            writes.append(
                TableWrite(
                    WAREHOUSE,
                    history.table,
                    merged,
                    "append",
                    history.layout,
                    str(last_key),
                )
            )
        lake.commit(writes)
    return table.read()
