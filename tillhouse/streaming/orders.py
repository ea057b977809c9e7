"""Reconcile the order header and order line streams, regardless of arrival order."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.operators.lookup import IdLookup
from tillhouse.operators.sets import LOAD_ORDER, latest_per_key, union_all
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.quality.reconciliation import order_status
from tillhouse.sources.lake import LIVE, STATE, Lake, TableWrite
from tillhouse.sources.table import TableLayout
from tillhouse.streaming.runner import LandingZone, start

ORDER_STATUS = "order_status"

_HEADER_COLUMNS = ("sale_id", "total_amount", "loaded_at", "row_id")
_LINE_COLUMNS = ("sale_id", "item_id", "item_total", "loaded_at", "row_id")


def reconcile_orders(lake: Lake, landing: LandingZone) -> StreamingQuery:
    """Maintain a status for every order: ``no_header``, ``no_lines``, ``reconciled`` or ``mismatch``.

    The latest record of each header and line is persisted in tables, because a stream-stream join
    would need unbounded state. Each batch recomputes only the orders it contains.
    """

    def process_batch(batch_df: DataFrame, mark: str) -> None:
        order_lookup = IdLookup(batch_df, "sale_id")
        writes = []

        def upsert_state(
            table_name: str, updates_df: DataFrame, *key: str
        ) -> DataFrame:
            layout = TableLayout(sorted_by="sale_id", key=key, order=LOAD_ORDER)
            writes.append(
                TableWrite(
                    STATE, table_name, latest_per_key(updates_df, key), "append", layout
                )
            )
            return latest_per_key(
                order_lookup.fetch(
                    lake.table(STATE, table_name), like=updates_df
                ).unionByName(updates_df),
                key,
            )

        headers_df = upsert_state(
            "order_headers",
            batch_df.filter("item_id IS NULL").select(*_HEADER_COLUMNS),
            "sale_id",
        )
        lines_df = upsert_state(
            "order_lines",
            batch_df.filter("item_id IS NOT NULL").select(*_LINE_COLUMNS),
            "sale_id",
            "item_id",
        )
        status_layout = TableLayout(sorted_by="sale_id", key=["sale_id"])
        lake.commit(
            [
                *writes,
                TableWrite(
                    LIVE,
                    ORDER_STATUS,
                    order_status(headers_df, lines_df),
                    "append",
                    status_layout,
                    mark,
                ),
            ]
        )

    combined_df = union_all(
        filter_valid_rows(landing.staged(lake.spark, feed)).select(*columns)
        for feed, columns in (("sales", _HEADER_COLUMNS), ("salesitems", _LINE_COLUMNS))
    )
    return start(lake, landing, ORDER_STATUS, combined_df, process_batch)
