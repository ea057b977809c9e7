"""Maintain low-stock alerts from the stream of stock counts."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import named_columns
from tillhouse.operators.lookup import IdLookup
from tillhouse.operators.sets import latest_per_key
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.reports.inventory import LOW_STOCK
from tillhouse.sources.lake import LIVE, Lake, TableWrite
from tillhouse.sources.table import TableLayout
from tillhouse.streaming.runner import LandingZone, start

ALERTS = "low_stock_alerts"

_STOCK_KEY_COLUMNS = ["product_id", "country"]


def watch_low_stock(
    lake: Lake, landing: LandingZone, below: int = LOW_STOCK
) -> StreamingQuery:
    """Raise an alert when a product's latest count in a country is under ``below``, and clear it on restocking.

    Streaming state holds the latest count per product and country, so an older count that arrives
    late has no effect. Each batch writes only the alerts that it raises, updates or clears.
    """
    alerts_table = lake.table(LIVE, ALERTS)
    layout = TableLayout(
        sorted_by="product_id", key=_STOCK_KEY_COLUMNS, shown_if="alert IS NOT NULL"
    )
    alert_expr = f"CASE WHEN stock_quantity < {int(below)} THEN if(stock_quantity = 0, 'out_of_stock', 'low_stock') END"

    def process_batch(batch_df: DataFrame, mark: str) -> None:
        status_df = batch_df.select(
            *_STOCK_KEY_COLUMNS,
            "stock_quantity",
            *named_columns(counted_on="date(loaded_at)", alert=alert_expr),
        )
        low_stock_df = status_df.filter("alert IS NOT NULL")
        stocked_df = status_df.filter("alert IS NULL")
        active_alerts_df = (
            IdLookup(stocked_df, "product_id")
            .fetch(alerts_table, like=status_df)
            .filter(layout.shown_if)
        )
        changes_df = low_stock_df.unionByName(
            stocked_df.join(active_alerts_df, _STOCK_KEY_COLUMNS, "left_semi")
        )
        lake.commit([TableWrite(LIVE, ALERTS, changes_df, "append", layout, mark)])

    counts_df = filter_valid_rows(landing.staged(lake.spark, "stock")).select(
        *_STOCK_KEY_COLUMNS, "stock_quantity", "loaded_at", "row_id"
    )
    return start(
        lake,
        landing,
        ALERTS,
        latest_per_key(counts_df, _STOCK_KEY_COLUMNS),
        process_batch,
        output_mode="update",
    )
