"""Plans that stream all available data from a raw directory and return the job's stored output."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.lake import LIVE, Lake
from tillhouse.streaming import lines, orders, stock
from tillhouse.streaming.runner import LandingZone


def stream_stage_lines(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Stage the order line stream and count the valid, invalid and late lines in each batch."""
    lake = Lake.temporary(spark)
    lines.stage_lines(lake, LandingZone(raw_dir)).awaitTermination()
    return lines.summarize_staged_batches(lake)


def stream_daily_demand(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Update the demand mart from the order line stream and return it."""
    lake = Lake.temporary(spark)
    lines.maintain_daily_demand(lake, LandingZone(raw_dir)).awaitTermination()
    return lake.read(LIVE, lines.DEMAND_TABLE)


def stream_order_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Reconcile the header and line streams and return the status of each order."""
    lake = Lake.temporary(spark)
    orders.reconcile_orders(lake, LandingZone(raw_dir)).awaitTermination()
    return lake.read(LIVE, orders.ORDER_STATUS)


def stream_low_stock(
    spark: SparkSession, raw_dir: str, threshold: int = stock.LOW_STOCK
) -> DataFrame:
    """Return the low-stock alerts still active after the last stock count."""
    lake = Lake.temporary(spark)
    stock.watch_low_stock(lake, LandingZone(raw_dir), threshold).awaitTermination()
    return lake.read(LIVE, stock.ALERTS)
