"""Streaming jobs that stage order lines and incrementally update the demand mart."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillhouse.functions.columns import money_or_zero, named_columns
from tillhouse.jobs.demand import DEMAND_TABLE, PARENT_FEEDS, DemandMart
from tillhouse.operators.sets import union_all
from tillhouse.sources.lake import LIVE, Lake
from tillhouse.streaming.runner import LandingZone, start

VALID_LINES = "stg_salesitems"
REJECTED_LINES = "quarantined_salesitems"


def stage_lines(lake: Lake, landing: LandingZone) -> StreamingQuery:
    """Append each incoming line exactly once: to staging if valid, otherwise to quarantine with its errors."""

    def process_batch(batch_df: DataFrame, mark: str) -> None:
        outputs = {
            VALID_LINES: batch_df.filter("is_valid"),
            REJECTED_LINES: batch_df.filter("NOT is_valid"),
        }
        lake.store(LIVE, outputs, "append", mark)

    return start(
        lake,
        landing,
        VALID_LINES,
        landing.staged(lake.spark, "salesitems"),
        process_batch,
    )


def summarize_staged_batches(lake: Lake) -> DataFrame:
    """Summarize the output of ``stage_lines`` per load batch. A line is late if it was sold before its load date."""
    lines_df = union_all(
        lake.read(LIVE, name) for name in (VALID_LINES, REJECTED_LINES)
    )
    return lines_df.groupBy("batch_id").agg(
        *named_columns(
            valid_rows="count_if(is_valid)",
            invalid_rows="count_if(NOT is_valid)",
            late_rows="count_if(is_valid AND sale_date < date(loaded_at))",
            valid_amount=money_or_zero("sum(item_total) FILTER (WHERE is_valid)"),
        )
    )


def maintain_daily_demand(
    lake: Lake, landing: LandingZone, parents_dir: str | None = None
) -> StreamingQuery:
    """Incrementally update the demand mart from incoming order lines.

    New rows of the parent feeds are loaded at each job start, from the raw directory ``parents_dir`` or,
    by default, the landing directory. Each batch looks up only its own orders in the stored parent and
    line tables, so an order is counted once however late its lines arrive. These tables replace streaming
    state, which could never be evicted and would outgrow the executors.
    """
    mart = DemandMart(
        Lake(lake.spark, lake.root, parents_dir or landing.raw_dir, lake.views), LIVE
    )
    mart.catch_up(PARENT_FEEDS)
    lines_df = landing.staged(lake.spark, "salesitems")
    return start(
        lake,
        landing,
        DEMAND_TABLE,
        lines_df,
        lambda batch_df, mark: mart.add({"salesitems": batch_df}, mark),
    )
