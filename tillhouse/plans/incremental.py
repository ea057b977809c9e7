"""Plans that process a raw directory in several incremental runs, simulating a backfill."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.calendar import month_label
from tillhouse.functions.columns import money_sum, named_columns
from tillhouse.jobs import demand
from tillhouse.jobs import incremental as jobs
from tillhouse.operators.sets import union_all
from tillhouse.plans.inputs import staged
from tillhouse.reports import sales
from tillhouse.sources.lake import Lake
from tillhouse.warehouse.history import (
    CUSTOMER_HISTORY,
    PRODUCT_HISTORY,
    HistorySpec,
    build_versions,
)
from tillhouse.warehouse.model import StagedModel

Cutoffs = Sequence[datetime]

# By default, one run ends at each of these cutoffs and a final run processes the remaining data.
DEFAULT_CUTOFFS = (datetime(2024, 7, 1), datetime(2024, 12, 1))


def customer_history(
    spark: SparkSession, raw_dir: str, cutoffs: Cutoffs = DEFAULT_CUTOFFS[:1]
) -> DataFrame:
    """Build the SCD Type 2 customer history, tracking changes to country and age range."""
    return _build_merged_history(spark, raw_dir, CUSTOMER_HISTORY, cutoffs)


def product_history(
    spark: SparkSession, raw_dir: str, cutoffs: Cutoffs = DEFAULT_CUTOFFS[:1]
) -> DataFrame:
    """Build the SCD Type 2 product history, tracking changes to price, cost and category."""
    return _build_merged_history(spark, raw_dir, PRODUCT_HISTORY, cutoffs)


def profit_at_historic_cost(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Compute monthly profit using the cost, category and customer country as of each sale date."""
    staging = staged(spark, raw_dir)
    version_dfs = (
        build_versions(history, staging[history.feed])
        for history in (CUSTOMER_HISTORY, PRODUCT_HISTORY)
    )
    return sales.profit_at_historic_cost(StagedModel(staging), *version_dfs)


def merge_order_batches(
    spark: SparkSession, raw_dir: str, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Upsert each batch once and return the current orders with their line totals."""
    lake = Lake.temporary(spark, raw_dir)
    for cutoff in (*cutoffs, None):
        jobs.merge_order_batches(lake, cutoff)
    return jobs.read_current_orders(lake)


def refresh_daily_demand(
    spark: SparkSession, raw_dir: str, cutoffs: Cutoffs = DEFAULT_CUTOFFS
) -> DataFrame:
    """Return the demand mart's monthly totals after each run, showing how late-arriving rows change past months."""
    lake = Lake.temporary(spark, raw_dir)
    snapshots_df = union_all(
        demand.refresh_daily_demand(lake, cutoff).selectExpr(
            "*", f"{run_number} AS run_number"
        )
        for run_number, cutoff in enumerate((*cutoffs, None), 1)
    )
    return snapshots_df.groupBy(
        "run_number", *named_columns(year_month=month_label("full_date"))
    ).agg(
        *named_columns(
            mart_rows="count(*)",
            quantity="sum(daily_quantity)",
            revenue=money_sum("daily_revenue"),
            order_cells="sum(daily_orders)",
            line_items="sum(daily_line_items)",
            campaign_cells="sum(has_campaign)",
        )
    )


def _build_merged_history(
    spark: SparkSession, raw_dir: str, history: HistorySpec, cutoffs: Cutoffs
) -> DataFrame:
    lake = Lake.temporary(spark, raw_dir)
    for cutoff in cutoffs:
        jobs.merge_history(lake, history, cutoff)
    return jobs.merge_history(lake, history)
