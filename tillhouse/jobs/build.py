"""Build the staging, warehouse and mart layers, each from the stored upstream layer.

Each job replaces its tables in a single commit, and is a no-op if they are already tagged with the given ``mark``.
"""

from collections.abc import Iterable
from datetime import date
from functools import partial

from tillhouse.clock import to_naive_utc
from tillhouse.reports import inventory, marts
from tillhouse.sources.feeds import FEEDS, LazyTables, Tables
from tillhouse.sources.lake import MART, STAGING, WAREHOUSE, Lake, RowSource
from tillhouse.sources.scratch import released_afterwards
from tillhouse.sources.table import DENSE_LAYOUT, TableLayout
from tillhouse.warehouse import dimensions, facts
from tillhouse.warehouse.model import DimensionalModel, StarModel
from tillhouse.warehouse.staging import stage

DIMENSIONS = (
    "dim_date",
    "dim_geography",
    "dim_channel",
    "dim_customer",
    "dim_product",
    "dim_campaign",
)
FACTS = ("fact_order", "fact_sales", "fact_inventory", "fact_customer_activity")
MARTS = {
    "daily_demand": marts.daily_demand,
    "sales_daily_summary": marts.sales_daily_summary,
    "product_performance": marts.product_performance,
    "customer_cohort": marts.customer_cohort,
    "channel_campaign_performance": marts.channel_campaign_performance,
    "inventory_status": inventory.inventory_status,
}

# Facts are partitioned by month or snapshot so that a filter on their date key skips most files.
# There are few months, so each task can write to all of them, which avoids the build's widest shuffle.
# There are many snapshots, so inventory is repartitioned before valuation, while its rows are still narrow.
_LAYOUTS = {
    "fact_sales": TableLayout(part="sale_date_key DIV 100", dense=True, gathered=False),
    "fact_order": TableLayout(part="sale_date_key DIV 100", dense=True, gathered=False),
    "fact_inventory": TableLayout(part="snapshot_date_key", dense=True, gathered=False),
    "fact_customer_activity": DENSE_LAYOUT,
    "dim_product": DENSE_LAYOUT,
}


def read_warehouse(lake: Lake) -> Tables:
    """Return a consistent snapshot of the ten warehouse tables, keyed by name."""
    return lake.snapshot(WAREHOUSE, (*DIMENSIONS, *FACTS))


def read_star_model(lake: Lake) -> StarModel:
    """Return a reporting model over the current warehouse snapshot, isolated from later rebuilds."""
    return StarModel(read_warehouse(lake))


def build_staging(lake: Lake, mark: str | None = None) -> Tables:
    """Parse and validate the raw layer, write the staging tables and return them keyed by feed name."""
    raw = lake.raw()
    lake.store(
        STAGING,
        {f"stg_{feed}": partial(stage, feed, raw[feed]) for feed in FEEDS},
        mark=mark,
    )
    return lake.staging()


def build_warehouse(
    lake: Lake,
    run_date: date | None = None,
    region: str = dimensions.DEFAULT_REGION,
    mark: str | None = None,
) -> Tables:
    """Write the six dimensions and four facts atomically, so readers never see a partial build."""
    if not lake.carries(WAREHOUSE, (*DIMENSIONS, *FACTS), mark):
        with released_afterwards():
            tables = _plan_star_schema(
                lake.staging(), run_date or to_naive_utc().date(), region
            )
            lake.store(WAREHOUSE, tables, mark=mark, layouts=_LAYOUTS)
    return lake.layer(WAREHOUSE, (*DIMENSIONS, *FACTS))


def _plan_star_schema(
    staging: Tables, run_date: date, region: str
) -> dict[str, RowSource]:
    customers, products, campaigns, channels, geography = (
        dimensions.build_keyed_dimensions(
            staging,
            "customers",
            "products",
            "campaigns",
            "channels",
            "countries",
            region=region,
        )
    )
    # Three facts need the order-to-customer join, so compute it on first access and reuse it.
    shared = LazyTables(
        ["orders"], lambda _: facts.fact_order(staging, customers, channels)
    )
    build_fact_sales = partial(
        facts.fact_sales, staging, customers, products, channels, campaigns
    )
    return {
        "fact_sales": lambda: build_fact_sales(orders=shared["orders"]),
        "fact_order": lambda: shared["orders"],
        "fact_inventory": partial(
            facts.fact_inventory, staging, products, geography, gathered=True
        ),
        "fact_customer_activity": lambda: facts.fact_customer_activity(
            staging, customers, shared["orders"]
        ),
        "dim_date": partial(dimensions.dim_date, staging, run_date),
        "dim_customer": partial(dimensions.dim_customer, customers, geography),
        "dim_product": partial(dimensions.dim_product, products),
        "dim_campaign": partial(dimensions.dim_campaign, campaigns, channels),
        "dim_geography": geography,
        "dim_channel": channels,
    }


def build_filled_dimensions(lake: Lake, staging: Tables) -> Tables:
    """Write product and customer dimensions with missing attributes filled with ``Unknown``."""
    filled = {
        "dim_product_filled": partial(dimensions.filled_products, staging),
        "dim_customer_filled": partial(dimensions.filled_customers, staging),
    }
    return lake.store(WAREHOUSE, filled)


def build_marts(
    lake: Lake,
    model: DimensionalModel,
    names: Iterable[str] = tuple(MARTS),
    mark: str | None = None,
) -> Tables:
    """Build the named marts and write them to the mart layer."""
    return lake.store(
        MART, {name: partial(MARTS[name], model) for name in names}, mark=mark
    )
