"""Update the demand mart incrementally, at a cost that scales with the number of new rows.

Every measure in the mart is additive over orders. Each run therefore finds the orders affected by the
new rows and applies a delta: their current contribution minus their previous contribution.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.calendar import date_literal
from tillhouse.functions.columns import create_empty_df, named_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.lookup import IdLookup
from tillhouse.operators.sets import union_all
from tillhouse.reports.marts import (
    DEMAND_GRAIN,
    DEMAND_TOTALS,
    merge_demand_totals,
    compute_partial_demand_totals,
)
from tillhouse.sources.arrivals import arrivals
from tillhouse.sources.feeds import FEEDS, LINEAGE_COLUMNS, Tables
from tillhouse.sources.lake import INCREMENTAL, STATE, Lake, TableWrite
from tillhouse.sources.scratch import materialize, released_afterwards
from tillhouse.sources.table import TableLayout
from tillhouse.warehouse.attribution import attribute_campaigns
from tillhouse.warehouse.model import StagedModel
from tillhouse.warehouse.staging import stage

DEMAND_TABLE = "daily_demand"
PARENT_FEEDS = ("sales", "customers", "products", "campaigns")

# The lookup key of each feed's state table, and the child feed that references each dimension.
_LOOKUP_KEYS = {
    "salesitems": "sale_id",
    **{feed: FEEDS[feed].key[0] for feed in PARENT_FEEDS},
}
_CHILD_FEEDS = {"customers": "sales", "products": "salesitems"}

_MART_LAYOUT = TableLayout(
    sorted_by="full_date",
    key=DEMAND_GRAIN,
    shown_if="lines > 0",
    hidden=tuple(DEMAND_TOTALS),
)


def refresh_daily_demand(lake: Lake, until: datetime | None = None) -> DataFrame:
    """Update the demand mart with the rows loaded before ``until``, and return it.

    Rows may arrive out of order. An order with a missing header, customer or product stays pending
    until a run processes the missing row. Runs are idempotent, so a retry never double-counts.
    """
    DemandMart(lake, INCREMENTAL).catch_up(list(_LOOKUP_KEYS), until)
    return lake.read(INCREMENTAL, DEMAND_TABLE)


class DemandMart:
    """A layer's demand mart, with state tables for the valid rows processed so far and for pending orders."""

    def __init__(self, lake: Lake, layer: str):
        self._lake = lake
        self._layer = layer
        self._job = f"{layer}_demand"
        self._mart, self._waiting = lake.table(layer, DEMAND_TABLE), lake.table(
            STATE, f"{self._job}_waiting"
        )
        self._kept = {
            feed: lake.table(STATE, f"{self._job}_{feed}") for feed in _LOOKUP_KEYS
        }

    def catch_up(self, feeds: Sequence[str], until: datetime | None = None) -> None:
        """Process the raw rows of ``feeds`` that have not been checkpointed yet."""
        batches = run_concurrently(
            partial(arrivals, self._lake, self._job, feed, until) for feed in feeds
        )
        checkpoint_writes = [write for batch in batches for write in batch.receipts]
        staged = {
            feed: stage(feed, batch.rows)
            for feed, batch in zip(feeds, batches)
            if batch.any_new
        }
        if staged or not self._mart.exists():
            with released_afterwards():
                materialized = run_concurrently(
                    partial(materialize, df) for df in staged.values()
                )
                self.add(
                    dict(zip(staged, materialized)),
                    self._mart.mark(),
                    checkpoint_writes,
                )
        else:
            self._lake.commit(checkpoint_writes)

    def add(
        self,
        staged: Tables,
        mark: str | None,
        checkpoint_writes: Sequence[TableWrite] = (),
    ) -> None:
        """Apply materialized staged rows to the mart and its state, in one commit with ``checkpoint_writes``."""
        added = {
            feed: df.filter("is_valid").drop(*LINEAGE_COLUMNS)
            for feed, df in staged.items()
        }
        new_rows = self._no_rows | added
        affected = [
            new_rows["salesitems"],
            new_rows["sales"],
            *self._orders_of_changed_members(added),
        ]
        order_ids = IdLookup(
            union_all(df.select("sale_id") for df in affected), "sale_id"
        )
        before = self._kept_rows_of(order_ids, new_rows)
        after = {feed: df.unionByName(new_rows[feed]) for feed, df in before.items()}
        writes = [
            TableWrite(
                self._layer,
                DEMAND_TABLE,
                partial(self._changed_cells, before, after),
                "append",
                _MART_LAYOUT,
                mark,
            ),
            TableWrite(
                STATE,
                f"{self._job}_waiting",
                partial(self._still_waiting, order_ids, after),
            ),
        ]
        for feed, df in added.items():
            writes.append(
                TableWrite(
                    STATE,
                    f"{self._job}_{feed}",
                    df,
                    "append",
                    TableLayout(sorted_by=_LOOKUP_KEYS[feed]),
                )
            )
        self._lake.commit([*writes, *checkpoint_writes])

    @cached_property
    def _no_rows(self) -> dict[str, DataFrame]:
        spark = self._lake.spark
        raw = {
            feed: create_empty_df(spark, StructType.fromDDL(FEEDS[feed].raw_schema))
            for feed in _LOOKUP_KEYS
        }
        return {
            feed: create_empty_df(spark, stage(feed, df).drop(*LINEAGE_COLUMNS).schema)
            for feed, df in raw.items()
        }

    def _orders_of_changed_members(self, added: Tables) -> list[DataFrame]:
        """Return rows with the ``sale_id`` of existing orders that new customers, products or campaigns may affect."""
        affected = []
        for feed, child_feed in _CHILD_FEEDS.items():
            if feed in added and self._kept[child_feed].exists():
                key = _LOOKUP_KEYS[feed]
                affected.append(
                    skew_aware_join(
                        self._waiting.read(),
                        added[feed].select(key).distinct(),
                        key,
                        "left_semi",
                    )
                )
                if (superseded_ids := self._displaced(feed, added[feed])) is not None:
                    affected.append(
                        skew_aware_join(
                            self._kept[child_feed].read(),
                            superseded_ids,
                            key,
                            "left_semi",
                        )
                    )
        if "campaigns" in added and self._kept["salesitems"].exists():
            # Include each campaign's previous rows, since lines attributed to them may lose that attribution.
            incoming = added["campaigns"]
            campaigns = incoming.unionByName(
                IdLookup(incoming, "campaign_id").fetch(
                    self._kept["campaigns"], like=incoming
                )
            )
            start, end = map(
                date_literal,
                campaigns.selectExpr("min(start_date)", "max(end_date)").first(),
            )
            lines = (
                self._kept["salesitems"]
                .read()
                .filter(f"sale_date >= {start} AND sale_date <= {end}")
            )
            affected.append(
                attribute_campaigns(lines, campaigns, ["campaign_id"], "row_id").dropna(
                    subset="campaign_id"
                )
            )
        return affected

    def _displaced(self, feed: str, added: DataFrame) -> DataFrame | None:
        """Return the ids, if any, whose stored row may be superseded by a new row that is earlier in source order."""
        (min_new_row_id,), key = (
            added.selectExpr("min(row_id)").first(),
            _LOOKUP_KEYS[feed],
        )
        if min_new_row_id is None or not self._kept[feed].exists():
            return None
        later_rows = self._kept[feed].read().filter(f"row_id > {min_new_row_id}L")
        return (
            None
            if later_rows.isEmpty()
            else materialize(
                later_rows.select(key).distinct().intersect(added.select(key))
            )
        )

    def _kept_rows_of(
        self, order_ids: IdLookup, new_rows: Tables
    ) -> dict[str, DataFrame]:
        """Fetch the orders' stored lines and headers, and the stored dimension rows they or ``new_rows`` reference."""

        def fetch(feed: str, ids: IdLookup) -> DataFrame:
            table = self._kept[feed]
            empty_df = self._no_rows[feed]
            return (
                materialize(ids.fetch(table, like=empty_df))
                if table.exists()
                else empty_df
            )

        def fetch_with_dimension(feed: str, child_feed: str) -> dict[str, DataFrame]:
            df = fetch(child_feed, order_ids)
            return {
                child_feed: df,
                feed: fetch(
                    feed,
                    IdLookup(df.unionByName(new_rows[child_feed]), _LOOKUP_KEYS[feed]),
                ),
            }

        headers, lines = run_concurrently(
            partial(fetch_with_dimension, *feed_pair)
            for feed_pair in _CHILD_FEEDS.items()
        )
        campaigns = self._kept["campaigns"]
        return (
            headers
            | lines
            | {
                "campaigns": (
                    campaigns.read()
                    if campaigns.exists()
                    else self._no_rows["campaigns"]
                )
            }
        )

    def _changed_cells(self, before: Tables, after: Tables) -> DataFrame:
        totals = compute_partial_demand_totals(StagedModel(after))
        if version := self._mart.version():
            negated = named_columns(**{name: f"-{name}" for name in DEMAND_TOTALS})
            signed = totals.unionByName(
                compute_partial_demand_totals(StagedModel(before)).select(
                    *DEMAND_GRAIN, *negated
                )
            )
            net_totals = signed.groupBy(*DEMAND_GRAIN).agg(
                *named_columns(**DEMAND_TOTALS)
            )
            deltas = materialize(
                net_totals.filter(" OR ".join(f"{name} <> 0" for name in DEMAND_TOTALS))
            )
            dates = [
                None,
                *(day for (day,) in deltas.select("full_date").distinct().collect()),
            ]
            candidates = self._mart.stored_rows(version).filter(
                f"full_date IN ({', '.join(map(date_literal, dates))})"
            )
            current = self._lake.spark.sql(
                version.standing_rows("{nearby}"), nearby=candidates
            ).select(*deltas.columns)
            join_condition = [
                current[name].eqNullSafe(deltas[name]) for name in DEMAND_GRAIN
            ]
            totals = current.join(deltas, join_condition, "left_semi").unionByName(
                deltas
            )
        return merge_demand_totals(totals, with_totals=True)

    def _still_waiting(self, order_ids: IdLookup, after: Tables) -> DataFrame:
        """Return each order that references a missing customer or product, with the unmatched id."""
        pending = []
        if self._waiting.exists():
            pending.append(
                skew_aware_join(
                    self._waiting.read(), order_ids.rows, "sale_id", "left_anti"
                )
            )
        for feed, child_feed in _CHILD_FEEDS.items():
            key = _LOOKUP_KEYS[feed]
            known_ids = after[feed].select(key).distinct()
            pending.append(
                skew_aware_join(
                    after[child_feed].select("sale_id", key),
                    known_ids,
                    key,
                    "left_anti",
                )
            )
        return union_all(pending).distinct()
