"""Read interface for reports: fact tables joined to the requested dimension attributes.

Reports specify the attributes they need, so unused dimension joins are skipped and unused columns
are pruned. The same report runs on a persisted star schema (``StarModel``) or directly on staging
(``StagedModel``), which lets ad hoc queries skip generating surrogate keys and writing ten tables.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date, datetime, time, timedelta
from functools import cached_property

from pyspark.sql import DataFrame

from tillhouse.functions.calendar import (
    calendar_attributes,
    date_key,
    date_literal,
    date_from_key,
)
from tillhouse.functions.columns import named_columns, quoted
from tillhouse.operators.joins import HotKeys, skew_aware_join
from tillhouse.operators.packing import packed_join
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.sources.feeds import Tables, loaded_between
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse import dimensions, matching
from tillhouse.warehouse.attribution import attribute_campaigns
from tillhouse.warehouse.facts import FACT_SALES_COLUMNS
from tillhouse.warehouse.staging import stage

NO_CAMPAIGN = "No Campaign"

CUSTOMER_COLUMNS = ("customer_id", "country", "age_range", "signup_date")
PRODUCT_COLUMNS = ("product_id", *dimensions.PRODUCT_ATTRIBUTES)
CAMPAIGN_COLUMNS = ("campaign_id", "campaign_name")
CHANNEL_COLUMNS = ("channel_name",)

_STYLE_COLUMNS = ("product_name", "category", "brand", "color", "size")
_SALES_DIMENSION_COLUMNS = (
    *_STYLE_COLUMNS,
    "customer_id",
    "age_range",
    *CHANNEL_COLUMNS,
)
SALES_EXTRACT_INPUTS = (
    *_SALES_DIMENSION_COLUMNS,
    "sale_date",
    "country",
    "campaign_name",
)
STOCK_EXTRACT_INPUTS = ("product_id", *_STYLE_COLUMNS, "country")

_SALES_COLUMNS = (
    "item_id",
    "sale_id",
    "sale_date",
    "customer_key",
    "product_key",
    "quantity",
    "discount_percent",
    "is_discounted",
    *matching.LINE_AMOUNTS,
)
_ORDER_COLUMNS = (
    "sale_id",
    "sale_date",
    "customer_key",
    "total_amount",
    "is_discounted",
)
_STOCK_COLUMNS = (
    "snapshot_date",
    "product_key",
    "stock_quantity",
    *matching.STOCK_VALUES,
)
_SIGNUP_COLUMNS = ("activity_date", "customer_key", "signup_count")


class DimensionalModel(ABC):
    """Logical view of facts and dimensions. The join keys ``customer_key`` and ``product_key`` are model-specific."""

    @abstractmethod
    def customers(self, *attributes: str) -> DataFrame:
        """Return one row per ``customer_key``."""

    @abstractmethod
    def products(self, *attributes: str) -> DataFrame:
        """Return one row per ``product_key``."""

    @abstractmethod
    def countries(self) -> DataFrame:
        """Return one row per ``country``."""

    @abstractmethod
    def sales(self, *attributes: str) -> DataFrame:
        """Return sales lines with the requested customer, product, channel and campaign attributes.

        ``campaign_channel`` is the channel that the line's campaign ran on.
        """

    @abstractmethod
    def orders(self, *attributes: str) -> DataFrame:
        """Return order headers with the requested customer and channel attributes."""

    @abstractmethod
    def stock(self, *attributes: str) -> DataFrame:
        """Return stock counts for all snapshots, with ``country`` and product attributes as requested."""

    @abstractmethod
    def current_stock(self, *attributes: str) -> DataFrame:
        """Return ``stock`` for the latest snapshot only, since stock is not additive across dates."""

    @property
    @abstractmethod
    def latest_snapshot(self) -> date | None:
        """The latest snapshot date in ``stock``, or ``None`` if it is empty."""

    @abstractmethod
    def signups(self, *attributes: str) -> DataFrame:
        """Return daily signup counts with the requested customer attributes."""

    def sales_between(
        self, start_date_sql: str, end_date_sql: str, *attributes: str
    ) -> DataFrame:
        """Return ``sales`` within an inclusive date range. Both bounds are SQL expressions."""
        return self.sales(*attributes).filter(
            f"sale_date BETWEEN {start_date_sql} AND {end_date_sql}"
        )

    def orders_to_aggregate(self) -> DataFrame:
        """Return ``orders("channel_name")`` for callers that aggregate by customer and then join ``customers``.

        The result may include orders from unknown customers, since the downstream join drops them.
        """
        return self.orders("channel_name")


class StagedModel(DimensionalModel):
    """Dimensional model computed from staging tables using natural keys.

    When staging is computed on the fly, pass ``raw`` to read one stock snapshot without parsing the rest.
    """

    def __init__(self, staging: Tables, raw: Tables | None = None):
        self.staging = staging
        self.raw = raw
        self._skew = matching.OrderSkew(staging)

    def customers(self, *attributes: str) -> DataFrame:
        return dimensions.members(self.staging, "customers").selectExpr(
            "customer_id AS customer_key", *attributes
        )

    def products(self, *attributes: str) -> DataFrame:
        return dimensions.members(self.staging, "products").selectExpr(
            "product_id AS product_key", *attributes
        )

    def countries(self) -> DataFrame:
        return dimensions.countries(self.staging)

    def sales(self, *attributes: str) -> DataFrame:
        lines_df = matching.order_lines(self.staging)
        if campaign_columns := _intersect_columns(
            attributes, (*CAMPAIGN_COLUMNS, "campaign_channel")
        ):
            campaigns_df = dimensions.members(self.staging, "campaigns").selectExpr(
                "*", "channel AS campaign_channel"
            )
            lines_df = attribute_campaigns(
                lines_df, campaigns_df, campaign_columns, "row_id", self._skew.lines
            )
        customers_df = self._known_customers(attributes)
        products_df = self._known_products([*attributes, "cost_price"])
        sales_df = matching.match_lines(
            self.staging, lines_df, customers_df, products_df, self._skew
        )
        derived_columns = named_columns(
            customer_key="customer_id",
            product_key="product_id",
            **matching.LINE_AMOUNTS,
        )
        return sales_df.select("*", *derived_columns).select(
            *_SALES_COLUMNS, *attributes
        )

    def orders(self, *attributes: str) -> DataFrame:
        orders_df = matching.match_orders(
            self.staging, self._known_customers(attributes), self._skew
        )
        return orders_df.selectExpr("*", "customer_id AS customer_key").select(
            *_ORDER_COLUMNS, *attributes
        )

    def orders_to_aggregate(self) -> DataFrame:
        return matching.order_headers(self.staging).withColumnRenamed(
            "customer_id", "customer_key"
        )

    def stock(self, *attributes: str) -> DataFrame:
        return self._stock(self.staging["stock"], attributes)

    def current_stock(self, *attributes: str) -> DataFrame:
        return self._stock(self.stock_counts_of(self.latest_snapshot), attributes)

    @cached_property
    def latest_snapshot(self) -> date | None:
        # Try the latest load first: it almost always has a usable row, which avoids scanning earlier loads.
        (latest_load_date,) = (
            self.staging["stock"].selectExpr("date(max(loaded_at))").first()
        )
        (snapshot_date,) = (
            self._stock(self.stock_counts_of(latest_load_date))
            .selectExpr("max(snapshot_date)")
            .first()
        )
        return snapshot_date or self.stock().selectExpr("max(snapshot_date)").first()[0]

    def signups(self, *attributes: str) -> DataFrame:
        staged_df = self.staging["customers"]
        grouped = filter_valid_rows(staged_df).groupBy(
            "customer_id", *named_columns(activity_date="signup_date")
        )
        signups_df = grouped.agg(*named_columns(signup_count="count(*)")).join(
            self._known_customers(attributes), "customer_id"
        )
        return signups_df.selectExpr("*", "customer_id AS customer_key").select(
            *_SIGNUP_COLUMNS, *attributes
        )

    def stock_counts_of(self, load_date: date | None) -> DataFrame:
        """Return the staged stock rows loaded on ``load_date``. The filter is pushed down to the scan."""
        if load_date is None:
            return self.staging["stock"].limit(0)
        day_start = datetime.combine(load_date, time.min)
        load_filter = loaded_between(day_start, day_start + timedelta(days=1))
        return (
            stage("stock", self.raw["stock"].filter(load_filter))
            if self.raw
            else self.staging["stock"].filter(load_filter)
        )

    def _stock(self, counts_df: DataFrame, attributes: Sequence[str] = ()) -> DataFrame:
        stock_df = matching.match_stock(
            counts_df,
            self._known_products([*attributes, "cost_price", "catalog_price"]),
        )
        return stock_df.select(
            "*", *named_columns(product_key="product_id", **matching.STOCK_VALUES)
        ).select(*_STOCK_COLUMNS, *attributes)

    def _known_customers(self, attributes: Sequence[str]) -> DataFrame:
        return dimensions.members(self.staging, "customers").select(
            *_intersect_columns([*attributes, "customer_id"], CUSTOMER_COLUMNS)
        )

    def _known_products(self, attributes: Sequence[str]) -> DataFrame:
        return dimensions.members(self.staging, "products").select(
            *_intersect_columns([*attributes, "product_id"], PRODUCT_COLUMNS)
        )


class StarModel(DimensionalModel):
    """Dimensional model backed by the ten star schema tables in the warehouse."""

    def __init__(self, warehouse: Tables):
        self.warehouse = warehouse

    def customers(self, *attributes: str) -> DataFrame:
        customers_df = self._with_country(self.warehouse["dim_customer"], attributes)
        return customers_df.select("customer_key", *attributes)

    def products(self, *attributes: str) -> DataFrame:
        return self.warehouse["dim_product"].select("product_key", *attributes)

    def countries(self) -> DataFrame:
        return self.warehouse["dim_geography"].select("country")

    def campaigns(self) -> DataFrame:
        """Return the campaign dimension with each campaign's channel name as ``channel``."""
        channels_df = self.warehouse["dim_channel"].selectExpr(
            "channel_key", "channel_name AS channel"
        )
        return materialize(
            skew_aware_join(
                self.warehouse["dim_campaign"], channels_df, "channel_key", "left"
            )
        )

    def sales(self, *attributes: str) -> DataFrame:
        return self._described(
            self.warehouse["fact_sales"], "sale_date", attributes
        ).select(*_SALES_COLUMNS, *attributes)

    def sales_between(
        self, start_date_sql: str, end_date_sql: str, *attributes: str
    ) -> DataFrame:
        date_filter = f"sale_date_key BETWEEN {date_key(start_date_sql)} AND {date_key(end_date_sql)}"
        sales_df = self.warehouse["fact_sales"].filter(date_filter)
        return self._described(sales_df, "sale_date", attributes).select(
            *_SALES_COLUMNS, *attributes
        )

    def orders(self, *attributes: str) -> DataFrame:
        return self._described(
            self.warehouse["fact_order"], "sale_date", attributes
        ).select(*_ORDER_COLUMNS, *attributes)

    def stock(self, *attributes: str) -> DataFrame:
        return self._stock(self.warehouse["fact_inventory"], attributes)

    def current_stock(self, *attributes: str) -> DataFrame:
        is_latest = (
            f"snapshot_date_key = {date_key(date_literal(self.latest_snapshot))}"
        )
        return self._stock(
            self.warehouse["fact_inventory"].filter(is_latest), attributes
        )

    @cached_property
    def latest_snapshot(self) -> date | None:
        return (
            self.warehouse["fact_inventory"]
            .selectExpr(date_from_key("max(snapshot_date_key)"))
            .first()[0]
        )

    def signups(self, *attributes: str) -> DataFrame:
        activity_df = self.warehouse["fact_customer_activity"].filter(
            "signup_count > 0"
        )
        return self._described(activity_df, "activity_date", attributes).select(
            *_SIGNUP_COLUMNS, *attributes
        )

    def sales_wide(self) -> DataFrame:
        """Return the denormalized sales extract: every line with its keys and attributes from all six dimensions."""
        return as_sales_extract(
            self._described(
                self.warehouse["fact_sales"], "sale_date", SALES_EXTRACT_INPUTS
            )
        )

    def inventory_wide(self) -> DataFrame:
        """Return the denormalized stock extract: the latest snapshot with its keys, product attributes and country."""
        return as_stock_extract(
            self.current_stock("inventory_key", "geography_key", *STOCK_EXTRACT_INPUTS)
        )

    def _stock(self, fact_df: DataFrame, attributes: Sequence[str]) -> DataFrame:
        stock_df = self._described(
            fact_df, "snapshot_date", _intersect_columns(attributes, PRODUCT_COLUMNS)
        )
        return self._with_country(stock_df, attributes, fact_df).select(
            *_STOCK_COLUMNS, *attributes
        )

    def _described(
        self, fact_df: DataFrame, date_column: str, attributes: Sequence[str]
    ) -> DataFrame:
        """Derive ``date_column`` from its date key and left-join only the dimensions needed for ``attributes``."""
        enriched_df = fact_df.selectExpr(
            "*", f"{date_from_key(f'{date_column}_key')} AS {date_column}"
        )
        required_columns = (
            [*attributes, "geography_key"] if "country" in attributes else attributes
        )
        lookups = (
            ("dim_channel", "channel_key", CHANNEL_COLUMNS),
            ("dim_campaign", "campaign_key", CAMPAIGN_COLUMNS),
            (
                "dim_customer",
                "customer_key",
                ("customer_id", "geography_key", "age_range", "signup_date"),
            ),
            ("dim_product", "product_key", PRODUCT_COLUMNS),
        )
        hot_keys = HotKeys(
            fact_df.select(
                *_intersect_columns(
                    fact_df.columns, [join_key for _, join_key, _ in lookups]
                )
            )
        )
        for dimension, join_key, available_columns in lookups:
            if columns := _intersect_columns(required_columns, available_columns):
                enriched_df = packed_join(
                    enriched_df,
                    self.warehouse[dimension].select(join_key, *columns),
                    join_key,
                    hot_keys,
                )
        if "campaign_channel" in attributes:
            channels_df = self.campaigns().selectExpr(
                "campaign_key", "channel AS campaign_channel"
            )
            enriched_df = skew_aware_join(
                enriched_df, channels_df, "campaign_key", "left", left_keys=hot_keys
            )
        return self._with_country(enriched_df, attributes)

    def _with_country(
        self,
        df: DataFrame,
        attributes: Sequence[str],
        left_keys_df: DataFrame | None = None,
    ) -> DataFrame:
        if "country" not in attributes:
            return df
        countries_df = self.warehouse["dim_geography"].select(
            "geography_key", "country"
        )
        return skew_aware_join(
            df, countries_df, "geography_key", "left", left_keys=left_keys_df
        )


def as_sales_extract(sales_df: DataFrame) -> DataFrame:
    """Select the sales extract columns from sales facts that include ``SALES_EXTRACT_INPUTS``."""
    return sales_df.select(
        *FACT_SALES_COLUMNS,
        *_SALES_DIMENSION_COLUMNS,
        *named_columns(full_date="sale_date", **calendar_attributes("sale_date")),
        "country",
        *named_columns(campaign_name=f"coalesce(campaign_name, {quoted(NO_CAMPAIGN)})"),
    )


def as_stock_extract(stock_df: DataFrame) -> DataFrame:
    """Select the stock extract columns from stock facts that include ``STOCK_EXTRACT_INPUTS``."""
    return stock_df.select(
        "inventory_key",
        "product_key",
        "geography_key",
        "stock_quantity",
        *STOCK_EXTRACT_INPUTS,
    )


def _intersect_columns(requested: Sequence[str], available: Sequence[str]) -> list[str]:
    return [name for name in available if name in requested]
