"""Staging layer: column parsing expressions for each feed and the 37 row-level validation rules."""

from pyspark.sql import DataFrame

from tillhouse.functions import parsing as read
from tillhouse.operators.validation import Rule, cast_and_validate
from tillhouse.sources.feeds import LINEAGE_COLUMNS, LazyTables, Tables

_DISCOUNT_TYPE = read.title("discount_type")
_HAS_DISCOUNT_NUMBER = read.matches(
    read.remove_percent_signs("discount_value_raw"), read.NUMBER_PATTERN
)

COLUMNS = {
    "customers": {
        "customer_id": read.integer("customer_id"),
        "country": read.title("country"),
        "age_range": read.text("age_range"),
        "signup_date": read.date("signup_date"),
    },
    "products": {
        "product_id": read.integer("product_id"),
        "product_name": read.text("product_name"),
        "category": read.title("category"),
        "brand": read.title("brand"),
        "color": read.title("color"),
        "size": read.upper("size"),
        "catalog_price": read.price("catalog_price"),
        "cost_price": read.price("cost_price"),
        "gender": read.title("gender"),
    },
    "sales": {
        "sale_id": read.integer("sale_id"),
        "channel": read.text("channel"),
        "is_discounted": read.flag("discounted"),
        "total_amount": read.amount("total_amount"),
        "sale_date": read.date("sale_date"),
        "customer_id": read.integer("customer_id"),
        "country": read.title("country"),
    },
    "salesitems": {
        "item_id": read.integer("item_id"),
        "sale_id": read.integer("sale_id"),
        "product_id": read.integer("product_id"),
        "quantity": read.integer("quantity"),
        "original_price": read.price("original_price"),
        "unit_price": read.price("unit_price"),
        "discount_applied": read.amount("discount_applied"),
        "discount_percent": read.percent("discount_percent"),
        "is_discounted": read.flag("discounted"),
        "item_total": read.amount("item_total"),
        "sale_date": read.date("sale_date"),
        "channel": read.text("channel"),
        "channel_campaigns": read.text("channel_campaigns"),
    },
    "stock": {
        "country": read.title("country"),
        "product_id": read.integer("product_id"),
        "stock_quantity": read.integer("stock_quantity"),
    },
    "campaigns": {
        "campaign_id": read.integer("campaign_id"),
        "campaign_name": read.text("campaign_name"),
        "start_date": read.date("start_date"),
        "end_date": read.date("end_date"),
        "channel": read.text("channel"),
        "discount_type": _DISCOUNT_TYPE,
        "discount_value_raw": read.text("discount_value"),
        # discount_type determines how the value is parsed, regardless of any % sign.
        "discount_percent_value": f"if({_DISCOUNT_TYPE} = 'Percentage', {read.percent('discount_value')}, NULL)",
        "discount_amount_value": (
            f"if({_DISCOUNT_TYPE} = 'Fixed', {read.price(read.remove_percent_signs('discount_value'))}, NULL)"
        ),
    },
    "channels": {
        "channel": read.text("channel"),
        "description": read.text("description"),
    },
}

# Error messages are written to validation_errors in the order listed here.
RULES = {
    "customers": (
        Rule("invalid customer_id", "customer_id"),
        Rule("missing country", "country"),
        Rule("invalid signup_date", "signup_date"),
    ),
    "products": (
        Rule("invalid product_id", "product_id"),
        Rule("missing product_name", "product_name"),
        Rule("catalog_price <= 0", "catalog_price", "catalog_price <= 0"),
        Rule("cost_price < 0", "cost_price", "cost_price < 0"),
        Rule("cost_price > catalog_price", broken_if="cost_price > catalog_price"),
    ),
    "sales": (
        Rule("invalid sale_id", "sale_id"),
        Rule("missing channel", "channel"),
        Rule("invalid discounted", "is_discounted"),
        Rule("total_amount < 0", "total_amount", "total_amount < 0"),
        Rule("invalid sale_date", "sale_date"),
        Rule("invalid customer_id", "customer_id"),
        Rule("missing country", "country"),
    ),
    "salesitems": (
        Rule("invalid item_id", "item_id"),
        Rule("invalid sale_id", "sale_id"),
        Rule("invalid product_id", "product_id"),
        Rule("quantity <= 0", "quantity", "quantity <= 0"),
        Rule("original_price < 0", "original_price", "original_price < 0"),
        Rule("unit_price < 0", "unit_price", "unit_price < 0"),
        Rule("discount_applied < 0", "discount_applied", "discount_applied < 0"),
        Rule("invalid discount_percent", "discount_percent"),
        Rule("invalid discounted", "is_discounted"),
        Rule("item_total < 0", "item_total", "item_total < 0"),
        Rule("invalid sale_date", "sale_date"),
    ),
    "stock": (
        Rule("missing country", "country"),
        Rule("invalid product_id", "product_id"),
        Rule("stock_quantity < 0", "stock_quantity", "stock_quantity < 0"),
    ),
    "campaigns": (
        Rule("invalid campaign_id", "campaign_id"),
        Rule("missing campaign_name", "campaign_name"),
        Rule("invalid start_date", "start_date"),
        Rule("invalid end_date", "end_date"),
        Rule("start_date > end_date", broken_if="start_date > end_date"),
        Rule(
            "invalid discount_type",
            "discount_type",
            "discount_type NOT IN ('Percentage', 'Fixed')",
        ),
        Rule(
            "invalid discount_value",
            "discount_value_raw",
            f"NOT {_HAS_DISCOUNT_NUMBER}",
        ),
    ),
    "channels": (Rule("missing channel", "channel"),),
}


def stage(feed: str, raw: DataFrame) -> DataFrame:
    """Cast and validate a raw feed (batch or streaming). Invalid rows are flagged and kept; duplicates are not dropped."""
    columns = {
        "row_id": "row_id",
        **COLUMNS[feed],
        **{column: column for column in LINEAGE_COLUMNS},
    }
    return cast_and_validate(raw, columns, RULES[feed])


def stage_all(raw: Tables) -> Tables:
    """Return a lazy mapping from feed name to staged DataFrame for every raw table.

    Filters on staged rows are not pushed down past the parsing step; to skip entire loads, filter ``raw``.
    """
    return LazyTables(raw, lambda feed: stage(feed, raw[feed]))
