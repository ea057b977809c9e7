"""The six dimensions of the star schema."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.calendar import calendar_attributes, date_key, date_literal
from tillhouse.functions.columns import named_columns, quoted
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import add_row_numbers
from tillhouse.operators.sets import union_distinct_values, first_per_key, union_all
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.sources.feeds import FEEDS, Tables

DEFAULT_REGION = "Europe"

# Sentinel dates for validity periods with no start or no end.
OPEN_START = "DATE '1900-01-01'"
OPEN_END = "DATE '9999-12-31'"

PRODUCT_ATTRIBUTES = (
    "product_name",
    "category",
    "brand",
    "color",
    "size",
    "gender",
    "catalog_price",
    "cost_price",
)

# Defaults for missing attributes, used where a report must not drop the row.
UNKNOWN_PRODUCT = {
    "product_name": "Unknown Product",
    "category": "Unknown",
    "brand": "Unknown",
    "color": "Unknown",
    "gender": "Unisex/Unknown",
}
UNKNOWN_CUSTOMER = {"age_range": "Unknown"}

_SURROGATE_KEYS = {
    "customers": "customer_key",
    "products": "product_key",
    "campaigns": "campaign_key",
}
_CURRENT_VERSION_DEFAULTS = {
    "effective_from": OPEN_START,
    "effective_to": OPEN_END,
    "is_current": "true",
}
_DATE_COLUMNS = {
    "customers": ("signup_date",),
    "sales": ("sale_date",),
    "salesitems": ("sale_date",),
    "campaigns": ("start_date", "end_date"),
    "stock": ("date(loaded_at)",),
}


def members(staging: Tables, feed: str) -> DataFrame:
    """Deduplicate customers, products or campaigns, keeping the first valid row per natural key."""
    return first_per_key(filter_valid_rows(staging[feed]), FEEDS[feed].key)


def keyed_members(staging: Tables, feed: str) -> DataFrame:
    """Return the dimension members with surrogate keys assigned in source order."""
    members_df = members(staging, feed).drop("source_file", "loaded_at", "batch_id")
    # Dense encoding shrinks a customer to about a byte, so millions of rows would look small enough to broadcast.
    return add_row_numbers(
        members_df, _SURROGATE_KEYS[feed], ["row_id"], dense=feed != "customers"
    )


def countries(staging: Tables) -> DataFrame:
    """Return the distinct countries across customer, order and stock rows, including invalid rows."""
    return union_distinct_values(
        (staging[feed] for feed in ("customers", "sales", "stock")), "country"
    )


def dim_date(staging: Tables, run_date: date) -> DataFrame:
    """Build the date dimension, with one row per day in the range covering all staged dates and the run date."""
    dates_df = union_all(
        staging[feed].selectExpr(f"{column} AS day")
        for feed, columns in _DATE_COLUMNS.items()
        for column in columns
    )
    date_range_expr = f"sequence(least(min(day), {date_literal(run_date)}), greatest(max(day), {date_literal(run_date)}))"
    return (
        dates_df.agg(*named_columns(span=date_range_expr))
        .selectExpr("explode(span) AS full_date")
        .select(
            *named_columns(date_key=date_key("full_date")),
            "full_date",
            *named_columns(**calendar_attributes("full_date")),
        )
    )


def dim_geography(staging: Tables, region: str = DEFAULT_REGION) -> DataFrame:
    """Build the geography dimension, with surrogate keys assigned in country name order."""
    return add_row_numbers(countries(staging), "geography_key", ["country"]).select(
        "*", *named_columns(region=quoted(region))
    )


def dim_channel(staging: Tables) -> DataFrame:
    """Build the channel dimension from all feeds, keyed in name order. Campaign-only channels have type Marketing."""
    description_order_expr = "if(description IS NULL, NULL, row_id) AS described_at"
    combined_df = union_all(
        [
            staging["channels"].selectExpr(
                "channel", "true AS sells", "description", description_order_expr
            ),
            union_distinct_values(
                (staging["sales"], staging["salesitems"]), "channel"
            ).selectExpr("*", "true AS sells"),
            staging["campaigns"].selectExpr("channel", "false AS sells"),
        ]
    )
    channels_df = (
        combined_df.filter("channel IS NOT NULL")
        .groupBy(*named_columns(channel_name="channel"))
        .agg(
            *named_columns(
                channel_description="min_by(description, described_at)",
                channel_type="if(bool_or(sells), 'Sales', 'Marketing')",
            )
        )
    )
    return add_row_numbers(channels_df, "channel_key", ["channel_name"])


def build_keyed_dimensions(
    staging: Tables, *names: str, region: str = DEFAULT_REGION
) -> list[DataFrame]:
    """Concurrently build any of the keyed ``customers``, ``products``, ``campaigns``, ``channels`` and ``countries``."""
    conformed_builders = {
        "countries": partial(dim_geography, staging, region),
        "channels": partial(dim_channel, staging),
    }
    builders = [
        conformed_builders.get(name) or partial(keyed_members, staging, name)
        for name in names
    ]
    return run_concurrently(builders)


def dim_customer(customers: DataFrame, geography: DataFrame) -> DataFrame:
    """Build the customer dimension from keyed customers, looking up the geography key by country."""
    return skew_aware_join(
        customers, geography.select("country", "geography_key"), "country", "left"
    ).select(
        "customer_key",
        "customer_id",
        "geography_key",
        "age_range",
        "signup_date",
        *named_columns(
            signup_date_key=date_key("signup_date"), **_CURRENT_VERSION_DEFAULTS
        ),
    )


def dim_product(products: DataFrame) -> DataFrame:
    """Build the product dimension from keyed products, including attributes and prices."""
    return products.select(
        "product_key",
        "product_id",
        *PRODUCT_ATTRIBUTES,
        *named_columns(**_CURRENT_VERSION_DEFAULTS),
    )


def dim_campaign(campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Build the campaign dimension from keyed campaigns, looking up the channel key where there is one."""
    channel_keys_df = channels.selectExpr("channel_name AS channel", "channel_key")
    return skew_aware_join(campaigns, channel_keys_df, "channel", "left").select(
        "campaign_key",
        "campaign_id",
        "campaign_name",
        "channel_key",
        "start_date",
        "end_date",
        *named_columns(
            start_date_key=date_key("start_date"), end_date_key=date_key("end_date")
        ),
        "discount_type",
        "discount_value_raw",
        "discount_percent_value",
        "discount_amount_value",
    )


def filled_products(staging: Tables) -> DataFrame:
    """Return products with missing attributes filled as Unknown, including rows whose only error is a missing name."""
    usable_df = staging["products"].filter(
        "validation_errors IN ('', 'missing product_name')"
    )
    null_count_expr = " + ".join(f"int({column} IS NULL)" for column in UNKNOWN_PRODUCT)
    deduplicated_df = first_per_key(usable_df, ["product_id"])
    return deduplicated_df.select(
        "product_id", *PRODUCT_ATTRIBUTES, *named_columns(filled_fields=null_count_expr)
    ).fillna(UNKNOWN_PRODUCT)


def filled_customers(staging: Tables) -> DataFrame:
    """Return customers with missing age ranges filled as Unknown."""
    return (
        members(staging, "customers")
        .select(*FEEDS["customers"].fields)
        .fillna(UNKNOWN_CUSTOMER)
    )
