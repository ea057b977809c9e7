"""Test warehouse business rules on small synthetic datasets with results that can be verified by hand."""

from datetime import date
from decimal import Decimal

from tests.support import PLANS, collect_sorted_rows
from tillhouse.operators.inference import with_inferred_types
from tillhouse.sources.feeds import FEEDS, read_raw
from tillhouse.warehouse.staging import RULES, stage_all


def test_blank_row_fails_all_rules_except_cross_field_checks(spark, shop, tmp_path):
    for name, feed in FEEDS.items():
        shop.add(name).add(name, **dict.fromkeys(feed.fields, " "))
    staging = stage_all(read_raw(spark, shop.write(tmp_path)))
    assert sum(map(len, RULES.values())) == 37
    for feed, rules in RULES.items():
        messages = "; ".join(
            rule.message for rule in rules if " > " not in rule.message
        )
        assert collect_sorted_rows(staging[feed], "is_valid", "validation_errors") == [
            (False, messages),
            (True, ""),
        ]


def test_prices_are_rounded_before_validation(spark, shop, tmp_path):
    shop.add("products", catalog_price="0.004", cost_price="-0.004").add(
        "products", cost_price="10.004"
    )
    shop.add("products", cost_price="10.005")
    errors = collect_sorted_rows(
        PLANS["stg_products"](spark, shop.write(tmp_path)),
        "row_id",
        "validation_errors",
    )
    assert [error for _, error in errors] == [
        "catalog_price <= 0",
        "",
        "cost_price > catalog_price",
    ]


def test_discount_type_takes_precedence_over_percent_sign(spark, shop, tmp_path):
    shop.add("campaigns", discount_type="fixed", discount_value="10%").add(
        "campaigns", discount_value="7.5"
    )
    staged_df = PLANS["stg_campaigns"](spark, shop.write(tmp_path))
    actual = collect_sorted_rows(
        staged_df, "discount_percent_value", "discount_amount_value"
    )
    assert actual == [(None, Decimal(10)), (Decimal("0.075"), None)]


def test_attribution_selects_earliest_matching_campaign_active_on_sale_date(
    spark, shop, tmp_path
):
    shop.add(
        "campaigns",
        campaign_id=9,
        channel="Été",
        start_date="2024-12-30",
        end_date="2025-01-02",
    )
    open_ended = {"start_date": "2024-12-01", "end_date": "2261-12-31"}
    shop.add("campaigns", campaign_id=2, campaign_name="été", channel="", **open_ended)
    expected = {
        "2024-11-30": None,
        "2024-12-29": 2,
        "2024-12-30": 9,
        "2025-01-02": 9,
        "2025-01-03": 2,
        "2261-12-31": 2,
    }
    for n, day in enumerate(expected):
        shop.add("salesitems", item_id=n, sale_date=day, channel_campaigns=" ÉTÉ")
    shop.add("salesitems", item_id=6, sale_date="2024-12-30", channel_campaigns="")
    actual = collect_sorted_rows(
        PLANS["attribute_campaign"](spark, shop.write(tmp_path)),
        "item_id",
        "campaign_id",
    )
    assert actual == list(enumerate([*expected.values(), None]))


def test_duplicate_headers_fan_out_and_lines_without_channel_are_dropped(
    spark, shop, tmp_path
):
    shop.add("customers").add("products").add("sales", copies=2)
    shop.add("salesitems", quantity=3, item_total=27).add(
        "salesitems", item_id=2, channel=""
    )
    raw_dir = shop.write(tmp_path)
    amount_cols = ("gross_amount", "discount_amount", "cost_amount", "gross_profit")
    assert (
        collect_sorted_rows(
            PLANS["fact_sales"](spark, raw_dir), "item_id", *amount_cols
        )
        == [(1, 30, 3, 12, 15)] * 2
    )
    assert collect_sorted_rows(
        PLANS["fact_order"](spark, raw_dir), "line_item_count"
    ) == [(2,), (2,)]


def test_year_end_dates_can_fall_in_iso_week_one(spark, shop, tmp_path):
    shop.add("customers", customer_id="x", signup_date="2024-12-30")
    dim_date_df = PLANS["dim_date"](spark, shop.write(tmp_path))
    actual = collect_sorted_rows(
        dim_date_df, "full_date", "day_of_week", "week_of_year", "year_number"
    )
    assert actual == [
        (date(2024, 12, 30), 1, 1, 2024),
        (date(2024, 12, 31), 2, 1, 2024),
        (date(2025, 1, 1), 3, 1, 2025),
    ]


def test_inventory_uses_latest_snapshot_with_valid_stock_records(spark, shop, tmp_path):
    shop.add("products").add("stock", at="2024-03-31", stock_quantity=1).add(
        "stock", at="2024-06-30", stock_quantity=2
    )
    shop.add("stock", at="2024-09-30", product_id=404).add(
        "stock", at="2024-12-31", stock_quantity=-1
    )
    assert collect_sorted_rows(
        PLANS["inventory_breakdown"](spark, shop.write(tmp_path)), "total_stock"
    ) == [(2,), (2,)]


def test_inferred_types_fit_every_value(spark, shop, tmp_path):
    shop.add("stock", product_id=" 7", stock_quantity="2.5").add(
        "stock", country="N/A", product_id="NULL"
    )
    typed_df = with_inferred_types(
        read_raw(spark, shop.write(tmp_path))["stock"].select(*FEEDS["stock"].fields)
    )
    assert [dtype for _, dtype in typed_df.dtypes] == ["string", "bigint", "double"]
    assert collect_sorted_rows(typed_df) == [(None, None, 5), ("Belmora", 7, 2.5)]


def test_plan_mart_is_immediately_queryable_and_refreshed_on_rerun(
    spark, shop, tmp_path
):
    shop.add("customers").add("products").add("sales")
    for n_lines in (1, 2):
        PLANS["daily_demand"](spark, shop.add("salesitems").write(tmp_path))
        assert collect_sorted_rows(
            spark.sql("SELECT daily_line_items FROM mart.daily_demand")
        ) == [(n_lines,)]
