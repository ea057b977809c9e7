"""Test that builds minimize shuffled row count and width, and produce the same facts as with broadcast joins."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_same_rows, logged_events, collect_sorted_rows, settings
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.narrowing import apply_with_packed_columns
from tillhouse.plans.inputs import staged
from tillhouse.warehouse import dimensions, facts

# Auto-broadcast stays enabled, but every table exceeds the threshold.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}

# Synthetic boundary values for the column types.
SCHEMA = """wide BIGINT, full BIGINT, low BIGINT, high BIGINT, amount DECIMAL(14, 2), share DECIMAL(9, 4),
    day DATE, flag BOOLEAN, absent BIGINT, note STRING"""
LEAST, MOST = -(2**63), 2**63 - 1
ROWS = [
    (
        LEAST,
        1,
        LEAST,
        MOST,
        Decimal("-999999999999.99"),
        Decimal("0.0001"),
        date(1678, 1, 1),
        True,
        None,
        "a",
    ),
    (
        MOST,
        MOST,
        LEAST + 7,
        MOST - 6,
        Decimal("999999999999.99"),
        Decimal(-1),
        date(2261, 12, 31),
        False,
        None,
        "",
    ),
    (None,) * 10,
]


@pytest.mark.parametrize("values", [ROWS, []], ids=["extremes", "no rows"])
def test_column_packing_round_trip_preserves_rows(spark, values):
    df = spark.createDataFrame(values, SCHEMA)
    shuffled_columns = []

    def shuffle(packed_df):
        shuffled_columns.extend(packed_df.columns)
        return packed_df.repartition(2)

    restored_df = apply_with_packed_columns(df, df, shuffle)
    assert len(shuffled_columns) <= 5
    assert sorted(restored_df.dtypes) == sorted(df.dtypes)
    assert_same_rows(restored_df.select(*df.columns).collect(), values)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_block_join_matches_standard_join(spark, as_if_large, how):
    left_df = spark.createDataFrame(
        list(enumerate([*range(-70, 200), *[5, None] * 20])), "line INT, id BIGINT"
    )
    right_df = spark.createDataFrame(
        list(enumerate([*range(-90, 150, 3), *[5, 7, None] * 9])),
        "header INT, id BIGINT",
    )
    joined_df = skew_aware_join(
        left_df,
        right_df,
        "id",
        how,
        right_keys=right_df if how == "inner" else None,
        by_block=True,
    )
    assert_same_rows(joined_df.collect(), left_df.join(right_df, "id", how).collect())


def test_block_join_colocates_adjacent_keys_with_one_shuffle_per_side(
    spark, as_if_large, capsys
):
    joined_df = skew_aware_join(
        spark.range(640), spark.range(1_280), "id", by_block=True
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 2
    block_partitions = set(
        collect_sorted_rows(joined_df.selectExpr("id DIV 64", "spark_partition_id()"))
    )
    assert (
        len(block_partitions) == 10
        and len({partition_id for _, partition_id in block_partitions}) > 1
    )


def test_fact_build_packs_line_items_and_avoids_shuffles_on_dimension_keys(
    spark, shop, tmp_path
):
    shop.add("campaigns").add("channels").add("products").add("stock").add(
        "stock", product_id=9
    )
    shop.add("customers").add("customers", customer_id=2)
    shop.add("sales").add("sales", customer_id=2).add("sales", sale_id=70).add(
        "sales", sale_id=71, customer_id=9
    )
    for item_id, sale_id in enumerate((1, 70, 70, 71, 72), 1):
        shop.add(
            "salesitems",
            item_id=item_id,
            sale_id=sale_id,
            quantity=item_id,
            item_total=f"{item_id}.05",
        )
    staging = staged(spark, shop.write(tmp_path / "raw"))
    dimension_names = ("customers", "products", "channels", "campaigns", "countries")
    customers, products, channels, campaigns, countries = (
        dimensions.build_keyed_dimensions(staging, *dimension_names)
    )

    def build_fact_rows():
        orders_df = facts.fact_order(staging, customers, channels)
        sales_df = facts.fact_sales(
            staging, customers, products, channels, campaigns, orders=orders_df
        )
        inventory_df = facts.fact_inventory(staging, products, countries)
        return [
            collect_sorted_rows(fact_df, *fact_df.columns[1:])
            for fact_df in (orders_df, sales_df, inventory_df)
        ]

    with settings(spark, NO_BROADCAST_CONF), logged_events(spark, tmp_path) as events:
        no_broadcast_rows = build_fact_rows()
    assert (
        list(map(len, no_broadcast_rows)) == [3, 4, 1]
        and no_broadcast_rows == build_fact_rows()
    )
    plans = [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]
    shuffles = [
        node for plan in plans for node in plan.split("\n\n") if ") Exchange\n" in node
    ]
    assert not any(
        f"hashpartitioning({key}" in node
        for node in shuffles
        for key in ("customer_id", "product_id")
    )
    (line_item_shuffle,) = (
        node for node in shuffles if "_task" in node and "campaign_key" in node
    )
    assert "Input [5]" in line_item_shuffle
