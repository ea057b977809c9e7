"""Check that block array joins look up a large dimension's keys and prices without shuffling the fact table.

The results must match a regular inner join.
"""

from decimal import Decimal

import pytest

from tests.support import (
    PLANS,
    assert_same_rows,
    logged_events,
    collect_sorted_rows,
    settings,
)
from tillhouse.operators import packing

# Broadcast joins are enabled, but every table exceeds the auto-broadcast threshold.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1"}

# Synthetic dimension rows with IDs at block boundaries and at the limits of the BIGINT range.
IDS = (2**63 - 1, 64, 63, 5, 0, -1, -64, -(2**63))
MEMBERS = [
    (member_id, key, Decimal(key) * Decimal("0.29"))
    for key, member_id in enumerate(IDS)
]


@pytest.mark.parametrize(
    ("more", "room", "is_packed"),
    [
        (
            [
                (7, None, None),
                (None, 9, Decimal(1)),
                (8, 2**31 - 1, Decimal("-21474836.48")),
            ],
            1 << 20,
            True,
        ),
        ([(5, 9, Decimal(1))], 1 << 20, False),
        ([(7, 2**31, Decimal(1))], 1 << 20, False),
        ([(7, 9, Decimal("21474836.48"))], 1 << 20, False),
        ([], 100, False),
    ],
    ids=["nulls and extremes", "repeated id", "large key", "large price", "no room"],
)
def test_block_array_join_matches_inner_join(
    spark, monkeypatch, capsys, more, room, is_packed
):
    monkeypatch.setattr(packing, "MAX_PACKED_BYTES", room)
    dim_df = spark.createDataFrame(
        [*MEMBERS, *more], "id BIGINT, key BIGINT, price DECIMAL(12, 2)"
    )
    fact_df = spark.createDataFrame(
        list(enumerate([*IDS, 5, 6, 7, 8, 2**63 - 2, 999, None])), "line INT, id BIGINT"
    )
    with settings(spark, NO_BROADCAST_CONF):
        joined_df = packing.block_array_join(fact_df, dim_df, "id")
        expected_df = fact_df.join(dim_df, "id")
        joined_df.explain()
        assert ("BroadcastHashJoin" in capsys.readouterr().out) == is_packed
        assert joined_df.dtypes == expected_df.dtypes
        assert_same_rows(joined_df.collect(), expected_df.collect())


def test_product_lookup_does_not_shuffle_sales_lines(spark, shop, tmp_path):
    shop.add("customers").add("campaigns").add("channels").add("stock").add("sales")
    shop.add("products", product_id=9, cost_price="0.00").add(
        "products", product_id=2, cost_price="4.35"
    )
    for product_id in (1, 2, 9, 700):
        shop.add("salesitems", item_id=product_id, product_id=product_id, quantity=2)
    with settings(spark, NO_BROADCAST_CONF), logged_events(spark, tmp_path) as events:
        fact_df = PLANS["fact_sales"](spark, shop.write(tmp_path / "raw"))
    assert collect_sorted_rows(fact_df, "item_id", "product_key", "cost_amount") == [
        (2, 2, Decimal("8.70")),
        (9, 1, 0),
    ]
    plans = [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]
    (join_plan,) = (plan for plan in plans if "Left keys [1]: [sale_id" in plan)
    assert "hashpartitioning(product_id" not in join_plan
