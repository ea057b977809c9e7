"""Test that orphan detection is exact and avoids shuffling every matched foreign key."""

import pytest

from tests.support import assert_same_rows, logged_events, collect_sorted_rows
from tillhouse.operators import findings
from tillhouse.quality import audit

# Synthetic IDs at block boundaries and at the limits of the 64-bit range.
CHILD_KEYS = [None, None, -(2**63), -65, -1, 0, 5, 5, 6, 6, 63, 64, 500, 2**63 - 1]
PARENT_KEYS = [None, -64, -1, 5, 5, 64, 900, 2**63 - 2]


@pytest.mark.parametrize("room", [100, 0])
def test_orphan_detection_matches_full_count(spark, monkeypatch, room):
    monkeypatch.setattr(findings, "MAX_SUSPECT_BLOCKS", room)
    child_df, parent_df = (
        spark.createDataFrame(list(enumerate(ids)), "row_id LONG, id LONG")
        for ids in (CHILD_KEYS, PARENT_KEYS)
    )
    relationships = [
        (child_df, parent_df, "id"),
        (child_df, parent_df.limit(0), "id"),
        (child_df, child_df, "id"),
    ]
    unmatched_df = findings.count_child_rows(relationships, unmatched_only=True)
    assert_same_rows(
        unmatched_df.collect(),
        findings.count_child_rows(relationships).filter("NOT is_matched").collect(),
    )


def test_audit_does_not_shuffle_matched_keys(spark, tmp_path):
    id_exprs = [
        f"id AS {name}" for name in ("row_id", "customer_id", "sale_id", "product_id")
    ]
    df = spark.range(0, 6_400, 1, 2).selectExpr(
        *id_exprs, "1.50 AS total_amount", "1.50 AS item_total"
    )
    staging = dict.fromkeys(("sales", "salesitems", "products", "stock"), df)
    with logged_events(spark, tmp_path) as events:
        audit_df = audit.check_relationships(
            staging | {"customers": df.filter("customer_id <> 77")}
        )
        assert collect_sorted_rows(audit_df, "issue_count", "sample_values") == [
            *[(0, "")] * 4,
            (1, "77"),
        ]
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    # Reconciling totals may shuffle each order and its aggregated line total once.
    assert (
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )
        < 2.2 * 6_400
    )
