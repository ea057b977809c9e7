"""Test that duplicate key detection is exact and avoids shuffling every unique key."""

import pytest

from tests.support import assert_same_rows, logged_events, collect_sorted_rows
from tillhouse.operators import findings
from tillhouse.quality import audit
from tillhouse.sources.feeds import KEYED_FEEDS

# Synthetic keys: duplicate pairs, a block with a triple and a quadruple, one number in several formats, and edge cases.
KEYS = [
    *map(str, range(300)),
    "5",
    "63",
    "70",
    "70",
    *["71"] * 3,
    "130",
    "130",
    "0200",
    "200.0",
    " 200",
    "200\n",
]
KEYS += ["", None, "x", "-1", str(2**63 - 1), str(2**63)] * 2


@pytest.mark.parametrize("room", [100, 0])
def test_duplicate_key_detection_matches_full_count(spark, monkeypatch, room):
    monkeypatch.setattr(findings, "MAX_SUSPECT_BLOCKS", room)
    df = spark.createDataFrame(list(enumerate(KEYS)), "row_id BIGINT, key STRING")
    tables = [(df, ["key"]), (df, ["key", "string(row_id % 2)"])]
    duplicates_df = findings.count_rows_per_key(tables, repeated_only=True)
    assert_same_rows(
        duplicates_df.collect(),
        findings.count_rows_per_key(tables).filter("n > 1").collect(),
    )


def test_audit_does_not_shuffle_unique_keys(spark, tmp_path):
    keys_df = spark.range(0, 6_401, 1, 2).selectExpr(
        "id AS row_id", "string(id % 6400) AS key"
    )
    raw = {
        feed.name: keys_df.selectExpr(
            "row_id", *(f"key AS {field}" for field in feed.key)
        )
        for feed in KEYED_FEEDS
    }
    with logged_events(spark, tmp_path) as events:
        audit_df = audit.duplicate_keys(raw | {"stock": raw["stock"].limit(0)})
        assert collect_sorted_rows(audit_df, "issue_count", "sample_values") == [
            (0, ""),
            *[(2, "0")] * 5,
        ]
    task_metrics = (
        event["Task Metrics"] for event in events if "Task Metrics" in event
    )
    assert (
        sum(
            metrics["Shuffle Write Metrics"]["Shuffle Records Written"]
            for metrics in task_metrics
        )
        < 1_000
    )
