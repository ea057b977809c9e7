"""Audit, validation, profiling and quarantine jobs that write their results to the lake."""

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.clock import to_naive_utc
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.columns import named_columns
from tillhouse.jobs.build import read_warehouse
from tillhouse.operators.sets import union_all
from tillhouse.operators.validation import filter_valid_rows
from tillhouse.quality import audit, checks, profiles, reconciliation
from tillhouse.quality.quarantine import rejected_rows
from tillhouse.sources.feeds import FEEDS, Tables
from tillhouse.sources.lake import PROFILES, REPORTS, STAGING, Lake, RowSource
from tillhouse.sources.scratch import materialize, released_afterwards
from tillhouse.warehouse.attribution import find_attribution_conflicts
from tillhouse.warehouse.dimensions import members
from tillhouse.warehouse.staging import stage_all

ISSUES_TABLE = "data_quality_issues"


def run_audit(
    lake: Lake,
    now: datetime | None = None,
    severities: Mapping[str, str] | None = None,
    include_passed: bool = True,
) -> DataFrame:
    """Run all audit rules on the stored layers, then overwrite and return the issues table in the staging layer."""
    raw = lake.raw()
    staging = lake.staging()
    warehouse = read_warehouse(lake)
    rule_results = run_concurrently(
        [
            lambda: materialize(audit.duplicate_keys(raw)),
            lambda: materialize(audit.check_staged_values(staging)),
            lambda: materialize(audit.check_relationships(staging)),
            lambda: materialize(audit.check_facts(staging, warehouse)),
        ],
    )
    issues = audit.build_issue_table(
        union_all(rule_results), to_naive_utc(now), severities, include_passed
    )
    return lake.store(STAGING, {ISSUES_TABLE: issues})[ISSUES_TABLE]


def validate_warehouse(lake: Lake) -> Tables:
    """Write the ``release_gate`` check results for the stored layers and the ``row_counts`` of all stored tables."""
    issues = lake.read(STAGING, ISSUES_TABLE)
    reports = {
        "release_gate": partial(
            checks.release_gate, lake.staging(), read_warehouse(lake), issues
        ),
        "row_counts": partial(lake.row_counts, lake.stored_tables()),
    }
    return lake.store(REPORTS, reports)


def quarantine(lake: Lake, staging: Tables) -> DataFrame:
    """Overwrite the staging layer's quarantine table with every feed's rejected rows, and return it."""
    raw = lake.raw()
    rejected = run_concurrently(
        [partial(rejected_rows, raw, staging, feed) for feed in FEEDS]
    )
    return lake.store(STAGING, {"quarantine": union_all(rejected)})["quarantine"]


def campaign_overlaps(lake: Lake, staging: Tables) -> DataFrame:
    """Write and return the dates when campaigns overlap on a tag, and the attribution each loses to an earlier one."""
    conflicts = find_attribution_conflicts(
        filter_valid_rows(staging["salesitems"]),
        members(staging, "campaigns"),
        "row_id",
    )
    return lake.store(REPORTS, {"campaign_overlaps": conflicts})["campaign_overlaps"]


def profile_sources(lake: Lake) -> DataFrame:
    """Write all raw layer profiles, and return one row of summary metrics derived from them."""
    with released_afterwards():
        profile_tables = lake.store(PROFILES, _plan_source_profiles(lake.raw()))
    reconciliation_summary = reconciliation.reconciliation_summary(
        profile_tables["order_reconciliation"]
    )
    feed_by_metric = {
        "sales_orders": "sales",
        "sales_lines": "salesitems",
        "products": "products",
        "customers": "customers",
    }
    row_count_exprs = {
        metric: f"sum(if(table_name = '{feed}', row_count, 0))"
        for metric, feed in feed_by_metric.items()
    }
    metrics = {
        "reconciliation_rate": reconciliation_summary.select("reconciliation_rate"),
        "duplicate_key_rows": profile_tables["key_profile"].selectExpr(
            "sum(duplicate_count)"
        ),
        "relationship_issues": profile_tables["relationship_profile"].selectExpr(
            "count_if(unmatched_rows > 0)"
        ),
        "invalid_total": profile_tables["invalid_value_profile"].selectExpr(
            "sum(invalid_count)"
        ),
    }
    summary = profile_tables["source_overview"].agg(
        *named_columns(table_count="count(*)", **row_count_exprs)
    )
    derived_tables = {
        "headline": summary.withColumns(
            {name: metric.scalar() for name, metric in metrics.items()}
        ),
        "reconciliation_summary": reconciliation_summary,
        "largest_mismatches": reconciliation.largest_mismatches(
            profile_tables["order_reconciliation"]
        ),
        "missing_matrix": profiles.missing_matrix(profile_tables["missing_profile"]),
    }
    return lake.store(PROFILES, derived_tables)["headline"]


def _plan_source_profiles(raw: Tables) -> dict[str, RowSource]:
    """Return a builder for each profile, materializing the parsed feeds and shared intermediates once."""
    staging = dict(
        zip(
            raw,
            run_concurrently(
                partial(materialize, df) for df in stage_all(raw).values()
            ),
        )
    )
    link_counts, line_measures = run_concurrently(
        [
            lambda: materialize(profiles.count_feed_links(staging)),
            lambda: materialize(profiles.compute_line_measures(staging)),
        ]
    )
    return {
        "outlier_profile": partial(profiles.outlier_profile, staging, line_measures),
        "invalid_value_profile": partial(
            profiles.invalid_value_profile, staging, link_counts
        ),
        "relationship_profile": partial(
            profiles.relationship_profile, staging, link_counts
        ),
        "key_profile": partial(profiles.key_profile, staging),
        "lines_per_order": partial(profiles.lines_per_order, staging),
        "source_category_profit": partial(profiles.category_profit, line_measures),
        "order_reconciliation": partial(reconciliation.order_reconciliation, staging),
        "missing_profile": partial(profiles.missing_profile, raw),
        "source_overview": partial(profiles.source_overview, raw),
    }
