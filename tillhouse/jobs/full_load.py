"""The end-to-end load: CSV files to raw, staging, warehouse, demand mart and audit."""

import hashlib
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse import __version__
from tillhouse.clock import to_naive_utc
from tillhouse.jobs import build
from tillhouse.jobs.load import load_raw
from tillhouse.jobs.quality import ISSUES_TABLE, run_audit
from tillhouse.quality.audit import sort_by_status
from tillhouse.reports.sales import order_kpis
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.lake import MART, RAW, STAGING, WAREHOUSE, Lake
from tillhouse.warehouse.dimensions import DEFAULT_REGION

LOADED_TABLES = (
    *((RAW, feed) for feed in FEEDS),
    *((STAGING, f"stg_{feed}") for feed in FEEDS),
    (STAGING, ISSUES_TABLE),
    *((WAREHOUSE, table) for table in (*build.DIMENSIONS, *build.FACTS)),
    (MART, "daily_demand"),
)

MAX_REPORTED_RULES = 25


class LoadReport(NamedTuple):
    """Summary of a completed load. ``first_rules`` is None if the audit was skipped."""

    row_counts: DataFrame
    order_kpis: DataFrame
    first_rules: DataFrame | None


def run_full_load(
    lake: Lake,
    source_dir: str | None = None,
    *,
    skip_raw: bool = False,
    skip_audit: bool = False,
    now: datetime | None = None,
    region: str = DEFAULT_REGION,
) -> LoadReport:
    """Run each stage on the previous stage's stored output. Errors abort the run; audit findings do not.

    Tables are tagged with a digest of their inputs. To resume an interrupted run, call this
    again with ``skip_raw``: tables already built from the same raw layer are reused.
    """
    now = to_naive_utc(now)
    if not skip_raw:
        if source_dir is None:
            raise ValueError("Name the folder of the CSV files, or skip the raw load.")
        load_raw(lake, source_dir, now=now)

    staging_digest = _digest(__version__, lake.raw_signature())
    warehouse_digest = _digest(staging_digest, now.date(), region)
    build.build_staging(lake, staging_digest)
    build.build_warehouse(lake, now.date(), region, warehouse_digest)
    model = build.read_star_model(lake)
    build.build_marts(lake, model, ["daily_demand"], warehouse_digest)
    audit_results = (
        None
        if skip_audit
        else sort_by_status(run_audit(lake, now)).limit(MAX_REPORTED_RULES)
    )
    return LoadReport(lake.row_counts(LOADED_TABLES), order_kpis(model), audit_results)


def _digest(*inputs: object) -> str:
    return hashlib.sha256(repr(inputs).encode()).hexdigest()[:16]
