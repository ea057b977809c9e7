"""Shared inputs for plans: staging tables, the dimensional model and a temporary lake."""

from collections import ChainMap
from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.jobs import build
from tillhouse.sources.feeds import Tables, read_raw
from tillhouse.sources.lake import Lake
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.model import StagedModel
from tillhouse.warehouse.staging import stage_all

# Default ``run_date`` for all plans. Unlike jobs, plans never take it from the system clock, so
# the same input always gives the same result.
RUN_DATE = date(2025, 1, 1)


def staged(spark: SparkSession, raw_dir: str) -> Tables:
    """Read the raw tables, casting and validating them on the fly."""
    return stage_all(read_raw(spark, raw_dir))


def model(
    spark: SparkSession, raw_dir: str, parsed_once: Sequence[str] = ()
) -> StagedModel:
    """Return a model that computes facts and dimensions on the fly.

    Feeds in ``parsed_once`` are materialized, which avoids reparsing them when a report reads them repeatedly.
    """
    raw = read_raw(spark, raw_dir)
    staging = stage_all(raw)
    materialized = dict(
        zip(
            parsed_once,
            run_concurrently(
                partial(materialize, staging[feed]) for feed in parsed_once
            ),
        )
    )
    return StagedModel(ChainMap(materialized, staging), raw)


def build_temporary_lake(
    spark: SparkSession, raw_dir: str, run_date: date = RUN_DATE
) -> Lake:
    """Create a temporary lake and build its staging and warehouse layers."""
    lake = Lake.temporary(spark, raw_dir)
    build.build_staging(lake)
    build.build_warehouse(lake, run_date)
    return lake
