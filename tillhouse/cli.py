"""Command-line interface with one subcommand per job, each run against the lake given by ``--lake``."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse.customers import value
from tillhouse.customers.churn import CHURN_DAYS
from tillhouse.jobs import analysis, build, demand, full_load, incremental, quality
from tillhouse.jobs.load import load_raw, read_typed_feeds
from tillhouse.operators.inference import describe_types
from tillhouse.quality import audit, checks
from tillhouse.reports import baskets, forecast, inventory, sales
from tillhouse.reports.kpis import KPIS, compute_kpis
from tillhouse.reports.significance import MAIN_CHANNELS
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.lake import MART, RAW, REPORTS, WAREHOUSE, Lake
from tillhouse.streaming import lines, orders, stock
from tillhouse.streaming.runner import LandingZone
from tillhouse.warehouse.dimensions import DEFAULT_REGION
from tillhouse.warehouse.history import CUSTOMER_HISTORY, PRODUCT_HISTORY
from tillhouse.warehouse.model import StarModel

Command = Callable[..., int | None]
Option = tuple[str, dict]

# Standalone warehouse reports that are not part of a larger job.
SINGLE_REPORTS = {
    "order_kpis": sales.order_kpis,
    "warehouse_kpis": sales.warehouse_kpis,
    "monthly_channel_sales": sales.monthly_channel_sales,
    "monthly_category_country": sales.monthly_category_country,
    "campaign_summary": sales.campaign_summary,
    "top_customers_monthly": sales.top_customers_monthly,
    "order_value_spread": sales.order_value_spread,
    "approx_distinct_kpis": sales.approx_distinct_kpis,
    "describe_stock": inventory.describe_stock,
    "drill_across": inventory.drill_across,
    "stock_shortfall": inventory.stock_shortfall,
    "recommend_cross_sell": baskets.cross_sell,
    "sales_wide": StarModel.sales_wide,
    "inventory_wide": StarModel.inventory_wide,
}

STREAMS = {
    "stage-lines": lines.stage_lines,
    "daily-demand": lines.maintain_daily_demand,
    "order-status": orders.reconcile_orders,
    "low-stock": stock.watch_low_stock,
}

MAX_DISPLAY_ROWS = 120

_COMMANDS: dict[str, tuple[Command, Sequence[Option]]] = {}

_UNTIL_OPTION = (
    "--until",
    {
        "type": datetime.fromisoformat,
        "help": "take only the loads before this UTC time",
    },
)
_RUN_DATE_OPTION = (
    "--run-date",
    {"type": date.fromisoformat, "help": "today unless given"},
)
_REGION_OPTION = ("--region", {"default": DEFAULT_REGION})


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail warehouse on Spark."
    )
    parser.add_argument(
        "--lake", required=True, help="the folder that holds the stored layers"
    )
    parser.add_argument(
        "--raw-dir",
        help="a folder of raw_<feed>.parquet tables to use as the raw layer",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for flag, option_kwargs in options:
            subparser.add_argument(flag, **option_kwargs)
    args = vars(parser.parse_args(argv))

    spark = (
        SparkSession.builder.appName("tillhouse")
        .config("spark.ui.enabled", "false")
        .getOrCreate()
    )
    lake = Lake(spark, args.pop("lake"), args.pop("raw_dir"))
    return args.pop("command")(lake, **args) or 0


def _command(name: str, *options: Option) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = (command, options)
        return command

    return register


def _show_reports(*reports: DataFrame | None) -> None:
    for report in reports:
        if report is not None:
            report.show(MAX_DISPLAY_ROWS, truncate=80)


@_command(
    "run",
    ("--source", {"help": "the folder of the CSV files"}),
    (
        "--skip-raw",
        {
            "action": "store_true",
            "help": "start from the stored raw layer, keeping finished tables",
        },
    ),
    ("--skip-audit", {"action": "store_true"}),
    _REGION_OPTION,
)
def _run(
    lake: Lake, source: str | None, skip_raw: bool, skip_audit: bool, region: str
) -> None:
    """Run the full pipeline: raw load, staging, warehouse, demand mart and audit."""
    _show_reports(
        *full_load.run_full_load(
            lake, source, skip_raw=skip_raw, skip_audit=skip_audit, region=region
        )
    )


@_command(
    "load",
    ("source", {}),
    ("--append", {"action": "store_true", "help": "keep the earlier batches"}),
    (
        "--split-files",
        {
            "action": "store_true",
            "help": "read large files in parallel; no field may span lines",
        },
    ),
)
def _load(lake: Lake, source: str, append: bool, split_files: bool) -> None:
    """Load a folder of CSV files into the raw layer."""
    print(f"Loaded batch {load_raw(lake, source, append, split_files=split_files)}")
    _show_reports(lake.row_counts((RAW, feed) for feed in FEEDS))


@_command(
    "inspect",
    ("source", {}),
    ("--only", {"nargs": "+", "choices": FEEDS, "default": tuple(FEEDS)}),
)
def _inspect(lake: Lake, source: str, only: Sequence[str]) -> None:
    """Show the inferred types and value ranges for a folder of CSV files without loading it."""
    feeds = read_typed_feeds(lake.spark, source)
    _show_reports(
        *(
            describe_types(feeds[feed]).selectExpr(f"'{feed}' AS table_name", "*")
            for feed in only
        )
    )


@_command("stage")
def _build_staging(lake: Lake) -> None:
    """Build the staging layer by casting and validating the raw data."""
    _show_reports(
        checks.summarize_staging_errors(build.build_staging(lake)).orderBy(
            "table_name", "validation_errors"
        )
    )


@_command("warehouse", _RUN_DATE_OPTION, _REGION_OPTION)
def _build_warehouse(lake: Lake, run_date: date | None, region: str) -> None:
    """Build the dimension and fact tables from the staging layer."""
    _show_reports(
        checks.compute_control_totals(build.build_warehouse(lake, run_date, region))
    )


@_command(
    "marts",
    ("--only", {"nargs": "+", "choices": build.MARTS, "default": tuple(build.MARTS)}),
)
def _build_marts(lake: Lake, only: Sequence[str]) -> None:
    """Build and publish the data marts."""
    _show_reports(
        lake.row_counts(
            (MART, name)
            for name in build.build_marts(lake, build.read_star_model(lake), only)
        )
    )


@_command("fill-unknown")
def _fill_unknown(lake: Lake) -> None:
    """Write product and customer dimensions with missing attributes filled as Unknown."""
    _show_reports(
        lake.row_counts(
            (WAREHOUSE, name)
            for name in build.build_filled_dimensions(lake, lake.staging())
        )
    )


@_command(
    "audit",
    (
        "--only-issues",
        {"action": "store_true", "help": "leave passing rules out of the issue table"},
    ),
    (
        "--critical",
        {
            "nargs": "+",
            "default": (),
            "metavar": "RULE",
            "help": "rules that fail rather than warn",
        },
    ),
)
def _audit(lake: Lake, only_issues: bool, critical: Sequence[str]) -> None:
    """Run the data quality rules and write the issue table."""
    issues_df = quality.run_audit(
        lake,
        severities=dict.fromkeys(critical, "Critical"),
        include_passed=not only_issues,
    )
    _show_reports(audit.summarize_issues(issues_df), audit.get_open_issues(issues_df))


@_command("validate")
def _validate(lake: Lake) -> int:
    """Run the release gate checks and exit with status 1 on failure."""
    reports = quality.validate_warehouse(lake)
    _show_reports(*reports.values())
    return int(
        reports["release_gate"].filter("check_name = 'release'").first().status
        != "PASS"
    )


@_command("check")
def _check(lake: Lake) -> None:
    """Check table grain, star join fan-out and campaign attribution."""
    _show_reports(
        checks.check_grain_and_fanout(build.read_warehouse(lake)),
        sales.campaign_coverage(build.read_star_model(lake)),
    )


@_command("campaign-overlaps")
def _find_campaign_overlaps(lake: Lake) -> None:
    """Write the dates on which campaigns with the same tag overlap."""
    _show_reports(quality.campaign_overlaps(lake, lake.staging()))


@_command("quarantine")
def _quarantine(lake: Lake) -> None:
    """Quarantine invalid and orphaned rows with their rejection reasons."""
    _show_reports(
        quality.quarantine(lake, lake.staging())
        .groupBy("table_name", "kind")
        .count()
        .orderBy("table_name", "kind")
    )


@_command("profile")
def _profile(lake: Lake) -> None:
    """Profile the source data and write the results."""
    _show_reports(quality.profile_sources(lake))


@_command(
    "analyze",
    (
        "--channels",
        {"nargs": 2, "default": MAIN_CHANNELS, "help": "the two channels to compare"},
    ),
)
def _analyze(lake: Lake, channels: tuple[str, str]) -> None:
    """Write the sales, product, stock and statistical significance reports."""
    _show_reports(analysis.analyze_sales(lake, build.read_star_model(lake), channels))


@_command("report", ("name", {"choices": SINGLE_REPORTS}))
def _report(lake: Lake, name: str) -> None:
    """Write and show a single report."""
    _show_reports(
        lake.store(REPORTS, {name: SINGLE_REPORTS[name](build.read_star_model(lake))})[
            name
        ]
    )


@_command(
    "kpis",
    ("--by", {"nargs": "*", "default": ("country",), "metavar": "DIMENSION"}),
    ("--only", {"nargs": "+", "choices": KPIS, "default": tuple(KPIS)}),
)
def _show_kpis(lake: Lake, by: Sequence[str], only: Sequence[str]) -> None:
    """Show dashboard KPIs grouped by the given dimensions."""
    _show_reports(compute_kpis(build.read_star_model(lake), by, only))


@_command("customers")
def _describe_customers(lake: Lake) -> None:
    """Write the customer features and their distributions."""
    _show_reports(
        analysis.describe_customers(lake, build.read_star_model(lake))[
            "feature_distributions"
        ]
    )


@_command("segment")
def _segment(lake: Lake) -> None:
    """Cluster the buyers and write their segments."""
    reports = analysis.segment_customers(lake, build.read_star_model(lake))
    _show_reports(
        *(
            reports[name]
            for name in (
                "cluster_counts",
                "cluster_finalists",
                "segment_profile",
                "segment_spend_test",
            )
        )
    )


@_command(
    "churn",
    ("--churn-days", {"type": int, "default": CHURN_DAYS}),
    ("--folds", {"type": int, "help": "also cross-validate over this many folds"}),
)
def _score_churn(lake: Lake, churn_days: int, folds: int | None) -> None:
    """Fit the churn model and write each buyer's score."""
    reports = analysis.score_churn(lake, build.read_star_model(lake), churn_days, folds)
    _show_reports(
        *(report for name, report in reports.items() if name != "churn_scores")
    )


@_command(
    "value",
    ("--horizon", {"type": int, "default": value.HORIZON_DAYS, "help": "in days"}),
)
def _predict_spend(lake: Lake, horizon: int) -> None:
    """Write each buyer's predicted spend over the forecast horizon."""
    _show_reports(
        analysis.predict_customer_value(lake, build.read_star_model(lake), horizon)[
            "customer_value_errors"
        ]
    )


@_command(
    "forecast",
    _RUN_DATE_OPTION,
    ("--horizon", {"type": int, "default": forecast.HORIZON_DAYS, "help": "in days"}),
)
def _forecast(lake: Lake, run_date: date | None, horizon: int) -> None:
    """Write a forecast and backtest based on the demand mart."""
    _show_reports(
        analysis.forecast_demand(lake, run_date, horizon)["demand_forecast_errors"]
    )


@_command("merge-orders", _UNTIL_OPTION)
def _merge_orders(lake: Lake, until: datetime | None) -> None:
    """Upsert unprocessed batches into the current orders and order lines."""
    incremental.merge_order_batches(lake, until)


@_command("history", _UNTIL_OPTION)
def _merge_history(lake: Lake, until: datetime | None) -> None:
    """Merge new loads into the customer and product history tables."""
    for history in (CUSTOMER_HISTORY, PRODUCT_HISTORY):
        incremental.merge_history(lake, history, until)


@_command("refresh-demand", _UNTIL_OPTION)
def _refresh_demand(lake: Lake, until: datetime | None) -> None:
    """Refresh the incremental demand mart for orders affected by new loads."""
    demand.refresh_daily_demand(lake, until)


@_command(
    "stream",
    ("job", {"choices": STREAMS}),
    (
        "--interval",
        {"help": "keep running, with a batch this often, such as '5 minutes'"},
    ),
    ("--files-per-batch", {"type": int}),
)
def _stream(
    lake: Lake, job: str, interval: str | None, files_per_batch: int | None
) -> None:
    """Run a streaming job on the files that land in --raw-dir."""
    if not lake.raw_dir:
        raise SystemExit("A stream needs --raw-dir.")
    STREAMS[job](
        lake, LandingZone(lake.raw_dir, files_per_batch, interval)
    ).awaitTermination()


@_command("tables")
def _list_tables(lake: Lake) -> None:
    """List the stored tables with their row counts."""
    _show_reports(lake.row_counts(lake.stored_tables()))


@_command("columns", ("layer", {}))
def _list_columns(lake: Lake, layer: str) -> None:
    """List a layer's tables with their columns and types."""
    for row in lake.columns().collect():
        if row.layer_name == layer:
            print(f"{layer}.{row.table_name}", row.column_name, row.data_type, sep="\t")


@_command("compact", ("layer", {}), ("name", {}))
def _compact(lake: Lake, layer: str, name: str) -> None:
    """Compact an appended or streamed table into a single write. Stop the table's writer first."""
    lake.compact(layer, name)


@_command("obsolete")
def _list_obsolete_folders(lake: Lake) -> None:
    """List the folders of superseded or abandoned writes, oldest first, for a retention job to remove."""
    for layer, name in lake.stored_tables():
        for folder in lake.table(layer, name).obsolete_folders():
            print(folder)


@_command("sql", ("statement", {}))
def _run_sql(lake: Lake, statement: str) -> None:
    """Run a Spark SQL statement. Reference stored tables as layer.table, e.g. dwh.fact_sales."""
    _show_reports(lake.sql(statement))
