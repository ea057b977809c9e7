"""Test a warehouse built through the CLI and the reports that read from it."""

import pytest

from tests.awkward import make_dirty_shop
from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    collect_sorted_rows,
    build_reference_db,
)
from tillhouse import cli
from tillhouse.customers.features import customer_features
from tillhouse.jobs import build
from tillhouse.plans.inputs import model
from tillhouse.plans.statements import UNCOVERED_COLUMNS
from tillhouse.quality import audit, checks
from tillhouse.reports import inventory, sales
from tillhouse.reports.kpis import compute_kpis
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.lake import Lake


def run(lake, *args):
    return cli.main(
        [
            "--lake",
            lake.root,
            *(["--raw-dir", lake.raw_dir] if lake.raw_dir else []),
            *map(str, args),
        ]
    )


@pytest.fixture(scope="module")
def lake(spark, tmp_path_factory):
    lake = Lake(
        spark,
        tmp_path_factory.mktemp("lake"),
        make_dirty_shop().write(tmp_path_factory.mktemp("raw")),
    )
    assert run(lake, "stage") == run(lake, "warehouse", "--run-date", "2025-01-01") == 0
    return lake


@pytest.fixture(scope="module")
def stated(lake):
    return build_reference_db(lake.raw_dir)


def assert_stored(lake, reference_db, layer, *table_names):
    for name in table_names:
        assert_matches_reference_sql(
            lake.read(layer, name).drop(*UNCOVERED_COLUMNS.get(name, ())),
            reference_db,
            name,
        )


def test_dimensions_and_facts(lake, stated):
    assert_stored(lake, stated, "dwh", *build.DIMENSIONS, *build.FACTS)


def test_marts(lake, stated):
    run(lake, "marts")
    assert_stored(lake, stated, "mart", *build.MARTS)
    assert_matches_reference_sql(
        lake.spark.table("mart.daily_demand"), stated, "daily_demand"
    )
    assert run(lake, "forecast", "--run-date", "2025-01-01") == 0


def test_date_filters_are_pushed_down_to_fact_scans(lake, capsys):
    inventory.inventory_status(build.read_star_model(lake)).explain("formatted")
    plan = capsys.readouterr().out
    assert (
        "EqualTo(snapshot_date_key,20241231)" in plan
        and "GreaterThanOrEqual(sale_date_key,20241202)" in plan
    )


@pytest.mark.parametrize(
    "name", sorted(set(cli.SINGLE_REPORTS) - {"approx_distinct_kpis"})
)
def test_single_reports(lake, stated, name):
    run(lake, "report", name)
    assert_stored(lake, stated, "reports", name)


def test_multi_fact_reports(lake, stated, as_if_large):
    star_model = build.read_star_model(lake)
    assert_matches_reference_sql(
        compute_kpis(star_model, ["country"]), stated, "kpi_catalog"
    )
    assert_matches_reference_sql(
        customer_features(star_model), stated, "customer_features"
    )
    assert_matches_reference_sql(
        sales.campaign_coverage(star_model), stated, "check_campaigns"
    )


def test_kpis_by_other_dimensions(spark, lake, stated):
    category_sql = """
        SELECT category, sum(revenue), sum(units) FROM (
            SELECT category, net_amount AS revenue, 0 AS units FROM sales_wide
            UNION ALL SELECT category, 0, stock_quantity FROM inventory_wide
        ) GROUP BY ALL"""
    monthly_sql = "SELECT strftime(full_date, '%Y-%m'), channel_name, count(*) FROM orders_wide GROUP BY ALL"
    for star_model in (build.read_star_model(lake), model(spark, lake.raw_dir)):
        category_df = compute_kpis(
            star_model, ["category"], ["revenue", "inventory_quantity"]
        )
        assert_same_rows(category_df.collect(), stated.sql(category_sql).fetchall())
        monthly_df = compute_kpis(
            star_model, ["year_month", "channel_name"], ["orders"]
        )
        assert_same_rows(monthly_df.collect(), stated.sql(monthly_sql).fetchall())
        assert (
            collect_sorted_rows(compute_kpis(star_model, [], ["orders"]))
            == stated.sql("SELECT orders FROM order_kpis").fetchall()
        )


@pytest.mark.parametrize(
    ("kpi", "dimension"),
    [("orders", "category"), ("inventory_value", "year_month"), ("fame", "country")],
)
def test_rejects_unknown_kpi_or_unsupported_dimension(lake, kpi, dimension):
    with pytest.raises(ValueError, match=kpi):
        compute_kpis(build.read_star_model(lake), [dimension], [kpi])


def test_quarantine_preserves_raw_field_values(lake, stated):
    for _ in range(2):
        run(lake, "quarantine")
    headers_df = lake.read("staging", "quarantine").filter("table_name = 'stg_sales'")
    rejected_ids_sql = (
        "SELECT row_id FROM quarantine_rows WHERE table_name = 'stg_sales'"
    )
    expected = stated.sql(
        f"SELECT row_id, customer_id FROM raw_sales WHERE row_id IN ({rejected_ids_sql})"
    )
    assert_same_rows(
        collect_sorted_rows(headers_df, "row_id", "raw_fields.customer_id"),
        expected.fetchall(),
    )


def test_dirty_warehouse_fails_validation(lake, stated):
    assert (
        run(lake, "audit", "--only-issues", "--critical", "duplicate key: sale_id") == 0
    )
    issues_df = lake.read("staging", "data_quality_issues")
    assert [(issues_df.count(),)] == stated.sql(
        "SELECT count(*) FROM dq_audit WHERE status <> 'PASS'"
    ).fetchall()
    assert audit.get_open_issues(issues_df).select("status", "rule_name").first() == (
        "FAIL",
        "duplicate key: sale_id",
    )
    assert run(lake, "validate") == 1


def test_clean_warehouse_passes_validation(spark, shop, tmp_path, capsys):
    for feed in FEEDS:
        shop.add(
            feed, **{"channel_campaigns": "Webshop"} if feed == "salesitems" else {}
        )
    clean_lake = Lake(spark, tmp_path / "lake")
    assert (
        run(clean_lake, "run", "--source", shop.deliver(tmp_path / "in"))
        == run(clean_lake, "validate")
        == 0
    )
    capsys.readouterr()
    run(
        clean_lake,
        "sql",
        "SELECT product_name FROM dwh.fact_sales JOIN dwh.dim_product USING (product_key)",
    )
    assert "Plain Tee" in capsys.readouterr().out


def test_quality_checks_detect_corrupted_warehouse(lake):
    original_tables = build.read_warehouse(lake)
    corrupted_tables = {
        **original_tables,
        "dim_channel": original_tables["dim_channel"].union(
            original_tables["dim_channel"]
        ),
        "fact_order": original_tables["fact_order"]
        .limit(2)
        .selectExpr(
            "order_key",
            "sale_id",
            "bigint(NULL) AS customer_key",
            "order_count",
            "-1.50 AS total_amount",
        ),
    }
    violations_df = audit.check_facts(lake.staging(), corrupted_tables).filter(
        "table_name = 'fact_order' AND issue_count = 2"
    )
    expected = [
        ("FK null: customer_key", ""),
        ("negative measure: total_amount", "-1.50"),
    ]
    assert collect_sorted_rows(violations_df, "rule_name", "sample_values") == expected
    findings_df = checks.check_grain_and_fanout(corrupted_tables).filter(
        "check_name = 'fan_out' OR table_name = 'dim_channel'"
    )
    n_channels = original_tables["dim_channel"].count()
    n_lines = original_tables["fact_sales"].count()
    assert collect_sorted_rows(findings_df, "base_rows", "finding") == [
        (2 * n_channels, n_channels),
        (n_lines, n_lines),
    ]


@pytest.mark.parametrize(
    "command",
    [
        *("check", "campaign-overlaps", "fill-unknown", "customers", "churn", "value"),
        *(
            "history",
            "merge-orders",
            "stream low-stock",
            "tables",
            "columns dwh",
            "obsolete",
        ),
    ],
)
def test_other_commands_run(lake, command):
    assert run(lake, *command.split()) == 0
