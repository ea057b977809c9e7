"""Check that shuffle volume, output size and per-task data scale in proportion to job input."""

import gzip
from datetime import date
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest

from tests.support import (
    PLANS,
    ShopBuilder,
    assert_same_rows,
    logged_events,
    collect_sorted_rows,
    settings,
)
from tillhouse.jobs import build
from tillhouse.jobs.load import load_raw
from tillhouse.operators import inference, kmeans
from tillhouse.plans.inputs import build_temporary_lake, model
from tillhouse.quality.checks import compute_control_totals
from tillhouse.reports.marts import daily_demand
from tillhouse.reports.products import product_summary
from tillhouse.reports.sales import sales_breakdown
from tillhouse.sources import sizing
from tillhouse.sources.feeds import FEEDS, read_raw
from tillhouse.sources.lake import Lake

NUM_ORDERS = 1_280
NUM_LINES = 2 * NUM_ORDERS

# Simulate large tables: no broadcast joins, and multiple tasks per shuffle.
FORCE_SHUFFLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def raw_dir(tmp_path_factory):
    """Write synthetic raw data with two products and one line per product in every order."""
    shop = (
        ShopBuilder()
        .add("customers")
        .add("campaigns")
        .add("channels")
        .add("stock")
        .add("products")
    )
    shop.add("products", product_id=2, product_name="Plain Jeans", category="Jeans")
    for sale_id in range(NUM_ORDERS):
        shop.add("sales", sale_id=sale_id)
        for product_id in (1, 2):
            shop.add(
                "salesitems",
                item_id=2 * sale_id + product_id,
                sale_id=sale_id,
                product_id=product_id,
            )
    return shop.write(tmp_path_factory.mktemp("raw"))


@pytest.fixture(scope="module")
def lake(spark, raw_dir):
    return build_temporary_lake(spark, raw_dir)


def count_shuffled_rows(events):
    tasks = (event["Task Metrics"] for event in events if "Task Metrics" in event)
    return sum(
        task["Shuffle Write Metrics"]["Shuffle Records Written"] for task in tasks
    )


def get_executed_plans(events):
    return [
        event["physicalPlanDescription"]
        for event in events
        if event["Event"].endswith("SQLExecutionStart")
    ]


def test_product_mart_does_not_shuffle_lines_per_attribute(spark, raw_dir, tmp_path):
    with settings(
        spark, FORCE_SHUFFLE_CONF | {"spark.sql.shuffle.partitions": "64"}
    ), logged_events(spark, tmp_path) as events:
        mart_df = PLANS["product_performance"](spark, raw_dir)
    brands_df = mart_df.filter("attribute = 'brand'")
    assert collect_sorted_rows(
        brands_df, "quantity_sold", "orders", "products_sold"
    ) == [(NUM_LINES, NUM_ORDERS, 2)]
    # The joins shuffle order lines and headers twice each; the order count shuffles the lines once more.
    assert count_shuffled_rows(events) < 3.2 * NUM_LINES + 2 * NUM_ORDERS


def test_line_item_tables_delta_encode_ids(lake):
    for df in (lake.staging()["salesitems"], lake.read("dwh", "fact_sales")):
        id_metadata = (
            pq.read_metadata(urlparse(df.inputFiles()[0]).path).row_group(0).column(0)
        )
        assert (
            id_metadata.compression == "ZSTD"
            and "DELTA_BINARY_PACKED" in id_metadata.encodings
        )


def test_gzipped_and_uncompressed_files_load_identically(spark, shop, tmp_path):
    for i, country in enumerate(("Belmora", ' "North",\nQuillia ', "")):
        shop.add("customers", customer_id=i, country=country)
    plain_dir = shop.deliver(tmp_path / "plain")
    gzip_dir = tmp_path / "zipped"
    loaded = []
    gzip_dir.mkdir()
    for file in plain_dir.iterdir():
        Path(gzip_dir, f"{file.name}.gz").write_bytes(gzip.compress(file.read_bytes()))
    for source_dir in (plain_dir, gzip_dir):
        load_raw(target := Lake.temporary(spark), source_dir)
        loaded.append(
            collect_sorted_rows(
                target.raw()["customers"], "row_id", *FEEDS["customers"].fields
            )
        )
    assert len(loaded[0]) == 3 and loaded[1] == loaded[0]


@pytest.fixture
def large_table_session(spark, monkeypatch):
    """Yield the session with every table treated as large, and unset the resulting config on teardown."""
    monkeypatch.setattr(sizing, "LARGE_TABLE_BYTES", 0)
    monkeypatch.setattr(sizing, "TABLE_BYTES_PER_PARTITION", 2_000)
    yield spark
    for key in (*sizing.LARGE_TABLE_SETTINGS, sizing.INITIAL_PARTITIONS_KEY):
        spark.conf.unset(key)


def test_large_table_reduces_partition_size_unless_explicitly_configured(
    large_table_session, raw_dir
):
    conf = large_table_session.conf
    conf.set("spark.sql.files.maxPartitionBytes", "1g")
    assert read_raw(large_table_session, raw_dir)["salesitems"].count() == NUM_LINES
    assert conf.get("spark.sql.files.maxPartitionBytes") == "1g"
    assert conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"


def test_small_table_does_not_change_session_config(spark, raw_dir):
    original_conf = spark.conf.getAll
    assert read_raw(spark, raw_dir)["salesitems"].count() == NUM_LINES
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize(
    "name",
    [
        "order_value_spread",
        "daily_demand",
        "forecast_demand",
        "recommend_cross_sell",
        "anova_order_value",
        "drill_across",
    ],
)
def test_shuffle_partitions_scale_with_input_size(
    large_table_session, raw_dir, tmp_path, name
):
    spark = large_table_session
    with logged_events(spark, tmp_path) as events:
        PLANS[name](spark, raw_dir).collect()
    size_bytes = sum(
        file.stat().st_size
        for file in Path(raw_dir, "raw_salesitems.parquet").iterdir()
    )
    num_partitions = size_bytes // sizing.TABLE_BYTES_PER_PARTITION
    assert num_partitions > int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert any(
        f", {num_partitions}), ENSURE_REQUIREMENTS" in plan
        for plan in get_executed_plans(events)
    )


def test_warehouse_product_summary_does_not_shuffle_by_product_name(
    spark, raw_dir, lake, capsys, as_if_large
):
    summary_df = product_summary(build.read_star_model(lake))
    summary_df.explain()
    assert not any(
        "Exchange" in node and "product_name" in node
        for node in capsys.readouterr().out.splitlines()
    )
    expected_df = product_summary(model(spark, raw_dir))
    assert summary_df.dtypes == expected_df.dtypes
    assert_same_rows(summary_df.collect(), expected_df.collect())


def test_sales_breakdown_does_not_shuffle_lines_per_dimension(spark, raw_dir, tmp_path):
    with settings(
        spark, FORCE_SHUFFLE_CONF | {"spark.sql.shuffle.partitions": "64"}
    ), logged_events(spark, tmp_path) as events:
        rows = collect_sorted_rows(
            PLANS["sales_breakdown"](spark, raw_dir), "member", "orders"
        )
    assert rows == [
        (member, NUM_ORDERS) for member in ("Belmora", "Jeans", "Tops", "Webshop")
    ]
    assert count_shuffled_rows(events) < 3.2 * NUM_LINES + 2 * NUM_ORDERS


def test_sales_extract_joins_product_attributes_last(spark, raw_dir, tmp_path):
    with settings(spark, FORCE_SHUFFLE_CONF), logged_events(spark, tmp_path) as events:
        assert PLANS["sales_wide"](spark, raw_dir).count() == NUM_LINES
    (join_plan,) = (
        plan for plan in get_executed_plans(events) if "Left keys [1]: [sale_id" in plan
    )
    assert join_plan.rpartition("Left keys [1]: [")[2].startswith("product_id")


def test_sales_extract_materialises_keys_instead_of_repeated_strings(
    spark, shop, tmp_path
):
    shop.add("campaigns").add("channels").add("stock").add("products")
    for i, (country, age_range) in enumerate(
        [("Belmora", "25-34"), ("Belmora", ""), ("Estoval", "")]
    ):
        shop.add("customers", customer_id=i, country=country, age_range=age_range)
        shop.add("sales", sale_id=i, customer_id=i).add(
            "salesitems", item_id=i, sale_id=i
        )
    raw_path = shop.write(tmp_path / "raw")
    with logged_events(spark, tmp_path) as events:
        extract_df = PLANS["sales_wide"](spark, raw_path)
    (join_plan,) = (
        plan for plan in get_executed_plans(events) if "Left keys [1]: [sale_id" in plan
    )
    write_node = join_plan.rpartition("Execute InsertIntoHadoopFsRelationCommand")[2]
    assert "customer_key" in write_node
    assert not any(
        column in write_node
        for column in ("country", "age_range", "channel_name", "campaign_name")
    )
    assert collect_sorted_rows(
        extract_df, "customer_id", "country", "age_range", "channel_name"
    ) == [
        (0, "Belmora", "25-34", "Webshop"),
        (1, "Belmora", None, "Webshop"),
        (2, "Estoval", None, "Webshop"),
    ]


def test_sales_and_order_facts_are_partitioned_by_month_without_extra_shuffle(
    spark, lake, tmp_path
):
    with logged_events(spark, tmp_path) as events:
        build.build_warehouse(lake, date(2025, 1, 1))
    for fact in ("fact_sales", "fact_order"):
        (write_plan,) = (
            plan
            for plan in get_executed_plans(events)
            if "WriteFiles" in plan and f"/dwh/{fact}/" in plan
        )
        assert "Exchange" not in write_plan
        assert [Path(folder).name for folder in lake.table("dwh", fact).folders()] == [
            "part=202403"
        ]


def test_warehouse_build_joins_orders_to_customers_once(spark, lake, tmp_path):
    with settings(spark, FORCE_SHUFFLE_CONF), logged_events(spark, tmp_path) as events:
        tables = build.build_warehouse(lake, date(2025, 1, 1))
    customer_join_plans = [
        plan
        for plan in get_executed_plans(events)
        if "Left keys [1]: [customer_id" in plan
    ]
    assert sum("/stg_sales/" in plan for plan in customer_join_plans) == 1
    assert tables["fact_sales"].count() == NUM_LINES
    assert tuple(
        tables["fact_customer_activity"]
        .groupBy()
        .sum("signup_count", "order_count")
        .first()
    ) == (1, NUM_ORDERS)


def test_type_inference_checks_last_row_and_skips_known_string_columns(spark, tmp_path):
    last_id = 2 * inference.INITIAL_SAMPLE_ROWS
    last_row_values = {
        "whole": " -7 ",
        "huge": "9223372036854775808",
        "half": "0.5",
        "word": "seven",
        "gap": "NA",
    }
    strings_df = spark.range(0, last_id + 1, 1, 1).selectExpr(
        *(
            f"if(id = {last_id}, '{value}', string(id)) AS {name}"
            for name, value in last_row_values.items()
        ),
        f"if(id = {last_id}, '1.2.3', id || '.5') AS dotted",
        f"if(id = {last_id}, '7', '') AS late",
        "'known text ' || id AS name",
    )
    with logged_events(spark, tmp_path) as events:
        typed_df = inference.with_inferred_types(strings_df)
    assert [
        dtype for _, dtype in typed_df.dtypes
    ] == "bigint double double string bigint string bigint string".split()
    assert tuple(typed_df.tail(1)[0]) == (
        -7,
        2.0**63,
        0.5,
        "seven",
        None,
        "1.2.3",
        7,
        f"known text {last_id}",
    )
    assert "known text" not in get_executed_plans(events)[-1]


def test_kmeans_seeding_does_not_sort_points(spark, tmp_path):
    points = kmeans.Points(
        spark.range(50).selectExpr("double(id) AS x", "double(-id) AS y"), ["x", "y"]
    )
    with logged_events(spark, tmp_path) as events:
        seeds = kmeans.draw_seeds(points, 3, "k-means++", 4, 42)
    assert (seeds.sum(axis=2) == 0).all() and all(
        len(set(centroids[:, 0])) == 3 for centroids in seeds
    )
    assert not any("Sort" in plan for plan in get_executed_plans(events))


def test_control_totals_count_distinct_keys_without_shuffling_every_key(
    spark, tmp_path
):
    fact_df = spark.range(0, 6_400, 1, 2).selectExpr(
        "nullif(id DIV 2 - 5, 0) AS order_key", "1.50 AS total_amount"
    )
    with logged_events(spark, tmp_path) as events:
        assert collect_sorted_rows(compute_control_totals({"fact_order": fact_df})) == [
            ("fact_order", 6_400, 3_199, -5, 3_194, 9_600)
        ]
    assert count_shuffled_rows(events) < 100


def has_partial_sum_by_order_block(report_df, capsys):
    report_df.explain()
    block_aggregates = [
        node
        for node in capsys.readouterr().out.splitlines()
        if "partial_bit_or" in node
    ]
    assert block_aggregates
    return any("partial_sum" in node for node in block_aggregates)


def test_warehouse_demand_mart_sums_amounts_per_group(spark, raw_dir, lake, capsys):
    mart_df = daily_demand(build.read_star_model(lake))
    expected_df = daily_demand(model(spark, raw_dir))
    assert not has_partial_sum_by_order_block(mart_df, capsys)
    assert mart_df.dtypes == expected_df.dtypes
    assert_same_rows(mart_df.collect(), expected_df.collect())


@pytest.mark.parametrize("report", [product_summary, sales_breakdown])
def test_warehouse_sales_reports_sum_amounts_per_group(
    spark, raw_dir, lake, capsys, report
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1"}):
        report_df = report(build.read_star_model(lake))
    assert not has_partial_sum_by_order_block(report_df, capsys)
    assert_same_rows(report_df.collect(), report(model(spark, raw_dir)).collect())


def test_stock_is_repartitioned_by_snapshot_before_valuation(spark, lake, tmp_path):
    with logged_events(spark, tmp_path) as events:
        build.build_warehouse(lake, date(2025, 1, 1))
    shuffle_plans = [plan for plan in get_executed_plans(events) if "Exchange" in plan]
    assert any("hashpartitioning(snapshot_date_key" in plan for plan in shuffle_plans)
    assert not any("stock_value_at_cost" in plan for plan in shuffle_plans)
