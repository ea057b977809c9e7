"""Tests for loading CSV files into the warehouse. All file contents, including malformed ones, are synthetic."""

from datetime import datetime
from uuid import UUID

import pytest

from tests.awkward import make_dirty_shop
from tests.support import (
    ShopBuilder,
    assert_matches_reference_sql,
    collect_sorted_rows,
    settings,
    build_reference_db,
    stop_before_commit_of,
    write_csv,
)
from tillhouse.jobs import full_load
from tillhouse.jobs.load import load_raw, read_typed_feeds
from tillhouse.operators.inference import describe_types
from tillhouse.sources import deliveries
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.lake import Lake
from tillhouse.warehouse.staging import stage

NOW = datetime(2025, 1, 1)
CHANNEL_HEADER = ("channel", "description")


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path / "lake")


@pytest.fixture
def delivery(tmp_path):
    """Return a delivery directory of header-only CSV files."""
    return ShopBuilder().deliver(tmp_path / "in box")


def channels(lake):
    return [
        row[1:]
        for row in collect_sorted_rows(
            lake.raw()["channels"], "row_id", *CHANNEL_HEADER
        )
    ]


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_load_preserves_arbitrary_text(lake, delivery, line_end):
    texts = [
        "",
        "NA",
        "NULL",
        " padded\t",
        "a,b",
        '"',
        '""',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "#hash",
        "🧦",
    ]
    texts.append("x" * 70_000)
    rows = [(a, b) for a in texts for b in ("", a)]
    write_csv(
        delivery / "channels.csv", [CHANNEL_HEADER, *rows], lineterminator=line_end
    )
    load_raw(lake, delivery)
    assert channels(lake) == rows


def test_load_preserves_control_characters_and_strips_bom(lake, delivery):
    content = (
        '\N{BYTE ORDER MARK}channel,description\n"a\r\nb","c\rd"\n\x00e,"f\x00,"\nshort'
    )
    (delivery / "channels.csv").write_bytes(content.encode())
    load_raw(lake, delivery)
    assert channels(lake) == [("a\r\nb", "c\rd"), ("\x00e", "f\x00,"), ("short", "")]


@pytest.mark.parametrize("split_files", [False, True])
def test_lines_with_extra_fields_are_preserved_and_quarantined(
    lake, delivery, split_files
):
    malformed_lines = [
        "Belmora,1,1,250",
        "Belmora,1,,250",
        "Belmora,1,7,",
        '"Bel,mora",1,,,',
        ",,,",
    ]
    malformed_lines += [] if split_files else ['"Bel\nmora",1,,9']
    lines = [
        "country,product_id,stock_quantity",
        "Belmora,1,5",
        '"a,b,c,d",2',
        "Belmora,3,",
        *malformed_lines,
    ]
    (delivery / "stock.csv").write_text("\n".join(lines))
    load_raw(lake, delivery, split_files=split_files)
    raw_rows = [
        row[1:]
        for row in collect_sorted_rows(
            lake.raw()["stock"], "row_id", *FEEDS["stock"].fields
        )
    ]
    assert raw_rows[:3] == [
        ("Belmora", "1", "5"),
        ("a,b,c,d", "2", ""),
        ("Belmora", "3", ""),
    ]
    assert raw_rows[3:] == [("", "", line) for line in malformed_lines]
    assert collect_sorted_rows(
        stage("stock", lake.raw()["stock"]).filter("is_valid"), "stock_quantity"
    ) == [(5,)]


def test_row_ids_are_assigned_across_files_without_shuffle(
    spark, delivery, monkeypatch, capsys
):
    monkeypatch.setattr(deliveries, "FILES_PER_GROUP", 2)
    for file_index in range(5):
        write_csv(
            delivery / f"channels_{file_index}.csv", [CHANNEL_HEADER, (file_index, "")]
        )
    df = deliveries.read_feed(
        spark,
        FEEDS["channels"],
        deliveries.find_feed_files(spark, delivery)["channels"][::-1],
    )
    assert [
        channel for _, channel in collect_sorted_rows(df, "row_id", "channel")
    ] == list("01234")
    df.explain()
    assert "partitioning" not in capsys.readouterr().out


def test_feed_schema_is_inferred_from_headers_and_values(spark, delivery):
    rows = [
        ("id", "unit price", "a.b", "blank"),
        (" 7", "7", " x", "NA"),
        ("", "7.0", "1", ""),
    ]
    write_csv(delivery / "stock.csv", rows)
    typed_df = read_typed_feeds(spark, delivery)["stock"]
    assert collect_sorted_rows(typed_df) == [
        (None, 7.0, "1", None),
        (7, 7.0, " x", None),
    ]
    assert collect_sorted_rows(describe_types(typed_df)) == [
        ("a.b", "string", 2, 0, 2, None, None, None),
        ("blank", "double", 2, 2, 0, None, None, None),
        ("id", "bigint", 2, 1, 1, 7, 7, 7),
        ("unit price", "double", 2, 0, 1, 7, 7, 7),
    ]


def test_row_ids_are_ordered_by_batch_then_file_then_line(lake, delivery):
    files = {
        "channels_a é.csv": range(3),
        "channels_b%20.csv": range(3, 400),
        "channels_c.csv": range(400, 410),
    }
    for name, numbers in files.items():
        write_csv(delivery / name, [CHANNEL_HEADER, *((n, name) for n in numbers)])
    first_batch = load_raw(lake, delivery, now=NOW)
    second_batch = load_raw(lake, delivery, append=True, now=NOW)

    assert UUID(first_batch) != UUID(second_batch)
    raw_rows = collect_sorted_rows(
        lake.raw()["channels"],
        "row_id",
        "channel",
        "source_file",
        "loaded_at",
        "batch_id",
    )
    expected = [
        (str(n), name, NOW, batch)
        for batch in (first_batch, second_batch)
        for name in files
        for n in files[name]
    ]
    assert [row[1:] for row in raw_rows] == expected and len(
        {row[0] for row in raw_rows}
    ) == 820

    load_raw(lake, delivery)
    assert len(channels(lake)) == 410


def test_file_split_across_tasks_preserves_row_order(spark, lake, delivery):
    rows = [(str(n), "") for n in range(3000)]
    write_csv(delivery / "channels.csv", [CHANNEL_HEADER, *rows])
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        load_raw(lake, delivery, split_files=True)
    assert channels(lake) == rows and len(lake.raw()["channels"].inputFiles()) > 5


def test_one_error_lists_every_missing_file_before_any_write(lake, tmp_path):
    write_csv(tmp_path / "few" / "shop_salesitems.csv", [])
    with pytest.raises(
        FileNotFoundError, match="customers.csv.*products.csv.*sales.csv.*stock.csv"
    ) as error:
        load_raw(lake, tmp_path / "few")
    assert "salesitems" not in str(error.value) and not (tmp_path / "lake").exists()


@pytest.mark.parametrize(
    "header", [("description", "channel"), ("channel",), (*CHANNEL_HEADER, "extra")]
)
def test_invalid_header_leaves_raw_layer_unchanged(lake, delivery, header):
    write_csv(delivery / "channels.csv", [header, header])
    with pytest.raises(Exception, match="CSV header"):
        load_raw(lake, delivery)
    assert lake.stored_tables() == []


def test_interrupted_load_resumes_without_rewriting_committed_tables(
    spark, lake, tmp_path
):
    delivery = make_dirty_shop().deliver(tmp_path / "in")
    with stop_before_commit_of("fact_inventory"):
        full_load.run_full_load(lake, delivery, now=NOW)
    committed_folders = {
        table: lake.table(*table).folders() for table in lake.stored_tables()
    }
    assert {layer for layer, _ in committed_folders} == {"raw", "staging"}

    resumed_lake = Lake(spark, lake.root)
    report = full_load.run_full_load(resumed_lake, skip_raw=True, now=NOW)
    assert {
        table: resumed_lake.table(*table).folders() for table in committed_folders
    } == committed_folders
    assert (
        report.row_counts.filter("row_count > 0").count() == 26
        and report.first_rules.count() == 25
    )

    reference_db = build_reference_db(make_dirty_shop().write(tmp_path / "raw"))
    assert_matches_reference_sql(report.order_kpis, reference_db, "order_kpis")
    assert_matches_reference_sql(
        resumed_lake.read("mart", "daily_demand"), reference_db, "daily_demand"
    )
    assert_matches_reference_sql(
        resumed_lake.read("dwh", "dim_customer"), reference_db, "dim_customer"
    )
    assert_matches_reference_sql(
        resumed_lake.read("dwh", "fact_sales").drop("sales_key"),
        reference_db,
        "fact_sales",
    )

    order_count = report.order_kpis.first().orders
    load_raw(resumed_lake, delivery, append=True)
    report_after_append = full_load.run_full_load(
        resumed_lake, skip_raw=True, skip_audit=True, now=NOW
    )
    assert report_after_append.order_kpis.first().orders == 2 * order_count
