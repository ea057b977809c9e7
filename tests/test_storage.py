"""Test table storage, lake commits and scratch storage."""

import json
from pathlib import Path
from unittest import mock

import pytest

from tests.support import collect_sorted_rows, stop_at_commit_step
from tillhouse.concurrency import run_concurrently
from tillhouse.operators import lookup
from tillhouse.sources import catalog, files
from tillhouse.sources.lake import Lake, TableWrite
from tillhouse.sources.scratch import materialize, released_afterwards, scratch_path
from tillhouse.sources.table import DEFAULT_LAYOUT, TableLayout, TableNotFoundError

ID_KEYED_LAYOUT = TableLayout(
    sorted_by="id", key=["id"], shown_if="NOT gone", hidden=["gone"]
)


def ids(df):
    return [n for (n,) in collect_sorted_rows(df, "id")]


@pytest.fixture
def lake(spark, tmp_path):
    return Lake(spark, tmp_path)


@pytest.fixture
def table(lake):
    return lake.table("mart", "numbers")


@pytest.fixture
def write(lake):
    return lambda *args, **kwargs: lake.commit(
        [TableWrite("mart", "numbers", *args, **kwargs)]
    )


def test_replace_and_append(spark, lake, table, write):
    write(spark.range(2))
    write(spark.range(1), "append", mark="7")
    assert (ids(table.read()), table.mark()) == ([0, 0, 1], "7")
    write(table.read().selectExpr("id + 5 AS id"))
    assert (ids(Lake(spark, lake.root).read("mart", "numbers")), table.mark()) == (
        [5, 5, 6],
        None,
    )


def test_keyed_append_upserts_and_soft_deletes_rows(spark, lake, table, write):
    for rows in (
        [(1, "a", False), (2, "b", False), (None, "c", False)],
        [(1, "d", True), (None, "e", False)],
        [],
    ):
        write(
            spark.createDataFrame(rows, "id LONG, x STRING, gone BOOLEAN"),
            "append",
            ID_KEYED_LAYOUT,
        )
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(spark.table("mart.numbers"))
        == [(None, "e"), (2, "b")]
    )
    lake.compact("mart", "numbers")
    assert collect_sorted_rows(spark.table("mart.numbers")) == [(None, "e"), (2, "b")]
    assert ids(table.stored_rows(table.version())) == [None, 1, 2]


def test_id_lookup_fetches_sparse_ids_beyond_gap_limit(
    spark, table, write, monkeypatch, as_if_large
):
    monkeypatch.setattr(lookup, "SKIPPED_GAPS", 3)
    expected_ids = [-(2**63), -7, *range(0, 5000, 450), 2**63 - 1]
    keys_df = spark.createDataFrame([(n,) for n in (*expected_ids, None)], "id LONG")
    assert lookup.IdLookup(keys_df, "id").fetch(table, like=keys_df).collect() == []
    write(
        spark.range(-10, 5000).union(keys_df).distinct(),
        layout=TableLayout(sorted_by="id"),
    )
    assert (
        ids(lookup.IdLookup(keys_df, "id").fetch(table, like=keys_df)) == expected_ids
    )


def test_obsolete_folders_lists_superseded_and_abandoned_but_not_in_progress_writes(
    spark, table, write
):
    write(spark.range(1))
    write(spark.range(2), layout=TableLayout(part="id"))
    table.prepare(spark.range(1), "replace")
    write(spark.range(1), "append", TableLayout(part="id"))
    table.prepare(spark.range(1), "replace")
    assert [Path(folder).name[:14] for folder in table.obsolete_folders()] == [
        "000001-replace",
        "000003-replace",
    ]


@pytest.mark.parametrize("layout", [DEFAULT_LAYOUT, TableLayout(part="id % 2")])
def test_compaction_preserves_rows_partitions_and_watermark(
    spark, lake, table, write, layout
):
    write(spark.range(0), "append", layout)
    for batch_id in range(3):
        write(spark.range(batch_id, batch_id + 2), "append", layout, str(batch_id))
    lake.compact("mart", "numbers")
    assert (ids(table.read()), table.mark(), len(table.obsolete_folders())) == (
        [0, 1, 1, 2, 2, 3],
        "2",
        4,
    )
    assert ids(spark.read.parquet(table.folders()[-1])) == (
        [1, 1, 3] if layout.part else [0, 1, 1, 2, 2, 3]
    )


def test_uncommitted_write_is_not_visible(spark, table, write):
    table.enlist(table.prepare(spark.range(9), "replace", mark="1"), "never-made")
    # Simulate a truncated transaction log entry.
    Path(table.path, "_log", "000002.json").write_text('{"number": 2, "fol')
    assert not table.exists() and table.mark() is None
    with pytest.raises(TableNotFoundError):
        table.read()
    write(spark.range(1), "append")
    assert ids(table.read()) == [0]


def test_conflicting_concurrent_write_is_rejected(spark, table, write):
    stale_write = table.prepare(spark.range(1), "append")
    write(spark.range(2), "append")
    with pytest.raises(Exception, match="already exists"):
        table.enlist(stale_write, "marker")


def test_latest_version_lookup_avoids_full_log_scan(spark, table, write):
    write(spark.range(1))
    log_dir = Path(table.path, "_log")
    first_entry = json.loads((log_dir / "000001.json").read_text())
    for version in range(2, 1001):
        (log_dir / f"{version:06d}.json").write_text(
            json.dumps(first_entry | {"mark": str(version)})
        )
    with mock.patch.object(files, "locate", wraps=files.locate) as locate_spy:
        assert table.mark() == "1000" and locate_spy.call_count < 25


def test_reads_have_snapshot_isolation(spark, lake, table, write):
    write(spark.range(1))
    original_df = table.read()
    snapshot = lake.snapshot("mart", ["numbers"])
    write(spark.range(5, 6))
    assert ids(original_df) == ids(snapshot["numbers"]) == [0]


def test_failed_write_commits_no_tables(spark, lake):
    lake.store("mart", {"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(Exception, match="broken"):
        lake.store(
            "mart",
            {
                "a": spark.range(5),
                "b": spark.range(1).filter("raise_error('broken') IS NULL"),
            },
        )
    assert ids(lake.read("mart", "a")) == [0]


@pytest.mark.parametrize(("mode", "expected"), [("replace", [7]), ("append", [0, 7])])
def test_interrupted_commit_is_atomic_and_retry_adds_no_duplicates(
    spark, lake, mode, expected
):
    lake.store("mart", dict.fromkeys("abc", spark.range(1)))
    for step in range(4):
        with stop_at_commit_step(step):
            lake.store("mart", dict.fromkeys("abc", spark.range(7, 8)), mode)
        assert [ids(df) for df in lake.snapshot("mart", "abc").values()] == [[0]] * 3
    lake.store("mart", dict.fromkeys("abc", spark.range(7, 8)), mode)
    assert [ids(spark.table(f"mart.{name}")) for name in "abc"] == [expected] * 3


def test_row_counts_distinguish_missing_from_empty_tables(spark, lake):
    lake.store("mart", {"empty": spark.range(0), "full": spark.range(3)})
    counts_df = lake.row_counts([*lake.stored_tables(), ("mart", "missing")])
    assert collect_sorted_rows(counts_df, "table_name", "row_count") == [
        ("empty", 0),
        ("full", 3),
        ("missing", None),
    ]
    assert collect_sorted_rows(lake.columns()) == [
        ("mart", name, 1, "id", "bigint") for name in ("empty", "full")
    ]


def test_stored_tables_are_immediately_queryable_by_qualified_name(spark, lake):
    layouts = {"split": TableLayout(part="id % 2")}
    for _ in range(2):
        lake.store("mart", {"appended": spark.range(3)}, "append")
        lake.store("live", {"split": spark.range(4)}, layouts=layouts)
    assert (
        spark.sql(
            "SELECT count(*) FROM mart.appended JOIN live.split USING (id)"
        ).first()[0]
        == 6
    )
    assert spark.table("live.split").columns == ["id"]
    lake.store("live", {"split": spark.range(0)}, layouts=layouts)
    assert ids(spark.table("live.split")) == []


def test_lake_sql_resolves_tables_missing_from_session_catalog(spark, lake):
    Lake(spark, lake.root, views=False).store("reports", {"elsewhere": spark.range(2)})
    assert not spark.catalog.tableExists("reports.elsewhere")
    assert ids(lake.sql("SELECT * FROM reports.elsewhere")) == [0, 1]


def test_temporary_lake_registers_no_views_in_shared_metastore(spark):
    with mock.patch.object(catalog, "is_private_catalog", return_value=False):
        assert not Lake.temporary(spark).views
    assert Lake.temporary(spark).views


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


def test_scope_exit_deletes_only_files_materialized_in_scope(spark):
    def get_first_input_file(df):
        return Path(df.inputFiles()[0].removeprefix("file://"))

    existing_file = get_first_input_file(materialize(spark.range(3)))
    with released_afterwards():
        (scoped_df,) = run_concurrently([lambda: materialize(spark.range(3))])
        assert ids(scoped_df) == [0, 1, 2] and get_first_input_file(scoped_df).exists()
    assert existing_file.exists() and not get_first_input_file(scoped_df).exists()


@pytest.mark.parametrize("master", ["yarn", "spark://localhost:7077"])
def test_cluster_requires_shared_checkpoint_dir(master):
    mock_spark = mock.Mock(
        **{
            "conf.get.return_value": None,
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(mock_spark)
