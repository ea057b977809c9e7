"""Helpers for building raw tables and comparing results."""

import csv
import importlib
import inspect
import json
import math
import pkgutil
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillhouse import plans
from tillhouse.operators import joins
from tillhouse.plans.statements import get_statements
from tillhouse.sources import files
from tillhouse.sources.feeds import FEEDS
from tillhouse.sources.table import Table

PLANS = {
    name: function
    for module_info in pkgutil.iter_modules(plans.__path__, "tillhouse.plans.")
    for name, function in inspect.getmembers(
        importlib.import_module(module_info.name), inspect.isfunction
    )
    if function.__module__ == module_info.name
    and name[0] != "_"
    and function.__annotations__["return"] is DataFrame
}

# One valid synthetic row per feed. Tests override only the fields they exercise.
VALID_ROWS = {
    "customers": ("1", "Belmora", "25-34", "2024-01-01"),
    "products": (
        "1",
        "Plain Tee",
        "Tops",
        "Quorvel",
        "Teal",
        "M",
        "10.00",
        "4.00",
        "Women",
    ),
    "sales": ("1", "Webshop", "0", "10.00", "2024-03-01", "1", "Belmora"),
    "salesitems": (
        "1",
        "1",
        "1",
        "1",
        "10.00",
        "10.00",
        "0.00",
        "0.00%",
        "0",
        "10.00",
        "2024-03-01",
        "Webshop",
        "",
    ),
    "stock": ("Belmora", "1", "5"),
    "campaigns": (
        "1",
        "Spring Days",
        "2024-03-01",
        "2024-03-10",
        "Newsletter",
        "Percentage",
        "10%",
    ),
    "channels": ("Webshop", "Storefront"),
}


class ShopBuilder:
    """Build raw tables row by row, defaulting to increasing row IDs and one batch per load timestamp."""

    def __init__(self):
        self.rows = {feed: [] for feed in FEEDS}
        self._row_ids = count(1000)

    def add(
        self,
        feed,
        at="2024-03-01 23:00",
        copies=1,
        row_id=None,
        batch_id=None,
        **fields,
    ):
        row = dict(zip(FEEDS[feed].fields, VALID_ROWS[feed], strict=True))
        assert set(fields) <= set(row)
        row |= {
            name: None if value is None else str(value)
            for name, value in fields.items()
        }
        lineage = {
            "source_file": f"{feed}.csv",
            "loaded_at": datetime.fromisoformat(at),
            "batch_id": batch_id or at,
        }
        self.rows[feed] += [
            {"row_id": row_id or next(self._row_ids), **row, **lineage}
        ] * copies
        return self

    def write(self, raw_dir):
        """Flush the buffered rows to one new Parquet file per feed and return the raw directory."""
        for feed, rows in self.rows.items():
            string_fields = [
                (name, pa.string()) for name in (*FEEDS[feed].fields, "source_file")
            ]
            load_fields = [("loaded_at", pa.timestamp("us")), ("batch_id", pa.string())]
            schema = pa.schema([("row_id", pa.int64()), *string_fields, *load_fields])
            write_feed_file(raw_dir, feed, pa.Table.from_pylist(rows, schema))
            rows.clear()
        return str(raw_dir)

    def deliver(self, source_dir):
        """Write one CSV file per feed, sorted by row ID, and return the source directory."""
        for feed, rows in self.rows.items():
            fields, sorted_rows = FEEDS[feed].fields, sorted(
                rows, key=lambda row: row["row_id"]
            )
            write_csv(
                source_dir / f"{feed}.csv",
                [fields, *([row[name] for name in fields] for row in sorted_rows)],
            )
        return source_dir


def write_csv(path, rows, **dialect):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        csv.writer(file, **dialect).writerows(rows)


@contextmanager
def stop_before_commit_of(name):
    """Simulate a job failure after the named table is written but before it is committed."""
    original_enlist = Table.enlist

    def failing_enlist(table, *args):
        if table.path.endswith(f"/{name}"):
            raise OSError("power cut")
        original_enlist(table, *args)

    with mock.patch.object(Table, "enlist", failing_enlist), pytest.raises(
        Exception, match="power cut"
    ):
        yield


@contextmanager
def stop_at_commit_step(step):
    """Simulate a job failure after a total of `step` commit log entries and markers have been created."""
    original_create = files.create
    step_counter = count()

    def failing_create(*args):
        if next(step_counter) >= step:
            raise OSError("power cut")
        original_create(*args)

    with mock.patch.object(files, "create", failing_create), pytest.raises(
        Exception, match="power cut"
    ):
        yield


@contextmanager
def logged_events(spark, folder):
    """Capture Spark's event log in `folder`. The yielded list is populated with the events on exit."""
    sc = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    events = []
    log_conf = (
        sc.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    uri = jvm.java.net.URI(folder.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), uri, log_conf
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield events
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    events += map(json.loads, (folder / "events").read_bytes().splitlines())


def write_feed_file(raw_dir, feed, table):
    """Write the table as a new Parquet file in the feed's raw directory."""
    folder = Path(raw_dir) / f"raw_{feed}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table, folder / f"{len(list(folder.iterdir())):04d}.parquet")


@contextmanager
def settings(spark, changes):
    """Temporarily override the Spark session configuration."""
    original_conf = {key: spark.conf.get(key) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def large_data_paths(spark):
    """Force large-data code paths on small inputs: no auto-broadcast, multiple shuffle partitions and salted joins."""
    changes = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with settings(spark, changes), mock.patch.multiple(
        joins, HOT_KEY_ROWS=6, SAMPLE_FRACTION=1.0
    ):
        yield


def build_reference_db(raw_dir, condition="true"):
    """Return a DuckDB connection with the raw rows matching `condition` and a table for each SQL statement."""
    connection = duckdb.connect()
    for feed in FEEDS:
        path = Path(raw_dir) / f"raw_{feed}.parquet"
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE TABLE raw_{feed} AS SELECT * FROM '{source}' WHERE {condition}"
        )
    for name, sql in get_statements().items():
        connection.execute(f"CREATE TABLE {name} AS {sql}")
    return connection


def assert_matches_reference_sql(actual_df, connection, name):
    """Assert that the DataFrame has the same columns and rows as the named reference table, ignoring row order."""
    expected = connection.sql(f"SELECT * FROM {name}")
    assert actual_df.columns == list(expected.columns)
    assert_same_rows(actual_df.collect(), expected.fetchall())


def assert_same_rows(actual, expected):
    """Assert that the rows are equal, ignoring order and comparing floats with a tolerance."""
    actual, expected = (
        sorted(map(tuple, rows), key=_row_sort_key) for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"


def collect_sorted_rows(df, *columns):
    """Collect the given columns (all by default) as a sorted list of tuples."""
    return sorted(map(tuple, df.select(*columns or "*").collect()), key=_row_sort_key)


def _row_sort_key(row):
    """Return a sort key that puts nulls first and rounds floats so floating-point error does not affect the order."""
    return [
        (
            value is not None,
            float(f"{value:.7g}") if isinstance(value, float) else value,
        )
        for value in row
    ]


def _values_match(got, wanted):
    if isinstance(got, float) and wanted is not None:
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
