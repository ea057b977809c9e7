"""Read and write data lake tables by layer and name."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import partial
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.concurrency import run_concurrently
from tillhouse.functions.columns import create_literal_df, with_labels
from tillhouse.operators.sets import union_all
from tillhouse.sources import catalog, files
from tillhouse.sources.feeds import FEEDS, LazyTables, Tables, raw_path, read_raw
from tillhouse.sources.scratch import scratch_path
from tillhouse.sources.table import (
    DENSE_LAYOUT,
    DEFAULT_LAYOUT,
    TableLayout,
    WriteMode,
    Table,
    TableVersion,
)

RAW = "raw"
STAGING = "staging"
WAREHOUSE = "dwh"
MART = "mart"
PROFILES = "profiles"
REPORTS = "reports"
INCREMENTAL = "incremental"
LIVE = "live"

# State that incremental jobs persist between runs. No views are registered for these tables.
STATE = "state"

RowSource = DataFrame | Callable[[], DataFrame]


class TableWrite(NamedTuple):
    """A pending write to one table. If ``rows`` is callable, it runs concurrently with the commit's other writes."""

    layer: str
    name: str
    rows: RowSource
    mode: WriteMode = "replace"
    layout: TableLayout = DEFAULT_LAYOUT
    mark: str | None = None


class Lake:
    """A data lake under ``root``, with one directory per layer. ``views`` registers a SQL view per table on commit.

    ``raw_dir`` is an optional directory of externally managed ``raw_<feed>.parquet`` tables.
    If set, it serves as a read-only raw layer.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        raw_dir: str | None = None,
        views: bool = True,
    ):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.raw_dir = raw_dir
        self.views = views

    @classmethod
    def temporary(cls, spark: SparkSession, raw_dir: str | None = None) -> "Lake":
        """Create an empty lake that is deleted on application exit. Views are enabled only for an in-memory catalog."""
        return cls(
            spark, scratch_path(spark), raw_dir, catalog.is_private_catalog(spark)
        )

    def table(self, layer: str, name: str) -> Table:
        """Return a handle to a table, which may not exist yet."""
        return Table(self.spark, f"{self.root}/{layer}/{name}", f"{self.root}/_commits")

    def read(self, layer: str, name: str) -> DataFrame:
        """Read the current version of a table."""
        return self.table(layer, name).read()

    def layer(self, layer: str, names: Iterable[str]) -> Tables:
        """Return a layer's tables by name, each read at its current version on first access."""
        return LazyTables(names, partial(self.read, layer))

    def snapshot(self, layer: str, names: Iterable[str]) -> Tables:
        """Return a consistent snapshot of the given tables, even under concurrent commits."""
        tables, versions = {name: self.table(layer, name) for name in names}, None
        while versions != (
            latest_versions := {name: table.version() for name, table in tables.items()}
        ):
            versions = latest_versions
        return LazyTables(tables, lambda name: tables[name].read(versions[name]))

    def raw(self) -> Tables:
        """Return the raw tables keyed by feed name."""
        return (
            read_raw(self.spark, self.raw_dir)
            if self.raw_dir
            else self.snapshot(RAW, FEEDS)
        )

    def raw_signature(self) -> str:
        """Return a fingerprint of the raw layer for change detection."""
        if self.raw_dir:
            return " ".join(
                files.signature(self.spark, raw_path(self.raw_dir, feed))
                for feed in FEEDS
            )
        return " ".join(
            folder for feed in FEEDS for folder in self.table(RAW, feed).folders()
        )

    def staging(self) -> Tables:
        """Return the stored staging tables keyed by feed name."""
        staging_tables = self.snapshot(STAGING, [f"stg_{feed}" for feed in FEEDS])
        return LazyTables(FEEDS, lambda feed: staging_tables[f"stg_{feed}"])

    def commit(self, writes: Sequence[TableWrite]) -> None:
        """Write to several tables concurrently, then publish all changes atomically with a single commit marker file."""
        commit_id = uuid4().hex

        def prepare_write(write: TableWrite) -> TableVersion:
            table = self.table(write.layer, write.name)
            df = write.rows() if callable(write.rows) else write.rows
            version = table.prepare(df, write.mode, write.mark, write.layout)
            table.enlist(version, commit_id)
            return version

        if versions := run_concurrently(
            [partial(prepare_write, write) for write in writes]
        ):
            files.create(self.spark, f"{self.root}/_commits/{commit_id}")
        if self.views:
            self._define_views(
                {
                    (write.layer, write.name): version
                    for write, version in zip(writes, versions)
                }
            )

    def store(
        self,
        layer: str,
        tables: Mapping[str, RowSource],
        mode: WriteMode = "replace",
        mark: str | None = None,
        layouts: Mapping[str, TableLayout] | None = None,
    ) -> Tables:
        """Atomically commit tables to one layer and read them back. Skip the write if all already have ``mark``."""
        if not self.carries(layer, tables, mark):
            resolved_layouts = dict.fromkeys(
                tables, DENSE_LAYOUT if layer in (RAW, STAGING) else DEFAULT_LAYOUT
            ) | dict(layouts or {})
            self.commit(
                [
                    TableWrite(layer, name, source, mode, resolved_layouts[name], mark)
                    for name, source in tables.items()
                ]
            )
        elif self.views:
            self._define_views(
                {(layer, name): self.table(layer, name).version() for name in tables}
            )
        return self.layer(layer, tables)

    def carries(self, layer: str, names: Iterable[str], mark: str | None) -> bool:
        """Return whether the idempotency token ``mark`` is set and matches the latest write of every named table."""
        return bool(mark) and all(
            self.table(layer, name).mark() == mark for name in names
        )

    def compact(self, layer: str, name: str) -> None:
        """Compact a table's data directories into one, dropping superseded rows and preserving its ``mark``."""
        table = self.table(layer, name)
        if (version := table.version()) and len(version.folders) > 1:
            df = self.spark.sql(
                version.standing_rows("{stored}"), stored=table.stored_rows(version)
            )
            if version.layout.sorted_by and version.layout.key:
                df = df.repartitionByRange(
                    version.layout.sorted_by, *version.layout.key
                )
            self.commit(
                [
                    TableWrite(
                        layer,
                        name,
                        df,
                        "replace",
                        version.layout._replace(gathered=True),
                        version.mark,
                    )
                ]
            )

    def stored_tables(self) -> list[tuple[str, str]]:
        """List the (layer, name) of every stored table."""
        candidates = (
            tuple(path.split("/")[-2:])
            for path in files.glob(self.spark, f"{self.root}/[!_]*/*")
        )
        return [
            (layer, name)
            for layer, name in candidates
            if self.table(layer, name).exists()
        ]

    def row_counts(self, tables: Iterable[tuple[str, str]]) -> DataFrame:
        """Return the row count for each (layer, name), or null if the table does not exist."""
        labels = []
        dfs = [self.spark.range(0).selectExpr("0 AS slot")]
        for index, (layer, name) in enumerate(tables):
            is_external = layer == RAW and self.raw_dir is not None
            table_exists = is_external or self.table(layer, name).exists()
            labels.append(
                {
                    "layer_name": layer,
                    "table_name": name,
                    "if_empty": 0 if table_exists else None,
                }
            )
            if table_exists:
                dfs.append(
                    (
                        self.raw()[name] if is_external else self.read(layer, name)
                    ).selectExpr(f"{index} AS slot")
                )
        counts_df = union_all(dfs).groupBy("slot").count()
        labelled_df = with_labels(
            counts_df,
            "slot",
            labels,
            "layer_name STRING, table_name STRING, if_empty BIGINT",
        )
        return labelled_df.selectExpr(
            "layer_name", "table_name", "coalesce(count, if_empty) AS row_count"
        )

    def columns(self) -> DataFrame:
        """List the columns of every stored table with their ordinal positions and data types."""
        column_records = (
            dict(
                layer_name=layer,
                table_name=name,
                position=position,
                column_name=column,
                data_type=data_type,
            )
            for layer, name in self.stored_tables()
            for position, (column, data_type) in enumerate(
                self.read(layer, name).dtypes, 1
            )
        )
        schema = "layer_name STRING, table_name STRING, position INT, column_name STRING, data_type STRING"
        return create_literal_df(self.spark, column_records, schema)

    def sql(self, statement: str) -> DataFrame:
        """Run SQL against the lake's tables, including those written by other sessions."""
        self.register_views()
        return self.spark.sql(statement)

    def register_views(self) -> None:
        """Register a view over each table's current version, regardless of which session or process committed it."""
        self._define_views(
            {table: self.table(*table).version() for table in self.stored_tables()}
        )
        for feed in FEEDS if self.raw_dir else ():
            source = catalog.parquet_source(self.spark, raw_path(self.raw_dir, feed))
            catalog.define_view(self.spark, RAW, feed, f"SELECT * FROM {source}")

    def _define_views(self, versions: Mapping[tuple[str, str], TableVersion]) -> None:
        def register_view(layer: str, name: str) -> None:
            query = catalog.build_table_query(
                self.table(layer, name), versions[layer, name]
            )
            catalog.define_view(self.spark, layer, name, query)

        run_concurrently(
            [
                partial(register_view, layer, name)
                for layer, name in versions
                if layer != STATE
            ]
        )
