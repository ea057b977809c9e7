"""A versioned Parquet table with immutable data files.

Every write goes to a new directory. A numbered log entry then lists all directories of the new version
and references a commit marker file. The version becomes visible only once that marker exists::

    dwh/fact_sales/000002-replace-5f0c1e2a/part=202411/
    dwh/fact_sales/_log/000002.json
    _commits/9b1d07c4e8a54f0f

Tables that are committed together share one marker, so a multi-table commit is atomic even if the job
fails partway. A write may include a *mark*, an idempotency token identifying the input it covers, which
lets a restarted job detect work that is already committed.
"""

import json
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import suppress
from typing import Any, Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import StructType

from tillhouse.functions.columns import create_empty_df
from tillhouse.sources import files
from tillhouse.sources.sizing import tune_session_for_table

WriteMode = Literal["replace", "append"]

# In a keyed table, the column that records which version wrote each row.
WRITE_NUMBER = "_write"

# Scans skip data at Parquet page granularity, so tables used for id lookups get small pages.
_SORTED_PAGE_ROWS = 1_000


class TableNotFoundError(FileNotFoundError):
    """The table has no committed data."""


class TableLayout(NamedTuple):
    """A table's storage layout and read semantics.

    ``part`` is an integer SQL expression to partition by, and ``sorted_by`` is the sort column within
    each file. With a ``key``, an append is a merge-on-read upsert: each write holds one row per key, and
    the row with the greatest ``order`` across all writes is current. Readers see it if it satisfies
    ``shown_if``, without the ``hidden`` columns. Write cost therefore depends only on the changed rows,
    and ``compact`` removes superseded rows later. ``dense`` files take about half the space.

    With ``gathered``, a shuffle rebalances each partition into few files. Otherwise, every task writes
    one file per partition.
    """

    part: str | None = None
    sorted_by: str | None = None
    key: Sequence[str] = ()
    order: str = WRITE_NUMBER
    shown_if: str = "true"
    hidden: Sequence[str] = ()
    dense: bool = False
    gathered: bool = True


DEFAULT_LAYOUT = TableLayout()
DENSE_LAYOUT = TableLayout(dense=True)


class TableVersion(NamedTuple):
    """A table snapshot. ``folders`` are relative to the table path, and ``schema`` describes the stored files."""

    number: int
    folders: list[str]
    schema: dict[str, Any]
    layout: TableLayout
    mark: str | None

    def standing_rows(self, source: str) -> str:
        """Return SQL that deduplicates the stored rows in ``source`` to the latest row per key."""
        columns = [field["name"] for field in self.schema["fields"]]
        key = self.layout.key
        if not key or len({folder.partition("/")[0] for folder in self.folders}) < 2:
            return f"SELECT * FROM {source}"
        value_columns = ", ".join(name for name in columns if name not in key)
        latest_sql = f"SELECT {', '.join(key)}, max_by(struct({value_columns}), {self.layout.order}) AS latest FROM {source}"
        return f"SELECT {', '.join(c if c in key else f'latest.{c}' for c in columns)} FROM ({latest_sql} GROUP BY ALL)"

    def shown_rows(self, source: str) -> str:
        """Return SQL that selects the rows and columns of ``source`` that are visible to readers."""
        if not self.layout.key:
            return f"SELECT * FROM {source}"
        hidden_columns = ", ".join([WRITE_NUMBER, *self.layout.hidden])
        return f"SELECT * EXCEPT ({hidden_columns}) FROM ({self.standing_rows(source)}) WHERE {self.layout.shown_if}"


class Table:
    """A table at ``path`` with commit markers in ``markers_dir``. Supports a single writer and concurrent readers."""

    def __init__(self, spark: SparkSession, path: str, markers_dir: str):
        self.spark = spark
        self.path = path
        self.markers = markers_dir

    def version(self) -> TableVersion | None:
        """Return the latest committed version, if any. Takes only a few lookups, even for a long log."""
        for version_number in range(self._log_length(), 0, -1):
            # A partially written entry has no commit marker, so it is safe to skip.
            with suppress(json.JSONDecodeError):
                entry = json.loads(
                    files.read_text(self.spark, self._log_entry(version_number))
                )
                if files.exists(self.spark, f"{self.markers}/{entry.pop('marker')}"):
                    return TableVersion(
                        **entry | {"layout": TableLayout(**entry["layout"])}
                    )
        return None

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return self.version() is not None

    def mark(self) -> str | None:
        """Return the idempotency token of the latest committed write."""
        version = self.version()
        return version.mark if version else None

    def folders(self) -> list[str]:
        """Return the data directories of the current version."""
        version = self.version()
        return (
            [f"{self.path}/{folder}" for folder in version.folders] if version else []
        )

    def read(self, version: TableVersion | None = None) -> DataFrame:
        """Read a version of the table, defaulting to the latest."""
        if (version := version or self.version()) is None:
            raise TableNotFoundError(f"No table has been stored at {self.path}")
        stored_df = self.stored_rows(version)
        return (
            self.spark.sql(version.shown_rows("{stored}"), stored=stored_df)
            if version.layout.key
            else stored_df
        )

    def stored_rows(self, version: TableVersion) -> DataFrame:
        """Read all rows in a version's files, including superseded and hidden rows."""
        schema = StructType.fromJson(version.schema)
        if version.folders:
            paths = (f"{self.path}/{folder}" for folder in version.folders)
            return tune_session_for_table(
                self.spark.read.schema(schema).parquet(*paths)
            )
        return create_empty_df(self.spark, schema)

    def obsolete_folders(self) -> list[str]:
        """List directories that new readers no longer need. They are not deleted, as active readers may still use them."""
        if (version := self.version()) is None:
            return []
        referenced = {folder.partition("/")[0] for folder in version.folders}
        paths = {
            folder.rpartition("/")[2]: folder
            for folder in files.glob(self.spark, f"{self.path}/[0-9]*")
        }
        return [
            paths[name]
            for name in paths
            if name not in referenced and int(name.split("-")[0]) <= version.number
        ]

    def prepare(
        self,
        df: DataFrame,
        mode: WriteMode,
        mark: str | None = None,
        layout: TableLayout = DEFAULT_LAYOUT,
    ) -> TableVersion:
        """Write the data files for a replace or append, and return the uncommitted version."""
        if mode not in ("replace", "append"):
            raise ValueError(f"Cannot write with mode {mode!r}.")
        version_number = self._log_length() + 1
        previous = self.version() if mode == "append" else None
        dir_name = f"{version_number:06d}-{mode}-{uuid4().hex[:8]}"
        if layout.key:
            df = df.withColumn(WRITE_NUMBER, lit(version_number))
        compression_options = files.COMPACT_PARQUET_OPTIONS if layout.dense else {}
        if layout.part:
            partitioned_df = df.withColumn("part", expr(layout.part))
            # Rebalancing avoids small files while still splitting oversized partitions.
            partitioned_df = (
                partitioned_df.hint("rebalance", "part")
                if layout.gathered
                else partitioned_df
            )
            partitioned_df.write.options(**compression_options).partitionBy(
                "part"
            ).parquet(f"{self.path}/{dir_name}")
            new_folders = [
                folder[folder.rindex(dir_name) :]
                for folder in files.glob(self.spark, f"{self.path}/{dir_name}/part=*")
            ]
        else:
            page_options = (
                {"parquet.page.row.count.limit": _SORTED_PAGE_ROWS}
                if layout.sorted_by
                else {}
            )
            sorted_df = (
                df.sortWithinPartitions(layout.sorted_by) if layout.sorted_by else df
            )
            sorted_df.write.options(**compression_options, **page_options).parquet(
                f"{self.path}/{dir_name}"
            )
            new_folders = [dir_name]
        return TableVersion(
            version_number,
            [*(previous.folders if previous else ()), *new_folders],
            df.schema.jsonValue(),
            layout,
            mark,
        )

    def enlist(self, version: TableVersion, marker: str) -> None:
        """Log a prepared version, which becomes visible once ``marker`` exists. Fails on a concurrent write."""
        entry = version._asdict() | {
            "layout": version.layout._asdict(),
            "marker": marker,
        }
        files.create(self.spark, self._log_entry(version.number), json.dumps(entry))

    def _log_entry(self, version_number: int) -> str:
        return f"{self.path}/_log/{version_number:06d}.json"

    def _log_length(self) -> int:
        def is_unused(version_number: int) -> bool:
            return not files.exists(self.spark, self._log_entry(version_number))

        upper_bound = 1
        while not is_unused(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unused)
            - 1
        )
