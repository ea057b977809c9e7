"""Look up stored rows by id without a full table scan."""

from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, spark_partition_id

from tillhouse.functions.columns import named_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.scratch import materialize
from tillhouse.sources.table import Table

# How many of the widest gaps between requested ids are pushed down as a scan filter. A semi join filters the rest.
SKIPPED_GAPS = 48


class IdLookup:
    """Looks up the values of an id column in tables whose files are sorted by that column.

    Ids are mostly assigned in chronological order, so the ids in one load leave wide gaps. The scan
    skips every file, row group and page that falls entirely within a gap.
    """

    def __init__(self, df: DataFrame, column: str):
        self.column = column
        self._source = df
        self._lock = Lock()

    @cached_property
    def rows(self) -> DataFrame:
        """The distinct non-null ids, materialized."""
        return materialize(self._source.select(self.column).dropna().distinct())

    def fetch(self, table: Table, like: DataFrame) -> DataFrame:
        """Return the current rows for these ids, including hidden rows, with the columns of ``like``.

        The result is empty if the table does not exist.
        """
        if (version := table.version()) is None:
            return like.limit(0)
        with self._lock:
            candidates = table.stored_rows(version).filter(self._outside_gaps)
        matched = skew_aware_join(candidates, self.rows, self.column, "left_semi")
        return table.spark.sql(version.standing_rows("{found}"), found=matched).select(
            *like.columns
        )

    @cached_property
    def _outside_gaps(self) -> str:
        sentinels = self.rows.sparkSession.sql(
            f"SELECT explode(array({-(2**63)}L, {2**63 - 1}L)) AS id"
        )
        partitioned = (
            sentinels.union(self.rows)
            .repartitionByRange("id")
            .withColumn("slice", spark_partition_id())
        )
        gaps = partitioned.select(
            *named_columns(
                low="lag(id) OVER (PARTITION BY slice ORDER BY id)", high="id"
            )
        ).dropna()
        widest_gaps = (
            gaps.filter("try_add(low, 1) < high")
            .orderBy(expr("double(low) - high"))
            .take(SKIPPED_GAPS)
        )
        return (
            " AND ".join(
                f"({self.column} <= {low}L OR {self.column} >= {high}L)"
                for low, high in widest_gaps
            )
            or "true"
        )
