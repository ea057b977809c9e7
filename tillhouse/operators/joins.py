"""Joins that handle data skew by salting hot keys."""

from collections.abc import Sequence
from functools import cached_property
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    expr,
    pmod,
    posexplode,
    rand,
    xxhash64,
)

from tillhouse.operators.sets import id_block
from tillhouse.sources.scratch import materialize
from tillhouse.sources.sizing import get_shuffle_partitions

# Approximate row count at which a key is considered hot, estimated from a sample of the key column.
HOT_KEY_ROWS = 100_000
SAMPLE_FRACTION = 0.01

# A hot key must also hold at least this share of the rows: 100 MB of a 100 TB table. This caps a
# column at a million hot keys, whose hashes and salt counts take 12 MB to broadcast.
HOT_KEY_SHARE = 1e-6

# Salts are hash partitioned, so an even load needs several per task. Any more just replicates the other side needlessly.
SALTS_PER_TASK = 16

_SALTABLE_JOINS = ("inner", "left", "left_semi", "left_anti")


def fits_broadcast(df: DataFrame) -> bool:
    """Whether Spark's size estimate for the rows is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


class HotKeys:
    """Detects the values, including null, that have too many rows for one task in each column of ``keys``.

    Detection runs lazily, in one pass over all columns, and the result is cached for later joins.
    It is skipped if ``keys`` is small enough to broadcast, since one task could handle all of it.
    """

    def __init__(self, keys: DataFrame):
        self._keys, self._lock = keys, Lock()

    def salts(self, column: str) -> DataFrame | None:
        """Return each hot key's ``_key_hash`` and frequency-based salt count (``_salts``), or None if no key is hot."""
        if fits_broadcast(self._keys):
            return None
        with self._lock:
            heavy_hitters, totals = self._heavy
        column_index = self._keys.columns.index(column)
        if column_index not in totals:
            return None
        rows_per_salt = max(
            HOT_KEY_ROWS * SAMPLE_FRACTION, totals[column_index] * HOT_KEY_SHARE
        )
        max_salts = SALTS_PER_TASK * int(
            heavy_hitters.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        hot_keys = heavy_hitters.filter(
            f"slot = {column_index} AND count >= {rows_per_salt}D"
        )
        return hot_keys.selectExpr(
            "_key_hash",
            f"int(least(1 + floor(count / {rows_per_salt}D), {max_salts})) AS _salts",
        )

    def salted(
        self, skewed_df: DataFrame, other_df: DataFrame, key: str, salt_col: str
    ) -> tuple[DataFrame, DataFrame] | None:
        """Salt the hot-key rows of ``skewed_df`` and replicate the matching rows of ``other_df`` once per salt.

        Even identical rows must be spread across salts, but a task retried after executor loss must
        assign the same salts as before. Files are read in a deterministic order, so their rows are salted
        individually. Shuffled rows arrive in any order, so they are salted by partition id.
        """
        if (salt_counts := self.salts(key)) is None:
            return None
        key_type = self._keys.schema[key].dataType

        def with_salt(df: DataFrame, salt_sql: str) -> DataFrame:
            is_same_type = (
                df.schema[key].dataType.simpleString() == key_type.simpleString()
            )
            key_hash = xxhash64(
                col(key) if is_same_type else col(key).try_cast(key_type)
            )
            joined = df.withColumn("_key_hash", key_hash).join(
                broadcast(salt_counts), "_key_hash", "left"
            )
            return joined.withColumn(salt_col, expr(salt_sql)).drop(
                *salt_counts.columns
            )

        salt_source = (
            "xxhash64(monotonically_increasing_id())"
            if _is_in_file_order(skewed_df)
            else "spark_partition_id()"
        )
        return (
            with_salt(skewed_df, f"int(pmod({salt_source}, coalesce(_salts, 1)))"),
            with_salt(
                other_df,
                f"explode(sequence(0, if(`{key}` IS NULL, 0, coalesce(_salts - 1, 0))))",
            ),
        )

    @cached_property
    def _heavy(self) -> tuple[DataFrame, dict[int, int]]:
        """The sampled count of each heavy hitter by column index, and the sum of those counts per column."""
        # Unlike sample(), a filter is pushed down below the projection, so only the sampled keys are computed.
        sampled = self._keys.filter(rand(0) < SAMPLE_FRACTION)
        hashes = posexplode(array(*map(xxhash64, self._keys.columns))).alias(
            "slot", "_key_hash"
        )
        counts = sampled.select(hashes).groupBy("slot", "_key_hash").count()
        heavy_hitters = materialize(
            counts.filter(f"count >= {HOT_KEY_ROWS * SAMPLE_FRACTION}")
        )
        return heavy_hitters, dict(
            heavy_hitters.coalesce(1).groupBy("slot").sum("count").collect()
        )


def skew_aware_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    condition: str | None = None,
    left_keys: DataFrame | HotKeys | None = None,
    right_keys: DataFrame | HotKeys | None = None,
    by_block: bool = False,
) -> DataFrame:
    """Return the same rows as ``left.join(right, on, how)`` without sending a hot key to a single task.

    If the right side is within the broadcast threshold, Spark handles it and the left side is not shuffled.
    Otherwise, the left rows of each hot key are salted across tasks and the matching right rows are
    replicated to those tasks. Adaptive query execution cannot be relied on for this: it does not split
    a join whose other side comes directly from an aggregate, as every deduplicated dimension does.

    Hot keys are detected on the first column of ``on``. They affect only partitioning, never the result,
    so ``left_keys`` can be a DataFrame that is cheaper to scan than ``left``, or a ``HotKeys`` shared by
    several joins. Pass ``right_keys`` if the right side of an inner join can also be skewed.
    ``condition`` is an additional SQL join predicate.

    For a join on an id, ``by_block`` partitions by id block to co-locate adjacent ids. Their rows tend to be
    similar, so both the shuffle and the written output compress better, regardless of the partition count.
    """
    if how not in _SALTABLE_JOINS or (right_keys is not None and how != "inner"):
        raise ValueError(f"A {how} join cannot be salted this way.")
    join_keys = [on] if isinstance(on, str) else list(on)
    key, salt_cols = join_keys[0], []

    def get_hot_keys(source: DataFrame | HotKeys) -> HotKeys:
        return source if isinstance(source, HotKeys) else HotKeys(source.select(key))

    if not fits_broadcast(right):
        if salted_dfs := get_hot_keys(left if left_keys is None else left_keys).salted(
            left, right, key, "_left_salt"
        ):
            left, right = salted_dfs
            salt_cols.append("_left_salt")
        if right_keys is not None and (
            salted_dfs := get_hot_keys(right_keys).salted(
                right, left, key, "_right_salt"
            )
        ):
            right, left = salted_dfs
            salt_cols.append("_right_salt")
        if by_block:
            num_partitions = get_shuffle_partitions(left.sparkSession)
            partition_id = pmod(
                F.hash(expr(id_block(f"bigint({key})")), *salt_cols), num_partitions
            )
            left, right = (
                df.withColumn("_task", partition_id).repartitionById(
                    num_partitions, "_task"
                )
                for df in (left, right)
            )
            salt_cols.append("_task")

    if condition is None:
        return left.join(right, join_keys + salt_cols, how).drop(*salt_cols)
    aliases = {column: f"_other_{column}" for column in join_keys + salt_cols}
    key_condition = " AND ".join(
        f"{column} = {alias}" for column, alias in aliases.items()
    )
    joined = left.join(
        right.withColumnsRenamed(aliases),
        expr(f"{key_condition} AND ({condition})"),
        how,
    )
    return joined.drop(*salt_cols, *aliases.values())


def _is_in_file_order(df: DataFrame) -> bool:
    plan_node = df._jdf.queryExecution().optimizedPlan()
    while plan_node.nodeName() in ("Project", "Filter", "Generate"):
        plan_node = plan_node.child()
    return plan_node.nodeName() == "LogicalRelation"
