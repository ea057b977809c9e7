"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned and then materialized to fix the partition boundaries, which are sampled
and would otherwise differ between evaluations. Each partition is then processed independently and
offset by the total of the preceding partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tillhouse.functions.columns import nested_literal, named_columns
from tillhouse.sources.scratch import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id starts at partition id * 2**33 in each partition.
PARTITION_SPAN = 1 << 33


def add_row_numbers(
    df: DataFrame, output_col: str, order_by: Order = (), dense: bool = False
) -> DataFrame:
    """Prepend ``output_col`` with consecutive row numbers starting at 1.

    Without ``order_by``, the order is arbitrary and no shuffle is needed. ``dense`` is passed to ``materialize``.
    """
    sorted_df = (
        df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
        if order_by
        else df
    )
    indexed_df = materialize(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _place"),
        dense=dense,
    )
    partition_id = expr(f"int(_place DIV {PARTITION_SPAN})")
    row_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = list(
        accumulate(
            (row_counts.get(i, 0) for i in range(max(row_counts, default=0))), initial=1
        )
    )
    row_number = nested_literal(offsets, "ARRAY<BIGINT>")[partition_id] + expr(
        f"_place % {PARTITION_SPAN}"
    )
    return indexed_df.select(row_number.alias(output_col), *df.columns)


def add_running_totals(
    df: DataFrame,
    order_by: Order,
    amount_cols: Sequence[str],
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``running_<amount>`` (including the current row) and ``total_<amount>`` for each group.

    Groups can span partitions, so they may be of any size. ``group_by`` columns must not be null,
    and ``order_by`` must have no ties.
    """
    partitioned_df = materialize(
        df.repartitionByRange(*group_by, *order_by).selectExpr(
            "*", "spark_partition_id() AS _slice"
        )
    )
    group_window = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    preceding_window = f"{group_window} ORDER BY _slice ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    # These windows run over subtotals (one row per group and partition), not the full data.
    offsets_df = (
        partitioned_df.groupBy(*group_by, "_slice")
        .agg(*named_columns(**{amount: f"sum({amount})" for amount in amount_cols}))
        .selectExpr(
            *group_by,
            "_slice",
            *(
                f"coalesce(sum({amount}) OVER ({preceding_window}), 0) AS _before_{amount}"
                for amount in amount_cols
            ),
            *(
                f"sum({amount}) OVER ({group_window}) AS total_{amount}"
                for amount in amount_cols
            ),
        )
    )
    running_window = (
        Window.partitionBy(*group_by, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return partitioned_df.join(offsets_df, [*group_by, "_slice"]).select(
        *df.columns,
        *(
            (F.sum(amount).over(running_window) + col(f"_before_{amount}")).alias(
                f"running_{amount}"
            )
            for amount in amount_cols
        ),
        *(f"total_{amount}" for amount in amount_cols),
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Order,
    limit: int,
    rank_col: str = "position",
    keep_ties: bool = False,
) -> DataFrame:
    """Return the top ``limit`` rows per group with their rank. ``keep_ties`` includes ties at the cutoff.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1000 by default), Spark plans
    a window group limit, so each task shuffles only its local top rows.
    """
    rank = (F.rank() if keep_ties else F.row_number()).over(
        Window.partitionBy(*group_by).orderBy(*order_by)
    )
    return df.withColumn(rank_col, rank).filter(f"{rank_col} <= {int(limit)}")


def seeded_random_order(key: str, seed: int) -> Order:
    """Return a random sort order that depends only on the seed and a unique key, not on the data layout."""
    return [expr(f"xxhash64({int(seed)}L, {key})"), key]


def add_stratified_row_numbers(
    df: DataFrame, label_col: str, key: str, seed: int, output_col: str = "draw"
) -> DataFrame:
    """Add row numbers ordered by class label, then by a seeded hash of ``key``.

    Selecting evenly spaced row numbers gives a stratified sample that is exact to within one row.
    """
    return add_row_numbers(df, output_col, [label_col, *seeded_random_order(key, seed)])
