"""Unions, deduplication by key and bitmap-based distinct counts."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named_columns

LOAD_ORDER = "struct(loaded_at, row_id)"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_distinct_values(dfs: Iterable[DataFrame], column: str) -> DataFrame:
    """Return the distinct non-null values of ``column`` across all DataFrames."""
    return (
        union_all(df.select(column) for df in dfs)
        .filter(f"{column} IS NOT NULL")
        .distinct()
    )


def first_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str = "row_id"
) -> DataFrame:
    """Deduplicate by key, keeping the first row (in source order by default). Tied rows must be identical.

    Partial aggregation reduces hot keys before the shuffle, and using one aggregate per column
    lets the optimizer prune unused columns.
    """
    agg_exprs = {
        column: f"min_by({column}, {order_by})"
        for column in df.columns
        if column not in key_cols
    }
    return df.groupBy(*key_cols).agg(*named_columns(**agg_exprs))


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: str = LOAD_ORDER
) -> DataFrame:
    """Deduplicate by key, keeping the latest row (in load order by default). Tied rows must be identical."""
    value_cols = ", ".join(column for column in df.columns if column not in key_cols)
    return (
        df.groupBy(*key_cols)
        .agg(*named_columns(latest=f"max_by(struct({value_cols}), {order_by})"))
        .select(*key_cols, "latest.*")
    )


def id_block(column: str) -> str:
    """Return SQL that maps an id to its block of 64 consecutive ids; see ``id_bits``."""
    return f"shiftright({column}, 6)"


def id_bits(column: str) -> str:
    """Return aggregate SQL for a bigint bitmap of the ids present in one ``id_block``.

    Grouping by block and then summing ``bit_count`` gives an exact distinct count. For sequential
    ids, this shuffles up to 64 times fewer rows than ``count(DISTINCT)``.
    """
    return f"bit_or(shiftleft(1L, int({column} & 63)))"
