"""Long-format cross-tabulation, including empty cells and marginal totals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named_columns
from tillhouse.sources.scratch import materialize


def crosstab(
    df: DataFrame,
    row: str,
    column: str,
    values: Sequence[str],
    group_by: Sequence[str] = (),
    **measures: str,
) -> DataFrame:
    """Return one cell for each combination of a ``row`` value and one of the ``values`` (SQL literals) of ``column``.

    Each cell has its ``observed`` count, ``row_total``, ``column_total`` and ``grand_total``, plus any
    additional aggregates in ``measures``. A separate table is computed for each ``group_by`` group.
    """

    def build_cell_sql(value: str) -> str:
        aggregates = {"observed": "count(*)", **measures}
        fields = (
            f"{sql} FILTER (WHERE {column} = {value}) AS {name}"
            for name, sql in aggregates.items()
        )
        return f"struct({value} AS {column}, {', '.join(fields)})"

    cells = materialize(
        df.filter(f"{row} IS NOT NULL AND {column} IN ({', '.join(values)})")
        .groupBy(*group_by, row)
        .agg(
            *named_columns(
                cells=f"array({', '.join(map(build_cell_sql, values))})",
                row_total="count(*)",
            )
        )
        .selectExpr(*group_by, row, "inline(cells)", "row_total")
    )
    partition_clause = f"PARTITION BY {', '.join(group_by)}" if group_by else ""
    # Each window partition is small: one row per entry in ``values``.
    margins = (
        cells.groupBy(*group_by, column)
        .agg(*named_columns(column_total="sum(observed)"))
        .selectExpr("*", f"sum(column_total) OVER ({partition_clause}) AS grand_total")
    )
    return cells.join(margins, [*group_by, column])
