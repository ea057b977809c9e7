"""Cast string columns and flag rows that fail validation, in one pass without a shuffle."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.functions.columns import quoted


class Rule(NamedTuple):
    """A validation rule that fails when the ``required`` column is null or the ``broken_if`` SQL predicate is true."""

    message: str
    required: str | None = None
    broken_if: str | None = None

    @property
    def fires(self) -> str:
        """SQL predicate that is true for rows that fail the rule and false otherwise."""
        conditions = [f"{self.required} IS NULL"] if self.required else []
        if self.broken_if:
            conditions.append(f"({self.broken_if}) IS TRUE")
        return f"({' OR '.join(conditions)})"


def validation_errors_sql(rules: Sequence[Rule]) -> str:
    """Return SQL that joins the messages of failed rules with ``'; '``, in rule order."""
    return f"concat_ws('; ', {', '.join(f'if({rule.fires}, {quoted(rule.message)}, NULL)' for rule in rules)})"


def cast_and_validate(
    df: DataFrame, column_exprs: Mapping[str, str], rules: Sequence[Rule]
) -> DataFrame:
    """Select ``column_exprs`` and add ``is_valid`` and ``validation_errors``.

    Rules are evaluated against the computed columns. No rows are dropped.
    """
    # _complete is logically redundant, but makes the plan several times faster. Its partition id check
    # prevents a later filter on is_valid from being pushed below the projection, which would parse each
    # field again. Repeating each required field's expression also makes Spark generate a separate
    # method for each; inlined together, they exceed the JVM's method size limit for JIT compilation.
    not_null_checks = [
        f"({column_exprs[rule.required]}) IS NOT NULL"
        for rule in rules
        if rule.required
    ]
    is_complete = " AND ".join([*not_null_checks, "spark_partition_id() >= 0"])
    typed_df = df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in column_exprs.items()),
        f"{is_complete} AS _complete",
    )
    is_valid = " AND ".join(["_complete", *(f"NOT {rule.fires}" for rule in rules)])
    return typed_df.selectExpr(
        *column_exprs,
        f"{is_valid} AS is_valid",
        f"if({is_valid}, '', {validation_errors_sql(rules)}) AS validation_errors",
    )


def filter_valid_rows(staged_df: DataFrame) -> DataFrame:
    """Return the valid rows without the two validation columns."""
    return staged_df.filter("is_valid").drop("is_valid", "validation_errors")
