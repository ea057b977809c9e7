"""Data quality audit: 113 rules across the raw, staging and warehouse layers.

Each rule yields a row of ``layer_name``, ``table_name``, ``rule_name``, ``issue_count`` and
``sample_values``, even when it passes. Violations are reported and never raised as exceptions.
"""

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, desc, expr, lit, when

from tillhouse.functions.columns import (
    nested_literal,
    named_columns,
    quoted,
    with_labels,
)
from tillhouse.operators.findings import (
    SAMPLE_SIZE,
    first_samples_sql,
    count_rows_per_key,
    count_child_rows,
    summarize_findings,
)
from tillhouse.operators.sets import union_all
from tillhouse.quality.reconciliation import TOLERANCE, order_reconciliation
from tillhouse.sources.feeds import KEYED_FEEDS, FOREIGN_KEYS, Tables
from tillhouse.sources.lake import RAW, STAGING, WAREHOUSE

UNMAPPED_CAMPAIGN = "unmapped campaign_key allowed by design"
NULL_KEY = "FK null: "

# Rules not listed here default to Warning severity.
DEFAULT_SEVERITIES = {UNMAPPED_CAMPAIGN: "Info"}

_STATUS_BY_SEVERITY = {"Info": "INFO", "Warning": "WARN", "Critical": "FAIL"}
_NULLABLE_COLUMNS = (
    "row_id",
    "validation_errors",
    "discount_percent_value",
    "discount_amount_value",
    "description",
)
_ROW_COUNT_SOURCES = {"fact_order": "sales", "fact_sales": "salesitems"}
_NON_NEGATIVE_COLUMNS = {
    "fact_order": ("total_amount", "order_count"),
    "fact_sales": ("quantity", "net_amount", "gross_amount", "cost_amount"),
    "fact_inventory": ("stock_quantity", "stock_value_at_cost"),
    "fact_customer_activity": (),
}


def duplicate_keys(raw: Tables) -> DataFrame:
    """Check for rows with duplicate natural keys, compared as raw strings (6 rules)."""
    keyed_tables = [
        (raw[feed.name], [f"coalesce({field}, '')" for field in feed.key])
        for feed in KEYED_FEEDS
    ]
    counts = count_rows_per_key(keyed_tables, repeated_only=True)
    duplicates = counts.selectExpr(
        "rule", "concat_ws(':', key_0, key_1) AS sample", "n", "first_row"
    )
    return _summarize_rule_findings(
        duplicates,
        RAW,
        ((feed.name, f"duplicate key: {feed.key_label}") for feed in KEYED_FEEDS),
    )


def check_staged_values(staging: Tables) -> DataFrame:
    """Check each staging table for invalid rows and nulls in required columns (79 rules)."""
    return union_all(
        _check_staged_table(f"stg_{feed}", df) for feed, df in staging.items()
    )


def check_relationships(staging: Tables) -> DataFrame:
    """Check for orphaned rows and order totals that do not match their lines (5 rules)."""
    relationships = [
        (staging[child], staging[parent], column)
        for child, parent, column in FOREIGN_KEYS
    ]
    mismatches = (
        order_reconciliation(staging)
        .selectExpr("*", "coalesce(total_amount, 0) - sum_item_total AS gap")
        .filter(f"abs(gap) > {TOLERANCE}")
        .select(
            *named_columns(
                rule=str(len(FOREIGN_KEYS)),
                sample="sale_id || ' diff=' || gap",
                n="1L",
                first_row="row_id",
            )
        )
    )
    rules = [
        (f"stg_{child}", f"{column} not found in stg_{parent}")
        for child, parent, column in FOREIGN_KEYS
    ]
    rules.append(("sales_vs_salesitems", "total_amount differs from sum item_total"))
    return _summarize_rule_findings(
        union_all([count_child_rows(relationships, unmatched_only=True), mismatches]),
        STAGING,
        rules,
    )


def check_facts(staging: Tables, warehouse: Tables) -> DataFrame:
    """Check the fact tables for row count mismatches, null keys and negative measures (23 rules)."""
    return union_all(
        _check_fact_table(fact, warehouse[fact], staging)
        for fact in _NON_NEGATIVE_COLUMNS
    )


def build_issue_table(
    rule_results: DataFrame,
    checked_at: datetime,
    severities: Mapping[str, str] | None = None,
    include_passed: bool = True,
) -> DataFrame:
    """Build the issue table by adding an ID, severity, status and check timestamp to each rule result.

    ``severities`` maps rule names to Info, Warning or Critical.
    """
    severities = {**DEFAULT_SEVERITIES, **(severities or {})}
    if unknown := set(severities.values()) - set(_STATUS_BY_SEVERITY):
        raise ValueError(
            f"Unknown severities {sorted(unknown)}. Choose from: {', '.join(_STATUS_BY_SEVERITY)}."
        )
    severity = coalesce(
        nested_literal(severities, "MAP<STRING, STRING>")[col("rule_name")],
        lit("Warning"),
    )
    violation_status = nested_literal(_STATUS_BY_SEVERITY, "MAP<STRING, STRING>")[
        severity
    ]
    status = when(expr("issue_count = 0"), "PASS").otherwise(violation_status)
    # The unpartitioned window is safe because there is only one row per rule.
    return (
        rule_results if include_passed else rule_results.filter("issue_count > 0")
    ).select(
        *named_columns(
            issue_id="bigint(row_number() OVER (ORDER BY layer_name, table_name, rule_name))"
        ),
        "layer_name",
        "table_name",
        "rule_name",
        status.alias("status"),
        "issue_count",
        "sample_values",
        severity.alias("severity"),
        *named_columns(checked_at=f"TIMESTAMP_NTZ '{checked_at}'"),
    )


def summarize_issues(issues: DataFrame) -> DataFrame:
    """Return rule counts and issue totals by status and severity."""
    return issues.groupBy("status", "severity").agg(
        *named_columns(rules="count(*)", issues="sum(issue_count)")
    )


def sort_by_status(issues: DataFrame) -> DataFrame:
    """Sort rule results alphabetically by status, then by descending issue count."""
    return issues.orderBy("status", desc("issue_count"), "table_name", "rule_name")


def get_open_issues(issues: DataFrame) -> DataFrame:
    """Return the rules that did not pass, ordered with ``sort_by_status``."""
    return sort_by_status(issues.filter("status <> 'PASS'"))


def _summarize_rule_findings(
    findings: DataFrame, layer: str, rules: Iterable[tuple[str, str]]
) -> DataFrame:
    labels = [
        {"layer_name": layer, "table_name": table, "rule_name": rule}
        for table, rule in rules
    ]
    labelled = with_labels(
        summarize_findings(findings),
        "rule",
        labels,
        "layer_name STRING, table_name STRING, rule_name STRING",
    )
    return labelled.fillna({"issue_count": 0, "sample_values": ""})


def _check_staged_table(table: str, df: DataFrame) -> DataFrame:
    required_columns = [
        column for column in df.columns if column not in _NULLABLE_COLUMNS
    ]
    # The grouping key has low cardinality because a table has few possible error combinations.
    error_counts = df.groupBy("validation_errors").agg(
        *named_columns(
            invalid="count_if(is_valid IS NOT TRUE)", first_row="min(row_id)"
        ),
        *named_columns(
            **{
                f"no_{column}": f"count(*) - count({column})"
                for column in required_columns
            }
        ),
    )
    rules = [
        _rule_struct_sql(
            "'invalid rows'",
            "sum(invalid)",
            first_samples_sql("validation_errors", "invalid > 0"),
        ),
        *(
            _rule_struct_sql(quoted(f"missing value: {column}"), f"sum(no_{column})")
            for column in required_columns
        ),
    ]
    return _explode_rules(error_counts, STAGING, table, rules)


def _check_fact_table(fact: str, df: DataFrame, staging: Tables) -> DataFrame:
    foreign_keys = [column for column in df.columns[1:] if column.endswith("_key")]
    metrics = df.agg(
        *named_columns(
            actual="count(*)",
            **{f"no_{key}": f"count(*) - count({key})" for key in foreign_keys},
        ),
        *named_columns(
            **{
                f"negative_{name}": f"count_if({name} < 0)"
                for name in _NON_NEGATIVE_COLUMNS[fact]
            }
        ),
        *named_columns(
            **{
                f"least_{name}": f"min({name}) FILTER (WHERE {name} < 0)"
                for name in _NON_NEGATIVE_COLUMNS[fact]
            }
        ),
    )
    rules = [
        _rule_struct_sql(quoted(NULL_KEY + key), f"no_{key}")
        for key in foreign_keys
        if key != "campaign_key"
    ]
    rules += [
        _rule_struct_sql(
            quoted(f"negative measure: {name}"),
            f"negative_{name}",
            f"string(least_{name})",
        )
        for name in _NON_NEGATIVE_COLUMNS[fact]
    ]
    if "campaign_key" in foreign_keys:
        unmapped = (
            df.filter("campaign_key IS NULL")
            .select("sale_id")
            .distinct()
            .orderBy("sale_id")
            .limit(SAMPLE_SIZE)
        )
        sample_ids = unmapped.selectExpr(
            "array_join(sort_array(collect_list(sale_id)), ', ')"
        )
        metrics = metrics.withColumn("unmapped_sales", sample_ids.scalar())
        rules.append(
            _rule_struct_sql(
                quoted(UNMAPPED_CAMPAIGN), "no_campaign_key", "unmapped_sales"
            )
        )
    if feed := _ROW_COUNT_SOURCES.get(fact):
        metrics = metrics.withColumn(
            "expected", staging[feed].selectExpr("count_if(is_valid)").scalar()
        )
        name = f"'row count ' || if(actual = expected, 'equals', 'differs from') || ' valid stg_{feed}'"
        rules.append(
            _rule_struct_sql(
                name,
                "abs(actual - expected)",
                "'expected=' || expected || ', actual=' || actual",
            )
        )
    return _explode_rules(metrics, WAREHOUSE, fact, rules)


def _rule_struct_sql(name: str, count: str, samples: str = "''") -> str:
    return f"struct({name} AS rule_name, coalesce({count}, 0) AS issue_count, coalesce({samples}, '') AS sample_values)"


def _explode_rules(
    df: DataFrame, layer: str, table: str, rules: Iterable[str]
) -> DataFrame:
    rules_df = df.select(*named_columns(rules=f"array({', '.join(rules)})"))
    return rules_df.selectExpr(
        f"{quoted(layer)} AS layer_name",
        f"{quoted(table)} AS table_name",
        "inline(rules)",
    )
