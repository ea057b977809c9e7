"""Warehouse checks for grain, key integrity and release readiness."""

from pyspark.sql import DataFrame

from tillhouse.functions.columns import (
    create_literal_df,
    money_sum,
    named_columns,
    quoted,
)
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sets import id_bits, id_block, union_all
from tillhouse.quality.audit import NULL_KEY
from tillhouse.sources.feeds import Tables

# Columns that uniquely identify a row in each warehouse table.
GRAIN = {
    "dim_date": ("full_date",),
    "dim_geography": ("country",),
    "dim_channel": ("channel_name",),
    "dim_customer": ("customer_id",),
    "dim_product": ("product_id",),
    "dim_campaign": ("campaign_id",),
    "fact_order": ("sale_id",),
    "fact_sales": ("item_id",),
    "fact_inventory": ("snapshot_date_key", "product_key", "geography_key"),
    "fact_customer_activity": ("activity_date_key", "customer_key"),
}

_FACT_SOURCES = {
    "fact_order": "sales",
    "fact_sales": "salesitems",
    "fact_inventory": "stock",
}
_CONTROL_AMOUNTS = {
    "fact_order": "total_amount",
    "fact_sales": "net_amount",
    "fact_inventory": "stock_value_at_cost",
    "fact_customer_activity": "revenue_amount",
}
_SALES_DIMENSIONS = {
    "sale_date_key": "dim_date",
    "channel_key": "dim_channel",
    "campaign_key": "dim_campaign",
    "product_key": "dim_product",
    "customer_key": "dim_customer",
}


def summarize_staging_errors(staging: Tables) -> DataFrame:
    """Count the rows in each staging table, grouped by validation errors."""
    validation_results = union_all(
        df.select(
            *named_columns(table_name=f"'stg_{feed}'"), "validation_errors", "is_valid"
        )
        for feed, df in staging.items()
    )
    return validation_results.groupBy(*validation_results.columns).agg(
        *named_columns(row_count="count(*)")
    )


def compute_control_totals(warehouse: Tables) -> DataFrame:
    """Compute each table's row count, distinct key count and key range, plus a control total for fact tables."""

    def compute_table_totals(table: str, df: DataFrame) -> DataFrame:
        key = f"bigint({df.columns[0]})"
        amount = _CONTROL_AMOUNTS.get(table, "decimal(NULL)")
        block_stats = df.groupBy(*named_columns(block=id_block(key))).agg(
            *named_columns(
                n="count(*)",
                bits=id_bits(key),
                low=f"min({key})",
                high=f"max({key})",
                amount=f"sum({amount})",
            )
        )
        return block_stats.agg(
            *named_columns(
                table_name=quoted(table),
                row_count="coalesce(sum(n), 0)",
                distinct_keys="coalesce(sum(bit_count(bits)), 0)",
                min_key="min(low)",
                max_key="max(high)",
                control_total=money_sum("amount"),
            )
        )

    return union_all(compute_table_totals(table, df) for table, df in warehouse.items())


def check_grain_and_fanout(warehouse: Tables) -> DataFrame:
    """Count duplicate grain keys in each table and the rows added by joining the sales fact to its dimensions."""

    def count_duplicate_keys(table: str) -> DataFrame:
        key_counts = (
            warehouse[table].groupBy(*GRAIN[table]).agg(*named_columns(n="count(*)"))
        )
        labels = named_columns(check_name="'duplicate_keys'", table_name=quoted(table))
        return key_counts.agg(
            *labels,
            *named_columns(base_rows="coalesce(sum(n), 0)", finding="count_if(n > 1)"),
        )

    joined = lines = warehouse["fact_sales"].select(*_SALES_DIMENSIONS)
    for key, dimension in _SALES_DIMENSIONS.items():
        dim_keys = warehouse[dimension].selectExpr(
            f"{warehouse[dimension].columns[0]} AS {key}"
        )
        joined = skew_aware_join(
            joined,
            dim_keys,
            key,
            "left" if key == "campaign_key" else "inner",
            left_keys=lines,
        )
    fan_out = union_all(
        [lines.selectExpr("1 AS before"), joined.selectExpr("1 AS after")]
    ).agg(
        *named_columns(check_name="'fan_out'", table_name="'fact_sales'"),
        *named_columns(
            base_rows="count(before)", finding="count(after) - count(before)"
        ),
    )
    return union_all([*map(count_duplicate_keys, GRAIN), fan_out])


def release_gate(staging: Tables, warehouse: Tables, issues: DataFrame) -> DataFrame:
    """Compare expected and actual counts for five checks, and add a ``release`` row that passes only if all five pass."""
    counts = [
        issues.agg(
            *named_columns(
                check_name="'required_keys'",
                actual=f"sum(if(startswith(rule_name, '{NULL_KEY}'), issue_count, 0))",
            )
        ),
        issues.agg(
            *named_columns(
                check_name="'open_rules'", actual="count_if(status IN ('WARN', 'FAIL'))"
            )
        ),
    ]
    for fact, feed in _FACT_SOURCES.items():
        counts.append(
            staging[feed].agg(
                *named_columns(check_name=quoted(fact), expected="count_if(is_valid)")
            )
        )
        counts.append(
            warehouse[fact].agg(
                *named_columns(check_name=quoted(fact), actual="count(*)")
            )
        )
    sums = named_columns(
        expected="coalesce(sum(expected), 0)", actual="coalesce(sum(actual), 0)"
    )
    checks = [
        row.asDict()
        for row in sorted(union_all(counts).groupBy("check_name").agg(*sums).collect())
    ]
    failure_count = sum(check["expected"] != check["actual"] for check in checks)
    checks.append({"check_name": "release", "expected": 0, "actual": failure_count})
    result_columns = named_columns(
        diff="actual - expected", status="if(actual = expected, 'PASS', 'FAIL')"
    )
    schema = "check_name STRING, expected BIGINT, actual BIGINT"
    return create_literal_df(issues.sparkSession, checks, schema).select(
        "*", *result_columns
    )
