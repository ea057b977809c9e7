"""Source profiles that assess feed quality before warehouse loading. Both valid and invalid rows are included."""

from pyspark.sql import DataFrame

from tillhouse.functions.columns import (
    money_sum,
    named_columns,
    quoted,
    safe_divide,
    with_labels,
)
from tillhouse.operators.distribution import (
    QUARTILES,
    describe,
    describe_approximately,
    histograms,
)
from tillhouse.operators.findings import (
    count_rows_per_key,
    count_child_rows,
    run_row_checks,
    summarize_findings,
)
from tillhouse.operators.inference import infer_types, is_missing, aggregate_per_column
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sets import union_all
from tillhouse.quality.reconciliation import TOLERANCE, order_reconciliation
from tillhouse.sources.feeds import FEEDS, KEYED_FEEDS, FOREIGN_KEYS, Tables
from tillhouse.warehouse.dimensions import members
from tillhouse.warehouse.matching import LINE_AMOUNTS

# Source columns of conformed dimensions. The dimensions include all their values, so only nulls are unmatched.
_CONFORMED = {
    ("sales", "country"): "geography list",
    ("customers", "country"): "geography list",
    ("stock", "country"): "geography list",
    ("sales", "channel"): "channel dimension",
    ("salesitems", "channel"): "channel dimension",
    ("campaigns", "channel"): "channel dimension",
}

# Row-level business rules: (name, violation condition, sample column).
_ROW_RULES = {
    "customers": (
        ("customer_id null", "customer_id IS NULL", "customer_id"),
        ("signup_date invalid", "signup_date IS NULL", "customer_id"),
        ("country null", "country IS NULL", "customer_id"),
    ),
    "products": (
        ("catalog_price <= 0", "catalog_price <= 0", "catalog_price"),
        ("cost_price < 0", "cost_price < 0", "cost_price"),
        ("cost_price > catalog_price", "cost_price > catalog_price", "product_id"),
    ),
    "sales": (("total_amount < 0", "total_amount < 0", "total_amount"),),
    "salesitems": (
        ("quantity <= 0", "quantity <= 0", "quantity"),
        (
            "item_total != quantity * unit_price",
            f"abs(item_total - quantity * unit_price) > {TOLERANCE}",
            "item_id",
        ),
    ),
    "stock": (("stock_quantity < 0", "stock_quantity < 0", "stock_quantity"),),
    "campaigns": (
        ("start_date > end_date", "start_date > end_date", "campaign_id"),
        ("channel not in channel dimension", "channel IS NULL", "campaign_id"),
    ),
}

_LINE_NUMERIC_COLUMNS = (
    "quantity",
    "original_price",
    "unit_price",
    "item_total",
    "discount_applied",
    "discount_percent",
)
_TAIL_QUANTILES = {"p01": 0.01, "p99": 0.99}
_OUTLIER_COLUMNS = (
    "value_count",
    "min_value",
    "p01",
    "q1",
    "median",
    "mean_value",
    "q3",
    "p99",
    "max_value",
)


def source_overview(raw: Tables) -> DataFrame:
    """Return the row count, field count, natural key and warehouse role of each feed."""
    return union_all(
        raw[name].agg(
            *named_columns(
                table_name=quoted(name),
                row_count="count(*)",
                source_fields=str(len(feed.fields)),
                natural_key=quoted(feed.key_label),
                warehouse_role=quoted(feed.role),
            )
        )
        for name, feed in FEEDS.items()
    )


def missing_profile(raw: Tables) -> DataFrame:
    """Count the missing values in each source field and assign a severity."""
    measures = {
        "missing_count": f"count_if({is_missing('{field}')})",
        "row_count": "count(*)",
    }
    counts = union_all(
        aggregate_per_column(
            raw[name].select(*feed.fields), table_name=quoted(name), **measures
        )
        for name, feed in FEEDS.items()
    )
    severity = """CASE
        WHEN missing_count = 0 THEN 'Good'
        WHEN missing_count < 0.05 * row_count THEN 'Acceptable'
        WHEN missing_count <= 0.30 * row_count THEN 'Need Review'
        ELSE 'Serious'
    END"""
    rate = f"coalesce({safe_divide('missing_count', 'row_count')}, 0)"
    return counts.select(
        "table_name",
        "column_name",
        "missing_count",
        *named_columns(missing_rate=rate, severity=severity),
    )


def missing_matrix(profile: DataFrame) -> DataFrame:
    """Pivot ``missing_profile`` rates for a heat map, with one row per field name and one column per feed."""
    return (
        profile.groupBy("column_name")
        .pivot("table_name", list(FEEDS))
        .max("missing_rate")
    )


def infer_source_types(raw: Tables) -> DataFrame:
    """Infer the narrowest type that fits all values of each source field, with supporting counts."""
    return union_all(
        infer_types(raw[name].select(*feed.fields)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, feed in FEEDS.items()
    )


def key_profile(staging: Tables) -> DataFrame:
    """Count duplicate and null natural keys after casting, so ``7`` and ``7.0`` are the same ID."""
    # Pad single-column keys with a constant so the same null check works for all keys.
    counts = count_rows_per_key(
        [(staging[feed.name], [*feed.key, "''"][:2]) for feed in KEYED_FEEDS]
    )
    totals = counts.groupBy("rule").agg(
        *named_columns(
            row_count="sum(n)",
            duplicate_count="sum(if(n > 1, n, 0))",
            null_key_count="sum(if(key_0 IS NULL OR key_1 IS NULL, n, 0))",
        )
    )
    labels = [
        {"table_name": feed.name, "key_checked": feed.key_label} for feed in KEYED_FEEDS
    ]
    labelled = with_labels(
        totals, "rule", labels, "table_name STRING, key_checked STRING"
    ).fillna(0)
    return labelled.select(
        "table_name",
        "key_checked",
        "row_count",
        "duplicate_count",
        *named_columns(duplicate_rate=safe_divide("duplicate_count", "row_count")),
        "null_key_count",
        *named_columns(
            key_unique="duplicate_count = 0",
            action="if(duplicate_count = 0, 'Keep', 'Deduplicate/quarantine')",
        ),
    )


def lines_per_order(staging: Tables) -> DataFrame:
    """Compute summary statistics for the number of lines per order."""
    line_counts = (
        staging["salesitems"]
        .filter("sale_id IS NOT NULL")
        .groupBy("sale_id")
        .agg(*named_columns(lines="count(*)"))
    )
    stats = describe([line_counts.select("lines")])
    return stats.select(
        *named_columns(orders="value_count"),
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def count_feed_links(staging: Tables) -> DataFrame:
    """Count child rows per key value for each of the ``FOREIGN_KEYS``, and flag whether the parent exists."""
    return count_child_rows(
        [
            (staging[child], staging[parent], column)
            for child, parent, column in FOREIGN_KEYS
        ]
    )


def relationship_profile(staging: Tables, links: DataFrame) -> DataFrame:
    """Compute match counts and rates for each relationship, using the output of ``count_feed_links``."""
    conformed = (
        staging[feed].select(
            *named_columns(
                rule=str(rule_id), n="1L", is_matched=f"{column} IS NOT NULL"
            )
        )
        for rule_id, (feed, column) in enumerate(_CONFORMED, len(FOREIGN_KEYS))
    )
    counts = named_columns(
        source_rows="sum(n)", matched_rows="sum(if(is_matched, n, 0))"
    )
    totals = union_all([links, *conformed]).groupBy("rule").agg(*counts)
    labels = [
        {"source": f"{child}.{column}", "target": f"{parent}.{column}"}
        for child, parent, column in FOREIGN_KEYS
    ]
    labels += [
        {"source": ".".join(source), "target": target}
        for source, target in _CONFORMED.items()
    ]
    result_columns = named_columns(
        unmatched_rows="source_rows - matched_rows",
        match_rate=safe_divide("matched_rows", "source_rows"),
        status="if(source_rows = matched_rows, 'OK', 'Need Review')",
    )
    return (
        with_labels(totals, "rule", labels, "source STRING, target STRING")
        .fillna(0)
        .select("*", *result_columns)
    )


def invalid_value_profile(staging: Tables, links: DataFrame) -> DataFrame:
    """Count and sample violations of each of sixteen business rules, using the output of ``count_feed_links``."""
    rules = [
        (child, f"{column} not in {parent}") for child, parent, column in FOREIGN_KEYS
    ]
    findings = [links.filter("NOT is_matched")]
    for feed, row_rules in _ROW_RULES.items():
        checks = [
            (rule_id, condition, sample_column)
            for rule_id, (_, condition, sample_column) in enumerate(
                row_rules, len(rules)
            )
        ]
        findings.append(run_row_checks(staging[feed], checks))
        rules += [(feed, name) for name, _, _ in row_rules]

    labels = [{"table_name": feed, "rule_name": name} for feed, name in rules]
    table_rows = union_all(
        staging[feed].select(*named_columns(table_name=quoted(feed)))
        for feed in _ROW_RULES
    )
    return (
        with_labels(
            summarize_findings(union_all(findings)),
            "rule",
            labels,
            "table_name STRING, rule_name STRING",
        )
        .join(table_rows.groupBy("table_name").count(), "table_name", "left")
        .select(
            "table_name",
            "rule_name",
            *named_columns(
                invalid_count="coalesce(issue_count, 0)",
                invalid_rate=f"coalesce({safe_divide('issue_count', 'count')}, 0)",
                example_values="coalesce(sample_values, '')",
            ),
        )
    )


def compute_line_measures(staging: Tables) -> DataFrame:
    """Return each staged line's category, numeric columns, five amounts and margin. Cost is null for unknown products."""
    products = members(staging, "products").select(
        "product_id", "category", "cost_price"
    )
    lines = skew_aware_join(staging["salesitems"], products, "product_id", "left")
    derived_columns = named_columns(
        **LINE_AMOUNTS,
        gross_margin=safe_divide(LINE_AMOUNTS["gross_profit"], "item_total"),
    )
    return lines.select("category", *_LINE_NUMERIC_COLUMNS, *derived_columns)


def category_profit(lines: DataFrame) -> DataFrame:
    """Sum the ``compute_line_measures`` amounts by category. Lines with a null category form their own group."""
    totals = named_columns(
        line_items="count(*)", **{amount: money_sum(amount) for amount in LINE_AMOUNTS}
    )
    return lines.groupBy("category").agg(*totals)


def source_histograms(staging: Tables, bins: int = 30) -> DataFrame:
    """Compute equal-width histograms of line margins and of differences between header and line totals."""
    margin_histogram = histograms(
        compute_line_measures(staging),
        {"gross_margin": ("gross_profit", "item_total")},
        bins,
    )
    diff_histogram = histograms(
        order_reconciliation(staging), {"amount_diff": ("amount_diff", "1")}, bins
    )
    return union_all([margin_histogram, diff_histogram]).withColumnRenamed(
        "count", "row_count"
    )


def outlier_profile(staging: Tables, lines: DataFrame) -> DataFrame:
    """Compute exact quantiles and Tukey outlier counts for ten measures, using the output of ``compute_line_measures``."""
    measures = _select_outlier_measures(staging, lines)
    return _as_outlier_profile(
        describe(list(measures.values()), _TAIL_QUANTILES), measures
    )


def approx_outlier_profile(staging: Tables, rank_error: float = 0.001) -> DataFrame:
    """Approximate ``outlier_profile`` using quantile sketches, for measures with too many distinct values to rank."""
    measures = _select_outlier_measures(staging, compute_line_measures(staging))
    stats = union_all(
        describe_approximately(df, _TAIL_QUANTILES, rank_error)
        for df in measures.values()
    )
    return _as_outlier_profile(stats, measures)


def _select_outlier_measures(staging: Tables, lines: DataFrame) -> dict[str, DataFrame]:
    return {
        "salesitems": lines.select(
            *_LINE_NUMERIC_COLUMNS, "gross_profit", "gross_margin"
        ),
        "sales": staging["sales"].select("total_amount"),
        "stock": staging["stock"].select("stock_quantity"),
    }


def _as_outlier_profile(stats: DataFrame, measures: Tables) -> DataFrame:
    when_clauses = " ".join(
        f"WHEN '{column}' THEN '{feed}'"
        for feed, df in measures.items()
        for column in df.columns
    )
    return stats.filter("value_count > 0").select(
        *named_columns(
            table_name=f"CASE measure {when_clauses} END", column_name="measure"
        ),
        *_OUTLIER_COLUMNS,
        "outlier_count",
        *named_columns(outlier_rate=safe_divide("outlier_count", "value_count")),
    )
