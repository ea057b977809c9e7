"""Quarantine for source rows rejected from the warehouse, with their rejection reasons."""

from pyspark.sql import DataFrame

from tillhouse.functions.columns import named_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.validation import Rule, validation_errors_sql
from tillhouse.sources.feeds import FEEDS, LINEAGE_COLUMNS, Tables
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.dimensions import members
from tillhouse.warehouse.matching import OrderSkew, match_orders

_UNKNOWN_PRODUCT = Rule("unknown product", "known_product_id")

# Referential integrity rules that exclude an otherwise valid row from its fact table.
_ORPHAN_RULES = {
    "sales": (Rule("unknown customer", "known_customer_id"),),
    "salesitems": (
        Rule("unknown order", "known_sale_id"),
        _UNKNOWN_PRODUCT,
        Rule("missing channel", "channel"),
    ),
    "stock": (_UNKNOWN_PRODUCT,),
}


def rejected_rows(raw: Tables, staging: Tables, feed: str) -> DataFrame:
    """Return a feed's invalid and orphaned rows with ``kind``, ``reason``, lineage and raw field values.

    Rejections are computed on ids alone, so only the few rejected rows are joined back to the raw data.
    """
    rules = _ORPHAN_RULES.get(feed, ())
    staged_df = staging[feed]
    for flag in (rule.required for rule in rules if rule.required.startswith("known_")):
        join_key = flag.removeprefix("known_")
        known_ids_df = _get_known_ids(staging, join_key).selectExpr(
            join_key, f"true AS {flag}"
        )
        staged_df = skew_aware_join(
            staged_df, known_ids_df, join_key, "left", left_keys=staging[feed]
        )
    rejection_cols = named_columns(
        kind="if(is_valid, 'orphan', 'invalid')",
        reason=(
            f"if(is_valid, {validation_errors_sql(rules)}, validation_errors)"
            if rules
            else "validation_errors"
        ),
    )
    rejected_df = materialize(
        staged_df.select("row_id", *rejection_cols).filter("reason <> ''").distinct()
    )
    map_args = ", ".join(f"'{field}', {field}" for field in FEEDS[feed].fields)
    return skew_aware_join(raw[feed], rejected_df, "row_id").select(
        *named_columns(table_name=f"'stg_{feed}'"),
        "row_id",
        *LINEAGE_COLUMNS,
        "kind",
        "reason",
        *named_columns(raw_fields=f"map({map_args})"),
    )


def _get_known_ids(staging: Tables, column: str) -> DataFrame:
    if column == "sale_id":
        return (
            match_orders(
                staging, _get_known_ids(staging, "customer_id"), OrderSkew(staging)
            )
            .select(column)
            .distinct()
        )
    return members(
        staging, {"customer_id": "customers", "product_id": "products"}[column]
    ).select(column)
