"""Per-buyer features and their distributions across the customer base."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from tillhouse.functions.calendar import date_literal
from tillhouse.functions.columns import (
    cast_money,
    money_sum,
    named_columns,
    percentage,
    safe_divide,
)
from tillhouse.operators import ranks
from tillhouse.operators.distribution import QUARTILES, describe, histograms
from tillhouse.operators.ordering import add_running_totals
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.model import DimensionalModel

NUMERIC_FEATURES = (
    "recency_days",
    "frequency",
    "monetary",
    "avg_order_value",
    "tenure_days",
    "discount_usage_pct",
)

# Features with an absolute skewness above this threshold should be log-transformed.
SKEWNESS_THRESHOLD = 1.5

_PROFILE_COLUMNS = ("customer_id", "age_range", "country", "signup_date")


def build_customer_base(model: DimensionalModel) -> DataFrame:
    """Return all customers with their order aggregates, which are null for customers with no orders.

    Aggregating before the join avoids data skew from trade customers with many orders.
    """
    channel_totals_df = (
        model.orders_to_aggregate()
        .groupBy("customer_key", "channel_name")
        .agg(
            *named_columns(
                orders="count(*)",
                discounted="count_if(is_discounted)",
                spend="sum(total_amount)",
                first_day="min(sale_date)",
                last_day="max(sale_date)",
            )
        )
    )
    customer_totals_df = channel_totals_df.groupBy("customer_key").agg(
        *named_columns(
            first_purchase_date="min(first_day)",
            last_purchase_date="max(last_day)",
            frequency="sum(orders)",
            discounted_orders="sum(discounted)",
            monetary=money_sum("spend"),
            preferred_channel="min(struct(-orders, channel_name)).channel_name",
        )
    )
    return model.customers(*_PROFILE_COLUMNS).join(
        customer_totals_df, "customer_key", "left"
    )


def customer_features(model: DimensionalModel) -> DataFrame:
    """Run ``build_buyer_features`` on a materialised customer base so that repeated reads are cheap."""
    return build_buyer_features(
        materialize(build_customer_base(model).filter("frequency > 0"))
    )


def build_buyer_features(base_df: DataFrame) -> DataFrame:
    """Compute RFM, tenure, discount usage and preferred channel for the buyers in ``build_customer_base`` output.

    Recency is measured as of the day after the latest order across all customers.
    """
    buyers_df = base_df.filter("frequency > 0")
    (last_sale_date,) = buyers_df.selectExpr("max(last_purchase_date)").first()
    return buyers_df.select(
        *_PROFILE_COLUMNS,
        "last_purchase_date",
        *named_columns(
            recency_days=f"datediff({date_literal(last_sale_date)}, last_purchase_date) + 1"
        ),
        "frequency",
        "monetary",
        *named_columns(
            avg_order_value=safe_divide("monetary", "frequency"),
            tenure_days="greatest(datediff(last_purchase_date, signup_date), 0)",
        ),
        "preferred_channel",
        # Round the percentage half up to two decimal places using integer arithmetic.
        *named_columns(
            discount_usage_pct="((20000 * discounted_orders + frequency) DIV (2 * frequency)) / 100"
        ),
    )


def feature_distributions(features: DataFrame) -> DataFrame:
    """Compute summary statistics and skewness for the numeric features."""
    return describe([features.select(*NUMERIC_FEATURES)], {"p95": 0.95}).select(
        *named_columns(feature="measure"),
        "value_count",
        "mean_value",
        "std_dev",
        "min_value",
        *QUARTILES,
        "p95",
        "max_value",
        "skewness",
        *named_columns(is_skewed=f"(abs(skewness) > {SKEWNESS_THRESHOLD}) IS TRUE"),
    )


def feature_histograms(features: DataFrame, bins: int = 30) -> DataFrame:
    """Count customers per equal-width bin of each numeric feature."""
    fractions = {name: (name, "1") for name in NUMERIC_FEATURES} | {
        "avg_order_value": ("monetary", "frequency"),
        "discount_usage_pct": ("CAST(discount_usage_pct AS DECIMAL(5, 2))", "1"),
    }
    return histograms(features, fractions, bins).withColumnsRenamed(
        {"measure": "feature", "count": "customers"}
    )


def order_frequency(features: DataFrame) -> DataFrame:
    """Count customers by number of orders placed."""
    return features.groupBy("frequency").agg(*named_columns(customers="count(*)"))


def spearman_matrix(features: DataFrame) -> DataFrame:
    """Compute Spearman rank correlations between the numeric features."""
    return ranks.spearman_matrix(features, "customer_id", NUMERIC_FEATURES)


def pareto_curve(features: DataFrame, cutoff_pct: float = 80) -> DataFrame:
    """Compute cumulative revenue share by descending spend and flag the first customer to reach the cutoff."""
    spend_df = features.select(
        "customer_id", "monetary", *named_columns(customers="1L")
    )
    threshold_sql = f"total_monetary * {cutoff_pct}BD"
    cutoff_condition = f"running_monetary * 100 >= {threshold_sql} AND ((running_monetary - monetary) * 100 < {threshold_sql} OR position = 1)"
    return (
        add_running_totals(
            spend_df, [desc("monetary"), "customer_id"], ["monetary", "customers"]
        )
        .withColumnRenamed("running_customers", "position")
        .select(
            "customer_id",
            "position",
            "monetary",
            *named_columns(
                cum_revenue=cast_money("running_monetary"),
                cum_revenue_pct=percentage("running_monetary", "total_monetary"),
                cum_customer_pct=percentage("position", "total_customers"),
                is_cutoff=f"total_monetary > 0 AND {cutoff_condition}",
            ),
        )
    )
