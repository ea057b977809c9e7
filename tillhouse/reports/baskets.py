"""Market basket analysis: the products most often bought in the same order.

Small baskets are self-joined into product pairs, which is infeasible for a wholesale basket of a million
products. Instead, products that appear in exactly the same large baskets are grouped (the ``circle``
column), since they have the same top partners within those baskets. Both methods give exact counts.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from tillhouse.functions.columns import named_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.ordering import top_n_per_group
from tillhouse.operators.sets import union_all
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.model import DimensionalModel

# A basket with more products than this is not expanded into pairs.
LARGE_BASKET = 100


def cross_sell(
    model: DimensionalModel, partners: int = 10, min_shared: int = 2
) -> DataFrame:
    """Return each product's top partners that share at least ``min_shared`` orders with it, with confidence and lift.

    Partners are ranked by most shared orders, then fewest total orders, then lowest id. Quantities are ignored.
    """
    items_df = materialize(
        model.sales("product_id").select("sale_id", "product_id").distinct()
    )
    basket_sizes_df = materialize(items_df.groupBy("sale_id").count())
    large_baskets_df = materialize(
        basket_sizes_df.filter(f"count > {LARGE_BASKET}").selectExpr(
            "sale_id", "true AS is_large"
        )
    )
    flagged_df = skew_aware_join(items_df, large_baskets_df, "sale_id", "left")
    basket_hashes_sql = ", ".join(
        f"bit_xor(if(is_large, xxhash64({seed}, sale_id), NULL))" for seed in range(2)
    )
    agg_cols = named_columns(
        product_orders="count(*)",
        circle=f"if(bool_or(is_large), array({basket_hashes_sql}), NULL)",
    )
    products_df = materialize(flagged_df.groupBy("product_id").agg(*agg_cols))
    partners_df = products_df.toDF("partner_id", "partner_orders", "partner_circle")

    small_items_df = flagged_df.filter("is_large IS NULL").drop("is_large")
    small_pairs_df = small_items_df.join(
        small_items_df.toDF("sale_id", "partner_id"), "sale_id"
    )
    overlaps_df = _count_group_overlaps(flagged_df.filter("is_large"), products_df)
    shortlists_df = _shortlist_partners(overlaps_df, partners_df, partners + 1)
    large_pairs_df = skew_aware_join(
        products_df.filter("circle IS NOT NULL"), shortlists_df, "circle"
    )
    candidates_df = union_all(
        [small_pairs_df, large_pairs_df.select("product_id", "partner_id")]
    ).filter("product_id <> partner_id")
    pairs_df = materialize(
        candidates_df.groupBy("product_id", "partner_id").agg(
            *named_columns(in_small="count(sale_id)")
        )
    )

    enriched_df = skew_aware_join(
        skew_aware_join(pairs_df, products_df, "product_id"),
        partners_df,
        "partner_id",
        left_keys=pairs_df,
    )
    pair_counts_df = skew_aware_join(
        enriched_df, overlaps_df, ["circle", "partner_circle"], "left"
    )
    shared_orders_df = pair_counts_df.withColumn(
        "shared_orders", expr("in_small + coalesce(in_large, 0)")
    )
    frequent_pairs_df = shared_orders_df.filter(f"shared_orders >= {int(min_shared)}")
    top_partners_df = top_n_per_group(
        frequent_pairs_df,
        ["product_id"],
        [desc("shared_orders"), "partner_orders", "partner_id"],
        partners,
    )
    metric_cols = named_columns(
        confidence="shared_orders / product_orders",
        lift=f"double(shared_orders) * {basket_sizes_df.count()} / (double(product_orders) * partner_orders)",
    )
    count_cols = ("product_orders", "partner_orders", "shared_orders")
    return top_partners_df.select(
        "product_id", "position", "partner_id", *count_cols, *metric_cols
    )


def _count_group_overlaps(large_items_df: DataFrame, products: DataFrame) -> DataFrame:
    """Count the large baskets shared by each pair of product groups, including self-pairs."""
    groups_df = materialize(
        skew_aware_join(large_items_df, products, "product_id")
        .select("sale_id", "circle")
        .distinct()
    )
    partner_groups_df = groups_df.toDF("sale_id", "partner_circle")
    group_pairs_df = skew_aware_join(
        groups_df, partner_groups_df, "sale_id", right_keys=partner_groups_df
    )
    return materialize(
        group_pairs_df.groupBy("circle", "partner_circle").agg(
            *named_columns(in_large="count(*)")
        )
    )


def _shortlist_partners(
    overlaps_df: DataFrame, partners: DataFrame, length: int
) -> DataFrame:
    """Return each group's top partners in large baskets. Others can only outrank them through shared small baskets."""
    sort_cols = ["partner_orders", "partner_id"]
    top_members_df = top_n_per_group(
        partners.filter("partner_circle IS NOT NULL"),
        ["partner_circle"],
        sort_cols,
        length,
    )
    candidates_df = skew_aware_join(
        overlaps_df, materialize(top_members_df), "partner_circle"
    )
    top_partners_df = top_n_per_group(
        candidates_df, ["circle"], [desc("in_large"), *sort_cols], length
    )
    return materialize(top_partners_df.select("circle", "partner_id"))
