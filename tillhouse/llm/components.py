"""Distributed connected components for graphs too large for one machine."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from tillhouse.functions.columns import named_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.scratch import materialize


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Given a two-column edge list, return each ``node`` with the minimum node id in its component as its ``label``.

    The minimum node itself may be omitted. Each iteration relabels every node to its smallest lower-id neighbour
    and materializes the contracted graph. Node ids should be hashes: when their order is independent of the
    graph structure, even a long chain shrinks by a constant fraction per iteration.
    """
    edges_df = _materialize_edges(edges_df.toDF("low", "high"))
    mappings = []
    labels_df = edges_df.selectExpr("high AS node", "low AS label").limit(0)
    while not edges_df.isEmpty():
        mapping_df = materialize(
            edges_df.groupBy(*named_columns(node="high")).agg(
                *named_columns(label="min(low)")
            )
        )
        mappings.append(mapping_df)
        edges_df = _materialize_edges(
            _relabel_nodes(
                _relabel_nodes(edges_df, "low", mapping_df, edges_df),
                "high",
                mapping_df,
                edges_df,
            )
        )
    for mapping_df in reversed(mappings):
        later_labels_df = labels_df.join(mapping_df, "node", "left_anti")
        labels_df = materialize(
            _relabel_nodes(mapping_df, "label", labels_df, mapping_df).unionByName(
                later_labels_df
            )
        )
    return labels_df


def _materialize_edges(edges_df: DataFrame) -> DataFrame:
    normalized_df = edges_df.filter("low <> high").select(
        *named_columns(low="least(low, high)", high="greatest(low, high)")
    )
    return materialize(normalized_df.distinct())


def _relabel_nodes(
    df: DataFrame, column: str, mapping_df: DataFrame, left_keys_df: DataFrame
) -> DataFrame:
    joined_df = skew_aware_join(
        df,
        mapping_df.select("node", "label").toDF(column, "new"),
        column,
        "left",
        left_keys=left_keys_df,
    )
    return joined_df.withColumn(column, coalesce("new", column)).select(*df.columns)
