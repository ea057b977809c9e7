"""Link similar sets in large LSH buckets without an all-pairs comparison.

Large buckets come from templates and boilerplate: texts that share much of their content and are
otherwise unique. An n-gram found in only one set contributes to unions but never to an intersection.
Removing those n-grams leaves the set's *core*. A set whose core is too small a fraction of it cannot
reach the similarity threshold. Sets with the same size and core are *equivalent*: they have identical
Jaccard similarity to every other set, so only one representative per group is compared.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from tillhouse.functions.columns import named_columns
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.buckets import Buckets
from tillhouse.llm.minhash import Banding, hash_sets
from tillhouse.llm.tasks import Columns, with_computed_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.scratch import materialize


def link_large_buckets(
    sets: DataFrame, banding: Banding, threshold: float
) -> DataFrame:
    """Compute ``Buckets.links`` for sets with a ``grams`` column, linking equivalent sets through a synthetic node."""
    candidates = _with_cores(
        materialize(sets.withColumn("row", monotonically_increasing_id())),
        banding,
        threshold,
    )
    shared_aggs = {name: f"any_value({name})" for name in ("size", "grams", "bands")}
    core_aggs = named_columns(copies="sum(copies)", first="min(first)", **shared_aggs)
    cores = materialize(
        candidates.groupBy(*named_columns(digest="core")).agg(*core_aggs)
    )
    # Cores are at least as similar as their full sets, so banding on cores does not reduce LSH recall.
    core_links = Buckets(
        cores.drop("grams"), lambda _: cores.select("digest", "grams"), threshold
    ).links()

    partner_counts = core_links.groupBy("digest").agg(
        *named_columns(others="sum(partners)")
    )
    similar_within_group = (
        f"size(grams) / (2 * size - size(grams)) >= {float(threshold)}D"
    )
    count_cols = named_columns(
        core="digest",
        others="coalesce(others, 0)",
        twins=f"if({similar_within_group}, copies, NULL)",
    )
    core_counts = materialize(
        cores.join(partner_counts, "digest", "left").select(*count_cols)
    )
    link_cols = named_columns(
        root="core", partners="others + coalesce(twins - copies, 0)"
    )
    set_links = skew_aware_join(
        candidates.select("digest", "copies", "core"), core_counts, "core"
    ).select("digest", *link_cols)
    return materialize(set_links.filter("partners > 0")).unionByName(core_links)


def _with_cores(sets: DataFrame, banding: Banding, threshold: float) -> DataFrame:
    """Return sets that can reach the threshold, with their core's ``grams``, ``bands`` and a ``core`` grouping key."""

    def hash_cores(gram_lists: pa.ListArray) -> Columns:
        cores = Ragged.of_lists(gram_lists)
        bands = banding.hashes(cores.with_values(cores.values.view(np.uint64)))
        return {"core": hash_sets(cores), "bands": bands.to_lists()}

    by_gram = sets.selectExpr("row", "explode(grams) AS gram").groupBy("gram")
    unique_grams = by_gram.agg(
        *named_columns(holders="count(*)", row="min(row)")
    ).filter("holders = 1")
    joined = sets.join(
        unique_grams.groupBy("row").agg(*named_columns(unique="collect_list(gram)")),
        "row",
        "left",
    )
    pruned = joined.withColumn(
        "grams", expr("coalesce(array_except(grams, `unique`), grams)")
    ).drop("row", "unique")
    candidates = pruned.filter(f"size(grams) / size >= {float(threshold)}D")
    hashed = with_computed_columns(
        candidates, col("grams"), hash_cores, "core BINARY, bands ARRAY<BIGINT>"
    )
    return materialize(
        hashed.withColumn("core", expr("concat(core, binary(string(size)))"))
    )
