"""A self-join of documents on the Jaccard similarity of their word n-grams.

1. Documents with the same n-gram set are exact duplicates and share one representative set.
2. Sets are bucketed by their MinHash bands. Sets in oversized buckets are first reduced to their
   shared n-grams, and a bucket that is still too large for one task is split into tiles.
3. Candidates are verified on their full sets. Each tile emits a count and one link per member, so a
   group of near duplicates is never expanded into all its pairs.
4. The connected components of the links form the duplicate clusters (classes).
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, xxhash64

from tillhouse.functions.columns import named_columns
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.buckets import Buckets
from tillhouse.llm.components import connected_components
from tillhouse.llm.crowds import link_large_buckets
from tillhouse.llm.identity import wrap_with_identity, identity
from tillhouse.llm.minhash import Banding, build_ngram_sets, hash_sets
from tillhouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.scratch import materialize


class JaccardJoin:
    """Links documents whose lowercase word n-gram sets have a Jaccard similarity of at least ``threshold``.

    A pair exactly at the threshold is found with probability ``recall``, and more similar pairs with
    higher probability. There are no false positives. Words are split on ASCII whitespace. A text with
    fewer than ``ngram`` words yields one n-gram. Null and blank texts yield the empty set, so they
    match only each other. Rows with null or duplicate keys are treated as separate documents.
    ``docs`` is scanned more than once, and only its ``key`` and ``text`` columns affect matching.
    """

    def __init__(
        self,
        docs: DataFrame,
        *,
        threshold: float = 0.8,
        ngram: int = 5,
        recall: float = 0.9999,
        key: str = "doc_id",
        text: str = "text",
    ):
        self.banding = Banding.for_recall(threshold, recall)
        self._docs = docs
        self._threshold = threshold
        self._ngram = ngram
        self._key = key
        self._text = text

    def classes(self) -> DataFrame:
        """Return one row per document with its key, ``class_id``, ``class_size`` and ``n_links``.

        A class is a connected component of linked documents, identified by its smallest key. ``n_links``
        counts the other documents directly similar to this one, including exact duplicates.
        """
        id_cols = (
            col("identity.id").alias(self._key),
            col("leader.id").alias("class_id"),
        )
        return self._classified().select(*id_cols, "class_size", "n_links")

    def pairs(self) -> DataFrame:
        """Return all similar pairs of distinct sets, with ``left_id`` <= ``right_id``, and their ``jaccard``.

        A set is identified by its smallest document key; see ``representatives`` for the other keys. Unlike
        the other outputs, this one grows quadratically with the size of a near-duplicate group.
        """
        id_cols = named_columns(
            left_id="if(other < one, other, one)",
            right_id="if(other < one, one, other)",
        )
        return self._buckets.pairs().select(*id_cols, "jaccard")

    def representatives(self) -> DataFrame:
        """Return one row per document, mapping its key to the ``representative_id`` used in ``pairs``."""
        joined_df = skew_aware_join(
            self._sketches.select("identity", "digest"), self._sets, "digest"
        )
        return joined_df.select(
            col("identity.id").alias(self._key),
            col("first.id").alias("representative_id"),
        )

    def deduplicated(self) -> DataFrame:
        """Return the original row with the smallest key in each class. Most non-duplicate rows avoid the shuffle."""
        duplicates_df = materialize(
            self._classified()
            .filter("class_size > 1")
            .select("identity", "leader")
            .distinct()
        )
        identity_hash = xxhash64(identity(self._key, self._text))
        candidates_df, unique_df = BloomFilter(
            duplicates_df, xxhash64("identity")
        ).split(self._docs, identity_hash)
        distinct_candidates_df = wrap_with_identity(
            candidates_df, self._key, self._text
        ).dropDuplicates(["identity"])
        leaders_df = distinct_candidates_df.join(
            duplicates_df.filter("identity <> leader"), "identity", "left_anti"
        )
        return unique_df.union(leaders_df.select("document.*"))

    @cached_property
    def _sketches(self) -> DataFrame:
        """Each document's ``identity``, and the ``digest``, ``size`` and ``bands`` of its n-gram set."""
        ngram, banding = self._ngram, self.banding

        def compute_sketches(texts: pa.Array) -> Columns:
            sets = build_ngram_sets(texts, ngram)
            return {
                "digest": hash_sets(sets),
                "size": sets.lengths,
                "bands": banding.hashes(sets).to_lists(),
            }

        schema_ddl = "digest BINARY, size BIGINT, bands ARRAY<BIGINT>"
        return materialize(
            with_computed_columns(
                self._texts(), col("text"), compute_sketches, schema_ddl
            ).drop("text")
        )

    @cached_property
    def _sets(self) -> DataFrame:
        """Each distinct set, with its document count (``copies``) and smallest identity (``first``)."""
        aggregations = named_columns(
            copies="count(*)",
            first="min(identity)",
            size="any_value(size)",
            bands="any_value(bands)",
        )
        return materialize(self._sketches.groupBy("digest").agg(*aggregations))

    @cached_property
    def _buckets(self) -> Buckets:
        return Buckets(self._sets, self._grams_of, self._threshold)

    @cached_property
    def _links(self) -> DataFrame:
        """Edges from ``digest`` to ``root``, each adding ``partners`` to that digest's link count."""
        if (large_buckets := self._buckets.crowded) is None:
            return self._buckets.links()
        large_bucket_links = link_large_buckets(
            large_buckets.join(self._grams_of(large_buckets), "digest"),
            self.banding,
            self._threshold,
        )
        return self._buckets.links(within_crowds=False).unionByName(large_bucket_links)

    def _grams_of(self, sets: DataFrame) -> DataFrame:
        """Return ``grams`` by ``digest`` for the given sets. Recomputing a few sets is cheaper than storing all."""
        ngram = self._ngram

        def compute_ngrams(texts: pa.Array) -> Columns:
            ngram_sets = build_ngram_sets(texts, ngram)
            return {
                "digest": hash_sets(ngram_sets),
                "grams": ngram_sets.with_values(
                    ngram_sets.values.view(np.int64)
                ).to_lists(),
            }

        candidates_df, _ = BloomFilter(sets, xxhash64("first")).split(
            self._texts(), xxhash64("identity")
        )
        ngrams_df = with_computed_columns(
            candidates_df,
            col("text"),
            compute_ngrams,
            "digest BINARY, grams ARRAY<BIGINT>",
        )
        return ngrams_df.select("digest", "grams").dropDuplicates(["digest"])

    def _classified(self) -> DataFrame:
        """Return each document's ``identity``, class representative (``leader``), class size and link count."""
        labels = connected_components(
            self._links.select("digest", "root")
        ).withColumnRenamed("node", "digest")
        link_counts = self._links.groupBy("digest").agg(
            *named_columns(partners="sum(partners)")
        )
        joined_df = self._sets.join(link_counts, "digest", "left").join(
            labels, "digest", "left"
        )
        link_cols = named_columns(
            label="coalesce(label, digest)",
            n_links="copies - 1 + coalesce(partners, 0)",
        )
        linked_sets = materialize(
            joined_df.select("digest", "copies", "first", *link_cols).filter(
                "n_links > 0"
            )
        )
        classes = materialize(
            linked_sets.groupBy("label").agg(
                *named_columns(leader="min(first)", class_size="sum(copies)")
            )
        )
        set_classes = skew_aware_join(
            linked_sets.select("digest", "label", "n_links"), classes, "label"
        ).drop("label")
        doc_classes = skew_aware_join(
            self._sketches.select("identity", "digest"), set_classes, "digest", "left"
        ).drop("digest")
        return doc_classes.withColumn("leader", coalesce("leader", "identity")).fillna(
            {"class_size": 1, "n_links": 0}
        )

    def _texts(self) -> DataFrame:
        return self._docs.select(
            identity(self._key, self._text).alias("identity"),
            sanitize_text(self._text).alias("text"),
        )
