"""Scores texts under count-based language models that are too large to broadcast.

A model converts a text to a sequence of keys, such as words, and assigns each key a log-probability.
The most frequent keys are broadcast, which resolves nearly all occurrences map-side and eliminates
skew. The remaining rare keys are scored by joining to the model. Both paths produce the same scores.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tillhouse.functions.columns import named_columns
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.counting import count_keys
from tillhouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.scratch import materialize

# Maximum number of keys broadcast per model, at 16 bytes each.
BROADCAST_KEYS = 1 << 20

_PARTIAL_SCORE_SCHEMA = (
    "STRUCT<length: BIGINT, known: BIGINT, log10_p: DOUBLE, rare: ARRAY<BIGINT>>"
)


class CountModel(ABC):
    """Base class for models backed by the materialized ``counts`` of all keys in the training texts."""

    def __init__(
        self, docs: DataFrame, text: str, extract_keys: Callable[[pa.Array], Ragged]
    ):
        self.keys_of = extract_keys
        self.counts = count_keys(
            docs, text, lambda texts: pa.array(extract_keys(texts).values), "BIGINT"
        )
        # Log-scale bands, each 10% wide, keep the histogram of counts to a few hundred rows at most.
        bands = self.counts.groupBy(expr("floor(log(1.1, count))"))
        histogram = bands.agg(
            *named_columns(least="min(count)", keys="count(*)", total="sum(count)")
        ).collect()
        self._bands = sorted(histogram, key=lambda band: -band["least"])
        self.distinct = sum(band["keys"] for band in histogram)
        self.total = sum(band["total"] for band in histogram)

    @abstractmethod
    def evaluate(self, keys: DataFrame) -> DataFrame:
        """Given distinct ``key`` values, return their ``log10_p`` and whether they are ``known`` from training."""

    def frequent_keys(self, limit: int) -> DataFrame:
        """Return the most frequent keys, using the lowest band threshold that selects at most ``limit`` keys."""
        cumulative_sizes = accumulate(band["keys"] for band in self._bands)
        thresholds = [
            band["least"]
            for band, size in zip(self._bands, cumulative_sizes)
            if size <= limit
        ]
        return self.counts.where(
            f"count >= {thresholds[-1]}" if thresholds else "false"
        ).select("key")


def score_texts(
    docs: DataFrame,
    models: Mapping[str, CountModel],
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per row of ``docs``, with its key and a score struct named after each model.

    The struct holds the text's ``length`` in keys, how many of them are ``known`` from training, the
    text's ``log10_p``, and its code length in ``bits_per_key``. All models share one scan. Null text
    is treated as empty, rows with null or duplicate keys are scored independently, and other columns
    are ignored.
    """
    models_by_slot = {
        f"model_{index}": model for index, model in enumerate(models.values())
    }
    broadcast = docs.sparkSession.sparkContext.broadcast
    broadcast_lookups = {
        slot: broadcast(_FrequentKeys.of(model))
        for slot, model in models_by_slot.items()
    }

    def score_frequent_keys(texts: pa.Array) -> Columns:
        return {
            slot: lookup.value.score(texts)
            for slot, lookup in broadcast_lookups.items()
        }

    texts = docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    scanned_df = with_computed_columns(
        texts,
        col("text"),
        score_frequent_keys,
        ", ".join(f"{slot} {_PARTIAL_SCORE_SCHEMA}" for slot in models_by_slot),
    )
    partial_scores = materialize(
        scanned_df.selectExpr(
            "monotonically_increasing_id() AS row", "id", *models_by_slot
        )
    )
    scored_df = partial_scores.withColumns(
        {slot: col(slot).dropFields("rare") for slot in models_by_slot}
    )
    score_cols = []
    for name, (slot, model) in zip(models, models_by_slot.items()):
        scored_df = scored_df.join(
            _score_rare_keys(partial_scores, slot, model), "row", "left"
        )
        known, log10_p = (
            f"({slot}.{field} + coalesce({slot}_{field}, 0))"
            for field in ("known", "log10_p")
        )
        bits_per_key = f"-{log10_p} * log2(10) / {slot}.length"
        totals = named_columns(
            length=f"{slot}.length",
            known=known,
            log10_p=log10_p,
            bits_per_key=bits_per_key,
        )
        score_cols.append(struct(*totals).alias(name))
    return scored_df.select(col("id").alias(key), *score_cols)


def _score_rare_keys(
    partial_scores: DataFrame, slot: str, model: CountModel
) -> DataFrame:
    rare_keys = partial_scores.selectExpr("row", f"explode({slot}.rare) AS key")
    key_scores = materialize(model.evaluate(rare_keys.select("key").distinct()))
    aggregations = {
        f"{slot}_known": "count_if(known)",
        f"{slot}_log10_p": "sum(log10_p)",
    }
    return (
        skew_aware_join(rare_keys, key_scores, "key")
        .groupBy("row")
        .agg(*named_columns(**aggregations))
    )


@dataclass
class _FrequentKeys:
    keys_of: Callable[[pa.Array], Ragged]
    keys: np.ndarray
    log10_p: np.ndarray

    @classmethod
    def of(cls, model: CountModel) -> "_FrequentKeys":
        table = (
            model.evaluate(model.frequent_keys(BROADCAST_KEYS))
            .select("key", "log10_p")
            .toArrow()
        )
        # Append a 0.0 sentinel for missing keys, which are looked up at index -1.
        return cls(
            model.keys_of,
            table["key"].to_numpy(),
            np.append(table["log10_p"].to_numpy(), 0.0),
        )

    def score(self, texts: pa.Array) -> pa.StructArray:
        keys = self.keys_of(texts)
        indices = self._index.get_indexer(keys.values)
        rare_keys = keys.pick(np.flatnonzero(indices < 0))
        sums = {
            "known": keys.lengths - rare_keys.lengths,
            "log10_p": keys.sums(self.log10_p[indices]),
        }
        return pa.record_batch(
            {"length": keys.lengths, **sums, "rare": rare_keys.to_lists()}
        ).to_struct_array()

    @cached_property
    def _index(self) -> pd.Index:
        return pd.Index(self.keys)
