"""Byte-level language model using context-tree weighting (Willems, Shtarkov and Tjalkens 1995).

Each byte is encoded as eight binary decisions. Each decision has a context tree over the preceding
bytes, where every node holds a Krichevsky-Trofimov (KT) estimate. A node's weighted probability is the
mean of its KT estimate and the product of its children's weighted probabilities, which mixes all depths.

The tree is built from the corpus n-gram counts. Below the second level it is partitioned into subtrees
that tasks process independently. Only the top two levels (at most 65,535 nodes) are broadcast.
"""

import math
from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.scoring import CountModel

# End-of-text marker, also used to pad the initial context. This byte never occurs in valid UTF-8.
_BOUNDARY = 0xFF

_SHARED_LEVELS = 2

# Target number of n-grams in each group of subtrees.
_NGRAMS_PER_GROUP = 1 << 16


class ContextTreeModel(CountModel):
    """Context-tree weighting model over contexts of up to ``depth`` bytes of ASCII-lowercased text.

    Each byte of a text, plus an end marker, forms a key with its context, so ``bits_per_key`` is the
    code length per byte. Scoring does not update the tree, so repetition within a text is not rewarded.
    Null texts are treated as empty and duplicate rows are counted each time. With an empty corpus, each
    byte costs eight bits. A subtree has at most ``256 ** (depth - 1)`` n-grams regardless of corpus size.
    """

    def __init__(self, docs: DataFrame, text: str = "text", depth: int = 4):
        if not _SHARED_LEVELS <= depth <= 6:
            raise ValueError(f"The depth must be {_SHARED_LEVELS} to 6 bytes.")
        super().__init__(docs, text, partial(_encode_ngrams, depth=depth))
        self.depth = depth
        schema = "node BIGINT, zeros DOUBLE, ones DOUBLE, log_children DOUBLE"
        subtree_weights = self._by_subtree(
            self.counts, partial(_compute_subtree_weights, depth=depth), schema
        )
        totals = (
            subtree_weights.groupBy("node")
            .sum("zeros", "ones", "log_children")
            .toArrow()
            .sort_by("node")
        )
        self._top = _build_levels(
            _NodeCounts(*(column.to_numpy() for column in totals.columns)),
            _SHARED_LEVELS,
        )

    def evaluate(self, keys: DataFrame) -> DataFrame:
        depth = self.depth
        top_levels = keys.sparkSession.sparkContext.broadcast(self._top)
        return self._by_subtree(
            self.counts.unionByName(keys.selectExpr("key", "0L AS count")),
            lambda grams, counts: _predict(grams, counts, depth, top_levels.value),
            "key BIGINT, log10_p DOUBLE, known BOOLEAN",
        )

    def _by_subtree(
        self,
        df: DataFrame,
        func: Callable[[np.ndarray, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        def apply_to_group(group: pa.Table) -> pa.Table:
            return func(group["key"].to_numpy(), group["count"].to_numpy())

        last_two_bytes = f"shiftright(key, {8 * (self.depth - _SHARED_LEVELS)}) & 65535"
        num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        group = expr(
            f"pmod(xxhash64({last_two_bytes}), {max(num_partitions, self.distinct // _NGRAMS_PER_GROUP)})"
        )
        return (
            df.withColumn("group", group)
            .groupBy("group")
            .applyInArrow(apply_to_group, schema)
        )


class _NodeCounts(NamedTuple):
    """Partial counts per node. A node id is its context plus one byte: a leading 1 and the bits encoded so far."""

    node: np.ndarray
    zeros: np.ndarray
    ones: np.ndarray
    log_children: np.ndarray | None


class _Level:
    """Aggregated counts and weights for all nodes at one depth of the tree."""

    def __init__(self, counts: _NodeCounts):
        codes, nodes = pd.factorize(counts.node)
        self.nodes = pd.Index(nodes)
        self.zeros = np.bincount(codes, counts.zeros)
        self.ones = np.bincount(codes, counts.ones)
        log_kt = _log_gamma(self.zeros + 0.5) + _log_gamma(self.ones + 0.5)
        log_kt -= _log_gamma(self.zeros + self.ones + 1) + math.log(math.pi)
        if counts.log_children is None:
            self.log_weighted = log_kt
            self.own_weight = np.ones(len(nodes))
        else:
            log_total = np.logaddexp(log_kt, np.bincount(codes, counts.log_children))
            self.log_weighted = log_total - math.log(2)
            self.own_weight = np.exp(log_kt - log_total)

    def for_parents(self) -> _NodeCounts:
        """Return each node's contribution to its parent, whose context omits the oldest byte."""
        nodes = self.nodes.to_numpy()
        return _NodeCounts(
            nodes >> 16 << 8 | nodes & 0xFF, self.zeros, self.ones, self.log_weighted
        )

    def mix(self, nodes: np.ndarray, bits: np.ndarray, probs: np.ndarray) -> None:
        """Mix this level's KT estimates into ``probs``, the bit probabilities from deeper levels, in place."""
        indices = self.nodes.get_indexer(nodes)
        matched = np.flatnonzero(indices >= 0)
        zeros, ones, weight = (
            values[indices[matched]]
            for values in (self.zeros, self.ones, self.own_weight)
        )
        kt_probs = (np.where(bits[matched], ones, zeros) + 0.5) / (zeros + ones + 1)
        probs[matched] = weight * kt_probs + (1 - weight) * probs[matched]


def _encode_ngrams(texts: pa.Array, depth: int) -> Ragged:
    """Pack each byte and its context into one integer, with the oldest context byte least significant."""
    text = Ragged.of_bytes(pc.ascii_lower(texts))
    delimited = np.insert(text.values, np.repeat(text.bounds[:-1], depth), _BOUNDARY)
    padded = np.pad(delimited, (0, 8), constant_values=_BOUNDARY)
    windows = np.ndarray(len(delimited), "<i8", padded, strides=(1,))
    # Between two texts, only the first boundary byte is predicted.
    is_predicted = np.ones(len(delimited), bool)
    text_ends = text.bounds[1:] + depth * np.arange(1, len(text) + 1)
    is_predicted[text_ends[:, None] - np.arange(1, depth)] = False
    return Ragged.of_lengths(
        windows[is_predicted] & (256 ** (depth + 1) - 1), text.lengths + 1
    )


def _get_nodes_and_bits(
    grams: np.ndarray, depth: int, bit_index: int, context_bytes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each n-gram's node at level ``context_bytes`` for bit ``bit_index``, and the value of that bit."""
    byte, context = np.divmod(grams, 256**depth)
    return (
        context >> 8 * (depth - context_bytes) << 8 | (0x100 | byte) >> (8 - bit_index),
        byte >> (7 - bit_index) & 1,
    )


def _build_levels(node_counts: _NodeCounts, num_levels: int) -> list[_Level]:
    """Build ``num_levels`` levels bottom-up from ``node_counts`` and return them deepest first."""
    levels = [_Level(node_counts)]
    while len(levels) < num_levels:
        levels.append(_Level(levels[-1].for_parents()))
    return levels


def _build_subtree_levels(
    grams: np.ndarray, counts: np.ndarray, depth: int, bit_index: int
) -> list[_Level]:
    leaves, bits = _get_nodes_and_bits(grams, depth, bit_index, depth)
    return _build_levels(
        _NodeCounts(leaves, counts * (1 - bits), counts * bits, None),
        depth + 1 - _SHARED_LEVELS,
    )


def _compute_subtree_weights(
    grams: np.ndarray, counts: np.ndarray, depth: int
) -> pa.Table:
    roots = (
        _build_subtree_levels(grams, counts, depth, bit_index)[-1]
        for bit_index in range(8)
    )
    return pa.concat_tables(pa.table(level.for_parents()._asdict()) for level in roots)


def _predict(
    grams: np.ndarray, counts: np.ndarray, depth: int, top_levels: Sequence[_Level]
) -> pa.Table:
    """Return the log-probability of each query n-gram (count 0) under the tree of training n-grams (count > 0)."""
    query_grams = grams[counts == 0]
    train_grams = grams[counts > 0]
    counts = counts[counts > 0]
    log10_p = np.zeros(len(query_grams))
    for bit_index in range(8):
        probs = np.full(len(query_grams), 0.5)
        for context_bytes, level in zip(
            range(depth, -1, -1),
            [
                *_build_subtree_levels(train_grams, counts, depth, bit_index),
                *top_levels,
            ],
        ):
            level.mix(
                *_get_nodes_and_bits(query_grams, depth, bit_index, context_bytes),
                probs,
            )
        log10_p += np.log10(probs)
    return pa.table(
        {
            "key": query_grams,
            "log10_p": log10_p,
            "known": pd.Index(query_grams).isin(train_grams),
        }
    )


def _log_gamma(values: np.ndarray) -> np.ndarray:
    codes, uniques = pd.factorize(values)
    return np.fromiter(map(math.lgamma, uniques), float)[codes]
