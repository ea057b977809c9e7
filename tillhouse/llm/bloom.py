"""A fixed-size Bloom filter that lets most non-matching rows skip a join.

The filter has no false negatives and is always followed by an exact join. A very large number of
keys raises the false positive rate, which affects performance but not correctness.
"""

from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, expr, struct

from tillhouse.functions.columns import named_columns

# A key's high bits select one of 2**21 blocks, which bounds the broadcast size. Three groups of its
# low bits each select one of that block's 64 bits.
_BLOCK_BITS = 21
_HASH_SHIFTS = (0, 6, 12)

_BLOCK_EXPR = f"shiftrightunsigned(_hash, {64 - _BLOCK_BITS})"
_MASK_EXPR = " | ".join(
    f"shiftleft(1L, int(shiftright(_hash, {shift}) & 63))" for shift in _HASH_SHIFTS
)


class BloomFilter:
    """A blocked Bloom filter built from a column of well-mixed 64-bit hashes over a materialized DataFrame."""

    def __init__(self, df: DataFrame, hash_col: Column):
        block_groups = df.select(hash_col.alias("_hash")).groupBy(
            *named_columns(_block=_BLOCK_EXPR)
        )
        self._blocks = block_groups.agg(*named_columns(_bits=f"bit_or({_MASK_EXPR})"))

    def split(self, df: DataFrame, hash_col: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without shuffling it."""
        hashed_df = df.select(
            struct("*").alias("row"), hash_col.alias("_hash")
        ).withColumn("_block", expr(_BLOCK_EXPR))
        probed_df = hashed_df.join(broadcast(self._blocks), "_block", "left")
        might_contain = f"(({_MASK_EXPR}) & ~coalesce(_bits, 0)) = 0"
        return probed_df.filter(might_contain).select("row.*"), probed_df.filter(
            f"NOT {might_contain}"
        ).select("row.*")

    def for_tasks(self) -> "BloomProbe":
        """Collect the filter into a ``BloomProbe`` for membership tests in Python tasks."""
        return BloomProbe(
            *(column.to_numpy() for column in self._blocks.toArrow().columns)
        )


class BloomProbe:
    """An in-memory copy of the non-zero blocks of a ``BloomFilter``."""

    def __init__(self, block_indices: np.ndarray, bits: np.ndarray):
        self._numbers, self._bits = block_indices, bits

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the unsigned hashes that the filter might contain."""
        mask = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in _HASH_SHIFTS]
        )
        return self._all_blocks[hashes >> (64 - _BLOCK_BITS)] & mask == mask

    @cached_property
    def _all_blocks(self) -> np.ndarray:
        blocks = np.zeros(1 << _BLOCK_BITS, np.uint64)
        blocks[self._numbers] = self._bits.view(np.uint64)
        return blocks
