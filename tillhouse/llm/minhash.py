"""Word n-gram sets and MinHash LSH banding for finding similar sets (Broder 1997)."""

import math
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tillhouse.llm.arrays import Ragged, hash_ngrams, split_on_whitespace


class Banding(NamedTuple):
    """LSH parameters. Two sets are candidates if all ``rows`` MinHash values match in any of the ``bands``."""

    bands: int
    rows: int

    @classmethod
    def for_recall(
        cls, threshold: float, recall: float, max_hashes: int = 128
    ) -> "Banding":
        """Return the most selective banding within ``max_hashes`` that achieves ``recall`` at ``threshold``.

        Recall takes priority: ``max_hashes`` is exceeded if even single-row bands need more hashes.
        """
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "The threshold must lie in (0, 1] and the recall in (0, 1)."
            )

        def banding_for_rows(rows: int) -> "Banding":
            match_prob = threshold**rows
            return cls(
                (
                    1
                    if match_prob == 1
                    else math.ceil(math.log1p(-recall) / math.log1p(-match_prob))
                ),
                rows,
            )

        best = banding_for_rows(1)
        while math.prod(candidate := banding_for_rows(best.rows + 1)) <= max_hashes:
            best = candidate
        return best

    def recall_at(self, similarity: float) -> float:
        """Return the probability that two sets with this similarity become a candidate pair."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def hashes(self, sets: Ragged) -> Ragged:
        """Return a 64-bit hash for each band of each set, seeded by band index. Empty sets have no hashes."""
        members = (sets.values >> 32).astype(np.uint32)
        band_hashes = np.zeros((self.bands, len(sets.firsts)), np.uint64)
        for band, row in np.ndindex(self):
            scale, shift, weight = (
                xxh3_64_intdigest(f"{band} {row} {salt}") | 1 for salt in range(3)
            )
            permuted = members * np.uint32(scale & 0xFFFFFFFF) + np.uint32(shift >> 32)
            band_hashes[band] += (
                np.minimum.reduceat(permuted, sets.firsts) + np.uint64(1)
            ) * np.uint64(weight)
        return Ragged.of_lengths(
            band_hashes.T.ravel().view(np.int64), self.bands * (sets.lengths > 0)
        )


def build_ngram_sets(texts: pa.Array, ngram_size: int) -> Ragged:
    """Return each text's distinct lowercase word n-grams as sorted 64-bit hashes.

    A text with at least one word but fewer than ``ngram_size`` yields a single n-gram of all its words.
    """
    word_hashes = split_on_whitespace(pc.utf8_lower(texts)).hashes()
    is_ngram_start = word_hashes.room() >= ngram_size
    is_ngram_start[word_hashes.firsts] = True
    ngrams = word_hashes.with_values(hash_ngrams(word_hashes, ngram_size)).pick(
        np.flatnonzero(is_ngram_start)
    )
    for start, end in pairwise(ngrams.bounds.tolist()):
        ngrams.values[start:end].sort()
    is_first_occurrence = ngrams.values != np.roll(ngrams.values, 1)
    is_first_occurrence[ngrams.firsts] = True
    return ngrams.pick(np.flatnonzero(is_first_occurrence))


def hash_sets(sets: Ragged) -> list[bytes]:
    """Return a 128-bit digest of each sorted set."""
    return [
        xxh3_128_digest(sets.values[start:end])
        for start, end in pairwise(sets.bounds.tolist())
    ]
