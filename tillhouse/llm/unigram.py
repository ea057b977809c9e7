"""A word-level unigram model, used as a baseline for evaluating other language models."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillhouse.functions.columns import named_columns
from tillhouse.llm.arrays import Ragged, split_on_whitespace
from tillhouse.llm.scoring import CountModel

_END_OF_TEXT = 0


class UnigramModel(CountModel):
    """Unigram model with additive ``smoothing``; out-of-vocabulary tokens share one extra pseudocount.

    Tokens are words split on ASCII whitespace, with A-Z lowercased, plus one end-of-text token per text.
    They are identified by a 64-bit hash. Null text is treated as empty, and rows are not deduplicated.
    """

    def __init__(self, docs: DataFrame, text: str = "text", smoothing: float = 0.1):
        super().__init__(docs, text, _tokens)
        self.smoothing = smoothing

    def evaluate(self, keys: DataFrame) -> DataFrame:
        smoothed_total = self.total + self.smoothing * (self.distinct + 1)
        log10_p = f"log10((coalesce(count, 0) + {self.smoothing}D) / {smoothed_total}D)"
        return keys.join(self.counts, "key", "left").select(
            "key", *named_columns(log10_p=log10_p, known="count IS NOT NULL")
        )


def _tokens(texts: pa.Array) -> Ragged:
    word_hashes = split_on_whitespace(pc.ascii_lower(texts)).hashes()
    return Ragged.of_lengths(
        np.insert(word_hashes.values, word_hashes.bounds[1:], _END_OF_TEXT).view(
            np.int64
        ),
        word_hashes.lengths + 1,
    )
