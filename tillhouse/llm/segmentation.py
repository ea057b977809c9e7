"""Segments names such as ``bestonlinecasino`` into words using the Viterbi algorithm on word frequencies."""

import math
from collections.abc import Collection, Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.llm.arrays import extract_letter_words
from tillhouse.llm.counting import count_keys

MAX_WORD_LENGTH = 32

# Prior for out-of-vocabulary words, multiplied by the word's probability under a uniform character model.
UNKNOWN_WORD_PROBABILITY = 1e-3
_ALPHABET_SIZE = 26

# Minimum relative frequency assigned to caller-supplied words.
ASSUMED_WORD_FREQUENCY = 1e-4

_SEGMENT_CACHE_SIZE = 100_000


class Lexicon:
    """Lowercase words and their relative frequencies."""

    def __init__(self, frequencies: Mapping[str, float]):
        self._costs = {
            word: -math.log(frequency) for word, frequency in frequencies.items()
        }
        self._remembered: dict[str, list[str]] = {}

    def cost(self, word: str) -> float:
        """Return the negative log-probability of a word, with a fallback for out-of-vocabulary words."""
        known_cost = self._costs.get(word)
        return (
            len(word) * math.log(_ALPHABET_SIZE) - math.log(UNKNOWN_WORD_PROBABILITY)
            if known_cost is None
            else known_cost
        )

    def segment(self, name: str) -> list[str]:
        """Return the most likely segmentation of ``name``. Ties go to the split with the longer last word."""
        if name not in self._remembered:
            if len(self._remembered) >= _SEGMENT_CACHE_SIZE:
                self._remembered.clear()
            self._remembered[name] = self._viterbi(name)
        return self._remembered[name]

    def _viterbi(self, name: str) -> list[str]:
        best = [(0.0, 0)]
        for end in range(1, len(name) + 1):
            starts = range(max(0, end - MAX_WORD_LENGTH), end)
            best.append(
                min(
                    (best[start][0] + self.cost(name[start:end]), start)
                    for start in starts
                )
            )
        words, end = [], len(name)
        while end:
            start = best[end][1]
            words.append(name[start:end])
            end = start
        return words[::-1]


def learn_lexicon(
    docs: DataFrame,
    text: str | Column = "text",
    assumed_words: Collection[str] = (),
    min_share: float = 2e-6,
) -> Lexicon:
    """Build a lexicon from the alphabetic tokens in ``docs``, plus ``assumed_words``.

    Words with a relative frequency below ``min_share`` are treated as out of vocabulary. This caps the
    corpus words to broadcast at ``1 / min_share``, regardless of corpus size. Null texts are ignored.
    """
    counts = count_keys(
        docs,
        text,
        lambda texts: extract_letter_words(texts).spelled().view(pa.string()),
        "STRING",
    )
    (total,) = counts.selectExpr("coalesce(sum(count), 1)").first()
    frequent_words = (
        counts.filter(
            f"count >= {min_share * total}D AND length(key) <= {MAX_WORD_LENGTH}"
        )
        .toArrow()
        .to_pydict()
    )
    frequencies = {
        word: count / total
        for word, count in zip(frequent_words["key"], frequent_words["count"])
    }
    return Lexicon(
        frequencies
        | {
            word: max(frequencies.get(word, 0), ASSUMED_WORD_FREQUENCY)
            for word in assumed_words
        }
    )
