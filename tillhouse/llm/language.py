"""Language identification for texts that may mix several languages.

Each language is a byte-level Markov model of words, built from n-gram counts. A text is modelled as a
mixture in which each word comes from one language. Expectation-maximisation (EM) estimates the mixture
weights, and a per-language penalty determines how many languages are selected.
"""

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillhouse.functions.columns import named_columns
from tillhouse.llm.arrays import GOLDEN_RATIO_64, Ragged, Words, extract_letter_words
from tillhouse.llm.tasks import (
    Columns,
    chunk_ranges,
    map_batches,
    sanitize_text,
    with_computed_columns,
)

UNDETERMINED = "und"

# N-grams of one to four bytes are counted in 2**18 hash buckets: one megabyte per language.
ORDER = 4
BUCKET_BITS = 18
MAX_LANGUAGES = 256

# Smoothing pseudo-count given to the next lower-order estimate.
BACKOFF_WEIGHT = 8.0

# Cap on a single word's evidence against a language, in nats, since any text may contain a foreign name.
WORD_EVIDENCE = 12.0

# Each additional language must improve the log-likelihood by this multiple of log(1 + words).
LANGUAGE_PENALTY = 4.0

# Iteration counts are fixed so that a text's result does not depend on the other texts in its batch.
EM_STEPS, REFIT_STEPS = 12, 3

_WORD_END = ord(" ")


@dataclass(frozen=True)
class LanguageModel:
    """The trained languages in alphabetical order, with a row of n-gram counts for each."""

    languages: tuple[str, ...]
    counts: np.ndarray

    def log_likelihoods(self, words: pa.BinaryArray) -> np.ndarray:
        """Return word log-likelihoods with one row per language and a final row for the random-byte baseline."""
        word_bytes = _append_word_terminators(words)
        buckets = _get_ngram_buckets(word_bytes)
        unigram_buckets = _hash_to_bucket(np.arange(256, dtype=np.uint64))
        rows = []
        for counts in self.counts:
            probs = np.float32(1 / 256)
            context_counts = counts[unigram_buckets].sum()
            for bucket in buckets:
                ngram_counts = np.minimum(counts.take(bucket), context_counts)
                probs = (ngram_counts + BACKOFF_WEIGHT * probs) / (
                    context_counts + BACKOFF_WEIGHT
                )
                context_counts = np.roll(ngram_counts, 1)
                context_counts[word_bytes.firsts] = counts[unigram_buckets[_WORD_END]]
            rows.append(
                word_bytes.sums(np.log(np.maximum(probs, np.finfo(np.float32).tiny)))
            )
        return np.array([*rows, -np.log(256) * word_bytes.lengths], np.float32)


def train_language_model(
    docs: DataFrame, text: str = "text", language: str = "lang"
) -> LanguageModel:
    """Train a model by counting n-grams in texts with a non-null language. Duplicate rows are counted each time.

    Languages whose texts contain no letters are omitted. Raises ``ValueError`` if there are more than
    ``MAX_LANGUAGES`` languages, because the model is broadcast.
    """
    texts = docs.select(
        col(language).cast("string").alias("lang"), sanitize_text(text).alias("text")
    )
    labelled = texts.filter("lang IS NOT NULL")
    if len(labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)) > MAX_LANGUAGES:
        raise ValueError(
            f"Column {language} names more than {MAX_LANGUAGES} languages."
        )
    partial_counts = map_batches(
        labelled, _count_ngrams, "lang STRING, bucket INT, count BIGINT"
    )
    totals = (
        partial_counts.groupBy("lang", "bucket")
        .agg(*named_columns(count="sum(count)"))
        .toArrow()
    )
    languages = totals["lang"].unique().sort()
    counts = np.zeros((len(languages), 1 << BUCKET_BITS), np.float32)
    counts[
        pc.index_in(totals["lang"], languages).to_numpy(), totals["bucket"].to_numpy()
    ] = totals["count"].to_numpy()
    return LanguageModel(tuple(languages.to_pylist()), counts)


def identify_languages(
    docs: DataFrame, model: LanguageModel, text: str = "text"
) -> DataFrame:
    """Add document-level language predictions without a shuffle, preserving all other columns.

    - ``languages``: the detected languages and their share of the words, in descending order. Words that
      match no trained language, such as those in another script, are reported as ``und``.
    - ``lang_pred``: the trained language with the largest share, with ties broken alphabetically.
    - ``score``: that share multiplied by the probability that its words are not all from another language.

    Null texts, texts without letters and all texts scored with an empty model get ``und``, a score
    of 0 and an empty array. Existing columns with these three names are overwritten.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    schema = "lang_pred STRING, score DOUBLE, languages ARRAY<STRUCT<lang: STRING, share: DOUBLE>>"
    return with_computed_columns(
        docs,
        sanitize_text(text),
        lambda texts: _identify_batch(broadcast_model.value, texts),
        schema,
    )


class _Mixtures:
    """Mixture models for a chunk of texts. Arrays have one row per component and one column per text or word."""

    def __init__(self, words: Words, log_likelihoods: np.ndarray):
        self.words, counts = words.tallies()
        self.counts = counts.astype(np.float32)
        self.sizes = words.ids.lengths.astype(np.float32)
        log_ratios = np.maximum(
            log_likelihoods - log_likelihoods.max(axis=0), -WORD_EVIDENCE
        )
        self.likelihoods = np.exp(log_ratios).take(self.words.values, axis=1)

    def fit(self, shares: np.ndarray, steps: int) -> tuple[np.ndarray, np.ndarray]:
        """Run ``steps`` EM iterations and return the shares and per-text log-likelihoods. Zero shares stay zero."""
        for _ in range(steps):
            gradient = self.words.sums(
                self.likelihoods * (self.counts / self._mixed(shares))
            )
            shares = shares * gradient / np.maximum(self.sizes, 1)
        return shares, self.words.sums(self.counts * np.log(self._mixed(shares)))

    def select(
        self, full_shares: np.ndarray, max_log_likelihood: np.ndarray
    ) -> np.ndarray:
        """Refit each text's top k components for increasing k and return the shares with the best penalised score."""
        ranks = (-full_shares).argsort(axis=0, kind="stable").argsort(axis=0)
        penalty = LANGUAGE_PENALTY * np.log1p(self.sizes)
        best_shares = np.zeros_like(full_shares)
        best_score = np.full(len(self.sizes), -np.inf)
        for k in range(1, len(full_shares) + 1):
            can_improve = max_log_likelihood - k * penalty > best_score
            if not can_improve.any():
                break
            shares, log_likelihood = self.fit(full_shares * (ranks < k), REFIT_STEPS)
            score = log_likelihood - k * penalty
            improved = can_improve & (score > best_score)
            best_shares[:, improved], best_score[improved] = (
                shares[:, improved],
                score[improved],
            )
        return best_shares

    def certainty(self, shares: np.ndarray, predictions: np.ndarray) -> np.ndarray:
        """Return the posterior probability of each text's predicted language, given the words assigned to it."""
        is_predicted = np.arange(len(shares))[:, None] == predictions
        assigned_counts = (
            self.counts * self._mixed(shares * is_predicted) / self._mixed(shares)
        )
        log_likelihoods = self.words.sums(np.log(self.likelihoods) * assigned_counts)
        odds = np.exp(log_likelihoods - log_likelihoods.max(axis=0))
        return (odds * is_predicted).sum(axis=0) / odds.sum(axis=0)

    def _mixed(self, shares: np.ndarray) -> np.ndarray:
        return np.einsum("kw,kw->w", self.words.spread(shares), self.likelihoods)


def _identify_batch(model: LanguageModel, texts: pa.Array) -> Columns:
    words = extract_letter_words(
        texts if model.languages else pa.repeat("", len(texts))
    )
    labels = pa.array([*model.languages, UNDETERMINED])
    mixtures = _Mixtures(words, model.log_likelihoods(words.distinct))
    full_shares, max_log_likelihood = mixtures.fit(
        np.ones((len(labels), len(texts)), np.float32), EM_STEPS
    )
    shares = mixtures.select(full_shares, max_log_likelihood)

    # If only the random-byte baseline was selected, fall back to the full mixture to find the closest language.
    candidate_shares = np.where(shares[:-1].any(axis=0), shares, full_shares)
    candidate_shares[-1] = np.where(mixtures.sizes > 0, -1, 1)
    predictions = candidate_shares.argmax(axis=0)
    score = shares[predictions, np.arange(len(texts))] * mixtures.certainty(
        shares, predictions
    )

    order = (-shares.T).argsort(axis=1, kind="stable")
    sorted_shares = np.take_along_axis(shares.T, order, axis=1).clip(0, 1)
    selected = Ragged.of_lengths(
        sorted_shares[sorted_shares > 0], (sorted_shares > 0).sum(axis=1)
    )
    structs = pa.StructArray.from_arrays(
        [labels.take(order[sorted_shares > 0]), selected.values], ["lang", "share"]
    )
    return {
        "lang_pred": labels.take(predictions),
        "score": score.clip(0, 1),
        "languages": selected.to_lists(structs),
    }


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = defaultdict(lambda: np.zeros(1 << BUCKET_BITS, np.int64))
    for batch in batches:
        for language in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], language))
            for chunk in chunk_ranges(texts):
                words = extract_letter_words(texts[chunk])
                word_bytes = _append_word_terminators(words.distinct)
                weights = word_bytes.spread(np.bincount(words.ids.values))
                for bucket in _get_ngram_buckets(word_bytes):
                    np.add.at(totals[language.as_py()], bucket, weights)
    for language, counts in totals.items():
        nonzero = np.flatnonzero(counts)
        yield {
            "lang": pa.repeat(language, len(nonzero)),
            "bucket": nonzero,
            "count": counts[nonzero],
        }


def _append_word_terminators(words: pa.BinaryArray) -> Ragged:
    word_bytes = Ragged.of_bytes(words)
    return Ragged.of_lengths(
        np.insert(word_bytes.values, word_bytes.bounds[1:], _WORD_END),
        word_bytes.lengths + 1,
    )


def _get_ngram_buckets(word_bytes: Ragged) -> list[np.ndarray]:
    """For each order, return the bucket of the n-gram ending at each byte. Words are left-padded with terminators."""
    grams = [word_bytes.values.astype(np.uint64)]
    for length in range(1, ORDER):
        context = np.roll(grams[-1], 1)
        context[word_bytes.firsts] = int.from_bytes([_WORD_END] * length)
        grams.append(context << 8 | grams[0])
    return [_hash_to_bucket(gram) for gram in grams]


def _hash_to_bucket(grams: np.ndarray) -> np.ndarray:
    return (grams * GOLDEN_RATIO_64 >> (64 - BUCKET_BITS)).view(np.int64)
