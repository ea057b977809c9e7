"""URL filtering with explicit rules, falling back to a naive Bayes classifier on the words in the URL."""

import re
from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_overlap,
    coalesce,
    col,
    concat,
    expr,
    get,
    lit,
    regexp_extract,
    translate,
    when,
)
from xxhash import xxh3_64_intdigest

from tillhouse.functions.columns import nested_literal
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.segmentation import Lexicon
from tillhouse.llm.tasks import (
    Columns,
    map_batches,
    sanitize_text,
    with_computed_columns,
)

ALLOW, BLOCK = "allow", "block"

# Host keywords that indicate gambling, adult content, drug sales, advertising or fraud.
UNWANTED_WORDS = (
    *("casino", "poker", "bets", "betting", "jackpot", "roulette", "slots"),
    *("adult", "porn", "xxx", "escort"),
    *("pills", "viagra", "steroids"),
    *("ads", "adserver", "clickbait", "popunder"),
    *("spam", "scam", "phishing", "malware", "warez", "keygen"),
)

# Number of feature hashing buckets. Fixes the classifier's weights at 8 MB regardless of vocabulary size.
NUM_BUCKETS = 1 << 20

# Interpolation weight of the pooled word distribution in each class's distribution. Additive smoothing
# would bias every rare word towards the minority class.
SMOOTHING = 0.1

_HOST_AND_PATH = r"://([^/?#]*+)([^?#]*+)"
_LETTER_RUN = re.compile(r"[^\W\d_]+")


class UrlRule(NamedTuple):
    """An allow or block rule for a host and its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class UrlClassifier:
    """Multinomial naive Bayes model: the prior log-odds of blocking and a log-likelihood ratio per hash bucket."""

    lexicon: Lexicon
    prior: float
    weights: np.ndarray


def with_url_words(
    pages: DataFrame, lexicon: Lexicon, url_col: str = "url"
) -> DataFrame:
    """Add or replace ``host_words`` and ``path_words`` by segmenting each run of letters into its most likely words."""
    broadcast_lexicon = pages.sparkSession.sparkContext.broadcast(lexicon)
    schema = "host_words ARRAY<STRING>, path_words ARRAY<STRING>"
    return with_computed_columns(
        pages,
        concat(*_extract_host_and_path(url_col)),
        lambda host_paths: _extract_url_words(broadcast_lexicon.value, host_paths),
        schema,
    )


def has_unwanted_host(words: Collection[str] = UNWANTED_WORDS) -> Column:
    """Check whether ``host_words`` contains any of ``words``. Serves as a weak label when manual labels are unavailable."""
    return arrays_overlap("host_words", nested_literal(list(words), "ARRAY<STRING>"))


def learn_url_classifier(
    pages: DataFrame, lexicon: Lexicon, is_blocked: Column, url_col: str = "url"
) -> UrlClassifier:
    """Train on URL word counts labelled by ``is_blocked``, which may reference the columns from ``with_url_words``.

    Rows with a null label are dropped, and rows are not deduplicated. If either class has no words,
    the classifier allows every URL.
    """
    tokenized = with_url_words(pages, lexicon, url_col)
    examples = tokenized.select(
        is_blocked.alias("is_blocked"),
        concat("host_words", "path_words").alias("words"),
    )
    partial_counts = map_batches(
        examples.dropna(), _count_words, "bucket INT, allowed BIGINT, blocked BIGINT"
    )
    buckets, *class_counts = (
        column.to_numpy()
        for column in partial_counts.groupBy("bucket")
        .sum("allowed", "blocked")
        .toArrow()
    )
    counts = np.zeros((2, NUM_BUCKETS + 1))
    counts[:, buckets] = class_counts
    word_counts = counts[:, :NUM_BUCKETS]
    url_counts = counts[:, NUM_BUCKETS]
    weights = np.zeros(NUM_BUCKETS)
    if not word_counts.any(axis=1).all():
        return UrlClassifier(lexicon, -np.inf, weights)
    seen_buckets = np.flatnonzero(word_counts.any(axis=0))
    class_probs = word_counts[:, seen_buckets] / word_counts.sum(axis=1, keepdims=True)
    pooled_probs = word_counts[:, seen_buckets].sum(axis=0) / word_counts.sum()
    allowed_log_probs, blocked_log_probs = np.log(
        (1 - SMOOTHING) * class_probs + SMOOTHING * pooled_probs
    )
    weights[seen_buckets] = blocked_log_probs - allowed_log_probs
    return UrlClassifier(lexicon, float(np.log(url_counts[1] / url_counts[0])), weights)


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
) -> DataFrame:
    """Add ``host``, ``path``, their words, ``block_probability``, the matching ``rule`` and the ``verdict``.

    The host runs from the first ``://`` up to ``/``, ``?`` or ``#``, with A-Z lowercased, and the
    path from there up to ``?`` or ``#``. The longest matching rule applies, with ties broken by list
    order. If none matches, a URL is blocked if it contains a word and ``block_probability`` exceeds 0.5.
    A null URL, or one without ``://``, has an empty host and path and is allowed. Existing columns
    with the output names are replaced and all others are preserved. Does not shuffle.
    """
    broadcast_classifier = pages.sparkSession.sparkContext.broadcast(classifier)

    def score_batch(host_paths: pa.Array) -> Columns:
        model = broadcast_classifier.value
        words = _extract_url_words(model.lexicon, host_paths)
        log_likelihood_ratio = sum(
            buckets.sums(model.weights[buckets.values])
            for buckets in map(_buckets, words.values())
        )
        return {
            **words,
            "block_probability": np.exp(
                -np.logaddexp(0, -model.prior - log_likelihood_ratio)
            ),
        }

    parsed = pages.withColumns(
        dict(zip(("host", "path"), _extract_host_and_path(url_col)))
    )
    schema = (
        "host_words ARRAY<STRING>, path_words ARRAY<STRING>, block_probability DOUBLE"
    )
    scored = with_computed_columns(parsed, concat("host", "path"), score_batch, schema)
    is_predicted_blocked = expr(
        "block_probability > 0.5 AND size(host_words) + size(path_words) > 0"
    )
    rule = _find_matching_rule(rules)
    verdict = coalesce(
        rule["verdict"], when(is_predicted_blocked, BLOCK).otherwise(ALLOW)
    )
    return scored.withColumns(
        {"rule": concat(rule["host"], rule["path"]), "verdict": verdict}
    )


def _extract_host_and_path(url_col: str) -> tuple[Column, Column]:
    host, path = (
        regexp_extract(sanitize_text(url_col), _HOST_AND_PATH, group)
        for group in (1, 2)
    )
    return (
        translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        path,
    )


def _find_matching_rule(rules: Sequence[UrlRule]) -> Column:
    sorted_rules = [
        rule._asdict()
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    rules_array = nested_literal(
        sorted_rules, "ARRAY<STRUCT<verdict STRING, host STRING, path STRING>>"
    )

    def matches_url(rule: Column) -> Column:
        dotted_host, dotted_rule_host = (
            concat(lit("."), host) for host in (col("host"), rule["host"])
        )
        return dotted_host.endswith(dotted_rule_host) & col("path").startswith(
            rule["path"]
        )

    return get(F.filter(rules_array, matches_url), 0)


def _extract_url_words(
    lexicon: Lexicon, host_paths: pa.Array
) -> dict[str, pa.ListArray]:
    """Split each concatenated host and path into host words and path words."""

    def tokenize(part: str) -> list[str]:
        return [
            word
            for run in _LETTER_RUN.findall(part.lower())
            for word in lexicon.segment(run)
        ]

    hosts, _, paths = zip(
        *(host_path.partition("/") for host_path in host_paths.to_pylist())
    )
    parts = {"host_words": hosts, "path_words": paths}
    return {
        name: pa.array(map(tokenize, texts), pa.list_(pa.string()))
        for name, texts in parts.items()
    }


def _buckets(words: pa.ListArray) -> Ragged:
    encoded = words.flatten().dictionary_encode()
    buckets = np.array(
        [
            xxh3_64_intdigest(word) % NUM_BUCKETS
            for word in encoded.dictionary.to_pylist()
        ],
        np.int64,
    )
    return Ragged.of_lengths(
        buckets[encoded.indices.to_numpy()], words.value_lengths().to_numpy()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Count words by hash bucket and class. An extra bucket at index ``NUM_BUCKETS`` holds the URL counts."""
    counts = np.zeros((2, NUM_BUCKETS + 1), np.int64)
    for batch in batches:
        labels = batch["is_blocked"].cast(pa.int8()).to_numpy()
        buckets = _buckets(batch["words"])
        np.add.at(counts, (buckets.spread(labels), buckets.values), 1)
        np.add.at(counts, (labels, NUM_BUCKETS), 1)
    seen_buckets = np.flatnonzero(counts.any(axis=0))
    yield {
        "bucket": seen_buckets,
        "allowed": counts[0, seen_buckets],
        "blocked": counts[1, seen_buckets],
    }
