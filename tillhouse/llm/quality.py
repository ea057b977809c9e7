"""An interpretable quality filter: two fixed rules followed by rules learned from labeled documents."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, struct, xxhash64

from tillhouse.functions.columns import named_columns
from tillhouse.llm.decision_list import Rule, first_match, learn_rules
from tillhouse.llm.text_statistics import with_text_statistics
from tillhouse.sources.scratch import materialize

# Texts that are too short or too repetitive fail regardless of their labels.
BASE_FAILURE_CONDITION = "n_words < 20 OR 100 * n_repeat_words > 30 * n_words"

# Features available to rules, as (numerator, denominator). Ties go to the feature listed first.
FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_share": ("n_capitals", "n_letters"),
    "punctuation_share": ("word_chars - n_letters - n_digits", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "digit_share": ("n_digits", "word_chars"),
    "word_length": ("word_chars", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
    "words": ("n_words", "1"),
}


def learn_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_examples: int = 50_000,
) -> list[Rule]:
    """Learn rules that reject documents labeled 0, among those that pass the fixed rules.

    Training uses at most ``max_examples`` labeled documents, sampled by key hash so that the result
    does not depend on partitioning or row order. Null keys, null labels and keys with conflicting
    labels are dropped. A key with multiple texts contributes one example. No rules are returned
    unless there are both good and bad examples.
    """
    binary_labels = labels.select(
        col(key).alias("key"), (col(label).cast("int") == 0).alias("is_bad")
    ).dropna()
    consistent_labels = (
        binary_labels.groupBy("key")
        .agg(*named_columns(is_bad="max(is_bad)", agree="min(is_bad) = max(is_bad)"))
        .filter("agree")
    )
    texts = docs.select(col(key).alias("key"), col(text).alias("text"))
    eligible_df = materialize(
        consistent_labels.join(texts.select("key").distinct(), "key")
    )
    # Pre-filter by hash; otherwise every task would send its local top N to the single task applying the limit.
    prefiltered_df = eligible_df.filter(
        xxhash64("key") / 2.0**64 + 0.5
        <= 2 * max_examples / max(eligible_df.count(), 1)
    )
    sample_df = prefiltered_df.orderBy(xxhash64("key"), "key").limit(max_examples)

    stats_df = with_text_statistics(texts.join(broadcast(sample_df), "key")).filter(
        f"NOT ({BASE_FAILURE_CONDITION})"
    )
    example = struct(
        "is_bad",
        *(feature.alias(name) for name, feature in _build_feature_columns().items()),
    )
    deduplicated_df = stats_df.groupBy(*named_columns(draw="xxhash64(key)")).agg(
        F.min(example).alias("example")
    )
    table = deduplicated_df.select("draw", "example.*").toArrow().sort_by("draw")
    return learn_rules(
        {name: table[name].to_numpy() for name in FEATURES}, table["is_bad"].to_numpy()
    )


def apply_quality_rules(
    docs: DataFrame, rules: Sequence[Rule], text: str = "text"
) -> DataFrame:
    """Add full-text statistics and the ``base_failed``, ``broken_rule`` and ``kept`` columns.

    ``broken_rule`` describes the first learned rule violated, or is null. Null or empty text fails the
    fixed rules. Existing columns with the same names are replaced, others are preserved, and no shuffle occurs.
    """
    rule_cols = {
        "base_failed": expr(BASE_FAILURE_CONDITION),
        "broken_rule": first_match(rules, _build_feature_columns()),
    }
    evaluated_df = with_text_statistics(docs, text).withColumns(rule_cols)
    return evaluated_df.withColumn(
        "kept", expr("NOT base_failed AND broken_rule IS NULL")
    )


def _build_feature_columns() -> dict[str, Column]:
    return {
        name: expr(f"({numerator}) / greatest({denominator}, 1)")
        for name, (numerator, denominator) in FEATURES.items()
    }
