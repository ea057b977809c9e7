"""Test text metrics against a Python reference and learned quality rules on held-out data."""

import re
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    with_clashing_columns,
)
from tillhouse.llm import plans
from tillhouse.llm.decision_list import first_match, learn_rules
from tillhouse.llm.quality import apply_quality_rules, learn_quality_rules


def brute_force_metrics(text):
    """Return word, word character, symbol, duplicate line and repeated word counts, and whether the base rules fail."""
    word_pattern = re.compile(r"[^\x20\x09-\x0D]+")
    words = word_pattern.findall(text or "")
    lines = [line for line in (text or "").split("\n") if word_pattern.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + n
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for n in range(8)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def extract_metrics(row):
    return (
        row.n_words,
        row.word_chars,
        row.n_symbols,
        row.n_dup_lines,
        row.n_repeat_words,
        row.base_failed,
    )


def labels(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id LONG, quality INT")
    )


def test_metrics_match_reference_for_edge_case_and_repetitive_texts(spark):
    passage = generate_text("passage", 9)
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "a " * 7,
        "x\n\nx\r\n \n \nx\n<#>",
        f"{passage} {LONG_TEXT} {passage}",
    ]
    texts += [
        f"{passage} {generate_text(1, n_words)} {passage}" for n_words in (41, 42)
    ] + [generate_text(n, n, 2) for n in range(60)]
    actual = collect_sorted_by_id(apply_quality_rules(documents(spark, texts), []))
    assert [extract_metrics(row) for row in actual] == [
        brute_force_metrics(text) for text in texts
    ]
    assert all(row.kept != row.base_failed for row in actual)


def test_character_counts(spark):
    (row,) = apply_quality_rules(documents(spark, ["Éa 1² B!\nÉa"]), []).collect()
    assert (
        row.n_letters,
        row.n_capitals,
        row.n_digits,
        row.n_distinct_words,
        row.n_lines,
    ) == (5, 3, 2, 3, 2)


def test_recovers_ground_truth_rules_from_noisy_labels(spark):
    rng = np.random.default_rng(3)
    features = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    true_labels = (
        (features.a > 0.8) | (features.b <= 0.3) & (features.c > 0.6)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(len(features)) < 0.03)
    rules = learn_rules(
        {name: features[name].to_numpy()[:4000] for name in features},
        noisy_labels[:4000],
    )
    assert 2 <= len(rules) <= 6 and rules[0].conditions[0][:2] == ("a", True)

    held_out_df = spark.createDataFrame(features[4000:]).select(
        first_match(rules, {name: col(name) for name in features})
    )
    matched_rules = [name for (name,) in held_out_df.collect()]
    assert np.mean(np.not_equal(matched_rules, None) == true_labels[4000:]) > 0.98
    for name, (_, row) in zip(matched_rules, features[4000:].iterrows()):
        assert name == next(
            (
                str(rule)
                for rule in rules
                if all(condition.holds(row) for condition in rule.conditions)
            ),
            None,
        )


def test_thresholds_are_rounded_and_ties_break_by_feature_order():
    values = np.array([0.1234] * 9 + [0.9876] * 9)
    assert list(map(str, learn_rules({"z": values, "a": values}, values > 0.5))) == [
        "z > 0.6"
    ]
    assert learn_rules({"flat": np.zeros(18)}, values > 0.5) == []


def test_learned_rules_generalize_to_held_out_sample(spark, sample_dir):
    docs_df, labels_df = (
        plans.read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    rules = learn_quality_rules(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = (
        apply_quality_rules(docs_df, rules)
        .join(labels_df.where("doc_id % 2 = 1"), "doc_id")
        .where("NOT base_failed")
    )
    keep_rates = dict(
        held_out_df.groupBy("quality").agg(expr("avg(int(kept))")).collect()
    )
    assert keep_rates[1] > 0.98 and keep_rates[0] < 0.15
    assert (
        learn_quality_rules(
            docs_df.repartition(3), labels_df.where("doc_id % 2 = 0").repartition(5)
        )
        == rules
    )


def test_handles_null_duplicate_and_conflicting_labels(spark):
    texts = [
        generate_text(n, 30) if n % 2 else generate_text(n, 30).replace(" ", " | ")
        for n in range(30)
    ]
    rows = [(n, n % 2) for n in range(30)] * 2 + [(None, 0), (1, None), (0, 1), (99, 0)]
    (rule,) = learn_quality_rules(
        documents(spark, texts * 2, [*range(30)] * 2), labels(spark, rows)
    )
    assert (str(rule), rule.covered, rule.precision) == (
        "symbols_per_word > 0.2",
        14,
        1,
    )
    (sampled_rule,) = learn_quality_rules(
        documents(spark, texts), labels(spark, rows), max_examples=16
    )
    assert sampled_rule.covered < 14


@pytest.mark.parametrize(
    ("texts", "rows"),
    [([], [(0, 0)]), ([generate_text(0, 30)], []), ([generate_text(0, 30)], [(0, 0)])],
)
def test_learns_no_rules_without_both_classes(spark, texts, rows):
    assert learn_quality_rules(documents(spark, texts), labels(spark, rows)) == []
    assert [
        row.kept for row in apply_quality_rules(documents(spark, texts), []).collect()
    ] == [True] * len(texts)


def test_quality_verdicts_on_sample_data(spark, sample_dir, sample):
    actual = collect_sorted_by_id(plans.quality_verdicts(spark, sample_dir))
    assert [extract_metrics(row) for row in actual] == [
        brute_force_metrics(doc["text"]) for doc in sample("documents")
    ]
    assert all(
        row.kept == (not row.base_failed and row.broken_rule is None) for row in actual
    )
