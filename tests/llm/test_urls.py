"""Test URL rules, word segmentation and naive Bayes classification. All hosts are synthetic."""

import math
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql.functions import col, lit
from pytest import approx

from tests.llm.support import documents, collect_sorted_by_id, with_clashing_columns
from tillhouse.llm import plans, urls
from tillhouse.llm.segmentation import Lexicon, learn_lexicon

BENIGN_WORDS = ("garden", "news", "city", "library", "daily", "recipes")
SPAM_WORDS = ("casino", "bonus", "free", "spins", "win", "daily")
LEXICON = Lexicon(
    {word: 0.01 for word in (*BENIGN_WORDS, *SPAM_WORDS, "example", "www")}
    | {"in": 0.05, "a": 0.04, "sp": 1e-4}
)


def pages(spark, addresses):
    return with_clashing_columns(
        spark.createDataFrame(list(enumerate(addresses)), "page_id LONG, url STRING")
    )


def classify_addresses(spark, classifier, addresses, rules=()):
    return collect_sorted_by_id(
        urls.classify_urls(pages(spark, addresses), classifier, rules), "page_id"
    )


@pytest.fixture(scope="module")
def examples():
    benign_pairs, spam_pairs = (
        [(first, second) for first, second in combinations(words, 2)]
        for words in (BENIGN_WORDS, SPAM_WORDS)
    )
    return [(words, False) for words in benign_pairs * 3] + [
        (words, True) for words in spam_pairs
    ]


@pytest.fixture(scope="module")
def classifier(spark, examples):
    rows = [
        (f"https://{''.join(words)}.example/", label) for words, label in examples
    ] + [("http://news/", None)]
    return urls.learn_url_classifier(
        spark.createDataFrame(rows, "url STRING, bad BOOLEAN"), LEXICON, col("bad")
    )


@pytest.mark.parametrize("name", ["freespins", "winabonus", "xqzcitynews", "a", "zzzz"])
def test_viterbi_finds_minimum_cost_segmentation(name):
    split_points = range(1, len(name))
    segmentations = (
        (0, *splits, len(name))
        for n_splits in range(len(name))
        for splits in combinations(split_points, n_splits)
    )
    min_cost = min(
        sum(LEXICON.cost(name[start:end]) for start, end in pairwise(boundaries))
        for boundaries in segmentations
    )
    words = LEXICON.segment(name)
    assert "".join(words) == name and sum(map(LEXICON.cost, words)) == approx(min_cost)


def test_lexicon_includes_frequent_and_assumed_words(spark):
    docs_df = documents(spark, ["Best, online! " * 50, None, "rarity"])
    lexicon = learn_lexicon(docs_df, assumed_words=["casino"], min_share=0.05)
    assert lexicon.segment("bestonlinecasino") == ["best", "online", "casino"]
    assert lexicon.cost("best") == approx(-math.log(50 / 101)) and lexicon.cost(
        "rarity"
    ) == lexicon.cost("qqqqqq")
    assert learn_lexicon(documents(spark, [])).segment("anything") == ["anything"]


def test_classifies_unseen_hosts_and_matches_naive_bayes_reference(
    spark, classifier, examples
):
    counts_by_label = {label: Counter() for label in (False, True)}
    for words, label in examples:
        counts_by_label[label].update([*words, "example"])
    pooled_counts = counts_by_label[False] + counts_by_label[True]

    def compute_joint_score(words, label):
        class_counts = counts_by_label[label]
        prior = sum(example_label == label for _, example_label in examples)
        likelihoods = (
            0.9 * class_counts[word] / class_counts.total()
            + 0.1 * pooled_counts[word] / pooled_counts.total()
            for word in words
        )
        return prior * math.prod(filter(None, likelihoods))

    unseen_urls = [
        "http://WinFreeCasino.example/",
        "http://librarycity.example/daily-win2",
        "x://qq",
    ]
    actual = classify_addresses(spark, classifier, unseen_urls)
    assert [row.verdict for row in actual] == ["block", "allow", "allow"]
    assert (actual[1].host_words, actual[1].path_words) == (
        ["library", "city", "example"],
        ["daily", "win"],
    )
    for row in actual:
        block_score, allow_score = (
            compute_joint_score(row.host_words + row.path_words, label)
            for label in (True, False)
        )
        assert row.block_probability == approx(
            block_score / (block_score + allow_score)
        )


def test_longest_matching_rule_takes_precedence(spark, classifier):
    expected = {
        "https://WWW.Example.ORG/es/A?x=/#y": (
            "www.example.org",
            "/es/A",
            "example.org/es/",
            "block",
        ),
        "https://example.org/en/17#top": (
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        "https://example.org/ES/": ("example.org", "/ES/", "org/", "allow"),
        "https://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "https://freecasino.com/fr/": ("freecasino.com", "/fr/", "com/fr/", "allow"),
        "https://freecasino.com/en/": ("freecasino.com", "/en/", None, "block"),
        "a://com/de/b://org/\n": ("com", "/de/b://org/\n", "com/de/", "block"),
        "https://example.org?/es/": ("example.org", "", None, "allow"),
        "https://ÉX.org:80/": ("Éx.org:80", "/", None, "allow"),
    }
    actual = classify_addresses(spark, classifier, list(expected), plans.URL_RULES)
    assert [(row.host, row.path, row.rule, row.verdict) for row in actual] == list(
        expected.values()
    )


def test_first_rule_takes_precedence_on_tie(spark, classifier):
    rules = [urls.UrlRule(urls.BLOCK, "example"), urls.UrlRule(urls.ALLOW, "example")]
    assert (
        classify_addresses(spark, classifier, ["http://news.example/"], rules)[
            0
        ].verdict
        == "block"
    )


def test_handles_edge_case_urls(spark, classifier):
    long_url = "http://" + "freecasino" * 3000
    *unparsed_rows, first, second = classify_addresses(
        spark,
        classifier,
        [None, "", "example.org/es/", "://", long_url, long_url],
        plans.URL_RULES,
    )
    assert [(row.host, row.path, row.rule, row.verdict) for row in unparsed_rows] == [
        ("", "", None, "allow")
    ] * 4
    assert (
        first[1:] == second[1:]
        and first.verdict == "block"
        and len(first.host_words) == 6000
    )


@pytest.mark.parametrize(
    ("addresses", "label"),
    list(product([[], ["http://casino.example/", None]], [True, False])),
)
def test_classifier_trained_without_both_classes_allows_all_urls(
    spark, addresses, label
):
    classifier = urls.learn_url_classifier(pages(spark, addresses), LEXICON, lit(label))
    assert [
        row.verdict for row in classify_addresses(spark, classifier, addresses)
    ] == ["allow"] * len(addresses)


def test_classifier_blocks_only_spam_hosts_in_sample_data(spark, sample_dir, sample):
    actual = plans.url_verdicts(spark, sample_dir).collect()
    assert len(actual) == len(sample("pages"))
    assert {("-" in row.host, row.verdict) for row in actual if row.rule is None} == {
        (True, "block"),
        (False, "allow"),
    }
