"""Test context-tree weighting and the unigram baseline against Python reference implementations."""

import math
import random
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pytest import approx

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import plans, scoring
from tillhouse.llm.context_tree import ContextTreeModel
from tillhouse.llm.unigram import UnigramModel

TRAINING_TEXTS = [
    "Abracadabra abracadabra",
    "a cab, a crab",
    "bar é bar",
    "bar é bar",
    None,
    "aaaaaaaa",
]
SCORING_TEXTS = [*TRAINING_TEXTS, "ABRA cadabra", "zebra 🧦", ""]


def get_bit_contexts(text, depth):
    """Yield (bit prefix within the byte, preceding bytes in reverse, bit) for each bit of the text and its end marker."""
    data = b"\xff" * depth + (text or "").encode().lower() + b"\xff"
    for offset in range(depth, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (
                bits[:bit_index],
                data[offset - depth : offset][::-1],
                int(bits[bit_index]),
            )
            for bit_index in range(8)
        )


def weighted_probability(events):
    """Return the context-tree weighted probability of a (context, bit) sequence as an exact fraction."""
    estimate = Fraction(1)
    bit_counts = [0, 0]
    children = defaultdict(list)
    for context, bit in events:
        estimate *= Fraction(2 * bit_counts[bit] + 1, 2 * sum(bit_counts) + 2)
        bit_counts[bit] += 1
        if context:
            children[context[0]].append((context[1:], bit))
    return (
        (estimate + math.prod(map(weighted_probability, children.values()))) / 2
        if children
        else estimate
    )


def reference_tree_scores(training_texts, texts, depth):
    """Return each text's log10 probability, scoring each bit as P(training bits, bit) / P(training bits)."""
    trees = defaultdict(list)
    for prefix, context, bit in (
        bit_context
        for text in training_texts
        for bit_context in get_bit_contexts(text, depth)
    ):
        trees[prefix].append((context, bit))
    training_probs = defaultdict(
        lambda: 1,
        {prefix: weighted_probability(events) for prefix, events in trees.items()},
    )

    def log10_p(prefix, *event):
        return math.log10(
            weighted_probability([*trees[prefix], event]) / training_probs[prefix]
        )

    return [
        sum(log10_p(*bit_context) for bit_context in get_bit_contexts(text, depth))
        for text in texts
    ]


def reference_unigram_scores(training_texts, texts):
    def tokenize(text):
        return [*(text or "").encode().lower().split(), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for tokens in map(tokenize, texts):
        log10_p = sum(
            math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
        )
        yield len(tokens), sum(token in counts for token in tokens), approx(log10_p)


def score(spark, model, texts):
    return [
        row.model
        for row in collect_sorted_by_id(
            scoring.score_texts(documents(spark, texts), {"model": model})
        )
    ]


@pytest.mark.parametrize(("depth", "broadcast_keys"), [(2, 0), (4, 20), (6, 1000)])
def test_context_tree_scores_match_reference_for_any_broadcast_limit(
    spark, monkeypatch, depth, broadcast_keys
):
    monkeypatch.setattr(scoring, "BROADCAST_KEYS", broadcast_keys)
    model = ContextTreeModel(documents(spark, TRAINING_TEXTS), depth=depth)
    actual = score(spark, model, SCORING_TEXTS)
    assert [row.log10_p for row in actual] == approx(
        reference_tree_scores(TRAINING_TEXTS, SCORING_TEXTS, depth), rel=1e-9
    )
    assert [row.length for row in actual] == [
        len((text or "").encode()) + 1 for text in SCORING_TEXTS
    ]
    assert model.frequent_keys(broadcast_keys).count() <= broadcast_keys


def test_next_byte_probabilities_sum_to_one(spark):
    next_bytes_df = spark.range(256).selectExpr(
        f"shiftleft(id, 32) + {int.from_bytes(b'abra', 'little')} AS key"
    )
    scores_df = ContextTreeModel(documents(spark, TRAINING_TEXTS)).evaluate(
        next_bytes_df
    )
    assert scores_df.selectExpr("sum(pow(10, log10_p))", "count_if(known)").first() == (
        approx(1),
        3,
    )


def test_code_length_of_long_held_out_text_matches_source_entropy(spark):
    def generate_source_text(seed):
        return "".join(
            random.Random(seed).choices(["abx", "aby", "cdx", "cdz"], k=400_000)
        )

    held_out, noise = score(
        spark,
        ContextTreeModel(documents(spark, [generate_source_text(1)])),
        [generate_source_text(2), "xbazcdyb" * 9],
    )
    assert held_out.bits_per_key == approx(2 / 3, abs=0.002) and noise.bits_per_key > 8


@pytest.mark.parametrize("broadcast_keys", [0, 2000])
def test_unigram_scores_match_reference_for_edge_case_texts(
    spark, monkeypatch, broadcast_keys
):
    monkeypatch.setattr(scoring, "BROADCAST_KEYS", broadcast_keys)
    training_texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    texts = [*EDGE_CASE_TEXTS, "TWICE İSTANBUL unseen W7", LONG_TEXT]
    actual = score(spark, UnigramModel(documents(spark, training_texts)), texts)
    assert [row[:3] for row in actual] == list(
        reference_unigram_scores(training_texts, texts)
    )


def test_handles_null_and_duplicate_ids_and_out_of_vocabulary_hot_key(
    spark, as_if_large
):
    docs_df = documents(
        spark, ["new " * 50, "bar", "new " * 50, "new " * 50], [None, None, 1, 1]
    )
    scores_df = scoring.score_texts(
        docs_df, {"model": UnigramModel(documents(spark, TRAINING_TEXTS))}
    )
    expected = [(None, 2, 2), (None, 51, 1), (1, 51, 1), (1, 51, 1)]
    assert (
        collect_sorted_rows(scores_df, "doc_id", "model.length", "model.known")
        == expected
    )


def test_empty_tables(spark):
    tree_model = ContextTreeModel(documents(spark, []))
    unigram_model = UnigramModel(documents(spark, []))
    (row,) = scoring.score_texts(
        documents(spark, ["any text"]), {"tree": tree_model, "words": unigram_model}
    ).collect()
    assert row.tree.bits_per_key == approx(8) and row.words[:3] == (3, 0, 0)
    assert score(spark, tree_model, []) == []


def test_language_model_scores_on_sample_data(spark, sample_dir, sample):
    actual = collect_sorted_by_id(plans.language_model_scores(spark, sample_dir))
    texts = [doc["text"] for doc in sample("documents")]
    assert [row.held_out for row in actual] == [
        zlib.crc32(b"%d" % row.doc_id) % 10 == 0 for row in actual
    ]
    training_texts = [
        text for text, row in zip(texts, actual, strict=True) if not row.held_out
    ]
    assert [(row.n_tokens, row.n_known, row.base_score) for row in actual] == list(
        reference_unigram_scores(training_texts, texts)
    )
    assert {row.train_tokens for row in actual} == {
        sum(row.n_tokens for row in actual if not row.held_out)
    }
    held_out_scores = sorted(row.bits_per_byte for row in actual if row.held_out)
    assert held_out_scores[len(held_out_scores) // 2] < 2.5
