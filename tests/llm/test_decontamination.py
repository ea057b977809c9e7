"""Test winnowing-based decontamination against a brute-force sliding-window search."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
    generate_text,
    with_clashing_columns,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import plans
from tillhouse.llm.decontamination import drop_contaminated, find_overlaps

QUESTION = "Which of the nine rivers in Belmora runs uphill every spring, and why?"


def words_of(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force_overlaps(texts, items, window=10):
    """Yield the word count, matched word positions and matching benchmark item ids for each text."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for start in range(max(len(words) - window + 1, bool(words))):
            item_ids_by_ngram[words[start : start + window]].add(item_id)
    for words in map(words_of, texts):
        matched_positions, matched_ids = set(), set()
        for width in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - width + 1):
                if ids := item_ids_by_ngram.get(words[start : start + width]):
                    matched_positions.update(range(start, start + width))
                    matched_ids |= ids
        yield len(words), sorted(matched_positions), sorted(matched_ids - {None})


def benchmark(spark, items):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id LONG, text STRING")
    )


def assert_matches_brute_force(spark, texts, items, window=10):
    actual = collect_sorted_by_id(
        find_overlaps(documents(spark, texts), benchmark(spark, items), window=window)
    )
    for row, (n_words, matched_positions, item_ids) in zip(
        actual, brute_force_overlaps(texts, items, window), strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(matched_positions),
            item_ids,
        )
        assert [
            position for start, end in row.spans for position in range(start, end)
        ] == matched_positions
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.spans, row.spans[1:])
        )


@pytest.mark.parametrize(
    ("vocabulary", "shortest", "window"),
    [(2, 8, 10), (4, 3, 10), (40, 1, 10), (2, 13, 13), (3, 2, 4)],
)
def test_handles_hash_ties_from_small_vocabularies(spark, vocabulary, shortest, window):
    rng = random.Random(vocabulary)
    items = [
        (n, generate_text(f"item {n}", shortest + n % 16, vocabulary))
        for n in range(20)
    ]
    texts = [generate_text(n, rng.randrange(90), vocabulary) for n in range(60)]
    texts += [
        f"{generate_text(n, n % 3, vocabulary)} {' '.join(text.split()[n % 4 :])}"
        for n, text in items
    ]
    assert_matches_brute_force(spark, texts, items, window)


def test_handles_edge_case_texts_and_items(spark):
    nine_words = " ".join(QUESTION.split()[:9])
    texts = [
        *EDGE_CASE_TEXTS,
        QUESTION.upper().replace(" ", "_\n"),
        nine_words,
        "every spring",
        "ÉTÉ",
    ]
    items = [(1, QUESTION), (1, QUESTION), (10, QUESTION), (2, None), (3, "?!")]
    items += [(None, "12-345"), (4, "été"), (5, "twice")]
    assert_matches_brute_force(spark, [*texts, f"{LONG_TEXT} {QUESTION}"], items)


def test_handles_skew_from_common_passage(spark, as_if_large):
    assert_matches_brute_force(
        spark,
        [f"{generate_text(n, n % 5)} {QUESTION}" for n in range(60)],
        [(7, QUESTION)],
    )


def test_empty_tables(spark):
    assert_matches_brute_force(spark, [], [(1, QUESTION)])
    assert_matches_brute_force(spark, [QUESTION, None], [])


def test_rows_with_null_or_duplicate_ids_are_filtered_independently(spark):
    texts = [QUESTION, "clean", QUESTION, QUESTION, "clean", "clean", None]
    docs = documents(spark, texts, [None, None, 1, 1, 1, 1, 2])
    benchmark_df = benchmark(spark, [(1, QUESTION)])
    expected = [(None, 0), (None, 13), (1, 0), (1, 0), (1, 13), (1, 13), (2, 0)]
    assert (
        collect_sorted_rows(find_overlaps(docs, benchmark_df), "doc_id", "n_hit")
        == expected
    )
    clean_df = drop_contaminated(docs, benchmark_df)
    assert clean_df.columns == docs.columns and collect_sorted_rows(clean_df) == [
        row for row in collect_sorted_rows(docs) if row[1] != QUESTION
    ]


def test_sample_overlaps_match_brute_force(spark, sample_dir, sample):
    items = [(item["item_id"], item["text"]) for item in sample("benchmark")]
    expected = [
        (
            n_words,
            len(matched_positions),
            len(ids),
            sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            bool(matched_positions),
        )
        for n_words, matched_positions, ids in brute_force_overlaps(
            [doc["text"] for doc in sample("documents")], items
        )
    ]
    assert [
        row[1:]
        for row in collect_sorted_by_id(plans.benchmark_overlap(spark, sample_dir))
    ] == expected
    assert any(row[-1] for row in expected)
