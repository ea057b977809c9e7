"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
from pytest import approx

from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents, generate_text
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import buckets, plans
from tillhouse.llm.components import connected_components
from tillhouse.llm.minhash import Banding, build_ngram_sets
from tillhouse.llm.similarity import JaccardJoin


def build_ngram_set(text, ngram=5):
    words = (text or "").lower().encode().split()
    return frozenset(
        tuple(words[start : start + ngram])
        for start in range(max(len(words) - ngram + 1, bool(words)))
    )


def find_similar_pairs(ngram_sets, threshold=0.8):
    for (left_id, left_set), (right_id, right_set) in combinations(
        enumerate(ngram_sets), 2
    ):
        if min(len(left_set), len(right_set)) >= 0.99 * threshold * max(
            len(left_set), len(right_set)
        ):
            overlap = len(left_set & right_set)
            jaccard = (
                1
                if left_set == right_set
                else overlap / (len(left_set) + len(right_set) - overlap)
            )
            if jaccard >= threshold:
                yield left_id, right_id, jaccard


def reference_duplicate_groups(texts):
    groups = [{n} for n in range(len(texts))]
    link_counts = defaultdict(int)
    for left_id, right_id, _ in find_similar_pairs(
        [build_ngram_set(text) for text in texts]
    ):
        link_counts[left_id] += 1
        link_counts[right_id] += 1
        for member in (merged := groups[left_id] | groups[right_id]):
            groups[member] = merged
    return [
        (n, min(group), len(group), link_counts[n]) for n, group in enumerate(groups)
    ]


def apply_random_edits(text, n_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.fixture(scope="module")
def texts():
    """Return near-duplicates around the threshold, an overlap chain, exact duplicates, boilerplate and templated texts."""
    chain_words = generate_text("chain", 400).split()
    passage = generate_text("passage", 40)
    texts = [
        apply_random_edits(generate_text(f"base {n % 3}", 150), n % 4, n)
        for n in range(75)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [generate_text("copy", 30)] * 50 + [
        f"{passage} {generate_text(n, n)}" for n in range(25)
    ]
    texts += [
        f"{generate_text('form', n_words)} number{n} {'more ' * (n % 2)}"
        for n_words in (11, 12, 13, 40)
        for n in range(9)
    ]
    texts += [generate_text("form", 11), texts[-1]]
    random.Random(1).shuffle(texts)
    return texts


@pytest.mark.parametrize(
    ("threshold", "recall"),
    [(0.8, 0.9999), (0.5, 0.95), (0.95, 0.99), (0.02, 0.99), (1, 0.9)],
)
def test_uses_minimum_band_count_for_target_recall(threshold, recall):
    banding = Banding.for_recall(threshold, recall)
    assert (
        banding.recall_at(threshold)
        >= recall
        > Banding(banding.bands - 1, banding.rows).recall_at(threshold)
    )


def test_band_collision_rate_matches_theoretical_probability():
    word_lists = [[f"{pair}-{n}" for n in range(100)] for pair in range(2000)]
    sides = (
        [" ".join(words[word_slice]) for words in word_lists]
        for word_slice in (slice(90), slice(10, None))
    )
    left_hashes, right_hashes = (
        Banding(24, 5)
        .hashes(build_ngram_sets(pa.array(side), 1))
        .values.reshape(-1, 24)
        for side in sides
    )
    assert (left_hashes == right_hashes).mean() == approx(0.8**5, abs=0.01) and (
        left_hashes == right_hashes
    ).any(axis=1).mean() >= 0.999


def test_duplicate_groups_and_link_counts_match_reference(spark, texts):
    assert collect_sorted_rows(
        JaccardJoin(documents(spark, texts)).classes()
    ) == reference_duplicate_groups(texts)


def test_tiling_skewed_buckets_does_not_drop_or_duplicate_links(
    spark, texts, monkeypatch, as_if_large
):
    monkeypatch.setattr(buckets, "BLOCK_SETS", 3)
    monkeypatch.setattr(buckets, "CROWD_SETS", 8)
    assert collect_sorted_rows(
        JaccardJoin(documents(spark, texts)).classes()
    ) == reference_duplicate_groups(texts)


def test_avoids_all_pairs_comparison_for_templated_and_boilerplate_texts(spark):
    # A pairwise comparison of these 60,000 distinct texts would require thousands of tiles.
    suffix_expr = "if(id % 2 = 0, string(id), concat_ws(' ', id, id, id, id, 'a', id, 'b', id, 'c', id))"
    docs_df = spark.range(60_000).selectExpr(
        "id AS doc_id", f"concat('{generate_text('form', 40)} ', {suffix_expr}) AS text"
    )
    counts_df = JaccardJoin(docs_df).classes().groupBy("class_size", "n_links").count()
    assert collect_sorted_rows(counts_df) == [(1, 0, 30_000), (30_000, 29_999, 30_000)]


def test_representative_pairs_with_custom_threshold_and_ngram_size(spark, texts):
    join = JaccardJoin(documents(spark, texts), threshold=0.6, ngram=3)
    ngram_sets = [build_ngram_set(text, 3) for text in texts]
    representative_ids = [ngram_sets.index(ngram_set) for ngram_set in ngram_sets]
    assert collect_sorted_rows(join.representatives()) == list(
        enumerate(representative_ids)
    )
    assert collect_sorted_rows(join.pairs()) == [
        pair
        for pair in find_similar_pairs(ngram_sets, 0.6)
        if set(pair[:2]) <= set(representative_ids)
    ]


def test_handles_edge_case_texts_and_pair_exactly_at_threshold(spark):
    shared_prefix_text = LONG_TEXT[: len(LONG_TEXT) // 2] + generate_text(
        "other end", 115_000, 50_000
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "TWICE ",
        "twice more",
        "a b c d e f g h i",
        "a b c d e f g h",
        "a b c d e f",
    ]
    texts += [LONG_TEXT, apply_random_edits(LONG_TEXT, 900, 0), shared_prefix_text]
    assert collect_sorted_rows(
        JaccardJoin(documents(spark, texts)).classes()
    ) == reference_duplicate_groups(texts)


def test_deduplication_keeps_one_original_row_per_group_with_null_and_duplicate_ids(
    spark,
):
    a, b, c, d = (generate_text(seed, 100) for seed in "abcd")
    rows = [(5, a), (5, a), (None, a), (7, apply_random_edits(a, 1, 0)), (7, b)]
    rows += [(None, c), (None, c), (None, d), (9, None), (8, "")]
    docs_df = documents(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduplicated_df = JaccardJoin(docs_df).deduplicated()
    assert deduplicated_df.columns == docs_df.columns
    assert_same_rows(
        collect_sorted_rows(deduplicated_df, "doc_id", "text"),
        [(5, a), (7, b), (None, c), (None, d), (8, "")],
    )


def test_empty_table(spark):
    join = JaccardJoin(documents(spark, []))
    assert join.classes().collect() == join.pairs().collect() == []


def test_connected_components_of_long_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(200)]
        + [(500, n) for n in range(501, 540)]
        + [(700, 700)]
    )
    node_ids = dict(spark.range(701).selectExpr("id", "xxhash64(id)").collect())
    labels = dict(
        connected_components(
            spark.createDataFrame(
                [(node_ids[src], node_ids[dst]) for src, dst in edges]
            )
        ).collect()
    )
    for component in (range(201), range(500, 540), [700]):
        assert {labels.get(node_ids[n], node_ids[n]) for n in component} == {
            min(node_ids[n] for n in component)
        }


def test_similarity_classes_on_sample_data(spark, sample_dir, sample):
    expected = reference_duplicate_groups([doc["text"] for doc in sample("documents")])
    assert collect_sorted_rows(plans.similarity_classes(spark, sample_dir)) == expected
