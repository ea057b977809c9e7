"""Test the array, counting and filtering helpers against plain Python equivalents."""

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, xxhash64

from tests.llm.support import LONG_TEXT, EDGE_CASE_TEXTS, documents
from tests.support import collect_sorted_rows
from tillhouse.llm import counting
from tillhouse.llm.arrays import hash_ngrams, split_on_whitespace
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.tasks import (
    CHUNK_BYTES,
    chunk_ranges,
    sanitize_text,
    with_computed_columns,
)


@settings(deadline=None, database=None)
@given(st.lists(st.text("ab é\n\x0b\x1c🧦", max_size=12), min_size=2, max_size=6))
def test_whitespace_split_respects_text_boundaries(texts):
    words = split_on_whitespace(pa.array(texts)[1:])
    expected = [re.findall(rb"[^\x20\x09-\x0D]+", text.encode()) for text in texts[1:]]
    assert words.ids.to_lists(words.spelled()).to_pylist() == expected


def test_ngram_hashes_respect_word_order_and_text_boundaries():
    hashes = hash_ngrams(
        split_on_whitespace(pa.array(["a b", "b a", "a b", "c"])).hashes(), 3
    )
    assert hashes[0] == hashes[4] != hashes[2]


def test_chunks_cover_all_rows_with_bounded_size():
    texts = pa.array(["x" * (CHUNK_BYTES // 3)] * 7 + [None, "x" * 3 * CHUNK_BYTES, ""])
    chunks = chunk_ranges(texts)
    assert [row for chunk in chunks for row in range(10)[chunk]] == list(range(10))
    assert (
        max(len(texts[chunk]) for chunk in chunks) <= 3
        and chunk_ranges(texts[:0]) == []
    )


def test_replaces_invalid_utf8_bytes(spark):
    # Deliberately invalid UTF-8.
    invalid_df = spark.sql("SELECT CAST(X'61FF62' AS STRING) AS text")
    result_df = with_computed_columns(
        invalid_df, sanitize_text("text"), lambda texts: {"text": texts}, "text STRING"
    )
    assert collect_sorted_rows(result_df) == [("a\ufffdb",)]


def test_filter_on_computed_column_evaluates_udf_once(spark, capsys):
    result_df = with_computed_columns(
        documents(spark, ["a"]),
        col("text"),
        lambda texts: {"echo": texts},
        "echo STRING",
    )
    result_df.filter("echo = 'a'").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_counts_are_exact_when_tasks_flush_partial_counts(spark, monkeypatch):
    monkeypatch.setattr(counting, "KEYS_IN_MEMORY", 4)
    texts = [LONG_TEXT, *EDGE_CASE_TEXTS, LONG_TEXT]
    counts_df = counting.count_keys(
        documents(spark, texts),
        "text",
        lambda chunk: split_on_whitespace(chunk).spelled(),
        "BINARY",
    )
    assert dict(counts_df.collect()) == Counter(
        word for text in texts for word in (text or "").encode().split()
    )


def test_bloom_filter_has_no_false_negatives_and_agrees_in_sql_and_python(spark):
    bloom = BloomFilter(spark.range(0, 20_000, 10), xxhash64("id"))
    probe_df = spark.range(20_000)
    candidate_ids, rejected_ids = (
        {n for (n,) in df.collect()} for df in bloom.split(probe_df, xxhash64("id"))
    )
    assert (
        set(range(0, 20_000, 10)) <= candidate_ids
        and len(candidate_ids) < 2020
        and rejected_ids == set(range(20_000)) - candidate_ids
    )
    hashes = probe_df.select(xxhash64("id")).toArrow()[0].to_numpy().view(np.uint64)
    assert set(np.flatnonzero(bloom.for_tasks().may_hold(hashes))) == candidate_ids
