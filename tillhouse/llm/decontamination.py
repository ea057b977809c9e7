"""Detect benchmark passages in training documents by winnowing (Schleimer, Wilkerson and Aiken 2003).

Each window of words is fingerprinted by its minimum k-gram hash. Texts that share a window therefore
share a fingerprint at the same offset within it, so there are no false negatives. After joining on
fingerprints, each match is extended word by word, so hash collisions cannot cause false positives.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, xxhash64

from tillhouse.functions.columns import named_columns
from tillhouse.llm.arrays import Ragged, Words, hash_ngrams, split_words
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.identity import wrap_with_identity, identity
from tillhouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.scratch import materialize

WINDOW_SIZE = 10

# A 10-word window contains four 7-word k-grams. Shorter k-grams would produce more spurious matches.
NGRAM_SIZE = 7

# `before` lists the words preceding the k-gram in reverse order; `onward` lists the words from its start.
# Both extend as far as a window containing the k-gram can.
_FINGERPRINT_SCHEMA = """n_words BIGINT, prints ARRAY<STRUCT<
    fingerprint: BIGINT, width: INT, position: BIGINT, before: ARRAY<BINARY>, onward: ARRAY<BINARY>>>"""


def find_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_SIZE,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Return one row per row of ``docs`` with the word spans that match a window of a benchmark item.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. A window
    is ``window`` consecutive words of an item, or the whole item if it is shorter. Columns besides the key:

    - ``n_words`` and ``n_hit``: the total word count and the number of words inside a matching window.
    - ``spans``: the matched words as sorted, zero-based ranges from ``start`` to ``end`` (exclusive).
    - ``item_ids``: the sorted, distinct ids of matched items. Items with a null id match but are not listed.

    Null texts have no words. Rows with null or duplicate keys are evaluated independently, other
    columns are ignored, and an empty benchmark produces no matches.
    """
    items = benchmark.select(
        col(item_key).alias("item_id"), sanitize_text(item_text).alias("text")
    )
    fingerprinted_items = with_computed_columns(
        items,
        col("text"),
        lambda texts: _fingerprint_items(texts, window),
        _FINGERPRINT_SCHEMA,
    )
    item_fingerprints = materialize(
        fingerprinted_items.selectExpr("item_id", "inline(prints)")
        .drop("position")
        .distinct()
    )
    widths = [
        width for (width,) in item_fingerprints.select("width").distinct().collect()
    ]
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        BloomFilter(item_fingerprints, col("fingerprint")).for_tasks()
    )

    def compute_candidate_fingerprints(texts: pa.Array) -> Columns:
        return _compute_fingerprints(
            _tokenize(texts),
            widths,
            lambda hashes, width: hashes.room() >= width,
            bloom_filter.value.may_hold,
        )

    texts = docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    fingerprinted_docs = with_computed_columns(
        texts, col("text"), compute_candidate_fingerprints, _FINGERPRINT_SCHEMA
    )
    indexed_docs = materialize(
        fingerprinted_docs.selectExpr(
            "monotonically_increasing_id() AS row", "id", "n_words", "prints"
        )
    )
    matches = _match_fingerprints(
        indexed_docs.selectExpr("row", "inline(prints)"), item_fingerprints
    )
    return indexed_docs.join(matches, "row", "left").select(
        col("id").alias(key),
        "n_words",
        *named_columns(
            n_hit="coalesce(aggregate(spans, 0L, (total, span) -> total + span.end - span.start), 0)",
            spans="coalesce(spans, array())",
            item_ids="coalesce(item_ids, array())",
        ),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = WINDOW_SIZE,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return rows with no ``find_overlaps`` match, unchanged. A Bloom filter lets most clean rows skip the shuffle."""
    identity_col = identity(key, text)
    texts = docs.select(identity_col.alias("identity"), col(text).alias("text"))
    overlaps = find_overlaps(texts, benchmark, window=window, key="identity")
    contaminated = materialize(
        overlaps.filter("n_hit > 0").select("identity").distinct()
    )
    candidates, clean = BloomFilter(contaminated, xxhash64("identity")).split(
        docs, xxhash64(identity_col)
    )
    false_positives = skew_aware_join(
        wrap_with_identity(candidates, key, text), contaminated, "identity", "left_anti"
    )
    return clean.union(false_positives.select("document.*"))


def _match_fingerprints(
    doc_fingerprints: DataFrame, item_fingerprints: DataFrame
) -> DataFrame:
    """Join on fingerprints, extend each match in both directions, and merge matches that cover a full window."""

    def common_prefix_length_sql(column: str) -> str:
        mismatches = f"zip_with({column}, item_{column}, (own, other) -> (own = other) IS NOT TRUE)"
        return f"array_position(array_append({mismatches}, true), true) - 1"

    renamed_items = item_fingerprints.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    extended = skew_aware_join(
        doc_fingerprints, renamed_items, ["fingerprint", "width"]
    ).select(
        "row",
        "item_id",
        "width",
        *named_columns(
            start=f"position - ({common_prefix_length_sql('before')})",
            end=f"position + {common_prefix_length_sql('onward')}",
        ),
    )
    matches_by_row = extended.filter("end - start >= width").groupBy("row")
    aggregated = matches_by_row.agg(
        *named_columns(
            item_ids="sort_array(collect_set(item_id))",
            hits="collect_set(struct(start, end))",
        )
    )
    endpoints = aggregated.select(
        "row",
        "item_ids",
        *named_columns(starts="sort_array(hits.start)", ends="sort_array(hits.end)"),
    )
    # Merge intervals: with starts and ends sorted separately, a new span begins where a start exceeds the previous end.
    spans = """zip_with(
        filter(starts, (start, i) -> coalesce(start > get(ends, i - 1), true)),
        filter(ends, (stop, i) -> coalesce(get(starts, i + 1) > stop, true)),
        (start, stop) -> named_struct('start', start, 'end', stop))"""
    return endpoints.select("row", "item_ids", *named_columns(spans=spans))


def _tokenize(texts: pa.Array) -> Words:
    text = Ragged.of_bytes(pc.ascii_lower(texts))
    data = text.values
    is_letter = (data >= ord("a")) & (data <= ord("z"))
    is_digit = (data >= ord("0")) & (data <= ord("9"))
    return split_words(text, is_letter | is_digit | (data >= 0x80))


def _fingerprint_items(texts: pa.Array, window: int) -> Columns:
    words = _tokenize(texts)
    item_widths = np.minimum(words.ids.lengths, window)

    def is_window_start(hashes: Ragged, width: int) -> np.ndarray:
        return (hashes.room() >= width) & hashes.spread(item_widths == width)

    widths = np.unique(item_widths[item_widths > 0]).tolist()
    return _compute_fingerprints(
        words,
        widths,
        is_window_start,
        lambda fingerprints: np.ones(len(fingerprints), bool),
    )


def _compute_fingerprints(
    words: Words,
    widths: Sequence[int],
    is_window_start: Callable[[Ragged, int], np.ndarray],
    fingerprint_filter: Callable[[np.ndarray], np.ndarray],
) -> Columns:
    """Return the fingerprints that pass ``fingerprint_filter`` for each window width, with their context words."""
    hashes = words.hashes()
    records = [np.empty((3, 0), np.int64)]
    for width in widths:
        ngram_size = min(NGRAM_SIZE, width)
        grams = hash_ngrams(hashes, ngram_size)
        selected = _winnow(
            grams, is_window_start(hashes, width), width - ngram_size + 1
        )
        selected = selected[fingerprint_filter(grams[selected])]
        records.append(
            np.array(
                [
                    selected,
                    np.full(len(selected), width),
                    grams[selected].view(np.int64),
                ]
            )
        )
    records = np.hstack(records)
    offset, width, fingerprint = records[:, records[0].argsort()]

    def get_context_words(
        starts: np.ndarray, lengths: np.ndarray, step: int
    ) -> pa.ListArray:
        runs = Ragged.of_lengths(np.arange(lengths.sum()), lengths)
        indices = runs.spread(starts) + step * (
            runs.values - runs.spread(runs.bounds[:-1])
        )
        return runs.to_lists(words.distinct.take(words.ids.values[indices]))

    by_text = hashes.pick(offset)
    position = offset - by_text.spread(hashes.bounds[:-1])
    words_remaining = by_text.spread(hashes.bounds[1:]) - offset
    fields = {
        "fingerprint": fingerprint,
        "width": width,
        "position": position,
        "before": get_context_words(
            offset - 1, np.clip(width - NGRAM_SIZE, 0, position), -1
        ),
        "onward": get_context_words(offset, np.minimum(width, words_remaining), 1),
    }
    return {
        "n_words": hashes.lengths,
        "prints": by_text.to_lists(pa.record_batch(fields).to_struct_array()),
    }


def _winnow(
    grams: np.ndarray, is_window_start: np.ndarray, grams_per_window: int
) -> np.ndarray:
    """Return the distinct positions of each window's minimum hash, taking the leftmost on ties."""
    padded = np.pad(grams, (0, grams_per_window))
    min_hash = grams
    offset = np.zeros(len(grams), np.int32)
    for shift in range(1, grams_per_window):
        shifted = padded[shift : shift + len(grams)]
        offset = np.maximum(offset, np.int32(shift) * (shifted < min_hash))
        min_hash = np.minimum(min_hash, shifted)
    starts = np.flatnonzero(is_window_start)
    is_selected = np.zeros(len(grams), bool)
    is_selected[starts + offset[starts]] = True
    return np.flatnonzero(is_selected)
