"""Exact word, character, line and repetition counts used to assess text quality."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import (
    CAPITAL,
    LETTER,
    NUMBER,
    Ragged,
    Words,
    character_classes,
    is_non_whitespace,
    split_words,
    is_utf8_start_byte,
)
from tillhouse.llm.tasks import Columns, sanitize_text, with_computed_columns

# Characters that are common in markup, tables and spam but rare in prose.
SYMBOLS = b"#*$%&|<>"

# Minimum length, in words, of a repeated passage. Must be a power of two.
REPEAT_WINDOW = 8

COUNT_COLUMNS = (
    "n_words",
    "n_distinct_words",
    "n_repeat_words",
    "word_chars",
    "n_letters",
    "n_capitals",
    "n_digits",
    "n_symbols",
    "n_lines",
    "n_dup_lines",
)


def with_text_statistics(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add or replace the ``COUNT_COLUMNS``, computed over each full text. All are 0 for null or blank text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. Lines are split on
    line feeds and count only if they contain a word; ``n_dup_lines`` counts duplicates of an earlier line.
    ``n_repeat_words`` counts words in any 8-gram that repeats within the text, including its first occurrence.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        _compute_statistics,
        ", ".join(f"{name} BIGINT" for name in COUNT_COLUMNS),
    )


def _compute_statistics(texts: pa.Array) -> Columns:
    text_bytes = Ragged.of_bytes(texts)
    in_word = is_non_whitespace(text_bytes.values)
    is_first_byte = is_utf8_start_byte(text_bytes.values)
    char_classes = character_classes(text_bytes.values) * is_first_byte
    words = split_words(text_bytes, in_word)
    lines = split_words(text_bytes, text_bytes.values != ord("\n"))

    line_bytes = Ragged.of_bytes(lines.distinct)
    has_word = line_bytes.sums(is_non_whitespace(line_bytes.values)) > 0
    distinct_lines, _ = lines.tallies()
    line_counts = lines.ids.sums(has_word[lines.ids.values])
    return {
        "n_words": words.ids.lengths,
        "n_distinct_words": words.tallies()[0].lengths,
        "n_repeat_words": words.ids.sums(_is_repeated(words)),
        "word_chars": text_bytes.sums(in_word & is_first_byte),
        "n_letters": text_bytes.sums(char_classes & LETTER > 0),
        "n_capitals": text_bytes.sums(char_classes & CAPITAL > 0),
        "n_digits": text_bytes.sums(char_classes & NUMBER > 0),
        "n_symbols": text_bytes.sums(
            np.logical_or.reduce([text_bytes.values == symbol for symbol in SYMBOLS])
        ),
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - distinct_lines.sums(has_word[distinct_lines.values]),
    }


def _is_repeated(words: Words) -> np.ndarray:
    """Flag words in repeated n-grams. Each n-gram id is built from the ids of its halves, avoiding hash collisions."""
    num_words = len(words.ids.values)
    ngram_ids, _ = pd.factorize(words.ids.owners() * num_words + words.ids.values)
    ngram_size = 1
    while ngram_size < REPEAT_WINDOW:
        ngram_ids, _ = pd.factorize(
            ngram_ids[:-ngram_size] * num_words + ngram_ids[ngram_size:]
        )
        ngram_size *= 2
    starts = np.flatnonzero(np.bincount(ngram_ids)[ngram_ids] > 1)
    is_repeated = np.zeros(num_words, bool)
    for offset in range(REPEAT_WINDOW):
        is_repeated[starts + offset] = True
    return is_repeated
