"""Represent a chunk of texts as flat arrays of bytes, character classes and words."""

from dataclasses import dataclass
from functools import cache, cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Character class bit flags. CAPITAL implies LETTER.
LETTER, NUMBER, WHITE_SPACE, CAPITAL = 1, 2, 4, 8

# 2**64 divided by the golden ratio, rounded to an odd integer: the standard multiplier for hash mixing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Ragged:
    """Variable-length rows stored contiguously: row ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> "Ragged":
        """Build a ragged array from flat values and row lengths."""
        return cls(values, np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> "Ragged":
        """Build a ragged array from an Arrow array of numeric lists."""
        return cls.of_lengths(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def of_bytes(cls, texts: pa.Array) -> "Ragged":
        """Return a zero-copy view of the bytes of each string or binary value."""
        texts = texts.cast(pa.binary())
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(
            offsets, np.int32, len(texts) + 1, 4 * texts.offset
        ).astype(np.int64)
        return cls(
            np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
            bounds - bounds[0],
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.bounds)

    @cached_property
    def firsts(self) -> np.ndarray:
        """The start offsets of the non-empty rows."""
        return self.bounds[:-1][self.lengths > 0]

    def spread(self, per_row: np.ndarray) -> np.ndarray:
        """Repeat each row's entry once per value in that row, along the last axis."""
        return np.repeat(per_row, self.lengths, axis=-1)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return self.spread(np.arange(len(self)))

    def room(self) -> np.ndarray:
        """Return the number of values remaining in the row at each position, including the current value."""
        return self.spread(self.bounds[1:]) - np.arange(len(self.values))

    def sums(self, per_value: np.ndarray) -> np.ndarray:
        """Sum an array of per-value numbers or booleans by row, along the last axis."""
        non_empty_sums = np.add.reduceat(per_value, self.firsts, axis=-1)
        totals = np.zeros((*per_value.shape[:-1], len(self)), non_empty_sums.dtype)
        totals[..., self.lengths > 0] = non_empty_sums
        return totals

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with new values and the same row boundaries."""
        return Ragged(values, self.bounds)

    def pick(self, indices: np.ndarray) -> "Ragged":
        """Keep only the values at the given ascending flat indices, preserving all rows."""
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))

    def rows(self, start: int, end: int) -> "Ragged":
        """Return the rows from ``start`` (inclusive) to ``end`` (exclusive)."""
        bounds = self.bounds[start : end + 1]
        return Ragged(self.values[bounds[0] : bounds[-1]], bounds - bounds[0])

    def to_lists(self, items: pa.Array | None = None) -> pa.ListArray:
        """Convert each row to an Arrow list, using ``items`` in place of the values if given."""
        return pa.ListArray.from_arrays(
            pa.array(self.bounds, pa.int32()), self.values if items is None else items
        )

    def to_binary(self) -> pa.BinaryArray:
        """Convert each row of bytes to an Arrow binary value without copying the data."""
        buffers = [
            None,
            pa.py_buffer(self.bounds.astype(np.int32)),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


class Words(NamedTuple):
    """The words of each text, dictionary-encoded as indices into the chunk's distinct words."""

    ids: Ragged
    distinct: pa.BinaryArray

    @classmethod
    def of(cls, words: pa.BinaryArray, bounds: np.ndarray) -> "Words":
        """Dictionary-encode a flat array of words, with ``bounds`` marking the text boundaries."""
        encoded = words.dictionary_encode()
        return cls(Ragged(encoded.indices.to_numpy(), bounds), encoded.dictionary)

    def spelled(self) -> pa.BinaryArray:
        """Decode the ids into a flat array of words, in text order."""
        return self.distinct.take(self.ids.values)

    def hashes(self) -> Ragged:
        """Return a 64-bit hash of each word that is stable across chunks."""
        distinct_words = self.distinct.to_numpy(zero_copy_only=False)
        return self.ids.with_values(
            np.fromiter(map(xxh3_64_intdigest, distinct_words), np.uint64)[
                self.ids.values
            ]
        )

    def tallies(self) -> tuple[Ragged, np.ndarray]:
        """Return each text's distinct word ids and their counts in that text."""
        vocab_size = max(1, len(self.distinct))
        text_word_keys, counts = np.unique(
            self.ids.owners() * vocab_size + self.ids.values, return_counts=True
        )
        return (
            Ragged(
                text_word_keys % vocab_size,
                np.searchsorted(
                    text_word_keys, np.arange(len(self.ids) + 1) * vocab_size
                ),
            ),
            counts,
        )


def split_words(text_bytes: Ragged, word_mask: np.ndarray) -> Words:
    """Split each text into words, defined as maximal runs of bytes where ``word_mask`` is true."""
    continues_word = np.zeros(len(word_mask) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[text_bytes.bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    gaps_and_words = Ragged(
        text_bytes.values, np.append(0, np.column_stack([starts, ends]))
    ).to_binary()
    return Words.of(
        gaps_and_words.take(np.arange(1, 2 * len(starts), 2)),
        np.searchsorted(starts, text_bytes.bounds),
    )


def is_non_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes that are not ASCII whitespace (space, tab, LF, vertical tab, form feed or CR)."""
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def split_on_whitespace(texts: pa.Array) -> Words:
    """Split each text into words on ASCII whitespace."""
    text_bytes = Ragged.of_bytes(texts)
    return split_words(text_bytes, is_non_whitespace(text_bytes.values))


def extract_letter_words(texts: pa.Array) -> Words:
    """Lowercase each text and extract runs of Unicode letters."""
    text_bytes = Ragged.of_bytes(pc.utf8_lower(texts))
    return split_words(text_bytes, character_classes(text_bytes.values) & LETTER > 0)


def character_classes(data: np.ndarray) -> np.ndarray:
    """Map each byte to the class flags of the character it belongs to. The input must be valid UTF-8."""
    table = _class_table()
    classes = table.take(data)
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii_indices].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    classes[non_ascii_indices] = np.repeat(
        table[code_points], 2 + (code_points >= 0x800) + (code_points >= 0x10000)
    )
    return classes


def is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    """Return a mask marking the first byte of each UTF-8 character."""
    return data & 0xC0 != 0x80


def hash_ngrams(word_hashes: Ragged, ngram_size: int) -> np.ndarray:
    """Hash the n-gram starting at each word, truncating n-grams at the end of their text."""
    remaining = word_hashes.room()
    padded = np.pad(word_hashes.values, (0, ngram_size))
    ngram_hashes = word_hashes.values.copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_RATIO_64
        ngram_hashes ^= ngram_hashes >> 32
        ngram_hashes += padded[offset : offset + len(ngram_hashes)] * (
            remaining > offset
        )
    return ngram_hashes


@cache
def _class_table() -> np.ndarray:
    """Build a lookup table of character class flags, indexed by code point."""
    code_points = np.arange(0x110000, dtype="<u4")
    # Surrogates cannot be encoded. Unlike Unicode, Arrow treats the separators U+001C to U+001F as whitespace.
    code_points[0xD800:0xE000] = code_points[0x1C:0x20] = 0
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = Ragged(
        data, np.append(np.flatnonzero(is_utf8_start_byte(data)), len(data))
    ).to_binary()
    is_letter, is_number, is_space, is_upper = (
        predicate(characters.view(pa.string()))
        .to_numpy(zero_copy_only=False)
        .astype(np.uint8)
        for predicate in (
            pc.utf8_is_alpha,
            pc.utf8_is_numeric,
            pc.utf8_is_space,
            pc.utf8_is_upper,
        )
    )
    return (
        is_letter * LETTER
        | is_number * NUMBER
        | is_space * WHITE_SPACE
        | (is_upper & is_letter) * CAPITAL
    )
