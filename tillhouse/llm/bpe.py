"""Byte-level byte-pair encoding (BPE) and decoding using a file of token ranks.

Each distinct piece in a chunk is looked up in a cache that lasts for the lifetime of the Python worker.
Cache misses are merged in a vectorized batch, with one matrix row per piece.
"""

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.pretokenize import split_pieces
from tillhouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from tillhouse.sources import files

# A worker's cache is reset once it has grown by this many pieces (about 30 MB).
CACHED_PIECES = 150_000

# Vectorized merging is quadratic in piece length, so longer pieces use a heap-based merge.
MATRIX_WIDTH = 48

_ENCODED = "token_ids ARRAY<INT>, token_offsets ARRAY<INT>"
_DECODED = "decoded BINARY"
_NO_MERGE = np.iinfo(np.int32).max


class Tokenizer:
    """Encodes and decodes columns using a vocabulary that is broadcast once. Special tokens are not supported."""

    def __init__(self, spark: SparkSession, ranks: Mapping[bytes, int]):
        self._vocabulary: Broadcast[Vocabulary] = spark.sparkContext.broadcast(
            Vocabulary(ranks)
        )

    @classmethod
    def from_file(cls, spark: SparkSession, location: str) -> "Tokenizer":
        """Load a vocabulary file with one base64 token and its rank per line, from any file system Spark supports."""
        lines = filter(
            None, map(str.split, files.read_text(spark, location).splitlines())
        )
        return cls(spark, {base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Tokenize each text in full, adding ``token_ids`` and their UTF-8 start offsets in bytes as ``token_offsets``.

        Null and empty texts produce no tokens. Ties between pairs are merged leftmost first. Existing columns
        with these two names are replaced, other columns are preserved, and no shuffle is needed.
        """
        broadcast_vocab = self._vocabulary
        return with_computed_columns(
            df,
            sanitize_text(text),
            lambda texts: broadcast_vocab.value.encode(texts),
            _ENCODED,
        )

    def decode(self, df: DataFrame, ids: str = "token_ids") -> DataFrame:
        """Add or replace ``decoded`` with the decoded ids. It is binary because a slice of ids may split a character.

        The result is null if the list is null or contains a null or out-of-vocabulary id.
        """
        broadcast_vocab = self._vocabulary
        return with_computed_columns(
            df,
            col(ids),
            lambda id_lists: {"decoded": broadcast_vocab.value.decode(id_lists)},
            _DECODED,
        )

    def round_trip(self, df: DataFrame, text: str = "text") -> DataFrame:
        """Run ``encode`` followed by ``decode``, using one Python worker per task instead of two."""
        broadcast_vocab = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> Columns:
            encoded = broadcast_vocab.value.encode(texts)
            return {
                **encoded,
                "decoded": broadcast_vocab.value.decode(encoded["token_ids"]),
            }

        return with_computed_columns(
            df, sanitize_text(text), encode_and_decode, f"{_ENCODED}, {_DECODED}"
        )


class Vocabulary:
    """A BPE vocabulary in which a token's rank is its id. The pair forming the lowest-ranked token is merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if missing := [byte for byte in range(256) if bytes([byte]) not in ranks]:
            raise ValueError(
                f"The vocabulary lacks {len(missing)} of the 256 single bytes."
            )
        self._ranks = dict(ranks)
        self._cache: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> Columns:
        """Encode a chunk of texts into ``token_ids`` and ``token_offsets``."""
        text_bytes = Ragged.of_bytes(texts)
        pieces = split_pieces(text_bytes)
        packed_ids = Ragged.of_bytes(
            self._packed_ids(pieces.distinct).take(pieces.ids.values)
        )
        ids = Ragged(
            packed_ids.values.view(np.int32), packed_ids.bounds[pieces.ids.bounds] // 4
        )
        lengths = self._token_lengths.take(ids.values)
        offsets = (
            np.cumsum(lengths, dtype=np.int32)
            - lengths
            - ids.spread(text_bytes.bounds[:-1].astype(np.int32))
        )
        return {
            "token_ids": ids.to_lists(),
            "token_offsets": ids.with_values(offsets).to_lists(),
        }

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of token ids into bytes."""
        lengths = id_lists.value_lengths().fill_null(0).to_numpy()
        ids = Ragged.of_lengths(id_lists.flatten().fill_null(-1).to_numpy(), lengths)
        tokens = self._tokens.take(
            pa.array(
                ids.values, mask=(ids.values < 0) | (ids.values >= len(self._tokens))
            )
        )
        is_decodable = pc.and_(
            id_lists.is_valid(),
            ids.sums(tokens.is_null().to_numpy(zero_copy_only=False)) == 0,
        )
        token_bytes = Ragged.of_bytes(tokens)
        return pc.if_else(
            is_decodable,
            Ragged(token_bytes.values, token_bytes.bounds[ids.bounds]).to_binary(),
            None,
        )

    def _packed_ids(self, pieces: pa.BinaryArray) -> pa.BinaryArray:
        """Return each piece's token ids as packed int32 bytes. Pieces already in the vocabulary skip merging."""
        if not 0 < len(self._cache) <= len(self._ranks) + CACHED_PIECES:
            self._cache = {
                token: np.int32(rank).tobytes() for token, rank in self._ranks.items()
            }
        piece_bytes = pieces.to_numpy(zero_copy_only=False)
        packed_ids = np.fromiter(
            map(self._cache.get, piece_bytes), object, len(piece_bytes)
        )
        is_cache_miss = np.equal(packed_ids, None)
        is_short = Ragged.of_bytes(pieces).lengths <= MATRIX_WIDTH
        short_indices = np.flatnonzero(is_cache_miss & is_short)
        packed_ids[short_indices] = self._merge_side_by_side(
            Ragged.of_bytes(pieces.take(short_indices))
        )
        self._cache.update(zip(piece_bytes[short_indices], packed_ids[short_indices]))
        for long_index in np.flatnonzero(is_cache_miss & ~is_short):
            packed_ids[long_index] = self._merge_by_heap(piece_bytes[long_index])
        return pa.array(packed_ids, pa.binary())

    def _merge_side_by_side(self, pieces: Ragged) -> np.ndarray:
        """Run vectorized merges, longest pieces first. Merged rows shrink by one and are batched with pieces of that length."""
        byte_ids = np.array([self._ranks[bytes([byte])] for byte in range(256)])[
            pieces.values
        ]
        pair_index, pair_ranks = self._pairs
        packed_ids = np.empty(len(pieces), object)
        max_width = pieces.lengths.max(initial=0)
        active_rows = np.empty(0, np.int64)
        ids = np.empty((0, max_width), np.int64)
        for width in range(max_width, 0, -1):
            new_rows = np.flatnonzero(pieces.lengths == width)
            active_rows = np.append(active_rows, new_rows)
            ids = np.vstack(
                [ids, byte_ids[pieces.bounds[new_rows, None] + np.arange(width)]]
            )
            pair_keys = ids[:, :-1] << 32 | ids[:, 1:]
            ranks = np.full(ids.shape, _NO_MERGE)
            ranks[:, :-1] = pair_ranks[
                pair_index.get_indexer(pair_keys.ravel())
            ].reshape(pair_keys.shape)
            merge_positions = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(merge_positions)), merge_positions]
            can_merge = min_ranks != _NO_MERGE
            packed_ids[active_rows[~can_merge]] = (
                ids[~can_merge]
                .astype(np.int32)
                .view(f"V{4 * width}")
                .ravel()
                .astype(object)
            )
            active_rows = active_rows[can_merge]
            ids = ids[can_merge]
            merge_positions = merge_positions[can_merge]
            ids = np.where(
                np.arange(width - 1) < merge_positions[:, None], ids[:, :-1], ids[:, 1:]
            )
            ids[np.arange(len(merge_positions)), merge_positions] = min_ranks[can_merge]
        return packed_ids

    def _merge_by_heap(self, piece: bytes) -> bytes:
        """Merge one piece using a min-heap, linking tokens by end offset and skipping stale entries whose tokens changed."""
        size, heap = len(piece), []
        token_ends = list(range(1, size + 2))
        prev_starts = list(range(-1, size))

        def push_candidate(start: int) -> None:
            if (
                start >= 0
                and (end := token_ends[token_ends[start]]) <= size
                and piece[start:end] in self._ranks
            ):
                heapq.heappush(heap, (self._ranks[piece[start:end]], start, end))

        for start in range(size):
            push_candidate(start)
        while heap:
            _, start, end = heapq.heappop(heap)
            if (middle := token_ends[start]) and token_ends[middle] == end:
                token_ends[start], token_ends[middle], prev_starts[end] = end, 0, start
                push_candidate(prev_starts[start])
                push_candidate(start)
        ids = [
            self._ranks[piece[start:end]]
            for start, end in enumerate(token_ends[:size])
            if end
        ]
        return np.array(ids, np.int32).tobytes()

    @cached_property
    def _pairs(self) -> tuple[pd.Index, np.ndarray]:
        """An index of mergeable id pairs and their merged ranks. The last rank is a sentinel for pairs not in the index."""
        ranks = self._ranks
        pair_ranks = {
            ranks[token[:split_pos]] << 32 | ranks[token[split_pos:]]: rank
            for token, rank in ranks.items()
            for split_pos in range(1, len(token))
            if token[:split_pos] in ranks and token[split_pos:] in ranks
        }
        return pd.Index(list(pair_ranks), np.int64), np.array(
            [*pair_ranks.values(), _NO_MERGE]
        )

    @cached_property
    def _tokens(self) -> pa.BinaryArray:
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return Ragged.of_bytes(self._tokens).lengths.astype(np.int32)
