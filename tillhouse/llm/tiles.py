"""Pairwise comparison of the sets in a MinHash bucket, in tiles of bounded size.

A bucket's members are partitioned into blocks, and each tile compares two blocks, or one block with
itself. A pair that shares several buckets is assigned to the bucket of the earliest band, so exactly one
tile compares it. Candidate pairs exist only as matrix cells within the task.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from tillhouse.llm.arrays import Ragged
from tillhouse.llm.tasks import Columns

# Chunk size, in cells, for building the incidence matrix of sets by shared n-grams.
_MATRIX_CELLS = 1 << 22


class _Tile(NamedTuple):
    """The members of a batch in ``[start, end)``. ``left`` and ``right`` are indices relative to ``start``."""

    start: int
    end: int
    left: np.ndarray
    right: np.ndarray
    is_candidate: np.ndarray


class Tiles:
    """A batch with one row per tile, holding its ``low`` and ``high`` blocks and a list of ``members``."""

    def __init__(self, batch: pa.RecordBatch, threshold: float):
        self._batch, self._threshold = batch, threshold
        self._members = batch["members"].flatten()

    def members_to_compare(self) -> Columns:
        """Return each ``member`` that appears in a candidate pair, with its tile. Does not require n-grams."""
        in_candidate_pair = np.zeros(len(self._members), bool)
        for tile in self._tiles():
            in_candidate_pair[tile.start + tile.left[tile.is_candidate.any(axis=1)]] = (
                True
            )
            in_candidate_pair[
                tile.start + tile.right[tile.is_candidate.any(axis=0)]
            ] = True
        tiles = self._batch.drop_columns(["members"]).take(
            self._batch["members"].value_parent_indices()
        )
        candidates = tiles.append_column("member", self._members).filter(
            in_candidate_pair
        )
        return dict(zip(candidates.schema.names, candidates.columns))

    def links(self) -> Columns:
        """Return each matched member's ``digest``, connected component ``root`` and its neighbours' total ``copies``."""
        copies = self._field("copies")
        neighbour_copies = np.zeros(len(copies), np.int64)
        roots = np.arange(len(copies))
        for tile, left_idx, right_idx, _ in self._similar():
            tile_slice = slice(tile.start, tile.end)
            np.add.at(
                neighbour_copies[tile_slice], left_idx, copies[tile_slice][right_idx]
            )
            np.add.at(
                neighbour_copies[tile_slice], right_idx, copies[tile_slice][left_idx]
            )
            roots[tile_slice] = tile.start + _find_component_roots(
                tile.end - tile.start, left_idx, right_idx
            )
        matched_idx = np.flatnonzero(neighbour_copies)
        digests = self._members.field("digest")
        return {
            "digest": digests.take(matched_idx),
            "root": digests.take(roots[matched_idx]),
            "partners": neighbour_copies[matched_idx],
        }

    def pairs(self) -> Iterator[Columns]:
        """Yield the similar pairs in each tile, identifying each member by the id of its ``first`` document."""
        doc_ids = self._members.field("first").field("id")
        for tile, left_idx, right_idx, jaccard in self._similar():
            yield {
                "one": doc_ids.take(tile.start + left_idx),
                "other": doc_ids.take(tile.start + right_idx),
                "jaccard": jaccard,
            }

    def _field(self, name: str) -> np.ndarray:
        return self._members.field(name).to_numpy(zero_copy_only=False)

    def _tiles(self) -> Iterator[_Tile]:
        """Yield tiles assigned at least one pair of sets that pass the size filter and are not both ``set_aside``."""
        blocks, sizes, set_aside = map(self._field, ("block", "size", "set_aside"))
        earlier_bands = Ragged.of_lists(self._members.field("earlier_bands"))
        lengths = self._batch["members"].value_lengths().to_numpy().tolist()
        end = 0
        for low, high, length in zip(
            self._batch["low"].to_numpy(), self._batch["high"].to_numpy(), lengths
        ):
            start, end = end, end + length
            bands = earlier_bands.rows(start, end).values.reshape(length, -1).T
            if (bands == bands[:, :1]).all(axis=1).any():
                continue
            left = np.flatnonzero(blocks[start:end] == low)
            right = np.flatnonzero(blocks[start:end] == high)
            left_sizes = sizes[start + left, None]
            right_sizes = sizes[start + right]
            is_candidate = (
                np.minimum(left_sizes, right_sizes)
                / np.maximum(left_sizes, right_sizes)
                >= self._threshold
            )
            is_candidate &= ~(set_aside[start + left, None] & set_aside[start + right])
            for band in bands:
                is_candidate &= band[left, None] != band[right]
            if low == high:
                is_candidate &= left[:, None] < right
            if is_candidate.any():
                yield _Tile(start, end, left, right, is_candidate)

    def _similar(self) -> Iterator[tuple[_Tile, np.ndarray, np.ndarray, np.ndarray]]:
        """Yield, per tile, the member indices and exact Jaccard similarity of the pairs that meet the threshold."""
        ngram_sets = Ragged.of_lists(self._members.field("grams"))
        sizes = self._field("size")
        for tile in self._tiles():
            intersection_sizes = _count_shared_ngrams(
                ngram_sets.rows(tile.start, tile.end), tile.left, tile.right
            )
            jaccard = intersection_sizes / (
                sizes[tile.start + tile.left, None]
                + sizes[tile.start + tile.right]
                - intersection_sizes
            )
            rows, columns = np.nonzero(tile.is_candidate & (jaccard >= self._threshold))
            if len(rows):
                yield tile, tile.left[rows], tile.right[columns], jaccard[rows, columns]


def _count_shared_ngrams(
    ngram_sets: Ragged, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the intersection size of every left and right set by multiplying binary incidence matrices."""
    ngram_ids, _ = pd.factorize(ngram_sets.values)
    is_shared_ngram = np.bincount(ngram_ids) > 1
    shared_mask = is_shared_ngram[ngram_ids]
    rows = ngram_sets.owners()[shared_mask]
    columns = (np.cumsum(is_shared_ngram) - 1)[ngram_ids[shared_mask]]
    intersection_sizes = np.zeros((len(left), len(right)))
    num_shared = is_shared_ngram.sum()
    chunk_size = max(1, _MATRIX_CELLS // len(ngram_sets))
    for chunk_start in range(0, num_shared, chunk_size):
        in_chunk = (columns >= chunk_start) & (columns < chunk_start + chunk_size)
        matrix = np.zeros(
            (len(ngram_sets), min(chunk_size, num_shared - chunk_start)), np.float32
        )
        matrix[rows[in_chunk], columns[in_chunk] - chunk_start] = 1
        intersection_sizes += matrix[left] @ matrix[right].T
    return intersection_sizes


def _find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's connected component."""
    roots = np.arange(num_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    return roots
