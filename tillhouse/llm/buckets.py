"""Group sets into LSH buckets by their MinHash bands and compare them in tiles.

Each tile first selects its candidate sets using only the bands. Only candidates are shuffled with their
n-grams, so two near-duplicates that share twenty buckets are shuffled and compared once.
"""

from collections.abc import Callable, Iterable
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, lit, sort_array, struct, xxhash64

from tillhouse.functions.columns import named_columns
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.tasks import Columns, map_batches
from tillhouse.llm.tiles import Tiles
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources.scratch import materialize

# Each bucket is split into enough blocks to keep the average block within both limits.
BLOCK_SETS = 1024
NGRAMS_PER_BLOCK = 1 << 19

# A bucket of this size needs 36 tiles. Up to that point, direct comparison is cheaper than reducing its sets first.
CROWD_SETS = 8 * BLOCK_SETS

_TILE_KEY = ("bucket", "low", "high")


class Buckets:
    """LSH buckets for a materialized table of sets with ``digest``, ``copies``, ``first``, ``size`` and ``bands``.

    Given a subset of the rows, ``load_ngrams`` returns one row per ``digest`` with its ``grams``; extra digests are allowed.
    """

    def __init__(
        self,
        sets_df: DataFrame,
        load_ngrams: Callable[[DataFrame], DataFrame],
        threshold: float,
    ):
        self._sets = sets_df
        self._grams_of = load_ngrams
        self._threshold = threshold

    @cached_property
    def crowded(self) -> DataFrame | None:
        """The sets in any bucket larger than ``CROWD_SETS``, without their bands, or ``None`` if there are none."""
        oversized_df = self._entries.filter(f"members > {CROWD_SETS}")
        if oversized_df.isEmpty():
            return None
        return materialize(
            self._sets.drop("bands").join(oversized_df, "digest", "left_semi")
        )

    def links(self, within_crowds: bool = True) -> DataFrame:
        """Return ``Tiles.links`` for all tiles. If ``within_crowds`` is false, skip pairs where both sets are ``crowded``."""
        schema = "digest BINARY, root BINARY, partners BIGINT"
        return materialize(
            self._in_tiles(
                self._loaded(within_crowds), lambda tiles: [tiles.links()], schema
            )
        )

    def pairs(self) -> DataFrame:
        """Return all similar pairs. See ``Tiles.pairs``."""
        id_type = self._sets.schema["first"].dataType["id"].dataType.simpleString()
        return self._in_tiles(
            self._loaded(True),
            Tiles.pairs,
            f"one {id_type}, other {id_type}, jaccard DOUBLE",
        )

    @cached_property
    def _entries(self) -> DataFrame:
        """One row per set in each non-singleton bucket, with the bucket's ``members`` and ``blocks`` counts."""
        entries_df = self._sets.selectExpr(
            "digest", "size", "posexplode(bands) AS (band, bucket)"
        )
        num_blocks_expr = f"greatest(ceil(count(*) / {BLOCK_SETS}), ceil(sum(size) / {NGRAMS_PER_BLOCK}))"
        stats_df = entries_df.groupBy("bucket").agg(
            *named_columns(
                members="count(*)", blocks=f"int(least(count(*), {num_blocks_expr}))"
            )
        )
        shared_buckets_df = materialize(stats_df.filter("members > 1"))
        candidates_df, _ = BloomFilter(shared_buckets_df, xxhash64("bucket")).split(
            entries_df.drop("size"), xxhash64("bucket")
        )
        return materialize(
            skew_aware_join(
                candidates_df, shared_buckets_df, "bucket", left_keys=entries_df
            )
        )

    def _loaded(self, within_crowds: bool) -> DataFrame:
        """Return the members each tile needs to compare, joined with their ``grams``."""
        if within_crowds:
            entries_df = self._entries.withColumn("set_aside", lit(False))
        else:
            flags_df = self.crowded.selectExpr("digest", "true AS set_aside")
            entries_df = (
                self._entries.filter(f"members <= {CROWD_SETS}")
                .join(flags_df, "digest", "left")
                .fillna(False)
            )
        block_cols = named_columns(
            block="int(pmod(xxhash64(digest), blocks))",
            other="explode(sequence(0, blocks - 1))",
        )
        tile_cols = named_columns(
            earlier_bands="slice(bands, 1, band)",
            low="least(block, other)",
            high="greatest(block, other)",
        )
        members_df = entries_df.join(self._sets, "digest").select("*", *block_cols)
        tile_members_df = members_df.select(
            "digest",
            "copies",
            "first",
            "size",
            "set_aside",
            "block",
            "bucket",
            *tile_cols,
        )

        schema = f"bucket BIGINT, low INT, high INT, member {tile_members_df.drop(*_TILE_KEY).schema.simpleString()}"
        selected_df = self._in_tiles(
            tile_members_df, lambda tiles: [tiles.members_to_compare()], schema
        )
        candidates_df = materialize(selected_df.select(*_TILE_KEY, "member.*"))
        return candidates_df.join(self._grams_of(candidates_df), "digest")

    def _in_tiles(
        self,
        members: DataFrame,
        tile_fn: Callable[[Tiles], Iterable[Columns]],
        fields: str,
    ) -> DataFrame:
        """Group ``members`` by tile, sort each group by digest, and apply ``tile_fn`` to each batch of tiles."""
        threshold = self._threshold
        member_struct = struct("digest", *members.drop("digest", *_TILE_KEY).columns)
        tiles_df = members.groupBy(*_TILE_KEY).agg(
            sort_array(collect_list(member_struct)).alias("members")
        )
        return map_batches(
            tiles_df,
            lambda batches: (
                result
                for batch in batches
                for result in tile_fn(Tiles(batch, threshold))
            ),
            fields,
        )
