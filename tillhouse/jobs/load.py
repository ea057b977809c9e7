"""Load a delivery of CSV files into the raw layer, or preview it before loading."""

from datetime import datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tillhouse.clock import to_naive_utc
from tillhouse.operators.inference import with_inferred_types
from tillhouse.sources.deliveries import (
    find_feed_files,
    read_header_fields,
    read_feed,
    read_text_fields,
    add_batch_metadata,
)
from tillhouse.sources.feeds import FEEDS, LazyTables, Tables
from tillhouse.sources.lake import RAW, Lake


def load_raw(
    lake: Lake,
    source_dir: str,
    append: bool = False,
    now: datetime | None = None,
    split_files: bool = False,
) -> str:
    """Load the seven feeds as one batch, overwriting or appending to the raw layer, and return the batch id.

    A missing file or an invalid header in any feed leaves all seven tables unchanged.
    ``split_files`` lets multiple tasks read a large file in parallel, provided that no field contains a line break.
    """
    if lake.raw_dir:
        raise ValueError(
            f"This lake reads its raw layer from {lake.raw_dir} and cannot load into it."
        )
    feed_files = find_feed_files(lake.spark, source_dir)
    batch_id = str(uuid4())
    loaded_at = to_naive_utc(now)

    def read_batch(feed: str) -> DataFrame:
        table = lake.table(RAW, feed)
        last_row_id = (
            table.read().selectExpr("max(row_id)").first()[0]
            if append and table.exists()
            else None
        )
        df = read_feed(
            lake.spark, FEEDS[feed], feed_files[feed], last_row_id or 0, split_files
        )
        return add_batch_metadata(df, batch_id, loaded_at)

    lake.store(
        RAW,
        {feed: partial(read_batch, feed) for feed in FEEDS},
        "append" if append else "replace",
    )
    return batch_id


def read_typed_feeds(
    spark: SparkSession, source_dir: str, split_files: bool = False
) -> Tables:
    """Read a delivery's feeds for preview, taking column names from the headers and inferring their types."""
    feed_files = find_feed_files(spark, source_dir)

    def read_typed_feed(feed: str) -> DataFrame:
        fields = read_header_fields(spark, feed_files[feed][0])
        return with_inferred_types(
            read_text_fields(spark, fields, feed_files[feed], split_files)
        )

    return LazyTables(feed_files, read_typed_feed)
