"""Exact counts of words or n-grams over a whole corpus."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from tillhouse.functions.columns import named_columns
from tillhouse.llm.tasks import Columns, chunk_ranges, map_batches, sanitize_text
from tillhouse.sources.scratch import materialize

# Above this many buffered keys a task merges its counts, then flushes them if over half this many remain.
KEYS_IN_MEMORY = 1 << 20


def count_keys(
    docs: DataFrame,
    text: str | Column,
    extract_keys: Callable[[pa.Array], pa.Array],
    key_type: str,
) -> DataFrame:
    """Return a materialized DataFrame with the ``count`` of each ``key`` produced by ``extract_keys``.

    Counts are pre-aggregated map-side, so a frequent key is shuffled about once per task.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer: list[Columns] = []
        for batch in batches:
            for chunk in chunk_ranges(batch["text"]):
                buffer.append(
                    dict(
                        zip(
                            ("key", "count"),
                            extract_keys(batch["text"][chunk]).value_counts().flatten(),
                        )
                    )
                )
                if sum(len(part["key"]) for part in buffer) > KEYS_IN_MEMORY:
                    buffer = [_merge_counts(buffer)]
                    if len(buffer[0]["key"]) > KEYS_IN_MEMORY // 2:
                        yield buffer.pop()
        if buffer:
            yield _merge_counts(buffer)

    partial_counts = map_batches(
        docs.select(sanitize_text(text).alias("text")),
        count_partition,
        f"key {key_type}, count BIGINT",
    )
    return materialize(
        partial_counts.groupBy("key").agg(*named_columns(count="sum(count)"))
    )


def _merge_counts(parts: list[Columns]) -> Columns:
    keys = pa.concat_arrays([part["key"] for part in parts]).dictionary_encode()
    counts = np.bincount(
        keys.indices.to_numpy(), np.concatenate([part["count"] for part in parts])
    )
    return {"key": keys.dictionary, "count": counts.astype(np.int64)}
