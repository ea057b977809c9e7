"""Read raw files from the landing zone as a stream and pass each micro-batch to a handler.

The jobs use no watermark, because late rows must never be dropped. On restart, Spark replays the batch
that was in flight. To stay idempotent, each batch is written as a single commit marked with its
batch id, and batches that are already committed are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillhouse.sources.feeds import FEEDS, raw_path
from tillhouse.sources.lake import LIVE, Lake
from tillhouse.sources.scratch import materialize, released_afterwards
from tillhouse.warehouse.staging import stage


@dataclass(frozen=True)
class LandingZone:
    """A directory of incoming raw files, with the batch size and trigger interval for reading them.

    Without an ``interval`` such as ``"5 minutes"``, a job processes all available files and stops.
    """

    raw_dir: str
    files_per_batch: int | None = None
    interval: str | None = None

    def staged(self, spark: SparkSession, feed: str) -> DataFrame:
        """Read a feed as a typed and validated stream."""
        # By default Spark would ignore a file that lands with a modification time over a week old.
        reader = spark.readStream.schema(FEEDS[feed].raw_schema).option(
            "maxFileAge", "36500d"
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # A glob pattern lets the path match either a single file or a directory.
        return stage(feed, reader.parquet(raw_path(self.raw_dir, f"{{{feed}}}")))


def start(
    lake: Lake,
    landing: LandingZone,
    table_name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], None],
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that resumes from its checkpoint and calls ``process_batch(df, mark)`` for each batch.

    ``table_name`` is a table in the live layer that ``process_batch`` must commit with ``mark``, the
    batch's idempotency token.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        with released_afterwards():
            # Materialize the batch so it can be reused and is planned with accurate size statistics.
            materialized_df = materialize(batch_df, lake.spark)
            mark = f"batch{batch_id}"
            if not lake.carries(LIVE, [table_name], mark):
                process_batch(materialized_df, mark)

    trigger_options = (
        {"processingTime": landing.interval}
        if landing.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{lake.root}/_checkpoints/{table_name}")
        .trigger(**trigger_options)
        .foreachBatch(on_batch)
        .start()
    )
