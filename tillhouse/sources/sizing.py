"""Partition tuning that keeps task size constant as tables grow.

Spark sizes tasks by compressed bytes, but rows of IDs and amounts take about 30 times as much space in a
sort or hash table. With Spark's defaults, a task would hold gigabytes of such rows and spill to disk.
"""

from threading import Lock

from pyspark.sql import DataFrame, SparkSession

# Only tables larger than this on disk trigger session tuning.
LARGE_TABLE_BYTES = 16 << 20

# Bytes of the largest table per initial shuffle partition. AQE coalesces small partitions.
TABLE_BYTES_PER_PARTITION = 3 << 20

COMPRESSION_FACTOR_KEY = "spark.sql.sources.fileCompressionFactor"
INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Applied only if not already set. The compression factor stops Spark from underestimating highly compressed tables.
LARGE_TABLE_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    COMPRESSION_FACTOR_KEY: "3",
}

_LOCK = Lock()


def tune_session_for_table(table: DataFrame) -> DataFrame:
    """Increase session parallelism if ``table``, a plain file scan, is large. Return ``table`` unchanged."""
    conf = table.sparkSession.conf
    with _LOCK:
        estimated_bytes = int(
            str(table._jdf.queryExecution().analyzed().stats().sizeInBytes())
        )
        disk_bytes = int(estimated_bytes / float(conf.get(COMPRESSION_FACTOR_KEY)))
        if disk_bytes > LARGE_TABLE_BYTES:
            for key, value in LARGE_TABLE_SETTINGS.items():
                if conf.get(key, None) is None:
                    conf.set(key, value)
            num_partitions = disk_bytes // TABLE_BYTES_PER_PARTITION
            if num_partitions > get_shuffle_partitions(table.sparkSession):
                conf.set(INITIAL_PARTITIONS_KEY, num_partitions)
    return table


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(
        spark.conf.get(INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )
