"""Helpers for running NumPy and Arrow code inside Spark tasks, in chunks of about 1 MB of text."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import closing
from functools import cache
from itertools import pairwise
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.scratch import scratch_path

# Maps column names to equal-length Arrow arrays, NumPy arrays or lists.
Columns = Mapping[str, Any]

# Intermediate arrays are several times larger than the input text; at this size they fit in the CPU cache.
CHUNK_BYTES = 1 << 20

# Size of the Arrow batches sent to Python, unless the session sets one. With Spark's default of
# 64 MB, the copies of a batch in the JVM and the Python worker dominate a task's memory usage.
BATCH_BYTES = 4 * CHUNK_BYTES
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Per-row overhead in the intermediate arrays, incurred even by empty rows.
_ROW_BYTES = 64


def sanitize_text(column: str | Column) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def chunk_ranges(values: pa.Array) -> list[slice]:
    """Return slices of about ``CHUNK_BYTES`` each over an array of texts or lists. Rows are never split."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(
        length_fn(values).fill_null(0).to_numpy() + _ROW_BYTES, dtype=np.int64
    )
    chunk_starts = np.flatnonzero(np.diff(end_offsets // CHUNK_BYTES, prepend=-1))
    return [
        slice(*bounds) for bounds in pairwise([*chunk_starts.tolist(), len(values)])
    ]


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    schema_ddl: str,
) -> DataFrame:
    """Add the columns in ``schema_ddl`` by applying ``compute`` to chunks of ``input_col``, one result per row.

    Only ``input_col`` is sent to the Python worker. Existing columns with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk_range in chunk_ranges(batch):
                yield to_record_batch(
                    compute(batch[chunk_range]), arrow_schema
                ).to_struct_array()
        _release_memory()

    _prepare_session(df.sparkSession)
    # Mark the UDF nondeterministic so a downstream filter on its output does not evaluate it a second time.
    compute_udf = arrow_udf(process_batches, schema).asNondeterministic()
    temp_col_name = "_" + max(df.columns, key=len)
    computed_df = df.withColumn(temp_col_name, compute_udf(input_col)).drop(
        *schema.names
    )
    return computed_df.select(
        "*", *(computed_df[-1][name].alias(name) for name in schema.names)
    ).drop(computed_df[-1])


def map_batches(
    df: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``compute`` to each partition's record batches and return its output with schema ``schema_ddl``."""
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from (
            to_record_batch(columns, arrow_schema) for columns in compute(batches)
        )
        _release_memory()

    _prepare_session(df.sparkSession)
    return df.mapInArrow(process_batches, schema)


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from ``columns``, ordered and cast to match ``schema``."""

    def to_arrow_array(values: Any, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def _release_memory() -> None:
    """Release unused Arrow memory. Workers are reused across tasks and would otherwise retain their peak allocation."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def _prepare_session(spark: SparkSession) -> None:
    _ship_package(spark)
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)


@cache
def _ship_package(spark: SparkSession) -> None:
    """Distribute this package to current and future executors so it does not need to be installed on them."""
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        # The package was loaded from a --py-files archive, which the executors already have.
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in package_dir.rglob("*.py"):
            archive.writestr(
                source.relative_to(package_dir.parent).as_posix(), source.read_bytes()
            )
    file_system, path = files.locate(spark, f"{scratch_path(spark)}.zip")
    with closing(file_system.create(path, False)) as stream:
        stream.write(zip_buffer.getvalue())
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toUri().toString())
