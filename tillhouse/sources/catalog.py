"""Spark catalog views that expose stored tables to SQL as ``layer.table``."""

import logging
from collections import defaultdict
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.sources import files
from tillhouse.sources.table import Table, TableVersion

logger = logging.getLogger(__name__)

# Spark replaces a view by dropping it first, so two threads must not replace the same view concurrently.
_LOCKS: dict[str, Lock] = defaultdict(Lock)


def is_private_catalog(spark: SparkSession) -> bool:
    """Return whether the catalog is in-memory and application-scoped rather than a shared metastore."""
    return spark.conf.get("spark.sql.catalogImplementation") == "in-memory"


def parquet_source(spark: SparkSession, location: str) -> str:
    """Return a SQL table reference for the Parquet files at a path or glob pattern."""
    file_system, path = files.locate(spark, location)
    return f"parquet.`{file_system.makeQualified(path).toString()}`"


def build_table_query(table: Table, version: TableVersion) -> str:
    """Build a self-contained query that reads a table version directly from its files."""
    if version.folders:
        # Spark logs a harmless warning for every glob pattern, so use a plain path for a single directory.
        pattern = (
            version.folders[0]
            if len(version.folders) == 1
            else f"{{{','.join(version.folders)}}}"
        )
        return version.shown_rows(
            parquet_source(table.spark, f"{table.path}/{pattern}")
        )
    # There are no files to infer the schema from, so use the stored schema.
    schema_ddl = StructType.fromJson(version.schema).toNullable().toDDL()
    return version.shown_rows(f"inline(CAST(array() AS ARRAY<STRUCT<{schema_ddl}>>))")


def define_view(spark: SparkSession, layer: str, name: str, query: str) -> None:
    """Create or replace a view. A name conflict only logs a warning, because the data is already committed."""
    try:
        with _LOCKS[layer]:
            spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer}`")
        with _LOCKS[f"{layer}.{name}"]:
            spark.sql(f"CREATE OR REPLACE VIEW `{layer}`.`{name}` AS {query}")
    except AnalysisException as error:
        logger.warning("SQL cannot name %s.%s: %s", layer, name, error)
