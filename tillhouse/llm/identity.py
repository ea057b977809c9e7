"""Composite keys for documents whose ids may be null or duplicated."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, struct, xxhash64


def identity(key: str, text: str) -> Column:
    """Build a compact composite key from the id and text hash. It sorts by id, nulls last."""
    return struct(
        isnull(key).alias("has_no_id"),
        col(key).alias("id"),
        xxhash64(text).alias("text_hash"),
    )


def wrap_with_identity(docs: DataFrame, key: str, text: str) -> DataFrame:
    """Nest each row in a ``document`` struct alongside its ``identity`` key to avoid column name collisions."""
    return docs.select(
        identity(key, text).alias("identity"), struct("*").alias("document")
    )
