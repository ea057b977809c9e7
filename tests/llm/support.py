"""Helpers for building small synthetic test corpora."""

import random

from pyspark.sql.functions import lit

# Output and intermediate column names used by the operators, plus some names that need quoting.
CLASHING_COLUMNS = (
    *(
        "id",
        "row",
        "key",
        "count",
        "identity",
        "document",
        "digest",
        "bucket",
        "size",
        "label",
        "payload",
        "path",
    ),
    *(
        "score",
        "kept",
        "n_words",
        "prints",
        "host",
        "rule",
        "token_ids",
        "n_tokens",
        "message",
        "link",
        "part",
    ),
    *("_hash", "_block", "_bits", "_key_hash", "_left_salt", "a.b", "with space"),
)


def generate_text(seed, n_words, vocabulary_size=500):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary_size)}" for _ in range(n_words))


# Exceeds the chunk size used within tasks.
LONG_TEXT = generate_text("long", 230_000, 50_000)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \n\t\r\n",
    "12 345 !?",
    "\x00",
    "twice",
    "twice",
    "İstanbul ǅ ß 🧦\u00a0中文\u2028end",
    None,
)


def documents(spark, texts, ids=None):
    """Build a two-partition documents DataFrame with all ``CLASHING_COLUMNS``. ``ids`` defaults to 0, 1, 2, etc."""
    rows = list(zip(range(len(texts)) if ids is None else ids, texts, strict=True))
    return with_clashing_columns(
        spark.createDataFrame(rows, "doc_id LONG, text STRING").coalesce(2)
    )


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def collect_sorted_by_id(df, id_col="doc_id"):
    return sorted(df.drop("text").collect(), key=lambda row: row[id_col])
