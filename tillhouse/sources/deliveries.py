"""Read a delivery: a directory containing the CSV files of all seven feeds."""

from collections.abc import Sequence
from datetime import datetime
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    expr,
    from_csv,
    isnotnull,
    lit,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from tillhouse.functions.columns import (
    create_literal_df,
    quote_identifier,
    named_columns,
    quoted,
)
from tillhouse.operators.ordering import PARTITION_SPAN
from tillhouse.operators.sets import union_all
from tillhouse.sources import files
from tillhouse.sources.feeds import FEEDS, Feed

# Quotes are escaped by doubling, fields may span lines, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A row_id is the file number followed by this many position bits, enough for a 256 GB file.
POSITION_BITS = 38

# Maximum files per read. Each group's file listing is broadcast and takes a few megabytes.
FILES_PER_GROUP = 20_000


def find_feed_files(spark: SparkSession, source_dir: str) -> dict[str, list[str]]:
    """Return the file paths for each feed, or raise a single error listing all missing feeds.

    For example, the ``sales`` feed matches ``sales.csv``, ``sales_*.csv``, ``*_sales.csv`` and ``sales/*.csv``.
    If nothing matches, the same patterns are tried with ``.csv.gz``.
    """
    source_dir = str(source_dir).rstrip("/")

    def list_files(feed: str) -> list[str]:
        pattern = f"{source_dir}/{{{feed},{feed}_*,*_{feed},{feed}/*}}.csv"
        return files.glob(spark, pattern) or files.glob(spark, f"{pattern}.gz")

    paths_by_feed = {feed: list_files(feed) for feed in FEEDS}
    missing_paths = [
        f"{source_dir}/{feed}.csv" for feed, paths in paths_by_feed.items() if not paths
    ]
    if missing_paths:
        raise FileNotFoundError(
            f"The delivery is incomplete. Not found: {', '.join(missing_paths)}"
        )
    return paths_by_feed


def read_header_fields(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from a CSV file's header."""
    return spark.read.options(**CSV_DIALECT).csv(path).columns


def read_text_fields(
    spark: SparkSession,
    fields: Sequence[str],
    paths: Sequence[str],
    split_files: bool = False,
) -> DataFrame:
    """Read CSV files with all columns as strings. A header that does not match ``fields`` is an error.

    Empty and missing fields become empty strings. A record with too many fields cannot be mapped to
    columns, so its raw text goes in the last column and the others are left empty. No data is lost,
    and staging rejects the record for its missing values.
    """
    schema = StructType(
        [StructField(name, StringType()) for name in (*fields, "_misfit")]
    )
    options = {
        "multiLine": not split_files,
        "enforceSchema": False,
        "columnNameOfCorruptRecord": "_misfit",
    }
    parsed_df = (
        spark.read.options(**CSV_DIALECT | options, columnPruning=False)
        .schema(schema)
        .csv(list(paths))
    )
    # Spark marks both short and long records as corrupt. Padding reaches the last field only in short ones.
    last_col = col(quote_identifier(fields[-1]))
    padded_record = from_csv(
        concat("_misfit", lit(",-" * len(fields))), schema[:-1].toDDL(), {"escape": '"'}
    )
    has_extra_fields = isnotnull("_misfit") & (
        last_col.isNotNull() | padded_record[fields[-1]].isNull()
    )
    flagged_df = parsed_df.withColumn("_misfit", when(has_extra_fields, col("_misfit")))
    leading_cols = (
        expr(f"nvl2(_misfit, '', coalesce({quote_identifier(name)}, ''))").alias(name)
        for name in fields[:-1]
    )
    return flagged_df.select(
        *leading_cols, coalesce("_misfit", last_col, lit("")).alias(fields[-1])
    )


def read_feed(
    spark: SparkSession,
    feed: Feed,
    paths: Sequence[str],
    after_row_id: int = 0,
    split_files: bool = False,
) -> DataFrame:
    """Read a feed's files with ``read_text_fields`` and add ``row_id`` and ``source_file`` columns.

    ``row_id`` starts above ``after_row_id`` and increases across the files in name order. Each task
    reads its file or split sequentially, so the ordering requires no sort or shuffle.
    """

    def read_file_group(
        group_paths: Sequence[str], first_file_number: int
    ) -> DataFrame:
        text_df = read_text_fields(spark, feed.fields, group_paths, split_files)
        uris = sorted(
            text_df.inputFiles(), key=lambda uri: _path_sort_key(unquote(uri))
        )
        file_records = (
            {
                "_file": _short_path(uri),
                "_first_id": n << POSITION_BITS,
                "source_file": unquote(uri).split("/")[-1],
            }
            for n, uri in enumerate(uris, first_file_number)
        )
        file_lookup_df = create_literal_df(
            spark, file_records, "_file STRING, _first_id BIGINT, source_file STRING"
        )
        position_cols = named_columns(
            _file="substring_index(_metadata.file_path, '/', -2)",
            # A split has more bytes than rows, so its positions never overlap those of the next split.
            _position=f"_metadata.file_block_start + monotonically_increasing_id() % {PARTITION_SPAN}",
        )
        joined_df = text_df.select("*", *position_cols).join(
            broadcast(file_lookup_df), "_file"
        )
        return joined_df.selectExpr(
            "_first_id + _position AS row_id", *feed.fields, "source_file"
        )

    sorted_paths = sorted(paths, key=_path_sort_key)
    first_file_number = (after_row_id >> POSITION_BITS) + 1
    offsets = range(0, len(sorted_paths), FILES_PER_GROUP)
    return union_all(
        read_file_group(
            sorted_paths[offset : offset + FILES_PER_GROUP], first_file_number + offset
        )
        for offset in offsets
    )


def add_batch_metadata(df: DataFrame, batch_id: str, loaded_at: datetime) -> DataFrame:
    """Add the load timestamp (naive UTC) and batch ID to every row."""
    return df.select(
        "*",
        *named_columns(
            loaded_at=f"TIMESTAMP_NTZ '{loaded_at}'", batch_id=quoted(batch_id)
        ),
    )


def _path_sort_key(path: str) -> list[str]:
    return path.split("/")[::-1]


def _short_path(uri: str) -> str:
    """Return the parent directory and file name, which identify a file in a delivery regardless of URI scheme."""
    return "/".join(uri.split("/")[-2:])
