"""Incremental reads of raw feeds, using a per-job ledger of processed chunks.

A chunk (the ledger's ``piece`` column) is the rows of one batch within one file. Chunks may arrive out
of order, and the tables and files of one load may arrive in different runs. A file must be complete
when it appears and must not be renamed.
"""

from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.clock import to_naive_utc
from tillhouse.functions.columns import create_literal_df, named_columns, quoted
from tillhouse.sources.feeds import loaded_between, raw_path
from tillhouse.sources.lake import STATE, Lake, TableWrite

_LEDGER_SCHEMA = "file STRING, file_size BIGINT, batch_id STRING, loaded_at TIMESTAMP_NTZ, piece STRING, ends_file BOOLEAN"


class Arrivals(NamedTuple):
    """New raw ``rows`` and their ledger writes (``receipts``), which must be committed with the job's output."""

    rows: DataFrame
    any_new: bool
    receipts: list[TableWrite]


def arrivals(
    lake: Lake, job: str, feed: str, until: datetime | None = None
) -> Arrivals:
    """Return the feed's rows loaded before ``until`` that ``job`` has not yet processed.

    File filters are applied before the scan, so fully processed files are never reopened.
    """
    raw_df = lake.raw()[feed]
    ledger_name = f"{job}_{feed}_ledger"
    ledger = (
        lake.read(STATE, ledger_name).toArrow().to_pylist()
        if lake.table(STATE, ledger_name).exists()
        else []
    )
    file_expr = f"substring_index(_metadata.file_path, {quoted(raw_path('', feed) if lake.raw_dir else f'/{feed}/')}, -1)"
    # Lake-managed batches are not keyed by file: they are committed atomically, and compaction may move them.
    chunk_expr = f"concat_ws(' ', batch_id, string(loaded_at), {file_expr if lake.raw_dir else 'NULL'})"

    processed_files = {
        f"{entry['file']} {entry['file_size']}"
        for entry in ledger
        if entry["ends_file"]
    }
    pending_df = raw_df.filter(
        f"NOT {_in_list_sql(f"concat_ws(' ', {file_expr}, _metadata.file_size)", processed_files)}"
    )
    metadata_df = pending_df.select(
        "batch_id",
        "loaded_at",
        *named_columns(
            file=file_expr, file_size="_metadata.file_size", piece=chunk_expr
        ),
    )
    chunks = metadata_df.distinct().collect()
    eligible_chunks = [
        row for row in chunks if until is None or row.loaded_at < to_naive_utc(until)
    ]
    unfinished_files = {row.file for row in set(chunks) - set(eligible_chunks)}

    processed_chunks = {entry["piece"] for entry in ledger}
    new_chunks = [row for row in eligible_chunks if row.piece not in processed_chunks]
    entries = [
        row.asDict() | {"ends_file": row.file not in unfinished_files}
        for row in eligible_chunks
    ]
    entries = [
        entry
        for entry in entries
        if entry["ends_file"] or entry["piece"] not in processed_chunks
    ]
    ledger_writes = (
        [
            TableWrite(
                STATE,
                ledger_name,
                create_literal_df(lake.spark, entries, _LEDGER_SCHEMA),
                "append",
            )
        ]
        if entries
        else []
    )
    if not new_chunks:
        return Arrivals(raw_df.limit(0), False, ledger_writes)
    load_times = [row.loaded_at for row in new_chunks]
    in_range_df = pending_df.filter(
        loaded_between(min(load_times), max(load_times) + timedelta(microseconds=1))
    )
    return Arrivals(
        in_range_df.filter(_in_list_sql(chunk_expr, {row.piece for row in new_chunks})),
        True,
        ledger_writes,
    )


def _in_list_sql(expr: str, values: set[str]) -> str:
    return (
        f"{expr} IN ({', '.join(map(quoted, sorted(values)))})" if values else "false"
    )
