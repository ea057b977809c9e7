"""Read WARC records directly from ZIP packages without extracting them.

The ZIP central directory gives the offsets of the stored WARC members, and the CDXJ indexes give the record
offsets within them. This makes a package splittable: tasks can read byte ranges or individual records.
"""

import gzip
import io
import json
import zlib
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from itertools import pairwise
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm import warc
from tillhouse.llm.tasks import CHUNK_BYTES, Columns, map_batches
from tillhouse.llm.zip_directory import DEFLATED, STORED, Member, read_members
from tillhouse.operators.joins import skew_aware_join
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

_RANGE_SCHEMA = "path STRING, member STRING, offset BIGINT, length BIGINT"
_RECORD_SCHEMA = """path STRING, record_id STRING, record_type STRING, page_id BIGINT, url STRING, captured_at STRING,
    payload_digest STRING, refers_to STRING, payload BINARY"""

Row = dict[str, Any]


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``path`` of each package in the folder's manifest, falling back to all ``.wacz`` and ``.zip`` files."""
    if files.exists(spark, manifest_path := f"{folder}/{warc.MANIFEST}"):
        return spark.read.schema("path STRING").parquet(manifest_path)
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{wacz,zip}")
        .load(folder)
        .select("path")
    )


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return the ``url`` and ``timestamp`` of each indexed record, with its byte range for ``fetch_records``."""

    def read_entries(package: Row, file: pa.NativeFile) -> Iterator[Row]:
        return (
            package | entry
            for entry in _read_index_entries(file, list(read_members(file)))
        )

    return _flat_map_files(
        _repartition_by_path(packages_df),
        read_entries,
        f"url STRING, timestamp STRING, {_RANGE_SCHEMA}",
    )


def read_records(packages_df: DataFrame, range_bytes: int = 32 << 20) -> DataFrame:
    """Read all records in the packages, indexed or not. See ``fetch_records`` for the output.

    Members are split at indexed record offsets into ranges of about ``range_bytes``, so a large package is
    read in parallel. A member without an index is streamed by a single task. Null paths are ignored and
    duplicate paths are read once.
    """

    def plan_ranges(package: Row, file: pa.NativeFile) -> Iterator[Row]:
        members = list(read_members(file))
        splits_by_member = defaultdict(dict)
        for entry in _read_index_entries(file, members):
            split_offsets = splits_by_member[entry["member"]]
            range_index = entry["offset"] // range_bytes
            split_offsets[range_index] = min(
                split_offsets.get(range_index, entry["offset"]), entry["offset"]
            )
        for member in _find_warc_members(members):
            bounds = {
                member.offset,
                *splits_by_member[member.name].values(),
                member.offset + member.length,
            }
            for start, end in pairwise(sorted(bounds)):
                yield package | {
                    "member": member.name,
                    "offset": start,
                    "length": end - start,
                }

    ranges_df = materialize(
        _flat_map_files(_repartition_by_path(packages_df), plan_ranges, _RANGE_SCHEMA)
    )
    (total_bytes,) = ranges_df.selectExpr("coalesce(sum(length), 0)").first()
    num_partitions = max(
        total_bytes // range_bytes,
        packages_df.sparkSession.sparkContext.defaultParallelism,
    )
    return fetch_records(ranges_df.repartitionByRange(num_partitions, "path", "offset"))


def fetch_records(ranges_df: DataFrame) -> DataFrame:
    """Read only the given byte ranges, such as a subset of ``read_index`` rows, and return their records.

    Missing fields are null. A corrupt package or record fails the job with an error that names the file.
    """

    def read_range(byte_range: Row, file: pa.NativeFile) -> Iterator[Row]:
        stream = file.get_stream(byte_range["offset"], byte_range["length"])
        if byte_range["member"].endswith(".gz"):
            stream = pa.CompressedInputStream(stream, "gzip")
        for headers, block in warc.parse_records(io.BufferedReader(stream, 1 << 16)):
            page_id = headers.get(warc.PAGE_ID_FIELD.lower())
            yield {
                "path": byte_range["path"],
                "record_id": headers.get("warc-record-id"),
                "record_type": headers.get("warc-type"),
                "page_id": int(page_id) if page_id else None,
                "url": headers.get("warc-target-uri"),
                "captured_at": headers.get("warc-date"),
                "payload_digest": headers.get("warc-payload-digest"),
                "refers_to": headers.get("warc-refers-to"),
                "payload": warc.extract_payload(headers, block),
            }

    return _flat_map_files(
        ranges_df.select("path", "member", "offset", "length"),
        read_range,
        _RECORD_SCHEMA,
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns``, from the referenced record for revisits and the record itself otherwise.

    It is null if the referenced record is not in the input. The input is scanned three times, so materialize it first.
    """
    original_expr = f"struct({', '.join(columns)}) AS original"
    revisits_df = records_df.filter("record_type <=> 'revisit'")
    non_revisits_df = records_df.filter("NOT record_type <=> 'revisit'")
    targets_df = non_revisits_df.selectExpr(
        "record_id AS refers_to", original_expr
    ).dropDuplicates(["refers_to"])
    return non_revisits_df.selectExpr("*", original_expr).unionByName(
        skew_aware_join(revisits_df, targets_df, "refers_to", "left")
    )


def _find_warc_members(members: Iterable[Member]) -> list[Member]:
    warc_members = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    if compressed_names := [
        member.name for member in warc_members if member.method != STORED
    ]:
        raise ValueError(
            f"{compressed_names[0]} is compressed by the ZIP file itself, so its records have no byte ranges."
        )
    return warc_members


def _read_index_entries(file: pa.NativeFile, members: list[Member]) -> Iterator[Row]:
    """Yield the index entries, with offsets relative to the start of the package."""
    members_by_filename = {
        member.name.rpartition("/")[2]: member for member in _find_warc_members(members)
    }
    for index in members:
        if index.name.removesuffix(".gz").endswith((".cdxj", ".cdx")):
            stream = io.BufferedReader(file.get_stream(index.offset, index.length))
            if index.method == DEFLATED:
                stream = io.BytesIO(
                    zlib.decompress(stream.read(index.length), wbits=-15)
                )
            for line in gzip.open(stream) if index.name.endswith(".gz") else stream:
                prefix, separator, rest = line.partition(b" {")
                if separator and not prefix.startswith(b"!meta "):
                    entry = json.loads(separator + rest)
                    member = members_by_filename[entry["filename"].rpartition("/")[2]]
                    yield {
                        "url": entry.get("url"),
                        "timestamp": prefix.split()[-1].decode(),
                        "member": member.name,
                        "offset": member.offset + int(entry["offset"]),
                        "length": int(entry["length"]),
                    }


def _repartition_by_path(packages_df: DataFrame) -> DataFrame:
    num_partitions = packages_df.sparkSession.sparkContext.defaultParallelism
    return (
        packages_df.select("path")
        .dropna()
        .repartition(num_partitions, "path")
        .distinct()
    )


def _flat_map_files(
    df: DataFrame, read_fn: Callable[[Row, pa.NativeFile], Iterator[Row]], schema: str
) -> DataFrame:
    """Call ``read_fn`` with each input row and the open file at its ``path``, and flatten the results."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer, buffered_bytes = defaultdict(list), 0
        for input_row in (
            input_row for batch in batches for input_row in batch.to_pylist()
        ):
            with _open_package(input_row["path"]) as file:
                for row in read_fn(input_row, file):
                    for name, value in row.items():
                        buffer[name].append(value)
                    buffered_bytes += len(row["path"]) + len(row.get("payload", b""))
                    if buffered_bytes >= CHUNK_BYTES:
                        yield buffer
                        buffer, buffered_bytes = defaultdict(list), 0
        if buffer:
            yield buffer

    return map_batches(df, read_partition, schema)


@contextmanager
def _open_package(location: str) -> Iterator[pa.NativeFile]:
    file_system, path = warc.resolve_file_system(location)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, OSError) as error:
        error.add_note(f"This happened in the package {location}")
        raise
