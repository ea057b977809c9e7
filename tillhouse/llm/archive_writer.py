"""Write pages as WARC records in ZIP packages, deduplicating large payloads."""

import json
import re
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime
from hashlib import sha256
from itertools import chain
from typing import Any
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, sha1, xxhash64

from tillhouse.clock import to_naive_utc
from tillhouse.functions.columns import named_columns
from tillhouse.llm import warc
from tillhouse.llm.bloom import BloomFilter
from tillhouse.llm.tasks import Columns, chunk_ranges, map_batches, sanitize_text
from tillhouse.operators.joins import skew_aware_join
from tillhouse.operators.sets import union_all
from tillhouse.sources import files
from tillhouse.sources.scratch import materialize

# A task rolls over to a new package at either limit. The record limit bounds the size of the in-memory index.
TARGET_PACKAGE_BYTES = 1 << 30
PACKAGE_RECORDS = 100_000

GZIP_LEVEL = 3

_WARC_NAME = "data.warc.gz"
_HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_INVALID_URI_CHARS = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_PATH_PATTERN = re.compile(r"(?:.*?://)?(?:www\.)?([^/?#]*)([^#]*)")

Page = dict[str, Any]


def write_packages(
    pages_df: DataFrame,
    folder: str,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
    revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one record per row to packages in a new ``folder``; return each package's ``path`` and ``records`` count.

    Identical payloads of at least ``revisit_bytes`` are deduplicated: the row with the largest key becomes a
    response record and the rest become revisit records. Rows tied for that key are all responses, and null keys
    sort lowest. Null HTML becomes an empty payload, a null or empty URL becomes ``about:blank``, and other columns
    are ignored. Empty input produces no packages. Each task attempt writes to unique file names and only
    successful attempts are listed in the manifest, so retries do not create duplicates.
    """
    spark = pages_df.sparkSession
    now = to_naive_utc(captured_at)
    file_system, path = files.locate(spark, folder)
    folder = file_system.makeQualified(path).toString()
    normalized_df = pages_df.select(
        col(key).cast("bigint").alias("id"),
        sanitize_text(url).alias("url"),
        sanitize_text(html).cast("binary").alias("payload"),
    )
    hashed_df = normalized_df.withColumn("digest", sha1("payload"))

    large_payload_groups = hashed_df.filter(
        f"length(payload) >= {int(revisit_bytes)}"
    ).groupBy("digest")
    duplicates_df = large_payload_groups.agg(
        *named_columns(copies="count(*)", original="max(struct(id, url))")
    ).filter("copies > 1")
    originals_df = materialize(duplicates_df.drop("copies"))
    candidates_df, unmatched_df = BloomFilter(originals_df, xxhash64("digest")).split(
        hashed_df, xxhash64("digest")
    )
    records_df = union_all(
        [skew_aware_join(candidates_df, originals_df, "digest", "left"), unmatched_df]
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in chunk_ranges(batch["payload"])
        )
        pending_pages = (page for chunk in chunks for page in chunk.to_pylist())
        for first_page in pending_pages:
            location = f"{folder}/{uuid4().hex}{warc.PACKAGE_SUFFIX}"
            yield {
                "path": [location],
                "records": [
                    _write_package(location, chain([first_page], pending_pages), now)
                ],
            }

    manifest_df = map_batches(
        records_df, write_partition, "path STRING, records BIGINT"
    )
    manifest_path = f"{folder}/{warc.MANIFEST}"
    manifest_df.write.parquet(manifest_path)
    return spark.read.schema(manifest_df.schema).parquet(manifest_path)


def _write_package(location: str, pages: Iterator[Page], now: datetime) -> int:
    """Stream pages into one package, up to the size or record limit, and return the number of records written."""
    date = f"{now:%Y-%m-%dT%H:%M:%SZ}"
    index_timestamp = f"{now:%Y%m%d%H%M%S}"
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]

    def iter_compressed_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            uri = _to_uri(page["url"])
            record = zlib.compress(_build_record(page, date), GZIP_LEVEL, wbits=31)
            byte_range = {
                "filename": _WARC_NAME,
                "offset": offset,
                "length": len(record),
            }
            metadata = {
                "url": uri,
                "mime": "warc/revisit" if _is_revisit(page) else "text/html",
                "status": 200,
            }
            index_lines.append(
                f"{_surt_key(uri)} {index_timestamp} {json.dumps(metadata | {'digest': 'sha1:' + page['digest']} | byte_range)}"
            )
            page_lines.append(json.dumps({"url": uri, "ts": date}))
            yield record
            offset += len(record)
            if offset >= TARGET_PACKAGE_BYTES or len(index_lines) >= PACKAGE_RECORDS:
                return

    file_system, path = warc.resolve_file_system(location)
    with file_system.open_output_stream(
        path, buffer_size=1 << 20
    ) as stream, zipfile.ZipFile(stream, "w") as package:
        resources = [
            _write_member(
                package, warc.ARCHIVE_FOLDER + _WARC_NAME, iter_compressed_records()
            ),
            _write_member(
                package,
                warc.INDEX_FOLDER + "index.cdxj",
                (f"{line}\n".encode() for line in sorted(index_lines)),
            ),
            _write_member(
                package,
                "pages/pages.jsonl",
                (f"{line}\n".encode() for line in page_lines),
            ),
        ]
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _write_member(
    package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]
) -> dict[str, Any]:
    """Write a ZIP member, uncompressed to allow range reads, and return its resource descriptor."""
    digest, size = sha256(), 0
    with package.open(name, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _build_record(page: Page, date: str) -> bytes:
    def make_record_id(target_page: Page) -> str:
        return f"<{uuid5(NAMESPACE_URL, repr((target_page['id'], target_page['url'], page['digest']))).urn}>"

    http_headers = _HTTP_HEADERS % len(page["payload"])
    warc_headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": date,
        "WARC-Target-URI": _to_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        warc.PAGE_ID_FIELD: page["id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if not _is_revisit(page):
        return warc.format_record(warc_headers, http_headers + page["payload"])
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "WARC-Refers-To": make_record_id(page["original"]),
        "WARC-Refers-To-Target-URI": _to_uri(page["original"]["url"]),
        "WARC-Refers-To-Date": date,
    }
    return warc.format_record(warc_headers | revisit_headers, http_headers)


def _is_revisit(page: Page) -> bool:
    return page["original"] is not None and page["original"]["id"] != page["id"]


def _to_uri(url: str) -> str:
    return _INVALID_URI_CHARS.sub(lambda match: quote(match[0]), url) or "about:blank"


def _surt_key(uri: str) -> str:
    """Return the SURT key used to sort index entries, with the host reversed: ``org,example)/page``."""
    host, path_and_query = _HOST_AND_PATH_PATTERN.match(uri.lower()).groups()
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'}"
