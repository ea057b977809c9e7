"""The WARC 1.1 record format (ISO 28500) and the layout of ZIP packages of WARC records."""

from collections.abc import Iterator, Mapping
from typing import BinaryIO
from urllib.parse import quote

from pyarrow import fs

# The layout of a web archive collection (WACZ).
ARCHIVE_FOLDER = "archive/"
INDEX_FOLDER = "indexes/"
PACKAGE_SUFFIX = ".wacz"

# Manifest table that lists the written packages and is committed alongside them.
MANIFEST = "_manifest"

# Extension header field that links a record to its row in the pages table.
PAGE_ID_FIELD = "Page-ID"

_BLANK_LINE = b"\r\n\r\n"


def format_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialise one WARC record, omitting ``None`` fields. Fields must not contain line breaks."""
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"])
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields, keyed by lowercase name, and content block. Raise ``ValueError`` if malformed."""
    for first_line in stream:
        if first_line.isspace():
            continue
        if not first_line.startswith(b"WARC/"):
            raise ValueError(f"A WARC record cannot begin with {first_line[:40]!r}.")
        fields, name = {}, ""
        while line := stream.readline().decode(errors="replace").rstrip("\r\n"):
            if line[0] in " \t" and name:
                fields[name] += " " + line.strip()
            else:
                name, _, value = line.partition(":")
                fields[name := name.lower()] = value.strip(" \t")
        length = int(fields.get("content-length", -1))
        if length < 0 or len(block := stream.read(length)) < length:
            raise ValueError(
                f"The WARC record {fields.get('warc-record-id')} is incomplete."
            )
        yield fields, block


def extract_payload(fields: Mapping[str, str], block: bytes) -> bytes:
    """Strip any HTTP headers from the content block. Transfer and content encodings are not decoded."""
    return (
        block.partition(_BLANK_LINE)[2]
        if fields.get("content-type", "").startswith("application/http")
        else block
    )


def resolve_file_system(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path or URI to an Arrow file system and path for use in Python tasks."""
    scheme, _, rest = location.partition(":")
    if location.startswith("/") or scheme == "file":
        return fs.LocalFileSystem(), "/" + location.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"
    )
