"""Locate the members of a ZIP or ZIP64 file using range reads, starting from its central directory."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _RecordLayout(NamedTuple):
    """Binary layout of a ZIP record: its signature and the fields this module reads."""

    signature: bytes
    fields: struct.Struct

    def read(self, data: bytes, offset: int = 0) -> tuple:
        if not data.startswith(
            self.signature, offset
        ) or offset + self.fields.size > len(data):
            raise ValueError("The ZIP directory is damaged.")
        return self.fields.unpack_from(data, offset)


_EOCD = _RecordLayout(
    b"PK\x05\x06", struct.Struct("<12x I I H")
)  # directory size, directory offset, comment length
_ZIP64_EOCD_LOCATOR = _RecordLayout(
    b"PK\x06\x07", struct.Struct("<8x Q 4x")
)  # offset of the ZIP64 EOCD record
_ZIP64_EOCD = _RecordLayout(
    b"PK\x06\x06", struct.Struct("<40x Q Q")
)  # directory size, directory offset
_DIRECTORY_ENTRY = _RecordLayout(
    b"PK\x01\x02", struct.Struct("<8x H H 8x I I H H H 8x I")
)  # see read_members for field names
_LOCAL_HEADER = _RecordLayout(
    b"PK\x03\x04", struct.Struct("<26x H H")
)  # name length, extra length

_MAX_COMMENT_LENGTH = 0xFFFF
_SEE_ZIP64, _ZIP64_EXTRA = 0xFFFFFFFF, 1
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class Member(NamedTuple):
    """An archive member whose data, compressed with ``method``, occupies ``length`` bytes starting at ``offset``."""

    name: str
    method: int
    offset: int
    length: int


def read_members(file: pa.NativeFile) -> Iterator[Member]:
    """Yield members in central directory order. Raise ``ValueError`` if the file is corrupt or encrypted."""
    directory = file.read_at(*_locate_directory(file))
    offset = 0
    while offset < len(directory):
        (
            flags,
            method,
            compressed_size,
            uncompressed_size,
            name_length,
            extra_length,
            comment_length,
            header_offset,
        ) = _DIRECTORY_ENTRY.read(directory, offset)
        extra_offset = offset + _DIRECTORY_ENTRY.fields.size + name_length
        name = directory[extra_offset - name_length : extra_offset].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"The member {name} is encrypted.")
        _, compressed_size, header_offset = _resolve_zip64_values(
            (uncompressed_size, compressed_size, header_offset),
            directory[extra_offset : extra_offset + extra_length],
        )
        header = file.read_at(_LOCAL_HEADER.fields.size, header_offset)
        yield Member(
            name,
            method,
            header_offset + len(header) + sum(_LOCAL_HEADER.read(header)),
            compressed_size,
        )
        offset = extra_offset + extra_length + comment_length


def _locate_directory(file: pa.NativeFile) -> tuple[int, int]:
    """Return the size and offset of the central directory."""
    tail_length = min(
        file.size(),
        _ZIP64_EOCD_LOCATOR.fields.size + _EOCD.fields.size + _MAX_COMMENT_LENGTH,
    )
    tail = file.read_at(tail_length, file.size() - tail_length)
    # The archive comment may also contain the signature; the real EOCD record's comment ends exactly at EOF.
    search_end = len(tail) - _EOCD.fields.size + len(_EOCD.signature)
    while (eocd_offset := tail.rfind(_EOCD.signature, 0, max(search_end, 0))) >= 0:
        directory_size, directory_offset, comment_length = _EOCD.read(tail, eocd_offset)
        if eocd_offset + _EOCD.fields.size + comment_length == len(tail):
            locator_offset = eocd_offset - _ZIP64_EOCD_LOCATOR.fields.size
            if locator_offset >= 0 and tail.startswith(
                _ZIP64_EOCD_LOCATOR.signature, locator_offset
            ):
                return _ZIP64_EOCD.read(
                    file.read_at(
                        _ZIP64_EOCD.fields.size,
                        *_ZIP64_EOCD_LOCATOR.read(tail, locator_offset),
                    )
                )
            return directory_size, directory_offset
        search_end = eocd_offset
    raise ValueError("There is no ZIP directory at the end of the file.")


def _resolve_zip64_values(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace 32-bit overflow sentinels with the 64-bit values from the ZIP64 extra field, in order."""
    offset = 0
    while offset + 4 <= len(extra):
        header_id, length = struct.unpack_from("<HH", extra, offset)
        if header_id == _ZIP64_EXTRA:
            zip64_values = iter(
                struct.unpack_from(f"<{values.count(_SEE_ZIP64)}Q", extra, offset + 4)
            )
            return [
                next(zip64_values) if value == _SEE_ZIP64 else value for value in values
            ]
        offset += 4 + length
    return list(values)
