"""Test ZIP directory parsing against the standard library, and archive round trips with synthetic pages."""

import gzip
import io
import json
import shutil
import zipfile
from hashlib import sha1, sha256

import pyarrow as pa
import pytest

from tests.llm.support import LONG_TEXT, with_clashing_columns
from tests.support import assert_same_rows, collect_sorted_rows
from tillhouse.llm import archive_reader, archive_writer, plans, warc
from tillhouse.llm.zip_directory import read_members

LARGE_PAYLOAD = "é" * 500
ARCHIVE_LIKE_PAYLOAD = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\nPK\x05\x06"


def pages(spark, rows):
    return with_clashing_columns(
        spark.createDataFrame(rows, "page_id LONG, url STRING, html STRING").coalesce(2)
    )


def zipped(members, comment=b""):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, (data, compression) in members.items():
            package.writestr(name, data, compression)
    return buffer.getvalue()


def resource(number):
    return warc.format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": f"urn:n:{number}"},
        b"body %d" % number,
    )


def read_folder(spark, folder, **options):
    return archive_reader.read_records(
        archive_reader.list_packages(spark, str(folder)), **options
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_read_members_returns_byte_ranges(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 20)
    contents = {
        "a.txt": b"first" * 9,
        "empty": b"",
        "dossier/é.warc": ARCHIVE_LIKE_PAYLOAD.encode(),
        "small": b"x",
    }
    data = zipped(
        {name: (content, zipfile.ZIP_STORED) for name, content in contents.items()},
        b"PK\x05\x06" * 9,
    )
    assert (b"PK\x06\x06" in data) == zip64
    members = read_members(pa.BufferReader(data))
    assert {
        member.name: data[member.offset : member.offset + member.length]
        for member in members
    } == contents
    assert list(read_members(pa.BufferReader(zipped({})))) == []


@pytest.mark.parametrize(
    "damage", [lambda data: b"", lambda data: data[:-3], lambda data: data[7:]]
)
def test_rejects_corrupt_zip_directory(damage):
    with pytest.raises(ValueError, match="ZIP directory"):
        list(
            read_members(
                pa.BufferReader(damage(zipped({"a": (b"text", zipfile.ZIP_STORED)})))
            )
        )


def test_parses_folded_headers_and_rejects_malformed_records():
    folded_record = (
        b"WARC/1.0\r\nwarc-TYPE: one\r\n  two\r\nContent-Length: 1\r\n\r\nx\r\n\r\n"
    )
    assert list(warc.parse_records(io.BytesIO(folded_record))) == [
        ({"warc-type": "one two", "content-length": "1"}, b"x")
    ]
    for malformed_record in (resource(1)[:-6], b"HTTP/1.1 200 OK\r\n"):
        with pytest.raises(ValueError, match="WARC record"):
            list(warc.parse_records(io.BytesIO(malformed_record)))


def test_pages_round_trip_and_large_duplicates_become_revisits(
    spark, tmp_path, as_if_large
):
    small_payload = LARGE_PAYLOAD[1:] + "e"
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "http://a.example/x y\r\nPage-ID: 9", ARCHIVE_LIKE_PAYLOAD),
        (4, "u", LONG_TEXT),
    ]
    rows += [
        (5, "u", small_payload),
        (6, "u", small_payload),
        (None, "u", LARGE_PAYLOAD),
        (40, "u", LARGE_PAYLOAD),
        (40, "u", LARGE_PAYLOAD),
    ]
    rows += [(n, f"http://b.example/{n}", LARGE_PAYLOAD) for n in range(10, 30)]
    archive_writer.write_packages(pages(spark, rows), str(tmp_path / "web archive"))
    records_df = archive_reader.resolve_revisits(
        read_folder(spark, tmp_path / "web archive"), "page_id", "payload"
    )
    type_and_original_by_id = {
        n: ("revisit", 40) if html == LARGE_PAYLOAD and n != 40 else ("response", n)
        for n, _, html in rows
    }
    expected = [
        (n, *type_and_original_by_id[n], (html or "").encode()) for n, _, html in rows
    ]
    assert_same_rows(
        collect_sorted_rows(
            records_df, "page_id", "record_type", "original.page_id", "original.payload"
        ),
        expected,
    )
    expected_urls = [
        ("about:blank",),
        ("about:blank",),
        ("http://a.example/x%20y%0D%0APage-ID:%209",),
    ]
    assert collect_sorted_rows(records_df.filter("page_id < 4"), "url") == expected_urls


def test_packages_are_valid_zip_files_and_support_single_record_fetch(spark, tmp_path):
    rows = [(n, f"https://www.shop.example/{n}", f"<p>{n}</p>") for n in range(20)]
    packages_df = archive_writer.write_packages(
        pages(spark, rows), str(tmp_path / "out")
    )
    assert sum(row.records for row in packages_df.collect()) == 20
    for path in list(tmp_path.glob("out/*.wacz")):
        with zipfile.ZipFile(path) as package:
            for member in json.loads(package.read("datapackage.json"))["resources"]:
                assert (
                    member["hash"]
                    == f"sha256:{sha256(package.read(member['path'])).hexdigest()}"
                )
            assert package.read("indexes/index.cdxj").startswith(b"example,shop)/")
        # Simulate an orphaned file from a failed task attempt.
        shutil.copy(path, path.with_name(f"abandoned-{path.name}"))

    index_df = archive_reader.read_index(
        archive_reader.list_packages(spark, str(tmp_path / "out"))
    )
    fetched_df = archive_reader.fetch_records(index_df.filter("url LIKE '%/13'"))
    assert collect_sorted_rows(fetched_df, "page_id", "payload") == [(13, b"<p>13</p>")]


def test_write_package_stops_consuming_pages_at_record_limit(tmp_path, monkeypatch):
    monkeypatch.setattr(archive_writer, "PACKAGE_RECORDS", 2)
    pending_pages = iter(
        [
            {"id": n, "url": "u", "payload": b"", "digest": "0", "original": None}
            for n in range(3)
        ]
    )
    assert (
        archive_writer._write_package(
            str(tmp_path / "one.wacz"), pending_pages, archive_writer.to_naive_utc()
        )
        == 2
    )
    assert next(pending_pages)["id"] == 2


def test_third_party_packages_are_split_at_index_offsets_and_fully_read(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 100)
    compressed = [gzip.compress(resource(n)) for n in range(40)]
    byte_ranges = (
        {"offset": str(sum(map(len, compressed[:n]))), "length": len(compressed[n])}
        for n in range(1, 40, 2)
    )
    index = "".join(
        f"key 2024 {json.dumps(byte_range | {'filename': 'a.warc.gz'})}\n"
        for byte_range in byte_ranges
    ).encode()
    members = {
        "archive/a.warc.gz": (b"".join(compressed), zipfile.ZIP_STORED),
        "archive/unindexed.warc": (resource(40) + resource(41), zipfile.ZIP_STORED),
        "archive/empty.warc.gz": (b"", zipfile.ZIP_STORED),
        "indexes/index.cdx.gz": (gzip.compress(index), zipfile.ZIP_STORED),
        "indexes/again.cdxj": (index, zipfile.ZIP_DEFLATED),
    }
    (tmp_path / "foreign.zip").write_bytes(zipped(members))
    records = (
        read_folder(spark, tmp_path, range_bytes=400)
        .selectExpr("payload", "spark_partition_id()")
        .collect()
    )
    assert sorted(payload for payload, _ in records) == sorted(
        b"body %d" % n for n in range(42)
    )
    assert len({partition_id for _, partition_id in records}) > 5


def test_deflated_warc_error_names_member_and_package(spark, tmp_path):
    (tmp_path / "packed.zip").write_bytes(
        zipped({"a.warc": (resource(0), zipfile.ZIP_DEFLATED)})
    )
    with pytest.raises(Exception, match=r"(?s)a\.warc is compressed.*packed\.zip"):
        read_folder(spark, tmp_path)


def test_empty_input_writes_no_packages_and_existing_output_is_rejected(
    spark, tmp_path
):
    assert (
        archive_writer.write_packages(pages(spark, []), str(tmp_path)).collect() == []
    )
    assert read_folder(spark, tmp_path).collect() == []
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        archive_writer.write_packages(pages(spark, []), str(tmp_path))


def test_sample_pages_round_trip(spark, sample_dir, sample):
    payloads = {page["page_id"]: page["html"].encode() for page in sample("pages")}
    last_id_by_payload = {
        payload: page_id
        for page_id, payload in payloads.items()
        if len(payload) >= 1000
    }
    expected = [
        (
            page_id,
            len(payload),
            sha1(payload).hexdigest(),
            *(
                ("response", None)
                if original_id == page_id
                else ("revisit", original_id)
            ),
        )
        for page_id, payload in payloads.items()
        for original_id in [last_id_by_payload.get(payload, page_id)]
    ]
    assert collect_sorted_rows(plans.archive_round_trip(spark, sample_dir)) == expected
