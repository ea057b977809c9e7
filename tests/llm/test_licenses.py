"""Test licence detection. All copyright holders are fictional."""

import textwrap
from hashlib import sha256
from pathlib import Path

import pytest

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import plans
from tillhouse.llm.license_texts import COPYLEFT, KNOWN_LICENSES, PERMISSIVE, License
from tillhouse.llm.licenses import hash_license_texts, scan_licenses

LICENSE_TEXTS = {
    known.id: known.texts[0] for known in KNOWN_LICENSES if known.texts and known.names
}

# Location of the official licence texts on Debian and its derivatives.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def scan(spark, texts, *licenses):
    return collect_sorted_by_id(scan_licenses(documents(spark, texts), *licenses))


def reformat_as_comment(text, width):
    respelled = (
        text.replace("icense", "icence")
        .replace("HOLDER", "OWNER")
        .replace(" and ", " & ")
        .replace('"', "“")
    )
    paragraphs = (
        respelled.replace("http:", "https:")
        .replace("\n2.", "\n\n(b)")
        .replace("\n1.", "\n*")
        .split("\n\n")
    )
    wrapped = (
        textwrap.fill(" ".join(paragraph.split()), width, break_long_words=False)
        for paragraph in paragraphs
    )
    notice = (
        "Copyright (C) 1999-2024 Quorvel Ltd.\nAll Rights Reserved.\n© Belmora\n\n"
        + "\n".join(wrapped).swapcase()
    )
    return textwrap.indent(notice, " * ").replace("\n", "\r\n")


def test_matching_ignores_case_punctuation_wrapping_copyright_lines_and_spelling(spark):
    cases = [
        (license_id, reformat_as_comment(text, width))
        for license_id, text in LICENSE_TEXTS.items()
        for width in range(30, 90, 3)
    ]
    actual = scan(spark, [text for _, text in cases])
    assert [(row.text_license, row.licenses) for row in actual] == [
        (license_id, [license_id]) for license_id, _ in cases
    ]


def test_modified_wording_does_not_match(spark):
    modified_texts = [
        LICENSE_TEXTS["MIT"].replace("free of charge", "for a fee"),
        LICENSE_TEXTS["MIT"].replace("sell", "rent"),
    ]
    mentions = [
        "Not released under the MIT License.",
        "Released under the MIT License, they claimed.",
    ]
    assert [
        (row.licenses, row.terms) for row in scan(spark, modified_texts + mentions)
    ] == [([], "unknown")] * 4


def test_detects_embedded_licenses_and_reports_strictest_terms(spark):
    mixed_text = f"import os\n{reformat_as_comment(LICENSE_TEXTS['ISC'], 70)}\n{LONG_TEXT}\nThis work is licenced under CC-BY-NC 4.0"
    (row,) = scan(spark, [mixed_text])
    assert (row.text_license, row.licenses, row.terms) == (
        None,
        ["CC-BY-NC-4.0", "ISC"],
        "non-commercial",
    )


def test_matches_do_not_cross_document_boundaries(spark):
    assert [
        row.licenses
        for row in scan(spark, ["Released under", "the MIT License", "", ""])
    ] == [[]] * 4


def test_digest_is_computed_from_canonical_text(spark):
    (row,) = scan(
        spark, ["Copyright 2020 Quorvel\n1. Whilst Écru\ncopyright notice, v. 2"]
    )
    assert (
        row.canonical_digest == sha256("whileécrucopyrightnotice2".encode()).hexdigest()
    )


def test_duplicate_text_resolves_to_first_listed_license(spark):
    same_text_licenses = [
        License("Z", COPYLEFT, texts=("Share freely.",)),
        License("A", PERMISSIVE, texts=("SHARE FREELY",)),
    ]
    assert scan(spark, ["share, freely"], same_text_licenses)[0].licenses == ["Z"]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="This system has no copies of the published licences.",
)
def test_detects_full_texts_of_long_licenses(spark):
    license_ids = [known.id for known in KNOWN_LICENSES if known.digests]
    texts = [
        (
            SYSTEM_LICENSES_DIR
            / (license_id.removesuffix(".0") if "GPL" in license_id else license_id)
        ).read_text()
        for license_id in license_ids
    ]
    commented_texts = [
        textwrap.indent(
            f"Copyright 2024 Quorvel\n{text.replace('icense', 'ICENCE')}", "# "
        )
        for text in texts
    ]
    assert [
        row.text_license for row in scan(spark, texts + commented_texts)
    ] == license_ids * 2

    without_appendix = (
        "".join(text.partition("END OF TERMS AND CONDITIONS")[:2]) for text in texts
    )
    for license_id, row in zip(
        license_ids,
        scan(spark, [f"Read me\n{text}\nThanks" for text in without_appendix]),
        strict=True,
    ):
        assert license_id in row.licenses and row.text_license is None


def test_detects_license_defined_only_by_digest(spark):
    custom_license = License(
        "LicenseRef-Quorvel", COPYLEFT, digests=tuple(hash_license_texts([LONG_TEXT]))
    )
    actual = scan(
        spark,
        [LONG_TEXT.upper(), f"Preface\n{LONG_TEXT}\nEnd", LONG_TEXT[:-1] + "x"],
        [custom_license],
    )
    assert [(row.text_license, row.licenses) for row in actual] == [
        (custom_license.id, [custom_license.id]),
        (None, [custom_license.id]),
        (None, []),
    ]


def test_rejects_license_text_below_minimum_length():
    with pytest.raises(ValueError, match="eight letters"):
        hash_license_texts(["Free!"])


def test_handles_edge_case_rows(spark):
    assert [row.licenses for row in scan(spark, EDGE_CASE_TEXTS)] == [[]] * len(
        EDGE_CASE_TEXTS
    )
    assert scan(spark, []) == [] and scan(spark, [None])[0].terms == "unknown"
    duplicate_ids_df = documents(
        spark,
        ["All rights reserved.", "", "All rights reserved.", "", ""],
        [None, None, 1, 1, 1],
    )
    expected = [
        (None, "reserved"),
        (None, "unknown"),
        (1, "reserved"),
        (1, "unknown"),
        (1, "unknown"),
    ]
    assert (
        collect_sorted_rows(scan_licenses(duplicate_ids_df), "doc_id", "terms")
        == expected
    )


def test_detects_notices_in_sample_documents(spark, sample_dir, sample):
    license_by_notice = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    doc_lines = [doc["text"].split("\n") for doc in sample("documents")]
    expected = [
        [
            license_id
            for notice, license_id in license_by_notice.items()
            if notice in lines
        ]
        for lines in doc_lines
    ]
    assert [
        row.licenses
        for row in collect_sorted_by_id(plans.document_licenses(spark, sample_dir))
    ] == expected
    assert any(expected)
