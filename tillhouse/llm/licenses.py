"""Detects licenses by the digest of their canonical form.

Canonicalization lowercases a text, keeps only letters and digits, strips copyright lines and list
markers, and normalizes spelling variants. Matching therefore ignores line wrapping, punctuation and
comment markers, but is sensitive to changes in wording.
"""

from collections.abc import Sequence
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, monotonically_increasing_id

from tillhouse.functions.columns import create_literal_df, named_columns
from tillhouse.llm.arrays import LETTER, NUMBER, Ragged, character_classes, split_words
from tillhouse.llm.license_texts import (
    EQUIVALENT_WORDS,
    KNOWN_LICENSES,
    TERMS,
    Digest,
    License,
)
from tillhouse.llm.tasks import Columns, sanitize_text, with_computed_columns
from tillhouse.sources.scratch import materialize

# Require a copyright symbol or a year, so wrapped lines that happen to start with "copyright" do not match.
_NON_ALNUM_PATTERN = r"[^a-z0-9\n]*"
_COPYRIGHT_PATTERN = r"(copyright\b.*(\(c\)|©|\d{4}|yyyy|<year>)|©|\(c\) *\d{4}).*"
_IGNORED_PATTERN = rf"(?m)^{_NON_ALNUM_PATTERN}({_COPYRIGHT_PATTERN}(\n{_NON_ALNUM_PATTERN}all rights reserved{_NON_ALNUM_PATTERN}$)?|(\d\d?[.)]|[a-z]\))[ \t])"


def scan_licenses(
    docs: DataFrame,
    licenses: Sequence[License] = KNOWN_LICENSES,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per row of ``docs``, with the licenses matching its full text or a range of its lines.

    - ``canonical_digest``: the SHA-256 of the text's canonical form;
    - ``text_license``: the license matching the full text, or null;
    - ``licenses``: the sorted ids of all matched licenses;
    - ``terms``: the most restrictive of their terms, or ``unknown``.

    Null text is treated as empty and matches no license. Rows with null or duplicate keys are scanned
    independently, and other columns are ignored. If two licenses share a text, the first listed is used.
    """
    catalog_pdf = _build_license_catalog(licenses)
    signatures = catalog_pdf[["opening", "length"]].drop_duplicates()
    texts = docs.select(col(key).alias("id"), sanitize_text(text).alias("text"))
    digest_schema = "canonical_digest STRING, passages ARRAY<STRING>"
    digests_df = with_computed_columns(
        texts,
        col("text"),
        lambda chunk: _compute_candidate_digests(chunk, signatures),
        digest_schema,
    ).drop("text")
    indexed_df = materialize(
        digests_df.withColumn("row", monotonically_increasing_id())
    )

    catalog_schema = "digest STRING, license STRING, terms STRING, severity INT"
    catalog_df = create_literal_df(
        docs.sparkSession,
        catalog_pdf.drop(columns=signatures.columns).to_dict("records"),
        catalog_schema,
    )
    matched_df = indexed_df.selectExpr(
        "*", "explode(array_append(passages, canonical_digest)) AS digest"
    ).join(broadcast(catalog_df), "digest", "left")
    aggregations = named_columns(
        text_license="max(license) FILTER (WHERE digest = canonical_digest)",
        licenses="sort_array(collect_set(license))",
        terms="coalesce(max_by(terms, severity), 'unknown')",
    )
    return (
        matched_df.groupBy("row", "id", "canonical_digest")
        .agg(*aggregations)
        .drop("row")
        .withColumnRenamed("id", key)
    )


def canonicalize_texts(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return the canonical bytes of each text and the offsets of the line boundaries within them."""
    lines = pc.split_pattern(
        pc.replace_substring_regex(pc.utf8_lower(texts), _IGNORED_PATTERN, ""), "\n"
    )
    line_bytes = Ragged.of_bytes(lines.flatten())
    words = split_words(
        line_bytes, character_classes(line_bytes.values) & (LETTER | NUMBER) > 0
    )
    variants, replacements = (
        pa.array(values, pa.binary()) for values in zip(*EQUIVALENT_WORDS.items())
    )
    normalized_words = pc.coalesce(
        replacements.take(pc.index_in(words.distinct, variants)), words.distinct
    )
    word_bytes = Ragged.of_bytes(normalized_words.take(words.ids.values))
    line_bounds = word_bytes.bounds[words.ids.bounds]
    return Ragged(word_bytes.values, line_bounds[lines.offsets.to_numpy()]), line_bounds


def hash_license_texts(license_texts: Sequence[str]) -> list[Digest]:
    """Return the digest of each license text, which a ``License`` can store instead of the full text."""
    canonical, _ = canonicalize_texts(pa.array(license_texts, pa.string()))
    canonical_texts = [
        canonical.values[start:end].tobytes()
        for start, end in pairwise(canonical.bounds)
    ]
    if any(len(text) < 8 for text in canonical_texts):
        raise ValueError("A licence's wording needs at least eight letters or digits.")
    return [
        Digest(text[:8], len(text), sha256(text).hexdigest())
        for text in canonical_texts
    ]


def _build_license_catalog(licenses: Sequence[License]) -> pd.DataFrame:
    """Build a lookup table with one row per distinct canonical license text."""
    entries = [
        (lic.id, lic.terms, TERMS.index(lic.terms), *digest)
        for lic in licenses
        for digest in (*hash_license_texts(lic.wordings()), *lic.digests)
    ]
    catalog_pdf = pd.DataFrame(
        entries, columns=["license", "terms", "severity", *Digest._fields]
    )
    catalog_pdf["opening"] = np.frombuffer(b"".join(catalog_pdf["opening"]), np.int64)
    return catalog_pdf.drop_duplicates("digest")


def _compute_candidate_digests(texts: pa.Array, signatures: pd.DataFrame) -> Columns:
    """Hash each full text and each range of lines whose prefix and length match a known license text."""
    canonical, line_bounds = canonicalize_texts(texts)
    line_starts = line_bounds[:-1][np.diff(line_bounds) > 0]
    candidates = pd.DataFrame(
        {"start": line_starts, "opening": _read_prefixes(canonical, line_starts)}
    ).merge(signatures)
    starts = candidates["start"].to_numpy()
    ends = (candidates["start"] + candidates["length"]).to_numpy()
    text_ends = canonical.bounds[np.searchsorted(canonical.bounds, starts, "right")]
    is_valid = (ends <= text_ends) & np.isin(ends, line_bounds, kind="table")
    passage_digests = pa.array(
        _hex_digests(canonical, starts[is_valid], ends[is_valid]), pa.string()
    )
    return {
        "canonical_digest": _hex_digests(
            canonical, canonical.bounds[:-1], canonical.bounds[1:]
        ),
        "passages": canonical.pick(starts[is_valid]).to_lists(passage_digests),
    }


def _read_prefixes(canonical: Ragged, starts: np.ndarray) -> np.ndarray:
    """Read the eight bytes at each start offset as an int64."""
    return (
        np.pad(canonical.values, (0, 8))[starts[:, None] + np.arange(8)]
        .view(np.int64)
        .ravel()
    )


def _hex_digests(canonical: Ragged, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    return [
        sha256(canonical.values[start:end]).hexdigest()
        for start, end in zip(starts, ends)
    ]
