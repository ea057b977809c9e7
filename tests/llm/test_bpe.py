"""Test pre-tokenisation against the split regex, encoding against tiktoken, and lossless round trips."""

import base64
import os
from hashlib import sha256
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    collect_sorted_by_id,
)
from tillhouse.llm import bpe, plans
from tillhouse.llm.arrays import Ragged
from tillhouse.llm.pretokenize import split_pieces

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_CHARS = "''  strevmldS\n\t\x00\x1c\x85\u00a0\u30001²!é中\u0301🧦"


@pytest.fixture(scope="module")
def ranks():
    lines = (
        (Path(os.environ["TOKENIZER_DIR"]) / plans.VOCABULARY_FILE)
        .read_bytes()
        .splitlines()
    )
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return bpe.Vocabulary(ranks)


def assert_encoding_matches_reference(vocabulary, reference_encoding, texts):
    token_ids = vocabulary.encode(pa.array(texts))["token_ids"]
    assert token_ids.to_pylist() == [
        reference_encoding.encode_ordinary(text) for text in texts
    ]
    assert vocabulary.decode(token_ids).to_pylist() == [text.encode() for text in texts]


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=14), min_size=1, max_size=5))
def test_split_pieces_matches_reference_regex(texts):
    pieces = split_pieces(Ragged.of_bytes(pa.array(texts)))
    actual = pieces.ids.to_lists(pieces.spelled().view(pa.string())).to_pylist()
    assert actual == [regex.findall(PATTERN, text) for text in texts]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.text(max_size=80) | st.text("aeinst ", max_size=200), min_size=1, max_size=5
    )
)
def test_encoding_matches_tiktoken_on_arbitrary_text(vocabulary, library, texts):
    assert_encoding_matches_reference(vocabulary, library, texts)


def test_unicode_character_classes_match_tiktoken(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x110000, 17)]
    assert_encoding_matches_reference(
        vocabulary,
        library,
        [
            "".join(
                f" {chr(code_point)}'s1{chr(code_point)}2" for code_point in code_points
            )
        ],
    )


def test_long_pieces_and_repeated_pairs_match_tiktoken(vocabulary, library):
    texts = [
        unit * repeats
        for unit in ("a", " ", "ab", "0", "中", "intention")
        for repeats in (3, 5, 47, 48, 49, 3001)
    ]
    assert_encoding_matches_reference(vocabulary, library, texts)


def test_encoding_is_correct_after_cache_reset(ranks, library, monkeypatch):
    monkeypatch.setattr(bpe, "CACHED_PIECES", 1)
    vocabulary = bpe.Vocabulary(ranks)
    for _ in range(2):
        assert_encoding_matches_reference(vocabulary, library, ["qzxv wkjh pqzw the"])


def test_dataframe_round_trips_with_token_offsets(spark, library):
    tokenizer = plans.load_tokenizer(spark)
    texts = [*EDGE_CASE_TEXTS, "<|endoftext|>", LONG_TEXT]
    for row, text in zip(
        collect_sorted_by_id(
            tokenizer.decode(tokenizer.encode(documents(spark, texts)))
        ),
        texts,
        strict=True,
    ):
        assert (
            row.token_ids == library.encode_ordinary(text or "")
            and row.decoded == (text or "").encode()
        )
        assert (
            row.token_offsets
            == [0, *accumulate(map(len, library.decode_tokens_bytes(row.token_ids)))][
                :-1
            ]
        )
    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []


def test_decode_returns_null_for_invalid_token_ids(vocabulary):
    token_ids = pa.array(
        [None, [0, None], [-1], [10**6], [], [0]], pa.list_(pa.int32())
    )
    assert vocabulary.decode(token_ids).to_pylist() == [
        None,
        None,
        None,
        None,
        b"",
        b"!",
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="lacks 255"):
        bpe.Vocabulary({b"a": 0})


def test_sample_documents_round_trip(spark, sample_dir, sample, library):
    for row, doc in zip(
        collect_sorted_by_id(plans.token_round_trip(spark, sample_dir)),
        sample("documents"),
        strict=True,
    ):
        token_ids = library.encode_ordinary(doc["text"])
        digests = (
            sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, token_ids)), doc["text"])
        )
        assert tuple(row) == (doc["doc_id"], len(token_ids), *digests)
